"""Ingestion of raw files and feeds into tables, and maintenance of those tables.

All jobs are idempotent: stopping and rerunning with the same output folder never duplicates rows.
"""
