"""Idempotent table and file writers, so jobs can be safely interrupted and rerun."""
