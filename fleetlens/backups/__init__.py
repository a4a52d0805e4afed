"""Backup history reports: coverage, throughput and restorability."""
