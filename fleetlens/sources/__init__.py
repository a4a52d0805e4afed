"""Readers for fleet data exports."""
