"""Column expressions shared across reports."""
