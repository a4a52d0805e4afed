"""Database file metrics: I/O latency, space usage and growth.

A poll is the set of ``file_polls`` rows for one server with the same ``captured_at``.
"""
