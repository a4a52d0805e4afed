"""Structured Streaming jobs for file-based feeds.

Each job stores its checkpoint in its output folder. When rerun with the same folder, it resumes
from that checkpoint without losing or duplicating rows.
"""
