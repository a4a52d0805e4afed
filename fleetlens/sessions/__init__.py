"""Reports on sampled session activity: requests, tasks, locks and blocking.

A sample covers one server at one ``captured_at``. A server allows at most 32,767 sessions, so
sample size is bounded regardless of table size or per-server skew, and a plain window function is
sufficient for ranking within a sample.
"""

SAMPLE_KEY = ("server_id", "captured_at")
SESSION_KEY = (*SAMPLE_KEY, "session_id")
