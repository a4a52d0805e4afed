"""Server wait statistics, computed from samples of cumulative wait counters."""
