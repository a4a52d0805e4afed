"""Event XML from event files and ring buffers: statements, page splits, deadlocks and CPU."""
