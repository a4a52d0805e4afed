"""Server-level reports on memory, configuration and overall health."""
