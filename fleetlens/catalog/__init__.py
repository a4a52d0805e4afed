"""Reports on tables, indexes, statistics and routines.

Each object's row stores its columns, indexes and allocations as arrays, so most of these reports
operate within a row and need no shuffle.
"""

OBJECT_KEY = ("server_id", "database_id", "object_id")
USER_TABLE = "USER_TABLE"

# Index 0 is a heap and index 1 a clustered index; both represent the base table.
FIRST_SECONDARY_INDEX_ID = 2
