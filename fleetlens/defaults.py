"""Default values shared across reports."""

from datetime import datetime

# The reference time that reports use unless the caller passes ``as_of``. Reports never read the
# system clock, so runs are reproducible; scheduled runs pass the time of their export.
AS_OF = datetime(2024, 3, 10, 12, 0)

# Database ids 1 to 4 are the system databases, and 32767 is the hidden resource database.
FIRST_USER_DATABASE_ID = 5
RESOURCE_DATABASE_ID = 32767

# The default database for event capture.
WATCHED_DATABASE_ID = FIRST_USER_DATABASE_ID

# A server is under CPU pressure above this utilisation percentage.
HIGH_CPU_PCT = 60
