"""Default dates for the predefined queries. Jobs never read the system clock."""

from datetime import UTC, date, datetime

RUN_DATE = date(2024, 1, 30)

# Midnight at the end of the run date. Later timestamps indicate clock skew.
CUTOFF = datetime(2024, 1, 31, tzinfo=UTC)

# First day of the open reporting period. Earlier data is stored history; the rest is treated as new.
PERIOD_START = date(2024, 1, 1)

# Run date of the backup to restore.
RESTORE_DATE = date(2024, 1, 15)

# Models train on data before this timestamp and predict outcomes from this timestamp onward.
PREDICTION_START = datetime(2024, 1, 17, tzinfo=UTC)
