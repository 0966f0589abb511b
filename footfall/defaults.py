"""Default daily report settings shared by all jobs. Each can be overridden by a keyword argument."""

from datetime import date

# Default date that jobs treat as today. Results never depend on the system clock, so
# every run is reproducible.
REPORT_DATE = date(2024, 1, 31)

# Hour of the day at which the report runs.
REPORT_HOUR = 11

# Start date of the daily time series.
LAUNCH_DATE = date(2023, 11, 1)

# Acquisition channels included in the retention report, paid first.
CHANNELS = ("ads", "organic")

# Number of days a cohort is tracked after its start date.
RETENTION_DAYS = 20

# Number of entries in the country, city and post rankings.
TOP_N = 15

# Lower bounds of the age bands after the first: 0-19, 20-24, 25-29, 30-34, 35-39, 40+.
AGE_BIN_EDGES = (20, 25, 30, 35, 40)

# An inactivity gap longer than this many minutes ends a session.
SESSION_GAP_MINUTES = 30
