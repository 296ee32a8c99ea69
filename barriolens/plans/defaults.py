"""Default date and timestamp for jobs. Jobs never read the system clock, so runs are reproducible."""

from datetime import date, datetime

# Default reference date for reporting periods. Override with ``as_of``.
REPORT_DATE = date(2025, 6, 30)

# Default timestamp recorded on job outputs. Override with ``run_at``.
RUN_TIME = datetime(2025, 6, 30)
