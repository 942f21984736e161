"""Default dates for the entry points.

Jobs never read the system clock, so reruns are deterministic. Override these with the dates of the close being run.
"""

from datetime import date, datetime

# Audit timestamp recorded on changes.
RUN_TIME = datetime(2024, 11, 5)

# Reference date used to determine which policies, plans and positions are in force.
AS_OF = date(2024, 10, 31)
