"""Default parameters for the named queries. Fixed dates keep their results reproducible.

The jobs themselves have no such defaults: the CLI passes them the current time.
"""

from datetime import date, datetime

RUN_TIME = datetime(2025, 1, 1, 2)
REPORT_DATE = RUN_TIME.date()
PREVIOUS_DAY = date(2024, 12, 31)

# Fallback billing code for drugs with no code of their own.
CATCH_ALL_CODE = "J9999999"
