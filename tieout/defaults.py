"""Default business parameters.

Aging never uses the system clock, so reports stay reproducible. Scheduled jobs pass `as_of` explicitly.
"""

from datetime import date

AS_OF = date(2026, 6, 29)
FISCAL_YEAR_START = date(2025, 7, 1)

# A break is aged once it has been open for more than this many calendar days.
AGING_THRESHOLD_DAYS = 5

# Maximum date difference for matching a booking to a line when no reference links them.
DATE_TOLERANCE_DAYS = 3

# ML jobs train on rows before this date and are evaluated on the rest.
HOLDOUT_START = date(2026, 3, 1)

# Matches a ledger reference embedded in a provider's text.
REFERENCE_PATTERN = "TXN-[0-9]{4}-[0-9]+"
