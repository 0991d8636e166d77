"""Reconciliation constants: sides, statuses, exception codes and aging buckets."""

INTERNAL = "INTERNAL"
EXTERNAL = "EXTERNAL"

# Allowed values for the data model's enumerated columns.
ACCOUNT_TYPES = ("CASH", "CUSTODY", "SETTLEMENT", "PSP", "FEE")
DIRECTIONS = ("IN", "OUT")
TRANSACTION_TYPES = (
    "SUBSCRIPTION",
    "REDEMPTION",
    "CASH_TRANSFER",
    "FEE",
    "INTEREST",
    "DIVIDEND",
    "CORPORATE_ACTION",
    "FX",
    "ADJUSTMENT",
)
TRANSACTION_STATUSES = ("BOOKED", "PENDING", "CANCELLED", "ADJUSTED")
STATEMENT_SOURCES = ("Bank", "Custodian", "PSP", "Broker", "Transfer Agent")
RUN_STATUSES = ("STARTED", "COMPLETED", "FAILED", "REVIEWED")
MATCH_STATUSES = ("MATCHED", "UNMATCHED", "MISMATCH", "DUPLICATE")
OPEN_STATUSES = ("OPEN", "ESCALATED")
CLOSED_STATUSES = ("RESOLVED", "CLOSED_AS_TIMING", "CLOSED_AS_VALID")
BREAK_STATUSES = ("NOT_APPLICABLE", *OPEN_STATUSES, *CLOSED_STATUSES)
ADJUSTMENT_TYPES = (
    "INTERNAL_BOOKING_CORRECTION",
    "EXTERNAL_REFERENCE_UPDATE",
    "DATE_CORRECTION",
    "AMOUNT_CORRECTION",
    "MANUAL_MATCH",
    "TIMING_DIFFERENCE_CONFIRMED",
    "WRITE_OFF",
    "OTHER",
)

# Exception type priorities, highest first.
PRIORITIES = ("High", "Medium", "Low")

# Standard exception codes, grouped by match status.
CODES_BY_MATCH_STATUS = {
    "MATCHED": ("MATCHED",),
    "UNMATCHED": ("UNMATCHED_INTERNAL", "UNMATCHED_EXTERNAL", "AGED_OPEN_BREAK"),
    "MISMATCH": (
        "AMOUNT_MISMATCH",
        "DATE_MISMATCH",
        "CURRENCY_MISMATCH",
        "REFERENCE_MISMATCH",
    ),
    "DUPLICATE": ("DUPLICATE_INTERNAL", "DUPLICATE_EXTERNAL"),
}

# Inclusive lower bound of each aging bucket, in days. Breaks below the first bound are NOT_AGED.
AGING_BUCKETS = {
    "AGED_6_TO_10_DAYS": 6,
    "AGED_11_TO_30_DAYS": 11,
    "AGED_31_TO_90_DAYS": 31,
    "AGED_OVER_90_DAYS": 91,
}
