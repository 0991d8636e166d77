"""Root cause analysis for transactions that the matching rules leave unmatched.

Most jobs here work on transactions with an unmatched reference (`is_stray`): their matching reference is blank, or
does not appear on any transaction on the other side of the same account.
"""

from tieout.investigation.allocation import oldest_first_allocation
from tieout.investigation.assignment import least_difference_pairing
from tieout.investigation.calendars import business_day_aging, date_break_causes
from tieout.investigation.candidates import (
    reference_typo_candidates,
    tolerance_candidates,
    wrong_account_candidates,
)
from tieout.investigation.causes import open_break_causes
from tieout.investigation.clusters import counterparty_clusters, investigation_cases
from tieout.investigation.completeness import missing_counterparts, statement_gaps
from tieout.investigation.exchange_rates import currency_break_causes
from tieout.investigation.netting import netted_batches
from tieout.investigation.pairing import maximum_pairing, nearest_date_pairing
from tieout.investigation.settlements import batched_payouts, partial_settlements
from tieout.investigation.slips import slipped_references
from tieout.investigation.statements import (
    repeated_statement_imports,
    unusual_statement_amounts,
)

__all__ = [
    "batched_payouts",
    "business_day_aging",
    "counterparty_clusters",
    "currency_break_causes",
    "date_break_causes",
    "investigation_cases",
    "least_difference_pairing",
    "maximum_pairing",
    "missing_counterparts",
    "nearest_date_pairing",
    "netted_batches",
    "oldest_first_allocation",
    "open_break_causes",
    "partial_settlements",
    "reference_typo_candidates",
    "repeated_statement_imports",
    "slipped_references",
    "statement_gaps",
    "tolerance_candidates",
    "unusual_statement_amounts",
    "wrong_account_candidates",
]
