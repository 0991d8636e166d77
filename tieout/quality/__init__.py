"""Constraints, validation checks and operational controls. Violations are returned as rows, never raised."""

from tieout.quality.constraints import (
    check_rule_violations,
    domain_violations,
    model_column_violations,
    model_key_violations,
    orphan_violations,
)
from tieout.quality.controls import control_summary
from tieout.quality.integrity import (
    blank_reference_rows,
    fund_mismatch_rows,
    integrity_summary,
)
from tieout.quality.result_logic import (
    amount_difference_errors,
    date_difference_errors,
    double_counted_transactions,
    result_logic_summary,
)

__all__ = [
    "amount_difference_errors",
    "blank_reference_rows",
    "check_rule_violations",
    "control_summary",
    "date_difference_errors",
    "domain_violations",
    "double_counted_transactions",
    "fund_mismatch_rows",
    "integrity_summary",
    "model_column_violations",
    "model_key_violations",
    "orphan_violations",
    "result_logic_summary",
]
