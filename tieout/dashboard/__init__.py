"""Dashboard filters and metrics, computed across all exports of CSV extracts at once."""

from tieout.dashboard.extracts import extract_conform, extract_inventory
from tieout.dashboard.figures import (
    extract_aged_by_bucket,
    extract_breaks_by_type,
    extract_kpis,
    extract_result_mix,
)
from tieout.dashboard.filters import (
    extract_facet_values,
    extract_filter_aged_exceptions,
    extract_filter_open_breaks,
)

__all__ = [
    "extract_aged_by_bucket",
    "extract_breaks_by_type",
    "extract_conform",
    "extract_facet_values",
    "extract_filter_aged_exceptions",
    "extract_filter_open_breaks",
    "extract_inventory",
    "extract_kpis",
    "extract_result_mix",
]
