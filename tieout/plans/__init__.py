"""End-to-end jobs that orchestrate the other packages and write multiple outputs."""

from tieout.plans.close import break_lifecycle, period_close
from tieout.plans.exports import dashboard_refresh, export_report_extracts
from tieout.plans.incremental import incremental_close
from tieout.plans.layout import bucket_transactions
from tieout.plans.refresh import model_full_refresh
from tieout.plans.report_packs import analysis_report_pack, validation_suite

__all__ = [
    "analysis_report_pack",
    "break_lifecycle",
    "bucket_transactions",
    "dashboard_refresh",
    "export_report_extracts",
    "incremental_close",
    "model_full_refresh",
    "period_close",
    "validation_suite",
]
