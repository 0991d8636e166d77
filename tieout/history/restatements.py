"""Ledger restatements: changes made to past months after month end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.defaults import AS_OF
from tieout.functions.amounts import signed_amount, total
from tieout.history.versions import booking_history
from tieout.sources.tables import Source


def ledger_restatements(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile each past month's net cash as reported at month end with its restated value on `as_of`.

    Returns one row per account, currency and settlement month whose bookings changed in between. `reported` covers the
    versions valid at month end, and `restated` those valid at the end of the day before `as_of`. The difference is
    split into `withdrawn` and `added`: a correction counts in both, possibly in different rows, and a late booking only
    in `added`. Each category has a count and a net amount (IN is positive, OUT is negative). All months are computed
    in a single pass over the history.
    """
    month_end = "add_months(settlement_month, 1)"
    as_of_literal = f"DATE '{as_of}'"
    is_reported, is_restated = (
        F.expr(
            f"to_date(valid_from) < {cutoff} AND (valid_to IS NULL OR to_date(valid_to) >= {cutoff})"
        )
        for cutoff in (month_end, as_of_literal)
    )
    conditions = {
        "reported": is_reported,
        "withdrawn": is_reported & ~is_restated,
        "added": is_restated & ~is_reported,
        "restated": is_restated,
    }
    return (
        booking_history(spark, source, target)
        .withColumn("settlement_month", F.trunc("settlement_date", "month"))
        .filter(f"{month_end} <= {as_of_literal}")
        .groupBy("account_id", "currency_code", "settlement_month")
        .agg(
            *(
                F.count_if(condition).alias(f"{category}_count")
                for category, condition in conditions.items()
            ),
            *(
                total(F.when(condition, signed_amount())).alias(f"{category}_net")
                for category, condition in conditions.items()
            ),
        )
        .filter("withdrawn_count + added_count > 0")
    )
