"""Audit the results recorded by analysts by recomputing the reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.matching.results import join_on_pair_ids
from tieout.matching.rules import match
from tieout.schema import RESULTS
from tieout.sources.tables import Source, open_tables
from tieout.transactions import PAIR_ID_COLUMNS, get_all_transactions


def recorded_results_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Rerun matching over the full history and return the recorded results that the rules don't reproduce.

    The finding is OTHER_CODE if the rules produce the same pair with a different exception code, and
    OTHER_PAIRING if they pair the transactions differently. An aged break is consistent with either unmatched code.
    """
    tables = open_tables(spark, source)
    # A pair has one code, or two if both of its sides are duplicates.
    codes = F.collect_set("exception_code").alias("computed_codes")
    computed = match(get_all_transactions(tables)).groupBy(*PAIR_ID_COLUMNS).agg(codes)
    recorded = tables.results.join(tables.exception_types, "exception_type_id")
    equivalent_codes = (
        "if(exception_code = 'AGED_OPEN_BREAK', array('UNMATCHED_INTERNAL', 'UNMATCHED_EXTERNAL'), "
        "array(exception_code))"
    )
    return (
        join_on_pair_ids(recorded, computed)
        .filter(
            f"computed_codes IS NULL OR NOT arrays_overlap(computed_codes, {equivalent_codes})"
        )
        .selectExpr(
            RESULTS.key,
            *PAIR_ID_COLUMNS,
            "exception_code AS recorded_code",
            "array_min(computed_codes) AS computed_code",
            "if(computed_codes IS NULL, 'OTHER_PAIRING', 'OTHER_CODE') AS finding",
        )
    )
