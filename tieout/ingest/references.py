"""Table-level derivation of matching references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.defaults import REFERENCE_PATTERN
from tieout.functions.references import derivation_method, matching_reference
from tieout.functions.text import is_blank
from tieout.schema import BOOKINGS, LINES, STATEMENT_FEED, Table
from tieout.sources.tables import Source, open_tables


def normalize_references(
    spark: SparkSession, source: Source, pattern: str = REFERENCE_PATTERN
) -> DataFrame:
    """Derive the matching reference of every new statement line, and of stored transactions that lack one.

    `method` indicates whether it was SUPPLIED, EXTRACTED from the raw reference by `pattern`, or is just the
    TRIMMED raw reference. It is NONE if there is nothing to derive it from.
    """
    tables = open_tables(spark, source)

    def select_references(table: Table, raw_column: str) -> DataFrame:
        columns = (
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            f"{raw_column} AS raw_reference",
        )
        return tables[table.name].selectExpr(*columns, "matching_reference")

    stored_rows = select_references(BOOKINGS, "transaction_reference").union(
        select_references(LINES, "external_reference")
    )
    feed_rows = select_references(STATEMENT_FEED, "external_reference").distinct()
    inputs = (F.col("matching_reference"), F.col("raw_reference"), pattern)
    derived_columns = {
        "matching_reference": matching_reference(*inputs),
        "method": derivation_method(*inputs),
    }
    return feed_rows.union(
        stored_rows.filter(is_blank("matching_reference"))
    ).withColumns(derived_columns)
