"""Build synthetic tables with a large history of already matched transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import booking, line, result
from tieout.books import MERGED_TABLES
from tieout.sources.scratch import stage
from tieout.sources.tables import Tables

FIRST_ID, PAIRS = 1_000, 80_000


def with_long_history(spark: SparkSession, tables_of, **rows) -> Tables:
    """Return tables containing the given rows plus `PAIRS` historical matches.

    The booking, statement line and result of each match share one ID, numbered from `FIRST_ID`.
    """
    template_dir = tables_of(
        internal_transactions=[booking(0)],
        external_transactions=[line(0)],
        reconciliation_results=[
            result(0, "MATCHED", 0, 0, break_status="NOT_APPLICABLE")
        ],
    )
    base_tables = Tables(spark, tables_of(**rows))
    template_tables = Tables(spark, template_dir)
    key_columns = {table.key: F.col("id") for table in MERGED_TABLES} | {
        "matching_reference": F.hex("id")
    }

    def append_history(name: str) -> DataFrame:
        history_df = template_tables[name].withColumn(
            "id", F.expr(f"explode(sequence({FIRST_ID}L, {FIRST_ID + PAIRS - 1}L))")
        )
        return stage(
            base_tables[name].union(
                history_df.withColumns(key_columns).select(*base_tables[name].columns)
            )
        )

    return base_tables.replacing(
        **{table.name: append_history(table.name) for table in MERGED_TABLES}
    )
