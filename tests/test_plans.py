"""Test query plans for column pruning, predicate pushdown, bucketing and scalability."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, expected_sql, values
from tests.support.plans import plan_of, find_unscalable_operators
from tieout import plans, quality, reports
from tieout.schema import BOOKINGS, LINES
from tieout.sources.store import Store
from tieout.sources.tables import Tables


def get_scans_by_table(df, configure) -> dict[str, str]:
    configure("spark.sql.maxMetadataStringLength", 1_000)
    return {
        table: scan
        for scan, table in re.findall(r"(FileScan .*/(\w+)\.parquet.*)", plan_of(df))
    }


def test_detects_unscalable_operators(spark):
    numbers = spark.range(9, numPartitions=3)
    assert find_unscalable_operators(
        numbers.join(numbers.toDF("other"), F.expr("id < other"))
    ) == ["a cross join"]
    ranked = numbers.select(F.rank().over(Window.orderBy("id")))
    assert find_unscalable_operators(ranked) == ["a sort or window in a single task"]


def test_summaries_read_neither_transactions_nor_notes(
    spark, awkward_tables, configure
):
    scans = get_scans_by_table(
        reports.monthly_summary(spark, awkward_tables), configure
    )
    assert set(scans) == {
        "reconciliation_results",
        "reconciliation_runs",
        "exception_types",
    }
    assert "notes" not in scans["reconciliation_results"]


def test_status_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, awkward_tables, configure
):
    scans = get_scans_by_table(reports.open_breaks(spark, awkward_tables), configure)
    assert "In(break_status, [ESCALATED,OPEN])" in scans["reconciliation_results"]
    assert "counterparty" not in scans["external_transactions"]


def test_quality_check_reads_only_required_columns(spark, awkward_tables, configure):
    scans = get_scans_by_table(
        quality.check_rule_violations(spark, awkward_tables), configure
    )
    assert scans["internal_transactions"].endswith(
        "struct<internal_transaction_id:bigint,amount:decimal(18,2)>"
    )


def test_age_filter_is_pushed_down(spark, awkward_tables, configure):
    scans = get_scans_by_table(
        reports.aged_exceptions(spark, awkward_tables, as_of=date(2026, 6, 29)),
        configure,
    )
    assert "LessThan(break_open_date,2026-06-24)" in scans["reconciliation_results"]


def test_detail_report_does_not_shuffle_bucketed_transactions(
    spark, awkward_tables, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    unbucketed = Tables(spark, awkward_tables)
    target = str(tmp_path / "the fund's books")
    row_counts = dict(
        values(plans.bucket_transactions(spark, unbucketed, target, buckets=3))
    )
    assert row_counts == {
        BOOKINGS.name: unbucketed.bookings.count(),
        LINES.name: unbucketed.lines.count(),
    }

    job = reports.reconciliation_detail
    bucketed = job(spark, Tables(spark, target, awkward_tables))
    assert (
        plan_of(job(spark, unbucketed)).count("Exchange hashpartitioning(_parent_key")
        == 2
    )
    assert plan_of(bucketed).count("Exchange hashpartitioning(_parent_key") == 0
    assert_matches_sql(bucketed, awkward_tables, expected_sql(job))
    assert not spark.catalog.listTables(pattern="tieout_*")


def test_rows_appended_to_bucketed_table_are_readable_and_bucketed_on_next_run(
    spark, awkward_tables, target
):
    lines = Tables(spark, awkward_tables).lines
    plans.bucket_transactions(spark, awkward_tables, target, buckets=2)
    Store(spark, target).append(
        LINES.name, lines.limit(1).withColumn(LINES.key, F.lit(-77).cast("long"))
    )
    assert Tables(spark, target).lines.count() == lines.count() + 1
    assert (LINES.name, lines.count() + 1) in values(
        plans.bucket_transactions(spark, awkward_tables, target, 5)
    )
    assert Tables(spark, target).lines.filter(F.col(LINES.key) == -77).count() == 1


def test_warns_when_aqe_skew_join_is_disabled(spark, awkward_tables, configure):
    configure("spark.sql.adaptive.skewJoin.enabled", "false")
    with pytest.warns(UserWarning, match="skewJoin"):
        reports.open_breaks(spark, awkward_tables)
