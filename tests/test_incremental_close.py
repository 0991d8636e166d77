"""Tests that an incremental close equals a full reconciliation and leaves unaffected rows untouched."""

from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import awkward, rows
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    expected_sql,
    values,
)
from tests.support.long_history import FIRST_ID, PAIRS, with_long_history
from tests.support.plans import intermediate_frames, count_scanned_rows, rows_shuffled
from tests.support.rows import booking, day, line, result, staged
from tests.support.stops import stopped_after_writing
from tieout import ingest, matching, plans, reports
from tieout.books import MERGED_TABLES
from tieout.plans.close import SupersededCloseError
from tieout.plans.incremental import MONTHLY_SUMMARY
from tieout.plans.open_items import (
    OPEN_ITEMS,
    OPEN_ITEMS_BY_CASH,
    OpenItems,
    write_open_items,
)
from tieout.schema import RESULTS
from tieout.sources.scratch import stage
from tieout.sources.store import Store
from tieout.sources.tables import Tables
from tieout.transactions import (
    PAIR_ID_COLUMNS,
    get_all_transactions,
    bookings_to_transactions,
    outstanding,
)

FULL_RECONCILIATION_SQL = expected_sql(plans.incremental_close)


def make_overlapping_transaction(rng: Random, row_factory, key: int) -> dict:
    """Build a row with low-cardinality match keys, so changes spread via reference and cash rules but not to every row."""
    reference = rng.choice(["", *(f"R{number}" for number in range(60))])
    currency = rng.choice(["USD"] * 9 + ["EUR"])
    return row_factory(
        key, reference, rng.randrange(25), day(rng.randrange(2)), currency_code=currency
    )


def snapshot_tables(spark, target: str) -> dict[str, list[dict]]:
    return {
        table.name: Tables(spark, target)[table.name].toArrow().to_pylist()
        for table in MERGED_TABLES
    }


def test_successive_deliveries_match_full_reconciliation(spark, tables_of, target):
    rng = Random(3)
    bookings = [make_overlapping_transaction(rng, booking, key) for key in range(200)]
    matching_lines = [
        line(key, row["matching_reference"], row["amount"])
        for key, row in enumerate(bookings[:90])
    ]
    snapshot = {
        "internal_transactions": bookings,
        "external_transactions": matching_lines
        + [make_overlapping_transaction(rng, line, key) for key in range(90, 200)],
    }
    source = tables_of(**snapshot)
    for _ in range(3):
        delivery = {
            f"staged_{name}": staged(
                *(
                    make_overlapping_transaction(rng, row_factory, rng.randrange(230))
                    for _ in range(9)
                )
            )
            for name, row_factory in (
                ("internal_transactions", booking),
                ("external_transactions", line),
            )
        }
        changes_df = plans.incremental_close(
            spark, source, target, delivery=tables_of(**delivery)
        )
        assert changes_df.count() > 20
        assert_matches_sql(
            changes_df, tables_of(**snapshot, **delivery), FULL_RECONCILIATION_SQL
        )
        snapshot = snapshot_tables(spark, target)
        summary_df = Store(spark, target).read(MONTHLY_SUMMARY)
        assert_matches_sql(
            summary_df, tables_of(**snapshot), expected_sql(reports.monthly_summary)
        )

    store = Store(spark, target)
    tables = Tables(spark, target)
    outstanding_df = outstanding(get_all_transactions(tables), tables.results)
    assert_same_rows(
        store.read(OPEN_ITEMS).select(*outstanding_df.columns).collect(),
        outstanding_df.collect(),
    )
    by_cash_df = store.read(OPEN_ITEMS_BY_CASH)
    assert_same_rows(
        by_cash_df.collect(),
        store.read(OPEN_ITEMS).select(*by_cash_df.columns).collect(),
    )
    ids = [
        values(store.read(name), RESULTS.key)
        for name in (RESULTS.name, "replaced_results", "overturned_results")
    ]
    assert all(ids) and len(set().union(*ids)) == sum(map(len, ids))
    compared_cols = (
        *PAIR_ID_COLUMNS,
        "exception_type_id",
        "break_status",
        "break_open_date",
        "amount_difference",
    )
    incremental_results = values(tables.results, *compared_cols)
    plans.period_close(spark, source, target)
    assert_same_rows(
        values(Tables(spark, target).results, *compared_cols), incremental_results
    )


def test_rewrites_only_changed_results_and_interrupted_run_commits_nothing(
    spark, tables_of, target
):
    source = tables_of(
        internal_transactions=[
            booking(1, "A", 1),
            booking(2, "B", 2),
            booking(3, "C", 3),
            booking(4, "B", 4),
        ],
        external_transactions=[line(1, "A", 1)],
        reconciliation_results=[
            result(
                1,
                "UNMATCHED_INTERNAL",
                4,
                None,
                break_status="ESCALATED",
                notes="chased",
            )
        ],
        staged_external_transactions=staged(line(2, "B", 2), line(9, amount=-1)),
    )
    plans.period_close(spark, source, target, day(20))
    store = Store(spark, target)
    table_names = store.names()
    initial_df = Tables(spark, target).results
    (matched_file,) = values(
        initial_df.filter("match_status = 'MATCHED'"), "_metadata.file_name"
    )
    with stopped_after_writing(RESULTS.name):
        plans.incremental_close(spark, source, target, day(21))
    assert store.names() == table_names and store.paths(RESULTS.name) == [
        store.origin(RESULTS.name)
    ]

    changes_df = plans.incremental_close(spark, source, target, day(21))
    expected = [(2, None, "UNMATCHED_INTERNAL", 1, 0), (2, 2, "MATCHED", 0, 1)]
    assert_same_rows(
        values(
            changes_df,
            *PAIR_ID_COLUMNS,
            "exception_code",
            "count_before",
            "count_after",
        ),
        expected,
    )
    updated_df = Tables(spark, target).results
    unaffected_filter = "internal_transaction_id <> 2"
    assert_same_rows(
        updated_df.filter(unaffected_filter).collect(),
        initial_df.filter(unaffected_filter).collect(),
    )
    assert matched_file in (Path(file).name for file in updated_df.inputFiles())

    assert plans.incremental_close(spark, source, target, day(21)).collect() == []
    assert_same_rows(Tables(spark, target).results.collect(), updated_df.collect())
    assert store.read("staged_external_transactions_quarantine").count() == 1
    with pytest.raises(SupersededCloseError):
        plans.incremental_close(spark, source, target, day(20))


def test_change_in_large_account_scans_few_rows_and_rewrites_few_files(
    spark, tables_of, target, configure
):
    configure("parquet.page.row.count.limit", 100)
    configure("spark.sql.files.maxRecordsPerFile", 2_000)
    template_df = Tables(spark, tables_of(internal_transactions=[booking(0)])).bookings
    key = F.col("internal_transaction_id")
    bookings_df = template_df.withColumn(
        "internal_transaction_id", F.expr("explode(sequence(0L, 29999L))")
    )
    backlog_df = bookings_to_transactions(
        bookings_df.withColumns(
            {"matching_reference": F.hex(key % 15_000), "amount": key % 10_000}
        )
    )
    store = Store(spark, target)
    changed_df = stage(backlog_df.filter("transaction_id = 7"))
    write_open_items(store, backlog_df)

    open_items = OpenItems.after(store, changed_df, changed_df)
    lookup_dfs = []
    with intermediate_frames(type(backlog_df), lookup_dfs):
        same_reference_df = open_items.sharing("reference", open_items.stale)
        same_cash_df = open_items.sharing("cash", same_reference_df)
    assert sorted(values(same_cash_df, "transaction_id")) == list(
        range(7, 30_000, 5_000)
    )
    files_by_table = {
        name: set(store.read(name).inputFiles())
        for name in (OPEN_ITEMS, OPEN_ITEMS_BY_CASH)
    }
    open_items.update(same_reference_df, "next")
    configure("spark.sql.adaptive.enabled", "false")
    for lookup_df, (name, files_before) in zip(
        lookup_dfs, files_by_table.items(), strict=True
    ):
        assert count_scanned_rows(lookup_df, name) <= 500
        assert (
            store.read(name).count() == 29_998
            and len(files_before - set(store.read(name).inputFiles())) <= 2
        )


def test_delivery_does_not_shuffle_unaffected_rows(spark, tables_of, target, configure):
    corrections = staged(booking(FIRST_ID, f"{FIRST_ID:X}", 7))
    source = with_long_history(
        spark, tables_of, staged_internal_transactions=corrections
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    with intermediate_frames(type(source.results), intermediate_dfs := []):
        changes_df = plans.incremental_close(spark, source, target)
    expected = [("AMOUNT_MISMATCH", 0, 1), ("MATCHED", 1, 0)]
    assert (
        sorted(values(changes_df, "exception_code", "count_before", "count_after"))
        == expected
    )
    assert Tables(spark, target).results.count() == PAIRS
    configure("spark.sql.adaptive.enabled", "false")
    assert sum(map(rows_shuffled, intermediate_dfs)) < PAIRS / 10


def test_reconciles_rows_upserted_by_other_jobs_since_last_close(
    spark, tables_of, target
):
    source = tables_of(
        internal_transactions=[booking(1), booking(2, "B", 2)],
        external_transactions=[line(1)],
        ledger_feed=[rows.message(1, 1, rows.payload(amount="90"))],
    )
    plans.period_close(spark, source, target)
    ingest.ledger_upsert(spark, source, target)
    changes = values(
        plans.incremental_close(spark, source, target),
        "exception_code",
        "count_before",
        "count_after",
    )
    assert sorted(changes) == [("AMOUNT_MISMATCH", 0, 1), ("MATCHED", 1, 0)]


def test_small_delivery_on_edge_case_tables_with_broadcast_disabled(
    spark, tmp_path, configure
):
    configure("spark.tieout.broadcastBytes", -1)
    tables = awkward.tables(seed=2)
    small_delivery = {
        name: staged_rows[:12]
        for name, staged_rows in tables.items()
        if name.startswith("staged")
    }
    source = rows.write_tables(tmp_path, tables | small_delivery)
    assert_matches_sql(
        plans.incremental_close(spark, source), source, FULL_RECONCILIATION_SQL
    )


def test_monthly_summary_updates_incrementally_unless_another_job_changed_results(
    spark, tables_of, target
):
    runs = [rows.run(1, day(0), day(9)), rows.run(2, day(20), day(29))]
    ledger = [booking(1, "A", 1), booking(2, "B", 2, day(20))]
    source = tables_of(reconciliation_runs=runs, internal_transactions=ledger)

    def close_and_summarize(**delivery) -> list[tuple]:
        plans.incremental_close(spark, source, target, delivery=tables_of(**delivery))
        summary_df = Store(spark, target).read(MONTHLY_SUMMARY)
        assert_same_rows(
            summary_df.collect(),
            reports.monthly_summary(spark, Tables(spark, target, source)).collect(),
        )
        return values(
            summary_df,
            "total_results",
            "closed_break_count",
            "reconciliation_accuracy_pct",
        )

    assert close_and_summarize() == [(1, 0, 0), (1, 0, 0)]
    redated_bookings = staged(booking(2, "B", 2))
    new_lines = staged(line(1, "A", 1))
    with patch(
        "tieout.plans.incremental.monthly_summary",
        side_effect=AssertionError("all results were counted"),
    ):
        assert close_and_summarize(
            staged_internal_transactions=redated_bookings,
            staged_external_transactions=new_lines,
        ) == [(2, 0, 50)]
    (open_break_id,) = values(
        Tables(spark, target).results.filter("break_status = 'OPEN'"), RESULTS.key
    )
    matching.apply_adjustments(
        spark,
        tables_of(manual_adjustments=[rows.adjustment(1, open_break_id, day(40))]),
        target,
    )
    assert close_and_summarize() == [(2, 1, 50)]
