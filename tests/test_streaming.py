"""Test that streaming jobs converge to the batch result regardless of arrival order or restarts."""

from datetime import datetime
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest

from tests.support import awkward, rows
from tests.support.compare import assert_matches_sql, expected_sql, values
from tests.support.plans import count_scanned_rows
from tests.support.stops import stopped_after_writing
from tieout import ingest, streaming
from tieout.schema import (
    ADJUSTMENTS,
    BOOKINGS,
    LEDGER_FEED,
    LINES,
    STATEMENT_FEED,
    TABLES,
)
from tieout.sources.csv_files import csv_writer
from tieout.sources.store import Store, source_file_column
from tieout.sources.tables import Tables
from tieout.streaming.overdue import SHARED_REFERENCE_BOOKINGS
from tieout.streaming.runner import BATCH_BYTES_SETTING, SourceReplacedError
from tieout.streaming.sinks import UpsertTable, keep_latest

STREAMED_TABLES = {
    table.name for table in (BOOKINGS, LINES, ADJUSTMENTS, LEDGER_FEED, STATEMENT_FEED)
}
OUTPUT_TABLE_BY_JOB = {
    streaming.stream_statement_intake: "accepted_lines",
    streaming.stream_ledger_state: "current_booking_versions",
    streaming.stream_exact_match: "exact_pairs_arrivals",
    streaming.stream_overdue_bookings: "overdue_alerts",
    streaming.stream_duplicate_alerts: "duplicate_alerts",
    streaming.stream_break_closure: "break_statuses",
    streaming.stream_daily_control_totals: "daily_control_totals",
}


def write_input_files(
    folder: Path, tables: dict[str, list[dict]], *file_indexes: int
) -> str:
    """Split each streamed table into three files and write the selected ones; write static tables in full."""
    for name, table_rows in tables.items():
        if name not in STREAMED_TABLES:
            rows.write_file(folder / f"{name}.parquet", name, table_rows)
            continue
        shuffled = Random(0).sample(table_rows, len(table_rows))
        for index in file_indexes:
            rows.write_file(
                folder / f"{name}.parquet" / f"{index}.parquet",
                name,
                shuffled[index::3],
            )
    return str(folder)


@pytest.mark.parametrize("job", OUTPUT_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_stream_resumes_after_interruption_and_ingests_new_files(
    spark, tmp_path, target, job
):
    tables = awkward.tables(seed=5)
    source = write_input_files(tmp_path / "landing", tables, 0, 1)
    with stopped_after_writing(OUTPUT_TABLE_BY_JOB[job], times=2):
        job(spark, source, target)
    write_input_files(tmp_path / "landing", tables, 2)
    assert_matches_sql(job(spark, source, target), source, expected_sql(job))


def test_single_file_is_replayed_in_micro_batches_exactly_once(
    spark, tables_of, target
):
    # The malformed payload is synthetic test data.
    feed = [
        rows.message(key, 1, "timeout" if key == 3 else rows.payload())
        for key in (1, 2, 3, 1)
    ]
    source = tables_of(ledger_feed=feed)
    streaming.stream_ledger_state(spark, source, target, batches=4)
    store = Store(spark, target)
    assert len(store.paths("current_booking_versions")) == 4
    assert values(
        streaming.stream_ledger_state(spark, source, target),
        "message_id",
        "version_count",
    ) == [(2, 2)]
    assert values(store.read("unreadable_messages"), "message_id", "payload") == [
        (3, "timeout")
    ]


def test_hot_key_is_deduplicated_across_multiple_partitions(spark, tmp_path, target):
    for index in range(8):
        feed = [rows.message(key, 1, rows.payload()) for key in (*[100] * 50, index)]
        rows.write_file(
            tmp_path / f"{LEDGER_FEED.name}.parquet" / f"{index}.parquet",
            LEDGER_FEED.name,
            feed,
        )
    state = streaming.stream_ledger_state(spark, str(tmp_path), target, batches=1)
    assert values(state, "message_id", "version_count") == [(100, 9)]
    salted_state = spark.read.load(
        f"{target}/_progress/ledger_state", "statestore", operatorId=1
    )
    assert (
        len(set(values(salted_state.filter("key.message_id = 100"), "partition_id")))
        > 1
    )


def test_stream_can_start_with_empty_source(spark, tmp_path, target):
    tables = awkward.tables(seed=6)
    source = write_input_files(tmp_path / "landing", tables)
    for name in STREAMED_TABLES:
        Path(source, f"{name}.parquet").mkdir()
    job = streaming.stream_daily_control_totals
    assert job(spark, source, target).collect() == []
    write_input_files(tmp_path / "landing", tables, 0, 1, 2)
    assert_matches_sql(job(spark, source, target, batches=1), source, expected_sql(job))


def test_compaction_preserves_rows_and_ignores_replayed_batches(spark, target):
    store = Store(spark, target)
    table = UpsertTable("latest", keep_latest(["id"], ["batch"]), fold_every=2)
    for batch_id in (1, 2, 2, 3, 3):
        table.upsert(
            store,
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS batch"
            ),
            batch_id,
        )
    assert sorted(values(table.read(store))) == [(1, 1), (2, 2), (3, 3), (4, 3)]
    assert len(store.paths("latest")) == 2


def test_compaction_is_tiered(spark, target):
    store = Store(spark, target)
    table = UpsertTable("log", lambda df: df, fold_every=2)
    for batch_id in range(1, 8):
        table.upsert(
            store, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert [
        sorted(values(spark.read.parquet(path))) for path in store.paths("log")
    ] == [[1, 2, 3, 4], [5, 6], [7]]


@pytest.fixture
def copies(spark, tables_of):
    """Return a factory that builds duplicates of one statement line with the given IDs."""
    return lambda *ids: Tables(
        spark, tables_of(external_transactions=[rows.line(key) for key in ids])
    ).lines


def collect_duplicate_alerts(spark, source, target) -> list[tuple]:
    return sorted(
        values(
            streaming.stream_duplicate_alerts(spark, source, target, batches=1),
            LINES.key,
            "copy_no",
        )
    )


@pytest.mark.parametrize("kind", ["store", "csv", "json", "orc"])
def test_ingests_rows_appended_between_runs(spark, tmp_path, target, copies, kind):
    source = str(tmp_path / "source")

    def append_lines(lines):
        if kind == "store":
            Store(spark, source).append(LINES.name, lines)
        else:
            writer = (
                csv_writer(lines.select(*sorted(lines.columns)))
                if kind == "csv"
                else lines.write.format(kind)
            )
            writer.save(f"{source}/{LINES.name}.{kind}", mode="append")

    append_lines(copies(2, 3))
    assert collect_duplicate_alerts(spark, source, target) == [(3, 2)]
    append_lines(copies(1, 4))
    assert collect_duplicate_alerts(spark, source, target) == [(2, 2), (3, 3), (4, 4)]


def test_stream_started_on_single_file_ingests_lines_loaded_from_feed(
    spark, tables_of, tmp_path, target
):
    source = tables_of(
        external_transactions=[rows.line(1), rows.line(2)],
        statement_feed=[rows.feed_line(7)],
    )
    tables = Tables(spark, tmp_path / "books", source)
    assert collect_duplicate_alerts(spark, tables, target) == [(2, 2)]
    ingest.statement_feed_load(spark, source, str(tmp_path / "books"))
    assert collect_duplicate_alerts(spark, tables, target) == [(2, 2), (3, 3)]


def test_replaced_source_raises_error(spark, tmp_path, target, copies):
    source = Store(spark, str(tmp_path / "source"))
    source.replace(LINES.name, copies(1, 2))
    collect_duplicate_alerts(spark, source.folder, target)
    source.replace(LINES.name, copies(1, 2, 3))
    with pytest.raises(SourceReplacedError):
        collect_duplicate_alerts(spark, source.folder, target)

    collect_duplicate_alerts(
        spark, Tables(spark, external_transactions=copies(1, 2)), f"{target}-replayed"
    )
    with pytest.raises(SourceReplacedError):
        collect_duplicate_alerts(
            spark,
            Tables(spark, external_transactions=copies(2, 3)),
            f"{target}-replayed",
        )


def test_micro_batch_prunes_history_scan_to_its_keys(
    spark, tmp_path, target, configure
):
    configure("parquet.page.row.count.limit", 100)
    configure(BATCH_BYTES_SETTING, 1)
    for index in range(9):
        lines = [
            rows.line(1_000 * index + key, f"R{key}", on=rows.day(index))
            for key in range(1_000)
        ]
        late_duplicate = rows.line(-1 - index, f"R{index}", on=rows.day(0))
        rows.write_file(
            tmp_path / f"{LINES.name}.parquet" / f"{index}.parquet",
            LINES.name,
            [*lines, late_duplicate],
        )
    with patch.object(
        UpsertTable, "upsert", autospec=True, side_effect=UpsertTable.upsert
    ) as upsert_spy:
        assert collect_duplicate_alerts(spark, str(tmp_path), target) == [
            (index, 2) for index in range(9)
        ]
    *_, last_changes, batch_id = upsert_spy.call_args.args
    configure("spark.sql.adaptive.enabled", "false")
    assert batch_id == 9 and count_scanned_rows(last_changes, "arrivals") < 1_500


def test_patched_table_is_streamed_in_place_until_patched_again(
    spark, tmp_path, target, copies
):
    source = Store(spark, str(tmp_path / "source"))

    def replace_line(old_id: int, new_id: int) -> None:
        files = values(
            source.read(LINES.name)
            .filter(f"{LINES.key} = {old_id}")
            .select(source_file_column())
        )
        source.patch(LINES.name, files, copies(new_id))

    source.replace(LINES.name, copies(1).union(copies(2)).union(copies(3)))
    replace_line(2, 4)
    assert collect_duplicate_alerts(spark, source.folder, target) == [(3, 2), (4, 3)]
    replace_line(3, 5)
    with pytest.raises(SourceReplacedError):
        collect_duplicate_alerts(spark, source.folder, target)


def test_overdue_state_retains_only_unconfirmed_bookings_with_shared_references(
    spark, tmp_path, target, configure
):
    configure(BATCH_BYTES_SETTING, 1)
    source = write_input_files(tmp_path, {name: [] for name in TABLES}, 0)
    late_timestamp = datetime(2026, 3, 1)
    batches = [
        (
            [
                rows.booking(1, "alone"),
                rows.booking(-2, "both"),
                rows.booking(3, "never"),
            ],
            [rows.line(1, "early")],
        ),
        (
            [rows.booking(4, "both"), rows.booking(5, "early")],
            [rows.line(2, "both", created_at=late_timestamp)],
        ),
        (
            [rows.booking(6, "never")],
            [rows.line(3, "alone", created_at=late_timestamp), rows.line(4, "both")],
        ),
    ]
    for index, batch in enumerate(batches):
        for table, table_rows in zip((BOOKINGS, LINES), batch, strict=True):
            rows.write_file(
                tmp_path / f"{table.name}.parquet" / f"{index}.parquet",
                table.name,
                table_rows,
            )
    overdue_df = streaming.stream_overdue_bookings(spark, source, target)
    assert dict(values(overdue_df, BOOKINGS.key, "alert_state")) == {
        1: "CONFIRMED_LATE",
        3: "WAITING",
        6: "WAITING",
    }
    assert sorted(
        values(SHARED_REFERENCE_BOOKINGS.read(Store(spark, target)), "transaction_id")
    ) == [3, 6]


@pytest.mark.parametrize(
    ("job", "output", "written"),
    [
        (streaming.stream_exact_match, "exact_pairs", [30, 1, 4]),
        (streaming.stream_duplicate_alerts, "duplicate_alerts", [29, 1, 4]),
    ],
)
def test_micro_batch_writes_only_changed_rows(
    spark, tmp_path, target, tiny_tasks, job, output, written
):
    ledger = {BOOKINGS.name: [rows.booking(key) for key in range(120)]}
    source = write_input_files(
        tmp_path / "landing", {name: [] for name in TABLES} | ledger, 0
    )
    for index, ids in enumerate([range(0, 60, 2), [99], [55]]):
        rows.write_file(
            Path(source, f"{LINES.name}.parquet/{index}.parquet"),
            LINES.name,
            list(map(rows.line, ids)),
        )
        result = job(spark, source, target, batches=1)
    assert_matches_sql(result, source, expected_sql(job))
    assert (
        values(
            Store(spark, target).read(output).groupBy("batch").count().orderBy("batch"),
            "count",
        )
        == written
    )
