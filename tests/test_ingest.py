"""Tests for feed ingestion and the model full refresh. The malformed values are synthetic."""

from datetime import timedelta

from tests.support import rows
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_query,
    values,
)
from tests.support.rows import ARRIVAL_TIME, booking, feed_line, line, message, payload
from tests.support.stops import stopped_after_writing
from tieout import ingest, plans
from tieout.ingest.expected_sql import VALID_FEED_LINES
from tieout.schema import BOOKINGS, LINES
from tieout.sources.store import Store
from tieout.sources.tables import Tables


def test_ledger_feed_load_deduplicates_and_quarantines_invalid_messages_with_reasons(
    spark, tables_of, target
):
    feed = [
        message(1, 1, payload(transaction_reference="OLD#TXN-2026-5")),
        message(2, 1, payload(source_system=None)),
        message(3, 2, "timeout"),
        message(4, 2, payload(amount="-1", booking_date="2026-02-30"), account_id=99),
    ]
    ingest.ledger_feed_load(spark, tables_of(ledger_feed=feed * 2), target)
    loaded_df = ingest.ledger_feed_load(
        spark, tables_of(ledger_feed=[*feed, message(5, 1, payload())]), target
    )
    expected = [(1, "TXN-2026-5", "LEDGER"), (5, "R", "LEDGER")]
    assert (
        sorted(values(loaded_df, "message_id", "matching_reference", "source_system"))
        == expected
    )
    quarantine_df = (
        Store(spark, target).read("ledger_feed_quarantine").orderBy("message_id")
    )
    assert values(quarantine_df, "payload", "reasons") == [
        (feed[1]["payload"], "source_system: MISSING"),
        ("timeout", "payload: NOT_A_JSON_OBJECT"),
        (
            feed[3]["payload"],
            "booking_date: BAD_DATE; chk_internal_transactions_amount: FAILED; account_id: UNKNOWN",
        ),
    ]


def test_ledger_upsert_keeps_latest_valid_version_and_is_idempotent(
    spark, tables_of, target
):
    earlier = ARRIVAL_TIME - timedelta(seconds=1)
    later = ARRIVAL_TIME + timedelta(days=1)
    source = tables_of(
        internal_transactions=[
            booking(1, trade_date=rows.BASE_DATE),
            booking(2),
            booking(3, amount=-5),
        ],
        ledger_feed=[
            message(1, 1, payload(amount="1")),
            message(2, 1, payload(amount="2")),
            message(3, 1, payload(amount="bad"), sent_at=later),
            message(4, 2, payload(amount="4"), sent_at=earlier),
            message(5, 4, payload(amount="5"), sent_at=later),
        ],
    )
    merged_df = ingest.ledger_upsert(spark, source, target)
    assert values(
        merged_df.orderBy(BOOKINGS.key), "amount", "trade_date", "created_at", "action"
    ) == [
        (2, None, ARRIVAL_TIME, "UPDATED"),
        (100, None, ARRIVAL_TIME, "KEPT"),
        (-5, None, ARRIVAL_TIME, "KEPT"),
        (5, None, later, "INSERTED"),
    ]
    rerun_df = ingest.ledger_upsert(spark, source, target)
    assert_same_rows(
        rerun_df.drop("action").collect(), merged_df.drop("action").collect()
    )


def test_statement_feed_load_appends_valid_lines_with_new_ids(
    spark, awkward_tables, target
):
    loaded_df = ingest.statement_feed_load(spark, awkward_tables, target)
    assert_matches_sql(loaded_df.drop(LINES.key), awkward_tables, VALID_FEED_LINES)
    existing_df = Tables(spark, awkward_tables).lines
    new_ids = values(loaded_df, LINES.key)
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max(
        values(existing_df, LINES.key)
    )
    assert_same_rows(
        Tables(spark, target).lines.collect(),
        existing_df.union(loaded_df.drop("feed_line_id")).collect(),
    )
    quarantined_ids_df = (
        Store(spark, target).read("statement_feed_quarantine").select("feed_line_id")
    )
    assert_same_rows(
        quarantined_ids_df.union(loaded_df.select("feed_line_id")).collect(),
        run_query(awkward_tables, "SELECT DISTINCT feed_line_id FROM statement_feed"),
    )


def test_interrupted_or_repeated_load_adds_no_duplicates_and_keeps_ids_stable(
    spark, tables_of, target
):
    first_batch = tables_of(
        external_transactions=[line(50)],
        statement_feed=[feed_line(7), feed_line(8, amount="")],
    )
    with stopped_after_writing(LINES.name):
        ingest.statement_feed_load(spark, first_batch, target)
    ingest.statement_feed_load(spark, first_batch, target)
    second_batch = tables_of(
        statement_feed=[feed_line(3), feed_line(7), feed_line(8, amount="")]
    )
    loaded_df = ingest.statement_feed_load(spark, second_batch, target)
    assert sorted(values(loaded_df, "feed_line_id", LINES.key)) == [(3, 52), (7, 51)]
    assert values(
        Store(spark, target).read("statement_feed_quarantine"), "reasons"
    ) == ["amount: BAD_AMOUNT"]


def test_full_refresh_cascades_rejections_fills_defaults_and_overwrites_interrupted_run(
    spark, tables_of, target
):
    with stopped_after_writing(BOOKINGS.name):
        plans.model_full_refresh(
            spark, tables_of(internal_transactions=[booking(99)]), target
        )
    tables = Tables(
        spark,
        tables_of(
            funds=[rows.fund(1), rows.fund(2, fund_code="x" * 51, base_currency="XTS")],
            internal_transactions=[
                booking(1, source_system="DESK"),
                booking(2, account_id=2),
            ],
            reconciliation_results=[
                rows.result(key, "UNMATCHED_INTERNAL", key, None) for key in (1, 2)
            ],
            manual_adjustments=[rows.adjustment(1, 2)],
        ),
    )
    source_missing_cols = tables.replacing(
        internal_transactions=tables.bookings.drop("source_system", "created_at")
    )
    counts = {
        name: tuple(rest)
        for name, *rest in plans.model_full_refresh(
            spark, source_missing_cols, target
        ).collect()
    }
    assert counts["funds"] == (2, 1, 1, 0)
    assert (
        counts["accounts"]
        == counts[BOOKINGS.name]
        == counts["reconciliation_results"]
        == (2, 1, 0, 1)
    )
    assert counts["manual_adjustments"] == (1, 0, 0, 1)
    stored_df = Tables(spark, target).bookings.filter("created_at IS NOT NULL")
    assert values(stored_df, BOOKINGS.key, "source_system") == [(1, "LEDGER")]
    assert values(
        Store(spark, target).read("funds_quarantine"), "rejected_as", "reasons"
    ) == [("INVALID", "fund_code: TOO_LONG; base_currency: UNKNOWN")]
