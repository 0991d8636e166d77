"""Tests for transaction version history: late-arriving messages, merges by other jobs and point-in-time audits."""

from datetime import date, datetime, timedelta
from random import Random

from tests.support import rows
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    expected_sql,
    values,
)
from tests.support.rows import ARRIVAL_TIME, booking, day, line, payload, result, staged
from tests.support.stops import stopped_after_writing
from tieout import history, ingest, matching, plans
from tieout.history.versions import HISTORY_TABLE, read_ledger
from tieout.ingest.strict import upsert_validated
from tieout.operators.validity import build_version_history, join_as_of
from tieout.schema import BOOKINGS, LINES, RESULTS
from tieout.sources.scratch import stage
from tieout.sources.store import Store
from tieout.sources.tables import Tables


def hour(offset: float) -> datetime:
    return ARRIVAL_TIME + timedelta(hours=offset)


def sent(
    message_id: int,
    booking_id: int,
    hour_offset: float,
    amount: object = 100,
    **changes,
) -> dict:
    return rows.message(
        message_id,
        booking_id,
        payload(amount=str(amount), **changes),
        sent_at=hour(hour_offset),
    )


def collect_versions(versions_df) -> list[tuple]:
    return values(
        versions_df.orderBy(BOOKINGS.key, "version_no"),
        BOOKINGS.key,
        "valid_from",
        "message_id",
        "amount",
    )


def test_version_history_and_as_of_join_match_brute_force(spark, tiny_tasks):
    rng = Random(1)
    states = {
        (rng.choice([0, 0, 0, 1, 2]), rng.randrange(200)): rng.choice([None, 1, 2])
        for _ in range(150)
    }
    lookups = [(rng.choice([0, 0, 1, 3]), rng.randrange(-5, 205)) for _ in range(200)]
    versions_by_key = {key: [] for key in range(4)}
    for (key, start), value in sorted(states.items()):
        if not versions_by_key[key] or versions_by_key[key][-1][1] != value:
            versions_by_key[key].append((start, value))

    def get_version_as_of(key: int, as_of: int) -> tuple:
        version_no = sum(start <= as_of for start, _ in versions_by_key[key])
        valid_to = min(
            (start for start, _ in versions_by_key[key] if start > as_of), default=None
        )
        return (
            (version_no, versions_by_key[key][version_no - 1][1], valid_to)
            if version_no
            else (None, None, None)
        )

    states_df = spark.createDataFrame(
        [(*key, value) for key, value in states.items()],
        "id int, valid_from int, value int",
    )
    versions_df = stage(build_version_history(stage(states_df), "id", ["value"]))
    joined_df = join_as_of(
        stage(spark.createDataFrame(lookups, "id int, at int")),
        versions_df,
        "id",
        "at",
        "found",
    )
    actual = values(
        joined_df, "id", "at", "found.version_no", "found.value", "found.valid_to"
    )
    assert_same_rows(
        actual, [(*lookup, *get_version_as_of(*lookup)) for lookup in lookups]
    )


def test_history_orders_late_messages_by_event_time_and_ignores_duplicates(
    spark, tables_of, target
):
    ledger = [booking(1), booking(2, amount=-5)]
    early_feed = [
        sent(1, 1, -1, 1),
        sent(2, 1, 4),
        sent(3, 3, 5, 30),
        sent(4, 3, 5, 40),
        sent(5, 1, 6, "bad"),
    ]
    late_feed = [sent(6, 1, 2, 60), sent(7, 3, 1, 70), early_feed[2]]
    source = Tables(
        spark, tables_of(internal_transactions=ledger, ledger_feed=early_feed)
    )
    initial_df = history.booking_history(spark, source, target)
    assert collect_versions(initial_df) == [
        (1, ARRIVAL_TIME, None, 100),
        (2, ARRIVAL_TIME, None, -5),
        (3, hour(5), 4, 40),
    ]

    store = Store(spark, target)
    late_source = source.replacing(
        ledger_feed=Tables(spark, tables_of(ledger_feed=late_feed))["ledger_feed"]
    )
    initial_origin = store.origin(HISTORY_TABLE)
    with stopped_after_writing(HISTORY_TABLE):
        history.booking_history(spark, late_source, target)
    full_source = tables_of(
        internal_transactions=ledger, ledger_feed=early_feed + late_feed
    )
    for _ in range(2):
        versions_df = history.booking_history(spark, late_source, target)
        assert_matches_sql(
            versions_df, full_source, expected_sql(history.booking_history)
        )
    assert collect_versions(versions_df)[:3] == [
        (1, ARRIVAL_TIME, None, 100),
        (1, hour(2), 6, 60),
        (1, hour(4), 2, 100),
    ]
    assert store.origin(HISTORY_TABLE) == initial_origin and values(
        store.read("ledger_feed_quarantine"), "message_id"
    ) == [5]
    for offset, amounts in (
        (-1, []),
        (2, [60, -5, 70]),
        (4, [100, -5, 70]),
        (99, [100, -5, 40]),
    ):
        assert (
            values(
                read_ledger(spark, target, hour(offset)).orderBy(BOOKINGS.key), "amount"
            )
            == amounts
        )


def test_jobs_that_overwrite_a_booking_preserve_its_previous_version(
    spark, tables_of, target
):
    source = tables_of(
        internal_transactions=[booking(1)],
        staged_internal_transactions=staged(booking(1, amount=20)),
        ledger_feed=[sent(1, 1, 1, 10)],
    )
    matching.resolve_breaks(spark, source, target, day(1))
    epsilon = timedelta(microseconds=1)
    expected = [
        (1, ARRIVAL_TIME, None, 100),
        (1, hour(1), 1, 10),
        (1, hour(12), None, 20),
        (1, hour(12) + epsilon, 1, 10),
    ]
    assert collect_versions(history.booking_history(spark, source, target)) == expected

    assert values(ingest.ledger_upsert(spark, source, target), "amount") == [10]
    updates_df = Tables(
        spark, tables_of(internal_transactions=[booking(1, amount=30)])
    ).bookings
    upsert_validated(updates_df, BOOKINGS.name, target, source, day(2))
    assert values(ingest.ledger_upsert(spark, source, target), "amount", "action") == [
        (30, "KEPT")
    ]
    assert collect_versions(history.booking_history(spark, source, target)) == [
        *expected,
        (1, hour(36), None, 30),
    ]

    plans.model_full_refresh(spark, source, target)
    assert (
        collect_versions(history.booking_history(spark, source, target)) == expected[:2]
    )


def test_match_audit_is_identical_before_and_after_feed_upsert(
    spark, tables_of, target
):
    cancelled = {"transaction_status": "CANCELLED"}
    feed = [
        sent(1, 2, 3, **cancelled),
        sent(2, 2, 4, 90),
        sent(3, 3, 3, 90),
        sent(4, 3, 5),
        sent(5, 4, 3),
    ]
    feed += [sent(6, 5, 2, 90), sent(7, 6, 1), sent(8, 6, 7, 90), sent(9, 7, 3)]
    source = tables_of(
        internal_transactions=[
            booking(1),
            booking(2),
            booking(3),
            booking(4, amount=90),
            booking(5),
        ],
        external_transactions=[line(key) for key in range(1, 9)],
        reconciliation_results=[
            result(key, "MATCHED", key, key, created_at=hour(2)) for key in range(1, 9)
        ],
        ledger_feed=feed,
    )
    expected = [
        (1, 1, "HOLDS", None),
        (1, 3, "OVERTURNED", hour(4)),
        (1, 3, "HOLDS", hour(3)),
        (1, 2, "MENDED", None),
        (2, 2, "WRONG", None),
        (1, 2, "OVERTURNED", hour(7)),
        (None, 1, "NOT_YET_BOOKED", None),
        (None, None, "SIDE_MISSING", None),
    ]
    ingest.ledger_upsert(spark, source, target)
    for target_dir in (None, target):
        audit_df = history.point_in_time_match_audit(spark, source, target_dir)
        assert [row[3:] for row in values(audit_df.orderBy(RESULTS.key))] == expected
    assert_matches_sql(
        audit_df, source, expected_sql(history.point_in_time_match_audit)
    )
    assert not Store(spark, target).has(RESULTS.name)


def test_line_history_includes_versions_merged_by_other_jobs(spark, tables_of, target):
    def write_delivery(*lines: dict) -> str:
        return tables_of(
            external_transactions=[line(1), line(2)],
            staged_external_transactions=staged(*lines),
        )

    matching.resolve_breaks(
        spark,
        write_delivery(line(1, amount=90), line(3, created_at=hour(5))),
        target,
        day(1),
    )
    second_delivery = write_delivery(
        line(1), line(2, created_at=hour(7)), line(3, amount=30), line(4, amount=-1)
    )
    for as_of in (day(2), day(3)):
        versions_df = history.line_history(spark, second_delivery, target, as_of)
        assert sorted(
            values(
                versions_df, LINES.key, "version_no", "valid_from", "valid_to", "amount"
            )
        ) == [
            (1, 1, ARRIVAL_TIME, hour(12), 100),
            (1, 2, hour(12), hour(36), 90),
            (1, 3, hour(36), None, 100),
            (2, 1, ARRIVAL_TIME, None, 100),
            (3, 1, hour(5), hour(36), 100),
            (3, 2, hour(36), None, 30),
        ]


def test_match_timelines_equal_hourly_brute_force_comparison(
    spark, tables_of, target, tiny_tasks
):
    rng = Random(4)
    booking_amounts = {0: 100} | {
        offset: rng.choice([90, 100]) for offset in (12, *rng.sample(range(1, 70), 30))
    }
    line_amounts = {3: 100, 12: 90, 36: 100}
    base_tables = {
        "internal_transactions": [booking(1), booking(2, " ")],
        "external_transactions": [line(1, created_at=hour(3)), line(2, " ", on=day(1))],
        "reconciliation_results": [
            result(key, "MATCHED", key, key) for key in (1, 2, 3)
        ],
        "ledger_feed": [
            sent(offset, 1, offset, amount)
            for offset, amount in booking_amounts.items()
            if offset
        ],
    }
    for day_offset, amount in ((1, 90), (2, 100)):
        source = tables_of(
            **base_tables, staged_external_transactions=staged(line(1, amount=amount))
        )
        history.line_history(spark, source, target, day(day_offset))

    transitions = []
    for now in range(3, 80):
        internal, external = (
            side[max(t for t in side if t <= now)]
            for side in (booking_amounts, line_amounts)
        )
        if not transitions or transitions[-1][1] != (internal == external):
            transitions.append((hour(now), internal == external))
    end_times = [*(start for start, _ in transitions[1:]), None]
    expected = [
        (1, *state, end, "" if state[1] else "amount")
        for state, end in zip(transitions, end_times, strict=True)
    ]
    timelines_df = history.match_timelines(spark, source, target)
    actual = values(
        timelines_df, RESULTS.key, "valid_from", "holds", "valid_to", "differing_fields"
    )
    assert len(expected) > 10
    assert_same_rows(
        actual,
        [
            *expected,
            (2, ARRIVAL_TIME, False, None, "matching_reference,settlement_date"),
        ],
    )


def test_restatements_reconcile_month_end_totals_to_current_totals(spark, tables_of):
    february_offset = 24 * 20
    january = date(2026, 1, 1)
    feed = [
        sent(1, 1, 5, 70),
        sent(2, 2, february_offset, 90),
        sent(3, 5, february_offset, 8, direction="OUT"),
    ]
    feed += [sent(4, 3, february_offset, currency_code="EUR"), sent(5, 4, 24 * 60, 1)]
    ledger = [
        *map(booking, (1, 2, 3, 4)),
        booking(6, account_id=2),
        booking(7, on=day(25), created_at=hour(february_offset)),
    ]
    source = tables_of(internal_transactions=ledger, ledger_feed=feed)
    assert sorted(
        values(history.ledger_restatements(spark, source, as_of=day(30)))
    ) == [
        (1, "EUR", january, 0, 0, 1, 1, 0, 0, 100, 100),
        (1, "USD", january, 4, 2, 2, 4, 370, 200, 82, 252),
    ]


def test_amendments_report_reverted_post_match_edits(spark, tables_of, tiny_tasks):
    edits = [
        sent(1, 1, 1, 90),
        sent(2, 1, 3, 80, trade_date="2026-01-14"),
        sent(3, 1, 4, 90),
        sent(4, 1, 5, 90),
    ]
    alternating_edits = [
        sent(10 + step, 2, step, 100 + step % 2) for step in range(1, 61)
    ]
    source = tables_of(
        internal_transactions=[booking(1), booking(2), booking(3)],
        ledger_feed=edits + alternating_edits,
        reconciliation_results=[
            result(1, "MATCHED", 1, 1, created_at=hour(1)),
            result(2, "AMOUNT_MISMATCH", 2, 2),
        ],
    )
    amendments_df = stage(history.booking_amendments(spark, source))
    booking1_df, booking2_df = (
        amendments_df.filter(f"{BOOKINGS.key} = {key}").orderBy("version_no", "field")
        for key in (1, 2)
    )
    assert values(
        booking1_df,
        "field",
        "old_value",
        "new_value",
        "affects_matching",
        "after_match",
        "undone_at",
    ) == [
        ("amount", "100.00", "90.00", True, False, None),
        ("amount", "90.00", "80.00", True, True, hour(4)),
        ("trade_date", None, "2026-01-14", False, True, hour(4)),
        ("amount", "80.00", "90.00", True, True, None),
        ("trade_date", "2026-01-14", None, False, True, None),
    ]
    assert values(booking2_df, "undone_at") == [*map(hour, range(2, 61)), None]
    assert_matches_sql(amendments_df, source, expected_sql(history.booking_amendments))
