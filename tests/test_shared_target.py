"""Jobs that write the same tables take turns on one target without losing or repeating rows."""

from concurrent.futures import ThreadPoolExecutor
from itertools import permutations

import pytest

from tests.support import rows
from tests.support.compare import values
from tieout import ingest, matching, plans
from tieout.schema import BOOKINGS, LINES
from tieout.sources.store import Store
from tieout.sources.tables import Tables


@pytest.mark.parametrize(
    ("rewrite", "reference"),
    [(matching.resolve_breaks, "CORRECTED"), (plans.bucket_transactions, None)],
)
def test_lines_from_the_feed_are_not_loaded_again_after_a_rewrite(
    spark, tables_of, target, rewrite, reference
):
    source = tables_of(
        external_transactions=[rows.line(1)],
        statement_feed=[rows.feed_line(7), rows.feed_line(8)],
        staged_external_transactions=rows.staged(rows.line(3, "CORRECTED")),
    )
    ingest.statement_feed_load(spark, source, target)
    rewrite(spark, source, target)
    loaded = ingest.statement_feed_load(spark, source, target)

    assert sorted(values(loaded, "feed_line_id", LINES.key)) == [(7, 2), (8, 3)]
    references = dict(
        values(Tables(spark, target).lines, LINES.key, "matching_reference")
    )
    assert sorted(references) == [1, 2, 3] and references[3] == (
        reference or references[2]
    )


def test_an_overturned_match_ends_as_a_break_in_every_order_of_jobs(
    spark, tables_of, tmp_path
):
    source = tables_of(
        internal_transactions=[rows.booking(key, f"R{key}") for key in (1, 2, 3)],
        external_transactions=[rows.line(key, f"R{key}") for key in (1, 2, 3)],
        reconciliation_results=[
            rows.result(key, "MATCHED", key, key) for key in (1, 3)
        ],
        ledger_feed=[
            rows.message(
                key, key, rows.payload(amount="90", matching_reference=f"R{key}")
            )
            for key in (1, 2)
        ],
    )

    def outcome(jobs) -> tuple[bool, list]:
        target = str(tmp_path / "-".join(job.__name__ for job in jobs))
        returned = {job: job(spark, source, target) for job in jobs}
        results = Tables(spark, target).results.orderBy(BOOKINGS.key)
        was_reported = 1 in values(
            returned[matching.reopen_changed_matches], "overturned_result_id"
        )
        return was_reported, values(
            results, BOOKINGS.key, "match_status", "break_status"
        )

    orders = list(
        permutations(
            [ingest.ledger_upsert, matching.reopen_changed_matches, plans.period_close]
        )
    )
    expected = [
        (1, "MISMATCH", "OPEN"),
        (2, "MISMATCH", "OPEN"),
        (3, "MATCHED", "NOT_APPLICABLE"),
    ]
    with ThreadPoolExecutor(len(orders)) as pool:
        assert list(pool.map(outcome, orders)) == [(True, expected)] * len(orders)


def test_matches_that_staged_corrections_have_made_untrue_are_reopened(
    spark, tables_of, target
):
    source = tables_of(
        internal_transactions=[
            rows.booking(1),
            rows.booking(2),
            rows.booking(3, amount=90),
        ],
        external_transactions=[rows.line(key) for key in (1, 2, 3)],
        reconciliation_results=[
            rows.result(key, "MATCHED", key, key) for key in (1, 2, 3)
        ],
        staged_internal_transactions=rows.staged(
            rows.booking(2, amount=90), rows.booking(3)
        ),
        staged_external_transactions=rows.staged(
            *(rows.line(key, amount=90) for key in (1, 2, 3))
        ),
    )
    matching.resolve_breaks(spark, source, target)
    reopened = matching.reopen_changed_matches(spark, source, target)
    assert values(
        reopened, "overturned_result_id", "message_id", "amount_difference"
    ) == [(1, None, 10)]
    plans.period_close(spark, source, target)
    assert matching.reopen_changed_matches(spark, source, target).collect() == []


def test_a_staged_row_is_taken_once_whatever_else_changes(spark, tables_of, target):
    delivered = [rows.booking(1, amount=50), rows.booking(2, account_id=3)]
    books = {
        "internal_transactions": [rows.booking(1)],
        "ledger_feed": [rows.message(1, 1, rows.payload(amount="70"))],
    }
    source = tables_of(**books, staged_internal_transactions=rows.staged(*delivered))
    matching.resolve_breaks(spark, source, target)
    ingest.ledger_upsert(spark, source, target)

    more = rows.staged(
        *delivered, rows.booking(4, amount=4), rows.booking(5, amount=-5)
    )
    grown = tables_of(
        **books,
        accounts=[rows.account(1), rows.account(3)],
        staged_internal_transactions=more,
    )
    plans.break_lifecycle(spark, grown, target)
    assert sorted(values(Tables(spark, target).bookings, BOOKINGS.key, "amount")) == [
        (1, 70),
        (4, 4),
    ]
    assert sorted(
        values(
            Store(spark, target).read("staged_internal_transactions_quarantine"),
            BOOKINGS.key,
        )
    ) == [2, 5]
