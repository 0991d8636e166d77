"""Tests that compare the pairing, clustering and netting jobs with brute-force reference implementations."""

from collections import Counter
from itertools import chain, combinations, product
from operator import attrgetter
from random import Random
from unittest.mock import patch

import pytest

from tests.support import brute_force, rows
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    expected_sql,
    run_query,
    values,
)
from tests.support.rows import booking, day, line
from tieout import codes, investigation
from tieout.investigation import pairing
from tieout.session import TASK_ROWS_SETTING
from tieout.sources.store import Store
from tieout.sql_terms import UNMATCHED_REFERENCE_TRANSACTIONS, outstanding
from tieout.transactions import PAIR_ID_COLUMNS


@pytest.fixture(scope="module")
def standing_orders(tmp_path_factory) -> str:
    """Write unmatched transactions for one account, with few distinct amounts and IDs uncorrelated with dates."""
    rng = Random(3)

    def generate_orders(row_factory, prefix: str, peak_days: range) -> list[dict]:
        weighted_days = [*peak_days] * 6 + [*range(30)]
        return [
            row_factory(
                key,
                f"{prefix}{key}",
                rng.choice([100, 100, 100, "100.40", 101, 200, 300]),
                day(rng.choice(weighted_days)),
                transaction_type=rng.choice(codes.TRANSACTION_TYPES[:4]),
                direction=rng.choice(["IN", "IN", "IN", "OUT"]),
            )
            for key in rng.sample(range(1_000), 300)
        ]

    tables = {
        "internal_transactions": generate_orders(booking, "B", range(0, 20, 2)),
        "external_transactions": generate_orders(line, "L", range(1, 20, 3)),
    }
    return rows.write_tables(tmp_path_factory.mktemp("orders"), tables)


@pytest.fixture
def source(request, data_dir, configure) -> str:
    """Return the sample tables, or a fixture's tables with the task row limit lowered so large groups are hot keys."""
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    configure(TASK_ROWS_SETTING, 12)
    return request.getfixturevalue(request.param)


def on(*sources: str):
    return pytest.mark.parametrize("source", sources, indirect=True)


def candidate_pairs(bookings: list, lines: list) -> list[tuple]:
    pairs = brute_force.pairs_by_key(
        bookings,
        lines,
        attrgetter("account_id", "currency_code", "direction", "amount"),
    )
    return [
        (gap, internal, external)
        for internal, external in pairs
        if (gap := abs(internal.dated - external.dated).days) <= 3
    ]


def assert_greedy_pairing(spark, source: str) -> None:
    paired, expected = set(), []
    for gap, internal, external in sorted(
        candidate_pairs(*brute_force.sides(source, UNMATCHED_REFERENCE_TRANSACTIONS))
    ):
        if not paired & {internal, external}:
            paired |= {internal, external}
            expected.append(
                (internal.id, external.id, internal.account_id, internal.amount, gap)
            )
    assert {row[-1] for row in expected} == {0, 1, 2, 3}
    assert_same_rows(
        investigation.nearest_date_pairing(spark, source).collect(), expected
    )


@on("sample", "standing_orders")
def test_nearest_date_pairing_matches_greedy_reference(spark, source):
    assert_greedy_pairing(spark, source)


def test_oversized_chain_is_paired_in_blocks_and_small_chains_in_one_pass(
    spark, tables_of, tiny_tasks
):
    rng = Random(8)
    bookings = [
        booking(key, "", on=day(rng.choice([0, 0, 2, 4, 8, 9, 13])))
        for key in range(90)
    ]
    lines = [
        line(key, "", on=day(rng.choice([1, 3, 3, 5, 7, 9, 11]))) for key in range(90)
    ]
    source = tables_of(
        internal_transactions=[*bookings, booking(100, "", 7)],
        external_transactions=[*lines, line(100, "", 7, day(3))],
    )
    with patch.object(
        pairing, "walk_groups", wraps=pairing.walk_groups
    ) as walk_groups_spy:
        assert_greedy_pairing(spark, source)
    rows_per_call = [
        values(call.args[0], "amount", "side", "block")
        for call in walk_groups_spy.call_args_list
    ]
    assert len(rows_per_call) > 4 and {block for *_, block in rows_per_call[0]} == {0}
    assert sum((7, "INTERNAL", 0) in call_rows for call_rows in rows_per_call) == 1


@on("sample", "standing_orders")
def test_maximum_pairing_finds_maximum_bipartite_matching(spark, source, target):
    bookings, lines = brute_force.sides(source, UNMATCHED_REFERENCE_TRANSACTIONS)
    candidates = candidate_pairs(bookings, lines)
    by_booking = brute_force.group_by_key(candidates, lambda pair: pair[1])
    max_matching = brute_force.maximum_bipartite_matching(
        {
            internal: [pair[2] for pair in pairs]
            for internal, pairs in by_booking.items()
        }
    )
    booking_counts, line_counts, pair_counts = (
        Counter(map(attrgetter("account_id", "currency_code"), side))
        for side in (bookings, lines, max_matching)
    )
    expected = [
        (
            *group_key,
            booking_counts[group_key],
            line_counts[group_key],
            pair_counts[group_key],
            total - 2 * pair_counts[group_key],
        )
        for group_key, total in (booking_counts + line_counts).items()
    ]
    assert_same_rows(
        investigation.maximum_pairing(spark, source, target).collect(), expected
    )
    stored_pairs = values(Store(spark, target).read("maximum_pairs"), *PAIR_ID_COLUMNS)
    assert set(stored_pairs) <= {
        (internal.id, external.id) for _, internal, external in candidates
    }
    assert (
        [len(set(ids)) for ids in zip(*stored_pairs, strict=True)]
        == [len(max_matching)] * 2
        == [len(stored_pairs)] * 2
    )


@on("standing_orders")
@pytest.mark.parametrize(
    "job", [investigation.tolerance_candidates, investigation.reference_typo_candidates]
)
def test_candidates_match_sql_on_skewed_account(spark, source, job):
    assert_matches_sql(job(spark, source), source, expected_sql(job))


@on("sample", "awkward_tables")
def test_investigation_cases_are_connected_components(spark, source):
    bookings, lines = brute_force.sides(source, outstanding())
    bookings_with_reference = [t for t in bookings if t.matching_reference.strip(" ")]
    edges = brute_force.pairs_by_key(
        bookings_with_reference, lines, attrgetter("account_id", "matching_reference")
    )
    edges += brute_force.pairs_by_key(
        bookings, lines, attrgetter("account_id", "currency_code", "amount", "dated")
    )
    expected = []
    for case in brute_force.components(edges):
        booking_ids = [member.id for member in case if member.side == "INTERNAL"]
        expected += [
            (
                t.side,
                t.id,
                min(booking_ids),
                len(booking_ids),
                len(case) - len(booking_ids),
            )
            for t in case
            if len(case) >= 3
        ]
    assert_same_rows(
        investigation.investigation_cases(spark, source).collect(), expected
    )


@on("sample", "awkward_tables")
def test_counterparty_clusters_are_connected_components_of_similar_names(spark, source):
    counts = dict(
        run_query(
            source,
            "SELECT counterparty, count(*) FROM external_transactions GROUP BY ALL",
        )
    )
    normalized_names = {
        name: "".join(c for c in name.lower() if c.isalpha() or c.isdecimal())
        for name in counts
        if name
    }
    distinct_names = set(normalized_names.values()) - {""}
    # One edit adds or removes at most two distinct characters, so this prefilter skips edit distance for most pairs.
    candidates = (
        pair
        for pair in combinations(distinct_names, 2)
        if len(set(pair[0]) ^ set(pair[1])) <= 2
    )
    edges = [(name, name) for name in distinct_names] + [
        pair for pair in candidates if brute_force.edit_distance(*pair) == 1
    ]
    expected = []
    for cluster in brute_force.components(edges):
        names = [
            name
            for name, normalized in normalized_names.items()
            if normalized in cluster
        ]
        expected += [
            (name, min(cluster), counts[name], sum(map(counts.get, names)))
            for name in names
        ]
    assert_same_rows(
        investigation.counterparty_clusters(spark, source).collect(), expected
    )


def test_repeated_imports_match_sql_when_statements_overlap(
    spark, tables_of, tiny_tasks
):
    rng = Random(4)
    statements = [
        {0, 1, *rng.sample(range(2, 14), rng.randrange(8))} - {number % 4}
        for number in range(60)
    ]
    items = [
        (f"S{number}", item)
        for number, statement in enumerate(statements)
        for item in statement
    ]
    lines = [
        line(key, amount=item, statement_reference=name)
        for key, (name, item) in enumerate(items * 2)
    ]
    source = tables_of(external_transactions=lines)
    job = investigation.repeated_statement_imports
    assert_matches_sql(job(spark, source), source, expected_sql(job))


def test_receipts_are_netted_against_payments(spark, tables_of):
    source = tables_of(
        internal_transactions=[
            booking(1, "a", 70, transaction_type="SUBSCRIPTION"),
            booking(2, "b", 30, transaction_type="SUBSCRIPTION"),
            booking(3, "c", 140, transaction_type="REDEMPTION", direction="OUT"),
            booking(4, "d", 55, transaction_type="DIVIDEND"),
        ],
        external_transactions=[
            line(1, "x", 40, day(1), direction="OUT"),
            line(2, "y", 100, day(2)),
        ],
    )
    netted_df = investigation.netted_batches(spark, source)
    assert sorted(values(netted_df, *PAIR_ID_COLUMNS, "net_amount")) == [
        (1, 1, -40),
        (2, 1, -40),
        (3, 1, -40),
    ]


def enumerate_netting_candidates(
    bookings: list, lines: list
) -> set[tuple[int, frozenset]]:
    """Return (line ID, booking IDs) for every combination of whole batches that nets to a statement line."""

    def signed_amount(transaction):
        return {"IN": transaction.amount, "OUT": -transaction.amount}.get(
            transaction.direction
        )

    def known_type_or_none(transaction):
        return (
            transaction.transaction_type
            if transaction.transaction_type in codes.TRANSACTION_TYPES
            else None
        )

    lines_by_amount = brute_force.group_by_key(
        lines, lambda t: (t.account_id, t.currency_code, signed_amount(t))
    )
    bookings_by_day = brute_force.group_by_key(
        bookings, attrgetter("account_id", "currency_code", "dated")
    )
    candidates = set()
    for ((*group_key, dated), day_bookings), directions in product(
        bookings_by_day.items(), (["IN"], ["OUT"], codes.DIRECTIONS)
    ):
        batches = brute_force.group_by_key(
            (t for t in day_bookings if t.direction in directions), known_type_or_none
        ).values()
        for batch_subset in chain.from_iterable(
            combinations(batches, size + 1) for size in range(len(batches))
        ):
            members = list(chain(*batch_subset))
            matching_lines = (
                lines_by_amount.get((*group_key, sum(map(signed_amount, members))), [])
                if len(members) > 1
                else []
            )
            candidates |= {
                (t.id, frozenset(b.id for b in members))
                for t in matching_lines
                if 0 <= (t.dated - dated).days <= 3
            }
    return candidates


@on("sample", "standing_orders")
def test_netted_batches_are_valid_disjoint_and_maximal(spark, source):
    candidates = enumerate_netting_candidates(
        *brute_force.sides(source, UNMATCHED_REFERENCE_TRANSACTIONS)
    )
    pairs = values(investigation.netted_batches(spark, source), *PAIR_ID_COLUMNS)
    bookings_by_line = {
        line_id: frozenset(
            internal_id for internal_id, external_id in pairs if external_id == line_id
        )
        for _, line_id in pairs
    }
    netted_ids = set().union(*bookings_by_line.values())
    assert (
        bookings_by_line
        and set(bookings_by_line.items()) <= candidates
        and len(netted_ids) == len(pairs)
    )
    assert all(
        line_id in bookings_by_line or booking_ids & netted_ids
        for line_id, booking_ids in candidates
    )
