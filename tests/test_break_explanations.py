"""Test break explanation jobs against reference implementations and hand-computed cases.

Covers slipped references, FIFO allocation, optimal pairing, business calendars, reference formats and FX rates.
"""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import permutations
from math import exp, log
from random import Random
from statistics import median

import numpy as np
import pytest

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    expected_sql,
    run_query,
    values,
)
from tests.support.plans import intermediate_frames
from tests.support.rows import booking, day, line, result
from tieout import investigation, learning
from tieout.schema import BOOKINGS, LINES, RESULTS
from tieout.sources.store import Store
from tieout.sql_terms import blank, outstanding
from tieout.transactions import PAIR_ID_COLUMNS

SLIPPED_REFERENCES_SQL = expected_sql(investigation.slipped_references)


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request) -> None:
    if request.param == "split groups":
        request.getfixturevalue("tiny_tasks")


def build_sequence_tables(*days: tuple[list, list]) -> dict[str, list[dict]]:
    """Build booking and statement line tables with sequential references.

    Each argument describes one day: the booking amounts in reference order, and a list of line amounts per reference.
    """
    bookings, lines = [], []
    for offset, (booking_amounts, line_amounts) in enumerate(days):
        for index, amount in enumerate(booking_amounts):
            bookings.append(
                booking(len(bookings), f"R{index:05d}", amount, day(offset))
            )
        for index, amount in (
            (index, amount)
            for index, amounts in enumerate(line_amounts)
            for amount in amounts
        ):
            lines.append(line(len(lines), f"R{index:05d}", amount, day(offset)))
    return {"internal_transactions": bookings, "external_transactions": lines}


def test_slipped_references_skip_matching_pairs_and_ignore_isolated_slips(
    spark, tables_of
):
    source = tables_of(
        **build_sequence_tables(
            ([1, 2, 9, 3, 4, 5], [[], [1], [9], [2, 2], [3], []]), ([1, 2], [[2], [1]])
        )
    )
    actual = values(
        investigation.slipped_references(spark, source).orderBy(BOOKINGS.key)
    )
    assert actual == [
        (0, 0, 1, 1, 1, 0, 3),
        (1, 2, 3, 1, 1, 0, 3),
        (3, 4, 4, 1, 1, 0, 3),
    ]


def test_slipped_references_match_all_pairs_sql_on_low_cardinality_amounts(
    spark, tables_of, tiny_tasks
):
    random = Random(7)

    def generate_day(size: int, cardinality: int) -> tuple[list, list]:
        line_amounts = [
            random.choices(range(cardinality), k=random.choice([0, 1, 1, 1, 1, 2]))
            for _ in range(size)
        ]
        return random.choices(range(cardinality), k=size), line_amounts

    tables = build_sequence_tables(
        generate_day(450, 3),
        *(generate_day(random.randrange(40), random.randint(2, 5)) for _ in range(20)),
    )
    tables["internal_transactions"] += [
        booking(-key, f"R{key:05d}", 1, day(key % 3)) for key in range(1, 30, 4)
    ]
    source = tables_of(**tables)
    slips_df = investigation.slipped_references(spark, source)
    assert slips_df.count() > 300
    assert_matches_sql(slips_df, source, SLIPPED_REFERENCES_SQL)


def test_alternating_amounts_are_aligned_without_join_explosion(spark, tables_of):
    source = tables_of(**build_sequence_tables(([1, 2] * 1_500, [[2], [1]] * 1_500)))
    intermediate_dfs = []
    with intermediate_frames(type(spark.range(0)), intermediate_dfs):
        slips_df = investigation.slipped_references(spark, source)
    assert sorted(values(slips_df.groupBy("slip_offset", "run_length").count())) == [
        (-1, 2_999, 1),
        (1, 2_999, 2_999),
    ]
    assert intermediate_dfs[-1].count() < 10_000


def test_oldest_first_allocation_matches_sequential_fifo(spark, tables_of, either_way):
    random = Random(4)
    amounts = [Decimal(text) for text in ("0.01", "5", "5", "10", "12.34", "0", "-3")]

    def generate_unreferenced_rows(factory, count: int) -> list[dict]:
        accounts = random.choices([1, 2, 3], [6, 2, 1], k=count)
        return [
            factory(
                key,
                " ",
                random.choice(amounts),
                day(random.randrange(9)),
                account_id=account,
            )
            for key, account in enumerate(accounts)
        ]

    def build_fifo_queue(
        transactions: list[dict], account: int, id_column: str, date_column: str
    ) -> list[list]:
        account_rows = (
            row
            for row in transactions
            if row["account_id"] == account and row["amount"] > 0
        )
        return sorted(
            [row[date_column], row[id_column], row["amount"]] for row in account_rows
        )

    bookings, expected = generate_unreferenced_rows(booking, 150), []
    lines = [
        *generate_unreferenced_rows(line, 60),
        line(99, "", 150, day(3)),
        line(98, "", 900, account_id=2),
    ]
    for account in (1, 2, 3):
        due = build_fifo_queue(bookings, account, BOOKINGS.key, "settlement_date")
        paid = build_fifo_queue(lines, account, LINES.key, "value_date")
        while due and paid:
            amount = min(due[0][2], paid[0][2])
            expected.append(
                (
                    due[0][1],
                    paid[0][1],
                    "ALLOCATED",
                    amount,
                    (paid[0][0] - due[0][0]).days,
                )
            )
            for queue in (due, paid):
                queue[0][2] -= amount
                if not queue[0][2]:
                    del queue[0]
        expected += [
            (key, None, "UNPAID", remaining, None) for _, key, remaining in due
        ]
        expected += [
            (None, key, "UNAPPLIED", remaining, None) for _, key, remaining in paid
        ]

    source = tables_of(internal_transactions=bookings, external_transactions=lines)
    allocations_df = investigation.oldest_first_allocation(spark, source)
    assert_same_rows(
        values(allocations_df, *PAIR_ID_COLUMNS, "state", "amount", "days_late"),
        expected,
    )
    assert {state for _, _, state, *_ in expected} == {
        "ALLOCATED",
        "UNPAID",
        "UNAPPLIED",
    }


def min_difference_brute_force(*sides: list) -> Decimal:
    shorter, longer = sorted(sides, key=len)
    return min(
        sum(abs(a - b) for a, b in zip(shorter, perm, strict=True))
        for perm in permutations(longer, len(shorter))
    )


def min_difference_dp(*sides: list) -> Decimal:
    shorter, longer = map(sorted, sorted(sides, key=len))
    costs = [0] * (len(longer) + 1)
    for amount in shorter:
        previous_costs = costs
        costs = [Decimal("Infinity")]
        for index, candidate in enumerate(longer):
            costs.append(
                min(costs[-1], previous_costs[index] + abs(amount - candidate))
            )
    return costs[-1]


def test_least_difference_pairing_matches_exhaustive_search(
    spark, tables_of, target, either_way
):
    random = Random(6)
    sizes = [
        (200, 70),
        (3, 90),
        *((random.randint(0, 6), random.randint(0, 6)) for _ in range(250)),
    ]
    groups = {
        f"R{index}": [
            random.choices(range(-2, random.choice([4, 500])), k=size)
            for size in side_sizes
        ]
        for index, side_sizes in enumerate(sizes)
    }
    rows_by_side = (
        [(ref, amount) for ref, sides in groups.items() for amount in sides[side]]
        for side in (0, 1)
    )
    bookings, lines = (
        [factory(key, *row) for key, row in enumerate(side)]
        for factory, side in zip((booking, line), rows_by_side)
    )
    source = tables_of(internal_transactions=bookings, external_transactions=lines)
    summary_df = investigation.least_difference_pairing(spark, source, target)

    expected = [
        (
            ref,
            len(a),
            len(b),
            (
                min_difference_brute_force(a, b)
                if len(a + b) < 20
                else min_difference_dp(a, b)
            ),
        )
        for ref, (a, b) in groups.items()
        if a and b and len(a + b) > 2
    ]
    assert_same_rows(
        values(
            summary_df,
            "matching_reference",
            "booking_count",
            "line_count",
            "total_difference",
        ),
        expected,
    )
    assert summary_df.filter("pair_count <> least(booking_count, line_count)").isEmpty()
    pairs = values(
        Store(spark, target).read("least_difference_pairs"),
        *PAIR_ID_COLUMNS,
        "amount_difference",
    )
    for side in (0, 1):
        used_ids = [pair[side] for pair in pairs if pair[side] is not None]
        assert len(used_ids) == len(set(used_ids))
    assert all(
        diff == bookings[a]["amount"] - lines[b]["amount"]
        for a, b, diff in pairs
        if None not in (a, b)
    )


def test_least_difference_pairing_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.01")
    groups = run_query(
        source,
        f"""SELECT account_id, matching_reference, transaction_type, direction, currency_code,
                   list(amount) FILTER (side = 'INTERNAL'), list(amount) FILTER (side = 'EXTERNAL')
            FROM {outstanding()} WHERE NOT {blank("matching_reference")}
            GROUP BY ALL HAVING count(DISTINCT side) = 2 AND count(*) > 2""",
    )
    expected = [
        (*key, len(a), len(b), min(len(a), len(b)), min_difference_dp(a, b))
        for *key, a, b in groups
    ]
    assert_same_rows(
        investigation.least_difference_pairing(spark, source).collect(), expected
    )


def test_date_break_causes_with_long_weekend(spark, tables_of, target):
    def march(day_of_month: int) -> date:
        return date(2026, 3, 1) + timedelta(days=day_of_month - 1)

    # Friday the 13th has no lines and Monday the 16th has one. Tuesday the 24th has exactly 20% of the usual ten.
    line_counts = {march(n): 10 for n in range(1, 32)} | {
        march(13): 0,
        march(16): 1,
        march(24): 2,
    }
    expected_gaps = {
        (2, 2): (0, 0, 0, 0, "NO_GAP"),
        (17, 12): (-5, 2, 2, 1, "EARLY"),
        (7, 9): (2, 2, 0, 0, "WEEKEND"),
        (13, 17): (4, 2, 2, 0, "CLOSURE"),
        (12, 17): (5, 2, 2, 1, "CUT_OFF"),
        (23, 25): (2, 0, 0, 2, "DELAY"),
        (-26, 2): (28, 8, 0, 20, "DELAY"),
    }
    dates = [march(paid) for _, paid in expected_gaps] + [
        dt for dt, count in line_counts.items() for _ in range(count)
    ]
    lines = [line(key, on=value_date) for key, value_date in enumerate(dates)]
    source = tables_of(
        internal_transactions=[
            booking(key, on=march(due)) for key, (due, _) in enumerate(expected_gaps)
        ],
        external_transactions=[line(-1, on=march(13), statement_source="PSP"), *lines],
        reconciliation_results=[
            result(key, "DATE_MISMATCH", key, key)
            for key in range(len(expected_gaps) + 1)
        ],
    )
    actual = values(
        investigation.date_break_causes(spark, source, target).orderBy(RESULTS.key)
    )
    assert [row[5:] for row in actual] == list(expected_gaps.values())
    closures = values(
        Store(spark, target).read("provider_closures"),
        "statement_source",
        "closure_date",
        "line_count",
    )
    assert sorted(closures) == [("Bank", march(13), 0), ("Bank", march(16), 1)]


def test_business_day_aging_uses_line_calendar_with_account_fallback(spark, tables_of):
    march = {n: date(2026, 3, n) for n in range(1, 32)}
    # The bank is closed on Friday the 13th. The payment provider has too few lines to infer any closure.
    lines = [line(n, on=value_date) for n, value_date in march.items() if n != 13] + [
        line(99, statement_source="PSP")
    ]
    breaks = [
        (1, None, 9),
        (1, 99, 9),
        (2, None, 9),
        (None, 1, 6),
        (None, 1, 12),
        (7, 77, 17),
        (1, None, 18),
    ]
    source = tables_of(
        internal_transactions=[booking(1), booking(2, account_id=2)],
        external_transactions=lines,
        reconciliation_results=[
            result(key, "AMOUNT_MISMATCH", *ids, break_open_date=march[open_day])
            for key, (*ids, open_day) in enumerate(breaks)
        ],
    )
    aging_df = investigation.business_day_aging(spark, source, as_of=march[17]).orderBy(
        RESULTS.key
    )
    assert values(aging_df.drop(RESULTS.key, "currency_code", "break_open_date")) == [
        ("Bank", 8, 2, 1, 5, "DAYS_OFF"),
        ("PSP", 8, 2, 0, 6, "AGED"),
        (None, 8, 2, 0, 6, "AGED"),
        ("Bank", 11, 4, 1, 6, "AGED"),
        ("Bank", 5, 2, 1, 2, "NOT_AGED"),
        (None, 0, 0, 0, 0, "NOT_AGED"),
    ]


def test_reference_formats_are_learned_per_source_and_matched_literally(
    spark, tables_of, target
):
    train_formats = (
        ["B%_{}"] * 3
        + ["{}/.*"] * 4
        + ["B%_{}/é"] * 3
        + ["rare {}"] * 2
        + ["lost"] * 189
    )
    holdout_formats = ["B%_{}/é", "B%_{}/.*", "Bxx{}", "rare {}", "B%_", "B%_/é"]
    samples = [(fmt, day(0), "Bank") for fmt in train_formats] + [
        (fmt, day(60), "Bank") for fmt in holdout_formats
    ]
    samples += [("{}/.*", day(0), "PSP"), ("{}/.*", day(60), "PSP")]
    source = tables_of(
        internal_transactions=[
            booking(key, "TXN-2026-7") for key in range(len(samples))
        ],
        external_transactions=[
            line(
                key, fmt.format("TXN-2026-7"), on=value_date, statement_source=provider
            )
            for key, (fmt, value_date, provider) in enumerate(samples)
        ],
        reconciliation_results=[
            result(key, "MATCHED", key // 2, key // 2)
            for key in range(2 * len(samples))
        ],
    )
    scored_df = learning.reference_format_rules(spark, source, target)
    assert values(
        scored_df.orderBy(BOOKINGS.key),
        "prefix",
        "suffix",
        "learned_reference",
        "learned_correct",
    ) == [
        ("B%_", "/é", "TXN-2026-7", True),
        ("", "/.*", "B%_TXN-2026-7", False),
        *[(None, None, None, False)] * 3,
        ("B%_", "", "/é", False),
        (None, None, None, False),
    ]
    assert_matches_sql(scored_df, source, expected_sql(learning.reference_format_rules))
    store = Store(spark, target)
    assert sorted(values(store.read("reference_formats"), "pair_count")) == [3, 3, 4]
    expected_scores = [
        ("Bank", 6, Decimal("16.67"), Decimal("66.67")),
        ("PSP", 1, 0, 100),
    ]
    assert sorted(values(store.read("reference_format_scores"))) == expected_scores


def expected_currency_causes(source: str) -> list[tuple]:
    pairs = run_query(
        source,
        f"""SELECT min(internal_transaction_id), min(external_transaction_id),
                   min(date_trunc('month', value_date))::DATE, min(b.currency_code) AS ours,
                   min(l.currency_code) AS theirs, min(b.amount), min(l.amount)
            FROM internal_transactions b JOIN external_transactions l USING (account_id, matching_reference)
            WHERE NOT {blank("matching_reference")}
            GROUP BY account_id, matching_reference HAVING count(*) = 1 AND ours <> theirs""",
    )
    log_rates = defaultdict(list)
    for _, _, *edge, booking_amount, line_amount in pairs:
        if booking_amount != line_amount and min(booking_amount, line_amount) > 0:
            log_rates[tuple(edge)].append(log(line_amount / booking_amount))
    nodes = sorted(
        {(month, code) for _, _, month, *codes, _, _ in pairs for code in codes}
    )

    def build_incidence_row(month, booking_currency, line_currency) -> np.ndarray:
        return np.array(
            [
                (node == (month, booking_currency)) - (node == (month, line_currency))
                for node in nodes
            ],
            float,
        )

    edges = {edge: samples for edge, samples in log_rates.items() if len(samples) >= 3}
    design = np.reshape(
        [
            build_incidence_row(*edge) * len(samples) ** 0.5
            for edge, samples in edges.items()
        ],
        (-1, len(nodes)),
    )
    pseudoinverse = np.linalg.pinv(design, 1e-10)
    coefficients = pseudoinverse @ [
        median(samples) * len(samples) ** 0.5 for samples in edges.values()
    ]
    expected = []
    for *key_fields, booking_amount, line_amount in pairs:
        incidence = build_incidence_row(*key_fields[2:])
        implied_rate = (
            float(line_amount / booking_amount)
            if min(booking_amount, line_amount) > 0
            else None
        )
        fitted_rate = (
            exp(incidence @ coefficients)
            if np.allclose(pseudoinverse @ (design @ incidence), incidence)
            else None
        )
        within_tolerance = (
            implied_rate and fitted_rate and 0.98 <= implied_rate / fitted_rate <= 1.02
        )
        cause = (
            "MISCODED"
            if booking_amount == line_amount
            else "CONVERTED" if within_tolerance else "UNEXPLAINED"
        )
        expected.append((*key_fields, implied_rate, fitted_rate, cause))
    return expected


def test_fitted_rates_match_numpy_least_squares(spark, tables_of, target, either_way):
    random = Random(8)
    usd_rates = {
        "USD": 1,
        "EUR": 1.2,
        "GBP": 1.5,
        "usd": 0.01,
        "AAA": 7,
        "BBB": 3,
        "ZZZ": 2,
    }
    currency_pairs = [
        ("EUR", "USD"),
        ("EUR", "GBP"),
        ("GBP", "USD"),
        ("usd", "GBP"),
        ("AAA", "BBB"),
    ] * 11
    currency_pairs += [("USD", "EUR")] * 60 + [
        ("usd", "EUR"),
        ("USD", "AAA"),
        ("ZZZ", "USD"),
    ] * 2
    bookings, lines = [], [line(-1, "R0")]
    for key, (booking_currency, line_currency) in enumerate(currency_pairs):
        converted = round(
            1_000
            * usd_rates[booking_currency]
            / usd_rates[line_currency]
            * random.uniform(0.97, 1.03),
            2,
        )
        amount = random.choices([converted, 1_000, 0, 77], [12, 1, 1, 1])[0]
        bookings.append(booking(key, f"R{key}", 1_000, currency_code=booking_currency))
        lines.append(
            line(
                key, f"R{key}", amount, day(30 * (key % 2)), currency_code=line_currency
            )
        )
    source = tables_of(internal_transactions=bookings, external_transactions=lines)
    causes_df = investigation.currency_break_causes(spark, source, target)
    assert_same_rows(causes_df.collect(), expected_currency_causes(source))
    assert len(set(values(causes_df, "cause"))) == 3
    assert set(values(Store(spark, target).read("fitted_rates"), "base_currency")) == {
        "AAA",
        "EUR",
    }


def test_currency_break_causes_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.1")
    assert_same_rows(
        investigation.currency_break_causes(spark, source).collect(),
        expected_currency_causes(source),
    )
