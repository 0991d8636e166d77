"""Compare approximate aggregates with exact results on the sample tables and on groups far larger than the sketches."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import rows
from tests.support.compare import connect, run_query
from tieout import analytics
from tieout.schema import BOOKINGS, LINES, RESULTS
from tieout.sql_terms import TRANSACTIONS, blank

_REFERENCE_SQL = f"if({blank('matching_reference')}, NULL, matching_reference)"
_RESULTS_JOIN_LINES = (
    "reconciliation_results JOIN external_transactions USING (external_transaction_id)"
)


@pytest.fixture(scope="module")
def large_groups(tmp_path_factory) -> str:
    seed_rows = {
        BOOKINGS.name: [rows.booking(0)],
        LINES.name: [rows.line(0)],
        RESULTS.name: [rows.result(0, "AMOUNT_MISMATCH", 0, 0)],
    }
    overrides_by_table = {
        BOOKINGS: "'R' || (n + 90000) AS matching_reference",
        LINES: "'R' || n AS matching_reference, 'C' || if(n % 3 = 0, floor(sqrt(n) / 8), n) AS counterparty",
        RESULTS: f"n AS {LINES.key}, (9999999999999999.99 - n * n * 10)::DECIMAL(18, 2) AS amount_difference",
    }
    folder = rows.write_tables(tmp_path_factory.mktemp("large"), {})
    with connect(
        rows.write_tables(tmp_path_factory.mktemp("seed"), seed_rows)
    ) as connection:
        for table, overrides in overrides_by_table.items():
            query = f"SELECT t.* REPLACE (n AS {table.key}, {overrides}) FROM {table.name} t, range(150000) r(n)"
            connection.execute(f"COPY ({query}) TO '{folder}/{table.name}.parquet'")
    return folder


@pytest.fixture(params=["sample", "awkward_tables", "large_groups"])
def source(request, data_dir) -> str:
    return (
        str(data_dir / "sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def index_by_key(records, num_key_columns: int) -> dict:
    return {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in records
    }


def test_distinct_counts_are_within_five_percent(spark, source):
    sql = f"""SELECT ['MONTH', 'SOURCE', '', 'ALL'][grouping(statement_source, month) + 1], statement_source, month,
                     count(*), count(DISTINCT {_REFERENCE_SQL}), count(DISTINCT counterparty), count(DISTINCT account_id)
              FROM (SELECT *, date_trunc('month', value_date)::DATE AS month FROM external_transactions)
              GROUP BY ROLLUP (statement_source, month)"""
    exact = index_by_key(run_query(source, sql), 4)
    estimated = index_by_key(
        analytics.approx_distinct_activity(spark, source).collect(), 4
    )
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key] == pytest.approx(exact[key], rel=0.05, abs=2) for key in exact
    )


def test_quantiles_are_input_values_within_rank_error(spark, source):
    sql = f"""SELECT statement_source, currency_code, list_sort(list(abs(amount_difference)))
              FROM {_RESULTS_JOIN_LINES} WHERE amount_difference <> 0 GROUP BY ALL"""
    exact = index_by_key(run_query(source, sql), 2)
    estimated = index_by_key(
        analytics.approx_difference_quantiles(spark, source).collect(), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (sorted_values,) in exact.items():
        count, *quantiles, max_value = estimated[key]
        assert (count, max_value, quantiles) == (
            len(sorted_values),
            sorted_values[-1],
            sorted(quantiles),
        )
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_values, quantile) + 1
            max_rank = bisect_right(sorted_values, quantile)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_finds_all_frequent_counterparties(spark, source):
    sql = f"""SELECT counterparty, count(*) FROM {_RESULTS_JOIN_LINES}
              WHERE match_status <> 'MATCHED' AND NOT {blank("counterparty")} GROUP BY ALL"""
    exact = dict(run_query(source, sql))
    total = sum(exact.values())
    estimated = analytics.approx_frequent_counterparties(spark, source).collect()
    frequent = {name for name, count in exact.items() if 100 * count >= total}
    assert frequent and frequent <= {row.counterparty for row in estimated}
    for name, estimate, total_breaks in estimated:
        assert total_breaks == total and 200 * exact[name] >= total >= 200 * abs(
            estimate - exact[name]
        )


def test_overlap_error_is_within_five_percent_of_union_size(spark, source):
    sql = f"""SELECT currency_code, count_if(booked), count_if(stated), count_if(booked AND stated), count(*)
              FROM (SELECT currency_code, bool_or(side = 'INTERNAL') AS booked, bool_or(side = 'EXTERNAL') AS stated
                    FROM {TRANSACTIONS} WHERE {_REFERENCE_SQL} IS NOT NULL
                    GROUP BY currency_code, account_id, matching_reference)
              GROUP BY ALL"""
    exact = index_by_key(run_query(source, sql), 1)
    estimated = index_by_key(
        analytics.approx_reference_overlap(spark, source).collect(), 1
    )
    assert estimated.keys() == exact.keys()
    for key, (*counts, union_size) in exact.items():
        assert estimated[key] == pytest.approx(counts, abs=max(0.05 * union_size, 3))
        assert 0 <= estimated[key][2] == min(estimated[key])
