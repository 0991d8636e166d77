"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import values
from tieout.functions.amounts import mean_amount, percent
from tieout.functions.breaks import aging_bucket
from tieout.functions.csv_records import cell_value, column_names, split_record
from tieout.functions.references import derivation_method, matching_reference
from tieout.functions.text import (
    is_blank,
    parse_amount,
    parse_count,
    parse_date,
    parse_json_object,
)

PARSING_CASES = {
    is_blank: {
        None: True,
        "": True,
        "  ": True,
        "\t": False,
        "\xa0": False,
        " a": False,
    },
    parse_amount: {
        "-12.5": Decimal("-12.50"),
        "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
        **dict.fromkeys(
            [
                "",
                " 1",
                "1\n",
                "1.",
                ".5",
                "1.234",
                "1e2",
                "+1",
                "1,000",
                "١",
                "1" * 17,
                "NaN",
            ]
        ),
    },
    parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                "2026-02-29",
                "0000-01-01",
                "2026-1-1",
                "2026-01-01 ",
                "2026-01-01\n",
                "20260101",
            ]
        ),
    },
    parse_count: {
        "007": 7,
        "9" * 18: int("9" * 18),
        **dict.fromkeys(["", "-1", "1.0", "9" * 19]),
    },
    parse_json_object: {
        ' {"a": null, "b": "\\u00e9"}\n': {"a": None, "b": "é"},
        "{}": {},
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                "[]",
                "[{}]",
                '{"a": "b"',
                "{} x",
                "{}{}",
                "{},{}",
                "{}]",
                "{'a': 'b'}",
            ]
        ),
    },
    column_names: {'\ta_1\xa0," b ","c,d",e f,,g': ["a_1", "b", "", "", "", "g"]},
}


@pytest.mark.parametrize("read", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_strict_parsing(spark, read):
    input_df = spark.createDataFrame(
        [(text,) for text in PARSING_CASES[read]], "text string"
    )
    assert (
        dict(values(input_df.select("text", read(F.col("text")))))
        == PARSING_CASES[read]
    )


def test_derives_matching_reference_and_method(spark):
    cases = [
        (" kept ", "TXN-2026-1", " kept ", "SUPPLIED"),
        ("  ", "PSP-TXN-2026-0012/TXN-2026-9", "TXN-2026-0012", "EXTRACTED"),
        (None, "TXN-26-1 TXN-2026-", "TXN-26-1 TXN-2026-", "TRIMMED"),
        (None, " txn-2026-1\t ", "txn-2026-1\t", "TRIMMED"),
        ("", "  ", "", "TRIMMED"),
        ("", None, None, "NONE"),
    ]
    input_cols = (F.col("supplied"), F.col("raw"))
    references_df = spark.createDataFrame(
        [case[:2] for case in cases], "supplied string, raw string"
    )
    assert (
        values(
            references_df.select(
                "*", matching_reference(*input_cols), derivation_method(*input_cols)
            )
        )
        == cases
    )


def test_percent_rounds_half_up(spark):
    ratios_df = spark.createDataFrame(
        [(1, 32), (201, 20_000), (2, 3), (5, 5), (0, 0)], "part long, whole long"
    )
    expected = [*map(Decimal, ["3.13", "1.01", "66.67", "100.00"]), None]
    assert values(ratios_df.select(percent(F.col("part"), F.col("whole")))) == expected


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("50.00", 10_001, "0.00"),
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("9" * 16, 1, "9" * 16),
    ],
)
def test_mean_amount_is_exact(spark, total, count, mean):
    amounts_df = spark.range(count).selectExpr(
        f"CAST(if(id = 0, {total}, 0) AS decimal(18,2)) AS amount"
    )
    assert values(amounts_df.agg(mean_amount("amount"))) == [Decimal(mean)]


def test_aging_bucket_bounds_are_inclusive(spark):
    ages_df = spark.createDataFrame(
        [(age,) for age in (None, -1, 5, 6, 10, 11, 30, 31, 90, 91)], "age int"
    )
    buckets = (
        ["NOT_AGED"] * 3
        + ["AGED_6_TO_10_DAYS"] * 2
        + ["AGED_11_TO_30_DAYS"] * 2
        + ["AGED_31_TO_90_DAYS"] * 2
    )
    assert values(ages_df.select(aging_bucket(F.col("age")))) == [
        *buckets,
        "AGED_OVER_90_DAYS",
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a,"\n\\ \xa0é'), min_size=1, max_size=5),
        min_size=30,
        max_size=40,
    )
)
def test_csv_records_round_trip(spark, records):
    records = [*records, ['long, "quoted" ' * 5_000, "after"]]
    csv_rows = []
    for cells in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(cells)
        csv_rows.append((buffer.getvalue().removesuffix("\r\n"),))
    parsed_df = spark.createDataFrame(csv_rows, "text string").select(
        F.transform(split_record(F.col("text")), cell_value)
    )
    assert values(parsed_df) == [
        [cell.strip() or None for cell in cells] for cells in records
    ]
