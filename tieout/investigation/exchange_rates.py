"""Estimate exchange rates from bookings and lines in different currencies, and use them to classify currency breaks.

Individual rates can be noisy or wrong, so each month and currency pair is reduced to its median log rate, which forms
one edge (*link*) of a currency graph. These rates are rarely consistent around a cycle, and some currency pairs have
no edge. A least-squares fit over the graph therefore assigns one log rate to each currency, which gives a cross rate
between any two connected currencies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.functions.text import is_blank
from tieout.operators.groups import SkewAwareGroups
from tieout.operators.sequential import walk_groups
from tieout.operators.skew import join_lookup
from tieout.schema import BOOKINGS, LINES
from tieout.sources.scratch import stage
from tieout.sources.tables import Source, Tables
from tieout.transactions import PAIR_ID_COLUMNS

FITTED_RATES_TABLE = "fitted_rates"

_CURRENCY_PAIR_KEY = ["rate_month", "internal_currency", "external_currency"]
_RATE_SCHEMA = "currency_code string, base_currency string, rate double"


def currency_break_causes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    min_pairs: int = 3,
    tolerance: float = 0.02,
) -> DataFrame:
    """Classify each currency break as converted, miscoded or unexplained, using rates fitted to the breaks.

    A break is an account and reference with exactly one booking and one line, in different currencies. It is
    MISCODED if the amounts are equal, CONVERTED if its `implied_rate` is within `tolerance` of the month's
    `fitted_rate`, and UNEXPLAINED otherwise. A currency pair needs at least `min_pairs` breaks in a month to be
    included in the fit. Monthly rates are written to `fitted_rates`, with the alphabetically first currency of each
    connected component as the base currency.
    """
    storage = Books.open(spark, source, target)
    pairs = stage(_get_one_to_one_pairs(storage.tables))
    rates = storage.store.replace(
        FITTED_RATES_TABLE,
        fit_rates(compute_median_log_rates(pairs.filter("NOT is_miscoded"), min_pairs)),
    )
    for currency_col, rate_col in (
        ("internal_currency", "ours"),
        ("external_currency", "theirs"),
    ):
        rate_lookup = rates.selectExpr(
            "rate_month",
            f"currency_code AS {currency_col}",
            f"struct(base_currency, rate) AS {rate_col}",
        )
        pairs = join_lookup(
            pairs, rate_lookup, ["rate_month", currency_col], BOOKINGS.key, "left"
        )
    fitted_rate = F.expr(
        "if(ours.base_currency = theirs.base_currency, ours.rate / theirs.rate, NULL)"
    )
    within_tolerance = F.col("implied_rate").between(
        (1 - tolerance) * fitted_rate, (1 + tolerance) * fitted_rate
    )
    cause = (
        F.when(F.col("is_miscoded"), "MISCODED")
        .when(within_tolerance, "CONVERTED")
        .otherwise("UNEXPLAINED")
    )
    return pairs.select(
        *PAIR_ID_COLUMNS,
        *_CURRENCY_PAIR_KEY,
        "implied_rate",
        fitted_rate.alias("fitted_rate"),
        cause.alias("cause"),
    )


def compute_median_log_rates(pairs: DataFrame, min_pairs: int) -> DataFrame:
    """Return `pair_count` and median `log_rate` per month and ordered currency pair with at least `min_pairs` rates."""
    log_rates = pairs.filter("implied_rate IS NOT NULL").select(
        *_CURRENCY_PAIR_KEY, BOOKINGS.key, F.ln("implied_rate").alias("log_rate")
    )

    def select_median_rows(df: DataFrame, groups: SkewAwareGroups) -> DataFrame:
        ranked = groups.prepare(groups.with_position(df, ["log_rate", BOOKINGS.key]))
        return groups.with_totals(ranked, pair_count=F.count("*")).filter(
            "abs(2 * position - pair_count - 1) <= 1"
        )

    median_rows = (
        SkewAwareGroups.of(log_rates, _CURRENCY_PAIR_KEY)
        .separately(log_rates, select_median_rows)
        .filter(F.col("pair_count") >= min_pairs)
    )
    return median_rows.groupBy(*_CURRENCY_PAIR_KEY, "pair_count").agg(
        F.avg("log_rate").alias("log_rate")
    )


def fit_rates(links: DataFrame) -> DataFrame:
    """Fit consistent rates for each month. Each group holds at most one row per ordered currency pair."""
    month_col, *currency_cols = _CURRENCY_PAIR_KEY
    return walk_groups(
        links, [month_col], currency_cols, _fit_monthly_rates, _RATE_SCHEMA
    )


def _fit_monthly_rates(links: Iterable) -> Iterator[tuple]:
    """Solve the normal equations (the graph Laplacian), fixing each component's base currency at log rate zero."""
    links = list(links)
    codes = sorted(
        {
            code
            for link in links
            for code in (link.internal_currency, link.external_currency)
        }
    )
    index_by_code = {code: index for index, code in enumerate(codes)}
    laplacian = np.zeros((len(codes), len(codes)))
    rhs = np.zeros(len(codes))
    base_indices = np.arange(len(codes))
    for link in links:
        endpoints = [
            index_by_code[link.internal_currency],
            index_by_code[link.external_currency],
        ]
        laplacian[np.ix_(endpoints, endpoints)] += link.pair_count * np.array(
            [[1, -1], [-1, 1]]
        )
        rhs[endpoints] += link.pair_count * link.log_rate * np.array([1, -1])
        base_indices[base_indices == base_indices[endpoints].max()] = base_indices[
            endpoints
        ].min()
    is_free = base_indices != np.arange(len(codes))
    log_rates = np.zeros(len(codes))
    log_rates[is_free] = np.linalg.solve(
        laplacian[np.ix_(is_free, is_free)], rhs[is_free]
    )
    return zip(
        codes, (codes[index] for index in base_indices), np.exp(log_rates), strict=True
    )


def _get_one_to_one_pairs(tables: Tables) -> DataFrame:
    def filter_unique_references(
        df: DataFrame, id_col: str, side: str, *extra_cols: str
    ) -> DataFrame:
        by_reference = df.filter(~is_blank("matching_reference")).groupBy(
            "matching_reference", "account_id"
        )
        record = F.min(F.struct(id_col, "currency_code", "amount", *extra_cols)).alias(
            side
        )
        return (
            by_reference.agg(record, F.count("*").alias("holders"))
            .filter("holders = 1")
            .drop("holders")
        )

    return (
        filter_unique_references(tables.bookings, BOOKINGS.key, "booking")
        .join(
            filter_unique_references(tables.lines, LINES.key, "line", "value_date"),
            ["matching_reference", "account_id"],
        )
        .filter("booking.currency_code <> line.currency_code")
        .selectExpr(
            f"booking.{BOOKINGS.key}",
            f"line.{LINES.key}",
            "trunc(line.value_date, 'month') AS rate_month",
            "booking.currency_code AS internal_currency",
            "line.currency_code AS external_currency",
            "if(least(booking.amount, line.amount) > 0, double(line.amount) / booking.amount, NULL) AS implied_rate",
            "booking.amount = line.amount AS is_miscoded",
        )
    )
