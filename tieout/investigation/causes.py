"""Root cause attribution for open breaks, combining the results of the other investigations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.breaks import is_open
from tieout.investigation.candidates import (
    find_wrong_account_lines,
    find_mistyped_reference_lines,
)
from tieout.investigation.completeness import statement_gaps
from tieout.investigation.settlements import (
    BATCH_KEY,
    INSTALMENT_KEY,
    find_instalment_groups,
    match_payouts_to_batches,
)
from tieout.investigation.statements import repeated_statement_imports
from tieout.operators.frames import union_all
from tieout.operators.skew import join_lookup, join_salted
from tieout.schema import EXCEPTION_TYPES, RESULTS
from tieout.session import run_concurrently
from tieout.sources.scratch import materialize
from tieout.sources.store import Store
from tieout.sources.tables import Source, Tables, open_tables
from tieout.transactions import (
    IS_BOOKING,
    get_all_transactions,
    explode_by_transaction,
    bookings_to_transactions,
    lines_to_transactions,
    strays,
)

_TRANSACTION_KEY = ["transaction_id", "side"]


def open_break_causes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Label every open break with its likely business causes, and flag those that remain unexplained.

    A cause applies if its investigation flags the break's booking or line; `evidence_side` indicates which.
    A break with no cause gets a single UNEXPLAINED row. The result overwrites `open_break_causes`.
    """
    tables = open_tables(spark, source)
    unmatched = strays(tables, *BATCH_KEY, "amount", "matching_reference")
    investigations = {
        "WRONG_ACCOUNT": lambda: explode_by_transaction(
            find_wrong_account_lines(unmatched)
        ),
        "MISTYPED_REFERENCE": lambda: explode_by_transaction(
            find_mistyped_reference_lines(unmatched)
        ),
        "PARTIAL_SETTLEMENT": lambda: _find_instalment_transactions(
            get_all_transactions(tables)
        ),
        "BATCHED_PAYOUT": lambda: _find_payout_transactions(unmatched),
        "MISSING_STATEMENT": lambda: _find_statement_gap_bookings(tables),
        "REPEATED_IMPORT": lambda: _find_repeated_statement_lines(tables),
    }
    findings = run_concurrently(spark, investigations).items()
    evidence = union_all(
        rows.select(*_TRANSACTION_KEY, F.lit(cause).alias("cause"))
        for cause, rows in findings
    )

    breaks = tables.results.filter(is_open())
    causes = (
        join_salted(
            explode_by_transaction(breaks, RESULTS.key),
            evidence.distinct(),
            _TRANSACTION_KEY,
            RESULTS.key,
        )
        .groupBy(RESULTS.key, "cause")
        .agg(F.expr("if(min(side) = max(side), min(side), 'BOTH') AS evidence_side"))
    )
    labelled_breaks = (
        breaks.join(tables.exception_types, EXCEPTION_TYPES.key, "left")
        .join(causes, RESULTS.key, "left")
        .selectExpr(
            RESULTS.key,
            "coalesce(cause, 'UNEXPLAINED') AS cause",
            "evidence_side",
            "exception_code",
        )
    )
    return Store(spark, target).replace("open_break_causes", labelled_breaks)


def _find_instalment_transactions(transactions: DataFrame) -> DataFrame:
    return _semi_join_transactions(
        transactions, find_instalment_groups(transactions).select(*INSTALMENT_KEY)
    )


def _find_payout_transactions(unmatched: DataFrame) -> DataFrame:
    payouts = materialize(match_payouts_to_batches(unmatched))
    bookings = _semi_join_transactions(
        unmatched.filter(IS_BOOKING),
        payouts.selectExpr(*BATCH_KEY, "settlement_date AS business_date"),
    )
    return payouts.select(*_TRANSACTION_KEY).union(bookings.select(*_TRANSACTION_KEY))


def _find_statement_gap_bookings(tables: Tables) -> DataFrame:
    gaps = statement_gaps(tables.spark, tables)
    gap_days = gaps.selectExpr(
        "account_id", "explode(sequence(first_date, last_date)) AS business_date"
    )
    return _semi_join_transactions(bookings_to_transactions(tables.bookings), gap_days)


def _find_repeated_statement_lines(tables: Tables) -> DataFrame:
    duplicate_pairs = repeated_statement_imports(tables.spark, tables)
    statements = duplicate_pairs.selectExpr(
        "account_id", "explode(array(first_statement, second_statement)) AS origin"
    )
    return _semi_join_transactions(lines_to_transactions(tables.lines), statements)


def _semi_join_transactions(transactions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the transactions that match a row of `lookup`, using all of its columns as the join key."""
    return join_lookup(
        transactions,
        materialize(lookup.distinct()),
        lookup.columns,
        "transaction_id",
        "left_semi",
    )
