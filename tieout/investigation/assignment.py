"""Minimum-cost assignment of bookings to lines that share a reference, minimizing the total amount difference.

When both sides are the same size, pairing in amount order is optimal, so the problem reduces to choosing which
transactions of the larger side to leave unpaired. In ascending amount order, take a running sum of +1 for the larger
side and -1 for the smaller. There is an optimal assignment that only pairs transactions whose steps cross the same
*level* (Karp and Li, "Two special cases of the assignment problem", 1975). Each level between zero and the final sum
has one surplus transaction, and running sums identify the best one to exclude. Only window operations are needed, so
a group of any size can be distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.functions.amounts import total
from tieout.functions.text import is_blank
from tieout.matching.rules import MOVEMENT_KEY
from tieout.operators.groups import SkewAwareGroups, top_n_per_group
from tieout.schema import BOOKINGS, LINES
from tieout.sources.scratch import stage
from tieout.sources.tables import Source
from tieout.transactions import (
    IS_BOOKING,
    IS_LINE,
    get_all_transactions,
    outstanding,
    with_side_position,
)

PAIRS_TABLE = "least_difference_pairs"

_GROUP_KEY = MOVEMENT_KEY[1:]
_SORT_COLUMNS = ["amount", "side", "transaction_id"]


def least_difference_pairing(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Pair outstanding bookings and lines that share a reference, minimizing the total amount difference.

    Transactions are grouped by account, non-blank reference, type, direction and currency. A group must contain both
    sides and at least three transactions. Every transaction on the smaller side is paired. The pairs with their
    `amount_difference`, and the unpaired transactions, are written to `least_difference_pairs`. Returns each group's
    counts and `total_difference`.
    """
    storage = Books.open(spark, source, target)
    tables = storage.tables
    referenced = (
        get_all_transactions(tables)
        .filter(~is_blank("matching_reference"))
        .select(*MOVEMENT_KEY, *_SORT_COLUMNS)
    )
    groups = SkewAwareGroups.of(referenced, MOVEMENT_KEY)
    side_counts = {
        "bookings": F.expr(f"count_if({IS_BOOKING})"),
        "lines": F.expr(f"count_if({IS_LINE})"),
    }
    with_counts = groups.with_totals(
        groups.prepare(outstanding(referenced, tables.results)), **side_counts
    )
    ambiguous = stage(
        with_counts.filter("least(bookings, lines) > 0 AND bookings + lines > 2")
    )

    flagged = groups.prepare(
        ambiguous.join(
            _select_unpaired(ambiguous, groups), ["side", "transaction_id"], "left"
        )
    )
    pairs = (
        with_side_position(
            flagged, groups, _SORT_COLUMNS, takes_part="is_spared IS NULL"
        )
        .groupBy(*MOVEMENT_KEY, "position")
        .agg(
            F.expr(f"max(if({IS_BOOKING}, transaction_id, NULL)) AS {BOOKINGS.key}"),
            F.expr(f"max(if({IS_LINE}, transaction_id, NULL)) AS {LINES.key}"),
            F.expr(
                f"max(if({IS_BOOKING}, amount, NULL)) - max(if({IS_LINE}, amount, NULL)) AS amount_difference"
            ),
        )
    )
    return (
        storage.store.replace(PAIRS_TABLE, pairs.drop("reference_hash", "position"))
        .groupBy(*_GROUP_KEY)
        .agg(
            F.count(BOOKINGS.key).alias("booking_count"),
            F.count(LINES.key).alias("line_count"),
            F.count("amount_difference").alias("pair_count"),
            total(F.abs("amount_difference")).alias("total_difference"),
        )
    )


def _select_unpaired(ambiguous: DataFrame, groups: SkewAwareGroups) -> DataFrame:
    """Select the transactions to leave unpaired: one for each level with an odd transaction count.

    The sides alternate within such a level, so excluding one transaction pairs the rest with their neighbours. The
    resulting cost is `constant + amount - 2 * signed`, where `signed` is the running sum of `amount * step`.
    """
    unbalanced = ambiguous.filter("bookings <> lines")
    with_step = unbalanced.withColumn(
        "step", F.expr(f"if(({IS_BOOKING}) = (bookings > lines), 1, -1)")
    )
    with_height = groups.with_running(
        with_step, _SORT_COLUMNS, {"height": F.col("step")}
    )
    with_level = with_height.withColumn("level", F.expr("height + int(step < 0)"))
    surplus_levels = groups.prepare(
        with_level.filter("level BETWEEN 1 AND abs(bookings - lines)")
    )
    level_groups = groups.split_by("level")
    running_sums = level_groups.with_running(
        surplus_levels,
        _SORT_COLUMNS,
        {"signed": F.expr("if(step > 0, amount, -amount)")},
    )
    lowest_cost = top_n_per_group(
        running_sums.filter("step > 0"),
        level_groups.keys,
        [F.expr("amount - signed - signed"), *_SORT_COLUMNS],
    )
    return lowest_cost.selectExpr("side", "transaction_id", "true AS is_spared")
