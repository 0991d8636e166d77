"""Find statement lines that settle several batches of bookings as one net amount (receipts minus payments)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import codes
from tieout.defaults import DATE_TOLERANCE_DAYS
from tieout.functions.amounts import signed_amount
from tieout.operators.groups import SkewAwareGroups
from tieout.operators.sequential import walk_groups
from tieout.operators.skew import join_salted
from tieout.schema import BOOKINGS, LINES, MONEY, MONEY_TOTAL
from tieout.sources.scratch import materialize
from tieout.sources.tables import Source, open_tables
from tieout.transactions import IS_BOOKING, IS_LINE, strays

_POOL_KEY = ("account_id", "currency_code")
_POOL_DAY_KEY = (*_POOL_KEY, "settlement_date")
_LINE_GROUP_KEY = (*_POOL_KEY, "value_date", "net_amount")

# Build the power set of `parts`: start with the empty subset, then append a copy of every subset with each part added.
_BATCH_SUBSETS_SQL = f"""aggregate(
    parts,
    array(struct(0L AS batches, CAST(0 AS {MONEY_TOTAL}) AS net, 0L AS size)),
    (so_far, part) -> concat(so_far, transform(so_far, subset -> struct(
        subset.batches | part.batches AS batches, subset.net + part.net AS net, subset.size + part.size AS size))))"""


def netted_batches(
    spark: SparkSession, source: Source, max_days: int = DATE_TOLERANCE_DAYS
) -> DataFrame:
    """Match unmatched lines to the exact net of complete same-day batches, using each batch and line at most once.

    A batch is all of an account's unmatched bookings with the same settlement date, type and direction. A
    candidate net sums the receipts, the payments or both for any subset of types, and is compared with lines dated
    up to `max_days` later. Subsets of individual bookings are not searched, because a few dozen bookings can sum
    to almost any amount by chance. An account has at most 3,072 candidates per day, regardless of booking volume.

    Conflicts are resolved by shortest delay, then by highest booking count. Returns one row per matched booking;
    the `signed_amount` values of a line's bookings sum to its `net_amount`.
    """
    unmatched = strays(
        open_tables(spark, source),
        *_POOL_KEY,
        "transaction_type",
        "direction",
        "amount",
    )
    signed = unmatched.filter(F.col("direction").isin(*codes.DIRECTIONS)).withColumn(
        "signed_amount", signed_amount()
    )
    bookings = _with_batch_bit(signed.filter(IS_BOOKING))
    lines = signed.filter(IS_LINE).selectExpr(
        *_POOL_KEY,
        "business_date AS value_date",
        "signed_amount AS net_amount",
        f"transaction_id AS {LINES.key}",
    )

    value_dates = f"posexplode(sequence(settlement_date, settlement_date + {max_days})) AS (delay, value_date)"
    line_counts = lines.groupBy(*_LINE_GROUP_KEY).agg(F.count("*").alias("line_count"))
    candidates = (
        _enumerate_nets(bookings)
        .selectExpr("*", value_dates)
        .join(line_counts.hint("merge"), list(_LINE_GROUP_KEY))
    )
    selected_nets = walk_groups(
        candidates,
        _POOL_KEY,
        ["delay", F.desc("booking_count"), "settlement_date", "batches"],
        _select_nets_greedily,
        f"settlement_date date, batches long, booking_count long, value_date date, net_amount {MONEY}, position long",
    )

    ranked_lines = SkewAwareGroups.of(lines, _LINE_GROUP_KEY).with_position(
        lines, [LINES.key]
    )
    matched_lines = materialize(
        selected_nets.join(ranked_lines, [*_LINE_GROUP_KEY, "position"])
    )
    return (
        join_salted(bookings, matched_lines, _POOL_DAY_KEY, BOOKINGS.key)
        .filter("(batches & batch) <> 0")
        .select(
            LINES.key,
            BOOKINGS.key,
            *_POOL_DAY_KEY,
            "value_date",
            "signed_amount",
            "net_amount",
            "booking_count",
        )
    )


def _with_batch_bit(bookings: DataFrame) -> DataFrame:
    """Add `batch`, a bitmask with one bit set for the type and direction. Unknown types are treated as one type."""
    return (
        bookings.withColumnsRenamed(
            {"business_date": "settlement_date", "transaction_id": BOOKINGS.key}
        )
        .withColumn(
            "type_number",
            F.array_position(
                F.lit(list(codes.TRANSACTION_TYPES)), F.col("transaction_type")
            ),
        )
        .withColumn(
            "batch",
            F.expr("shiftleft(1L, int(2 * type_number) + int(direction = 'OUT'))"),
        )
    )


def _enumerate_nets(bookings: DataFrame) -> DataFrame:
    """Return every candidate net of two or more bookings, with its `batches` bitmask.

    The number of candidates per day is bounded by the number of transaction types.
    """
    return (
        bookings.selectExpr("*", "explode(array(direction, 'BOTH')) AS scope")
        .groupBy(*_POOL_DAY_KEY, "scope", "type_number")
        .agg(
            F.expr(
                "struct(bit_or(batch) AS batches, sum(signed_amount) AS net, count(*) AS size) AS part"
            )
        )
        .groupBy(*_POOL_DAY_KEY, "scope")
        .agg(F.collect_list("part").alias("parts"))
        .selectExpr(*_POOL_DAY_KEY, f"inline({_BATCH_SUBSETS_SQL})")
        .filter("size >= 2")
        .selectExpr(
            *_POOL_DAY_KEY,
            "batches",
            f"try_cast(net AS {MONEY}) AS net_amount",
            "size AS booking_count",
        )
    )


def _select_nets_greedily(options: Iterable) -> Iterator[tuple]:
    """Select candidates in priority order, skipping any that reuse a batch or have no line available."""
    used_batches, used_lines = Counter(), Counter()
    for option in options:
        day = option.settlement_date
        line_key = (option.value_date, option.net_amount)
        if (
            not used_batches[day] & option.batches
            and used_lines[line_key] < option.line_count
        ):
            used_batches[day] |= option.batches
            used_lines[line_key] += 1
            yield day, option.batches, option.booking_count, *line_key, used_lines[
                line_key
            ]
