"""One-to-one pairing of equal amounts that have no usable reference, such as standing orders.

Within each account, currency, direction and amount, both sides are ranked by date and id. Pairs are computed on
ranges of positions, such as "bookings 1 to 900 match lines 41 to 940", and only expanded to transaction ids at the
end. The pairing step therefore costs the same for a day with millions of equal payments as for a day with one.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.codes import INTERNAL
from tieout.defaults import DATE_TOLERANCE_DAYS
from tieout.operators.frames import union_all
from tieout.operators.groups import SkewAwareGroups
from tieout.operators.sequential import walk_groups
from tieout.operators.skew import HotKeys, join_lookup
from tieout.session import get_shuffle_partitions, get_max_task_rows
from tieout.sources.scratch import materialize
from tieout.sources.store import Store
from tieout.sources.tables import Source, Tables, open_tables
from tieout.transactions import IS_BOOKING, IS_LINE, strays, with_side_position

_KEY = ("amount", "account_id", "currency_code", "direction")
_CHAIN = (*_KEY, "chain")
_RANGES = "booking_position bigint, line_position bigint, size bigint"
_RUNS = "side string, block bigint, first_id bigint, day int, position bigint, size bigint, line_position bigint"
# Run rows are small and each step is expensive, so a block holds a multiple of the usual per-task row limit.
_BLOCK_FACTOR = 3


def nearest_date_pairing(
    spark: SparkSession, source: Source, max_days: int = DATE_TOLERANCE_DAYS
) -> DataFrame:
    """Pair unmatched bookings and lines of equal amount one to one, nearest dates first.

    Equivalent to greedy matching over candidate pairs ordered by day gap, booking id and line id, accepting a
    pair only if both transactions are still unpaired.
    """
    ranked, groups = _rank_unmatched(open_tables(spark, source))
    days = materialize(
        _with_daily_surplus(_aggregate_by_day(ranked), max_days).filter(
            "same_day > 0 OR contested > 0"
        )
    )
    same_day_ranges = days.filter("same_day > 0").selectExpr(
        *_KEY,
        "first_booking AS booking_position",
        "first_line AS line_position",
        "same_day AS size",
    )
    cross_day_ranges = _pair_runs(
        _build_contested_runs(ranked, days, groups), groups, max_days
    )
    return _explode_ranges_to_pairs(
        union_all([same_day_ranges, *cross_day_ranges]), ranked
    ).drop("currency_code")


def maximum_pairing(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    max_days: int = DATE_TOLERANCE_DAYS,
) -> DataFrame:
    """Compute a maximum one-to-one matching of unmatched bookings and lines of equal amount.

    Writes the pairs to `maximum_pairs`. Returns the counts of unmatched bookings, unmatched lines, pairs and
    leftover transactions per account and currency.
    """
    ranked, _ = _rank_unmatched(open_tables(spark, source))
    window_up_to = partial(
        Window.partitionBy(*_KEY).orderBy("day").rangeBetween, Window.unboundedPreceding
    )
    line_bounds = {
        "lines_too_old": F.coalesce(
            F.sum("lines").over(window_up_to(-max_days - 1)), F.lit(0)
        ),
        "last_line": F.sum("lines").over(window_up_to(max_days)),
    }
    days = (
        _aggregate_by_day(ranked)
        .withColumns(line_bounds)
        .filter("bookings > 0 AND last_line > lines_too_old")
    )
    ranges = walk_groups(
        days.drop("first_line"), _KEY, ["day"], _pair_oldest_first, _RANGES
    )
    pairs = Store(spark, target).replace(
        "maximum_pairs", _explode_ranges_to_pairs(ranges, ranked)
    )

    group_cols = ["account_id", "currency_code"]
    return (
        ranked.select(*group_cols, "side")
        .union(pairs.selectExpr(*group_cols, "'PAIR'"))
        .groupBy(*group_cols)
        .agg(
            F.expr(f"count_if({IS_BOOKING}) AS stray_booking_count"),
            F.expr(f"count_if({IS_LINE}) AS stray_line_count"),
            F.expr("count_if(side = 'PAIR') AS pair_count"),
        )
        .selectExpr(
            "*",
            "stray_booking_count + stray_line_count - 2 * pair_count AS leftover_count",
        )
    )


def _rank_unmatched(tables: Tables) -> tuple[DataFrame, SkewAwareGroups]:
    unmatched = strays(tables, *_KEY).selectExpr(
        "* EXCEPT (business_date)", "unix_date(business_date) AS day"
    )
    groups = SkewAwareGroups.of(unmatched, _KEY)
    return (
        materialize(with_side_position(unmatched, groups, ["day", "transaction_id"])),
        groups,
    )


def _aggregate_by_day(ranked: DataFrame) -> DataFrame:
    """Return each side's count and first position per key and day, so a key has at most one row per calendar day."""
    return ranked.groupBy(*_KEY, "day").agg(
        F.expr(f"count_if({IS_BOOKING}) AS bookings"),
        F.expr(f"count_if({IS_LINE}) AS lines"),
        F.expr(f"min(if({IS_BOOKING}, position, NULL)) AS first_booking"),
        F.expr(f"min(if({IS_LINE}, position, NULL)) AS first_line"),
    )


def _pair_oldest_first(days: Iterable) -> Iterator[tuple]:
    """Pair each day's bookings with the oldest unpaired lines in the date window, which maximizes the pair count."""
    line_offset = 0
    for day in days:
        line_offset = max(line_offset, day.lines_too_old)
        if size := min(day.bookings, day.last_line - line_offset):
            yield day.first_booking, line_offset + 1, size
            line_offset += size


def _with_daily_surplus(days: DataFrame, max_days: int) -> DataFrame:
    """Add each day's `same_day` pair count and `contested`, the surplus that could be paired with nearby days.

    Days with contested transactions share a `chain` id if they are within `max_days` of each other, directly or
    transitively.
    """
    by_day = Window.partitionBy(*_KEY).orderBy("day")
    date_window = by_day.rangeBetween(-max_days, max_days)
    surplus_bookings = F.expr("bookings - same_day")
    surplus_lines = F.expr("lines - same_day")
    contested_bookings = F.least(
        surplus_bookings, F.sum(surplus_lines).over(date_window)
    )
    contested_lines = F.least(surplus_lines, F.sum(surplus_bookings).over(date_window))
    preceding_contested = F.coalesce(
        F.sum("contested").over(by_day.rangeBetween(-max_days, -1)), F.lit(0)
    )
    return (
        days.withColumn("same_day", F.least("bookings", "lines"))
        .withColumn("contested", contested_bookings + contested_lines)
        .withColumn(
            "starts_chain", (F.col("contested") > 0) & (preceding_contested == 0)
        )
        .withColumn("chain", F.count_if("starts_chain").over(by_day))
    )


def _build_contested_runs(
    ranked: DataFrame, days: DataFrame, groups: SkewAwareGroups
) -> DataFrame:
    """Group contested transactions into runs with the same day and side and no competing id in between.

    Competing transactions are dated the same number of days before and after their candidate match, so their day
    numbers have the same parity.
    """
    surplus_index = f"position - if({IS_BOOKING}, first_booking, first_line) - same_day"
    parity_groups = groups.split_by("chain", "side", "is_odd")
    hot_days = HotKeys.of_sizes(
        days.withColumn("size", F.expr("bookings + lines")), [*_KEY, "day"], "size"
    )
    contested = parity_groups.prepare(
        hot_days.join(ranked, days.filter("contested > 0"), "transaction_id")
        .filter(f"{surplus_index} BETWEEN 0 AND contested - 1")
        .selectExpr(
            *_KEY,
            "chain",
            "side",
            "day & 1 AS is_odd",
            "day",
            "position",
            "transaction_id",
        )
    )
    return (
        parity_groups.with_position(contested, ["transaction_id"], "id_rank")
        .groupBy(*parity_groups.keys, "day", F.expr("id_rank - position AS run"))
        .agg(
            F.min("transaction_id").alias("first_id"),
            F.min("position").alias("position"),
            F.count("*").alias("size"),
        )
    )


def _pair_runs(
    runs: DataFrame, groups: SkewAwareGroups, max_days: int
) -> Iterator[DataFrame]:
    """Yield paired ranges, splitting each side of a chain into blocks by id.

    Chains with a single block per side are processed in one pass.
    """
    side_groups = groups.split_by("chain", "side")
    block = F.expr(
        f"(run_number - 1) div {_BLOCK_FACTOR * get_max_task_rows(runs.sparkSession)}"
    )
    runs = materialize(
        side_groups.with_position(
            side_groups.prepare(runs), ["first_id"], "run_number"
        ).withColumn("block", block)
    )
    gaps = range(1, max_days + 1)
    if not runs.filter("block > 0").isEmpty():
        last_blocks = runs.groupBy(*_CHAIN).agg(
            F.expr(f"max(if({IS_BOOKING}, block, 0)) AS last_booking_block"),
            F.expr(f"max(if({IS_LINE}, block, 0)) AS last_line_block"),
        )
        multi_block_chains = materialize(
            last_blocks.filter("last_booking_block + last_line_block > 0")
        )
        last_step = multi_block_chains.agg(
            F.expr("max(last_booking_block + last_line_block)")
        ).first()[0]
        yield from _pair_multi_block_chains(
            join_lookup(runs, multi_block_chains, _CHAIN, "first_id"), gaps, last_step
        )
        runs = join_lookup(runs, multi_block_chains, _CHAIN, "first_id", "left_anti")
    yield _select_paired_ranges(
        walk_groups(
            runs, _CHAIN, ["first_id"], partial(_match_nearest_dates, gaps=gaps), _RUNS
        )
    )


def _pair_multi_block_chains(
    runs: DataFrame, gaps: Iterable[int], last_step: int
) -> Iterator[DataFrame]:
    """Pair multi-block chains in wavefront order, shuffling only the blocks that are active in each step.

    Booking block i is matched against line block j in step i + j. By then, each has been matched against all
    lower blocks of the other side, so the result equals a single sequential pass over the whole chain.
    """
    keys = [*_CHAIN, "last_booking_block", "last_line_block"]
    columns = [*keys, *(field.name for field in fields(_TransactionRange))]
    for gap in gaps:
        pending_runs = materialize(runs.select(*columns))
        leftover_dfs = []
        active_runs = pending_runs.limit(0)
        for step in range(last_step + 1):
            active_runs = active_runs.union(pending_runs.filter(F.col("block") == step))
            keyed_runs = active_runs.withColumn(
                "meeting", F.expr(f"if({IS_BOOKING}, block, {step} - block)")
            )
            match_fn = partial(_match_nearest_dates, gaps=[gap])
            match_results = materialize(
                walk_groups(
                    keyed_runs, [*keys, "meeting"], ["first_id"], match_fn, _RUNS
                )
            )
            yield _select_paired_ranges(match_results)
            unpaired_runs = match_results.filter("line_position = 0").select(*columns)
            is_block_done = F.expr(
                f"{step} - block >= if({IS_BOOKING}, last_line_block, last_booking_block)"
            )
            leftover_dfs.append(unpaired_runs.filter(is_block_done))
            active_runs = unpaired_runs.filter(~is_block_done)
        runs = union_all(leftover_dfs)


def _select_paired_ranges(match_results: DataFrame) -> DataFrame:
    return match_results.filter("line_position > 0").selectExpr(
        *_KEY, "position AS booking_position", "line_position", "size"
    )


@dataclass(slots=True)
class _TransactionRange:
    side: str
    block: int
    first_id: int
    day: int
    position: int
    size: int

    def take(self, size: int, line_position: int = 0) -> tuple:
        """Remove the first `size` transactions and return them as an output row. `line_position` 0 means unpaired."""
        self.position += size
        self.size -= size
        return (
            self.side,
            self.block,
            self.first_id,
            self.day,
            self.position - size,
            size,
            line_position,
        )


def _match_nearest_dates(rows: Iterable, gaps: Iterable[int]) -> Iterator[tuple]:
    """For each gap, match bookings in id order to the unpaired lines with the lowest ids that many days away."""
    runs = [
        _TransactionRange(
            row.side, row.block, row.first_id, row.day, row.position, row.size
        )
        for row in rows
    ]
    bookings, lines_by_day = [], defaultdict(deque)
    for run in runs:
        (bookings if run.side == INTERNAL else lines_by_day[run.day]).append(run)

    for gap, booking in product(gaps, bookings):
        queues = (lines_by_day[booking.day - gap], lines_by_day[booking.day + gap])
        while booking.size and any(queues):
            queue = min(filter(None, queues), key=lambda lines: lines[0].first_id)
            size = min(booking.size, queue[0].size)
            yield booking.take(size, queue[0].position)
            queue[0].take(size)
            if not queue[0].size:
                queue.popleft()
    yield from (run.take(run.size) for run in runs if run.size)


def _explode_ranges_to_pairs(ranges: DataFrame, ranked: DataFrame) -> DataFrame:
    """Explode paired ranges into transaction pairs. Long ranges are chunked first to spread them across tasks."""
    spark = ranges.sparkSession
    chunk_size = get_max_task_rows(spark)
    positions = (
        ranges.selectExpr("*", f"explode(sequence(0, size - 1, {chunk_size})) AS start")
        .repartition(get_shuffle_partitions(spark), *_KEY, "booking_position", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {chunk_size}, size) - 1)) AS step",
        )
        .selectExpr(
            *_KEY,
            "booking_position + step AS booking_position",
            "line_position + step AS line_position",
        )
    )
    for side_name, side_filter in (("booking", IS_BOOKING), ("line", IS_LINE)):
        side_df = ranked.filter(side_filter).selectExpr(
            *_KEY,
            f"position AS {side_name}_position",
            f"struct(transaction_id, day) AS {side_name}",
        )
        positions = positions.join(
            side_df.hint("merge"), [*_KEY, f"{side_name}_position"]
        )
    return positions.selectExpr(
        "booking.transaction_id AS internal_transaction_id",
        "line.transaction_id AS external_transaction_id",
        "account_id",
        "currency_code",
        "amount",
        "abs(booking.day - line.day) AS date_difference_days",
    )
