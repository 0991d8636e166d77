"""Streaming exact matching and duplicate detection.

Late data can change earlier results: a lower id displaces a paired transaction, or an earlier duplicate becomes
the original. Late rows are therefore never dropped. All input is stored in a history table, and each batch
recomputes the keys it affects. Unlike per-key streaming state, this stays parallel when one key is heavily skewed.
The history table is clustered by date and key, so a batch reads only the pages that may contain its keys. A new row
shifts only the rows that sort after it, so a batch writes results only from that position onward.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import is_blank
from tieout.operators.groups import SkewAwareGroups
from tieout.operators.pruning import cluster_by, build_range_filter
from tieout.schema import LINES
from tieout.sources.scratch import ScratchStore
from tieout.sources.store import Store
from tieout.sources.tables import Source, open_tables
from tieout.streaming.runner import (
    DEFAULT_BATCHES,
    open_stream,
    run_batches,
    read_transaction_stream,
)
from tieout.streaming.sinks import UpsertTable, keep_latest
from tieout.transactions import (
    DUPLICATE_KEY,
    EXACT_KEY,
    IS_BOOKING,
    IS_LINE,
    PAIR_ID_COLUMNS,
    lines_to_transactions,
    pair_by_id,
    get_settled_ids,
)

EXACT_PAIRS = UpsertTable(
    "exact_pairs", keep_latest([*EXACT_KEY, "position"], ["batch"])
)
DUPLICATE_ALERTS = UpsertTable("duplicate_alerts", keep_latest([LINES.key], ["batch"]))


def stream_exact_match(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Find exact matches between outstanding bookings and lines as they arrive, with no limit on lateness.

    Transactions with the same key are paired one-to-one in id order; any surplus stays pending. Returns all pairs
    found so far.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        pruned_settled = settled.filter(build_range_filter(batch_df, "transaction_id"))
        outstanding = batch_df.join(
            pruned_settled, ["transaction_id", "side"], "left_anti"
        )
        _upsert_batch(
            store, EXACT_PAIRS, outstanding, batch, EXACT_KEY, _find_exact_pairs
        )

    matchable = read_transaction_stream(tables, store, batches).filter(
        ~is_blank("matching_reference")
    )
    with ScratchStore(spark) as scratch:
        settled = scratch.stage(
            cluster_by(get_settled_ids(tables.results), "transaction_id")
        )
        run_batches(
            matchable.select("transaction_id", "side", *EXACT_KEY),
            store,
            EXACT_PAIRS.name,
            write_batch,
        )
    return EXACT_PAIRS.read(store).selectExpr(
        *PAIR_ID_COLUMNS,
        "account_id",
        "matching_reference",
        "currency_code",
        "amount",
        "business_date AS match_date",
    )


def stream_duplicate_alerts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Flag duplicate statement lines as they arrive, treating the earliest line in each group as the original."""
    tables = open_tables(spark, source)
    store = Store(spark, target)

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        _upsert_batch(
            store,
            DUPLICATE_ALERTS,
            batch_df,
            batch,
            DUPLICATE_KEY,
            _find_duplicate_lines,
        )

    run_batches(
        lines_to_transactions(open_stream(tables, LINES, store, batches)),
        store,
        DUPLICATE_ALERTS.name,
        write_batch,
    )
    return DUPLICATE_ALERTS.read(store).drop("batch")


def _find_exact_pairs(transactions: DataFrame, groups: SkewAwareGroups) -> DataFrame:
    min_new_ids = {
        f"first_new_{name}": F.expr(f"min(if(is_new AND {side}, transaction_id, NULL))")
        for name, side in zip(PAIR_ID_COLUMNS, (IS_BOOKING, IS_LINE), strict=True)
    }
    pairs = pair_by_id(
        groups.prepare(groups.with_totals(transactions, **min_new_ids)), groups
    ).filter(IS_BOOKING)
    changed = pairs.filter(
        " OR ".join(f"{name} >= first_new_{name}" for name in PAIR_ID_COLUMNS)
    )
    return changed.select(*PAIR_ID_COLUMNS, *EXACT_KEY, "position")


def _find_duplicate_lines(lines: DataFrame, groups: SkewAwareGroups) -> DataFrame:
    order_by = ["created_at", "transaction_id"]
    sort_key = F.struct(*order_by)
    with_original = groups.with_totals(
        lines,
        original_id=F.min_by("transaction_id", sort_key),
        first_new=F.min(F.when(F.col("is_new"), sort_key)),
    )
    duplicates = groups.prepare(with_original.filter("transaction_id <> original_id"))
    changed = groups.with_position(duplicates, order_by).filter(
        sort_key >= F.col("first_new")
    )
    return changed.selectExpr(
        f"transaction_id AS {LINES.key}",
        "original_id",
        "int(position + 1) AS copy_no",
        "account_id",
        "amount",
        "created_at",
    )


def _upsert_batch(
    store: Store,
    output: UpsertTable,
    batch_df: DataFrame,
    batch: int,
    keys: Sequence[str],
    compute: Callable[[DataFrame, SkewAwareGroups], DataFrame],
) -> None:
    """Append a batch to the history table, recompute the affected keys and upsert the result into `output`.

    `compute` receives all rows for those keys, with an `is_new` flag marking the rows from this batch.
    """
    epoch_day = "bigint(unix_date(business_date))"
    cluster_key = F.expr(
        f"shiftleft(coalesce({epoch_day}, 0), 40) + shiftrightunsigned(xxhash64({', '.join(keys)}), 24)"
    )
    batch_df = batch_df.withColumns({"batch": F.lit(batch), "place": cluster_key})
    history_table = UpsertTable(
        f"{output.name}_arrivals", lambda df: cluster_by(df, "place")
    )
    history_table.upsert(store, batch_df.sortWithinPartitions("place"), batch)

    history = store.read(history_table.name, batch_df.schema)
    # Filtering on `place` alone is safe despite hash collisions: recomputing an unaffected key is a no-op.
    batch_keys = history.filter(F.col("batch") == batch).select(
        "place", F.xxhash64(*keys).alias("key")
    )
    pruned_history = history.filter(build_range_filter(batch_keys, "place"))
    groups = SkewAwareGroups.of(pruned_history, keys)
    is_hot = F.xxhash64(*keys).isin(*groups.hot)
    affected = pruned_history.filter(~is_hot).join(
        batch_keys.distinct(), "place", "left_semi"
    )
    if groups.hot:
        batch_hot_keys = [
            row.key
            for row in batch_keys.filter(F.col("key").isin(*groups.hot))
            .distinct()
            .collect()
        ]
        affected = affected.unionByName(
            pruned_history.filter(F.xxhash64(*keys).isin(*batch_hot_keys))
        )
    affected = groups.prepare(affected.withColumn("is_new", F.col("batch") == batch))
    output.upsert(
        store, compute(affected, groups).withColumn("batch", F.lit(batch)), batch
    )
