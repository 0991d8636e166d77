"""Mix sources to target weights using hash-threshold sampling.

Each document gets a seeded hash. A source is repeated in full as many times as its target allows, and the remainder
is filled with the documents whose hash is below a threshold. The threshold comes from a histogram of document sizes
over the leading hash bits, refining only the boundary bucket. Documents are never sorted, and the sample for a smaller
budget is always a subset of the sample for a larger one. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.corpus import wrap_rows_in_struct, text_or_empty, word_count
from tieout.operators.skew import join_lookup
from tieout.sources.scratch import ScratchStore, stage

_HASH_BITS = 60
_BITS_PER_LEVEL = 12
_THRESHOLD_KEY = ["group", "budget"]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by `plan_mix`.

    `thresholds` has one row per source and budget, with `source_size`, `target`, full `passes` and hash `threshold`.
    """

    thresholds: DataFrame
    sized: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def allocation(self, budget: float) -> DataFrame:
        """Return each document's `doc_id`, `source`, `size` and `copies`, plus its `source_size` and source `target`."""
        allocated = self._with_copies(self.sized, budget)
        return allocated.select(
            "doc_id", "group.source", "size", "source_size", "target", "copies"
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the sampled documents, one row per copy. All input columns are preserved, regardless of name."""
        allocated = self._with_copies(
            wrap_rows_in_struct(docs, group=_group(), hash=_sampling_hash(self.seed)),
            budget,
        )
        return allocated.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("row.*")

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not for {budget}."
            )
        budget_thresholds = self.thresholds.filter(F.col("budget") == budget)
        copies = F.col("passes") + (F.col("hash") < F.col("threshold")).cast("int")
        return join_lookup(
            df, budget_thresholds, ["group"], F.spark_partition_id()
        ).withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: float = 2,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Compute the hash thresholds that split each budget across sources by weight.

    A budget is a multiple of the corpus size. `size` is the document size and defaults to the word count; pass a
    token count column to mix by tokens. `weights` is a mapping from source to weight, or a DataFrame with `source` and
    `weight` columns. Each target is capped at `max_repeats` times the source size, and the excess is redistributed to
    the other sources by weight. Each source's sampled size is within half a document of its target.

    A null source is treated as a regular source. Null or empty texts have size 0, and sources with no weight or a
    total size of 0 are excluded. Long texts are not truncated. Rows with the same id are counted separately but sampled
    together; if the id is null, the text is hashed instead. Empty input gives an empty mix, and other columns are
    ignored.
    """
    if not budgets or min(budgets) < 0 or max_repeats <= 0:
        raise ValueError(
            "Give at least one budget, none of them negative, and a positive max_repeats."
        )
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    size_col = F.coalesce(
        (word_count() if size is None else size).cast("long"), F.lit(0)
    )
    doc_sizes = stage(
        docs.select(
            "doc_id",
            _group().alias("group"),
            _sampling_hash(seed).alias("hash"),
            size_col.alias("size"),
        )
    )
    sources = _with_weights(
        doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size")), weights
    )
    with ScratchStore(docs.sparkSession) as scratch:
        targets = scratch.stage(_allocate_targets(sources, budgets, max_repeats))
        hash_thresholds = _find_hash_thresholds(
            doc_sizes,
            targets.filter("rest > 0").select(*_THRESHOLD_KEY, "rest"),
            scratch,
        )
        thresholds = stage(
            targets.drop("rest")
            .join(hash_thresholds, _THRESHOLD_KEY, "left")
            .fillna({"threshold": 0})
        )
    return MixPlan(thresholds, doc_sizes, budgets, seed)


def _group() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _sampling_hash(seed: int) -> Column:
    sampling_key = F.coalesce(F.col("doc_id").cast("string"), text_or_empty())
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), sampling_key), 64 - _HASH_BITS)


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | DataFrame
) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = F.array(
            *(
                F.struct(F.lit(source), F.lit(float(weight)))
                for source, weight in weights.items()
            )
        )
        typed_entries = entries.cast("array<struct<source: string, weight: double>>")
        weights = sources.sparkSession.range(1).select(F.inline(typed_entries))
    group_weights = weights.groupBy(_group().alias("group")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return sources.join(group_weights, "group", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )


def _allocate_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: float
) -> DataFrame:
    """Allocate each budget by weight, subject to per-source caps (water-filling). Takes one row per source.

    Sources reach their caps in ascending order of cap / weight. For each source, assuming that only the preceding
    sources are capped gives a candidate size per unit of weight. The largest candidate is the one that uses the budget.
    """
    budget_window = Window.partitionBy("budget")
    ordered_window = budget_window.orderBy(F.try_divide("cap", "weight"), "group")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(col_name: str) -> Column:
        return F.coalesce(F.sum(col_name).over(preceding_window), F.lit(0))

    remaining_budget = F.col("budget") * F.sum("source_size").over(
        budget_window
    ) - sum_preceding("cap")
    remaining_weight = F.sum("weight").over(budget_window) - sum_preceding("weight")
    return (
        sources.withColumn("budget", F.explode(F.lit(list(budgets))))
        .withColumn(
            "cap",
            F.when(
                F.col("weight") > 0, F.col("source_size") * float(max_repeats)
            ).otherwise(0.0),
        )
        .withColumn("per_weight", F.try_divide(remaining_budget, remaining_weight))
        .withColumn(
            "target",
            F.least("cap", F.col("weight") * F.max("per_weight").over(budget_window)),
        )
        .withColumn(
            "passes",
            F.expr("CAST(coalesce(floor(try_divide(target, source_size)), 0) AS int)"),
        )
        .select(
            *_THRESHOLD_KEY,
            "source_size",
            "target",
            "passes",
            F.expr("target - passes * source_size AS rest"),
        )
    )


def _find_hash_thresholds(
    doc_sizes: DataFrame, remainders: DataFrame, scratch: ScratchStore
) -> DataFrame:
    """For each source and budget, find the hash `threshold` whose cumulative document size is closest to `rest`."""
    salt_col = F.spark_partition_id()
    candidates = join_lookup(
        doc_sizes.filter("size > 0").drop("doc_id"), remainders, ["group"], salt_col
    )
    bucket_window = Window.partitionBy(*_THRESHOLD_KEY).orderBy("bucket")
    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        candidates = candidates.withColumn("bucket", F.shiftright("hash", shift))
        histogram = candidates.groupBy(*_THRESHOLD_KEY, "rest", "bucket").agg(
            F.sum("size").alias("total"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
        bucket_remainder = F.col("rest") - (
            F.sum("total").over(bucket_window) - F.col("total")
        )
        boundary_buckets = scratch.stage(
            histogram.withColumn("rest", bucket_remainder).filter(
                "rest >= 0 AND rest < total"
            )
        )
        if boundary_buckets.filter("lowest < highest").isEmpty():
            break
        join_keys = [*_THRESHOLD_KEY, "bucket"]
        candidates = scratch.stage(
            join_lookup(
                candidates.drop("rest"),
                boundary_buckets.select(*join_keys, "rest"),
                join_keys,
                salt_col,
            )
        )
    return boundary_buckets.select(
        *_THRESHOLD_KEY, F.expr("lowest + CAST(2 * rest >= total AS int) AS threshold")
    )
