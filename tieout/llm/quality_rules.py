"""Quality rules whose thresholds adapt to each language and source.

Text that is low quality for a news source can be normal in a programming forum, so no signal has a global cutoff.
Each signal gets a quantile sketch per language and source, and a document fails if it lies far outside its group's
quartiles. Unlike a percentile cutoff, this removes nothing from a clean group. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm import quantile_sketch
from tieout.llm.corpus import WORD_PATTERN, bind_once, text_or_empty
from tieout.operators.skew import join_lookup
from tieout.sources.scratch import stage

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]+"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. `min_spread` is a floor on the interquartile range, however uniform a group is."""

    name: str
    count: str
    per: str
    min_spread: float
    bounded_below: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


@dataclass(frozen=True)
class Rules:
    """Configuration for the global base rules and the adaptive thresholds.

    A threshold lies `fence` interquartile ranges beyond its quartile. A group with fewer than `min_group_docs`
    documents passing the base rules falls back to its language's thresholds, or to the corpus-wide thresholds if the
    language is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_group_docs: int = 50
    signals: Sequence[Signal] = (
        Signal(
            "word_length", "word_chars", "n_words", min_spread=0.4, bounded_below=True
        ),
        Signal("symbols", "n_symbols", "n_words", min_spread=0.05),
        Signal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.15),
        Signal("repeated_words", "n_repeat_words", "n_words", min_spread=0.15),
    )


def assess_quality(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return each document's `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and failed signals as `outliers`.

    A document is kept if it passes the base rules and has no outliers. Thresholds are inclusive.

    Null or empty text has zero counts and fails the base rules; long texts are not truncated. A null language or
    source forms its own group, and null ids pass through. Duplicate rows all count towards the thresholds and get the
    same result. Empty input gives empty output, and extra columns are ignored.
    """
    metrics = stage(measure_documents(docs, rules))
    return _apply_thresholds(metrics, metrics, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def filter_by_quality(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the documents that `assess_quality` keeps, preserving all input columns regardless of their names.

    Metrics are recomputed and filtered within each partition, so no text is shuffled, however many rows are rejected.
    """
    docs_with_metrics = measure_documents(docs, rules, F.struct("*").alias("row"))
    return (
        _apply_thresholds(docs_with_metrics, measure_documents(docs, rules), rules)
        .filter("kept")
        .select("row.*")
    )


def measure_documents(
    docs: DataFrame, rules: Rules = Rules(), passthrough_col: Column | str = "doc_id"
) -> DataFrame:
    """Return each document's `passthrough_col`, `group`, counts and `base_failed` in a single pass over the texts."""
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = docs.select(
        passthrough_col,
        F.struct(
            F.col("lang").cast("string").alias("lang"),
            F.col("source").cast("string").alias("source"),
        ).alias("group"),
        (
            F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, _SYMBOL_PATTERN, ""))
        )
        .cast("long")
        .alias("n_symbols"),
        F.inline(
            F.array(
                bind_once(
                    words,
                    lambda words: bind_once(
                        lines, lambda lines: _compute_counts(words, lines)
                    ),
                )
            )
        ),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
    )


def build_signal_sketches(metrics: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Build a sketch per group and signal from documents that pass the base rules. Results can be merged by union."""
    values = (
        F.struct(F.lit(signal.name).alias("signal"), signal.value.alias("value"))
        for signal in rules.signals
    )
    observations = metrics.filter("NOT base_failed").select(
        "group", F.inline(F.array(*values))
    )
    return quantile_sketch.build_sketches(observations, ["group", "signal"], "value")


def thresholds(sketches: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return one row per `group`, with a column per signal holding its inclusive `low` and `high` bounds."""
    # Roll each sketch up to three levels: group, language and corpus.
    rollup_keys = F.array(
        F.array("group.lang", "group.source"),
        F.array("group.lang"),
        F.array().cast("array<string>"),
    )
    pooled = sketches.withColumn("pool", F.explode(rollup_keys))
    quartiles = stage(
        quantile_sketch.estimate_quantiles(
            pooled, ["pool", "signal"], lower=0.25, upper=0.75
        )
    )
    eligible = quartiles.filter(
        (F.col("count") >= rules.min_group_docs) | (F.size("pool") == 0)
    )
    candidates = join_lookup(
        pooled.select("group", "pool").distinct(), eligible, ["pool"], "group"
    )

    def compute_bounds(signal: Signal) -> Column:
        margin = rules.fence * F.greatest(
            F.col("upper") - F.col("lower"), F.lit(signal.min_spread)
        )
        low = F.col("lower") - margin if signal.bounded_below else F.lit(0.0)
        specificity = F.when(F.col("signal") == signal.name, F.size("pool"))
        return F.max_by(
            F.struct(low.alias("low"), (F.col("upper") + margin).alias("high")),
            specificity,
        )

    return candidates.groupBy("group").agg(
        *(compute_bounds(signal).alias(signal.name) for signal in rules.signals)
    )


def _apply_thresholds(
    metrics: DataFrame, population: DataFrame, rules: Rules
) -> DataFrame:
    bounds = stage(thresholds(stage(build_signal_sketches(population, rules)), rules))
    outliers = (
        F.when(
            ~signal.value.between(
                F.col(signal.name)["low"], F.col(signal.name)["high"]
            ),
            signal.name,
        )
        for signal in rules.signals
    )
    assessed = join_lookup(metrics, bounds, ["group"], F.spark_partition_id(), "left")
    assessed = assessed.withColumn("outliers", F.array_compact(F.array(*outliers)))
    return assessed.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def _compute_counts(words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > _WINDOW_WORDS,
            bind_once(_hash_windows(words), _count_repeated_words),
        ).otherwise(0),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _hash_windows(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of words (n-gram)."""
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting makes duplicates adjacent, so this takes O(n log n)."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return (F.get(sorted_windows, index - 1)["hash"] == window["hash"]) | (
                F.get(sorted_windows, index + 1)["hash"] == window["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, count: total + count)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        bind_once(
            bind_once(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)
