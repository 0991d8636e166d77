"""Learn the prefixes and suffixes each provider adds to ledger references, using pairs matched by analysts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.defaults import HOLDOUT_START, REFERENCE_PATTERN
from tieout.functions.amounts import percent
from tieout.functions.references import matching_reference
from tieout.functions.text import is_blank
from tieout.operators.skew import join_lookup, join_salted
from tieout.schema import BOOKINGS, LINES
from tieout.sources.scratch import stage
from tieout.sources.tables import Source, Tables
from tieout.transactions import PAIR_ID_COLUMNS

FORMAT_RULES = "reference_formats"
FORMAT_SCORES = "reference_format_scores"


def reference_format_rules(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START,
    pattern: str = REFERENCE_PATTERN,
) -> DataFrame:
    """Learn each provider's reference prefixes and suffixes, and evaluate them against the fixed regex pattern.

    Rules are learned from matches with a value date before `holdout_start` and written to `reference_formats`. Returns
    each holdout match with the references extracted by its rule and by `pattern`, and whether each equals the
    booking's reference. The accuracy of both methods per statement source is written to `reference_format_scores`.
    """
    storage = Books.open(spark, source, target)
    pairs = stage(_get_matched_pairs(storage.tables))
    is_training = F.col("value_date") < holdout_start
    formats = storage.store.replace(
        FORMAT_RULES, learn_formats(pairs.filter(is_training))
    )
    pattern_reference = matching_reference(
        F.lit(None).cast("string"), F.col("external_reference"), pattern
    )
    scored = stage(
        with_learned_reference(pairs.filter(~is_training), formats).select(
            *PAIR_ID_COLUMNS,
            "statement_source",
            "prefix",
            "suffix",
            "learned_reference",
            pattern_reference.alias("pattern_reference"),
            F.expr("learned_reference <=> target AS learned_correct"),
            pattern_reference.eqNullSafe(F.col("target")).alias("pattern_correct"),
        )
    )
    accuracies = (
        percent(F.count_if(f"{method}_correct"), F.count("*")).alias(f"{method}_pct")
        for method in ("learned", "pattern")
    )
    storage.store.replace(
        FORMAT_SCORES,
        scored.groupBy("statement_source").agg(
            F.count("*").alias("pairs"), *accuracies
        ),
    )
    return scored


def learn_formats(
    pairs: DataFrame, min_pairs: int = 2, min_percent: int = 1
) -> DataFrame:
    """Return each source's frequent prefix and suffix combinations around `target`, with their `pair_count`.

    `min_percent` is relative to the source's total (`source_pairs`), so it has at most `100 / min_percent` rules.
    """
    with_position = pairs.withColumn(
        "at", F.expr("nullif(instr(external_reference, target), 0)")
    )
    by_format = with_position.groupBy(
        "statement_source",
        F.expr("left(external_reference, at - 1) AS prefix"),
        F.expr("substring(external_reference, at + length(target)) AS suffix"),
    )
    format_counts = stage(by_format.agg(F.count("*").alias("pair_count")))
    source_totals = stage(
        format_counts.groupBy("statement_source").agg(
            F.sum("pair_count").alias("source_pairs")
        )
    )
    frequent_formats = format_counts.filter(
        f"prefix IS NOT NULL AND pair_count >= {min_pairs}"
    )
    return join_lookup(
        frequent_formats,
        source_totals,
        ["statement_source"],
        F.struct("prefix", "suffix"),
    ).filter(f"100 * pair_count >= {min_percent} * source_pairs")


def with_learned_reference(lines: DataFrame, formats: DataFrame) -> DataFrame:
    """Add the `prefix` and `suffix` of each line's rule and the `learned_reference` between them, or nulls if none match.

    Of the source's rules that yield a non-empty reference, the longest match is used, with ties broken by frequency.
    """
    rule_expr = "struct(-length(prefix || suffix) AS less, -pair_count AS rarity, prefix, suffix)"
    rules_by_source = stage(
        formats.groupBy("statement_source").agg(
            F.expr(f"sort_array(collect_list({rule_expr})) AS rules")
        )
    )
    match_condition = """startswith(external_reference, rule.prefix) AND endswith(external_reference, rule.suffix)
        AND length(external_reference) + rule.less > 0"""
    reference_expr = "substring(external_reference, length(rule.prefix) + 1, length(external_reference) + rule.less)"
    return (
        join_lookup(
            lines, rules_by_source, ["statement_source"], F.spark_partition_id(), "left"
        )
        .withColumn("rule", F.expr(f"get(filter(rules, rule -> {match_condition}), 0)"))
        .selectExpr(
            *lines.columns,
            "rule.prefix",
            "rule.suffix",
            f"{reference_expr} AS learned_reference",
        )
    )


def _get_matched_pairs(tables: Tables) -> DataFrame:
    pairs = stage(
        tables.results.filter("match_status = 'MATCHED'")
        .select(*PAIR_ID_COLUMNS)
        .dropna()
        .distinct()
    )
    targets = tables.bookings.selectExpr(
        BOOKINGS.key, "matching_reference AS target"
    ).filter(~is_blank("target"))
    lines = tables.lines.select(
        LINES.key, "statement_source", "external_reference", "value_date"
    )
    return join_salted(
        stage(join_salted(pairs, targets, [BOOKINGS.key], LINES.key)),
        lines,
        [LINES.key],
        BOOKINGS.key,
    )
