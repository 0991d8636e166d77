"""Extract recurring root causes from analysts' notes."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import percent
from tieout.functions.breaks import is_open
from tieout.functions.text import is_blank, words
from tieout.operators.joins import join_aggregate
from tieout.reports.detail import get_results_with_codes
from tieout.session import get_shuffle_partitions
from tieout.sources.scratch import materialize
from tieout.sources.tables import Source, open_tables

NO_THEME = "(no recurring theme)"

_CLAUSE_DELIMITER_PATTERN = r"[.,;:!?()\[\]\r\n]+"
_FEWEST_WORDS, _MOST_WORDS = 3, 6


def break_note_themes(
    spark: SparkSession, source: Source, min_breaks: int = 3
) -> DataFrame:
    """Discover recurring root causes in break notes and count the breaks per theme.

    A theme is a phrase assigned to at least `min_breaks` breaks. Root causes correlate with specific exception
    codes, whereas case numbers and boilerplate replies do not, so each note is assigned the phrase that is most
    informative about the code, provided the association is statistically significant. Every break with a note is
    counted under exactly one theme. Each theme is returned with its most frequent code and an example note.
    """
    breaks_with_notes = get_results_with_codes(open_tables(spark, source)).filter(
        F.expr("match_status <> 'MATCHED'") & ~is_blank("notes")
    )
    # Deduplicate notes that differ only in case and numbers so that each is processed once.
    normalized_notes = materialize(
        breaks_with_notes.groupBy(
            F.regexp_replace(F.lower("notes"), r"\d+", " ").alias("wording"),
            "exception_code",
        )
        .agg(
            F.count("*").alias("breaks"),
            F.count_if(is_open()).alias("open_breaks"),
            F.expr("min(struct(length(notes) AS length, notes)) AS example"),
        )
        .withColumn("wording_id", F.monotonically_increasing_id())
    )
    phrases = materialize(
        _extract_phrases(
            normalized_notes.repartition(get_shuffle_partitions(spark), "wording_id")
        )
    )
    frequent_phrases = materialize(
        _score_phrases(phrases, normalized_notes).filter(F.col("support") >= min_breaks)
    )
    threshold = _compute_significance_threshold(
        frequent_phrases.count(),
        normalized_notes.select("exception_code").distinct().count(),
    )
    significant_phrases = frequent_phrases.filter(F.col("information") >= threshold)
    note_themes = (
        join_aggregate(phrases, significant_phrases, ["phrase"])
        .groupBy("wording_id")
        .agg(
            F.expr(
                "max(struct(information, support, length(phrase), phrase)).phrase AS theme"
            )
        )
    )
    theme_counts = _aggregate_by_theme_and_code(
        normalized_notes.join(note_themes, "wording_id", "left")
    )
    is_recurring = F.sum("breaks").over(Window.partitionBy("theme")) >= min_breaks
    return (
        _aggregate_by_theme_and_code(
            theme_counts.withColumn(
                "theme",
                F.coalesce(F.when(is_recurring, F.col("theme")), F.lit(NO_THEME)),
            )
        )
        .groupBy("theme")
        .agg(
            F.sum("breaks").alias("break_count"),
            F.sum("open_breaks").alias("open_count"),
            F.expr(
                "min_by(exception_code, struct(-breaks, exception_code)) AS leading_code"
            ),
            percent(F.max("breaks"), F.sum("breaks")).alias("leading_code_pct"),
            F.expr("min(example).notes AS example_note"),
        )
        .orderBy(F.desc("break_count"), "theme")
    )


def _compute_significance_threshold(num_phrases: int, num_codes: int) -> float:
    """Return the `information` score that one in `num_phrases` phrases is expected to reach by chance.

    If a phrase is independent of the exception code, twice its score follows a chi-squared distribution. The
    quantile is computed with the Wilson-Hilferty approximation.
    """
    if num_phrases < 2 or num_codes < 2:
        return 0.0
    degrees_of_freedom = num_codes - 1
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * NormalDist(1 - variance, variance**0.5).inv_cdf(1 - 1 / num_phrases) ** 3
        / 2
    )


def _aggregate_by_theme_and_code(notes: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("breaks", "open_breaks"))
    return notes.groupBy("theme", "exception_code").agg(
        *counts, F.min("example").alias("example")
    )


def _extract_phrases(normalized_notes: DataFrame) -> DataFrame:
    """Return each note's distinct n-grams of three to six words within a clause. A shorter clause is one phrase."""
    clauses = normalized_notes.withColumn(
        "clause", F.explode(F.split("wording", _CLAUSE_DELIMITER_PATTERN))
    )
    note_columns = ("wording_id", "exception_code", "breaks")
    lengths_expr = f"sequence(least({_FEWEST_WORDS}, size(words)), least({_MOST_WORDS}, size(words)))"
    ngrams_expr = "transform(sequence(1, size(words) - n + 1), start -> array_join(slice(words, start, n), ' '))"
    return (
        clauses.select(*note_columns, words(F.col("clause")).alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            *note_columns,
            f"explode(flatten(transform({lengths_expr}, n -> {ngrams_expr}))) AS phrase",
        )
        .distinct()
    )


def _score_phrases(phrases: DataFrame, normalized_notes: DataFrame) -> DataFrame:
    """Compute each phrase's `support` (break count) and `information` (log-likelihood ratio of its code distribution)."""
    total_breaks = normalized_notes.select(F.sum("breaks")).scalar()
    code_priors = normalized_notes.groupBy("exception_code").agg(
        F.sum("breaks").alias("of_code")
    )
    code_priors = code_priors.select(
        "exception_code", (F.col("of_code") / total_breaks).alias("usual_share")
    )
    return (
        phrases.groupBy("phrase", "exception_code")
        .agg(F.sum("breaks").alias("breaks"))
        .join(code_priors, "exception_code")
        .withColumn("support", F.sum("breaks").over(Window.partitionBy("phrase")))
        .groupBy("phrase", "support")
        .agg(
            F.expr(
                "sum(CAST(breaks * ln(breaks / support / usual_share) AS decimal(28,6))) AS information"
            )
        )
    )
