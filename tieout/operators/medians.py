"""Exact medians for groups of any size. Spark's built-in exact percentile holds an entire group in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.groups import SkewAwareGroups


def with_median(
    df: DataFrame,
    groups: SkewAwareGroups,
    value_col: str,
    id_col: str,
    size: str,
    output_col: str,
) -> DataFrame:
    """Add each group's lower median of `value_col`. `size` names the column that holds the group's row count."""
    ranked_df = groups.with_position(groups.prepare(df), [value_col, id_col], "_rank")
    median = F.max(F.when(F.expr(f"_rank = ({size} + 1) div 2"), F.col(value_col)))
    return groups.with_totals(groups.prepare(ranked_df), **{output_col: median}).drop(
        "_rank"
    )
