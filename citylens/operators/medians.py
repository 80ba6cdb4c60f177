"""Exact medians for groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens.operators.skew import HOT_KEY_ROWS, join_lookup, transform_by_key_size

_SKETCH_ACCURACY = 10_000

# Three times the sketch's maximum rank error, so the bounds always contain the middle values.
_QUANTILE_MARGIN = 3 / _SKETCH_ACCURACY


def _compute_bracketed_medians(
    df: DataFrame, key: list[str], value_col: str
) -> DataFrame:
    """Compute exact medians without moving a group to one task, using a quantile sketch to bound each median.

    Only values within the bounds are sorted. The rest are mapped to minus or plus infinity and counted.
    """
    bounds = F.percentile_approx(
        value_col, [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN], _SKETCH_ACCURACY
    )
    group_bounds = df.groupBy(key).agg(bounds.alias("bracket"))
    clamped = (
        F.when(F.col(value_col) < F.col("bracket")[0], -math.inf)
        .when(F.col(value_col) > F.col("bracket")[1], math.inf)
        .otherwise(F.col(value_col))
    )
    value_counts = (
        join_lookup(df, group_bounds, key)
        .groupBy(*key, clamped.alias("candidate"))
        .count()
    )

    window = Window.partitionBy(key)
    cumulative = value_counts.withColumns(
        {
            "through": F.sum("count").over(window.orderBy("candidate")),
            "n_values": F.sum("count").over(window),
        }
    )
    half = F.col("n_values") / 2
    middle_values = cumulative.filter(
        (F.col("through") >= half) & (F.col("through") - F.col("count") <= half)
    )
    return middle_values.groupBy(*key, "n_values").agg(
        F.avg("candidate").alias("median")
    )


def with_group_median(
    df: DataFrame, key: Sequence[str], value_col: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add each group's exact ``median`` of ``value_col`` and its count ``n_values``. Values must be finite."""
    window = Window.partitionBy(*key)

    def with_window_median(regular_df: DataFrame) -> DataFrame:
        return regular_df.withColumns(
            {
                "median": F.median(value_col).over(window),
                "n_values": F.count("*").over(window),
            }
        )

    def with_bracketed_median(hot_df: DataFrame) -> DataFrame:
        return join_lookup(
            hot_df, _compute_bracketed_medians(hot_df, list(key), value_col), key
        )

    return transform_by_key_size(
        df, key, with_window_median, with_bracketed_median, hot_key_rows
    )
