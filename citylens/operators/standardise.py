"""Z-score standardisation of DataFrame columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A standard deviation this small relative to the mean is floating-point noise caused by summation order.
_STDDEV_TOLERANCE = 1e-12


def with_zscores(
    df: DataFrame, column_mapping: Mapping[str, str], if_constant: float | None = None
) -> DataFrame:
    """Add z-scores using the sample standard deviation. ``column_mapping`` maps input to output columns.

    Nulls are ignored and stay null. Constant columns get ``if_constant``. The statistics are collected
    as a single row, so ``df`` is scanned twice: materialise it if it is expensive to compute.
    """
    stats = df.agg(
        *[
            F.struct(F.avg(input_col), F.stddev_samp(input_col))
            for input_col in column_mapping
        ]
    ).first()
    zscores = {}
    for (input_col, output_col), (mean, stddev) in zip(column_mapping.items(), stats):
        if stddev is not None and stddev > _STDDEV_TOLERANCE * max(1.0, abs(mean)):
            zscores[output_col] = (F.col(input_col) - mean) / stddev
        else:
            zscores[output_col] = F.when(
                F.isnotnull(input_col), F.lit(if_constant).cast("double")
            )
    return df.withColumns(zscores)
