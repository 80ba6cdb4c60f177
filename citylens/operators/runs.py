"""Detection of consecutive date runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_consecutive_runs(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return start_date, end_date, n_days and ``aggregates`` for each maximal run of consecutive dates per key.

    ``df`` must have one row per key and date. The difference between date and row number is constant
    within a run, so it serves as the run ID.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy("date"))
    return (
        df.withColumn("_run", F.unix_date("date") - row_number)
        .groupBy(*key, "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            *aggregates,
        )
        .drop("_run")
    )
