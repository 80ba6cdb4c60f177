"""Shuffle partition sizing based on row count.

Spark sizes tasks by compressed bytes. Weather data compresses so well that a task can receive more rows than it
can sort in memory.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 5_000_000

# Above this many partitions, Spark buffers and spills on the map side, so increase partition size before count.
_BYPASS_MERGE_THRESHOLD = 200


def task_count(n_rows: int) -> int:
    """Return the number of tasks needed to sort ``n_rows`` rows."""
    return max(
        min(math.ceil(n_rows / ROWS_PER_TASK), _BYPASS_MERGE_THRESHOLD),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )


def shuffle(
    df: DataFrame, n_rows: int, *key: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``key``. Spark picks the partition count if one task per core suffices."""
    n_tasks = task_count(n_rows)
    repartition = df.repartitionByRange if in_ranges else df.repartition
    return (
        repartition(n_tasks, *key)
        if n_tasks > df.sparkSession.sparkContext.defaultParallelism
        else repartition(*key)
    )
