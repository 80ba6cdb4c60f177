"""Data skew handling for keys with too many rows for a single task.

Hot keys are detected by sampling. The sample only selects between two equivalent strategies for each key, so it
affects performance but never results.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from citylens.session import materialise

# Minimum row count for a key to be considered hot.
HOT_KEY_ROWS = 200_000

# Maximum number of keys to collect or broadcast. Any remaining key holds at most 0.1% of the rows.
MAX_LISTED_KEYS = 1_000

MAX_BROADCAST_BYTES = 32 * 2**20

# Expected sample count for a key at the threshold. A key three times that size is almost never missed.
_EXPECTED_SAMPLES_PER_KEY = 25

Transform = Callable[[DataFrame], DataFrame]


def _estimate_large_keys(df: DataFrame, key: Sequence[str], min_rows: int) -> DataFrame:
    """Return the keys estimated to have at least ``min_rows`` rows, with the estimate in ``n_rows``."""
    fraction = min(1.0, _EXPECTED_SAMPLES_PER_KEY / min_rows)
    grouped_sample = df.select(*key).sample(fraction, seed=0).groupBy(*key)
    return grouped_sample.agg((F.count("*") / fraction).alias("n_rows")).filter(
        F.col("n_rows") >= min_rows
    )


def _select_largest_keys(key_counts: DataFrame) -> DataFrame:
    return key_counts.orderBy(F.desc("n_rows")).limit(MAX_LISTED_KEYS)


def reduce_large_groups(
    df: DataFrame, group_col: str, reducer: Transform, min_rows: int
) -> DataFrame:
    """Apply ``reducer`` to large groups to avoid skew when shuffling by the non-null ``group_col``.

    All other rows pass through without a shuffle, unless there are too many hot groups to collect.
    """
    large_groups = _select_largest_keys(
        _estimate_large_keys(df, [group_col], min_rows)
    ).collect()
    if not large_groups:
        return df
    if len(large_groups) == MAX_LISTED_KEYS and large_groups[-1].n_rows >= HOT_KEY_ROWS:
        return reducer(df)
    is_large = F.col(group_col).isin([row[group_col] for row in large_groups])
    return df.filter(~is_large).unionByName(reducer(df.filter(is_large)))


def transform_by_key_size(
    df: DataFrame,
    key: Sequence[str],
    default: Transform,
    hot: Transform,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply ``hot`` to rows with hot, non-null keys and the cheaper ``default`` transform to the rest."""
    key = list(key)
    hot_keys = materialise(_estimate_large_keys(df, key, hot_key_rows).select(key))
    if hot_keys.isEmpty():
        return default(df)
    flagged = join_lookup(df, hot_keys.withColumn("_hot", F.lit(True)), key, "left")
    return default(flagged.filter(F.isnull("_hot")).drop("_hot")).unionByName(
        hot(flagged.filter("_hot").drop("_hot"))
    )


def _row_bytes(df: DataFrame) -> Column:
    """Estimate row size as eight bytes per column plus the length of any variable-length values."""
    size = F.lit(8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


def _is_broadcastable(lookup: DataFrame) -> bool:
    return (
        lookup.agg(F.sum(_row_bytes(lookup))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised ``lookup`` if its measured size is within the limit."""
    return F.broadcast(lookup) if _is_broadcastable(lookup) else lookup


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with a few rows per key (inner or left).

    The lookup is materialised and measured, then broadcast if small enough. Otherwise ``salted_join`` is used.
    """
    return join_materialised_lookup(df, materialise(lookup), key, how)


def join_materialised_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, for a lookup that is already materialised and therefore cheap to scan twice."""
    if _is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(key), how)
    return salted_join(df, lookup, key, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join, salting each hot key in proportion to its size. Only hot keys' lookup rows are replicated."""
    key = list(key)
    salt_col = f"_salt_{uuid.uuid4().hex}"
    hot_keys = _select_largest_keys(_estimate_large_keys(df, key, HOT_KEY_ROWS))
    salt_counts = F.broadcast(
        materialise(
            hot_keys.select(
                *key, F.ceil(F.col("n_rows") / HOT_KEY_ROWS).alias(salt_col)
            )
        )
    )
    n_salts = F.coalesce(salt_col, F.lit(1))
    salted = df.join(salt_counts, key, "left").withColumn(
        salt_col, F.spark_partition_id() % n_salts
    )
    replicated = lookup.join(salt_counts, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*key, salt_col], how).drop(salt_col)
