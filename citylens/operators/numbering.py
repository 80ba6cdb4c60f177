"""Gapless row numbering and ranking without moving all rows to a single partition."""

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.operators.reconcile import SortOrder
from citylens.operators.skew import join_lookup
from citylens.session import materialise

# Values that agree to this many decimals are tied, so summation order cannot change a rank.
RANK_DECIMALS = 6

# monotonically_increasing_id stores the position within a partition in its lower 33 bits.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add bigint row numbers 1..n in ``order`` as ``output_col``, restarting for each non-null ``within`` group.

    A range sort distributes the rows, even within a single group, and each partition is numbered locally.
    The checkpoint freezes the sampled range bounds. Only one count per partition is collected.
    """
    ordered = materialise(
        df.orderBy(*within, *order).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    position = F.col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)

    sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offsets = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")
    numbered = ordered.withColumn(
        output_col, partition_offsets[partition_id] + position
    )
    if not within:
        return numbered

    group_offsets = numbered.groupBy(*within).agg(
        (F.min(output_col) - 1).alias("_before")
    )
    return join_lookup(numbered, group_offsets, within).select(
        *df.columns, (F.col(output_col) - F.col("_before")).alias(output_col)
    )


def rank_cities(
    df: DataFrame, by: str, *, highest_first: bool, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``: 1..n by the column ``by``, nulls last, breaking ties by city name in code-point order."""
    value = F.round(by, RANK_DECIMALS)
    order = value.desc_nulls_last() if highest_first else value.asc_nulls_last()
    # Materialise the input because the range sort reads it twice: once to sample and once to sort.
    ranked = with_row_number(materialise(df), [order, "ville"], "rank", within)
    return ranked.withColumn("rank", F.col("rank").cast("int"))
