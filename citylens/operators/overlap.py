"""Separate rows that may overlap on city and date from those that cannot, without shuffling either set.

Dates are grouped into blocks, and each city's blocks are stored in a bitmap. Cities are hashed into buckets that
share a bitmap, which bounds the broadcast size. Collisions can cause false positives, but never false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.operators.skew import MAX_BROADCAST_BYTES
from citylens.session import materialise

_DAYS_PER_BLOCK = 64
_SLOTS = MAX_BROADCAST_BYTES // 16


def _date_block() -> Column:
    return F.floor(F.unix_date("date") / _DAYS_PER_BLOCK)


def _bit_mask(number: Column) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(number, F.lit(_DAYS_PER_BLOCK)).cast("int"),
    )


def split_by_overlap(df: DataFrame, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows with non-null keys into those that may match ``days`` on ``ville`` and ``date``, and the rest."""
    bucket = F.pmod(F.xxhash64("ville"), F.lit(_SLOTS))
    bitmaps = materialise(
        days.groupBy(bucket.alias("_slot")).agg(
            F.bit_or(_bit_mask(_date_block())).alias("_blocks")
        )
    )
    joined = df.join(F.broadcast(bitmaps), bucket == F.col("_slot"), "left")
    may_overlap = F.isnull("date") | (
        F.zeroifnull("_blocks").bitwiseAND(_bit_mask(_date_block())) != 0
    )
    return joined.filter(may_overlap).select(df.columns), joined.filter(
        ~may_overlap
    ).select(df.columns)


def count_rows_per_block(days: DataFrame) -> DataFrame:
    """Return the earliest ``date`` and ``n_rows`` per ``ville``, year and block. ``days`` must have non-null keys.

    This small summary gives the same overlap split as ``days`` and covers the same years.
    """
    blocks = days.groupBy("ville", F.year("date"), _date_block())
    return blocks.agg(F.min("date").alias("date"), F.count("*").alias("n_rows")).select(
        "ville", "date", "n_rows"
    )


def find_blocks_with_duplicates(df: DataFrame) -> DataFrame:
    """Return a ``ville`` and ``date`` per block with duplicates, for ``split_by_overlap``. Keys must be non-null."""
    n_days = F.bit_count(F.bit_or(_bit_mask(F.unix_date("date"))))
    blocks = df.groupBy("ville", _date_block()).agg(
        F.min("date").alias("date"), (F.count("*") > n_days).alias("repeats")
    )
    return blocks.filter("repeats").select("ville", "date")
