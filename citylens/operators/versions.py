"""Build an SCD Type 2 version history from the records delivered for each key.

Both strategies find the first record of each version, along with its row number within the key (``place``),
the row number and start time of the next version, and the key's record count (``last_place``).
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens.operators.numbering import with_row_number
from citylens.operators.skew import HOT_KEY_ROWS, join_lookup, transform_by_key_size

_VERSION_ORDER = ("valid_from", "tie_break")
_CHANGE_PREDICATE = "state IS DISTINCT FROM previous"


def _find_version_starts_by_window(deliveries: DataFrame, key: list[str]) -> DataFrame:
    """Find version starts with window functions: one shuffle and one sort, with each key in a single task."""
    window = Window.partitionBy(key).orderBy(*_VERSION_ORDER)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = deliveries.withColumns(
        {
            "place": F.row_number().over(window),
            "previous": F.lag("state").over(window),
            "last_place": F.count("*").over(unbounded_window),
        }
    )
    return numbered.filter(_CHANGE_PREDICATE).withColumns(
        {
            "version": F.row_number().over(window),
            "valid_to": F.lead("valid_from").over(window),
            "next_place": F.lead("place").over(window),
        }
    )


def _find_version_starts_by_join(deliveries: DataFrame, key: list[str]) -> DataFrame:
    """Find version starts for hot keys by numbering rows across partitions and self-joining adjacent rows."""
    numbered = with_row_number(deliveries, _VERSION_ORDER, "place", within=key)
    previous_states = numbered.selectExpr(
        *key, "place + 1 AS place", "state AS previous"
    )
    changes = numbered.join(
        previous_states.hint("merge"), [*key, "place"], "left"
    ).filter(_CHANGE_PREDICATE)

    starts = with_row_number(changes, ["place"], "version", within=key)
    next_starts = starts.selectExpr(
        *key, "version - 1 AS version", "valid_from AS valid_to", "place AS next_place"
    )
    key_counts = deliveries.groupBy(key).agg(F.count("*").alias("last_place"))
    return join_lookup(
        starts.join(next_starts.hint("merge"), [*key, "version"], "left"),
        key_counts,
        key,
    )


def collapse_versions(
    df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    time_col: str,
    tie_break_col: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Collapse consecutive records with equal ``value_cols``, ordered by ``time_col`` and ``tie_break_col``.

    Each output row has a 1-based ``version``, ``valid_from``, ``valid_to`` (null if current) and ``n_deliveries``.
    """
    key = list(key)
    deliveries = df.select(*key, time_col, tie_break_col, F.struct(*value_cols)).toDF(
        *key, *_VERSION_ORDER, "state"
    )
    by_window = partial(_find_version_starts_by_window, key=key)
    by_join = partial(_find_version_starts_by_join, key=key)
    return transform_by_key_size(
        deliveries, key, by_window, by_join, hot_key_rows
    ).select(
        *key,
        F.col("version").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
        (F.coalesce("next_place", F.col("last_place") + 1) - F.col("place")).alias(
            "n_deliveries"
        ),
    )
