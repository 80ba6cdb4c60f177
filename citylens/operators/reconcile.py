"""Deduplication, upserts and schema conformance."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from citylens.functions.numbers import finite_or_null, parse_number

SortOrder = Sequence[Column | str]

INSERTED = "inserted"
REPLACED = "replaced"
KEPT = "kept"


def descending(*columns: str) -> list[Column]:
    """Return descending sort expressions for ``columns``, with nulls last."""
    return [F.desc(name) for name in columns]


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so each task sends at most ``n``
    rows per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row per key. Values from discarded duplicates are never merged into it."""
    return top_n_per_key(df, key, order_by, 1, "_place").drop("_place")


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: SortOrder = (),
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` by key. ``order_by`` decides which incoming duplicate is kept."""
    combined = existing.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True)), allowMissingColumns=True
    )
    return deduplicate_by_key(combined, key, [F.desc("_incoming"), *order_by]).select(
        existing.columns
    )


def upsert_with_changes(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: SortOrder = (),
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert and add a ``change`` column set to 'inserted', 'replaced' or 'kept'.

    ``repartition`` may shuffle the combined rows by key, so that the caller can reuse the partitioning.
    """
    combined = existing.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(*key).orderBy(F.desc("_incoming"), *order_by)
    is_new = F.bool_and("_incoming").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    change = F.when(is_new, INSERTED).when(F.col("_incoming"), REPLACED).otherwise(KEPT)
    ranked = repartition(combined).withColumns(
        {"_place": F.row_number().over(window), "change": change}
    )
    return ranked.filter("_place = 1").select(
        *key, *[name for name in existing.columns if name not in key], "change"
    )


def has_key(key: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: finite_or_null(F.col(name)) for name in float_cols})


def conform_to_schema(
    df: DataFrame, schema: StructType, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast ``df`` to ``schema`` and append ``extra_cols``. Missing columns and invalid numbers become null."""
    input_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in schema:
        if field.name not in input_types:
            value = F.lit(None).cast(field.dataType)
        elif not isinstance(field.dataType, DoubleType):
            value = F.col(field.name).try_cast(field.dataType)
        elif isinstance(input_types[field.name], StringType):
            value = parse_number(F.col(field.name))
        else:
            value = finite_or_null(F.col(field.name).cast("double"))
        columns.append(value.alias(field.name))
    return df.select(*columns, *extra_cols)
