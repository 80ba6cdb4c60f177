"""Corpus table schemas, loaders and DataFrame helpers shared by the operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.session import spread

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``item_id`` and ``text`` for all benchmark items, preserving the stored type of ``item_id``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``doc_id`` and ``text`` for all documents, partitioned to use every core."""
    return spread(load(spark, data_dir, "documents")).select("doc_id", "text")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already configured.

    Each batch has several off-heap copies across the JVM and Python. Spark's default suits small rows, not long texts.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def text_key() -> Column:
    """Return the SHA-256 digest of ``text`` for use as a compact join key."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def document_rank() -> Column:
    """Return ``doc_id`` or, if it is null, a hash of the text that sorts after all IDs below 2**62."""
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2).bitwiseOR(1 << 62)
    return F.coalesce(F.col("doc_id").cast("bigint"), text_hash)


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add its fields as top-level columns, replacing any with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def partition_count(spark: SparkSession, n_groups: int, groups_per_task: int) -> int:
    """Return a partition count for compute-heavy groups, whose cost adaptive execution underestimates from byte size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(shuffle_partitions, 4 * n_groups), -(-n_groups // groups_per_task))
