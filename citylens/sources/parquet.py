"""Write compact Parquet files and scan them in splits small enough for each task to sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from citylens.session import create_empty_df, new_scratch_path
from citylens.sources.folders import create_small_file_session

# About one to two million daily weather rows.
_SPLIT_BYTES = 8 * 2**20

# Parquet v2 delta-encodes increasing values, such as arrival sequence numbers.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": _SPLIT_BYTES,
}


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for compressed files with row groups sized for ``scan_in_splits``."""
    return df.write.options(**_WRITE_OPTIONS)


def scan_in_splits(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Scan in small splits to feed a partitioned write without a shuffle, as that write sorts all rows in each task."""
    if not folders:
        return create_empty_df(spark, schema)
    scan_session = create_small_file_session(spark)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", _SPLIT_BYTES)
    strict_reader = scan_session.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    # The union binds the result to the caller's session, while the scan keeps the split size of scan_session.
    return create_empty_df(spark, schema).union(
        strict_reader.schema(schema).parquet(*folders)
    )


def stage_in_splits(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet in the shared folder and read it back with ``scan_in_splits``."""
    staging_path = new_scratch_path(df.sparkSession, "staged")
    compact_writer(df).parquet(staging_path)
    return scan_in_splits(df.sparkSession, df.schema, [staging_path])
