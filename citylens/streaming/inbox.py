"""Landing folders used as streaming file sources, with helpers to replay stored tables through them."""

import functools
import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citylens.session import run_concurrently
from citylens.sources.control_files import ControlFolder
from citylens.sources.folders import (
    BINARY_FILE_SCHEMA,
    decode_text_files,
    create_small_file_session,
    write_files,
)
from citylens.sources.parquet import compact_writer

_SOURCE_OPTIONS = {
    # Always accept late files. By default, Spark ignores files more than a week older than the newest one.
    "maxFileAge": "36500d",
    # Split a large backlog into several micro-batches, so a later failure does not lose committed progress.
    "maxFilesPerTrigger": 100_000,
}

# Filesystems with fast file status lookups. On object stores, lookups are slow and are distributed across executors.
_FAST_FILE_STATUS_SCHEMES = ("file:", "hdfs:")


class ParquetInbox:
    """A landing folder for Parquet files with a fixed schema."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.folder = folder
        ControlFolder(spark, folder).create()
        self.stream = (
            spark.readStream.schema(schema).options(**_SOURCE_OPTIONS).parquet(folder)
        )

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the landing folder as Parquet."""
        compact_writer(df).mode("append").parquet(self.folder)


class TextInbox:
    """A landing folder for named text files; its stream has ``file_name`` and ``content`` columns."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        session = create_small_file_session(spark)
        if ControlFolder(spark, folder).create().startswith(_FAST_FILE_STATUS_SCHEMES):
            # Avoid a redundant Spark job that refetches the status of the files just listed for the micro-batch.
            batch_size = _SOURCE_OPTIONS["maxFilesPerTrigger"]
            session.conf.set(
                "spark.sql.sources.parallelPartitionDiscovery.threshold", batch_size
            )
        reader = session.readStream.options(**_SOURCE_OPTIONS)
        self.stream = decode_text_files(
            reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA)
        )

    def deliver(self, df: DataFrame) -> None:
        """Write the files in ``df`` to the landing folder."""
        write_files(df, self.folder)


Feed = tuple[ParquetInbox | TextInbox, list[DataFrame]]


def split_into_batches(
    df: DataFrame, arrival_order: Column, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` consecutive, similarly sized batches by a non-null integer ``arrival_order``."""
    bounds = df.select(arrival_order.alias("at")).approxQuantile(
        "at", [i / n_batches for i in range(1, n_batches)], 0.01
    )
    above_bounds = [
        F.lit(True),
        *[arrival_order > int(bound) for bound in bounds or [0] * (n_batches - 1)],
        F.lit(False),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in itertools.pairwise(above_bounds)
    ]


def replay(
    spark: SparkSession, start_query: Callable[[], StreamingQuery], *feeds: Feed
) -> None:
    """Backfill a streaming job by writing one batch per feed at a time, then resuming the query until it catches up."""
    for next_batches in zip(*(batches for _, batches in feeds), strict=True):
        run_concurrently(
            spark,
            *[
                functools.partial(inbox.deliver, df)
                for (inbox, _), df in zip(feeds, next_batches)
            ],
        )
        start_query().awaitTermination()
