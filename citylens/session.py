"""Spark session setup and job utilities: shared scratch space, checkpointing and concurrent actions."""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Weather data compresses to about five bytes per row, so the default 4 MB minimum split is too large.
    "spark.sql.files.openCostInBytes": "512k",
    # An archive response or extract is tens of kilobytes, and the default batch holds 4,096 of them.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and caches clone the session. With isolated class loaders, each clone would recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# A scan with fewer bytes per core than this may be a single row group, which only one task can read.
_SMALL_SHARE_BYTES = 4 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on its settings, including time zone and ANSI mode."""
    builder = SparkSession.builder.appName("citylens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@functools.cache
def _get_local_temp_folder() -> str:
    folder = tempfile.TemporaryDirectory(prefix="citylens-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that all executors can access and that survives executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode falls back to a temporary
    folder, which is removed when the process exits.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like ``materialise``, but for history-sized tables: write Parquet, which is far smaller than a checkpoint."""
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark, "staged")
    rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores for expensive per-row processing. Large scans are unchanged."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores)
        if estimate_size_bytes(scan) < num_cores * _SMALL_SHARE_BYTES
        else scan
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Lost cache blocks are recomputed.

    The cache is populated eagerly. Otherwise concurrent readers would each compute it, or hold cores while waiting.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all to finish, and return their results or raise."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
