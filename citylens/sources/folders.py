"""Read and write folders of small, individually named text files as rows of ``file_name`` and ``content``.

Characters unsupported by the file system or Spark's file listing (``/``, ``:``, a leading ``_`` or ``.``) are
percent-encoded on write and decoded on read. A file whose name exceeds the length limit is stored under an
alias, and its original name is saved in the sidecar file ``_names/<alias>``.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.sources.control_files import ControlFolder

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_MAX_NAME_BYTES = 255
_ORIGINAL_NAMES_PATH = "_names"
_HIDDEN_FROM_SPARK = re.compile(r"\A(?:\.|_[^=]*\Z)|\._COPYING_\Z")
_UNSAFE_NAME_CHARS = re.compile(r"\A[._]|[%/:\x00-\x1f]|\.(?=_COPYING_\Z)")


def create_small_file_session(spark: SparkSession) -> SparkSession:
    """Create a copy of the session tuned for scanning many small files, leaving the caller's settings unchanged.

    By default Spark packs only 32 files into a task, and uses a separate task to look up each streamed file.
    """
    scan_session = spark.newSession()
    settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    settings["spark.sql.files.openCostInBytes"] = "128k"
    settings["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = (
        spark.sparkContext.defaultParallelism
    )
    for name, value in settings.items():
        scan_session.conf.set(name, value)
    return scan_session


def _escape_file_name(name: str) -> str:
    return _UNSAFE_NAME_CHARS.sub(lambda match: f"%{ord(match.group()):02X}", name)


def _make_file_alias(name: str) -> str:
    """Build a hashed alias that keeps the name's prefix and suffix, which the merge jobs use to select files."""
    return f"{name[:20]}~{hashlib.sha256(name.encode()).hexdigest()}~{name[-20:]}"


def _storage_uri(spark: SparkSession, folder: str) -> str:
    return re.sub(r"\As3[an]:", "s3:", ControlFolder(spark, folder).create())


def _percent_decode(name: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def _decode_file_name(uri_segment: Column) -> Column:
    """Percent-decode twice: first Spark's URI encoding, then the escaping of the stored name."""
    return _percent_decode(_percent_decode(uri_segment))


def decode_text_files(scan: DataFrame) -> DataFrame:
    """Decode ``file_name`` and ``content`` from a batch or streaming ``binaryFile`` scan. Long names stay aliased."""
    return scan.select(
        _decode_file_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("content").cast("string"),
    )


def resolve_file_aliases(files_df: DataFrame, folder: str) -> DataFrame:
    """Replace each alias in ``file_name`` with the original file name."""
    spark = files_df.sparkSession
    if not ControlFolder(spark, folder).exists(_ORIGINAL_NAMES_PATH):
        return files_df
    names_df = decode_text_files(
        spark.read.load(
            f"{folder}/{_ORIGINAL_NAMES_PATH}", "binaryFile", BINARY_FILE_SCHEMA
        )
    )
    joined_df = files_df.join(
        names_df.withColumnRenamed("content", "true_name"), "file_name", "left"
    )
    return joined_df.withColumn("file_name", F.coalesce("true_name", "file_name")).drop(
        "true_name"
    )


class TextFolder:
    """A point-in-time listing of the text files in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._scan = create_small_file_session(spark).read.load(
            path, "binaryFile", BINARY_FILE_SCHEMA
        )

    def texts(self, name_filter: Callable[[Column], Column]) -> DataFrame:
        """Read the non-empty files whose names match ``name_filter``. Other files are never opened."""
        return resolve_file_aliases(
            decode_text_files(self._scan).filter(name_filter(F.col("file_name"))),
            self._path,
        )

    def names(self) -> DataFrame:
        """List every ``file_name`` without opening the data files."""
        return resolve_file_aliases(
            decode_text_files(self._scan).select("file_name"), self._path
        ).union(self.unscanned_names())

    def unscanned_names(self) -> DataFrame:
        """Return the ``file_name`` of each empty or hidden file. Spark scans skip these, so an executor lists them."""
        uri = _storage_uri(self._spark, self._path)

        def list_skipped(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = arrow_fs.FileSystem.from_uri(uri)
            files = (
                entry
                for entry in fs.get_file_info(arrow_fs.FileSelector(root))
                if entry.is_file
            )
            names = [
                file.base_name
                for file in files
                if not file.size or _HIDDEN_FROM_SPARK.search(file.base_name)
            ]
            yield pa.record_batch({"stored_name": pa.array(names, pa.string())})

        df = self._spark.range(0, 1, numPartitions=1).mapInArrow(
            list_skipped, "stored_name string"
        )
        return resolve_file_aliases(
            df.select(_percent_decode(F.col("stored_name")).alias("file_name")),
            self._path,
        )


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row as a file from the executors, overwriting any file with the same name.

    Spark's writers do not support custom file names. Each file is committed by a rename, so readers never
    see a partial file and task retries are idempotent.
    """
    uri = _storage_uri(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.pending-{uuid.uuid4().hex}"

        def write_atomically(path: str, content: bytes | pa.Buffer) -> None:
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            fs.move(temp_path, f"{root}/{path}")

        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                stored_name = _escape_file_name(name)
                if len(stored_name.encode()) > _MAX_NAME_BYTES:
                    stored_name = _escape_file_name(_make_file_alias(name))
                    fs.create_dir(f"{root}/{_ORIGINAL_NAMES_PATH}")
                    write_atomically(
                        f"{_ORIGINAL_NAMES_PATH}/{stored_name}", name.encode()
                    )
                write_atomically(stored_name, content.as_buffer())
            yield batch.select(["file_name"])

    written_df = files_df.select("file_name", "content").mapInArrow(
        write_partition, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()
