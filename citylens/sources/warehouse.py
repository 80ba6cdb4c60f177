"""Publish plain Parquet tables atomically, so that readers never see a partial write.

Spark's overwrite mode empties a folder before it writes, which loses the table if the job fails or reads
that same folder. Instead, every write goes to a new folder, and a small manifest then lists the folders that
make up each table::

    <root>/<table>/<write id>/[part=<value>/]*.parquet
    <root>/_versions/<number>.json

All changes in one manifest are committed together. The listed folders contain exactly the table's rows, so any
Parquet reader can read them. An update rewrites only the affected partitions, and no files are ever deleted.
"""

import copy
import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from enum import Enum, auto
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citylens.operators.overlap import split_by_overlap
from citylens.operators.reconcile import SortOrder, deduplicate_by_key, upsert
from citylens.operators.shuffles import shuffle
from citylens.operators.skew import reduce_large_groups
from citylens.schemas import DAY_KEY, struct
from citylens.session import create_empty_df
from citylens.sources.control_files import ControlFolder
from citylens.sources.parquet import compact_writer, scan_in_splits

PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "all"

# Config key for the number of city hash buckets in a new warehouse.
BUCKETS_SETTING = "spark.citylens.buckets"
_CORES_PER_BUCKET = 4

# A city with this many incoming rows is likely to have duplicate keys.
_LARGE_GROUP_ROWS = 10_000


class Layout(Enum):
    """How rows are distributed and sorted before they are written."""

    COMPACT = (
        auto()
    )  # rebalanced into well-sized files; Spark splits oversized partitions
    SORTED = auto()  # range-partitioned and sorted by key, so scans can skip files
    AS_COMPUTED = (
        auto()
    )  # no extra shuffle, for rows that are already evenly distributed
    RANGED = (
        auto()
    )  # sorted without an extra shuffle, for rows from Warehouse.in_ranges or read in this layout


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table.

    Attributes:
        partition: Low-cardinality SQL expression (years, days). Rows with the same key must fall in the
            same partition.
        precedence: SQL expressions that rank rows with the same key; the row with the highest values is stored.
        lineage: Columns that record a row's origin. Used internally by jobs and omitted by ``read``.
        bucket_by: Key column that is hashed to split each partition into buckets.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition: str | None = None
    layout: Layout = Layout.COMPACT
    precedence: tuple[str, ...] = ()
    lineage: StructType = field(default_factory=StructType)
    bucket_by: str | None = None

    @property
    def stored_schema(self) -> StructType:
        """The schema of the table's files, including lineage columns."""
        return struct(self.schema, self.lineage)

    @property
    def is_partitioned(self) -> bool:
        """Whether the table is partitioned or bucketed."""
        return bool(self.partition or self.bucket_by)

    @property
    def ranged(self) -> "Table":
        """This table configured for ``Warehouse.in_ranges`` output, with any partition column first in the key."""
        partition_cols = (PARTITION_COLUMN,) if self.is_partitioned else ()
        return replace(self, key=(*partition_cols, *self.key), layout=Layout.RANGED)

    def stored_columns(self, df: DataFrame) -> DataFrame:
        """Select the columns of the stored schema, filling missing lineage columns with null."""
        missing_fields = [
            column for column in self.lineage if column.name not in df.columns
        ]
        df = df.withColumns(
            {
                column.name: F.lit(None).cast(column.dataType)
                for column in missing_fields
            }
        )
        return df.select(self.stored_schema.names)

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key using ``precedence``. If it is empty, rows with the same key are assumed identical."""
        return deduplicate_by_key(
            df, self.key, [F.expr(expr).desc() for expr in self.precedence or self.key]
        )

    def thinned(self, df: DataFrame) -> DataFrame:
        """Reduce skew by deduplicating hot keys. Only large groups of the first key column are sorted."""
        return reduce_large_groups(df, self.key[0], self.winners, _LARGE_GROUP_ROWS)


def bucket_of(partition: str) -> str:
    """Return the bucket suffix of a bucketed table's partition name."""
    return partition.rpartition("_")[2]


class Version:
    """An immutable view of the tables in one manifest, unaffected by later commits."""

    def __init__(self, warehouse: "Warehouse", number: int, manifest: dict):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.folders: dict[str, dict[str, list[str]]] = manifest["folders"]
        self.marks: dict[str, str] = manifest["marks"]

    @property
    def manifest(self) -> dict:
        """The folders for each table and partition, the job progress markers, and the bucket count."""
        return {
            "folders": self.folders,
            "marks": self.marks,
            "buckets": self.warehouse.buckets,
        }

    def has(self, table_name: str) -> bool:
        """Return whether the table has ever been written, even with no rows."""
        return table_name in self.folders

    def partitions(self, table: Table) -> set[str]:
        """Return the names of the table's stored partitions."""
        return set(self.folders.get(table.name, ()))

    def partitions_of(self, table: Table, df: DataFrame) -> list[str]:
        """Return the table partitions that the rows of ``df`` belong to."""
        if not table.is_partitioned:
            return [DEFAULT_PARTITION]
        return [
            name
            for (name,) in df.select(self.warehouse.partition_name(table))
            .distinct()
            .collect()
        ]

    def changed_since(self, table: Table, number: int) -> set[str]:
        """Return the table partitions written after version ``number``."""
        previous = self.warehouse.version(number).folders.get(table.name, {})
        return {
            part
            for part, folders in self.folders.get(table.name, {}).items()
            if folders != previous.get(part)
        }

    def locations(
        self, table_name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's folder paths, optionally limited to ``partitions``."""
        return [
            self.warehouse.path(folder)
            for partition, folders in sorted(self.folders.get(table_name, {}).items())
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions. An unwritten table is empty; corrupt or missing files fail the job."""
        return self.read_with_lineage(table, partitions).drop(*table.lineage.names)

    def _scan(self, table: Table, locations: list[str]) -> DataFrame:
        if table.layout is Layout.RANGED:
            return scan_in_splits(self.spark, table.stored_schema, locations)
        if not locations:
            return create_empty_df(self.spark, table.stored_schema)
        strict_reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return strict_reader.schema(table.stored_schema).parquet(*locations)

    def read_with_lineage(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the lineage columns."""
        return self._scan(table, self.locations(table.name, partitions))


class Draft(Version):
    """The next, uncommitted version. It reads its own writes, which are not yet visible to other readers.

    Different tables may be written from different threads.
    """

    def touched(self, table: Table, df: DataFrame) -> list[str]:
        """Return the partitions whose stored rows may share keys with ``df``."""
        return self.partitions_of(table, df) if self.partitions(table) else []

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> list[str]:
        """Drop ``partitions`` from the table, append ``df``, and return the paths of the new folders."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        path = self.warehouse.path(folder)
        self.warehouse.write_folder(table, df, path)
        if not table.is_partitioned:
            written = {DEFAULT_PARTITION: folder}
        else:
            partition_dirs = ControlFolder(self.spark, path).names()
            written = {
                unquote(name.partition("=")[2]): f"{folder}/{name}"
                for name in partition_dirs
            }

        retained = {
            part: old
            for part, old in self.folders.get(table.name, {}).items()
            if part not in partitions
        }
        self.folders[table.name] = retained | {
            part: [*retained.get(part, []), new] for part, new in written.items()
        }
        return [self.warehouse.path(new) for new in written.values()]

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(table, df, self.partitions(table))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the appended rows, read back from storage."""
        return self._scan(table, self.replace(table, df, partitions=()))

    def append_new(self, table: Table, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, append the rows whose keys are not yet in the table, and return them."""
        existing_df = self.read(table, self.touched(table, df))
        return self.append(
            table, table.winners(df).join(existing_df, list(table.key), "left_anti")
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        order_by: SortOrder = (),
        partitions: list[str] | None = None,
    ) -> None:
        """Insert or replace rows by key, rewriting the affected partitions.

        An incoming row always replaces the stored one; ``order_by`` ranks incoming duplicates. Callers that
        already know every partition in ``df`` can pass them as ``partitions`` to avoid an extra scan.
        """
        if partitions is None:
            partitions = self.touched(table, df)
        self.replace(
            table,
            upsert(self.read_with_lineage(table, partitions), df, table.key, order_by),
            partitions,
        )

    def keep_best(
        self, table: Table, df: DataFrame, partitions: list[str] | None = None
    ) -> None:
        """Like ``upsert``, but resolve conflicts by table precedence, so stale and duplicate rows have no effect."""
        if partitions is None:
            partitions = self.touched(table, df)
        incoming_df = table.stored_columns(df)
        if table.layout is Layout.SORTED and table.key == DAY_KEY:
            self.replace(
                table.ranged,
                self._best_days(table, incoming_df, partitions),
                partitions,
            )
        else:
            self.replace(
                table,
                table.winners(
                    self.read_with_lineage(table, partitions).unionByName(incoming_df)
                ),
                partitions,
            )

    def _best_days(
        self, table: Table, incoming_df: DataFrame, partitions: list[str]
    ) -> DataFrame:
        """Return the merged rows for ``partitions``. Only stored days close to incoming ones are shuffled.

        The rest are copied by the task that reads them, so each file is sorted but key ranges may overlap across files.
        """
        existing_df = self.read_with_lineage(table.ranged, partitions)
        overlapping_df, unchanged_df = (
            split_by_overlap(existing_df, incoming_df)
            if partitions
            else (existing_df, existing_df)
        )
        n_rows = overlapping_df.count() + incoming_df.count()
        candidates = self.warehouse.in_ranges(
            table, overlapping_df.unionByName(table.thinned(incoming_df)), n_rows
        )
        return table.ranged.winners(candidates).unionByName(
            self.warehouse.with_partition(table, unchanged_df)
        )


class Warehouse:
    """A folder of versioned tables that supports one writer at a time and any number of readers.

    The first version fixes the bucket count, taken from the ``buckets`` argument, then ``BUCKETS_SETTING``, then
    a default based on the core count. A batch that covers a few cities rewrites only their buckets.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = ControlFolder(spark, self.path("_versions"))
        self._seen = max(
            (int(name.removesuffix(".json")) for name in self._manifests.names()),
            default=0,
        )
        default_buckets = max(
            spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET, 2
        )
        self.buckets = buckets or int(
            spark.conf.get(BUCKETS_SETTING, str(default_buckets))
        )

    def path(self, folder: str) -> str:
        """Return the full path of a folder under the warehouse root."""
        return f"{self.root}/{folder}"

    @staticmethod
    def _manifest_name(number: int) -> str:
        return f"{number:010d}.json"

    def version(self, number: int) -> Version:
        """Load a committed version. Version 0 has no tables."""
        if number == 0:
            return Version(self, 0, {"folders": {}, "marks": {}})
        manifest = json.loads(self._manifests.read(self._manifest_name(number)))
        if "buckets" not in manifest:
            raise ValueError(
                f"{self.root} was written by citylens 0.1; export its history there and import it anew"
            )
        self.buckets = manifest["buckets"]
        return Version(self, number, manifest)

    def latest(self) -> Version:
        """Return the latest committed version."""
        number = self._seen
        while self._manifests.exists(self._manifest_name(number + 1)):
            number += 1
        self._seen = number
        return self.version(number)

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest committed version."""
        return self.latest().read(table)

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Commit all writes in the block atomically, or none of them if the block raises."""
        base_version = self.latest()
        draft = Draft(
            self, base_version.number + 1, copy.deepcopy(base_version.manifest)
        )
        yield draft
        self._manifests.publish(
            self._manifest_name(draft.number), json.dumps(draft.manifest, indent=1)
        )

    def unused_folders(self) -> list[str]:
        """List the folders left by superseded and failed writes, for a retention policy to expire.

        Call only when no job is running, and retain the folders until readers of older versions have finished.
        """
        version = self.latest()
        unused_paths = []
        for name in version.folders:
            active_paths = version.locations(name)
            write_paths = [
                self.path(f"{name}/{write_id}")
                for write_id in ControlFolder(self.spark, self.path(name)).names()
            ]
            unused_paths += [
                path
                for path in write_paths
                if not any(active.startswith(path) for active in active_paths)
            ]
        return unused_paths

    def partition_name(self, table: Table) -> Column:
        """Build the partition name expression for a partitioned table, e.g. ``2024_3`` for a year and a bucket."""
        period = [F.expr(table.partition)] if table.partition else []
        bucket = (
            [F.pmod(F.xxhash64(table.bucket_by), F.lit(self.buckets))]
            if table.bucket_by
            else []
        )
        return F.concat_ws("_", *period, *bucket)

    def with_partition(self, table: Table, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df`` if the table is partitioned."""
        return (
            df.withColumn(PARTITION_COLUMN, self.partition_name(table))
            if table.is_partitioned
            else df
        )

    def in_ranges(self, table: Table, df: DataFrame, n_rows: int) -> DataFrame:
        """Range-partition about ``n_rows`` rows by ``table.ranged.key``, so the merge and write share one shuffle."""
        return shuffle(
            self.with_partition(table, df), n_rows, *table.ranged.key, in_ranges=True
        )

    def arrange(self, table: Table, df: DataFrame) -> DataFrame:
        """Select the stored columns and the partition column, then apply the table's layout."""
        partition_cols = [PARTITION_COLUMN] if table.is_partitioned else []
        if table.layout is Layout.RANGED:
            return df.select(
                *table.stored_schema.names, *partition_cols
            ).sortWithinPartitions(*table.key)
        df = self.with_partition(table, table.stored_columns(df))
        if table.layout is Layout.SORTED:
            return df.repartitionByRange(
                *partition_cols, *table.key
            ).sortWithinPartitions(*partition_cols, *table.key)
        if table.layout is Layout.COMPACT:
            return df.hint("rebalance", *partition_cols)
        return df

    def write_folder(self, table: Table, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder using the table's layout."""
        writer = compact_writer(self.arrange(table, df))
        writer.parquet(
            path, partitionBy=PARTITION_COLUMN if table.is_partitioned else None
        )
