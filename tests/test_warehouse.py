"""Tests for warehouse commits, upserts and locking."""

import dataclasses
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from citylens.schemas import INT, struct
from citylens.session import CHECKPOINT_SETTING, new_scratch_path, get_shared_folder
from citylens.sources.lock import RunInProgress, exclusive_run
from citylens.sources.warehouse import Table, Warehouse
from tests.support import make_df, values

NUMBERS_TABLE = Table(
    "numbers", struct(k=INT, v=INT), key=("k",), partition="k DIV 10", precedence=("v",)
)
UNPARTITIONED_TABLE = dataclasses.replace(NUMBERS_TABLE, name="other", partition=None)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, NUMBERS_TABLE.schema, [{"k": k, "v": v} for k, v in pairs]
    )


@pytest.fixture
def filled(warehouse, rows):
    with warehouse.update() as draft:
        draft.overwrite(NUMBERS_TABLE, rows((1, 5), (11, 5)))
    return warehouse


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(NUMBERS_TABLE).dtypes == [("k", "int"), ("v", "int")]
    assert warehouse.read(NUMBERS_TABLE).isEmpty()


def test_failed_write_commits_no_changes(filled, rows):
    with pytest.raises(Exception, match="disk full"), filled.update() as draft:
        draft.overwrite(UNPARTITIONED_TABLE, rows((2, 2)))
        draft.overwrite(
            NUMBERS_TABLE,
            draft.read(NUMBERS_TABLE).withColumn(
                "v", F.raise_error("disk full").cast("int")
            ),
        )
    assert values(filled.read(NUMBERS_TABLE)) == [(1, 5), (11, 5)]
    assert not filled.latest().has(UNPARTITIONED_TABLE.name)


def test_upsert_rewrites_only_affected_partitions_with_snapshot_isolation(filled, rows):
    previous_version = filled.latest()
    with filled.update() as draft:
        draft.upsert(NUMBERS_TABLE, rows((1, None), (21, 1)))
    assert values(Warehouse(filled.spark, filled.root).read(NUMBERS_TABLE)) == [
        (1, None),
        (11, 5),
        (21, 1),
    ]
    assert draft.locations(NUMBERS_TABLE.name, ["1"]) == previous_version.locations(
        NUMBERS_TABLE.name, ["1"]
    )
    assert values(previous_version.read(NUMBERS_TABLE)) == [(1, 5), (11, 5)]


def test_keep_best_ignores_stale_rows_and_deduplicates_by_key(spark, filled, rows):
    for value, expected in ((7, 7), (6, 7), (8, 8)):
        with filled.update() as draft:
            draft.keep_best(NUMBERS_TABLE, rows((1, value), (1, 0)))
        assert values(spark.read.parquet(*draft.locations(NUMBERS_TABLE.name))) == [
            (1, expected),
            (11, 5),
        ]


def test_bucket_count_is_fixed_by_first_version(spark, tmp_path, rows):
    table = dataclasses.replace(UNPARTITIONED_TABLE, bucket_by="k")
    for num_buckets in (3, 5):
        with Warehouse(spark, str(tmp_path), num_buckets).update() as draft:
            draft.keep_best(table, rows(*[(k, num_buckets) for k in range(40)]))
    assert (
        draft.partitions(table) == {"0", "1", "2"}
        and values(draft.read(table), "v") == [(5,)] * 40
    )


def test_append_new_skips_existing_and_duplicate_keys(filled, rows):
    with filled.update() as draft:
        assert values(
            draft.append_new(NUMBERS_TABLE, rows((1, 9), (2, 2), (2, 2)))
        ) == [(2, 2)]


def test_conflicting_concurrent_commit_is_rejected(filled, rows):
    with pytest.raises(FileExistsError), filled.update() as slow_writer:
        slow_writer.overwrite(NUMBERS_TABLE, rows((1, 1)))
        with filled.update() as fast_writer:
            fast_writer.overwrite(NUMBERS_TABLE, rows((2, 2)))
    assert values(filled.read(NUMBERS_TABLE)) == [(2, 2)]
    assert len(filled.unused_folders()) == 2


def test_upsert_into_corrupt_table_raises(filled, rows):
    # Simulate corruption by overwriting the Parquet files.
    for file in Path(filled.root).glob("numbers/*/*/*.parquet"):
        file.write_bytes(b"not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"), filled.update() as draft:
        draft.upsert(NUMBERS_TABLE, rows((1, 1)))


def test_read_raises_on_missing_partition_folder(filled):
    version = filled.latest()
    version.folders[NUMBERS_TABLE.name]["0"] = ["numbers/gone"]
    with pytest.raises(AnalysisException):
        version.read(NUMBERS_TABLE)


def test_lock_prevents_concurrent_runs(warehouse):
    with exclusive_run(warehouse, lease_seconds=1):
        time.sleep(1.3)
        with pytest.raises(RunInProgress), exclusive_run(warehouse, lease_seconds=1):
            pass
    with exclusive_run(warehouse):
        pass


def test_stale_lock_from_killed_run_expires(warehouse):
    lock_file = Path(warehouse.root, "_runs", "killed")
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    time.sleep(0.3)
    with exclusive_run(warehouse, lease_seconds=0.2):
        assert lock_file.exists()


def test_scratch_path_is_under_shared_folder(spark):
    assert new_scratch_path(spark, "x").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)
