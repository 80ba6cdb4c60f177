"""Tests for how much data the jobs scan, shuffle, write and hold per task."""

import datetime as dt
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citylens import schemas, tables
from citylens.analytics import statistics
from citylens.model import daily as model
from citylens.operators import overlap, shuffles
from citylens.plans import csv_tables, merge, publish
from citylens.queries.catalog import QUERIES
from citylens.session import cached
from citylens.sources import parquet
from citylens.sources.csv_export import export_csv
from citylens.sources.warehouse import Warehouse
from citylens.streaming import daily, history
from citylens.streaming.inbox import ParquetInbox, TextInbox
from tests.odd_data import write_tables
from tests.support import (
    assert_same_table,
    parse_date,
    run_reference_sql,
    make_df,
    make_history_row,
    make_reading,
    values,
)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame passed to each table's writer, keyed by table name."""
    dfs_by_table = {}
    original_arrange = Warehouse.arrange

    def spy_arrange(warehouse, table, df):
        dfs_by_table[table.name] = original_arrange(warehouse, table, df)
        return dfs_by_table[table.name]

    monkeypatch.setattr(Warehouse, "arrange", spy_arrange)
    return dfs_by_table


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the input records its tasks read."""
    sc = spark._jsc.sc()

    def iter_stage_input_counts():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            stage = stages_newest_first.next()
            yield stage.stageId(), stage.inputRecords()

    def count_input_records(action):
        baseline_stage_id, _ = next(iter_stage_input_counts(), (-1, 0))
        action()
        return sum(
            n_rows
            for stage_id, n_rows in iter_stage_input_counts()
            if stage_id > baseline_stage_id
        )

    return count_input_records


@pytest.fixture
def history_inbox(spark, tmp_path):
    return ParquetInbox(spark, str(tmp_path / "history"), schemas.HISTORY_ROWS)


def assert_history_in_key_order(version):
    for folder in version.locations(tables.HISTORICAL_GLOBAL.name):
        files = sorted(Path(folder).glob("*.parquet"))
        keys = pa.concat_tables(
            pq.ParquetFile(file).read(["ville", "date"]) for file in files
        )
        assert keys == keys.sort_by([("ville", "ascending"), ("date", "ascending")])


def make_unsorted_history_rows(n_rows, **fields):
    return [
        make_history_row(seq, f"city {seq % 20}", f"2025-01-{28 - seq // 20}", **fields)
        for seq in range(n_rows)
    ]


def make_full_year_rows(cities, first_seq=0, **fields):
    keys = [
        (city, str(parse_date("2025-01-01") + dt.timedelta(offset)))
        for city in cities
        for offset in range(365)
    ]
    return [
        make_history_row(seq, *key, **fields) for seq, key in enumerate(keys, first_seq)
    ]


def find_exchange_types(plan):
    return re.findall(r"\bExchange (\w+)partitioning", plan)


def test_daily_stream_shuffles_only_dates_near_batch(
    spark, tmp_path, warehouse, history_inbox, monkeypatch
):
    readings_inbox = ParquetInbox(spark, str(tmp_path / "readings"), schemas.READINGS)
    readings_inbox.deliver(
        make_df(
            spark, schemas.READINGS, [make_reading(1, "a", "2025-01-01", temp_max=7.0)]
        )
    )
    shuffled, original = [], daily._decided
    monkeypatch.setattr(
        daily,
        "_decided",
        lambda *args: shuffled.append(values(args[0], "date")) or original(*args),
    )
    initial_batch = [
        make_history_row(month, "a", f"2025-{month:02d}-01", temp_max=1.0)
        for month in (1, 6, 12)
    ]
    for batch in (
        initial_batch,
        [make_history_row(20, "a", "2025-12-01", temp_max=2.0)],
    ):
        history_inbox.deliver(make_df(spark, schemas.HISTORY_ROWS, batch))
        daily.stream_daily_fact(
            warehouse, readings_inbox.stream, history_inbox.stream
        ).awaitTermination()
    assert set(shuffled[-1]) == {(parse_date("2025-12-01"),)}
    stored_df = warehouse.latest().read_with_lineage(daily.UNIFIED_DAILY)
    assert values(stored_df, "temp_max", "seq") == [(1, 6), (2, 20), (7, 1)]


def test_daily_stream_limits_batch_and_table_scans(
    spark, tmp_path, warehouse, history_inbox, rows_read
):
    readings_inbox = ParquetInbox(spark, str(tmp_path / "readings"), schemas.READINGS)

    def measure_rows_read(batch):
        history_inbox.deliver(make_df(spark, schemas.HISTORY_ROWS, batch))
        streams = readings_inbox.stream, history_inbox.stream
        return rows_read(
            lambda: daily.stream_daily_fact(warehouse, *streams).awaitTermination()
        )

    year_rows = make_full_year_rows("abcdefghijklmnopqrst", first_seq=1)
    measure_rows_read([make_history_row(0, "a", "2025-01-01")])
    assert len(year_rows) <= measure_rows_read(year_rows) < 5.5 * len(year_rows)
    assert (
        len(year_rows)
        <= measure_rows_read([make_history_row(len(year_rows) + 1, "a", "2025-06-01")])
        < 2.5 * len(year_rows)
    )
    assert warehouse.read(daily.UNIFIED_DAILY).count() == len(year_rows)


def test_block_row_counts_split_at_year_boundary(spark):
    dates = "2024-12-30", "2024-12-31", "2024-12-31", "2025-01-01"
    df = make_df(
        spark,
        schemas.HISTORY_ROWS,
        [make_history_row(seq, "a", date) for seq, date in enumerate(dates)],
    )
    assert values(overlap.count_rows_per_block(df)) == [
        ("a", parse_date("2024-12-30"), 3),
        ("a", parse_date("2025-01-01"), 1),
    ]


def test_city_slot_collisions_preserve_overlapping_rows(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_SLOTS", 1)
    keys = [("a", "1969-12-31"), ("b", "1969-12-31"), ("a", "1970-01-01")]
    df = make_df(
        spark,
        schemas.HISTORY_ROWS,
        [make_history_row(seq, *key) for seq, key in enumerate(keys)],
    )
    overlapping_df, non_overlapping_df = overlap.split_by_overlap(
        df, df.filter("seq = 0")
    )
    assert (values(overlapping_df, "seq"), values(non_overlapping_df, "seq")) == (
        [(0,), (1,)],
        [(2,)],
    )


@pytest.mark.parametrize("n_rows", [1, 10**8, 10**12])
def test_rows_per_task_are_bounded(n_rows):
    assert n_rows / shuffles.task_count(n_rows) <= shuffles.MAX_ROWS_PER_TASK


def test_scan_in_splits_uses_caller_session(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "_SPLIT_BYTES", 2**12)
    df = spark.range(0, 10_000, numPartitions=1).selectExpr("xxhash64(id) AS id")
    folder = str(tmp_path / "rows")
    parquet.compact_writer(df).parquet(folder)
    scanned_df = parquet.scan_in_splits(spark, df.schema, [folder])
    assert scanned_df.sparkSession is spark and scanned_df.rdd.getNumPartitions() > 10
    assert scanned_df.count() == pq.read_table(Path(folder)).num_rows == 10_000


def test_history_stream_deduplicates_and_sorts_in_one_shuffle(
    spark, warehouse, history_inbox, written, plan_of, monkeypatch
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 20)
    for batch in (
        make_unsorted_history_rows(40, imported="2025-06-02", neige=2.0),
        make_unsorted_history_rows(100, neige=1.0),
    ):
        history_inbox.deliver(make_df(spark, schemas.HISTORY_ROWS, batch))
        history.stream_history_upsert(
            warehouse, history_inbox.stream
        ).awaitTermination()
    assert find_exchange_types(plan_of(written["historical_global"])) == ["range"]
    assert (
        values(warehouse.read(tables.HISTORICAL_GLOBAL), "neige")
        == [(1,)] * 60 + [(2,)] * 40
    )
    assert_history_in_key_order(warehouse.latest())


def test_star_from_csv_deduplicates_only_overlapping_dates(
    spark, tmp_path, warehouse, monkeypatch
):
    current_csv = tmp_path / "current.csv"
    history_csv = tmp_path / "history.csv"
    current_csv.write_text(
        "ville,date_donnees,timestamp_donnees,temp_max\na,2025-01-01,1735689600,9\n"
    )
    history_csv.write_text(
        "ville,date,seq,temp_max\na,2025-01-01,1,1\na,2024-01-01,3,3\na,2024-01-01,2,2\na,2023-01-01,4,4\n"
    )
    dedup_inputs, original = [], model.unified_daily
    monkeypatch.setattr(
        model,
        "unified_daily",
        lambda *args: dedup_inputs.append(args[1]) or original(*args),
    )
    locations_df = make_df(spark, schemas.CITY_LOCATIONS, [])
    paths = csv_tables.build_star_from_csv(
        warehouse,
        str(current_csv),
        str(history_csv),
        locations_df,
        f"{tmp_path}/star",
        gzip=True,
    )
    assert values(dedup_inputs[0], "seq") == [(1,), (2,), (3,)]
    assert values(warehouse.read(tables.FACT), "temp_max") == [(3,), (4,), (9,)]
    assert {
        file.suffix for path in paths.values() for file in Path(path).glob("part-*")
    } == {".gz"}
    assert values(csv_tables.CsvStar(spark, paths).coverage()) == [("a", 3, 1)]


def test_merged_history_is_scanned_once_for_overlapping_dates(spark, rows_read):
    year_rows = make_full_year_rows("abcdefghij")
    archive_df = parquet.stage_in_splits(
        make_df(spark, schemas.HISTORY_ROWS, year_rows)
    )
    snapshots_df = make_df(
        spark, schemas.READINGS, [make_reading(1, "a", "2025-06-01")]
    )
    assert (
        len(year_rows)
        <= rows_read(lambda: model.unified_merged(snapshots_df, archive_df).collect())
        < 3.5 * len(year_rows)
    )


def test_report_and_coverage_share_one_csv_fact_scan(spark, tmp_path, rows_read):
    dates = [
        {"date_id": f"{row['date']:%Y%m%d}", "date": row["date"]}
        for row in make_full_year_rows("a")
    ]
    cities = [
        {"ville_id": city_id, "ville": f"city {city_id}"} for city_id in range(20)
    ]
    fact_rows = [city | date for city in cities for date in dates]
    table_rows = (
        (tables.FACT, fact_rows),
        (tables.DIM_CITY, cities),
        (tables.DIM_DATE, dates),
    )
    paths = export_csv(
        spark,
        str(tmp_path),
        {table.name: make_df(spark, table.schema, rows) for table, rows in table_rows},
    )
    star = csv_tables.CsvStar(spark, paths)
    n_read = rows_read(
        lambda: star.coverage().join(star.report().overview(), "ville").collect()
    )
    assert len(fact_rows) <= n_read < 1.5 * len(fact_rows)


def test_star_scans_history_once_for_dimensions_and_once_for_fact(
    spark, warehouse, rows_read
):
    year_rows = make_full_year_rows("abcdefghijklmnopqrst")
    with warehouse.update() as draft:
        draft.overwrite(
            tables.HISTORICAL_GLOBAL, make_df(spark, schemas.HISTORY, year_rows)
        )
        n_read = rows_read(
            lambda: publish.write_merged_star(
                draft, make_df(spark, schemas.CITY_LOCATIONS, [])
            )
        )
    assert len(year_rows) <= n_read < 2.5 * len(year_rows)
    assert [warehouse.read(table).count() for table in tables.STAR_SCHEMA_TABLES] == [
        20,
        365,
        5,
        len(year_rows),
    ]


def test_stability_stream_shuffles_history_once(
    spark, warehouse, history_inbox, written, plan_of
):
    for n_rows in (40, 100):
        history_inbox.deliver(
            make_df(
                spark,
                schemas.HISTORY_ROWS,
                make_unsorted_history_rows(n_rows, precipitation=1.0),
            )
        )
        history.stream_city_stability(
            warehouse, history_inbox.stream
        ).awaitTermination()
    assert find_exchange_types(plan_of(written["historical_global"])) == ["range"]
    assert (
        values(warehouse.read(history.CITY_STABILITY), "n_days", "rainy_days")
        == [(5, 5)] * 20
    )


@pytest.mark.parametrize(
    "job", [history.stream_city_stability, history.stream_history_upsert]
)
def test_history_streams_shuffle_only_dates_near_batch(
    spark, warehouse, history_inbox, monkeypatch, job
):
    shuffled, original = [], Warehouse.in_ranges
    monkeypatch.setattr(
        Warehouse,
        "in_ranges",
        lambda *args: shuffled.append(values(args[2], "seq")) or original(*args),
    )
    initial_batch = [
        make_history_row(month, "a", f"2025-{month:02d}-01", temp_max=1.0)
        for month in (1, 6, 12)
    ]
    other_city_row = make_history_row(13, "b", "2025-12-01", temp_max=9.0)
    revised_row = make_history_row(20, "a", "2025-12-01", temp_max=5.0)
    stale_row = make_history_row(21, "a", "2025-06-01", "2025-05-01", temp_max=7.0)
    new_row = make_history_row(22, "a", "2025-12-02", temp_max=1.0)
    for batch in ([*initial_batch, other_city_row], [revised_row, stale_row, new_row]):
        history_inbox.deliver(make_df(spark, schemas.HISTORY_ROWS, batch))
        job(warehouse, history_inbox.stream).awaitTermination()

    assert shuffled[-1] == [(6,), (12,), (20,), (21,), (22,)]
    stored_df = warehouse.latest().read_with_lineage(tables.HISTORICAL_GLOBAL)
    assert values(stored_df, "seq", "temp_max") == [
        (1, 1),
        (6, 1),
        (13, 9),
        (20, 5),
        (22, 1),
    ]
    for file in Path(warehouse.root).glob("historical_global/*/*/*.parquet"):
        keys = pq.ParquetFile(file).read(["ville", "date"])
        assert keys == keys.sort_by([("ville", "ascending"), ("date", "ascending")])
    if job is history.stream_city_stability:
        assert values(
            warehouse.read(history.CITY_STABILITY), "n_days", "temp_max_std"
        ) == [
            (1, None),
            (4, pytest.approx(2)),
        ]


def test_keep_best_preserves_existing_rows_with_null_keys(spark, warehouse):
    initial_batch = [
        make_history_row(1, "a", None),
        make_history_row(2, None, "2025-01-01"),
        make_history_row(3, None, "2025-12-01"),
    ]
    for batch in (
        initial_batch,
        [make_history_row(0, "a", None), make_history_row(4, None, "2025-01-01")],
    ):
        with warehouse.update() as draft:
            draft.keep_best(
                tables.HISTORICAL_GLOBAL, make_df(spark, schemas.HISTORY_ROWS, batch)
            )
    assert values(draft.read_with_lineage(tables.HISTORICAL_GLOBAL), "seq") == [
        (1,),
        (3,),
        (4,),
    ]


def test_upsert_compares_and_sorts_in_one_shuffle(
    spark, warehouse, written, plan_of, monkeypatch
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 20)
    initial_batch = [
        *make_unsorted_history_rows(40, imported="2025-06-02", neige=2.0),
        make_history_row(0, "a", "2020-01-01", neige=2.0),
    ]
    for batch in (initial_batch, make_unsorted_history_rows(100, neige=1.0)[10:]):
        with warehouse.update() as draft:
            changes_df = merge.upsert_history(
                draft, make_df(spark, schemas.HISTORY_ROWS, batch)
            )
    assert (
        values(changes_df, "change", "neige")
        == [("inserted", 1)] * 60 + [("kept", 2)] * 11 + [("replaced", 1)] * 30
    )
    assert find_exchange_types(plan_of(written["historical_global"])) == ["range"]
    assert set(changes_df.inputFiles()) == set(
        draft.read(tables.HISTORICAL_GLOBAL).inputFiles()
    )
    assert_history_in_key_order(draft)


@pytest.mark.parametrize(
    ("name", "n_tasks"), [("rolling_weather", 12), ("wet_and_dry_spells", 8)]
)
def test_partition_count_scales_with_history_size(
    spark, tmp_path_factory, monkeypatch, name, n_tasks
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 50)
    for scale in (1, 2):
        rows = make_unsorted_history_rows(
            100 * scale, temp_max=3.0, temp_min=1.0, precipitation=1.0
        )
        folder = write_tables(tmp_path_factory.mktemp("days"), {"history_rows": rows})
        result_df = QUERIES[name](spark, str(folder))
        assert result_df.rdd.getNumPartitions() == n_tasks * scale
    assert_same_table(result_df.toArrow(), run_reference_sql(name, folder))


def test_file_stream_avoids_file_listing_job(spark, tmp_path):
    inbox = TextInbox(spark, str(tmp_path / "current"))
    for i in range(50):
        Path(inbox.folder, f"2025-01-01_{i}.csv").write_text("ville\nOslo")
    writer = inbox.stream.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 50
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 1


def test_as_of_analysis_partitions_unskewed_cities_by_city_only(
    spark, odd_data, plan_of
):
    plan = plan_of(QUERIES["analysis_as_of"](spark, str(odd_data)))
    assert not re.search(r"Exchange hashpartitioning\(ville#\d+, date#", plan)


@pytest.mark.parametrize("many_rows", [1, 20])
def test_as_of_analysis_matches_reference_for_skewed_cities(
    spark, odd_data, monkeypatch, many_rows
):
    monkeypatch.setattr(statistics, "_MANY_IMPORTS_ROWS", many_rows)
    assert_same_table(
        QUERIES["analysis_as_of"](spark, str(odd_data)).toArrow(),
        run_reference_sql("analysis_as_of", odd_data),
    )


def test_archive_shuffle_excludes_derived_and_empty_columns(spark, monkeypatch):
    shuffled_cols = []
    monkeypatch.setattr(
        model,
        "shuffle",
        lambda *args: shuffled_cols.extend(args[0].columns) or shuffles.shuffle(*args),
    )
    archive_df = make_df(
        spark,
        schemas.HISTORY_ROWS,
        [make_history_row(1, "a", "2025-01-01", temp_max=40.0, temp_min=20.0)],
    )
    daily_df = model.unified_daily(
        make_df(
            spark, schemas.READINGS, [make_reading(1, "b", "2025-01-01", humidite=5.0)]
        ),
        archive_df,
    )
    assert values(daily_df, "ville", "temperature", "humidite", "climat_id") == [
        ("a", 30, None, 1),
        ("b", None, 5, 4),
    ]
    assert set(shuffled_cols) & set(schemas.DAYS.names) == set(
        schemas.HISTORY_FILE.names
    )


def test_star_export_is_compressed(spark, odd_data):
    assert {
        Path(file).suffix
        for file in QUERIES["star_csv_export"](spark, str(odd_data)).inputFiles()
    } == {".gz"}


def test_cache_is_materialized_eagerly(spark):
    rows_computed = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(range(10), 2).map(
        lambda x: rows_computed.add(1) or (x,)
    )
    with cached(rdd.toDF("number int")) as df:
        assert rows_computed.value == 10
        assert len(df.collect()) == rows_computed.value == 10


def test_load_derives_fact_columns_after_shuffle(spark, warehouse, monkeypatch):
    locations_df = make_df(spark, schemas.CITY_LOCATIONS, [])
    empty_history_df = make_df(spark, schemas.HISTORY_ROWS, [])
    readings = [
        make_reading(day, "a", f"2025-01-0{day}", temperature=-1.0, humidite=5.0)
        for day in (1, 2)
    ]
    publish.build_star(
        warehouse,
        make_df(spark, schemas.READINGS, readings),
        empty_history_df,
        locations_df,
    )
    shuffled_cols = []
    original = publish.star.upsert_fact
    monkeypatch.setattr(
        publish.star,
        "upsert_fact",
        lambda *args: shuffled_cols.extend(args[1].columns) or original(*args),
    )
    batch_df = make_df(
        spark,
        schemas.HISTORY_ROWS,
        [make_history_row(1, "a", "2025-01-02", temp_max=40.0, temp_min=20.0)],
    )
    fact_df = publish.load_history(warehouse, batch_df, locations_df)
    assert set(shuffled_cols) & set(schemas.DAYS.names) == set(schemas.HISTORY_MEASURES)
    assert values(
        fact_df, "temperature", "humidite", "climat_id", "source_type", "change"
    ) == [
        (-1, 5, 5, "current", "unchanged"),
        (30, None, 1, "historical", "updated"),
    ]
