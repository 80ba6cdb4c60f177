"""Streaming tests for late data, duplicates and restarts. The query stops after each delivery."""

import pytest
from pyspark.errors import StreamingQueryException

from citylens import schemas, tables
from citylens.plans.recovery import FaultInjectingWarehouse
from citylens.sources.warehouse import Version, Warehouse, bucket_of
from citylens.streaming import daily, history, landing, monitoring
from citylens.streaming.inbox import ParquetInbox, TextInbox
from tests.support import (
    parse_datetime,
    make_current_body,
    parse_date,
    to_epoch_seconds,
    make_df,
    make_history_row,
    make_reading,
    make_response,
    settings,
    values,
)


class Feed(ParquetInbox):
    def send(self, *records):
        self.deliver(make_df(self.stream.sparkSession, self.stream.schema, records))
        return self.stream


@pytest.fixture
def readings(spark, tmp_path):
    return Feed(spark, str(tmp_path / "readings"), schemas.READINGS)


@pytest.fixture
def history_rows(spark, tmp_path):
    return Feed(spark, str(tmp_path / "history"), schemas.HISTORY_ROWS)


def test_city_stability_applies_revisions_and_ignores_stale_rows(
    warehouse, history_rows
):
    def run_batch(*rows):
        history.stream_city_stability(
            warehouse, history_rows.send(*rows)
        ).awaitTermination()
        return values(warehouse.read(history.CITY_STABILITY), "n_days", "temp_max_std")

    initial_rows = [
        make_history_row(n, "a", f"2025-01-0{n}", temp_max=2.0 * n) for n in (1, 2, 3)
    ]
    revised_rows = [
        make_history_row(-n, "a", f"2025-01-0{n}", "2025-06-02", temp_max=4.0)
        for n in (1, 3)
    ]
    assert run_batch(*initial_rows) == [(3, 2)]
    assert run_batch(*revised_rows) == [(3, 0)]
    assert run_batch(*initial_rows) == [(3, 0)]


def test_constant_temperatures_have_exactly_zero_variability(warehouse, history_rows):
    for months in (["2024-01", "2025-01"], ["2025-07"]):
        rows = [
            make_history_row(
                0,
                f"city {city}",
                f"{month}-{day:02d}",
                temp_max=20.1 + city,
                temp_min=0.7 * city,
            )
            for city in range(3, 13)
            for month in months
            for day in range(1, city + 1)
        ]
        history.stream_city_stability(
            warehouse, history_rows.send(*rows)
        ).awaitTermination()
    assert (
        values(warehouse.read(history.CITY_STABILITY), "variabilite_climatique")
        == [(0,)] * 10
    )


def test_single_city_batch_reads_and_rewrites_only_its_bucket(
    spark, tmp_path, history_rows, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), buckets=4)
    scanned_paths = []
    original_scan = Version._scan
    initial_rows = [
        make_history_row(n, f"city {n}", f"{year}-01-01")
        for n in range(30)
        for year in (2024, 2025)
    ]
    history.stream_city_stability(
        warehouse, history_rows.send(*initial_rows)
    ).awaitTermination()
    monkeypatch.setattr(
        Version,
        "_scan",
        lambda *args: scanned_paths.extend(args[-1]) or original_scan(*args),
    )
    stream = history_rows.send(make_history_row(99, "city 0", "2025-01-02"))
    history.stream_city_stability(warehouse, stream).awaitTermination()

    version = warehouse.latest()
    (changed_partition,) = version.changed_since(tables.HISTORICAL_GLOBAL, 1)
    assert len(version.partitions(tables.HISTORICAL_GLOBAL)) == 8
    assert (
        version.changed_since(history.CITY_STABILITY, 1)
        == set(map(bucket_of, scanned_paths))
        == {bucket_of(changed_partition)}
    )
    assert {
        path.rpartition("=")[2]
        for path in scanned_paths
        if "/historical_global/" in path
    } == {changed_partition}


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (monitoring.stream_country_windows, monitoring.COUNTRY_WINDOWS),
        (monitoring.stream_feed_outages, monitoring._FEED_SPANS),
    ],
)
def test_monitoring_jobs_rewrite_only_affected_state_partitions(
    warehouse, readings, job, state
):
    initial_rows = [
        make_reading(n, f"city {n}", f"2025-{n:02d}-10", temperature=1.0)
        for n in range(1, 13)
    ]
    for batch in (
        initial_rows,
        [make_reading(99, "city 6", "2025-06-10 01:00", temperature=2.0)],
    ):
        job(warehouse, readings.send(*batch)).awaitTermination()
    assert (
        len(warehouse.latest().changed_since(state, 1))
        == 1
        < len(warehouse.latest().partitions(state))
    )


def test_failed_batch_is_fully_replayed_on_restart(warehouse, history_rows):
    stream = history_rows.send(
        make_history_row(1, "a", "2025-01-01"), make_history_row(2, "a", None)
    )
    with pytest.raises(StreamingQueryException):
        history.stream_history_upsert(
            FaultInjectingWarehouse(warehouse, tables.HISTORICAL_GLOBAL), stream
        ).awaitTermination()
    assert warehouse.latest().number == 0

    history.stream_history_upsert(warehouse, stream).awaitTermination()
    assert warehouse.read(tables.HISTORICAL_GLOBAL).count() == 1
    assert warehouse.read(tables.REJECTED_HISTORY_ROWS).count() == 1


def test_daily_fact_reverts_when_snapshot_date_changes(
    warehouse, readings, history_rows
):
    def run_batch(seq, observed_at):
        snapshot = make_reading(
            seq,
            "a",
            "2025-07-01 01:00",
            timestamp_donnees=observed_at and to_epoch_seconds(observed_at),
        )
        daily.stream_daily_fact(
            warehouse, readings.send(snapshot), history_rows.stream
        ).awaitTermination()
        return values(warehouse.read(daily.UNIFIED_DAILY), "date", "source_type")

    june_30 = parse_date("2025-06-30")
    july_1 = parse_date("2025-07-01")
    history_rows.send(make_history_row(1, "a", "2025-06-30"))
    assert run_batch(1, "2025-06-30 23:00") == [(june_30, "current")]
    assert run_batch(2, "2025-07-01 00:30") == [
        (june_30, "historical"),
        (july_1, "current"),
    ]
    assert run_batch(3, None) == [(june_30, "historical")]


def test_daily_stream_handles_null_keys_and_duplicates(
    warehouse, readings, history_rows
):
    def run_duplicated_batch(*rows):
        daily.stream_daily_fact(
            warehouse, readings.stream, history_rows.send(*rows, *rows)
        ).awaitTermination()
        return values(warehouse.read(daily.UNIFIED_DAILY), "ville", "date", "temp_max")

    def make_year_boundary_rows(start_seq, temp_max):
        return [
            make_history_row(start_seq + n, "", date, temp_max=temp_max)
            for n, date in enumerate(dates)
        ]

    dates = ("2024-12-31", "2025-01-01")
    null_key_rows = [
        make_history_row(1, None, "2025-01-01"),
        make_history_row(2, "a", None),
    ]
    readings.send(
        make_reading(1, None, "2025-01-01"),
        make_reading(2, "a", "2025-01-01", timestamp_donnees=None),
    )
    assert run_duplicated_batch(*null_key_rows, *make_year_boundary_rows(3, 1.0)) == [
        ("", parse_date(date), 1) for date in dates
    ]
    for batch in (make_year_boundary_rows(5, 2.0), null_key_rows):
        assert run_duplicated_batch(*batch) == [
            ("", parse_date(date), 2) for date in dates
        ]
    assert values(warehouse.read(tables.REJECTED_HISTORY_ROWS), "seq", "reason") == [
        (1, "no ville"),
        (2, "no date"),
    ]
    assert values(warehouse.read(tables.REJECTED_READINGS), "seq", "reason") == [
        (1, "no ville")
    ]


def test_late_reading_splits_and_removes_outages(warehouse, readings):
    def run_batch(*timestamps):
        stream = readings.send(
            *[make_reading(0, "a", timestamp) for timestamp in timestamps]
        )
        monitoring.stream_feed_outages(warehouse, stream).awaitTermination()
        return values(
            monitoring.read_feed_outages(warehouse.latest()), "last_seen", "resumed_at"
        )

    start = "2025-04-03"
    middle = "2025-04-06"
    end = "2025-04-09"
    assert run_batch(start, end) == [(parse_datetime(start), parse_datetime(end))]
    assert run_batch(middle) == [
        (parse_datetime(start), parse_datetime(middle)),
        (parse_datetime(middle), parse_datetime(end)),
    ]
    assert run_batch("2025-04-07 12:00") == [
        (parse_datetime(start), parse_datetime(middle))
    ]


def test_duplicate_observation_counts_once_per_sliding_window(warehouse, readings):
    for seq, temperature in enumerate((10.0, 10.0, 20.0)):
        stream = readings.send(
            make_reading(seq, "a", "2025-07-01 06:00", temperature=temperature)
        )
        monitoring.stream_country_windows(warehouse, stream).awaitTermination()
    window_starts = [
        to_epoch_seconds("2025-06-30 12:00") + hours * 3600 for hours in (0, 6, 12, 18)
    ]
    assert values(warehouse.read(monitoring.COUNTRY_WINDOWS)) == [
        ("Inconnu", s, 2, 15, 10, 20) for s in window_starts
    ]


def test_running_query_keeps_latest_observation(warehouse, readings):
    query = monitoring.stream_latest_conditions(
        warehouse, readings.stream, interval="100 milliseconds"
    )
    try:
        for seq, timestamp in enumerate(("2025-07-02", "2025-07-01")):
            readings.send(make_reading(seq, "a", timestamp))
            query.processAllAvailable()
            assert values(warehouse.read(monitoring.LATEST_CONDITIONS), "seq") == [(0,)]
    finally:
        query.stop()


def test_response_ingest_is_idempotent(spark, warehouse, tmp_path):
    feed = Feed(spark, str(tmp_path / "responses"), schemas.RESPONSES)
    for _ in range(2):
        stream = feed.send(
            make_response(1, "a", make_current_body()),
            make_response(2, "a", None, status=None),
        )
        landing.stream_response_ingest(warehouse, stream).awaitTermination()
    assert values(warehouse.read(landing.ACCEPTED_RESPONSES), "response_id") == [(1,)]
    assert values(warehouse.read(tables.REJECTED_CURRENT), "response_id") == [(2,)]


def test_restart_reads_only_new_files(spark, warehouse, tmp_path):
    inbox = TextInbox(spark, str(tmp_path / "current"))

    def ingest_and_count(files):
        inbox.deliver(
            make_df(
                spark,
                schemas.PACKED_FILES,
                [
                    {"file_name": name, "content": content}
                    for name, content in files.items()
                ],
            )
        )
        query = landing.stream_merge_current(warehouse, inbox)
        query.awaitTermination()
        return query.lastProgress.numInputRows

    assert (
        ingest_and_count(
            {
                "2025-07-01_b.csv": "ville,pays\nOslo,NO\n,XX",
                "notes": "x",
                "2025-07-01_c.csv": "",
            }
        )
        == 2
    )
    assert ingest_and_count({"2025-07-01_a.csv": "ville,pays\nOslo,SE"}) == 1
    landing.record_unscanned_files(warehouse, inbox.folder)
    assert values(warehouse.read(tables.CURRENT_GLOBAL), "pays") == [("NO",)]
    assert values(warehouse.read(tables.SKIPPED_FILES["current"]), "status") == [
        ("ignored",),
        ("unreadable",),
    ]
    assert values(warehouse.read(tables.REJECTED_RECORDS["current"]), "reason") == [
        ("no ville",)
    ]


def test_stability_scores_include_preexisting_history(spark, warehouse, history_rows):
    existing_rows = [
        make_history_row(0, city, "2020-01-01", temp_min=1.0) for city in "ab"
    ]
    with warehouse.update() as draft:
        draft.overwrite(
            tables.HISTORICAL_GLOBAL, make_df(spark, schemas.HISTORY, existing_rows)
        )
    for year, temp_min in ((2021, 2.0), (2022, 3.0)):
        stream = history_rows.send(
            make_history_row(year, "a", f"{year}-01-01", temp_min=temp_min)
        )
        history.stream_city_stability(warehouse, stream).awaitTermination()
    assert values(warehouse.read(history.CITY_STABILITY), "ville", "temp_min_std") == [
        ("a", 1),
        ("b", None),
    ]


def test_oversized_non_csv_file_does_not_block_stream(spark, warehouse, tmp_path):
    folder = tmp_path / "current"
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        inbox = TextInbox(spark, str(folder))
        (folder / "2025-01-01_Oslo.csv").write_text("ville\nOslo")
        (folder / "backup.tar").write_text("too large to read" * 10)
        landing.stream_merge_current(warehouse, inbox).awaitTermination()
    assert values(warehouse.read(tables.CURRENT_GLOBAL), "ville") == [("Oslo",)]
    assert values(
        warehouse.read(tables.SKIPPED_FILES["current"]), "file_name", "status"
    ) == [("backup.tar", "ignored")]
