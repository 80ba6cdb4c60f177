"""Tests for batch job side outputs, reruns and failure recovery."""

import dataclasses
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citylens import schemas, tables
from citylens.plans import csv_tables, extract, merge, publish
from citylens.plans.recovery import InjectedFailure, FaultInjectingWarehouse
from citylens.plans.refresh import DailyInputs, daily_refresh
from citylens.plans.report import climate_report
from citylens.plans.validate import InvalidOutput, validate_outputs
from citylens.queries.catalog import QUERIES
from citylens.queries.inputs import create_warehouse_with_history
from citylens.sources.lock import RunInProgress, exclusive_run
from tests.odd_data import write_tables
from tests.support import (
    make_archive_body,
    assert_same_table,
    parse_datetime,
    make_current_body,
    parse_date,
    make_df,
    make_history_row,
    make_reading,
    make_response,
    settings,
    values,
)

RUN_TIME = parse_datetime("2025-09-01")


@pytest.fixture
def inputs(spark):
    geocoded_cities = ("São Paulo", "SÃO PAULO", "Oslo")
    current_responses = [
        make_response(1, "Oslo", make_current_body(5)),
        make_response(2, "São Paulo", make_current_body(25)),
    ]
    archive_responses = [
        make_response(1, "Oslo", make_archive_body(["2025-08-30", "never"], [10, 11])),
        make_response(
            2, "São Paulo", make_archive_body(["2025-08-29", "2025-08-30"], [30, 31])
        ),
    ]
    failed_responses = [make_response(3, "Oslo", None, status=503)]
    return DailyInputs(
        make_df(
            spark,
            schemas.CITY_LIST,
            [{"ville": city} for city in (*geocoded_cities, "Atlantis")],
        ),
        make_df(
            spark,
            schemas.CITY_LOCATIONS,
            [
                {"ville": city, "latitude": 0.0, "longitude": 0.0}
                for city in geocoded_cities
            ],
        ),
        make_df(spark, schemas.RESPONSES, current_responses + failed_responses),
        make_df(spark, schemas.RESPONSES, archive_responses + failed_responses),
    )


@pytest.fixture
def folders(tmp_path):
    paths = tmp_path / "current", tmp_path / "historical"
    for path in paths:
        path.mkdir()
    return paths


def test_same_day_rerun_overwrites_only_affected_city(spark, warehouse, inputs):
    def run_extract(responses_df):
        with warehouse.update() as draft:
            return extract.extract_current(draft, responses_df)

    assert run_extract(inputs.current_responses).n_cities == 2
    assert run_extract(
        make_df(
            spark,
            schemas.RESPONSES,
            [make_response(4, "Oslo", make_current_body(6), "2025-08-31 09:00")],
        )
    ).succeeded
    assert not run_extract(
        inputs.current_responses.filter("http_status = 503")
    ).succeeded
    assert values(warehouse.read(tables.CURRENT_LANDING), "ville", "temperature") == [
        ("Oslo", 6),
        ("São Paulo", 25),
    ]
    assert values(warehouse.read(tables.REJECTED_CURRENT), "response_id", "cause") == [
        (3, "transport")
    ]


def test_empty_extract_with_alternate_spelling_overwrites_same_slug(
    spark, warehouse, inputs, folders
):
    rerun_df = make_df(
        spark,
        schemas.RESPONSES,
        [make_response(4, "SÃO PAULO", make_archive_body([], []))],
    )
    for responses_df in (inputs.archive_responses, rerun_df):
        with warehouse.update() as draft:
            extract.extract_history(
                draft,
                responses_df,
                inputs.city_list,
                inputs.city_locations,
                str(folders[1]),
            )

    assert values(extract.read_landed_history(draft), "slug", "temp_max") == [
        ("oslo", 10)
    ]
    line_counts = {
        file.name: file.read_text().count("\n") for file in folders[1].iterdir()
    }
    assert line_counts == {"oslo_historical.csv": 2, "são_paulo_historical.csv": 1}
    assert values(draft.read(tables.UNLOCATED_CITIES), "ville") == [("Atlantis",)]
    assert values(draft.read(tables.REJECTED_DAYS), "day_index", "reason") == [
        (1, '"never" is not a date')
    ]


def test_unrelated_file_is_skipped_without_being_read(spark, warehouse, folders):
    (folders[0] / "2025-01-01_Oslo.csv").write_text("ville\nOslo")
    (folders[0] / "backup.tar").write_text("too large to read" * 10)
    with settings(
        spark, {"spark.sql.sources.binaryFile.maxLength": "100"}
    ), warehouse.update() as draft:
        merge.merge_current(draft, str(folders[0]))
    assert values(draft.read(tables.SKIPPED_FILES["current"]), "file_name") == [
        ("backup.tar",)
    ]


def test_writes_landing_file_for_very_long_city_name(spark, warehouse, folders):
    responses_df = make_df(
        spark, schemas.RESPONSES, [make_response(1, "雪" * 100, make_current_body())]
    )
    with warehouse.update() as draft:
        extract.extract_current(draft, responses_df, str(folders[0]))
        merge.merge_current(draft, str(folders[0]))
    assert (
        values(draft.read(tables.CURRENT_GLOBAL))
        == values(draft.read(tables.CURRENT_LANDING))
        != []
    )


def test_file_names_over_length_limit_preserve_spelling_and_order(spark, tmp_path):
    def make_file_rows(prefix, suffix):
        names = [f"{prefix}{'é%/' * 40}{i}{'x' * 150}{suffix}" for i in range(8)]
        contents = [f"ville,date,temp_max\nOslo,2025-01-01,{i}" for i in range(7)] + [
            ""
        ]
        return [
            {"file_name": name, "content": text, "modified_at": RUN_TIME}
            for name, text in zip(names, contents)
        ]

    rows_by_table = {
        "current_files": make_file_rows("2025-01-01_", ".csv"),
        "history_files": make_file_rows("_", "_historical.csv"),
    }
    folder = str(write_tables(tmp_path, rows_by_table))
    for query in ("merge_current", "merge_history", "stream_merge_current"):
        assert values(QUERIES[query](spark, folder), "temp_max") == [(6,)]
    all_files = rows_by_table["current_files"] + rows_by_table["history_files"]
    expected = [
        (row["file_name"], "read" if row["content"] else "unreadable")
        for row in all_files
    ]
    assert (
        values(QUERIES["landing_file_audit"](spark, folder), "file_name", "status")
        == expected
    )


def test_merge_records_skipped_files_and_rejects_and_is_idempotent(warehouse, folders):
    # The malformed files are synthetic test data.
    files = {
        "_hidden_historical.csv": "ville,date\nRiga,2025-01-01\n",
        "a_historical.csv": "ville,date\nOslo,2025-01-01\nOslo,someday\n",
        "b_historical.csv": "ville,date\nBern,2025-01-01\nBern\n",
        "c_historical.csv": "",
        "notes.txt": "hello",
    }
    for name, content in files.items():
        (folders[1] / name).write_text(content)
    for _ in range(2):
        merge.merge_and_analyse(warehouse, *map(str, folders), RUN_TIME)

    assert values(warehouse.read(tables.HISTORICAL_GLOBAL), "ville", "date_import") == [
        ("Oslo", RUN_TIME)
    ]
    assert values(
        warehouse.read(tables.SKIPPED_FILES["historical"]), "file_name", "status"
    ) == [
        ("_hidden_historical.csv", "unreadable"),
        ("b_historical.csv", "unreadable"),
        ("c_historical.csv", "unreadable"),
        ("notes.txt", "ignored"),
    ]
    rejected_df = warehouse.read(tables.REJECTED_RECORDS["historical"])
    assert values(rejected_df, "fields", "reason") == [(["Oslo", "someday"], "no date")]
    assert warehouse.latest().has("current_global")


def test_merging_empty_folders_leaves_history_unchanged(spark, odd_data, folders):
    warehouse = create_warehouse_with_history(spark, str(odd_data))
    before = values(warehouse.read(tables.HISTORICAL_GLOBAL))
    merge.merge_and_analyse(warehouse, *map(str, folders), RUN_TIME)
    assert values(warehouse.read(tables.HISTORICAL_GLOBAL)) == before


def test_history_year_partitions_are_sorted_by_key(spark, sample_data):
    for partition_dir in (
        create_warehouse_with_history(spark, str(sample_data))
        .latest()
        .locations("historical_global")
    ):
        files = sorted(Path(partition_dir).glob("*.parquet"))
        keys = pa.concat_tables(
            pq.ParquetFile(file).read(["ville", "date"]) for file in files
        )
        assert keys == keys.sort_by([("ville", "ascending"), ("date", "ascending")])


def test_history_upsert_is_idempotent(spark, warehouse):
    rows = [
        make_history_row(1, "a", "2024-01-01", neige=1.0),
        make_history_row(2, None, None),
    ]
    for expected_change in ("inserted", "replaced"):
        with warehouse.update() as draft:
            changes_df = merge.upsert_history(
                draft, make_df(spark, schemas.HISTORY_ROWS, rows)
            )
        assert values(changes_df, "change") == [(expected_change,)]
        assert values(draft.read(tables.HISTORICAL_GLOBAL), "ville", "neige") == [
            ("a", 1)
        ]
        assert values(draft.read(tables.REJECTED_HISTORY_ROWS), "seq", "reason") == [
            (2, "no ville, no date")
        ]


def test_history_load_preserves_city_surrogate_keys(spark, warehouse, inputs):
    readings = [
        make_reading(1, None, "2024-01-01"),
        make_reading(2, "Oslo", "2024-01-01", timestamp_donnees=None),
    ]
    initial_df = make_df(
        spark, schemas.HISTORY_ROWS, [make_history_row(1, "Oslo", "2024-01-01")]
    )
    table_paths = publish.build_star(
        warehouse,
        make_df(spark, schemas.READINGS, readings),
        initial_df,
        inputs.city_locations,
    )
    assert [spark.read.parquet(*paths).count() for paths in table_paths.values()] == [
        1,
        1,
        5,
        1,
    ]
    assert (
        warehouse.read(tables.REJECTED_READINGS).count()
        == warehouse.read(tables.UNDATED_SNAPSHOTS).count()
        == 1
    )

    batch = [
        make_history_row(2, "Oslo", "2024-01-01", neige=1.0),
        make_history_row(3, "Bern", "2025-01-01"),
    ]
    for expected_changes in (("updated", "inserted"), ("unchanged", "unchanged")):
        fact_df = publish.load_history(
            warehouse,
            make_df(spark, schemas.HISTORY_ROWS, batch),
            inputs.city_locations,
        )
        assert values(fact_df, "ville_id", "ville", "change") == list(
            zip((1, 2), ("Oslo", "Bern"), expected_changes)
        )
        assert [
            warehouse.read(table).count() for table in tables.STAR_SCHEMA_TABLES
        ] == [2, 2, 5, 2]

    assert values(publish.read_view(warehouse.latest(), years=[2025]), "ville") == [
        ("Bern",)
    ]
    publish.register_views(warehouse.latest())
    assert values(spark.sql("SELECT ville, annee FROM weather_view")) == [
        ("Bern", 2025),
        ("Oslo", 2024),
    ]


def test_dimension_keys_are_unique_and_match_fact_keys(spark, warehouse, inputs):
    readings = [
        make_reading(1, "Rome", "2024-01-03", timestamp_donnees=None),
        make_reading(2, "Oslo", "2024-01-02"),
    ]
    keys = [
        ("Oslo", "2024-01-01"),
        ("", "2024-01-01"),
        ("Bern", None),
        (None, "2024-01-04"),
        (None, None),
    ]
    history_df = make_df(
        spark,
        schemas.HISTORY_ROWS,
        [make_history_row(seq, *key) for seq, key in enumerate(keys)] * 2,
    )
    publish.build_star(
        warehouse,
        make_df(spark, schemas.READINGS, readings * 2),
        history_df,
        inputs.city_locations,
    )
    assert values(warehouse.read(tables.DIM_CITY), "ville_id", "ville") == [
        (1, ""),
        (2, "Oslo"),
    ]
    assert values(warehouse.read(tables.DIM_DATE), "date_id") == [
        ("20240101",),
        ("20240102",),
    ]
    assert values(warehouse.read(tables.FACT), *tables.FACT.key) == [
        (1, "20240101"),
        (2, "20240101"),
        (2, "20240102"),
    ]


def test_history_load_prunes_unaffected_year_partitions(
    spark, warehouse, inputs, monkeypatch
):
    initial_df = make_df(
        spark,
        schemas.HISTORY_ROWS,
        [make_history_row(year, "Oslo", f"{year}-01-01") for year in (2023, 2024)],
    )
    publish.build_star(
        warehouse,
        make_df(spark, schemas.READINGS, []),
        initial_df,
        inputs.city_locations,
    )
    target_dfs = []
    original = publish.star.upsert_fact
    monkeypatch.setattr(
        publish.star,
        "upsert_fact",
        lambda *args: target_dfs.append(args[0]) or original(*args),
    )
    batch_df = make_df(
        spark, schemas.HISTORY_ROWS, [make_history_row(1, "Oslo", "2024-01-02")]
    )
    fact_df = publish.load_history(warehouse, batch_df, inputs.city_locations)
    assert values(fact_df, "change") == [("inserted",), ("unchanged",), ("unchanged",)]
    assert values(target_dfs[0], "date_id") == [("20240101",)]
    assert warehouse.latest().changed_since(tables.FACT, 1) == {"2024"}


def test_csv_star_report_matches_published_star_report(
    spark, warehouse, inputs, tmp_path
):
    # The data quality issues in these tables are synthetic.
    current_csv = tmp_path / "current.csv"
    history_csv = tmp_path / "history.csv"
    current_csv.write_bytes(
        b'date_donnees,note,timestamp_donnees,ville,temperature\n2025-01-01,"a\nb",1735689600.0,Oslo,7\n'
    )
    history_csv.write_bytes(
        b'temp_min,temp_max,date,"ville"\r\n1,3,2024-01-01,Oslo\r\nn/a,3,2024-01-02 00:00:00,Oslo\r\n'
        b'0,0,2025-01-01,Oslo\r\n4,8,2024-01-01," Rio, BR"\r\n1,1,never,Oslo\r\n1,1,2024-01-01,""\r\n'
    )
    paths = csv_tables.build_star_from_csv(
        warehouse,
        str(current_csv),
        str(history_csv),
        inputs.city_locations,
        f"{tmp_path}/star",
    )
    star = csv_tables.CsvStar(spark, paths)
    assert values(star.coverage()) == [(" Rio, BR", 1, 0), ("Oslo", 3, 1)]
    assert values(warehouse.read(tables.REJECTED_CSV_HISTORY), "reason") == [
        ("no date",),
        ("no ville",),
    ]
    overview_df = star.report().overview()
    assert values(overview_df, "ville", "heat", "trend") == [
        (" Rio, BR", 6, None),
        ("Oslo", 4.5, 5),
    ]
    assert_same_table(
        overview_df.toArrow(), climate_report(warehouse.latest()).overview().toArrow()
    )


def test_csv_star_counts_each_fact_row_once_regardless_of_date_key(spark, tmp_path):
    # The missing and duplicate keys in these tables are synthetic.
    csv_by_table = {
        "dim_ville": "ville_id,ville\n1,Oslo\n2,Bern\n3,Rome\n,Lima\n",
        "dim_temps": "date_id,date\nx,2024-01-01\nx,2024-01-01\ny,2024-01-02\nz,\n,2024-01-03\n",
        "fact_weather": "ville_id,date_id,temperature,source_type\n1,x,1,current\n1,y,4,\n1,z,50,current\n"
        "1,,50,historical\n2,w,50,current\n2,w,50,current\n9,y,50,current\n,y,50,current\n",
    }
    for name, text in csv_by_table.items():
        (tmp_path / name).write_text(text)
    star = csv_tables.CsvStar(
        spark, {name: str(tmp_path / name) for name in csv_by_table}
    )
    assert values(star.coverage()) == [("Bern", 2, 2), ("Oslo", 4, 2)]
    report = star.report()
    assert values(report.stability, "ville", "n_days", "temperature_mean") == [
        ("Oslo", 3, 2)
    ]
    assert values(report.annual) == [
        ("Oslo", 2024, 3, 2, pytest.approx(3**0.5), None, None)
    ]


def test_strict_validation_reports_invalid_tables(spark, warehouse):
    with warehouse.update() as draft:
        draft.overwrite(tables.FACT, make_df(spark, schemas.FACT, []))
    with pytest.raises(
        InvalidOutput, match="dim_ville is missing; fact_weather is empty"
    ):
        validate_outputs(draft, ["dim_ville", "fact_weather"], strict=True)


def test_empty_star_is_not_published_and_retry_starts_from_scratch(
    spark, warehouse, no_data, inputs
):
    with pytest.raises(InvalidOutput):
        daily_refresh(warehouse, DailyInputs.from_folder(spark, str(no_data)), RUN_TIME)
    assert not warehouse.latest().has(tables.FACT.name)
    daily_refresh(warehouse, inputs, RUN_TIME)
    assert warehouse.read(tables.FACT).count() == 5


def test_daily_refresh_rejects_concurrent_run(warehouse, inputs):
    with exclusive_run(warehouse), pytest.raises(RunInProgress):
        daily_refresh(warehouse, inputs, RUN_TIME)


@pytest.mark.parametrize(
    "stop_at", [tables.HISTORICAL_GLOBAL, tables.FACT], ids=lambda table: table.name
)
def test_retry_resumes_from_landed_extracts(warehouse, inputs, stop_at):
    with pytest.raises(InjectedFailure) as exc_info:
        daily_refresh(FaultInjectingWarehouse(warehouse, stop_at), inputs, RUN_TIME)
    assert "USER_RAISED_EXCEPTION" in str(exc_info.value.__cause__)
    assert not warehouse.latest().has(stop_at.name) and not warehouse.latest().has(
        tables.DIM_CITY.name
    )

    empty_df = inputs.current_responses.limit(0)
    daily_refresh(
        warehouse,
        dataclasses.replace(
            inputs, current_responses=empty_df, archive_responses=empty_df
        ),
        RUN_TIME,
    )
    assert values(
        publish.read_view(warehouse.latest()), "ville", "date", "temperature"
    ) == [
        ("Oslo", parse_date("2025-08-30"), 5),
        ("Oslo", parse_date("2025-08-31"), 5),
        ("São Paulo", parse_date("2025-08-29"), 15),
        ("São Paulo", parse_date("2025-08-30"), 15.5),
        ("São Paulo", parse_date("2025-08-31"), 25),
    ]


def test_same_day_rerun_ingests_only_new_responses(spark, warehouse, inputs):
    daily_refresh(warehouse, inputs, RUN_TIME)
    before = set(values(warehouse.read(tables.FACT), "date_id", "temperature"))
    new_responses_df = make_df(
        spark,
        schemas.RESPONSES,
        [make_response(9, "Oslo", make_current_body(7), "2025-08-31 20:00")],
    )
    daily_refresh(
        warehouse,
        dataclasses.replace(inputs, current_responses=new_responses_df),
        RUN_TIME,
    )
    after = set(values(warehouse.read(tables.FACT), "date_id", "temperature"))
    assert before ^ after == {("20250831", 5), ("20250831", 7)}


def test_later_runs_report_failures_and_preserve_revisions(spark, warehouse, inputs):
    assert all(
        outcome.succeeded
        for outcome in daily_refresh(warehouse, inputs, RUN_TIME).extractions.values()
    )
    revised_row = make_history_row(
        1, "Oslo", "2025-08-30", "2025-09-01 12:00", temp_max=99.0
    )
    with warehouse.update() as revised_version:
        revised_version.keep_best(
            tables.HISTORICAL_GLOBAL,
            make_df(spark, schemas.HISTORY_ROWS, [revised_row]),
        )

    failed_df = inputs.current_responses.filter("http_status = 503")
    outage_inputs = dataclasses.replace(
        inputs, current_responses=failed_df, archive_responses=failed_df
    )
    outage_run = daily_refresh(warehouse, outage_inputs, parse_datetime("2025-09-02"))
    assert not any(outcome.succeeded for outcome in outage_run.extractions.values())
    daily_refresh(warehouse, inputs, parse_datetime("2025-09-03"))
    for table in (tables.HISTORICAL_GLOBAL, tables.CURRENT_GLOBAL):
        assert warehouse.latest().changed_since(table, revised_version.number) == set()
    assert (99,) in values(warehouse.read(tables.FACT), "temp_max")
