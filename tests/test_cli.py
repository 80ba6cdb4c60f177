"""End-to-end CLI tests, from history import to CSV export."""

import pandas as pd
import pytest

from citylens import schemas, tables
from citylens.cli import API_KEY_ENV_VAR, main
from citylens.sources.csv_export import read_export
from citylens.sources.dataset import load
from citylens.sources.services import RecordedTransport
from tests.support import assert_same_table, run_reference_sql


def citylens(*args):
    main([str(arg) for arg in args])


def read_reported_cities(out_dir):
    return [
        city
        for file in out_dir.glob("overview.csv/*.csv")
        for city in pd.read_csv(file, na_filter=False).ville
    ]


def test_daily_workflow_end_to_end(spark, warehouse, odd_data, no_data, tmp_path):
    history_csv = tmp_path / "historical_global.csv"
    history_csv.write_text(
        ",".join(schemas.HISTORY.names)
        + "\r\nOslo,2020-01-01,1.0,-3.0,,,,2020-01-02 06:00:00\r\n"
    )
    warehouse_args = ("--warehouse", warehouse.root)
    out_dir = tmp_path / "out"

    citylens("import-history", "--csv", history_csv, *warehouse_args)
    citylens("refresh", "--data", odd_data, "--run-time", "2025-09-01", *warehouse_args)
    citylens("validate", *warehouse_args)
    citylens("export", "--out", out_dir, *warehouse_args)
    citylens("report", "--out", out_dir, *warehouse_args)

    assert (
        read_export(spark, f"{out_dir}/fact_weather.csv", schemas.FACT).count()
        == warehouse.read(tables.FACT).count()
    )
    cities = read_reported_cities(out_dir)
    assert "Oslo" in cities and len(cities) == warehouse.read(tables.DIM_CITY).count()

    csv_args = (
        "--current-csv",
        out_dir / "current_global.csv",
        "--history-csv",
        out_dir / "historical_global.csv",
    )
    citylens(
        "study",
        *csv_args,
        "--data",
        odd_data,
        "--warehouse",
        tmp_path / "other",
        "--out",
        out_dir,
    )
    assert set(read_reported_cities(out_dir)) == set(cities) - {""}
    with pytest.raises(SystemExit, match="any city from: current, archive"):
        citylens(
            "refresh", "--data", no_data, "--run-time", "2025-09-02", *warehouse_args
        )


def test_individual_stages_via_csv_match_daily_refresh(warehouse, odd_data, tmp_path):
    warehouse_args = "--warehouse", warehouse.root
    folder_args = (
        "--current-folder",
        tmp_path / "current",
        "--history-folder",
        tmp_path / "historical",
    )
    citylens("extract", "--data", odd_data, *folder_args, *warehouse_args)
    with warehouse.update() as draft:
        draft.overwrite(
            tables.HISTORICAL_GLOBAL,
            load(warehouse.spark, str(odd_data), "history_store"),
        )
    citylens("merge", *folder_args, *warehouse_args)
    citylens("star", "--data", odd_data, *warehouse_args)
    assert_same_table(
        warehouse.read(tables.FACT).toArrow(),
        run_reference_sql("daily_refresh", odd_data),
    )


def test_rebuild_and_load_star_commands(warehouse, odd_data, capsys):
    for command in ("rebuild", "star", "load-star"):
        citylens(command, "--data", odd_data, "--warehouse", warehouse.root)
    assert warehouse.read(tables.HISTORICAL_GLOBAL).count() == len(
        run_reference_sql("history_rebuild", odd_data)
    )
    assert "inserted" in capsys.readouterr().out


def test_query_writes_parquet(spark, odd_data, tmp_path):
    citylens(
        "query", "unlocated_cities", "--data", odd_data, "--parquet", tmp_path / "rows"
    )
    assert "One day" in set(pd.read_parquet(tmp_path / "rows").ville)


def test_failures_exit_with_error_message(warehouse, odd_data, monkeypatch):
    with pytest.raises(SystemExit, match="fact_weather is missing"):
        citylens("validate", "--warehouse", warehouse.root)
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_ENV_VAR):
        citylens("refresh", "--live", "--data", odd_data, "--warehouse", warehouse.root)


def test_watch_ingests_files_and_unused_lists_stale_folders(
    warehouse, tmp_path, capsys
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for city in ("Bern", "Oslo"):
        (inbox / f"2025-01-01_{city}.csv").write_text(f"ville\n{city}\n")
        citylens("watch", "snapshots", "--inbox", inbox, "--warehouse", warehouse.root)
    citylens("unused", "--warehouse", warehouse.root)

    assert warehouse.read(tables.CURRENT_GLOBAL).count() == 2
    assert len(warehouse.latest().locations("current_global")) == 1
    assert capsys.readouterr().out.count("/current_global/") == 1


def test_live_refresh_parses_fetched_payloads(
    spark, warehouse, sample_data, monkeypatch
):
    response_logs = [
        load(spark, str(sample_data), name)
        for name in ("current_responses", "archive_responses")
    ]
    monkeypatch.setattr(
        "citylens.cli.HttpTransport", lambda api_key: RecordedTransport(*response_logs)
    )
    # Dummy API key for this test.
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    rate_args = "--current-rate", 1000, "--archive-rate", 1000
    citylens(
        "refresh",
        "--live",
        *rate_args,
        "--data",
        sample_data,
        "--warehouse",
        warehouse.root,
    )

    assert warehouse.read(tables.PAYLOADS).count() == len(
        run_reference_sql("fetch_recorded_payloads", sample_data)
    )
    assert warehouse.read(tables.FACT).select("source_type").distinct().count() == 2
