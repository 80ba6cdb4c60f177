"""Query tests on small inputs with hand-computed expected results."""

import datetime as dt

import pytest

from citylens.queries.catalog import QUERIES
from tests.odd_data import write_tables
from tests.support import (
    make_archive_body,
    parse_datetime,
    make_current_body,
    parse_date,
    to_epoch_seconds,
    make_history_row,
    make_reading,
    make_response,
    values,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: values(
        QUERIES[name](spark, str(write_tables(tmp_path, tables)))
    )


def make_consecutive_days(start_date, temperatures, city="a", **overrides):
    """Build history rows for consecutive days, using each temperature as both temp_max and temp_min."""
    return [
        make_history_row(
            0,
            city,
            str(parse_date(start_date) + dt.timedelta(offset)),
            temp_max=temp,
            temp_min=temp,
            **overrides,
        )
        for offset, temp in enumerate(temperatures)
    ]


def make_location(city, latitude=0.0, longitude=0.0, pays=None):
    return {"ville": city, "pays": pays, "latitude": latitude, "longitude": longitude}


def test_as_of_analysis_includes_import_at_exact_snapshot_time(run):
    snapshot_time = "2025-07-01 12:00"
    history = [
        make_history_row(
            1, "a", "2025-01-01", "2025-06-01", temp_max=10.0, temp_min=2.0
        ),
        make_history_row(2, "a", "2025-01-01", snapshot_time, temp_max=20.0),
        make_history_row(
            3, "a", "2025-01-02", "2025-06-01", temp_max=30.0, temp_min=4.0
        ),
        make_history_row(
            4, "a", "2025-01-02", f"{snapshot_time}:00.000001", temp_max=99.0
        ),
    ]
    readings = [make_reading(1, "a", "2025-05-01"), make_reading(2, "a", snapshot_time)]
    result = run("analysis_as_of", history_rows=history, current_readings=readings)
    assert [row[3:] for row in result] == [
        (0, None, None, None),
        (2, 25, 4, parse_datetime(snapshot_time)),
    ]


def test_backfill_covers_leading_trailing_and_leap_day_gaps(run):
    history = make_consecutive_days("2024-02-28", [1.0, None, 1.0])
    cities = [{"entry_id": n, "ville": city} for n, city in enumerate("abc")]
    result = run(
        "backfill_requests",
        history_rows=history,
        city_list=cities,
        city_locations=[make_location("a"), make_location("b")],
    )
    assert [row[:4] for row in result] == [
        ("a", parse_date("2022-09-01"), parse_date("2024-02-27"), 545),
        ("a", parse_date("2024-02-29"), parse_date("2024-02-29"), 1),
        ("a", parse_date("2024-03-02"), parse_date("2025-08-31"), 548),
        ("b", parse_date("2022-09-01"), parse_date("2025-08-31"), 1096),
    ]


def test_ingest_summary_counts_reruns_but_not_duplicates(run):
    valid_response = make_response(1, "a", make_current_body())
    current = [
        valid_response,
        valid_response,
        make_response(2, "a", make_current_body()),
        make_response(3, "b", make_current_body(), status=500),
    ]
    archive = [make_response(1, "a", make_archive_body([], [1]))]
    result = run("ingest_summary", current_responses=current, archive_responses=archive)
    run_date = parse_date("2025-08-31")
    assert result == [
        ("archive", run_date, 1, 0, 1, 1, 0, False),
        ("current", run_date, 3, 2, 1, 2, 1, True),
    ]


def test_anomaly_percentile_includes_ties(run):
    history = make_consecutive_days(
        "2023-07-30", [10.0, 12.0, 99.0]
    ) + make_consecutive_days("2024-07-01", [14.0])
    readings = [
        make_reading(1, "a", "2025-07-01", temperature=12.0),
        make_reading(2, "a", "2025-07-02", temperature=15.0),
    ]
    result = run(
        "current_anomalies",
        history_rows=history,
        current_readings=[*readings, make_reading(3, "b", "2025-07-01")],
    )
    assert [row[3:] for row in result] == [
        (3, 0, 0, pytest.approx(2 / 3)),
        (3, 3, 1.5, 1),
        (0, None, None, None),
    ]


def test_cube_subtotals_weight_by_day_and_count_distinct_cities(run):
    history = make_consecutive_days(
        "2023-12-31", [12.0, 18.0], precipitation=1.0
    ) + make_consecutive_days("2024-01-01", [30.0], "b")
    result = run(
        "dashboard_cube",
        history_rows=history,
        city_locations=[make_location("a", pays="X")],
    )
    cube = {row[:4]: row[4:] for row in result}
    assert cube[None, None, None, None] == (3, 2, 20, 2)
    assert cube["X", None, None, 3] == (2, 1, 15, 2)
    assert cube[None, 2024, 1, None] == (2, 2, 24, 1)
    assert cube["Inconnu", 2024, 1, 1] == (1, 1, 30, 0)


def test_map_grid_floors_coordinates_and_weights_cities_equally(run):
    history = make_consecutive_days("2024-01-01", [10.0] * 3) + [
        row
        for city in "bc"
        for row in make_consecutive_days("2024-01-01", [20.0], city)
    ]
    locations = [
        make_location("a", -0.1, 5.0),
        make_location("b", -5.0, 9.9),
        make_location("c", 91.0, 5.0),
    ]
    assert run("map_grid", history_rows=history, city_locations=locations) == [
        (-5, 5, 2024, 2, 15, None)
    ]


def test_daily_normals_wrap_at_year_boundary_and_include_leap_day(run):
    history = make_consecutive_days(
        "2022-12-31", [2.0], precipitation=1.0
    ) + make_consecutive_days("2023-01-14", [4.0], precipitation=0.0)
    normals = {
        row[1:3]: row[3:]
        for row in run(
            "daily_normals",
            history_rows=history + make_consecutive_days("2023-02-28", [9.0]),
        )
    }
    assert normals[1, 7] == (2, 3, pytest.approx(2**0.5), 0.5)
    assert normals[12, 24] == (1, 2, None, 1) and normals[2, 29] == normals[3, 6] == (
        1,
        9,
        None,
        None,
    )
    assert len(normals) == 29 + 15 and (3, 7) not in normals


def test_interpolates_only_gaps_of_up_to_three_days(run):
    history = make_consecutive_days("2024-02-27", [0.0, None]) + make_consecutive_days(
        "2024-03-02", [8.0]
    )
    history += make_consecutive_days("2024-03-07", [1.0, None])
    interpolated_rows = [(value, "interpolated") for value in (2, 4, 6)]
    expected = [
        (0, "observed"),
        *interpolated_rows,
        (8, "observed"),
        *[(None, "missing")] * 4,
        (1, "observed"),
    ]
    assert [row[2:] for row in run("fill_short_gaps", history_rows=history)] == expected


def test_heat_wave_spans_year_boundary_and_must_exceed_threshold(run):
    history = make_consecutive_days(
        "2023-12-29", [20.0, 31.0, 33.0, 32.0, None, 35.0, 35.0, *[20.0] * 44]
    )
    assert run("heat_waves", history_rows=history) == [
        ("a", parse_date("2023-12-30"), parse_date("2024-01-01"), 3, 20, 33)
    ]


def test_spells_split_at_year_boundary_and_break_ties_by_earliest_start(run):
    daily_precip = [1.0, 1.0, 1.0, 0.0, -1.0, None, 0.0, 2.0]
    history = [
        row | {"precipitation": precip}
        for row, precip in zip(
            make_consecutive_days("2023-12-30", daily_precip), daily_precip
        )
    ]
    assert [row[1:] for row in run("wet_and_dry_spells", history_rows=history)] == [
        (2023, "wet", 1, 2, parse_date("2023-12-30")),
        (2024, "dry", 2, 2, parse_date("2024-01-02")),
        (2024, "wet", 2, 1, parse_date("2024-01-01")),
    ]


def test_theil_sen_trend_is_median_slope_of_months_with_enough_days(run):
    temps_by_month = {
        "2020-01-01": [0.0] * 20,
        "2021-01-01": [1.0] * 20,
        "2023-01-01": [9.0] * 20,
        "2024-01-01": [99.0] * 19,
    }
    temps_by_month |= {"2020-07-01": [20.0] * 20, "2021-07-01": [22.0] * 20}
    history = [
        row
        for start_date, temperatures in temps_by_month.items()
        for row in make_consecutive_days(start_date, temperatures)
    ]
    history += make_consecutive_days("2020-01-01", [1.0], "b")
    assert run("robust_trend", history_rows=history) == [("a", 4, 2.5), ("b", 0, None)]


def test_local_day_summary_forward_fills_utc_offset(run):
    readings = [
        make_reading(1, "a", "2024-12-31 21:00", temperature=1.0),
        make_reading(2, "a", "2024-12-31 22:00", temperature=9.0),
        make_reading(3, "a", "2024-12-31 22:00", temperature=4.0, timezone=7200),
        make_reading(4, "a", "2024-12-31 23:00", temperature=2.0),
        make_reading(5, "a", "2024-12-31 23:30"),
    ]
    expected = [
        ("a", parse_date("2024-12-31"), 1, 1, 1, 1, 1),
        ("a", parse_date("2025-01-01"), 3, 2, 4, 3, 2),
    ]
    assert run("local_day_summary", current_readings=readings) == expected


def test_source_discrepancies_use_first_snapshot_per_day(run):
    readings = [
        make_reading(1, "a", "2025-07-01", temperature=13.0, precipitation=0.5),
        make_reading(2, "a", "2025-07-02", temperature=9.0),
        make_reading(
            3,
            "a",
            "2025-07-03",
            temperature=99.0,
            timestamp_donnees=to_epoch_seconds("2025-07-02 23:00"),
        ),
    ]
    history = make_consecutive_days("2025-07-01", [10.0] * 3, precipitation=1.0)
    assert run(
        "source_disagreement", current_readings=readings, history_rows=history
    ) == [("a", 2, 1, 2, 1)]


def test_climate_zone_classification_at_boundary_values(run):
    def make_monthly_rows(city, winter_temp, summer_temp, winter_precip, summer_precip):
        seasonal_weather = {
            True: (summer_temp, summer_precip),
            False: (winter_temp, winter_precip),
        }
        monthly_weather = {
            f"2024-{month:02d}-01": seasonal_weather[4 <= month <= 9]
            for month in range(1, 13)
        }
        return [
            make_consecutive_days(start_date, [temp], city, precipitation=precip)[0]
            for start_date, (temp, precip) in monthly_weather.items()
        ]

    history = (
        make_monthly_rows("a", -20.0, 9.9, 0.0, 0.0)
        + make_monthly_rows("b", 30.0, 20.0, 1.0, 0.0)
        + make_monthly_rows("c", 18.0, 22.0, 9.0, 9.0)
    )
    history += (
        make_monthly_rows("d", 1.0, 10.0, 3.0, 0.0)
        + make_monthly_rows("e", 0.0, 10.0, 2.0, 2.0)
        + make_monthly_rows("f", 1.0, 1.0, 1.0, 1.0)[:11]
    )
    assert [row[4:] for row in run("city_climate_zones", history_rows=history)] == [
        (0, pytest.approx(179), 5, "Polaire"),
        (182, 780, 2, "Sec"),
        (3285, 540, 1, "Tropical"),
        (546, 110, 3, "Tempéré"),
        (730, 240, 4, "Continental"),
    ]
