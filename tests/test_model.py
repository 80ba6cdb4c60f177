"""Tests for the daily series, star schema and statistics, using hand-computed expected values."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from citylens import schemas
from citylens.analytics import dashboard, forecasts, rankings, series, statistics
from citylens.functions.climate import stability_scores
from citylens.model import daily, star
from citylens.model.requests import build_daily_requests
from citylens.operators.regression import LinearModel
from citylens.queries import inputs
from tests.support import (
    parse_date,
    to_epoch_seconds,
    make_df,
    make_history_row,
    make_reading,
    settings,
    values,
)


def make_temperature_df(spark, *temperatures):
    """Build a daily DataFrame for one city from (date, temperature) pairs."""
    return make_df(
        spark,
        schemas.DAYS,
        [
            {"ville": "a", "date": parse_date(d), "temperature": t}
            for d, t in temperatures
        ],
    )


def make_history_df(spark, **measures):
    """Build a history DataFrame of consecutive days for one city from a list of values per measure."""
    rows = [dict(zip(measures, row)) for row in zip(*measures.values())]
    dated_rows = [
        row | {"ville": "a", "date": parse_date("2024-01-01") + dt.timedelta(n)}
        for n, row in enumerate(rows)
    ]
    return make_df(spark, schemas.HISTORY, dated_rows)


def test_category_boundaries(spark):
    temperatures = [-5.0, 0.0, 0.25, 10.0, 10.25, 20.0, 20.25, 30.0, None, math.nan]
    daily_df = daily.conform_history(
        make_history_df(spark, temp_max=temperatures, temp_min=temperatures)
    )
    assert [category for _, category in values(daily_df, "date", "climat_id")] == [
        5,
        5,
        4,
        4,
        3,
        3,
        2,
        1,
        4,
        4,
    ]


def test_unified_daily_keeps_existing_history_columns_and_adds_missing_as_null(spark):
    history_df = make_temperature_df(
        spark, ("2024-01-01", 7.0), ("2024-01-02", None)
    ).selectExpr(
        "ville",
        "date",
        "temperature",
        "20 AS temp_max",
        "10 AS temp_min",
        "'55' AS humidite",
    )
    daily_df = daily.unified_daily(
        make_df(spark, schemas.READINGS, []).drop("pression"), history_df
    )
    assert values(daily_df, "temperature", "humidite", "neige") == [
        (None, 55, None),
        (7, 55, None),
    ]


def test_first_snapshot_of_utc_day_replaces_entire_history_row(spark):
    readings = [
        make_reading(1, "a", "2024-01-01 12:00", temperature=1.0),
        make_reading(
            2,
            "a",
            "2024-01-02 00:30",
            temperature=2.0,
            timestamp_donnees=to_epoch_seconds("2024-01-01 23:59:59"),
        ),
        make_reading(
            3, "a", "2024-01-03 12:00", temperature=3.0, timestamp_donnees=None
        ),
    ]
    history_df = make_df(
        spark,
        schemas.HISTORY_ROWS,
        [make_history_row(9, "a", "2024-01-01", precipitation=8.0)],
    )
    daily_df = daily.unified_daily(
        make_df(spark, schemas.READINGS, readings), history_df
    )
    assert values(daily_df, "source_type", "temperature", "precipitation") == [
        ("current", 1, None)
    ]


def test_date_dimension_handles_day_skipped_by_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        row = (
            star.build_date_dimension(make_temperature_df(spark, ("2011-12-30", None)))
            .drop("date")
            .first()
        )
    assert row == ("20111230", 30, 12, "December", 2011, "Automne", "Friday")


def test_unknown_city_is_kept_in_fact_table_but_excluded_from_view(spark):
    daily_df = make_temperature_df(spark, ("2024-01-01", 1.0))
    cities_df = make_df(spark, schemas.DIM_CITY, [{"ville_id": 1, "ville": "A"}])
    fact_df = star.with_dimension_keys(daily_df, cities_df).select(schemas.FACT.names)
    assert values(fact_df, *star.FACT_KEY) == [(-1, "20240101")]
    assert star.weather_view(
        fact_df, cities_df, star.build_date_dimension(daily_df)
    ).isEmpty()


def test_archive_request_has_expected_query_parameters(spark):
    locations_df = make_df(
        spark,
        schemas.CITY_LOCATIONS,
        [{"ville": "a", "latitude": 0.0001, "longitude": -2.5}],
    )
    requests_df = build_daily_requests(
        locations_df.withColumn("entry_id", F.lit(1)),
        locations_df,
        parse_date("2025-07-18"),
    )
    assert requests_df.filter("source = 'archive'").first().query_string.split("&") == [
        "latitude=0.000100",
        "longitude=-2.500000",
        "start_date=2022-07-19",
        "end_date=2025-07-18",
        "daily=temperature_2m_max%2Ctemperature_2m_min%2Cprecipitation_sum%2Crain_sum%2Csnowfall_sum",
        "timezone=auto",
    ]


def test_statistics_skip_nulls_and_city_without_history_is_stable(spark):
    snapshots_df = make_df(
        spark,
        schemas.READINGS,
        [make_reading(1, "a", "2025-01-01"), make_reading(2, "b", "2025-01-01")],
    )
    analysis_df = statistics.climate_analysis(
        snapshots_df, make_history_df(spark, temp_max=[10.0, 12.0, 14.0, None])
    )
    columns = (
        "ville",
        "temp_max_moyenne",
        "temp_max_std",
        "neige_moyenne",
        "neige_totale",
        "stabilite_climatique",
    )
    assert values(analysis_df, *columns) == [
        ("a", 12, 2, None, 0, 1 / 3),
        ("b", None, None, None, None, 1),
    ]


def test_stability_score(spark):
    scores_df = spark.sql(
        "SELECT 2.5D AS temp_max_std, 1.5D AS temp_min_std"
    ).withColumns(stability_scores())
    assert scores_df.first()[2:] == (4, 0.2)


def test_partial_and_full_years_are_weighted_equally(spark):
    daily_df = make_temperature_df(
        spark,
        ("2020-01-01", 10.0),
        ("2020-01-02", 10.0),
        ("2020-01-03", 10.0),
        ("2021-01-01", 20.0),
    )
    assert (
        rankings.rank_by_temperature(rankings.summarise_by_city_year(daily_df))
        .first()
        .heat
        == 15
    )


@pytest.mark.parametrize(
    ("later", "trend"),
    [
        (("2022-01-01", 12.0), 1),
        (("2020-06-01", 12.0), None),
        (("2021-01-01", 10.0025), 0.002),
    ],
)
def test_trend_requires_two_years_and_rounds_half_to_even(spark, later, trend):
    daily_df = make_temperature_df(
        spark, ("2020-01-01", 10.0), ("2023-01-01", None), later
    )
    assert rankings.summarise_by_city(daily_df).first().trend == trend


def test_fill_value_does_not_affect_later_windows(spark):
    temperatures = [9.97e36] + [0.1] * 8
    rolling_df = series.rolling_weather(
        make_history_df(spark, temp_max=temperatures, temp_min=temperatures)
    )
    means = [mean for _, mean in values(rolling_df, "date", "temperature_7d")]
    assert means[-3:] == pytest.approx([9.97e36 / 7, 0.1, 0.1])


def test_rolling_sums_match_brute_force_after_extreme_values(spark):
    amounts = [1e308, 1e308, 9.97e36, *[0.0] * 30, 7e6, 5.0, *[0.25] * 31]
    totals = values(
        series.rolling_weather(make_history_df(spark, precipitation=amounts)),
        "date",
        "precipitation_30d",
    )
    assert [total for _, total in totals] == [
        sum(amounts[max(end - 29, 0) : end + 1]) for end in range(len(amounts))
    ]


def test_rolling_yearly_mean_matches_brute_force_with_gaps_and_extreme_values(spark):
    offsets = [*range(-400, 380), *range(744, 1500, 3), 1862, 2226]
    temp_by_offset = {
        n: {-400: 9.97e36, -390: 1e300}.get(n, n % 17 / 4) for n in offsets if n % 11
    }
    rows = [
        {
            "ville": "a",
            "date": parse_date("1970-01-01") + dt.timedelta(n),
            "temperature": temp_by_offset.get(n),
        }
        for n in offsets
    ]
    actual = values(
        series.rolling_weather(make_df(spark, schemas.DAYS, rows)),
        "date",
        "n_365d",
        "temperature_365d",
    )
    windows = [
        [value for n, value in temp_by_offset.items() if end - 365 < n <= end]
        for end in offsets
    ]
    assert [n for _, n, _ in actual] == [len(window) for window in windows]
    assert [mean for *_, mean in actual] == pytest.approx(
        [sum(window) / len(window) for window in windows], rel=1e-12
    )


def test_forecasts_use_full_history_and_report_error_metrics(spark, monkeypatch):
    train_df = make_history_df(
        spark, precipitation=[1.0] * 3, temp_max=[8.0] * 3, temp_min=[8.0] * 3
    )
    test_start = parse_date("2030-01-01")
    test_df = train_df.withColumns(
        {"date": F.add_months("date", 6 * 12), "precipitation": F.lit(0.0)}
    )
    history_df = train_df.union(test_df.withColumn("temp_min", F.lit(0.0)))

    def backtest(forecast_fn, weights):
        monkeypatch.setattr(
            forecasts,
            "fit_least_squares",
            lambda *_: LinearModel(weights, target_mean=1.0),
        )
        result_df = forecast_fn(history_df, test_start).annotated()
        metrics = result_df.schema[-1].metadata
        return (
            [row[-1] for row in values(result_df)],
            metrics["model_error"],
            metrics["baseline_error"],
        )

    brier_score = (0.75**2 + 0.6**2) / 2
    assert backtest(forecasts.predict_rain_tomorrow, {"usually": 1.0}) == (
        [0.75, 0.6],
        pytest.approx(brier_score),
        1,
    )
    assert backtest(forecasts.forecast_next_day, {"long_pull": 1.0}) == (
        [7, 6.4],
        pytest.approx(2.7),
        0,
    )


def test_omitted_filters_select_everything(spark):
    daily_df = daily.conform_history(
        make_temperature_df(spark, ("2020-01-01", 35.0), ("2021-02-01", 5.0))
    )

    def count_by_metric(**filters):
        return dict(
            values(dashboard.metric_slice(daily_df, **filters), "metric", "n_values")
        )

    assert count_by_metric() == dict.fromkeys(schemas.DAILY_MEASURES, 0) | {
        "temperature": 2
    }
    assert count_by_metric(
        cities=["a"], categories=["Tropical"], metrics=["temperature"]
    ) == {"temperature": 1}
    assert count_by_metric(years=[]) == {}
    with pytest.raises(ValueError, match="Humide"):
        count_by_metric(categories=["Humide"])


@pytest.mark.parametrize(
    "model", [forecasts.forecast_next_day, forecasts.predict_rain_tomorrow]
)
def test_forecasts_do_not_leak_same_day_or_future_data(spark, odd_data, model):
    history_df = inputs.history(spark, str(odd_data))
    cutoff_date = parse_date("2025-03-01")
    shift = F.when(F.col("date") >= cutoff_date, 9).otherwise(0)
    perturbed_df = history_df.withColumns(
        {name: F.col(name) + shift for name in schemas.HISTORY_MEASURES}
    )

    def forecast(df):
        predictions_df = model(df, parse_date("2025-01-01")).predictions
        return values(
            predictions_df.filter(F.col("date") <= cutoff_date),
            "ville",
            "date",
            predictions_df.columns[-1],
        )

    assert forecast(perturbed_df) == forecast(history_df)


def test_daily_mean_estimate_does_not_leak_test_period_history(spark, odd_data):
    snapshots_df = inputs.load_snapshots(spark, str(odd_data))
    history_df = inputs.history(spark, str(odd_data))
    cutoff_date = parse_date("2025-08-01")
    full_result, truncated_result = (
        forecasts.estimate_daily_mean(snapshots_df, df, cutoff_date)
        for df in (history_df, history_df.filter(F.col("date") < cutoff_date))
    )
    assert values(full_result.predictions.drop("actual")) == values(
        truncated_result.predictions.drop("actual")
    )
    assert full_result.model_error > 0 and truncated_result.model_error is None
