"""Tests for queries with no exact SQL reference, validated against brute-force results or held-out days."""

import re
import unicodedata
from urllib.parse import parse_qs

import numpy as np
import pandas as pd
import pytest

from citylens.queries.catalog import QUERIES
from tests.support import assert_same_table, run_reference_sql


def run_query(spark, name, data_dir) -> pd.DataFrame:
    return QUERIES[name](spark, str(data_dir)).toArrow().to_pandas()


def read_table(data_dir, name) -> pd.DataFrame:
    return pd.read_parquet(data_dir / f"{name}.parquet")


def history(data_dir) -> pd.DataFrame:
    return run_reference_sql("history_days", data_dir).to_pandas(date_as_object=False)


def compute_standardized_yearly_cycles(data_dir) -> pd.DataFrame:
    daily = history(data_dir)
    monthly_means = daily.groupby(["ville", daily.date.dt.month])[
        ["temperature", "precipitation"]
    ].mean()
    complete_cycles = monthly_means.unstack().dropna()
    return (complete_cycles - complete_cycles.mean()) / complete_cycles.std()


def test_current_requests_decode_to_original_city_name(spark, any_data):
    requests = run_query(spark, "current_requests", any_data).set_index("ville")
    assert (
        requests.entry_id.to_dict()
        == read_table(any_data, "city_list").groupby("ville").entry_id.min().to_dict()
    )
    for city, query_string in requests.query_string.items():
        assert query_string.isascii()
        assert parse_qs(query_string) == {
            "q": [city],
            "units": ["metric"],
            "lang": ["fr"],
        }


@pytest.mark.parametrize("service", ["current", "archive"])
def test_rejects_report_first_failure_cause_and_detail(spark, any_data, service):
    rejects = QUERIES[f"{service}_rejects"](spark, str(any_data)).toArrow()
    reference = run_reference_sql(f"{service}_verdicts", any_data).select(
        rejects.column_names[:-1]
    )
    assert_same_table(
        rejects.drop_columns("detail"), reference.filter(reference["cause"].is_valid())
    )
    assert all(rejects["detail"].to_pylist())


def test_city_name_matches_agree_with_unicodedata(spark, any_data):
    def normalise_name(name):
        base_chars = [
            c
            for c in unicodedata.normalize("NFD", name)
            if not unicodedata.category(c).startswith("M")
        ]
        return re.sub(r"\s+", " ", "".join(base_chars).lower(), flags=re.ASCII).strip(
            " "
        )

    known_cities = set(read_table(any_data, "city_locations").ville)
    names = pd.concat(
        [
            read_table(any_data, table).ville
            for table in ("current_readings", "history_rows")
        ]
    )
    expected = set()
    for name, n_rows in names[~names.isin(known_cities)].value_counts().items():
        candidates = [
            city
            for city in known_cities
            if normalise_name(city) == normalise_name(name)
        ]
        expected.add((name, n_rows, len(candidates), min(candidates, default=None)))
    assert (
        set(run_query(spark, "city_name_matches", any_data).itertuples(index=False))
        == expected
    )


def test_quantile_rank_error_is_within_one_percent(spark, any_data):
    daily = (
        history(any_data)
        .dropna(subset="temperature")
        .merge(read_table(any_data, "city_locations"), how="left")
    )
    groups = daily.groupby(
        [daily.pays.fillna("Inconnu"), daily.date.dt.year]
    ).temperature
    estimates = run_query(spark, "approx_temperature_quantiles", any_data)
    assert len(estimates) == groups.ngroups
    for row in estimates.itertuples():
        group = groups.get_group((row.pays, row.annee))
        assert row.n_days == len(group)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (group < estimate).sum() <= (quantile + 0.01) * len(group) + 1
            assert (group <= estimate).sum() >= (quantile - 0.01) * len(group) - 1


def test_coverage_estimates_are_within_five_percent(spark, any_data):
    rows = run_reference_sql("history_deliveries", any_data).to_pandas()
    rows["run_day"] = rows.date_import.dt.normalize()
    estimates = run_query(spark, "approx_history_coverage", any_data).sort_values(
        "run_day"
    )
    rows_per_day = rows.groupby("run_day").size()

    def count_new_keys(*key_cols):
        return (
            rows.groupby(list(key_cols))
            .run_day.min()
            .value_counts()
            .reindex(rows_per_day.index, fill_value=0)
        )

    assert list(estimates.n_rows) == list(rows_per_day)
    for estimate, exact in (
        (estimates.city_days, count_new_keys("run_day", "ville", "date")),
        (estimates.city_days_so_far, count_new_keys("ville", "date").cumsum()),
        (estimates.cities_so_far, count_new_keys("ville").cumsum()),
    ):
        assert list(estimate) == pytest.approx(list(exact), rel=0.05, abs=2)


def test_approximate_climate_neighbours_meet_recall_threshold(spark, any_data):
    cycles = compute_standardized_yearly_cycles(any_data)
    neighbours = run_query(spark, "approx_climate_twins", any_data).sort_values(
        ["ville", "rank"]
    )
    distances = np.linalg.norm(cycles.values[:, None] - cycles.values, axis=2)
    kth_distance = pd.Series(np.sort(distances, axis=1)[:, 5], cycles.index)

    assert list(neighbours["rank"]) == [1, 2, 3, 4, 5] * len(cycles)
    exact_distances = np.linalg.norm(
        cycles.loc[neighbours.ville].values - cycles.loc[neighbours.twin].values, axis=1
    )
    assert neighbours.distance.values == pytest.approx(exact_distances)
    assert (
        exact_distances <= kth_distance[neighbours.ville].values + 1e-9
    ).mean() >= 0.9


def test_pca_matches_eigendecomposition(spark, any_data):
    cycles = compute_standardized_yearly_cycles(any_data)
    eigenvalues, eigenvectors = np.linalg.eigh(cycles.cov())
    projections = (
        run_query(spark, "climate_components", any_data)
        .set_index("ville")
        .loc[cycles.index]
    )
    for component in (1, 2):
        expected = cycles.values @ eigenvectors[:, -component]
        actual = projections[f"pc{component}"].values
        assert actual * np.sign(actual @ expected) == pytest.approx(expected, abs=1e-8)
        assert projections[f"share{component}"].values == pytest.approx(
            eigenvalues[-component] / eigenvalues.sum()
        )


def test_clusters_are_converged_ordered_and_deterministic(spark, any_data):
    cities = (
        run_query(spark, "climate_clusters", any_data).set_index("ville").sort_index()
    )
    zscores = cities[["z_temperature", "z_amplitude", "z_precipitation"]]
    means = (
        run_reference_sql("climate_profile", any_data)
        .to_pandas()
        .set_index("ville")
        .iloc[:, :3]
        .dropna()
        .sort_index()
    )
    assert zscores.values == pytest.approx(
        ((means - means.mean()) / means.std()).values
    )

    centroids = zscores.groupby(cities.cluster).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.z_temperature.is_monotonic_decreasing
    distances = np.linalg.norm(zscores.values[:, None] - centroids.values, axis=2)
    assert cities.distance.values == pytest.approx(
        distances[np.arange(len(cities)), cities.cluster - 1]
    )
    assert (distances.argmin(axis=1) + 1 == cities.cluster).mean() >= 0.99
    assert run_query(spark, "climate_clusters", any_data).set_index(
        "ville"
    ).cluster.to_dict() == dict(cities.cluster)


def test_seasonal_model_matches_least_squares(spark, any_data):
    models = run_query(spark, "seasonal_trend_model", any_data).set_index("ville")
    history_by_city = history(any_data).dropna(subset="temperature").groupby("ville")
    assert (
        set(models.index)
        == {city for city, daily in history_by_city if len(daily) >= 730}
        != set()
    )
    for city, model in models.iterrows():
        daily = history_by_city.get_group(city)
        t = (daily.date - pd.Timestamp("2020-01-01")).dt.days.values / 365.25
        design_matrix = np.column_stack(
            [np.ones_like(t), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
        )
        coeffs = np.linalg.lstsq(design_matrix, daily.temperature.values)[0]
        rmse = np.sqrt(
            np.mean((design_matrix @ coeffs - daily.temperature.values) ** 2)
        )
        assert list(model) == pytest.approx(
            [len(daily), *coeffs[:2], np.hypot(*coeffs[2:]), rmse], abs=1e-8
        )


def test_forecast_beats_persistence_baseline(spark, any_data):
    daily = history(any_data).dropna(subset="temperature")
    day_pairs = daily.merge(
        daily.assign(date=daily.date + pd.Timedelta(days=1)), on=["ville", "date"]
    )
    expected = day_pairs[day_pairs.date >= "2025-01-01"].sort_values(["ville", "date"])
    result = run_query(spark, "forecast_next_day", any_data).sort_values(
        ["ville", "date"]
    )

    assert np.array_equal(
        result[["actual", "previous"]], expected[["temperature_x", "temperature_y"]]
    )
    assert np.isfinite(result.predicted).all()
    assert (result.predicted - result.actual).abs().mean() <= 0.98 * (
        result.previous - result.actual
    ).abs().mean()


def test_rain_model_beats_base_rate_baseline(spark, sample_data):
    daily = history(sample_data).dropna(subset="precipitation")
    day_pairs = daily.merge(
        daily.assign(date=daily.date + pd.Timedelta(days=1))[["ville", "date"]]
    )
    base_rate = (day_pairs[day_pairs.date < "2025-01-01"].precipitation > 0).mean()
    result = run_query(spark, "predict_rain_tomorrow", sample_data)

    assert len(result) == (day_pairs.date >= "2025-01-01").sum()
    assert ((result.probability - result.rainy) ** 2).mean() <= 0.92 * (
        (base_rate - result.rainy) ** 2
    ).mean()


def test_rain_probabilities_are_between_zero_and_one(spark, odd_data):
    assert (
        run_query(spark, "predict_rain_tomorrow", odd_data)
        .probability.between(0, 1)
        .all()
    )


def test_daily_mean_estimate_beats_snapshot_baseline(spark, sample_data):
    result = run_query(spark, "estimate_daily_mean", sample_data)
    assert (result.predicted - result.actual).abs().mean() <= 0.6 * (
        result.temperature - result.actual
    ).abs().mean()


def test_daily_mean_is_estimated_for_every_valid_snapshot(spark, any_data):
    snapshots = run_reference_sql("snapshots", any_data).to_pandas()
    local_date = pd.to_datetime(
        snapshots.timestamp_donnees + snapshots.timezone, unit="s"
    ).dt.normalize()
    valid_snapshots = snapshots.assign(date=local_date)[
        snapshots.temperature.between(-90, 60) & (local_date >= "2025-08-01")
    ]
    key_cols = ["ville", "date_donnees"]
    expected = (
        valid_snapshots[[*key_cols, "date"]]
        .merge(history(any_data), how="left")
        .sort_values(key_cols)
    )
    result = run_query(spark, "estimate_daily_mean", any_data).sort_values(key_cols)

    assert np.array_equal(result.actual, expected.temperature, equal_nan=True)
    assert np.isfinite(result.predicted).all()


@pytest.mark.parametrize(
    "name",
    [
        "approx_climate_twins",
        "climate_components",
        "climate_clusters",
        "forecast_next_day",
        "predict_rain_tomorrow",
        "estimate_daily_mean",
    ],
)
def test_models_return_no_rows_for_empty_input(spark, no_data, name):
    assert run_query(spark, name, no_data).empty
