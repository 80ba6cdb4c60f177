"""Tests for city comparisons on degenerate inputs: identical weather or very few cities."""

import datetime as dt

import pytest

from citylens import schemas
from citylens.analytics import cycles, geography, profiles, rankings
from citylens.model.daily import conform_history
from tests.support import make_df, values


@pytest.fixture(params=[1, 2, 9])
def names(request):
    return [f"city {i}" for i in range(request.param)]


@pytest.fixture
def history(spark, names):
    weather_rows = [
        {
            "date": dt.date(2024, month, 1),
            "temp_max": 1.1 * month,
            "temp_min": 0.1,
            "precipitation": 0.3,
        }
        for month in range(1, 13)
    ]
    return make_df(
        spark,
        schemas.HISTORY,
        [row | {"ville": name} for name in names for row in weather_rows],
    )


def test_similar_climates_exclude_self_and_break_ties_by_name(history, names):
    expected = [
        (name, neighbor, 0)
        for name in names
        for neighbor in [other for other in names if other != name][:5]
    ]
    assert (
        values(cycles.find_similar_climates(history), "ville", "twin", "distance")
        == expected
    )


def test_climate_pca_requires_three_cities_and_returns_finite_values(history, names):
    assert values(cycles.climate_components(history)) == [
        (name, 0, 0, 0, 0) for name in names if len(names) >= 3
    ]


def test_identical_cities_form_one_cluster_with_no_distinctive_city(history, names):
    summary_df = rankings.summarise_by_city(conform_history(history))
    assert values(profiles.climate_clusters(summary_df)) == [
        (name, 0, 0, 0, 1, 0) for name in names
    ]
    assert profiles.rank_by_distinctiveness(
        profiles.climate_profile(summary_df)
    ).isEmpty()


def test_constant_precipitation_has_null_correlation(history, names):
    correlations_df = profiles.correlate_temperature_precipitation(
        conform_history(history)
    )
    assert values(correlations_df) == [(name, 12, None, None) for name in names]


def test_cities_with_same_coordinates_form_one_region(spark, history, names):
    locations_df = make_df(
        spark,
        schemas.CITY_LOCATIONS,
        [{"ville": n, "latitude": 0.0, "longitude": -0.0} for n in names],
    )
    regions_df = geography.climate_regions(history, locations_df)
    assert values(regions_df, "region", "n_cities") == [(names[0], len(names))] * len(
        names
    )
