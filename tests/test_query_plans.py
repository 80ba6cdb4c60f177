"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from citylens.queries.catalog import QUERIES
from tests.support import settings


@pytest.fixture
def plan_of(spark, odd_data, capsys):
    def explain_query(name, data_dir=odd_data):
        conf_overrides = {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with settings(spark, conf_overrides):
            QUERIES[name](spark, str(data_dir)).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "city_statistics",
        "rolling_weather",
        "daily_normals",
        "heat_waves",
        "wet_and_dry_spells",
        "robust_trend",
    ],
)
def test_history_is_shuffled_once(plan_of, name):
    assert plan_of(name).count("Exchange") == 1


def test_view_scans_and_shuffles_fact_table_once(plan_of):
    plan = plan_of("weather_view")
    assert plan.count("FileScan") == 1 and re.findall(
        r"Exchange hashpartitioning\((\w+)#", plan
    ) == ["ville", "ville"]


def test_hot_key_is_partially_deduplicated_before_shuffle(plan_of, sample_data):
    plan = plan_of("city_statistics", sample_data.with_name("sf0.1"))
    assert re.search(
        r"Exchange hashpartitioning\(ville#\d+, date#.*\n.*WindowGroupLimit .* Partial",
        plan,
    )


@pytest.mark.parametrize(
    "name",
    [
        "weather_view",
        "dashboard_cube",
        "annual_means",
        "analysis_as_of",
        "ingest_summary",
        "suspect_days",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|InPandas", plan_of(name)
    )


def test_scan_prunes_unused_columns(plan_of):
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan_of("hottest_days")).group(
        1
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "seq",
        "ville",
        "date",
        "temp_max",
        "date_import",
    ]


@pytest.mark.parametrize(
    "name", ["metric_slice", "backfill_requests", "source_disagreement"]
)
def test_date_filter_is_pushed_down_to_scan(plan_of, name):
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,", plan_of(name))
