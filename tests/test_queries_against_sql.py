"""Check that every query with a reference SQL definition returns the same rows as that SQL."""

import pytest

from citylens.queries.catalog import QUERIES
from citylens.queries.definitions import defined_names
from tests.support import assert_same_table, run_reference_sql, settings


def assert_query_matches_sql(spark, name, data_dir):
    assert_same_table(
        QUERIES[name](spark, str(data_dir)).toArrow(), run_reference_sql(name, data_dir)
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name in defined_names()])
def test_query_matches_reference_sql(spark, any_data, name):
    assert_query_matches_sql(spark, name, any_data)


@pytest.mark.parametrize(
    "name",
    [
        "merge_and_analyse",
        "validate_outputs",
        "climate_report",
        "annual_series",
        "climate_regions",
        "source_disagreement",
        "stream_feed_outages",
    ],
)
def test_query_handles_empty_tables(spark, no_data, name):
    assert_query_matches_sql(spark, name, no_data)


@pytest.mark.parametrize(
    "name",
    ["extract_current", "landing_file_audit", "annual_means", "current_anomalies"],
)
def test_result_does_not_depend_on_session_settings(spark, odd_data, name):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Anchorage",
    }
    with settings(spark, conf_overrides):
        assert_query_matches_sql(spark, name, odd_data)
