"""Tests that query results stay correct after all executor state is lost."""

import threading

import pytest

from citylens.queries.catalog import QUERIES
from tests.support import assert_same_table, run_reference_sql


@pytest.mark.parametrize(
    "name",
    ["merge_history", "annual_means", "climate_regions", "stream_response_ingest"],
)
def test_query_tolerates_executor_loss_during_run_and_before_collect(
    spark, odd_data, lose_executors, name
):
    failure_timers = [
        threading.Timer(seconds, lose_executors) for seconds in (0.4, 0.9, 1.4)
    ]
    for timer in failure_timers:
        timer.start()
    result_df = QUERIES[name](spark, str(odd_data))
    for timer in failure_timers:
        timer.join()
    lose_executors()
    assert_same_table(result_df.toArrow(), run_reference_sql(name, odd_data))
