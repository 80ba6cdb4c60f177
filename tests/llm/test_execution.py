"""Tests for operator execution: physical plans, data skew and recovery from executor loss."""

import threading

import numpy as np
import pytest

from citylens.llm import frames, queries
from citylens.llm.boosted_trees import BoostingConfig, fit_boosted_trees
from citylens.llm.decontamination import drop_contaminated
from citylens.llm.pii import HIGH_CONFIDENCE_RECOGNISERS, find_pii
from citylens.llm.quality import score_quality
from citylens.llm.secret_scan import redact_secrets
from citylens.operators import skew
from tests.llm.corpus import make_documents_df, collect_sorted_rows
from tests.support import settings

UNTRAINED_FOREST = fit_boosted_trees(
    np.empty((0, 0)), np.empty(0), np.empty(0), BoostingConfig()
)


@pytest.mark.parametrize(
    ("apply", "python_steps"),
    [
        (lambda docs_df, _: find_pii(docs_df, HIGH_CONFIDENCE_RECOGNISERS), 0),
        (lambda docs_df, _: score_quality(docs_df, UNTRAINED_FOREST), 1),
        (drop_contaminated, 1),
    ],
)
def test_row_wise_operators_scan_once_and_never_shuffle(
    spark, sample_data, capsys, apply, python_steps
):
    docs_df = frames.load(spark, str(sample_data), "documents").select("doc_id", "text")
    apply(docs_df, frames.load_benchmark(spark, str(sample_data))).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
    ) == (1, 0, python_steps)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_redaction_salts_hot_keys_when_broadcast_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    # This is a dummy credential used only for testing.
    rows = [
        (doc_id, "user=ann pin=1234" if doc_id % 3 else "user=ann")
        for doc_id in range(150)
    ]
    expected = [
        (doc_id, "[ACCOUNT] [PASSWORD]" if doc_id % 3 else text)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        redact_secrets(make_documents_df(spark, rows))
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "query", [queries.repeated_substrings, queries.near_duplicates]
)
def test_results_are_unchanged_after_executor_loss(
    spark, sample_data, lose_executors, query
):
    sf_dir = str(sample_data.with_name("sf0.001"))
    expected = collect_sorted_rows(query(spark, sf_dir))
    failure_timers = [
        threading.Timer(seconds, lose_executors) for seconds in (0.8, 1.6, 2.4)
    ]
    for timer in failure_timers:
        timer.start()
    result_df = query(spark, sf_dir)
    assert collect_sorted_rows(result_df) == expected
    for timer in failure_timers:
        timer.join()
    lose_executors()
    assert collect_sorted_rows(result_df) == expected


def test_arrow_batch_limit_does_not_override_explicit_config(spark):
    with settings(spark, {frames.ARROW_BATCH_CONFIG_KEY: "1000"}):
        frames.limit_arrow_batch_size(spark)
        assert spark.conf.get(frames.ARROW_BATCH_CONFIG_KEY) == "1000"
        spark.conf.unset(frames.ARROW_BATCH_CONFIG_KEY)
        frames.limit_arrow_batch_size(spark)
        assert spark.conf.get(frames.ARROW_BATCH_CONFIG_KEY) == str(
            frames.ARROW_BATCH_BYTES
        )
