import collections
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citylens.llm.boosted_trees import BoostingConfig, fit_boosted_trees
from citylens.llm.frames import load
from citylens.llm.quality import (
    REPORTED_STATISTICS,
    score_quality,
    filter_by_quality,
    compute_text_statistics,
    train_quality_model,
)
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted_rows,
    generate_text,
    with_edge_case_rows,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def plain_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = collections.Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aé😀#| \n\r\x0b\x00\xa0", "a a a ", "a b\n"])).map(
            "".join
        ),
        max_size=5,
    )
)
def test_text_statistics_match_reference(texts):
    actual = compute_text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(actual[name].tolist() for name in REPORTED_STATISTICS))) == list(
        map(plain_statistics, texts)
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    features = np.random.default_rng(0).random((2_000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + np.cos(7 * features[:, 1])
        + np.sin(8 * features[:, 2])
        > 0.3
    )

    def compute_probability_deltas(model, feature_index):
        sweep = np.repeat(features[:50, None], 40, axis=1)
        sweep[:, :, feature_index] = np.linspace(0, 1, 40)
        return np.diff(model.probability(sweep.reshape(-1, 3)).reshape(50, 40))

    unconstrained_model = fit_boosted_trees(
        features[:1_500], labels[:1_500], np.zeros(3, int), BoostingConfig()
    )
    assert (
        np.mean(
            (unconstrained_model.probability(features[1_500:]) > 0.5) == labels[1_500:]
        )
        > 0.9
        and compute_probability_deltas(unconstrained_model, 0).min() < -0.05
    )
    constrained_model = fit_boosted_trees(
        features, labels, np.array([1, -1, 0]), BoostingConfig()
    )
    assert (
        compute_probability_deltas(constrained_model, 0).min() > -1e-12
        and compute_probability_deltas(constrained_model, 1).max() < 1e-12
        and compute_probability_deltas(constrained_model, 1).min() < 0
    )


def test_held_out_predictions_match_labels(spark, sample_data):
    docs_df, labels_df = (
        load(spark, str(sample_data), name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=150
    )
    held_out_df = (
        score_quality(docs_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_handles_edge_case_rows_and_labels(spark):
    rows = with_edge_case_rows(
        [
            generate_text(0, 10),
            generate_text(1, 9),
            generate_text(2, 400_000),
            f"{generate_text(3, 5)} {generate_text(4, 40)} {generate_text(3, 5)}",
        ]
    )
    docs_df = make_documents_df(spark, rows, "kept", "features", "good")
    labels_df = spark.createDataFrame(
        [(0, 1), (0, 1), (1, None), (None, 0), (4, 1), (77, 0)],
        "doc_id long, quality int",
    )
    model = train_quality_model(docs_df, labels_df)
    expected = []
    for doc_id, text in rows:
        stats = plain_statistics(text or "")
        base_failed = stats[0] < 10 or 100 * stats[-1] > 20 * stats[0]
        expected.append((doc_id, *stats, base_failed, not base_failed, "extra"))
    scored_df = score_quality(docs_df, model).select(
        "doc_id", *REPORTED_STATISTICS, "base_failed", "kept", "good"
    )
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(expected)
    assert collect_sorted_rows(
        filter_by_quality(docs_df, model).select("doc_id", "kept")
    ) == [(doc_id, "extra") for doc_id in (0, 0, 2, 3, None)]


def test_empty_tables(spark):
    model = train_quality_model(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, quality int"),
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []
    assert score_quality(
        make_documents_df(spark, [(1, generate_text(1, 20))]), model
    ).select("kept", "score").first() == (True, 0.5)
