import collections
import math
import random
import re
from dataclasses import replace

import numpy as np
import pytest

from citylens.llm import gru
from citylens.llm.arrays import lengths_to_offsets
from citylens.llm.gru import EOS_TOKEN, Gru
from citylens.llm.lm_scoring import (
    UNK_TOKEN,
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted_rows,
    generate_text,
    with_edge_case_rows,
)


@pytest.fixture
def network():
    untrained = Gru.from_counts(np.array([5, 40, 9, 7, 3, 2, 1]), hidden=3, n_classes=3)
    return replace(
        untrained,
        parameters=np.random.default_rng(0).normal(size=len(untrained.parameters)),
    )


def score_tokens_sequentially(network, tokens):
    weights = network._views(network.parameters.astype(float))
    hidden_size = network.hidden
    state, log_likelihood = np.zeros(hidden_size), 0
    for prev_token, token in zip([EOS_TOKEN, *tokens], tokens):
        input_proj = (
            weights.from_input @ weights.embedding[prev_token] + weights.gate_bias[:, 0]
        )
        hidden_proj = weights.from_state @ state
        reset, update = np.split(
            1 / (1 + np.exp(-(input_proj + hidden_proj)[: 2 * hidden_size])), 2
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2 * hidden_size :] + reset * hidden_proj[2 * hidden_size :]
        )
        class_id = np.searchsorted(network.class_offsets, token, "right") - 1
        start, end = network.class_offsets[class_id : class_id + 2]
        for matrix, target in (
            (weights.to_class, class_id),
            (weights.to_token[start:end], token - start),
        ):
            logits = matrix @ np.append(state, 1)
            log_likelihood += logits[target] - np.logaddexp.reduce(logits)
    return log_likelihood


@pytest.mark.parametrize("scale", [1, 40])
def test_state_is_carried_across_windows_but_not_across_documents(
    network, monkeypatch, scale
):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 9)
    network._views(network.parameters).to_token[:] *= scale
    docs = [
        [*np.random.default_rng(length).integers(1, 7, length), EOS_TOKEN]
        for length in (3, 0, 41, 8, 8)
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs), lengths_to_offsets(np.array(list(map(len, docs))))
    )
    assert actual == pytest.approx(
        [score_tokens_sequentially(network, doc) for doc in docs]
    )


def test_gradient_matches_finite_differences(network):
    inputs = np.array([[3, 0], [2, 6], [0, 1], [4, 5]])
    targets = np.array([[2, 6], [0, 1], [4, 5], [1, -1]])
    state = np.full((3, 2), 0.3)

    def compute_loss(parameters):
        return replace(network, parameters=parameters).window_gradient(
            inputs, targets, state
        )[0]

    perturbations = 1e-6 * np.eye(len(network.parameters))
    numerical_grad = [
        (
            compute_loss(network.parameters + delta)
            - compute_loss(network.parameters - delta)
        )
        / 2e-6
        for delta in perturbations
    ]
    assert network.window_gradient(inputs, targets, state)[1] == pytest.approx(
        numerical_grad, abs=1e-6
    )


def tokenize(text):
    return [*re.findall(rb"\S+", (text or "").encode().lower()), b""]


def test_scores_match_reference_unigram_model_and_forward_pass(spark):
    rows = with_edge_case_rows(
        [
            *(generate_text(seed, 60) for seed in range(30)),
            "Ka KA É é",
            "b" * 300,
            generate_text(99, 9_000),
        ]
    )
    train_rows = rows[:20] + rows[-9:]
    model = train_language_model(
        make_documents_df(spark, train_rows),
        TrainingConfig(vocabulary=8, listed_words=30),
    )
    counts = collections.Counter(
        token for _, text in train_rows for token in tokenize(text)
    )
    token_to_id = {b"": EOS_TOKEN} | {
        word.encode(): token_id
        for token_id, word in enumerate(model.listed[:8].to_pylist(), 2)
    }
    oov_mass = 1 + sum(
        count + 1 for token, count in counts.items() if token not in token_to_id
    )
    expected = []
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        score = score_tokens_sequentially(
            model.network, [token_to_id.get(token, UNK_TOKEN) for token in tokens]
        ) / math.log(10)
        score += sum(
            math.log10((counts[token] + 1) / oov_mass)
            for token in tokens
            if token not in token_to_id
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                base_score,
                score,
            )
        )
    actual = collect_sorted_rows(
        score_documents(make_documents_df(spark, rows, "row", "word", "score"), model)
    )
    for row, (*exact_fields, base_score, score) in zip(
        actual, collect_sorted_rows(expected), strict=True
    ):
        assert row == (
            *exact_fields,
            pytest.approx(base_score, rel=1e-12),
            pytest.approx(score, rel=1e-5),
        )


def test_network_learns_word_order_and_beats_unigram_baseline(spark):
    def generate_paired_text(seed):
        pairs = random.Random(seed).choices(range(12), k=40)
        return " ".join(f"open{pair} and close{pair}" for pair in pairs)

    model = train_language_model(
        make_documents_df(
            spark, [(seed, generate_paired_text(seed)) for seed in range(200)]
        )
    )
    for row in score_documents(
        make_documents_df(
            spark, [(seed, generate_paired_text(seed)) for seed in range(200, 210)]
        ),
        model,
    ).collect():
        assert 0.5 * row.base_score < row.score < -40 * math.log10(12) * 0.9


def test_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    row = score_documents(make_documents_df(spark, [(1, "never seen")]), model).first()
    assert row[:4] == (1, 3, 0, 0.0) and row.score == pytest.approx(3 * math.log10(0.5))
