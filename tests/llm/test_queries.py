"""Compare the predefined queries with reference implementations on a sample corpus."""

import collections
import hashlib
import math
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from citylens.llm import queries
from citylens.llm.secret_scan import MAX_LINK_DISTANCE
from tests.llm.corpus import collect_sorted_rows
from tests.llm.test_lm_scoring import tokenize
from tests.llm.test_order_minhash import brute_force_clusters
from tests.llm.test_packing import sequence_lengths
from tests.llm.test_pii import REFERENCE_RULES, plain_spans
from tests.llm.test_quality import plain_statistics
from tests.llm.test_secret_scan import REFERENCE_STRONG_RULES, brute_force_spans
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data.with_name("sf0.001"))


def read_document_texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def texts(folder):
    return read_document_texts(folder)


def test_packed_pieces(spark, folder, texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, chunk_index, 2048 * chunk_index, len(chunk), zlib.crc32(chunk))
            )
    rows = queries.packed_pieces(spark, folder).collect()
    assert collect_sorted_rows(row[:5] for row in rows) == collect_sorted_rows(expected)
    lengths = sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(lengths.values()) <= 2048 and len(lengths) <= 1.02 * math.ceil(
        lengths.total() / 2048
    )


@pytest.mark.parametrize(
    ("query", "kinds", "find"),
    [
        (
            queries.secret_spans,
            REFERENCE_STRONG_RULES,
            lambda text: brute_force_spans(text, MAX_LINK_DISTANCE),
        ),
        (queries.personal_data_spans, REFERENCE_RULES, plain_spans),
    ],
)
def test_span_reports(spark, sample_data, query, kinds, find):
    rows_by_id = {row.doc_id: row for row in query(spark, str(sample_data)).collect()}
    texts = read_document_texts(sample_data)
    assert rows_by_id.keys() == texts.keys() and any(
        row.spans for row in rows_by_id.values()
    )
    for doc_id, text in texts.items():
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find(text) if kind in kinds
        ]
        counts = [sum(span.startswith(f"{kind}:") for span in spans) for kind in kinds]
        assert rows_by_id[doc_id][1:-1] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(rows_by_id[doc_id].spans.split(","))


def test_language_model_scores(spark, folder, texts):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_counts = collections.Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    n_train_tokens = train_counts.total()
    rows = queries.language_model_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        token_counts = np.array(
            [train_counts[token] for token in tokenize(texts[row.doc_id])]
        )
        base_score = np.log10(
            (token_counts + 1) / (n_train_tokens + len(train_counts) + 1)
        ).sum()
        assert row[1:-1] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            n_train_tokens,
            pytest.approx(base_score),
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_benchmark_overlap(spark, folder):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(queries.BENCHMARK_OVERLAP_SQL))
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_overlap(spark, folder).toArrow(), expected)


def test_quality_verdicts(spark, folder, texts):
    rows = queries.quality_verdicts(spark, folder).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: plain_statistics(text) for doc_id, text in texts.items()
    }
    assert {(row.base_failed, row.kept) for row in rows} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_repeated_substrings(spark, folder, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_substring_dedup(
            texts.items(), 100
        )
    ]
    assert collect_sorted_rows(
        queries.repeated_substrings(spark, folder)
    ) == collect_sorted_rows(expected)


def test_url_verdicts(spark, folder):
    rows = queries.url_verdicts(spark, folder).collect()
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert len(rows) == len(pq.read_table(f"{folder}/pages.parquet"))
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.risk > 0.5 else "allow")
        for row in rows
    )


def test_near_duplicates(spark, folder, texts):
    doc_ids = list(texts)
    expected = {
        doc_id: doc_ids[representative_index]
        for doc_id, representative_index in zip(
            doc_ids, brute_force_clusters(texts.values())
        )
    }
    assert (
        dict(
            queries.near_duplicates(spark, folder)
            .select("doc_id", "class_id")
            .collect()
        )
        == expected
    )
