import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citylens.llm import tokens
from citylens.llm.packing import assemble_sequences, best_fit, pack_pieces
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted_rows,
    generate_text,
    with_edge_case_rows,
)


def brute_force_offsets(lengths, capacity, open_bins):
    loads, offsets = [], []
    for length in lengths:
        load = max((load for load in loads if load + length <= capacity), default=0)
        if load:
            loads.remove(load)
        elif len(loads) == open_bins and length < capacity:
            loads.remove(max(loads))
        offsets.append(load)
        loads += [load + length] * (load + length < capacity)
    return offsets


def sequence_lengths(placements):
    """Return the length of each sequence, asserting that its pieces have no gaps or overlaps."""
    lengths = collections.Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return lengths


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1), st.integers(1, 5))
def test_bitset_best_fit_matches_brute_force(lengths, open_bins):
    bins, offsets = zip(*best_fit(lengths, 20, open_bins))
    assert list(offsets) == brute_force_offsets(lengths, 20, open_bins)
    assert max(sequence_lengths(zip(bins, offsets, lengths)).values()) <= 20


def test_best_fit_closes_fullest_bin_first():
    assert list(best_fit([6, 8, 7, 2], 10, 2)) == [(0, 0), (1, 0), (2, 0), (2, 7)]
    with pytest.raises(ValueError, match="does not fit"):
        list(best_fit([11], 10, 2))


def test_cached_word_encoder_matches_tokenizer(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 30_000)
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    rng = random.Random(0)
    parts = [
        *"aZéİΣßǰ語😀1.,.,'!  \n\x0b\x00\x1c\x85\xa0\u0301\u2028",
        "'s",
        "<|endoftext|>",
        "</w>",
        "word",
        "\u0958",
    ]
    encode = tokens._CachedWordEncoder(tokenizer)
    for batch_size in (0, 1, 5, 20, 400, 400, 400):
        texts = [
            "".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(batch_size)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("by_word", [False, True])
def test_packed_sequences_preserve_all_document_tokens(spark, tokenizer_file, by_word):
    rows = with_edge_case_rows(
        [
            *(generate_text(seed, seed) for seed in range(40)),
            "a " * 63,
            "a " * 64,
            generate_text(99, 20_000),
        ]
    )
    docs_df = make_documents_df(spark, rows, "length", "piece", "offset")
    packed_df = pack_pieces(
        tokens.tokenize_documents(docs_df, tokenizer_file, 64, by_word=by_word),
        64,
        open_bins=100,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert (
        max(
            sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in pieces
            ).values()
        )
        == 64
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in pieces
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    pieces_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 1500) AS length"
    )
    pieces_df = pieces_df.selectExpr("*", "'extra' AS offset")
    packed_rows = collect_sorted_rows(pack_pieces(pieces_df, 2048))
    assert packed_rows == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(3), 2048)
    )
    assert len({row[3] for row in packed_rows}) <= 1.005 * math.ceil(
        sum(row[2] for row in packed_rows) / 2048
    )


@pytest.mark.parametrize("shared_id", ["7", "NULL"])
def test_duplicate_pieces_do_not_cause_shard_skew(spark, shared_id):
    columns = (
        f"if(id % 3 = 0, {shared_id}, id) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 5, 1 + id % 60) AS length",
    )
    packed_rows = pack_pieces(
        spark.range(6_000).selectExpr(*columns, "id AS _metadata"), 64, open_bins=100
    ).collect()
    assert sorted(row["_metadata"] for row in packed_rows) == list(range(6_000))
    assert (
        max(
            sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in packed_rows
            ).values()
        )
        == 64
    )
    assert (
        max(collections.Counter(row.sequence_id >> 32 for row in packed_rows).values())
        < 400
    )


def test_empty_table(spark, tokenizer_file):
    assert (
        pack_pieces(
            tokens.tokenize_documents(make_documents_df(spark, []), tokenizer_file, 8),
            8,
        ).collect()
        == []
    )
