import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citylens.llm.arrays import lengths_to_offsets
from citylens.llm.substring_dedup import remove_repeated_substrings
from citylens.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    collect_sorted_rows,
    generate_text,
    with_edge_case_rows,
)

small_alphabet_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"]), max_size=40
).map(b"".join)


@settings(deadline=None, max_examples=200)
@given(st.lists(small_alphabet_bytes | st.binary(max_size=40), max_size=6))
def test_suffix_arrays_match_sorted_suffixes(texts):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], np.int64))
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for _, start in sorted((text[i:], i) for i in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def brute_force_substring_dedup(rows, min_length):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            duplicate_mask[start : start + min_length] |= (
                data[start : start + min_length] in seen
            )
            seen.add(data[start : start + min_length])
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), list(zip(boundaries[::2], boundaries[1::2])), bytes(
            itertools.compress(data, ~duplicate_mask)
        )


def assert_matches_brute_force(spark, rows, min_length, **options):
    result_rows = remove_repeated_substrings(
        make_documents_df(spark, rows, "rank", "address", "kept"), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        brute_force_substring_dedup(rows, min_length)
    )


@pytest.mark.parametrize("options", [{}, {"block_bytes": 20_000, "hot_segments": 3}])
def test_deduplicates_copies_shared_passages_and_periodic_texts(spark, options):
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 20_000)
    texts = [apply_random_edits(original, seed, seed % 6) for seed in range(30)]
    texts += [
        f"{generate_text(seed, seed % 20)}{passage}{generate_text(-seed, seed % 7)}"
        for seed in range(100, 180)
    ]
    texts += [long_text + long_text[5_000:5_200], "x" * 100, "y" * 101, "ab" * 51]
    texts += ["z" * 60, "z" * 60, "q" * 99, "q" * 99, original]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), 100, **options)


@pytest.mark.parametrize("length", [2, 7, 16])
def test_deduplicates_small_alphabet_texts(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(["a", "b", "é", "abab"], k=rng.randint(0, 120)))
        for _ in range(150)
    ]
    assert_matches_brute_force(
        spark, list(zip(range(75, -75, -1), texts)), length, hot_segments=200
    )


def test_texts_are_shuffled_once(spark):
    result_df = remove_repeated_substrings(
        make_documents_df(spark, [(1, "a" * 200), (2, "a" * 200)])
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        sum(
            "ReusedExchange" in line and "bytes" in line
            for line in final_plan.splitlines()
        )
        >= 2
    )


def test_empty_table(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
