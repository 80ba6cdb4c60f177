import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citylens.llm import alignment
from citylens.llm.order_minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
    sketch_texts,
)
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    collect_sorted_rows,
    generate_text,
    with_edge_case_rows,
)


def lcs_length(left, right):
    row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for symbol in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == symbol))
        )
    return row[-1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2)),
    st.lists(st.integers(0, 2)),
    st.integers(0, 20),
    st.integers(1, 5),
)
def test_banded_alignment_is_exact_within_its_band(left, right, band, strip_rows):
    distance = len(left) + len(right) - 2 * lcs_length(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIP_ROWS", strip_rows)
        patch.setattr(alignment, "_FIRST_BAND", 1)
        assert min(alignment.banded_distance(left, right, band), band + 1) == min(
            distance, band + 1
        )
        assert alignment.within_distance(left, right, band) == (distance <= band)


def brute_force_clusters(texts):
    shingle_sequences = []
    for words in (re.findall(rb"\S+", (text or "").encode().lower()) for text in texts):
        shingle_sequences.append(
            [
                hash(tuple(words[start : start + 5]))
                for start in range(max(len(words) - 4, 1))
            ]
        )
    cluster_ids, shingle_sets = list(range(len(texts))), list(
        map(set, shingle_sequences)
    )
    for (i, left), (j, right) in itertools.combinations(
        enumerate(shingle_sequences), 2
    ):
        if cluster_ids[i] != cluster_ids[j] and not shingle_sets[i].isdisjoint(
            shingle_sets[j]
        ):
            n_common, pair = lcs_length(left, right), (cluster_ids[i], cluster_ids[j])
            if 5 * n_common >= 4 * (len(left) + len(right) - n_common):
                cluster_ids = [
                    min(pair) if cluster_id == max(pair) else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


@pytest.mark.parametrize("tile_texts", [256, 3])
def test_clusters_match_brute_force_pairwise_alignment(spark, tile_texts):
    words = generate_text(7, 160).split()
    texts = [
        apply_random_edits(generate_text(seed % 3, 100), seed, 1 + seed % 4)
        for seed in range(60)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 60, 8)]
    texts += [
        f"{generate_text(8, 60)} {generate_text(9, 60)}",
        f"{generate_text(9, 60)} {generate_text(8, 60)}",
    ]
    texts += ["a b c d e f g h", "A b c d e f g h\ni"]
    rows = with_edge_case_rows([*texts, *[texts[5]] * 10, "echo " * 170, "echo " * 100])
    actual_df = find_near_duplicate_classes(
        make_documents_df(spark, rows, "node", "rank", "class_id"),
        tile_texts=tile_texts,
    )
    cluster_ids = brute_force_clusters([text for _, text in rows[:-2]])
    expected = [
        (doc_id, cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, _ in rows[:-1]
    ]
    *rows_with_id, null_id_row = collect_sorted_rows(actual_df)
    assert (
        rows_with_id == collect_sorted_rows(expected)
        and null_id_row[0] is None
        and null_id_row[2]
    )
    assert (
        len(set(cluster_ids[60:68])) == 1
        and cluster_ids[68] != cluster_ids[69]
        and 3 < len(set(cluster_ids[:60])) < 60
    )


def test_sketches_are_order_sensitive():
    parts = [generate_text(seed, 300) for seed in range(4)]
    texts = pa.array(
        [
            " ".join(parts),
            apply_random_edits(" ".join(parts), 0, 3),
            " ".join(reversed(parts)),
        ]
    )
    original, near_duplicate, reordered = map(
        set, sketch_texts(texts, SimilarityConfig()).field("buckets").to_pylist()
    )
    assert len(original & near_duplicate) > 20 and len(original & reordered) < 3


def test_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (5, long_text),
        (4, apply_random_edits(long_text, 0, 200)),
        (6, "twice"),
        (6, "twice"),
        (7, None),
        (8, ""),
        (None, "twice"),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows, "rank"))
    assert deduplicated_df.columns == ["doc_id", "text", "rank"]
    assert collect_sorted_rows(deduplicated_df.drop("text")) == [
        (4, "extra"),
        (6, "extra"),
        (7, "extra"),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_classes(make_documents_df(spark, [])).collect() == []


def test_rejects_dissimilar_pair_with_length_difference_within_threshold():
    assert not alignment.within_distance([0] * 500, [1] * 600, 200)
