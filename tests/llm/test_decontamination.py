import math
import random
import re

import pytest

from citylens.llm import decontamination
from citylens.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from citylens.operators import skew
from citylens.session import stage
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    collect_sorted_rows,
    generate_text,
    with_edge_case_rows,
)


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, config):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        window_size, shingle_size = min(len(item), config.window), min(
            len(item), config.shingle
        )
        for window in (
            item[offset : offset + window_size]
            for offset in range(len(item) - window_size + 1)
            if item
        ):
            shingle_offsets = range(window_size - shingle_size + 1)
            for start in range(len(words) - window_size + 1):
                n_shared = sum(
                    window[i : i + shingle_size]
                    == words[start + i : start + i + shingle_size]
                    for i in shingle_offsets
                )
                if n_shared >= math.ceil(config.containment * len(shingle_offsets)):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items, "n_hit", names=("item_id", "text"))


def assert_matches_brute_force(spark, rows, items, config, **options):
    result_df = find_contamination(
        make_documents_df(spark, rows, "n_hit", "item_id"),
        make_benchmark_df(spark, items),
        config,
        **options,
    )
    actual_df = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "item_id"
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, config), "extra")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 450}])
def test_detects_overlap_with_long_and_short_benchmark_items(spark, options):
    item = generate_text(1, 30)
    items = [(10, item), (10, item), (9, f"{item} more"), (2, "Two, words"), (3, "ONE")]
    items += [(4, "?!"), (5, None), (None, "a b c")]
    words = item.split()
    texts = [item, " ".join(words[:12]), " ".join(words[12:]), " -- ".join(words[3:16])]
    texts += [apply_random_edits(item, 1, 1), "two", "words"]
    texts += [
        "TWO-WORDS one",
        "x A b c",
        f"one {generate_text(2, 19)}",
        f"one {generate_text(2, 20)}",
    ]
    assert_matches_brute_force(
        spark, with_edge_case_rows(texts), items, OverlapConfig(), **options
    )


@pytest.mark.parametrize(
    "rule", [OverlapConfig(7, 3), OverlapConfig(8, 2, 0.7), OverlapConfig(6, 1, 0.8)]
)
def test_prefix_filter_has_no_false_negatives_on_small_vocabulary(spark, rule):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randint(2, 30))) for _ in range(80)]
    assert_matches_brute_force(
        spark, list(enumerate(texts[12:])), list(enumerate(texts[:12])), rule
    )


def test_only_matches_are_staged_between_blocks(spark, monkeypatch):
    staged_dfs = []

    def stage_spy(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(decontamination, "stage", stage_spy)
    monkeypatch.setattr(
        decontamination,
        "_blocks",
        lambda items_df, _: [items_df.filter(f"item_id = {n}") for n in range(3)],
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    rows = [
        (doc_id, "x a b c d" if doc_id % 3 else generate_text(doc_id, 20))
        for doc_id in range(30)
    ]
    assert_matches_brute_force(
        spark,
        rows,
        list(enumerate(["a b c", "b c d", "found nowhere"])),
        OverlapConfig(),
    )
    assert [(df.count(), "text" in df.columns) for df in staged_dfs] == [
        (1, False),
        (1, False),
    ]


def test_detects_overlap_at_end_of_very_long_text(spark):
    docs_df = make_documents_df(
        spark,
        [(1, f"{'so ' * 800_000}{generate_text(1, 20)}"), (2, generate_text(1, 20))],
    )
    items = [(7, generate_text(1, 20))]
    row = (
        find_contamination(docs_df, make_benchmark_df(spark, items))
        .filter("doc_id = 1")
        .first()
    )
    assert (row.hit_runs, row.item_ids, row.contaminated) == (
        [(800_000, 800_020)],
        [7],
        False,
    )
    assert drop_contaminated(docs_df, make_benchmark_df(spark, items)).drop(
        "text"
    ).collect() == [(1,)]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "a b")], OverlapConfig())
    assert_matches_brute_force(spark, [(1, "a b")], [], OverlapConfig())
