"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding word windows, each represented as a set of (shingle, offset) pairs.
A document span of the same length matches a window if it contains a given fraction of that set; a fraction of 1
requires an exact match. A span sharing t of n shingles must contain one of any n - t + 1, so only the n - t + 1
rarest in the corpus are used as join keys (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins
in Data Cleaning", 2006). Candidates are pruned by length and positional filters, then verified against the words.

The join runs map-side. The benchmark's size is measured first, and if it is too large to send to every task, it
is joined block by block. Only the hits are materialised between blocks, never the texts.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.llm.arrays import (
    to_list_array,
    batch_slices,
    merge_ranges,
    mix64,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    segmented_sum,
    window_hashes,
)
from citylens.llm.frames import (
    temp_column_name,
    text_key,
    limit_arrow_batch_size,
    with_struct_fields,
)
from citylens.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    iter_text_slices,
)
from citylens.operators.skew import join_lookup
from citylens.session import stage

# Maximum bytes of benchmark text per index, excluding its longest item.
BLOCK_BYTES = 4 * 2**20

_VERIFY_BATCH_SIZE = 2**17
_RUNS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_PADDING = -2


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for contamination detection.

    A window has ``window`` words; a shorter item forms a single window. A document span matches if it contains at
    least the fraction ``containment`` of the window's shingles, each ``shingle`` words long. A document is
    contaminated if matching spans cover at least one word and at least ``min_percent`` percent of its words.
    """

    window: int = 13
    shingle: int = 3
    containment: float = 1.0
    min_percent: int = 5

    def __post_init__(self):
        if not (1 <= self.shingle <= self.window and 0 < self.containment <= 1):
            raise ValueError("shingle must lie in 1..window, and containment in (0, 1]")


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


class _BenchmarkWindows:
    """Deduplicated benchmark windows, stored as rows of word IDs, with their shingles and source items."""

    def __init__(self, items: pa.Table, rule: OverlapConfig):
        words = _words(items["text"].combine_chunks())
        self.rule = rule
        self.vocabulary = words.vocabulary
        n_windows = np.where(
            words.counts > 0, np.maximum(words.counts - rule.window + 1, 1), 0
        )
        item_idx = sequence_indices(lengths_to_offsets(n_windows))
        starts = concat_ranges(words.offsets[:-1], n_windows)
        rows = sliding_window_view(np.pad(words.ids, (0, rule.window)), rule.window)[
            starts
        ]
        rows[np.arange(rule.window) >= words.counts[item_idx, None]] = _PADDING
        _, unique_idx, window_idx = np.unique(
            rows.view(f"S{4 * rule.window}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        self.words = rows[unique_idx]
        self.lengths = (self.words != _PADDING).sum(axis=1)
        self.n_shingles = np.maximum(self.lengths - rule.shingle + 1, 1)
        self.needed = np.ceil(rule.containment * self.n_shingles - 1e-9).astype(
            np.int64
        )

        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()[item_idx]
        window_item_pairs = np.unique((window_idx << 32 | item_codes)[item_codes >= 0])
        self.item_ids = encoded_ids.dictionary
        self.items = window_item_pairs & 0xFFFFFFFF
        self.item_offsets = np.searchsorted(
            window_item_pairs >> 32, np.arange(len(unique_idx) + 1)
        )

        sizes = np.minimum(self.lengths, rule.shingle).repeat(self.n_shingles)
        positions = concat_ranges(
            np.arange(len(unique_idx)) * rule.window, self.n_shingles
        )
        self.shingle_sizes = np.unique(sizes).tolist()
        hashes = np.empty(len(positions), np.uint64)
        for size in self.shingle_sizes:
            hashes[sizes == size] = window_hashes(mix64(self.words.ravel()), size)[
                positions[sizes == size]
            ]
        unique_hashes, shingles = np.unique(hashes, return_inverse=True)
        self.shingle_index = pd.Index(unique_hashes)
        self.shingles = shingles.astype(np.int32)

    def shingles_in(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and IDs of the benchmark shingles found in a sequence of word IDs."""
        positions = [np.empty(0, np.int64)]
        shingles = [np.empty(0, np.int64)]
        for size in self.shingle_sizes:
            shingle_ids = self.shingle_index.get_indexer(
                window_hashes(mix64(numbers), size)
            )
            positions.append(np.flatnonzero(shingle_ids >= 0))
            shingles.append(shingle_ids[positions[-1]])
        return np.concatenate(positions), np.concatenate(shingles)

    def contained(self, window_idx: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Check whether each span of word IDs meets the containment threshold for its candidate window."""
        expected = self.words[window_idx]
        word_matches = (spans == expected) | (expected == _PADDING)
        shingle_matches = sliding_window_view(
            word_matches, self.rule.shingle, axis=1
        ).all(axis=2)
        shingle_matches &= (
            np.arange(shingle_matches.shape[1]) < self.n_shingles[window_idx, None]
        )
        return shingle_matches.sum(axis=1) >= self.needed[window_idx]


def _corpus_frequencies(docs: DataFrame, windows: _BenchmarkWindows) -> np.ndarray:
    """Count the occurrences of each benchmark shingle across all documents."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(windows.shingle_index), np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                np.add.at(
                    counts,
                    windows.shingles_in(_words(texts).places_in(windows.vocabulary))[1],
                    1,
                )
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle bigint, n bigint"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(windows.shingle_index), np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


class _PrefixIndex:
    """Inverted index from shingle to (window, offset) postings, covering only each window's rarest shingles."""

    def __init__(self, windows: _BenchmarkWindows, frequencies: np.ndarray):
        self.windows = windows
        shingle_offsets = lengths_to_offsets(windows.n_shingles)
        window_idx = sequence_indices(shingle_offsets)
        # Break ties in corpus frequency by preferring shingles that occur in fewer windows.
        window_counts = np.bincount(windows.shingles)
        rarest_first = np.lexsort(
            (window_counts[windows.shingles], frequencies[windows.shingles], window_idx)
        )
        prefix = rarest_first[
            concat_ranges(shingle_offsets[:-1], windows.n_shingles - windows.needed + 1)
        ]
        prefix = prefix[np.argsort(windows.shingles[prefix])]
        self.postings = np.searchsorted(
            windows.shingles[prefix], np.arange(len(frequencies) + 1)
        )
        self.window = window_idx[prefix]
        self.offset = prefix - shingle_offsets[window_idx[prefix]]

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of verified matches as (text index, window index, word offset within the text) arrays."""
        windows = self.windows
        window_size = self.windows.rule.window
        word_ids = words.places_in(windows.vocabulary)
        spans = sliding_window_view(np.pad(word_ids, (0, window_size)), window_size)
        positions, shingles = windows.shingles_in(word_ids)
        n_postings = self.postings[shingles + 1] - self.postings[shingles]
        for batch in batch_slices(n_postings, _VERIFY_BATCH_SIZE):
            posting_idx = concat_ranges(
                self.postings[shingles[batch]], n_postings[batch]
            )
            position = positions[batch].repeat(n_postings[batch])
            window_idx = self.window[posting_idx]
            text_idx = np.searchsorted(words.offsets, position, "right") - 1
            start = position - words.offsets[text_idx] - self.offset[posting_idx]
            # Length filter: the text is at least as long as the window. Positional filter: the span is within the text.
            max_start = words.counts[text_idx] - windows.lengths[window_idx]
            candidates = np.flatnonzero(
                (max_start >= 0) & (start >= 0) & (start <= max_start)
            )
            matches = candidates[
                windows.contained(
                    window_idx[candidates],
                    spans[words.offsets[text_idx[candidates]] + start[candidates]],
                )
            ]
            yield text_idx[matches], window_idx[matches], start[matches]

    def hits(self, texts: pa.Array, previous_runs: pa.ListArray) -> pa.StructArray:
        """Return each text's word and hit counts, hit runs merged with ``previous_runs``, and item IDs matched in this block."""
        words, windows = _words(texts), self.windows
        # Pad each text by one position so that runs from adjacent texts are not merged.
        padded_offsets = lengths_to_offsets(words.counts + 1)
        base = padded_offsets[:-1].repeat(previous_runs.value_lengths().to_numpy())
        starts, ends = merge_ranges(
            *(
                base + previous_runs.flatten().field(name).to_numpy()
                for name in ("start", "end")
            )
        )
        text_item_pairs = np.empty(0, np.int64)
        for text_idx, window_idx, start in self.occurrences(words):
            start = start + padded_offsets[text_idx]
            starts, ends = merge_ranges(
                np.append(starts, start),
                np.append(ends, start + windows.lengths[window_idx]),
            )
            text_idx, window_idx = np.divmod(
                np.unique(text_idx << 32 | window_idx), 1 << 32
            )
            n_items = (
                windows.item_offsets[window_idx + 1] - windows.item_offsets[window_idx]
            )
            item_codes = windows.items[
                concat_ranges(windows.item_offsets[window_idx], n_items)
            ]
            text_item_pairs = np.union1d(
                text_item_pairs, text_idx.repeat(n_items) << 32 | item_codes
            )

        run_offsets = np.searchsorted(starts, padded_offsets)
        base = padded_offsets[:-1].repeat(np.diff(run_offsets))
        runs = to_list_array(
            run_offsets,
            pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"]),
        )
        item_offsets = np.searchsorted(
            text_item_pairs >> 32, np.arange(len(padded_offsets))
        )
        item_ids = to_list_array(
            item_offsets, windows.item_ids.take(text_item_pairs & 0xFFFFFFFF)
        )
        columns = [
            words.counts,
            segmented_sum(ends - starts, run_offsets),
            runs,
            item_ids,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "n_hit", "hit_runs", "item_ids"]
        )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into one or more blocks, each within ``block_bytes`` excluding its longest item."""
    items = benchmark.select("item_id", "text").where("text <> ''").distinct()
    n_blocks, n_bytes = 1, F.octet_length("text")
    while True:
        block_expr = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = (
            items.groupBy(block_expr).agg(F.sum(n_bytes) - F.max(n_bytes)).collect()
        )
        max_size = max((size for _, size in block_sizes), default=0)
        if max_size <= block_bytes:
            return [
                items.where(block_expr == block_id)
                for block_id, _ in sorted(block_sizes)
            ] or [items]
        n_blocks = -(-n_blocks * max_size // block_bytes)


def _match_benchmark_block(
    docs: DataFrame, items: DataFrame, rule: OverlapConfig, previous_hits: Column
) -> Column:
    windows = _BenchmarkWindows(items.toArrow(), rule)
    index = _PrefixIndex(windows, _corpus_frequencies(docs, windows))
    id_type = items.schema["item_id"].dataType.simpleString()

    @F.arrow_udf(
        f"n_words bigint, n_hit bigint, hit_runs {_RUNS_SCHEMA}, item_ids array<{id_type}>"
    )
    def probe(texts: pa.Array, runs: pa.Array) -> pa.Array:
        results, offset = [], 0
        for batch in iter_text_slices(texts):
            results.append(index.hits(batch, runs.slice(offset, len(batch))))
            offset += len(batch)
        return pa.concat_arrays(results)

    hits = probe("text", previous_hits["hit_runs"])
    return F.struct(
        *(hits[name].alias(name) for name in ("n_words", "n_hit", "hit_runs")),
        F.sort_array(F.array_union(hits["item_ids"], previous_hits["item_ids"])).alias(
            "item_ids"
        ),
        (
            (hits["n_hit"] > 0)
            & (100 * hits["n_hit"] >= rule.min_percent * hits["n_words"])
        ).alias("contaminated"),
    )


def _empty_hits() -> Column:
    return F.struct(
        F.array().cast(_RUNS_SCHEMA).alias("hit_runs"), F.array().alias("item_ids")
    )


def _materialise_hits(
    docs: DataFrame, blocks: list[DataFrame], rule: OverlapConfig
) -> DataFrame:
    """Return the join key and a struct of unmerged hit runs and item IDs for each distinct text matching any block."""

    def stage_block_hits(items: DataFrame) -> DataFrame:
        non_empty_hits = F.filter(
            F.array(_match_benchmark_block(docs, items, rule, _empty_hits())),
            lambda hits: hits["n_hit"] > 0,
        )
        matched_docs = docs.select("text", F.inline(non_empty_hits))
        return stage(
            matched_docs.select(
                text_key().alias("key"), "hit_runs", "item_ids"
            ).distinct()
        )

    # Hits are deduplicated first, so each key has at most one row per block.
    aggregations = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("hit_runs", "item_ids")
    )
    return (
        functools.reduce(DataFrame.union, map(stage_block_hits, blocks))
        .groupBy("key")
        .agg(F.struct(*aggregations))
    )


def _with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapConfig,
    block_bytes: int,
    name: str,
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    *previous_blocks, last_block = _blocks(benchmark, block_bytes)
    if not previous_blocks:
        return docs.withColumn(
            name, _match_benchmark_block(docs, last_block, rule, _empty_hits())
        )
    join_key = temp_column_name()
    previous_hits = _materialise_hits(docs, previous_blocks, rule).toDF(join_key, name)
    joined = join_lookup(
        docs.withColumn(join_key, text_key()), previous_hits, [join_key], "left"
    ).drop(join_key)
    return joined.withColumn(
        name,
        _match_benchmark_block(docs, last_block, rule, F.coalesce(name, _empty_hits())),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapConfig | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_runs`` (maximal word ranges), sorted ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, ASCII digits and
    non-ASCII characters, with A-Z lowercased. In both inputs, null and empty texts have no words and long texts are
    not truncated. Items with a null ID produce hits but are omitted from ``item_ids``; duplicate items count once.
    Rows are evaluated independently, so duplicate rows and rows without an ID each get a result. An empty benchmark
    produces no hits, and empty ``docs`` produce an empty result. Output columns replace input columns of the same name.
    """
    hits_col = temp_column_name()
    return with_struct_fields(
        _with_hits(docs, benchmark, rule or OverlapConfig(), block_bytes, hits_col),
        F.col(hits_col),
    ).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapConfig | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    hits_col = temp_column_name()
    docs_with_hits = _with_hits(
        docs, benchmark, rule or OverlapConfig(), block_bytes, hits_col
    )
    return docs_with_hits.where(~F.col(hits_col)["contaminated"]).drop(hits_col)
