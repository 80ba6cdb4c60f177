"""Exact deduplication of long substrings, using a suffix array partitioned by content.

1. Hash-partition the documents into blocks and split them into keyed segments (see ``segments``).
2. Count the keys. A segment whose key occurs once in the corpus has no duplicates and is not shuffled.
3. Deduplicate the remaining segments within each block and shuffle them by key. Suffix arrays over each
   key's segments find the first occurrence of every distinct window.
4. Send those positions back to each block. Its other shared windows are duplicates, so remove their bytes.

Hashes are used only for partitioning; equality is checked on the bytes. Hot keys are replaced by a hash of the
whole window to avoid skew. The texts are shuffled once, and only their total size is collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from citylens.llm.arrays import (
    to_binary_array,
    to_list_array,
    ranges_to_mask,
    find_equal_runs,
    merge_ranges,
    lengths_to_offsets,
    segmented_sum,
    find_true_runs,
)
from citylens.llm.frames import document_rank, partition_count, text_or_empty
from citylens.llm.segments import (
    SEGMENT_FIELDS,
    Runs,
    rekey_segments,
    deduplicate_segments,
    find_first_occurrences,
    compute_minimizer_runs,
    build_segment_table,
)
from citylens.llm.words import concat_bytes

BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_TASK = 32

# A key is hot if its segment count exceeds both this fraction of its bucket and this absolute threshold.
HOT_KEY_FRACTION = 1 / 32
HOT_KEY_SEGMENTS = 1_000

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def _pack_by_address(addresses: np.ndarray, records: pa.Table) -> pa.Table:
    """Pack ``records`` into one row of list columns per ``address`` to reduce the number of shuffled rows."""
    order = np.argsort(addresses, kind="stable")
    starts, sizes = find_equal_runs(addresses[order])
    records, offsets = records.take(order), lengths_to_offsets(sizes)
    list_columns = {
        name: to_list_array(offsets, records[name].combine_chunks())
        for name in records.column_names
    }
    return pa.table(
        {"address": addresses[order][starts].astype(np.int32), **list_columns}
    )


def _packed_schema(fields: Mapping[str, str]) -> str:
    return ", ".join(
        [
            "address int",
            *(f"{name} array<{data_type}>" for name, data_type in fields.items()),
        ]
    )


def _unpack_column(packed: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(packed[name]).to_numpy()


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set, pa.int64())).to_numpy(
        zero_copy_only=False
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    """Stages of the duplicate search. Each processes one block of documents or one bucket of keys."""

    length: int
    gram: int
    n_buckets: int
    hot_segments: int

    def _read(self, docs: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, Runs]:
        """Return the sorted block with its bytes, offsets and runs. The order is deterministic across task attempts."""
        docs = docs.sort_by([("rank", "ascending"), ("bytes", "ascending")])
        buffer, offsets = concat_bytes(docs["bytes"].combine_chunks())
        data = np.frombuffer(buffer, np.uint8)
        return (
            docs,
            data,
            offsets,
            compute_minimizer_runs(data, offsets, self.length, self.gram),
        )

    def count_keys(self, docs: pa.Table) -> pa.Table:
        runs = self._read(docs)[-1]
        keys, counts = np.unique(
            np.concatenate([runs.key, runs.key[runs.periodic]]), return_counts=True
        )
        packed_counts = _pack_by_address(
            keys % self.n_buckets,
            pa.table({"key": keys, "count": counts.astype(np.int32)}),
        )
        return packed_counts.append_column(
            "sender", pa.repeat(docs["address"][0], len(packed_counts))
        )

    def report_shared_keys(self, packed_counts: pa.Table) -> pa.Table:
        keys = _unpack_column(packed_counts, "key")
        counts = _unpack_column(packed_counts, "count")
        source_blocks = (
            packed_counts["sender"]
            .to_numpy()
            .repeat(pc.list_value_length(packed_counts["key"]).to_numpy())
        )
        key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(key_ids, counts)[key_ids]
        is_hot = totals > max(self.hot_segments, HOT_KEY_FRACTION * counts.sum())
        return _pack_by_address(
            source_blocks[totals > 1],
            pa.table({"key": keys, "hot": is_hot}).filter(totals > 1),
        )

    def send_segments(self, docs: pa.Table, shared_keys: pa.Table) -> pa.Table:
        docs, data, offsets, runs = self._read(docs)
        keys = _unpack_column(shared_keys, "key")
        runs = runs[_is_in(runs.key, keys)]
        doc_indices = np.searchsorted(offsets, runs.start, "right") - 1
        rank = docs["rank"].to_numpy()[doc_indices]
        block = docs["address"].to_numpy()[doc_indices]
        segments = deduplicate_segments(
            build_segment_table(data, runs, self.length, rank, block, runs.start)
        )
        is_hot = _is_in(
            segments["key"].to_numpy(), keys[_unpack_column(shared_keys, "hot")]
        )
        if is_hot.any():
            segments = pa.concat_tables(
                [
                    segments.filter(~is_hot),
                    rekey_segments(segments.filter(is_hot), self.length, self.length),
                ]
            )
        return _pack_by_address(segments["key"].to_numpy() % self.n_buckets, segments)

    def report_first_windows(self, packed_segments: pa.Table) -> pa.Table:
        segments = pa.table(
            {name: pc.list_flatten(packed_segments[name]) for name in SEGMENT_FIELDS}
        )
        first_occurrences = find_first_occurrences(segments, self.length, self.gram)
        return _pack_by_address(
            first_occurrences["block"].to_numpy(),
            first_occurrences.drop_columns("block"),
        )

    def remove_repeats(self, docs: pa.Table, search_results: pa.Table) -> pa.Table:
        docs, data, offsets, runs = self._read(docs)
        runs = runs[_is_in(runs.key, _unpack_column(search_results, "key"))]
        first_starts = _unpack_column(search_results, "start")
        is_first = ranges_to_mask(
            first_starts,
            first_starts + _unpack_column(search_results, "count"),
            len(data),
        )
        starts, ends = find_true_runs(
            ranges_to_mask(runs.start, runs.start + runs.count, len(data)) & ~is_first
        )
        ends = ends + self.length - 1
        kept_bytes = data[~ranges_to_mask(starts, ends, len(data))]

        # Pad each document by one position so that spans from adjacent documents are not merged.
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        padded_offsets = offsets + np.arange(len(offsets))
        starts, ends = merge_ranges(starts + doc_indices, ends + doc_indices)
        span_offsets = np.searchsorted(starts, padded_offsets)
        doc_starts = padded_offsets[:-1].repeat(np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        texts = to_binary_array(
            lengths_to_offsets(
                np.diff(offsets) - segmented_sum(ends - starts, span_offsets)
            ),
            kept_bytes,
        )
        columns = [
            docs["doc_id"],
            np.diff(offsets),
            to_list_array(span_offsets, spans),
            texts,
        ]
        return pa.table(columns, names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 100,
    block_bytes: int = BLOCK_BYTES,
    hot_segments: int = HOT_KEY_SEGMENTS,
) -> DataFrame:
    """Remove every UTF-8 byte of ``text`` covered by a ``length``-byte substring that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same document. Substrings
    never span documents and are matched against the original input. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``removed`` (maximal byte ranges) and ``kept`` (the remaining bytes; a removal may split a
    character). Other input columns are ignored. ``block_bytes`` and ``hot_segments`` affect only partitioning.

    Null texts are treated as empty. Long texts are never split, so their block grows to fit. Null ids sort
    last. Rows with the same id are ordered deterministically, so one row among duplicates keeps its text.
    Empty input gives empty output.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    spark = docs.sparkSession
    total_bytes = (
        docs.agg(F.sum(F.octet_length(text_or_empty()) + length)).first()[0] or 0
    )
    n_blocks = max(
        -(-total_bytes // block_bytes), spark.sparkContext.defaultParallelism
    )
    n_partitions = partition_count(spark, n_blocks, BLOCKS_PER_TASK)
    search = _DuplicateSearch(length, max(length // 2, 1), n_blocks, hot_segments)

    def group_by_address(df: DataFrame) -> GroupedData:
        return (
            df.repartition(n_partitions, "address").toDF(*df.columns).groupBy("address")
        )

    blocks = docs.select(
        F.pmod(F.xxhash64(document_rank()), F.lit(n_blocks))
        .cast("int")
        .alias("address"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        document_rank().alias("rank"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    key_counts = group_by_address(blocks).applyInArrow(
        lambda block: search.count_keys(block),
        _packed_schema({"key": "bigint", "count": "int"}) + ", sender int",
    )
    shared_keys = group_by_address(key_counts).applyInArrow(
        lambda bucket: search.report_shared_keys(bucket),
        _packed_schema({"key": "bigint", "hot": "boolean"}),
    )
    segments = (
        group_by_address(blocks)
        .cogroup(group_by_address(shared_keys))
        .applyInArrow(
            lambda block, keys: search.send_segments(block, keys),
            _packed_schema(SEGMENT_FIELDS),
        )
    )
    first_occurrences = group_by_address(segments).applyInArrow(
        lambda bucket: search.report_first_windows(bucket),
        _packed_schema({"start": "int", "count": "int"}),
    )
    return (
        group_by_address(blocks)
        .cogroup(
            group_by_address(
                shared_keys.unionByName(first_occurrences, allowMissingColumns=True)
            )
        )
        .applyInArrow(
            lambda block, search_results: search.remove_repeats(block, search_results),
            _RESULT_SCHEMA,
        )
    )
