"""Split texts into segments that can be suffix-sorted independently per key without missing duplicates.

A window is a substring of ``length`` bytes. Its key is the minimum hash of its ``gram``-byte substrings (a
minimizer), so equal windows have equal keys. A segment is a run of consecutive windows with the same key,
together with their bytes. In a segment table, ``rank``, ``block`` and ``start`` give the corpus position of
a segment's first window and define the sort order, earliest first.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from citylens.llm.arrays import (
    to_binary_array,
    batch_slices,
    run_start_mask,
    ranges_to_mask,
    find_equal_runs,
    starts_to_lengths,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    window_hashes,
)
from citylens.llm.suffix_array import build_suffix_arrays
from citylens.llm.words import concat_bytes

SEGMENT_FIELDS = {
    "key": "bigint",
    "rank": "bigint",
    "block": "int",
    "start": "int",
    "periodic": "boolean",
    "bytes": "binary",
}

# Batched suffix sorting takes one step per byte of its longest text, so keys with more segments are split.
MAX_SEGMENTS_PER_KEY = 8

_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**19
_GATHER_BATCH_SIZE = 2**21
_BYTE_HASHES = mix64(np.arange(256))
_SEGMENT_SORT_KEYS = [(name, "ascending") for name in ("key", "rank", "block", "start")]


@dataclass(frozen=True)
class Runs:
    """Runs of ``count`` windows from ``start`` sharing a ``key``. Only a ``periodic`` run can have internal duplicates."""

    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    periodic: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Runs":
        return Runs(
            self.start[index], self.count[index], self.key[index], self.periodic[index]
        )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def compute_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> Runs:
    """Group the windows of the texts in ``data`` into runs of at most ``length - gram + 1`` that share a minimizer."""
    grams_per_window = length - gram + 1
    is_window_start = ranges_to_mask(
        offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1]), len(data)
    )
    run_batches = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, bool),
        )
    ]
    for batch_start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        batch = data[batch_start : batch_start + _HASH_BATCH_SIZE + length - 1]
        gram_hashes = window_hashes(_BYTE_HASHES.take(batch), gram).view(np.int64)
        keys = _sliding_minimum(gram_hashes, grams_per_window)
        is_valid = is_window_start[batch_start : batch_start + len(keys)]
        is_run_start = run_start_mask(keys) | run_start_mask(is_valid)
        # Two windows in a run can only be equal if the key stays the same after its gram leaves the window.
        repeat_positions = np.flatnonzero(
            (gram_hashes[: len(keys) - 1] == keys[:-1]) & ~is_run_start[1:]
        )
        starts = np.flatnonzero(is_run_start)
        n_chunks = -(-starts_to_lengths(starts, len(keys)) // grams_per_window)
        starts = starts.repeat(n_chunks) + grams_per_window * concat_ranges(
            np.zeros_like(starts), n_chunks
        )
        counts = starts_to_lengths(starts, len(keys))
        periodic = np.searchsorted(
            repeat_positions, starts + counts - 1
        ) > np.searchsorted(repeat_positions, starts)
        run_batches.append(
            tuple(
                column[is_valid[starts]]
                for column in (starts + batch_start, counts, keys[starts], periodic)
            )
        )
    return Runs(*map(np.concatenate, zip(*run_batches, strict=True)))


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Gather the short, possibly overlapping slices ``data[start:start + size]`` into a binary array."""
    max_size = int(sizes.max(initial=1))
    windows = sliding_window_view(np.pad(data, (0, max_size)), max_size)
    prefix_masks = np.tri(max_size + 1, max_size, -1, bool)
    content = b"".join(
        windows[starts[batch]][prefix_masks[sizes[batch]]].data
        for batch in batch_slices(sizes, _GATHER_BATCH_SIZE)
    )
    return to_binary_array(lengths_to_offsets(sizes), content)


def build_segment_table(
    data: np.ndarray,
    runs: Runs,
    length: int,
    rank: np.ndarray,
    block: np.ndarray,
    start: np.ndarray,
) -> pa.Table:
    """Build the segment table for ``runs``, with corpus positions given by ``rank``, ``block`` and ``start``."""
    content = _gather(data, runs.start, runs.count + length - 1)
    columns = [
        runs.key,
        rank,
        block.astype(np.int32),
        start.astype(np.int32),
        runs.periodic,
        content,
    ]
    return pa.table(columns, names=list(SEGMENT_FIELDS))


def deduplicate_segments(segments: pa.Table) -> pa.Table:
    """Keep the first occurrence of each distinct segment, sorted by key and then corpus position."""
    order = pc.sort_indices(segments, _SEGMENT_SORT_KEYS).to_numpy()
    content_ids = (
        segments["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return segments.take(
        order[np.sort(np.unique(content_ids[order], return_index=True)[1])]
    )


def _segment_buffers(segments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = concat_bytes(segments["bytes"].combine_chunks())
    return np.frombuffer(data, np.uint8), offsets


def rekey_segments(segments: pa.Table, length: int, gram: int) -> pa.Table:
    """Rekey the same windows using longer grams. With ``gram == length``, the key is a hash of the whole window."""
    data, offsets = _segment_buffers(segments)
    runs = compute_minimizer_runs(data, offsets, length, gram)
    segment_indices = np.searchsorted(offsets, runs.start, "right") - 1
    rank, block, start = (
        segments[name].to_numpy()[segment_indices]
        for name in ("rank", "block", "start")
    )
    return deduplicate_segments(
        build_segment_table(
            data,
            runs,
            length,
            rank,
            block,
            start + runs.start - offsets[segment_indices],
        )
    )


def _window_locations(
    segments: pa.Table,
    segment_indices: np.ndarray,
    window_offset: np.ndarray | int,
    count: np.ndarray,
) -> pa.Table:
    start = segments["start"].to_numpy()[segment_indices] + window_offset
    block = segments["block"].to_numpy()[segment_indices]
    return pa.table(
        {
            "block": block,
            "start": start.astype(np.int32),
            "count": count.astype(np.int32),
        }
    )


def _find_first_by_suffix_array(segments: pa.Table, length: int) -> pa.Table:
    """Suffix-sort each key's segments so equal windows are adjacent, then take each group's minimum position."""
    data, offsets = _segment_buffers(segments)
    key_starts, _ = find_equal_runs(segments["key"].to_numpy())
    suffix_array = build_suffix_arrays(data, np.append(offsets[key_starts], len(data)))
    suffix_array = suffix_array[
        ranges_to_mask(offsets[:-1], offsets[1:] - length + 1, len(data))[suffix_array]
    ]
    windows = sliding_window_view(data, length)[suffix_array].view(f"S{length}").ravel()
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffix_array, find_equal_runs(windows)[0])] = True
    starts, ends = find_true_runs(is_first)
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    return _window_locations(
        segments, segment_indices, starts - offsets[segment_indices], ends - starts
    )


def find_first_occurrences(segments: pa.Table, length: int, gram: int) -> pa.Table:
    """Return the first occurrence of each distinct window, as runs with ``block``, ``start`` and ``count``."""
    segments = deduplicate_segments(segments)
    sizes = pc.binary_length(segments["bytes"]).to_numpy()
    key_starts, n_segments = find_equal_runs(segments["key"].to_numpy())
    is_unique = (n_segments == 1) & ~segments["periodic"].to_numpy()[key_starts]
    is_oversized = (n_segments > MAX_SEGMENTS_PER_KEY) & (gram < length)

    unique_rows = key_starts[is_unique]
    first_occurrences = [
        _window_locations(segments, unique_rows, 0, sizes[unique_rows] - length + 1)
    ]
    # Batch keys of similar size so that their suffix sorts finish in the same step.
    key_indices = np.flatnonzero(~is_unique & ~is_oversized)
    key_indices = key_indices[np.argsort(n_segments[key_indices], kind="stable")]
    for batch in batch_slices(
        np.add.reduceat(sizes, key_starts)[key_indices], _SORT_BATCH_SIZE
    ):
        rows = concat_ranges(
            key_starts[key_indices[batch]], n_segments[key_indices[batch]]
        )
        first_occurrences.append(
            _find_first_by_suffix_array(segments.take(rows), length)
        )
    if is_oversized.any():
        longer_gram = length - (length - gram) // 3
        first_occurrences.append(
            find_first_occurrences(
                rekey_segments(
                    segments.filter(is_oversized.repeat(n_segments)),
                    length,
                    longer_gram,
                ),
                length,
                longer_gram,
            )
        )
    return pa.concat_tables(first_occurrences)
