"""NumPy helpers for ragged arrays: many short sequences concatenated into one array, delimited by ``offsets``."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    indices = (starts - (lengths.cumsum() - lengths)).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and every value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of equal values."""
    starts = run_start_mask(values).nonzero()[0]
    return starts, starts_to_lengths(starts, len(values))


def starts_to_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    """Convert start offsets to sequence lengths. The last sequence extends to ``end``."""
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:]
    ends[-1:] = end
    return ends - starts


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges ``[start, end)`` into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range ``[start, end)``."""
    edges = np.column_stack(merge_ranges(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``target_size`` by at most the size of its last item."""
    starts, _ = find_equal_runs(lengths_to_offsets(sizes)[:-1] // target_size)
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(sizes)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    hashes ^= hashes >> np.uint64(30)
    hashes *= _MIX_FIRST
    hashes ^= hashes >> np.uint64(27)
    hashes *= _MIX_SECOND
    hashes ^= hashes >> np.uint64(31)
    return hashes


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``size`` hashes in O(log size) passes."""
    width = 1
    while width < size:
        step = min(width, size - width)
        combined = hashes[:-step] * mix64(np.array([width]))[0]
        combined += hashes[step:]
        combined ^= combined >> np.uint64(29)
        hashes, width = combined, width + step
    return hashes


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all values that occur more than once."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    return np.sort(order[~(is_run_start & np.roll(is_run_start, -1))])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(
    byte_offsets: np.ndarray, data: np.ndarray | bytes
) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)
