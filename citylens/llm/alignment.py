"""Banded sequence alignment using insertion/deletion (indel) edit distance.

Each row of the longest common subsequence (LCS) table is stored as an integer bit vector, with a zero bit
wherever the LCS length increases (Hyyrö, "Bit-Parallel LCS-length Computation Revisited", 2004).
Only a band around the diagonal is kept.
"""

from collections.abc import Hashable, Sequence

_STRIP_ROWS = 512
_FIRST_BAND = 64


def banded_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], band_width: int
) -> int:
    """Return the exact indel distance if it is at most ``band_width``, otherwise some value above ``band_width``."""
    length_diff = len(right) - len(left)
    if abs(length_diff) > band_width:
        return len(left) + len(right)
    lower_width = (band_width - length_diff) // 2
    upper_width = (band_width + length_diff) // 2
    row_bits = col_start = col_end = prefix_lcs = 0
    for row_start in range(0, len(left), _STRIP_ROWS):
        strip = left[row_start : row_start + _STRIP_ROWS]
        shift = min(max(row_start - lower_width, 0), col_end) - col_start
        prefix_lcs += shift - (row_bits & ((1 << shift) - 1)).bit_count()
        col_start, overlap, col_end = (
            col_start + shift,
            col_end - col_start - shift,
            min(row_start + len(strip) + upper_width, len(right)),
        )
        band_mask = (1 << (col_end - col_start)) - 1
        row_bits = row_bits >> shift | band_mask >> overlap << overlap

        match_masks = dict.fromkeys(strip, 0)
        for column, symbol in enumerate(right[col_start:col_end]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << column
        for symbol in strip:
            if matched_bits := row_bits & match_masks[symbol]:
                row_bits = (
                    (row_bits + matched_bits) | (row_bits - matched_bits)
                ) & band_mask
    return (
        len(left)
        + len(right)
        - 2 * (prefix_lcs + col_end - col_start - row_bits.bit_count())
    )


def within_distance(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    max_distance: int,
    estimate: int = 0,
) -> bool:
    """Check whether the indel distance is at most ``max_distance``.

    The initial band is sized from ``estimate`` and widened as needed, so similar pairs are cheap to check.
    """
    band_width = min(max(2 * estimate, _FIRST_BAND), max_distance)
    while banded_distance(left, right, band_width) > max_distance:
        if band_width == max_distance:
            return False
        band_width = min(4 * band_width, max_distance)
    return True
