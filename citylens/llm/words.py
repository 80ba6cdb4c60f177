"""Split a batch of texts into dictionary-encoded words without creating a Python object per word."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citylens.llm.arrays import (
    batch_slices,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

# Byte sets used as word separators.
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Tasks process texts in slices of roughly this size to bound the memory used by temporary arrays.
SLICE_BYTES = 2 * 2**20

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: the words of text ``t`` are ``vocabulary[ids[offsets[t]:offsets[t + 1]]]``."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def places_in(self, word_list: pa.Array) -> np.ndarray:
        """Return the index of each word in ``word_list``, or -1 if it is absent."""
        return (
            pc.index_in(self.vocabulary, value_set=word_list)
            .fill_null(-1)
            .to_numpy()[self.ids]
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every sliding window of ``size`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of whole texts, replacing nulls with empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    if len(texts) == 0:
        yield texts
    for batch_slice in batch_slices(pc.binary_length(texts).to_numpy(), target_bytes):
        yield texts[batch_slice]


def concat_bytes(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the bytes and offsets. Texts must be non-null."""
    encoded = texts.cast(pa.large_binary())
    offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + len(terminator))
    return terminator.join([*encoded.to_numpy(zero_copy_only=False), b""]), offsets


def bytes_isin(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, *, lower: bool = False
) -> TokenizedTexts:
    """Split texts into non-empty words on the ASCII ``separators``; ``lower`` lowercases A-Z only."""
    data, text_offsets = concat_bytes(texts, separators[:1])
    starts, ends = find_true_runs(~bytes_isin(data, separators))
    word_bytes = data.translate(_LOWER_CASE if lower else None, separators)
    word_offsets = lengths_to_offsets(ends - starts).astype(np.int32)
    encoded = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
