"""Tokenize texts with a pretrained tokenizer and split the token ids into pieces that fit the sequence length."""

import itertools
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citylens.llm.arrays import (
    to_binary_array,
    to_list_array,
    batch_slices,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    segmented_sum,
)
from citylens.llm.frames import limit_arrow_batch_size
from citylens.llm.words import bytes_isin, concat_bytes, split_words, iter_text_slices
from citylens.session import estimate_size_bytes

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

# A task clears its word cache once the cached words and their token ids exceed this size.
MAX_REMEMBERED_BYTES = 48 * 2**20

# The word cache pays off in long tasks, so small partitions are coalesced to roughly this stored size.
TASK_BYTES = 128 * 2**20

_ENCODE_BATCH_SIZE = 2**16
_WORDS_PER_TEXT = 100
_SLICE_BYTES = 4 * 2**20
_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text by calling the tokenizer directly."""
    ids, lengths = [np.empty(0, TOKEN_DTYPE)], []
    for batch_slice in batch_slices(
        pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_SIZE
    ):
        strings = texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
        encoded = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        ids.append(np.fromiter(itertools.chain.from_iterable(encoded), TOKEN_DTYPE))
        lengths += map(len, encoded)
    return to_list_array(
        lengths_to_offsets(np.array(lengths, np.int64)), np.concatenate(ids)
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and a following full stop or comma to reduce the number of distinct words."""
    joined, offsets = concat_bytes(texts, b" ")
    data = np.frombuffer(joined, np.uint8)
    punct_positions = np.flatnonzero(bytes_isin(joined, b".,"))
    punct_positions = punct_positions[
        bytes_isin(data[punct_positions - 1].tobytes(), string.ascii_letters.encode())
    ]
    return to_binary_array(
        offsets + np.searchsorted(punct_positions, offsets),
        np.insert(data, punct_positions, ord(" ")),
    )


class _CachedWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = _encode(self._tokenizer, self._words)

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        """Join alphabetic words into longer texts for faster encoding, then split the ids at end-of-word tokens."""
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        ids = _encode(
            self._tokenizer, pc.binary_join(to_list_array(bounds, words), " ")
        ).flatten()
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return (
            to_list_array(np.append(0, word_ends), ids)
            if len(word_ends) == len(words)
            else _encode(self._tokenizer, words)
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        words = split_words(_separate_punctuation(texts))
        vocab_indices = (
            pc.index_in(self._words, value_set=words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1, np.int32)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
        alpha_misses = np.flatnonzero((cache_indices < 0) & is_alpha)
        other_misses = np.flatnonzero((cache_indices < 0) & ~is_alpha)
        cache_indices[np.append(alpha_misses, other_misses)] = len(
            self._words
        ) + np.arange(len(alpha_misses) + len(other_misses))
        alpha_misses = words.vocabulary.take(alpha_misses)
        other_misses = words.vocabulary.take(other_misses)
        self._words = pa.concat_arrays([self._words, alpha_misses, other_misses])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_letters(alpha_misses),
                _encode(self._tokenizer, other_misses),
            ]
        )
        ids_per_word = self._ids.take(cache_indices).take(words.ids)
        return to_list_array(
            lengths_to_offsets(
                segmented_sum(ids_per_word.value_lengths().to_numpy(), words.offsets)
            ),
            ids_per_word.flatten(),
        )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, max_length: int
) -> pa.RecordBatch:
    ids = np.insert(
        encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
    ).astype(TOKEN_DTYPE, copy=False)
    doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    n_pieces = -(-doc_lengths // max_length)
    doc_indices = sequence_indices(lengths_to_offsets(n_pieces))
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    token_bytes = to_binary_array(
        lengths_to_offsets(piece_lengths * TOKEN_DTYPE.itemsize), ids
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * max_length,
        piece_lengths,
        token_bytes,
    ]
    return pa.record_batch(
        columns, names=["doc_id", "piece", "start", "length", "token_ids"]
    )


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_length: int,
    *,
    eos_id: int = 0,
    by_word: bool = False
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of ``max_length`` tokens (the last may be shorter).

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (see ``TOKEN_DTYPE``). Other input columns are ignored. ``tokenizer_file`` is a ``tokenizers``
    JSON file and is only needed on the driver. ``by_word`` produces the same ids several times faster, provided the
    tokenizer drops whitespace and never merges across it or between a letter and a following full stop or comma.

    A null or empty text yields one piece containing only ``eos_id``. Rows are processed independently, so duplicate
    rows and rows with a null id each produce their own pieces. Empty input returns an empty DataFrame.
    """
    if max_length < 1:
        raise ValueError("capacity must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    driver_tokenizer = Tokenizer.from_file(str(tokenizer_file))
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(driver_tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads: a task has one core, and each thread would retain memory after the task ends.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = broadcast_tokenizer.value
        encode = (
            _CachedWordEncoder(tokenizer)
            if by_word
            else lambda texts: _encode(tokenizer, texts)
        )
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    encode(texts),
                    eos_id,
                    max_length,
                )
                row_offset += len(texts)
            # The word cache reallocates its buffers as it grows, and neither allocator releases the old ones on its own.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    if by_word:
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        docs = docs.coalesce(
            min(max(estimate_size_bytes(docs) // TASK_BYTES, parallelism), 2**31 - 1)
        )
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text"
    ).mapInArrow(tokenize_partition, _PIECE_SCHEMA)
