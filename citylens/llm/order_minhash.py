"""Near-duplicate classes by Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) and banded alignment.

A text is a sequence of word shingles, each labelled with its number of previous occurrences. A sketch samples a few
of them by minimum hash and records them in text order, so two sketches match only if both the shingles and their
order match. Texts with any matching sketch are candidates. They are linked if an alignment of their shingles has a
high enough fraction of matches: for texts in the same order, this equals their weighted Jaccard similarity.

All candidate pairs are resolved without being materialised. Exact duplicates are merged first. Each bucket's members
are then aligned with its leader (lowest node id), which resolves groups of true near-duplicates in linear time. Only
buckets that still contain several classes are compared further, in tiles of bounded size and never within a class.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.llm.alignment import within_distance
from citylens.llm.arrays import (
    to_list_array,
    find_equal_runs,
    mix64,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    duplicate_indices,
    window_hashes,
)
from citylens.llm.frames import document_rank, temp_column_name, limit_arrow_batch_size
from citylens.llm.words import concat_bytes, split_words, iter_text_slices
from citylens.operators.components import connected_components
from citylens.operators.skew import join_lookup, join_materialised_lookup
from citylens.session import materialise, stage

# Approximate size limits for one side of a tile, in texts and in words. Whichever is reached first applies.
TILE_TEXTS = 256
TILE_WORDS = 500_000

_HASH_BATCH_SIZE = 2**17
_BITMAP_BITS_PER_SHINGLE = 8
_LEFT, _RIGHT, _BOTH = 1, 2, 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: ``shingle`` words per shingle, and the minimum similarity ``threshold`` for a link.

    Each of the ``sketches`` sketches samples ``draws`` shingles. Every sample uses its own hash function, so even for
    very short texts the false negative rate at similarity s is (1 - s**draws)**sketches: 0.006% at the defaults.
    """

    shingle: int = 5
    threshold: float = 0.8
    sketches: int = 32
    draws: int = 6

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie in (0, 1]")


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[words.ids],
        words.offsets,
    )


def _shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle hashes, occurrence-labelled hashes and offsets. A text under ``size`` words is one shingle."""
    padded = np.insert(word_hashes, offsets[1:].repeat(size), 0)
    counts = np.maximum(np.diff(offsets) - size + 1, 1)
    hashes = window_hashes(mix64(padded), size)[
        concat_ranges(offsets[:-1] + size * np.arange(len(counts)), counts)
    ]
    per_text_keys = hashes + sequence_indices(lengths_to_offsets(counts)).view(
        np.uint64
    )
    duplicates = duplicate_indices(per_text_keys)
    duplicates = duplicates[np.argsort(per_text_keys[duplicates], kind="stable")]
    _, n_occurrences = find_equal_runs(per_text_keys[duplicates])
    labelled = hashes.copy()
    labelled[duplicates] += concat_ranges(
        np.zeros_like(n_occurrences), n_occurrences
    ).view(np.uint64)
    return hashes, mix64(labelled), lengths_to_offsets(counts)


def sketch_texts(texts: pa.Array, config: SimilarityConfig) -> pa.StructArray:
    """For each non-null text, compute a ``digest`` of its words, ``n_words`` and LSH ``buckets`` (one per sketch)."""
    word_hashes, word_offsets = _word_hashes(texts)
    hashes, labelled, offsets = _shingles(word_hashes, word_offsets, config.shingle)
    labelled = labelled.astype(np.uint32)
    multipliers = mix64(np.arange(config.sketches * config.draws)).astype(np.uint32)[
        :, None
    ] | np.uint32(1)
    min_positions = np.empty((len(texts), len(multipliers)), np.int64)
    for row, (start, end) in zip(
        min_positions, itertools.pairwise(offsets.tolist()), strict=True
    ):
        step = max(_HASH_BATCH_SIZE // (end - start), 1)
        for i in range(0, len(multipliers), step):
            row[i : i + step] = (
                multipliers[i : i + step] * labelled[start:end]
            ).argmin(axis=1)
    sorted_positions = np.sort(
        (min_positions + offsets[:-1, None]).reshape(-1, config.draws), axis=1
    )
    buckets = np.tile(np.arange(config.sketches), len(texts))
    for positions in sorted_positions.T:
        buckets = mix64(buckets) ^ hashes[positions]
    digests = [
        xxhash.xxh3_128_digest(word_hashes[start:end])
        for start, end in itertools.pairwise(word_offsets)
    ]
    bucket_lists = to_list_array(
        np.arange(len(texts) + 1) * config.sketches, buckets.view(np.int64)
    )
    columns = [pa.array(digests, pa.binary()), np.diff(word_offsets), bucket_lists]
    return pa.StructArray.from_arrays(columns, ["digest", "n_words", "buckets"])


def _encode_words(texts: pa.Array) -> pa.Array:
    """Encode each text as 32-bit word hashes, which suffice for alignment and are smaller than the text."""
    encoded = []
    for word_hashes, offsets in map(_word_hashes, iter_text_slices(texts)):
        encoded += (
            word_hashes[start:end].astype(np.uint32).tobytes()
            for start, end in itertools.pairwise(offsets)
        )
    return pa.array(encoded, pa.binary())


def _link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the similarity edges between the classes of a tile's left and right texts."""
    data, byte_offsets = concat_bytes(tile["words"].combine_chunks())
    hashes, labelled, offsets = _shingles(
        np.frombuffer(data, np.uint32), byte_offsets // 4, config.shingle
    )
    lengths = np.diff(offsets)
    classes = tile["class_id"].to_numpy().copy()
    sides = tile["side"].to_numpy()
    # Each labelled shingle flips one bit, so the Hamming distance of two bitmaps is a lower bound on edit distance.
    width = _BITMAP_BITS_PER_SHINGLE * len(hashes) // (64 * len(tile)) + 1
    bitmaps = np.zeros((len(tile), width), np.uint64)
    flat_indices = (
        sequence_indices(offsets) * width
        + (labelled >> np.uint64(6)).view(np.int64) % width
    )
    np.bitwise_xor.at(
        bitmaps.ravel(), flat_indices, np.uint64(1) << (labelled & np.uint64(63))
    )

    edges = []
    right_rows = np.flatnonzero(sides & _RIGHT)
    edits_per_shingle = (1 - config.threshold) / (1 + config.threshold)
    for left in np.flatnonzero(sides & _LEFT):
        candidates = right_rows[
            (classes[right_rows] != classes[left])
            & ((right_rows > left) | (sides[left] != _BOTH))
        ]
        max_edits = (
            edits_per_shingle * (lengths[candidates] + lengths[left]) + 1e-9
        ).astype(np.int64)
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[left]).sum(
            axis=1, dtype=np.int64
        )
        min_edits = np.maximum(
            hamming_distances, np.abs(lengths[candidates] - lengths[left])
        )
        for right, max_distance, lower_bound in np.column_stack(
            [candidates, max_edits, min_edits]
        )[min_edits <= max_edits].tolist():
            sequences = (
                hashes[offsets[row] : offsets[row + 1]].tolist()
                for row in (left, right)
            )
            if classes[right] != classes[left] and within_distance(
                *sequences, max_distance, lower_bound
            ):
                edges.append((classes[left], classes[right]))
                classes[classes == max(edges[-1])] = min(edges[-1])
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "component"]
    )


def _find_similarity_edges(
    tiles: DataFrame, sequences: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges by aligning the texts in each ``tile``, given as rows with ``side``, ``node`` and ``class_id``."""
    grouped_tiles = (
        join_materialised_lookup(tiles, sequences, ["node"])
        .select("tile", "side", "class_id", "words")
        .groupBy("tile")
    )
    return grouped_tiles.applyInArrow(
        lambda tile: _link_tile(tile, config), "node bigint, component bigint"
    )


def _chunk_count(n_texts: Column, n_words: Column, tile_texts: int) -> Column:
    return F.least(
        F.ceil(F.greatest(n_texts / tile_texts, n_words / TILE_WORDS)), n_texts
    )


def _chunk_id(n_chunks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_chunks_col))


def _leader_tiles(members: DataFrame, tile_texts: int) -> DataFrame:
    """Build tiles that compare each bucket's leader with its other members."""
    non_leaders = (
        members.filter("node <> leader").select("leader", "node", "n_words").distinct()
    )
    n_chunks = _chunk_count(F.count("*"), F.sum("n_words"), tile_texts)
    chunk_counts = materialise(non_leaders.groupBy("leader").agg(n_chunks.alias("n")))
    left = chunk_counts.selectExpr(
        "leader", "explode(sequence(0, n - 1)) AS part", "leader AS node"
    )
    right = join_materialised_lookup(non_leaders, chunk_counts, ["leader"]).select(
        "leader", _chunk_id("n").alias("part"), "node"
    )
    tile_rows = left.withColumn("side", F.lit(_LEFT)).unionByName(
        right.withColumn("side", F.lit(_RIGHT))
    )
    return tile_rows.select(
        F.struct("leader", "part").alias("tile"),
        "side",
        "node",
        F.col("node").alias("class_id"),
    )


def _remaining_tiles(
    members: DataFrame, classes: DataFrame, tile_texts: int
) -> DataFrame:
    """Build tiles covering each bucket's non-leader pairs, except pairs within its largest class."""
    non_leaders = members.filter("node <> leader").join(classes, "node", "left")
    non_leaders = non_leaders.withColumn("class_id", F.coalesce("component", "node"))
    class_sizes = non_leaders.groupBy("bucket", "class_id").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    largest = F.max(F.struct("n", "words", "class_id"))
    chunk_counts = class_sizes.groupBy("bucket").agg(
        largest["class_id"].alias("settled_class"),
        _chunk_count(largest["n"], largest["words"], tile_texts).alias("n_settled"),
        _chunk_count(
            F.sum("n") - largest["n"], F.sum("words") - largest["words"], tile_texts
        ).alias("n_open"),
    )
    # Chunks outside the largest class ("open") are numbered first and paired with every chunk.
    # Chunks of the largest class ("settled") are paired only with open chunks.
    in_largest_class = F.col("class_id") == F.col("settled_class")
    chunk_id = F.when(
        in_largest_class, F.col("n_open") + _chunk_id("n_settled")
    ).otherwise(_chunk_id("n_open"))
    n_pairs = F.col("n_open") + F.when(in_largest_class, 0).otherwise(
        F.col("n_settled")
    )
    unresolved = join_lookup(non_leaders, chunk_counts.filter("n_open > 0"), ["bucket"])
    chunk_pairs = unresolved.withColumn("own", chunk_id).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_pairs - 1))
    )
    tile = F.struct(
        "bucket",
        F.least("own", "other").alias("left"),
        F.greatest("own", "other").alias("right"),
    )
    side = (
        F.when(F.col("own") < F.col("other"), _LEFT)
        .when(F.col("own") > F.col("other"), _RIGHT)
        .otherwise(_BOTH)
    )
    return chunk_pairs.select(
        tile.alias("tile"), side.alias("side"), "node", "class_id"
    )


def _assign_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Return ``doc_id``, ``rank`` and ``class_id`` for every input row."""

    @F.arrow_udf("digest binary, n_words bigint, buckets array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_texts(text_slice, config) for text_slice in iter_text_slices(texts)]
        )

    limit_arrow_batch_size(docs.sparkSession)
    ranked = docs.select("doc_id", document_rank().alias("rank"), "text")
    sketches = stage(
        ranked.withColumn("sketch", sketch("text")).select("doc_id", "rank", "sketch.*")
    )
    exact_duplicates = (
        sketches.groupBy("digest")
        .agg(F.min("rank").alias("node"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    texts = join_lookup(
        sketches, exact_duplicates.drop("n"), ["digest"], "left"
    ).withColumn("node", F.coalesce("node", "rank"))

    entries = texts.filter("node = rank").select(
        "node", "n_words", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    members = stage(
        join_lookup(
            entries, buckets.filter("leader < last").drop("last"), ["bucket"]
        ).distinct()
    )
    candidates = join_lookup(
        ranked.withColumnRenamed("rank", "node"),
        members.select("node").distinct(),
        ["node"],
    )
    sequences = stage(
        candidates.select(
            "node", F.arrow_udf(_encode_words, "binary")("text").alias("words")
        ).distinct()
    )

    initial_classes = connected_components(
        _find_similarity_edges(_leader_tiles(members, tile_texts), sequences, config),
        "node",
        "component",
    )
    remaining_edges = _find_similarity_edges(
        _remaining_tiles(members, initial_classes, tile_texts), sequences, config
    )
    classes = connected_components(
        initial_classes.unionByName(remaining_edges), "node", "component"
    )
    classified = join_materialised_lookup(texts, classes, ["node"], "left")
    return classified.select(
        "doc_id", "rank", F.coalesce("component", "node").alias("class_id")
    )


def find_near_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig | None = None,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and a ``representative`` flag for each input row.

    A class is a connected component of the similarity graph. Its smallest document id is both the class id and
    the representative. Text is tokenized on ASCII whitespace, with A-Z lowercased, and is never truncated.
    Null, empty and blank texts form one class. A row with a null id gets a large id derived from its text. Rows
    that share an id are treated as one document, linked through any of their texts. Empty input produces empty
    output, and other input columns are ignored. ``tile_texts`` sets the tile size and does not affect the result.
    """
    classified = _assign_duplicate_classes(
        docs, config or SimilarityConfig(), tile_texts
    )
    return classified.select(
        "doc_id",
        "class_id",
        (F.col("rank") == F.col("class_id")).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig | None = None,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Keep only each class's representative row, unchanged. If rows share that id, keep the first by ``text``."""
    rank_col = temp_column_name()
    status_col = temp_column_name()
    classified = _assign_duplicate_classes(
        docs, config or SimilarityConfig(), tile_texts
    )
    status = F.when(F.max("class_id") < F.col("rank"), "dropped").when(
        F.count("*") > 1, "repeated"
    )
    statuses = materialise(
        classified.groupBy("rank")
        .agg(status.alias(status_col))
        .dropna()
        .withColumnRenamed("rank", rank_col)
    )
    flagged = join_materialised_lookup(
        docs.withColumn(rank_col, document_rank()), statuses, [rank_col], "left"
    )
    deduplicated = flagged.filter(F.isnull(status_col)).drop(status_col)
    has_duplicate_id = F.col(status_col) == "repeated"
    if not statuses.filter(has_duplicate_id).isEmpty():
        row_number = F.row_number().over(Window.partitionBy(rank_col).orderBy("text"))
        deduplicated = deduplicated.union(
            flagged.filter(has_duplicate_id)
            .withColumn(status_col, row_number)
            .filter(F.col(status_col) == 1)
            .drop(status_col)
        )
    return deduplicated.drop(rank_col)
