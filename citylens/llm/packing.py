"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

The algorithm follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First"
(2001): a piece goes into the fullest open bin that has room, and the fullest bin is closed when the open-bin
limit would be exceeded. Pieces are hash-partitioned into fixed-size shards, each packed independently.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from citylens.llm.frames import temp_column_name, partition_count
from citylens.operators.skew import join_lookup
from citylens.session import stage

OPEN_BINS = 4_096
SHARDS_PER_TASK = 4

_SHARD_SHIFT = 32

# Random variation alone will not put a shard, however small, this many pieces above twice its target size.
_SKEW_MARGIN = 100


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def best_fit(
    lengths: Iterable[int], capacity: int, open_bins: int
) -> Iterator[tuple[int, int]]:
    """Yield the zero-based bin id and the offset for each length, in input order.

    Bit f of ``free_space_mask`` is set while an open bin has remaining capacity f, so the best fit is the lowest
    set bit at or above the length, and the fullest bin is the lowest set bit overall.
    """
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = n_open = n_bins = 0

    def pop_bin(free_space: int) -> int:
        nonlocal free_space_mask, n_open
        bins = bins_by_free_space[free_space]
        if len(bins) == 1:
            free_space_mask ^= 1 << free_space
        n_open -= 1
        return bins.pop()

    for length in lengths:
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        if candidate_mask := free_space_mask >> length:
            free_space = length + _lowest_bit(candidate_mask)
            bin_id = pop_bin(free_space)
        else:
            if n_open == open_bins and length < capacity:
                pop_bin(_lowest_bit(free_space_mask))
            free_space, bin_id, n_bins = capacity, n_bins, n_bins + 1
        yield bin_id, capacity - free_space
        if free_space > length:
            bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
            free_space_mask |= 1 << (free_space - length)
            n_open += 1


def _assign_shards(
    staged: DataFrame, shard_col: str, n_shards: int, target_size: int
) -> DataFrame:
    """Add ``shard_col`` by hashing each piece's key. Shards skewed by duplicate keys are rehashed by file position."""
    size_col = temp_column_name()
    fallback_col = temp_column_name()
    shard_by_key = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_shards))
    shard_sizes = staged.groupBy(shard_by_key.alias(shard_col)).agg(
        F.count("*").alias(size_col)
    )
    skewed_shards = shard_sizes.filter(F.col(size_col) > 2 * target_size + _SKEW_MARGIN)
    if skewed_shards.isEmpty():
        return staged.withColumn(shard_col, shard_by_key)
    # Unlike a random salt, a row's position in its file is deterministic across task retries.
    metadata = staged.metadataColumn("_metadata")
    shard_by_position = F.pmod(
        F.xxhash64(metadata["file_name"], metadata["row_index"]), F.lit(n_shards)
    )
    flagged = join_lookup(
        staged.withColumns({shard_col: shard_by_key, fallback_col: shard_by_position}),
        skewed_shards,
        [shard_col],
        "left",
    )
    return flagged.withColumn(
        shard_col,
        F.when(F.isnull(size_col), F.col(shard_col)).otherwise(F.col(fallback_col)),
    ).drop(size_col, fallback_col)


def pack_pieces(
    pieces: DataFrame, capacity: int, open_bins: int = OPEN_BINS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows with ``doc_id``, ``piece`` and ``length``.

    Each shard has about twice ``open_bins`` pieces and packs them longest first, so short pieces can fill gaps in
    bins that are still open. Ties are broken by ``doc_id`` and ``piece``, so the layout is independent of input
    order and partitioning, unless duplicate pieces skew a shard: its pieces are then spread across all shards.

    Duplicate rows and rows with a null id are each packed. A null length is treated as zero, and a length above
    ``capacity`` is an error. Empty input produces empty output. Existing ``sequence_id`` and ``offset`` columns are
    replaced. All other columns are shuffled with their row, so drop the token ids first if only the layout is needed.
    """
    if open_bins < 1:
        raise ValueError("at least one bin must be open")
    pieces = stage(pieces.drop("sequence_id", "offset"))
    n_shards = max(-(-pieces.count() // (2 * open_bins)), 1)
    shard_col = temp_column_name()

    def pack_shard(rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            rows,
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")],
        )
        assignments = np.empty((len(rows), 2), np.int64)
        assignments[order] = list(
            best_fit(
                rows["length"].fill_null(0).take(order).to_pylist(), capacity, open_bins
            )
        )
        sequence_ids = (rows[shard_col][0].as_py() << _SHARD_SHIFT) + assignments[:, 0]
        with_sequence_ids = rows.drop_columns(shard_col).append_column(
            "sequence_id", [sequence_ids]
        )
        return with_sequence_ids.append_column("offset", [assignments[:, 1]])

    schema = StructType(
        [
            *pieces.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    sharded = _assign_shards(pieces, shard_col, n_shards, 2 * open_bins)
    n_partitions = partition_count(pieces.sparkSession, n_shards, SHARDS_PER_TASK)
    return (
        sharded.repartition(n_partitions, shard_col)
        .groupBy(shard_col)
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``length``, ``token_ids``, and per-piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
