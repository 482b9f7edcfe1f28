"""Pack documents into training sequences using best-fit bin packing in bulk-synchronous rounds.

Only documents longer than a sequence are split. Each round then assigns many pieces at once to gaps, the
free space left in sequences:

1. Open only as many new sequences as the longer pending pieces provably need beyond the existing gaps.
2. Range-partition and sort pieces and gaps together by descending size.
3. Sweep in that order, pushing gaps onto a stack. Each piece pops the top one: its successor, the smallest
   free gap that fits it. The stack is implicit: each partition tracks only its height, and a piece is matched
   to the last gap pushed at its level. Pieces with the same successor get it and the next best gaps by rank.
4. Shrink each gap by the pieces assigned to it. Unmatched pieces carry over to the next round.

A gap that fits several of the longest pending pieces provides that many slots, so the number of rounds
scales with the logarithm of the capacity rather than the pieces per sequence. A level has at most one gap
and one piece of each size, so no group is larger than twice the capacity, however skewed the sizes are.
"""

import json
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    explode,
    floor,
    from_json,
    greatest,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from bellsift.llm.arrays import (
    build_binary_array,
    sizes_to_bounds,
    split_batches,
    expand_ranges,
)
from bellsift.llm.corpus import temporary_table, select_texts
from bellsift.llm.tokenization import CachingEncoder, Tokenizer, make_encoder_getter
from bellsift.operators.frames import union_by_name, unique_column_name
from bellsift.runtime.workspace import materialize

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 6 << 20
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SWEEP_SCHEMA = (
    "size bigint, is_piece boolean, id bigint, step bigint, range int, height bigint"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of `capacity` tokens. The last may be shorter.

    Returns `doc_id`, the 0-based `piece` index, its `start` offset in the document, its `length`, and its
    token `ids` as little-endian unsigned 32-bit integers.

    Every input row produces its own pieces, including duplicates and rows with a null id. A null or empty text
    yields only `end_id`. Long texts are not truncated, empty input returns an empty DataFrame, and other columns
    are ignored.
    """
    _validate_capacity(capacity)
    get_encoder = make_encoder_getter(docs.sparkSession, tokenizer)
    return select_texts(docs).mapInArrow(
        partial(_tokenize_and_split_batches, get_encoder, capacity, end_id),
        _PIECES_SCHEMA,
    )


def _tokenize_and_split_batches(
    encoder: Callable[[], CachingEncoder],
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        ids, bounds = encoder().encode(chunk["text"])
        terminated_ids = np.insert(ids.astype(ID_TYPE), bounds[1:], end_id)
        doc_lengths = np.diff(bounds) + 1
        doc_idx, piece_idx = expand_ranges(0, -(-doc_lengths // capacity))
        piece_lengths = np.minimum(
            doc_lengths[doc_idx] - piece_idx * capacity, capacity
        )
        columns = {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "ids": build_binary_array(
                terminated_ids.view(np.uint8),
                sizes_to_bounds(piece_lengths) * ID_TYPE.itemsize,
            ),
        }
        yield pa.record_batch(columns)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` based on its `length`. Pieces in a sequence are contiguous.

    Existing columns with those two names are overwritten; all others pass through. Equal lengths and duplicate
    rows get no special handling. Both columns are null if the length is null or not between 1 and `capacity`.
    Empty input returns an empty DataFrame.
    """
    _validate_capacity(capacity)
    id_col = unique_column_name(pieces, "item")
    keyed_df = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        )
    )
    null_bigint = lit(None).cast("bigint")
    pending_df = keyed_df.where(col("length").between(1, capacity)).select(
        col("length").cast("bigint").alias("size"),
        lit(True).alias("is_piece"),
        col(id_col).alias("id"),
    )
    assigned_dfs = [
        pending_df.withColumns(
            {"sequence_id": null_bigint, "offset": null_bigint}
        ).limit(0)
    ]
    assigned_dfs += _run_packing_rounds(pending_df, capacity)
    return keyed_df.join(
        union_by_name(assigned_dfs).select(
            col("id").alias(id_col), "sequence_id", "offset"
        ),
        id_col,
        "left",
    ).drop(id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`, with its token `ids` and `pieces` metadata for attention masks."""
    members = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("members")
    sequences_df = (
        packed_pieces.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(members)
    )
    ids = aggregate(
        "members.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
    )
    pieces = transform("members", lambda member: member.dropFields("ids"))
    return sequences_df.select("sequence_id", ids.alias("ids"), pieces.alias("pieces"))


def _validate_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")


def _run_packing_rounds(state: DataFrame, capacity: int) -> Iterator[DataFrame]:
    """Yield the pieces assigned in each round. `state` holds the `size` and `id` of pending pieces and of gaps."""
    spark, n_sequences = state.sparkSession, 0
    while True:
        gap_counts, piece_counts = counts = np.zeros((2, capacity + 1), np.int64)
        for is_piece, size, count in (
            state.groupBy("is_piece", "size").count().collect()
        ):
            counts[int(is_piece), size] = count
        if not piece_counts.any():
            return
        min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        n_new = min_additional_sequences(
            piece_counts * (2 * np.arange(capacity + 1) > max_length), gap_counts
        )
        new_gaps_df = spark.range(n_sequences, n_sequences + n_new).withColumns(
            {"size": lit(capacity), "is_piece": lit(False)}
        )
        result_df = _match_pieces_to_gaps(
            union_by_name([state.where(col("size") >= min_length), new_gaps_df]),
            max_length,
            capacity,
        )
        yield result_df.where("sequence_id IS NOT NULL")
        state = result_df.where("sequence_id IS NULL").select(*state.columns)
        n_sequences = n_sequences + n_new


def min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given piece and gap counts indexed by size.

    Pieces of at least a given size only fit gaps of at least that size, which must provide enough space and slots.
    """

    def reverse_cumsum(counts: np.ndarray) -> np.ndarray:
        return counts[::-1].cumsum()[::-1]

    capacity = len(piece_counts) - 1
    pieces_at_least = reverse_cumsum(piece_counts)
    gaps_at_least = reverse_cumsum(gap_counts)
    shortfalls = [
        (
            reverse_cumsum((piece_counts - gap_counts) * np.arange(capacity + 1)).max(),
            capacity,
        )
    ]
    shortfalls += [
        (pieces_at_least[size] - gaps_at_least[size::size].sum(), capacity // size)
        for size in np.flatnonzero(piece_counts)
    ]
    return int(
        max(
            0,
            *(-(-shortfall // per_sequence) for shortfall, per_sequence in shortfalls)
        )
    )


def _match_pieces_to_gaps(
    state: DataFrame, max_length: int, capacity: int
) -> DataFrame:
    """Run one packing round and return the materialized state. Matched pieces have a `sequence_id` and an `offset`."""
    is_piece, size = col("is_piece"), col("size")
    order_by = [size.desc(), is_piece, col("id")]
    step = (
        when(is_piece, -1)
        .otherwise(greatest(floor(size / max_length), lit(1)))
        .alias("step")
    )
    partitioned_df = state.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    steps_df = partitioned_df.select(
        size, is_piece, "id", step, spark_partition_id().alias("range")
    )
    with temporary_table(
        steps_df.mapInArrow(_add_stack_heights, _SWEEP_SCHEMA)
    ) as heights_df:
        id_and_size = struct("id", "size")
        matches_df = _assign_stack_levels(heights_df).withColumn(
            "gap", lag(id_and_size).over(Window.partitionBy("level").orderBy(*order_by))
        )
        combined_df = union_by_name(
            [
                matches_df.where(is_piece),
                heights_df.where(~is_piece).withColumn("gap", id_and_size),
            ]
        )
        gap_window = Window.partitionBy(
            "gap.id", when(isnull("gap"), col("id"))
        ).orderBy(~is_piece, *order_by)
        remaining_space = col("gap.size") - F.sum(
            when(is_piece, size).otherwise(0)
        ).over(gap_window)
        updated_df = combined_df.withColumn("left", remaining_space).select(
            when(is_piece, size).otherwise(col("left")).alias("size"),
            is_piece,
            "id",
            when(is_piece, col("gap.id")).alias("sequence_id"),
            when(is_piece, capacity - col("left") - size).alias("offset"),
        )
        return materialize(updated_df.where(size > 0))


def _add_stack_heights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the stack `height` after each step, relative to the start of the partition."""
    height = 0
    for batch in batches:
        steps = batch["step"].to_numpy()
        yield batch.append_column("height", pa.array(height + steps.cumsum()))
        height += steps.sum()


def _assign_stack_levels(stack_heights: DataFrame) -> DataFrame:
    """Assign each piece the stack `level` it pops, and explode each gap into the levels of its reachable slots."""
    is_piece = col("is_piece")
    # Safe to collect: one row per partition, bounded by the number of shuffle partitions.
    partition_stats = (
        stack_heights.groupBy("range")
        .agg(F.sum("step"), F.min(when(is_piece, col("height"))))
        .collect()
    )
    height_deltas = np.zeros(max(partition_stats)[0] + 1, np.int64)
    for partition_id, delta, _ in partition_stats:
        height_deltas[partition_id] = delta
    offsets = sizes_to_bounds(height_deltas).tolist()
    min_level = 1 + min(
        offsets[partition_id] + min_height
        for partition_id, _, min_height in partition_stats
        if min_height is not None
    )
    height = (
        col("height")
        + from_json(lit(json.dumps(offsets)), "array<bigint>")[col("range")]
    )
    slot_levels = sequence(greatest(height - col("step") + 1, lit(min_level)), height)
    levels = when(is_piece, array(height + 1)).when(height >= min_level, slot_levels)
    return stack_heights.select("size", is_piece, "id", explode(levels).alias("level"))
