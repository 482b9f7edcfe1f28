"""Remove long duplicate byte strings using sharded suffix arrays and the Burrows-Wheeler transform (BWT).

A corpus-wide suffix array is too large for one task, so the corpus is split into fragments that are
sharded by minimizer: the smallest hash among a window's short seeds. Identical windows have the same
minimizer and are therefore co-located in one shard, where bounded interval expansion on the BWT
finds them.

Shards are kept small without missing duplicates. A fragment with a unique minimizer is skipped unless
it is periodic. Among fragments with the same hash, only the earliest is sharded by minimizer. The rest
go to separate shards, each holding the earliest and a few dozen copies, where the BWT compares their
bytes. A skewed minimizer with more distinct fragments than a shard can hold, such as one from a common
footer, is split by a secondary key: the hash of each full window. Windows that share both keys are
compared with their earliest occurrence in the same way. Hashes therefore only determine shard
assignment: a byte is removed only after the BWT confirms the duplicate.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from bellsift.llm.arrays import (
    build_binary_array,
    slice_by_size,
    sizes_to_bounds,
    split_batches,
    flatten_struct_lists,
    merge_ranges,
    find_item_indexes,
    expand_ranges,
    build_struct_lists,
    text_bytes,
)
from bellsift.llm.burrows_wheeler import find_repeat_starts
from bellsift.llm.corpus import SPANS_TYPE, TEXT_KEY, select_texts
from bellsift.llm.stretches import (
    TokenWindows,
    find_duplicate_window_hashes,
    find_candidate_stretches,
    with_stretches,
)
from bellsift.operators.frames import union_by_name

SEED_BYTES = 32
COPIES_PER_BUCKET = 64
_BLOCK_BYTES = 1 << 11
_SHARD_BYTES = 250_000
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

_FRAGMENTS_SCHEMA = "key bigint, lot bigint, doc_id bigint, version int, is_repeated boolean, first int, bytes binary"
_REPEATS_SCHEMA = "doc_id bigint, version int, first int, count int"
_RESULT_SCHEMA = (
    f"doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}"
)


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, max_shard_fragments: int = 4096
) -> DataFrame:
    """Remove every sequence of `min_length` bytes that also occurs at another position in the corpus.

    Returns `doc_id`, the `kept` bytes, `n_bytes`, `n_removed` and the removed `spans` as byte offsets.
    All occurrences are removed, including the first and those within a single document. Texts are read as
    UTF-8 and a span boundary may split a character, so `kept` is binary. `max_shard_fragments` limits
    per-task memory and doesn't affect the result.

    Returns one row per input row. Null text is treated as empty. Rows with a null ID are not compared and
    have nothing removed. Duplicate rows count as ordinary duplicates, and different texts that share an ID
    are compared as usual. Long texts are never truncated, empty input produces empty output, and other
    columns are ignored.
    """
    texts = select_texts(docs)
    windows = TokenWindows(min_length, text_bytes, minimizers, self_repeats=True)
    is_original = struct(*TEXT_KEY, "first") == col("original")
    candidates = find_candidate_stretches(texts, windows).withColumn(
        "is_original", is_original
    )
    distinct_stretches = candidates.where("is_original AND (variants > 1 OR periodic)")
    non_skewed = distinct_stretches.where(col("variants") <= max_shard_fragments)
    duplicate_dfs = [candidates.where("copies > 1")]
    skewed = distinct_stretches.where(col("variants") > max_shard_fragments)
    if not skewed.isEmpty():
        duplicate_dfs.append(
            find_duplicate_window_hashes(texts, skewed, windows).withColumn(
                "is_original", is_original
            )
        )
    duplicate_runs = build_fragment_groups(
        texts, non_skewed, duplicate_dfs, min_length
    ).mapInArrow(partial(_find_duplicate_runs, min_length), _REPEATS_SCHEMA)
    return with_stretches(texts, duplicate_runs, "left").mapInArrow(
        partial(_remove_duplicate_spans, windows), _RESULT_SCHEMA
    )


def minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum seed hash in each sliding window over `data`."""
    hashes = data.astype(np.uint64) + 1
    seed_length = 1
    while 2 * seed_length <= min(window, SEED_BYTES):
        mixed = hashes * _GOLDEN_RATIO
        mixed ^= mixed >> 29
        hashes = mixed[:-seed_length] + hashes[seed_length:]
        seed_length = 2 * seed_length
    hashes *= _GOLDEN_RATIO
    num_seeds = window - seed_length + 1
    num_compared = 1
    while num_compared < num_seeds:
        step = min(num_compared, num_seeds - num_compared)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_compared = num_compared + step
    return hashes


def build_fragment_groups(
    texts: DataFrame,
    distinct_stretches: DataFrame,
    duplicate_dfs: Sequence[DataFrame],
    min_length: int,
) -> DataFrame:
    """Return groups of `fragments` that must be co-located in one shard, with each group's `size` in bytes.

    `distinct_stretches` are grouped by minimizer. The stretches in each of `duplicate_dfs` are grouped by the text
    block containing the original, then salted into buckets (`lot`) of about `COPIES_PER_BUCKET` copies.
    The original is replicated to every bucket.
    """
    # Rounding up to a power of two usually gives adjacent stretches the same bucket count, so they can be merged.
    num_buckets = F.pow(
        2, greatest(ceil(log2(col("copies") / COPIES_PER_BUCKET)), lit(0))
    ).cast("bigint")
    keyed_dfs = (
        df.withColumn("key", _text_block_id("original.").bitwiseXOR(i))
        for i, df in enumerate(duplicate_dfs)
    )
    salted = union_by_name(keyed_dfs).withColumn(
        "lot", pmod(_text_block_id(), num_buckets)
    )
    by_minimizer = distinct_stretches.withColumns({"key": col("anchor"), "lot": lit(0)})
    originals = _extract_fragments(
        texts, salted.where("is_original").withColumn("lot", lit(0)), min_length
    ).drop("lot")
    fragment_dfs = [
        _extract_fragments(
            texts,
            union_by_name([by_minimizer, salted.where("NOT is_original")]),
            min_length,
        ),
        salted.select("key", "lot").distinct().join(originals.distinct(), "key"),
    ]
    fragment_set = collect_set(struct(*TEXT_KEY, "first", "copy", "bytes")).alias(
        "fragments"
    )
    size = aggregate(
        "fragments",
        lit(0),
        lambda total, fragment: total + octet_length(fragment["bytes"]),
    )
    return (
        union_by_name(fragment_dfs)
        .groupBy("key", "lot")
        .agg(fragment_set)
        .select("fragments", size.alias("size"))
    )


def _text_block_id(prefix: str = "") -> Column:
    """Return a hash identifying the text block in which a stretch starts."""
    doc_id, version, first = (col(prefix + name) for name in (*TEXT_KEY, "first"))
    return xxhash64(doc_id, version, floor(first / _BLOCK_BYTES))


def _extract_fragments(
    texts: DataFrame, stretches: DataFrame, min_length: int
) -> DataFrame:
    """Extract the stretches' bytes. A duplicate row emits them as `copy` 0 and 1, however often it occurs."""
    texts_with_stretches = with_stretches(texts, stretches, "inner", "key", "lot")
    fragments = texts_with_stretches.mapInArrow(
        partial(_fetch, min_length), _FRAGMENTS_SCHEMA
    )
    return fragments.withColumn(
        "copy", explode(sequence(lit(0), col("is_repeated").cast("int")))
    )


def _fetch(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield fragments with their bytes, merging adjacent stretches that share a text block and target group."""
    for chunk in split_batches(batches):
        data, bounds = text_bytes(chunk["text"])
        text_idx, key, bucket, first, count = flatten_struct_lists(
            chunk["stretches"], "key", "lot", "first", "count"
        )
        group_keys, group_idx = np.unique(
            np.column_stack([text_idx, key, bucket, first // _BLOCK_BYTES]),
            axis=0,
            return_inverse=True,
        )
        group_idx, first, stop = merge_ranges(group_idx.ravel(), first, first + count)
        text_idx, key, bucket, _ = group_keys[group_idx].T
        sizes = stop - first + min_length - 1
        sizes[first + sizes > np.diff(bounds)[text_idx]] = 0
        doc_columns = {
            name: chunk[name].take(text_idx) for name in (*TEXT_KEY, "is_repeated")
        }
        metadata = pa.record_batch(
            {"key": key, "lot": bucket, **doc_columns, "first": first.astype(np.int32)}
        )
        for row_slice in slice_by_size(sizes, _SHARD_BYTES):
            _, offsets = expand_ranges(
                bounds[text_idx[row_slice]] + first[row_slice], sizes[row_slice]
            )
            yield metadata[row_slice].append_column(
                "bytes",
                build_binary_array(data[offsets], sizes_to_bounds(sizes[row_slice])),
            )


def _find_duplicate_runs(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows. Groups are packed into shards sized to amortize overhead and fit the CPU cache."""
    for batch in batches:
        for shard in slice_by_size(batch["size"].to_numpy(), _SHARD_BYTES):
            fragments = batch["fragments"][shard].flatten()
            data, bounds = text_bytes(fragments.field("bytes"))
            positions = np.flatnonzero(find_repeat_starts(data, bounds, min_length))
            fragment_idx, start, stop = merge_ranges(
                find_item_indexes(bounds, positions), positions, positions + 1
            )
            columns = {
                **{name: fragments.field(name).take(fragment_idx) for name in TEXT_KEY},
                "first": (
                    fragments.field("first").to_numpy()[fragment_idx]
                    + start
                    - bounds[fragment_idx]
                ).astype(np.int32),
                "count": (stop - start).astype(np.int32),
            }
            yield pa.record_batch(columns)


def _remove_duplicate_spans(
    windows: TokenWindows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        data, bounds = text_bytes(chunk["text"])
        text_idx, start, stop, keep_mask = windows.covered(chunk["stretches"], bounds)
        removed_counts = np.bincount(text_idx, stop - start, len(chunk)).astype(
            np.int64
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "kept": build_binary_array(
                data[keep_mask], bounds - sizes_to_bounds(removed_counts)
            ),
            "n_bytes": np.diff(bounds),
            "n_removed": removed_counts,
            "spans": build_struct_lists(text_idx, len(chunk), start=start, end=stop),
        }
        yield pa.record_batch(columns)
