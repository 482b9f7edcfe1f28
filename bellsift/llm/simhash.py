"""SimHash near-duplicate detection using exact, tiled Hamming distance comparisons.

The difference between two fingerprints' population counts (popcounts) is a lower bound on their
Hamming distance, and the same holds for each bit segment. Fingerprints are therefore grouped into
tiles by per-segment popcount, and a tile pair is pruned if the total popcount difference exceeds the
radius. The remaining pairs are compared exhaustively with XOR and bit counts.

A small corpus needs only one segment: the overall popcount. Larger corpora use more segments, so the
work per fingerprint grows polylogarithmically rather than linearly with corpus size. The matches do
not depend on the number of segments.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)
from xxhash import xxh64_intdigest

from bellsift.llm.arrays import split_batches
from bellsift.llm.corpus import select_texts
from bellsift.operators.components import connected_components
from bellsift.operators.joins import lookup_join
from bellsift.operators.ranking import keep_first
from bellsift.runtime.workspace import materialize

FINGERPRINT_BITS = 64
SEED = 42
TILES_PER_BAND = 16
_VOTE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 512
) -> DataFrame:
    """Return each document's `doc_id`, 64-bit `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `radius` are linked, and `component_id` is the smallest document
    ID in the connected component. `tile_size` doesn't affect the result.

    Returns one row per input row. Null texts and texts with no words have fingerprint zero and are linked
    as usual. Rows with a null ID are also linked; a component with only such rows has a null ID.
    Other columns are ignored. Long texts are never truncated, and empty input produces empty output.
    """
    schema = "doc_id bigint, fingerprint bigint"
    doc_fingerprints = materialize(
        select_texts(docs).mapInArrow(
            partial(_compute_fingerprints, shingle_words), schema
        )
    )
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_spanning_edges(unique_fingerprints, radius, tile_size)
    ).withColumnRenamed("node", "fingerprint")
    component = coalesce("component", "fingerprint")
    assignments = unique_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("component", component)
    component_ids = assignments.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = lookup_join(assignments, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(doc_fingerprints, component_lookup, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, preserving all columns.

    If several rows share that ID, the one whose text sorts first is kept. Rows with a null ID are always kept.
    """
    canonical_ids = (
        find_near_duplicate_groups(docs, shingle_words, radius)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    deduplicated = keep_first(
        docs.join(canonical_ids, "doc_id", "left_semi"), ["doc_id"], ["text"]
    )
    return docs.where(col("doc_id").isNull()).unionByName(deduplicated)


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the text's SimHash as eight little-endian bytes.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased.
    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        packed = b"".join(fingerprint(text or b"", shingle_words) for text in texts)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "fingerprint": np.frombuffer(packed, "<i8")}
        )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges that give the same connected components as linking all fingerprints within `radius`.

    The fingerprints must be distinct. Each tile pair emits a spanning forest of its matches, so a dense
    cluster never produces all of its pairs.
    """
    pairs = build_candidate_tile_pairs(fingerprints, radius, tile_size)
    return pairs.mapInArrow(partial(_compare_tiles, radius), "one bigint, other bigint")


def build_candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return the fingerprint arrays (`visitors`, `members`) of each tile pair whose popcounts are within `radius`.

    Near duplicates cause skew by filling many tiles with the same popcounts. Those tiles are split into bands,
    and each probe tile is replicated to every band, keeping a task's comparisons proportional to its input size.
    """
    segments = _choose_bit_segments(fingerprints.count(), tile_size)
    tiles = _build_tiles(fingerprints, segments, tile_size).withColumn(
        "band", floor(col("tile") / TILES_PER_BAND)
    )
    skewed_keys = materialize(
        tiles.where("band > 0").groupBy("counts").agg(F.max("band").alias("last_band"))
    )
    # Keep only one of each pair of opposite deltas, so that each tile pair is compared once.
    deltas = [
        list(delta)
        for delta in _iter_count_deltas(len(segments), radius)
        if delta >= (0,) * len(segments)
    ]
    probes = tiles.withColumn("step", explode(lit(deltas))).select(
        zip_with("counts", "step", lambda count, delta: count + delta).alias("counts"),
        struct("counts", "tile").alias("origin"),
        col("members").alias("visitors"),
    )
    bands = sequence(lit(0), zeroifnull("last_band"))
    replicated_probes = lookup_join(probes, skewed_keys, ["counts"], "left").withColumn(
        "band", explode(bands)
    )
    pairs = replicated_probes.join(tiles, ["counts", "band"]).where(
        col("origin") <= struct("counts", "tile")
    )
    return pairs.select("visitors", "members")


def _build_tiles(
    fingerprints: DataFrame, segments: list[range], tile_size: int
) -> DataFrame:
    """Group fingerprints by popcounts (`counts`) and hash-partition each group into tiles of about `tile_size`."""
    with_popcounts = fingerprints.select(
        "fingerprint", array(*map(_population_count, segments)).alias("counts")
    )
    tile_counts = with_popcounts.groupBy("counts").agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    return materialize(
        lookup_join(with_popcounts, tile_counts, ["counts"])
        .groupBy("counts", pmod(xxhash64("fingerprint"), col("tiles")).alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _choose_bit_segments(num_fingerprints: int, tile_size: int) -> list[range]:
    """Return the fewest bit segments for which random fingerprints with equal popcounts are expected to fit a tile."""
    for num_segments in range(1, FINGERPRINT_BITS + 1):
        segments = [
            range(*bounds)
            for bounds in pairwise(
                FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
            )
        ]
        collision_probability = prod(
            comb(2 * len(bits), len(bits)) / 4 ** len(bits) for bits in segments
        )
        if num_fingerprints * collision_probability <= tile_size:
            break
    return segments


def _population_count(bits: range) -> Column:
    return bit_count(
        shiftrightunsigned(
            shiftleft("fingerprint", FINGERPRINT_BITS - bits.stop),
            FINGERPRINT_BITS - len(bits),
        )
    )


def _iter_count_deltas(num_segments: int, radius: int) -> Iterator[tuple[int, ...]]:
    """Yield every tuple of per-segment popcount deltas with an L1 norm of at most `radius`."""
    if not num_segments:
        yield ()
        return
    for delta in range(-radius, radius + 1):
        for rest in _iter_count_deltas(num_segments - 1, radius - abs(delta)):
            yield delta, *rest


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for left_tile, right_tile in zip(batch["visitors"], batch["members"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count(
                left.view(np.uint64)[:, None] ^ right.view(np.uint64)
            )
            if len(matches := np.flatnonzero(distances <= radius)):
                forests.append(
                    _build_spanning_forest(
                        left[matches // len(right)], right[matches % len(right)]
                    )
                )
        if forests:
            yield pa.record_batch(
                list(np.concatenate(forests, axis=1)), ["one", "other"]
            )


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a (2, n) edge array linking each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return np.stack([nodes, nodes[parent]]).compress(nodes != nodes[parent], axis=1)
