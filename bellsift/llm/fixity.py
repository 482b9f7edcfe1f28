"""Audit the integrity of WARC collection replicas by comparing their Merkle trees.

Each replica is hashed once into a tree. From the leaves up, the levels are: records, three levels of
increasingly wide offset ranges (the widest is a whole archive), hash buckets of archives (`SHELF`), and
the root. A node's position depends only on archive names and offsets, so the trees of all replicas
stay aligned even where corruption has broken the record framing.

The audit compares the roots and descends only into nodes that differ. Verifying intact replicas takes
one row each, and the cost of locating corruption is proportional to its extent. A tree is a Parquet table,
so it can be built where its replica is stored, and an old tree can serve as a snapshot of that replica.
"""

from collections.abc import Iterator, Mapping
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from bellsift.llm.warc import (
    PIECE_COLUMNS,
    Extent,
    to_record_batches,
    iter_files,
    iter_extents,
)
from bellsift.operators.frames import union_by_name
from bellsift.runtime.workspace import materialize

RECORD, ARCHIVE, SHELF, ROOT = 0, 3, 4, 5
# Offset range widths, as powers of two: 256 KB, 16 MB and large enough for any whole file.
_RANGE_BITS = (18, 24, 62)
_ARCHIVE_BUCKET_DIGITS = 3
_LOCATION_KEY = ("replica", "archive", "offset")

_NODE_ARROW_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "node": pa.string(),
        "parent": pa.string(),
        "digest": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "is_readable": pa.bool_(),
        "target_uri": pa.string(),
    }
)
_TREE_SCHEMA = (
    "level int, node string, parent string, digest binary, archive string, offset bigint, length bigint, "
    "is_readable boolean, target_uri string"
)


class _MerkleNode(NamedTuple):
    """A row of a Merkle tree table. The last three fields are set only for leaf (record) nodes."""

    level: int
    node: str
    parent: str
    digest: bytes
    archive: str
    offset: int
    length: int | None = None
    is_readable: bool | None = None
    target_uri: str | None = None


def build_merkle_tree(pieces_df: DataFrame, path: str) -> DataFrame:
    """Build a replica's Merkle tree from `read_archives` output, write it to a new `path`, and return it.

    Null or empty files are treated as missing, duplicate files count once, and other columns are ignored.
    """
    nodes_df = pieces_df.select(*PIECE_COLUMNS).mapInArrow(
        lambda batches: to_record_batches(
            _build_archive_nodes(batches), _NODE_ARROW_SCHEMA
        ),
        _TREE_SCHEMA,
    )
    nodes_df.write.partitionBy("level").parquet(path)
    for level, parent in ((SHELF, "root"), (ROOT, None)):
        children_df = read_merkle_tree(pieces_df.sparkSession, path).where(
            col("level") == level - 1
        )
        entries = sort_array(collect_set(concat_ws(" ", F.hex("digest"), "node")))
        digest = unhex(sha2(concat_ws("\n", lit(level), entries), 256))
        nodes_df = (
            children_df.groupBy("parent")
            .agg(digest.alias("digest"))
            .withColumnRenamed("parent", "node")
        )
        level_df = nodes_df.withColumns(
            {"parent": lit(parent).cast("string"), "level": lit(level)}
        )
        level_df.write.mode("append").partitionBy("level").parquet(path)
    return read_merkle_tree(pieces_df.sparkSession, path)


def read_merkle_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Merkle tree: each `node` with its `level`, `parent` and `digest`, plus record locations."""
    return spark.read.schema(_TREE_SCHEMA).parquet(path)


def _build_archive_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[_MerkleNode]:
    """Yield the nodes of each archive's subtree in post-order."""
    for archive, content in iter_files(batches):
        nodes = (_build_leaf(archive, extent) for extent in iter_extents(content))
        for level in range(RECORD + 1, ARCHIVE + 1):
            nodes = _add_range_level(archive, level, nodes)
        yield from nodes


def _build_leaf(archive: str, extent: Extent) -> _MerkleNode:
    digest = sha256(bytes([RECORD]) + extent.sha256).digest()
    uri = extent.records[0].headers.get("warc-target-uri") if extent.records else None
    names = _node_and_parent_names(archive, RECORD, extent.offset)
    return _MerkleNode(
        RECORD,
        *names,
        digest,
        archive,
        extent.offset,
        extent.length,
        bool(extent.records),
        uri,
    )


def _add_range_level(
    archive: str, level: int, nodes: Iterator[_MerkleNode]
) -> Iterator[_MerkleNode]:
    """Yield the nodes plus a level of range nodes, each hashing its children's offsets and digests in order."""
    range_bits = _RANGE_BITS[level - 1]
    for start, descendants in groupby(
        nodes, lambda node: node.offset >> range_bits << range_bits
    ):
        hasher = sha256(bytes([level]))
        for node in descendants:
            if node.level == level - 1:
                hasher.update(node.offset.to_bytes(8) + node.digest)
            yield node
        yield _MerkleNode(
            level,
            *_node_and_parent_names(archive, level, start),
            hasher.digest(),
            archive,
            start,
        )


def _node_and_parent_names(archive: str, level: int, offset: int) -> tuple[str, str]:
    """Return the names of a node and its parent."""
    if level == ARCHIVE:
        return (
            f"{archive}@{offset}",
            sha256(archive.encode()).hexdigest()[:_ARCHIVE_BUCKET_DIGITS],
        )
    return (
        f"{archive}@{offset}",
        f"{archive}@{offset >> _RANGE_BITS[level] << _RANGE_BITS[level]}",
    )


def find_differing_nodes(
    trees: Mapping[str, DataFrame],
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level, from the root down, with all copies of the nodes that differ between replicas.

    Only the children of differing nodes are compared, and traversal stops at the first level with no differences.
    """
    nodes_df = union_by_name(
        tree_df.withColumn("replica", lit(replica))
        for replica, tree_df in trees.items()
    )
    candidates_df = nodes_df.where(col("level") == ROOT)
    for level in range(ROOT, RECORD - 1, -1):
        copies = collect_set(struct(*nodes_df.columns)).alias("copies")
        in_all_replicas = _count_distinct_values(col("copies.replica")) == len(trees)
        differing_df = materialize(
            candidates_df.groupBy("node")
            .agg(copies)
            .where(
                ~in_all_replicas | (_count_distinct_values(col("copies.digest")) > 1)
            )
        )
        yield level, differing_df.select(inline("copies"))
        if differing_df.isEmpty():
            return
        children_df = nodes_df.where(col("level") == level - 1)
        candidates_df = children_df.join(
            differing_df.select(col("node").alias("parent")), "parent", "left_semi"
        )


def _count_distinct_values(values: Column) -> Column:
    return array_size(array_distinct(values))


def locate_corruption(trees: Mapping[str, DataFrame]) -> DataFrame:
    """Return the locations where replicas differ: `replica`, `archive`, `offset`, `length`, `target_uri`.

    The `verdict` for a replica's bytes at an offset is one of:

    * `unreadable`: the bytes are not a valid record;
    * `altered`, `missing` or `extra`: the record differs from the majority's, is absent, or has no majority counterpart;
    * `disputed`: replicas differ and no version has a majority, so every version is listed;
    * `moved`: the records are intact but `shift` bytes away from their offset in most replicas. One row
      covers all of the archive's records with that shift, such as those after a deleted or inserted byte.

    Unreadable copies are excluded from the vote, so two replicas are enough to identify an unreadable one.
    `repair_from` names a replica with the majority's record, which also supplies the URI and full length of a
    missing or truncated record. Identical replicas, including empty ones, produce no rows.
    """
    *_, (_, leaves_df) = find_differing_nodes(trees)
    mismatches_df = materialize(_find_majority_mismatches(leaves_df, list(trees)))
    is_disputed = col("has_vote") & col("due").isNull()
    disputed_df = mismatches_df.where(is_disputed).select(
        *_LOCATION_KEY, "held.length", "held.target_uri"
    )
    records_df = _with_offset_shifts(mismatches_df.where(~is_disputed))
    return union_by_name(
        [
            _build_damage_findings(records_df),
            _build_move_findings(records_df),
            disputed_df.withColumn("verdict", lit("disputed")),
        ]
    )


def _find_majority_mismatches(leaves_df: DataFrame, replicas: list[str]) -> DataFrame:
    """Find locations where a replica is not in a majority, with its actual (`held`) and expected (`due`) records."""
    locations_df = (
        leaves_df.select("archive", "offset")
        .distinct()
        .withColumn("replica", explode(lit(replicas)))
    )
    location_window = Window.partitionBy("archive", "offset")
    votes = count("*").over(
        location_window.orderBy("digest").rangeBetween(
            Window.currentRow, Window.currentRow
        )
    )
    return (
        locations_df.join(leaves_df, list(_LOCATION_KEY), "left")
        .withColumn(
            "held", struct("replica", "digest", "length", "target_uri", "is_readable")
        )
        .withColumn("has_vote", coalesce("is_readable", lit(True)))
        .withColumn(
            "is_majority",
            col("has_vote") & (2 * votes > count_if("has_vote").over(location_window)),
        )
        .withColumn(
            "due", F.min(when(col("is_majority"), col("held"))).over(location_window)
        )
        .where(~col("is_majority"))
        .select(*_LOCATION_KEY, "has_vote", "held", "due")
    )


def _with_offset_shifts(mismatches_df: DataFrame) -> DataFrame:
    """Unpivot to one `record` per `side` (`held` or `due`), with a `shift` if the other side has it elsewhere in the archive.

    Identical records are paired in offset order, so a missing duplicate is still detected.
    """
    records_df = mismatches_df.unpivot(
        list(_LOCATION_KEY), ["held", "due"], "side", "record"
    ).where("record.digest IS NOT NULL")
    content_key = ("replica", "archive", "record.digest")
    numbered_df = records_df.withColumn(
        "copy",
        row_number().over(Window.partitionBy(*content_key, "side").orderBy("offset")),
    )
    pair_window = Window.partitionBy(*content_key, "copy")
    actual_offset, expected_offset = (
        F.max(when(col("side") == side, col("offset"))).over(pair_window)
        for side in ("held", "due")
    )
    return numbered_df.withColumn("shift", actual_offset - expected_offset)


def _build_damage_findings(records_df: DataFrame) -> DataFrame:
    """Build one finding per location whose actual or expected record is not explained by an offset shift."""
    side_aggs = (
        F.max(when(col("side") == side, col("record"))).alias(side)
        for side in ("held", "due")
    )
    verdict = (
        when(col("held").isNull(), "missing")
        .when(~col("held.is_readable"), "unreadable")
        .when(col("due").isNull(), "extra")
        .otherwise("altered")
    )
    locations_df = (
        records_df.where("shift IS NULL").groupBy(*_LOCATION_KEY).agg(*side_aggs)
    )
    return locations_df.select(
        *_LOCATION_KEY,
        greatest("held.length", "due.length").alias("length"),
        coalesce("held.target_uri", "due.target_uri").alias("target_uri"),
        verdict.alias("verdict"),
        col("due.replica").alias("repair_from"),
    )


def _build_move_findings(records_df: DataFrame) -> DataFrame:
    """Aggregate moved records into one finding per replica, archive and shift."""
    grouped_by_shift = records_df.where("shift IS NOT NULL AND side = 'held'").groupBy(
        "replica", "archive", "shift"
    )
    extent_aggs = (
        F.min("offset").alias("offset"),
        F.sum("record.length").alias("length"),
    )
    return grouped_by_shift.agg(*extent_aggs).withColumn("verdict", lit("moved"))
