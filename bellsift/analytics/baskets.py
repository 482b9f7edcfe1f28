"""Detect groups of symbols that repeatedly trade at identical timestamps, as the legs of a basket order do.

Two symbols are *linked* if they share a trade timestamp on several dates. An auction can give the whole
market the same timestamp, so symbol pairs are never enumerated:

* Symbols with identical timestamp sets have the same links and collapse into one node, weighted by symbol count.
* Nodes are numbered, and the nodes at each timestamp are stored as a bitmap split into words of `WORD` bits.
  A node is compared with a whole word at a time, and its links are counted by popcount.
* A link needs `min_dates` shared dates, so it must also appear outside a node's `min_dates - 1` heaviest
  dates. Hot timestamps on those dates skip candidate generation and are only probed for words found elsewhere.
* The join on all remaining timestamps is salted over `SALTS` keys to mitigate skew.

These optimizations never drop a link. The cost is superlinear only if many symbols with different timestamp
sets trade at hot timestamps on `min_dates` or more dates; it is then the co-occurring pairs divided by `WORD`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    bit_count,
    bit_get,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from bellsift.operators.components import connected_components
from bellsift.operators.joins import lookup_join
from bellsift.operators.ranking import top_n_per_group, with_row_number
from bellsift.runtime.workspace import materialize

MIN_SHARED_DATES = 3
WORD = 63
SALTS = 256

_INSTANT = ["run_date", "traded_at"]


def find_symbol_components(
    raw_prints: DataFrame, min_dates: int = MIN_SHARED_DATES
) -> DataFrame:
    """Return each linked symbol with its degree (`links`) and its connected component."""
    ticks = materialize(_find_shared_ticks(raw_prints))
    symbol_signatures = materialize(_compute_symbol_signatures(ticks, min_dates))
    signature_groups = symbol_signatures.groupBy("signature").agg(
        F.min("symbol").alias("symbol"), count("*").alias("weight")
    )
    nodes = materialize(with_row_number(signature_groups, [], ["symbol"], "node"))
    node_ticks = materialize(
        lookup_join(ticks, nodes.select("symbol", "node"), ["symbol"]).drop("symbol")
    )
    adjacency = materialize(_build_adjacency_bitmasks(node_ticks, min_dates))

    components = connected_components(_build_spanning_edges(adjacency))
    labeled_nodes = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    component_stats = labeled_nodes.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), F.sum("weight").alias("group_size")
    )
    link_counts = _count_links(adjacency, nodes).where(col("links") > 0)
    linked_nodes = lookup_join(
        labeled_nodes.join(link_counts, "node"), component_stats, ["component"]
    ).drop("symbol")
    return lookup_join(symbol_signatures, linked_nodes, ["signature"]).select(
        "symbol", "group_symbol", "group_size", "links"
    )


def _find_shared_ticks(raw_prints: DataFrame) -> DataFrame:
    """Return distinct symbol-timestamp pairs for timestamps with multiple prints, with the print count as `crowd`."""
    ticks = raw_prints.select(*_INSTANT, col("code").alias("symbol")).dropna()
    shared_timestamps = (
        ticks.groupBy(*_INSTANT).agg(count("*").alias("crowd")).where(col("crowd") > 1)
    )
    return lookup_join(ticks, shared_timestamps, _INSTANT).distinct()


def _compute_symbol_signatures(ticks: DataFrame, min_dates: int) -> DataFrame:
    """Hash each symbol's shared timestamps into a 128-bit `signature`, dropping symbols with too few dates to link."""
    hashes = (bit_xor(xxhash64(lit(seed), *_INSTANT)) for seed in range(2))
    symbol_signatures = ticks.groupBy("symbol").agg(
        array_size(collect_set("run_date")).alias("dates"),
        array(*hashes).alias("signature"),
    )
    return symbol_signatures.where(col("dates") >= min_dates).drop("dates")


def _node_word_index() -> Column:
    return expr(f"node div {WORD}")


def _node_bit_mask() -> Column:
    return expr(f"shiftleft(1L, int(node % {WORD}))")


def _merge_bitmasks(rows: DataFrame, *group_cols: str) -> DataFrame:
    return rows.groupBy(*group_cols).agg(bit_or("bits").alias("bits"))


def _bits_set_in_at_least(min_count: int, masks: Column) -> Column:
    """Return the bits set in at least `min_count` masks. Accumulator level `n` holds bits set in more than `n` masks."""

    def add_mask(levels: Column, mask: Column) -> Column:
        carries = [
            mask,
            *(levels[level].bitwiseAND(mask) for level in range(min_count - 1)),
        ]
        return array(
            *(levels[level].bitwiseOR(bits) for level, bits in enumerate(carries))
        )

    return aggregate(masks, array_repeat(lit(0).cast("bigint"), min_count), add_mask)[
        min_count - 1
    ]


def _find_cooccurrences(ticks: DataFrame, timestamp_masks: DataFrame) -> DataFrame:
    """Return a bitmask of the nodes that co-occur in `ticks`, per node, word and date."""
    salted_ticks = ticks.withColumn("salt", col("node") % SALTS)
    salted_masks = timestamp_masks.join(
        salted_ticks.select(*_INSTANT, "salt").distinct(), _INSTANT
    )
    return _merge_bitmasks(
        salted_ticks.join(salted_masks, [*_INSTANT, "salt"]), "node", "word", "run_date"
    )


def _build_adjacency_bitmasks(ticks: DataFrame, min_dates: int) -> DataFrame:
    """Return each `node`'s neighbors as `bits`, one row per non-empty `word`. A node is its own neighbor."""
    timestamp_masks = _merge_bitmasks(
        ticks.withColumns({"word": _node_word_index(), "bits": _node_bit_mask()}),
        *_INSTANT,
        "word",
    )
    is_hot_timestamp = col("crowd") > WORD
    date_loads = (
        ticks.where(is_hot_timestamp)
        .groupBy("node", "run_date")
        .agg(F.sum("crowd").alias("load"))
    )
    heaviest_dates = top_n_per_group(
        date_loads, ["node"], [desc("load"), "run_date"], min_dates - 1, "place"
    )
    ranked_ticks = lookup_join(ticks, heaviest_dates, ["node", "run_date"], "left")
    is_deferred = is_hot_timestamp & col("place").isNotNull()
    candidates = materialize(
        _find_cooccurrences(ranked_ticks.where(~is_deferred), timestamp_masks)
    )

    probes = (
        candidates.select("node", "word")
        .distinct()
        .join(ranked_ticks.where(is_deferred), "node")
    )
    probe_matches = lookup_join(probes, timestamp_masks, [*_INSTANT, "word"]).select(
        *candidates.columns
    )
    cooccurrences = _merge_bitmasks(
        candidates.unionByName(probe_matches), "node", "word", "run_date"
    )
    linked_bits = _bits_set_in_at_least(min_dates, collect_list("bits"))
    return (
        cooccurrences.groupBy("node", "word")
        .agg(linked_bits.alias("bits"))
        .where(col("bits") != 0)
    )


def _count_links(adjacency: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count `links` per symbol of each node: the total weight of its neighbors, minus one for the symbol itself."""
    weight_entry = struct(
        _node_bit_mask().alias("bit"), (col("weight") - 1).alias("more")
    )
    weights_by_word = (
        nodes.where("weight > 1")
        .groupBy(_node_word_index().alias("word"))
        .agg(collect_list(weight_entry).alias("twins"))
    )
    linked_entries = F.filter(
        "twins", lambda entry: entry["bit"].bitwiseAND(col("bits")) != 0
    )
    extra_weight = aggregate(
        linked_entries, lit(0).cast("bigint"), lambda acc, entry: acc + entry["more"]
    )
    symbol_count = bit_count("bits") + zeroifnull(extra_weight)
    return (
        lookup_join(adjacency, weights_by_word, ["word"], "left")
        .groupBy("node")
        .agg((F.sum(symbol_count) - 1).alias("links"))
    )


def _build_spanning_edges(adjacency: DataFrame) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full graph.

    Each node connects to its lowest neighbor in each word (the anchor), which connects to its other neighbors in that word.
    """
    bits = col("bits")
    word_offset = col("word") * WORD
    with_anchors = adjacency.withColumn(
        "anchor", word_offset + bit_count(bits.bitwiseAND(-bits) - 1)
    )
    intra_word_edges = (
        _merge_bitmasks(with_anchors, "word", "anchor")
        .withColumn("place", explode(sequence(lit(0), lit(WORD - 1))))
        .where(bit_get("bits", "place") == 1)
        .select((word_offset + col("place")).alias("node"), "anchor")
    )
    return with_anchors.select("node", "anchor").unionByName(intra_word_edges)
