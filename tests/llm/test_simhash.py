import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from bellsift.llm.queries import simhash_groups
from bellsift.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
    build_candidate_tile_pairs,
)
from tests.llm import made_up
from tests.llm.brute_force import connected_components, collect_row_counts, simhash


def test_query_matches_brute_force(spark, sample_dir, sample):
    fingerprints = {doc_id: simhash(text) for doc_id, text, *_ in sample}
    components = connected_components(fingerprints, 2)
    expected = Counter(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_row_counts(simhash_groups(spark, sample_dir)) == expected


def test_edge_case_texts_near_duplicates_and_duplicate_rows(documents):
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "ONE\ttwo",
        "a b c d",
        made_up.make_text(1, 70_000),
    ]
    texts += [
        made_up.replace_random_words(made_up.make_text(2, 2000), seed, 2)
        for seed in range(20)
    ]
    rows = list(enumerate(texts, 5))
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    components = connected_components(fingerprints, 2)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    actual = find_near_duplicate_groups(
        documents([*rows, rows[3], (None, "one"), (None, "all alone")])
    ).collect()
    expected = [
        (doc_id, fingerprints[doc_id], components[doc_id])
        for doc_id, _ in [*rows, rows[3]]
    ]
    expected += [(None, simhash("one"), 8), (None, simhash("all alone"), None)]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)


def _collect_edges(spark, fingerprints, radius, tile_size):
    table = pa.table(
        {"fingerprint": np.array(sorted(fingerprints), np.uint64).view(np.int64)}
    )
    edges = find_spanning_edges(
        spark.createDataFrame(table), radius, tile_size
    ).collect()
    return [(src % 2**64, dst % 2**64) for src, dst in edges]


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 1000), (2, 8), (3, 1)])
def test_tile_pruning_preserves_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    components = {value: {value} for value in fingerprints}
    for src, dst in _collect_edges(spark, set(fingerprints), radius, tile_size):
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    assert {
        value: min(component) for value, component in components.items()
    } == connected_components(dict(zip(fingerprints, fingerprints)), radius)


def test_dense_component_yields_spanning_tree_instead_of_all_pairs(spark):
    assert len(_collect_edges(spark, {1 << bit for bit in range(64)}, 2, 512)) == 63


def test_keeps_one_document_per_group_and_preserves_columns(documents):
    docs = documents(
        [
            (4, "a b c"),
            (2, "A  b c"),
            (2, "A  b c"),
            (3, "x y z"),
            (7, None),
            (8, ""),
            (None, "a b c"),
        ]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id", "_place") == Counter(
        (doc_id, "_place") for doc_id in (2, 3, 7, None)
    )


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_skewed_popcount_bucket_is_fully_compared_across_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    fingerprints = [bits for bits in range(1 << 12) if bits.bit_count() == 6]
    pairs_df = build_candidate_tile_pairs(
        session.createDataFrame(pa.table({"fingerprint": fingerprints})),
        radius=2,
        tile_size=6,
    )
    tile_pairs = pairs_df.withColumn("task", spark_partition_id()).toArrow().to_pylist()
    compared_pairs = {
        frozenset(endpoints)
        for pair in tile_pairs
        for endpoints in product(pair["visitors"], pair["members"])
    }
    assert len(compared_pairs) == len(fingerprints) * (len(fingerprints) + 1) // 2
    assert len(
        {frozenset(pair["visitors"] + pair["members"]) for pair in tile_pairs}
    ) == len(tile_pairs)
    assert (
        max(Counter(pair["task"] for pair in tile_pairs).values()) < len(tile_pairs) / 2
    )
