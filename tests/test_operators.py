"""Test the generic operators against brute-force results, using both small-input and large-input plans."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, when

from bellsift.operators.batches import split_by_range
from bellsift.operators.calendar import sessions
from bellsift.operators.chains import traverse_chains
from bellsift.operators.components import connected_components
from bellsift.operators.joins import as_of_join, lookup_join, transform_by_ids
from bellsift.operators.lists import POSITIONS_PER_CHUNK, concat_in_order
from bellsift.operators.ranking import with_row_number, with_previous_row
from bellsift.runtime.sizing import is_small_input
from tests.support.compare import create_df, collect_tuples
from tests.support.made_up import after_open, day


@pytest.fixture(params=["spark", "cluster_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_is_small_input_requires_known_small_size(spark, frame):
    assert is_small_input(frame("trade_prints", [{}]))
    assert not is_small_input(spark.range(10**9).groupBy().count())
    assert not is_small_input(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int")
    )


def test_row_numbers_are_consecutive_within_skewed_group(session):
    rng = random.Random(1)
    rows = [(rng.choice("hhhabcd"), rng.randrange(3), row_id) for row_id in range(900)]
    key_counts, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        key_counts[row[0]] += 1
        expected.append((*row, key_counts[row[0]]))
    ranked_df = with_row_number(
        create_df(session, "key string, score int, id int", rows),
        ["key"],
        [desc("score"), "id"],
        "place",
    )
    assert collect_tuples(ranked_df) == sorted(expected)


def test_row_numbers_are_global_without_partition_keys(session):
    assert collect_tuples(
        with_row_number(session.range(100), [], [desc("id")], "place")
    ) == [(n, 100 - n) for n in range(100)]


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Return a session that shuffles even small inputs into many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "75")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_previous_row_is_found_across_range_partitions(many_tasks):
    rng = random.Random(2)
    rows = sorted(
        (rng.choice("hhhhab"), row_id) for row_id in rng.sample(range(-200, 400), 250)
    )
    expected = [
        (*row, prev[1] if prev[0] == row[0] else None)
        for prev, row in zip([(None, None), *rows], rows)
    ]
    lagged_df = with_previous_row(
        create_df(many_tasks, "key string, id bigint", rows), ["key"], "id", ["id"]
    )
    assert (
        collect_tuples(
            lagged_df.select("key", "id", col("previous.id").alias("before"))
        )
        == expected
    )


@pytest.mark.parametrize("gap", [1, 10**9])
def test_previous_row_splits_skewed_key_across_tasks_regardless_of_id_gaps(
    many_tasks, gap
):
    df = many_tasks.range(0, 5000 * gap, gap).withColumn("key", col("id") < 0)
    lagged_df = with_previous_row(df, ["key"], "id", ["id"])
    actual = collect_tuples(
        lagged_df.select("id", col("previous.id").alias("before"), spark_partition_id())
    )
    assert [prev_id for _, prev_id, _ in actual] == [None, *range(0, 4999 * gap, gap)]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 5000 / 4


@pytest.mark.parametrize("at_once", [7, 100])
def test_transform_by_ids_processes_only_matching_rows_for_any_batch_size(
    spark, at_once
):
    ids_df = create_df(spark, "id bigint", [(None,), (3,), *zip(range(-6, 60, 3))])
    doubled_df = transform_by_ids(
        spark.range(50), ids_df, lambda df: df.select(col("id") * 2), at_once
    )
    assert collect_tuples(doubled_df) == list(zip(range(0, 100, 6)))


def test_as_of_join_matches_latest_row_on_or_before_date(spark):
    left_df = create_df(
        spark,
        "key string, day date",
        [("a", day(0)), ("a", day(2)), ("a", day(4)), ("b", day(9))],
    )
    history_df = create_df(
        spark,
        "key string, day date, fact int",
        [("a", day(1), 1), ("a", day(2), 2), ("a", day(5), 5)],
    )
    actual = collect_tuples(
        as_of_join(left_df, history_df, ["key"], "day", "known"), "day", "known.fact"
    )
    assert actual == [(day(0), None), (day(2), 2), (day(4), 2), (day(9), None)]


def test_lookup_join_splits_skewed_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    df = session.range(60_000, numPartitions=6).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 1000)")
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_concat_preserves_order_across_chunks(spark):
    count = 2 * POSITIONS_PER_CHUNK + 5
    df = spark.range(1, count + 1).repartition(5).withColumn("key", lit("k"))
    value = col("id").cast("string")
    concatenated_df = concat_in_order(
        df,
        ["key"],
        "id",
        ",",
        all=value,
        late=when(col("id") == count, value),
        none=when(lit(False), value),
    )
    assert collect_tuples(concatenated_df) == [
        ("k", ",".join(map(str, range(1, count + 1))), str(count), None)
    ]


def test_sessions_skip_days_without_rows(frame):
    df = frame("trade_prints", [{"run_date": day(offset)} for offset in (7, 0, 4, 4)])
    assert collect_tuples(sessions(df)) == [
        (day(0), 0, None, day(4)),
        (day(4), 1, day(0), day(7)),
        (day(7), 2, day(4), None),
    ]


@pytest.mark.parametrize("column", ["row_id", "received_at"])
def test_batches_contain_every_row_once_in_order(frame, column):
    df = frame("trade_prints", [{"received_at": after_open(i // 2)} for i in range(20)])
    batches = [
        collect_tuples(batch_df, "row_id") for batch_df in split_by_range(df, column, 3)
    ]
    assert all(batches) and sum(batches, []) == collect_tuples(df, "row_id")


@pytest.mark.parametrize("short", [256, 2])
def test_chain_traversal_stops_at_missing_edges_and_cycles(spark, short):
    chains = {
        "long": {"start": "0"} | {str(i): str(i + 1) for i in range(40)},
        "loop": {"start": "a", "a": "b", "b": "c", "c": "a", "stray": "b"},
        "self": {"start": "start"},
        "cut": {"start": "a", "a": None, "b": "c"},
        "headless": {"a": "b", "b": "c", "c": "a"},
    }
    expected = []
    for chain, targets in chains.items():
        path = ["start"]
        while targets.get(path[-1]) not in (None, *path):
            path.append(targets[path[-1]])
        expected += [(chain, node, step) for step, node in enumerate(path)]
    edges = [
        (chain, *edge) for chain, targets in chains.items() for edge in targets.items()
    ]
    visited_df = traverse_chains(
        create_df(spark, "chain string, node string, target string", edges),
        "start",
        short,
    )
    assert collect_tuples(visited_df) == sorted(expected)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((250, leaf) for leaf in range(200, 250)),
        (999, 999),
        (301, 300),
        (300, 301),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(500, 600)) for _ in range(90)]
    component_by_node = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            merged = component_by_node[src] | component_by_node[dst] | {src, dst}
            component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        create_df(spark, "one bigint, other bigint", edges)
    )
    assert collect_tuples(components_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )
