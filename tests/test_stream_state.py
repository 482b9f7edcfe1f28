"""Tests that the state rows a micro-batch scans scale with that batch, not with the number of earlier batches."""

import random
from functools import partial
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from bellsift.jobs.loads import CurrentTrades, ServedTrades
from bellsift.runtime.session import clone_session
from bellsift.sources.tables import read_table_at
from bellsift.storage import keyed
from bellsift.storage.keyed import KeyedTable, compute_key_ranges
from bellsift.streaming.ingest import PrintDedup
from bellsift.streaming.intraday import BuyBursts, WatchlistAlerts
from bellsift.streaming.screens import (
    AccumulationLists,
    NonregScreen,
    SymbolTotals,
    TradeShortlist,
)
from tests.support.compare import list_data_files, create_df, collect_tuples
from tests.support.made_up import (
    DAY,
    NON_REGULAR_CELLS,
    after_open,
    day,
    make_feed_body,
    write_table,
)
from tests.support.scans import counting_scans, count_scanned_rows

TOP_SYMBOL_PRINTS = [
    {"code": f"BUSY{number}", "lot": "900,000", "trade_action": "sell"}
    for number in range(15)
] * 20
# Maps each job class to a function that builds its nth batch. Every batch contains both new and existing keys.
BATCH_FACTORIES = {
    PrintDedup: lambda n: [
        {"trade_number": number} for number in (7, *range(1000 * n, 1000 * n + 1000))
    ],
    TradeShortlist: lambda n: [
        *TOP_SYMBOL_PRINTS,
        *({"code": f"S{k}-{k % 2 * n}", "trade_action": "sell"} for k in range(300)),
    ],
    NonregScreen: lambda n: [
        NON_REGULAR_CELLS,
        *({"kode_saham": f"S{k}-{n}"} for k in range(300)),
    ],
    AccumulationLists: lambda n: [
        {},
        *({"symbol": f"S{k}-{n}", "price": "50"} for k in range(300)),
    ],
    BuyBursts: lambda n: [
        dict.fromkeys(("traded_at", "received_at"), after_open(3000 * n + second))
        for second in (*range(0, 3000, 100), 2990)
    ],
    WatchlistAlerts: lambda n: [{}] * 30,
}


@pytest.fixture
def index(spark, output_dir):
    return KeyedTable(spark, output_dir, "run_date date, number bigint", "number")


def numbers(spark, values):
    return create_df(
        spark, "run_date date, number bigint", [(DAY, value) for value in values]
    )


@pytest.mark.parametrize("kind", BATCH_FACTORIES)
def test_scanned_state_rows_do_not_grow_with_batch_count(
    spark, tmp_path, output_dir, kind
):
    landing_dir = tmp_path / "landing"
    screener_path = Path(output_dir, "grids.parquet")
    landing_dir.mkdir(), screener_path.parent.mkdir()
    write_table(screener_path, "screener_rows", [{"run_date": day(-1)}] * 1000)
    extra_args = (
        [partial(read_table_at, spark, str(screener_path), "screener_rows")]
        if kind is WatchlistAlerts
        else []
    )
    # Disable dynamic partition pruning: a scan that depends on the other side of its join can't be counted in isolation.
    session = clone_session(
        spark, {"spark.sql.optimizer.dynamicPartitionPruning.enabled": "false"}
    )
    job = kind(session, output_dir, *extra_args)

    def run_batches(*batch_ids):
        for batch_id in batch_ids:
            rows = [
                {"row_id": 10_000 * batch_id + i} | row
                for i, row in enumerate(BATCH_FACTORIES[kind](batch_id))
            ]
            write_table(landing_dir / f"{batch_id}.parquet", kind.source, rows)
        job.start(str(landing_dir), max_files=1).awaitTermination()

    def run_and_count_scanned_rows(batch_id):
        with counting_scans(output_dir) as row_counts:
            run_batches(batch_id)
        return sum(row_counts)

    run_batches(0)
    baseline_rows = run_and_count_scanned_rows(1)
    run_batches(2, 3, 4)
    assert 0 < run_and_count_scanned_rows(5) <= baseline_rows <= keyed.PAGE_ROWS


def test_duplicate_lookup_scans_at_most_one_page_after_10_and_100_batches(spark, index):
    def make_batch(batch_id):
        """Build 1,000 new keys, including one late key that makes the batch's key range span the whole day."""
        key_col = when(col("id") == 0, -batch_id).otherwise(col("id") + 1000 * batch_id)
        return spark.range(999, -1, -1, 1).select(
            lit(DAY).alias("run_date"), key_col.alias("number")
        )

    rows_scanned = {}
    for batch_id in range(101):
        index.compact([DAY], batch_id)
        if batch_id in (10, 100):
            matched_df = index.probe(
                make_batch(batch_id).union(numbers(spark, [5005])), [DAY], batch_id
            )
            rows_scanned[batch_id] = count_scanned_rows(matched_df, index.path)
            assert collect_tuples(matched_df, "number") == [(5005,)]
        index.append_batch(make_batch(batch_id), batch_id)
    assert (
        0 < rows_scanned[10] <= keyed.PAGE_ROWS
        and 0 < rows_scanned[100] <= keyed.PAGE_ROWS
    )
    assert (
        len(files := list_data_files(f"{index.path}/run_date={DAY}")) < 30
        and index.read().count() == 101_000
    )
    for file in files:
        stored_keys = pq.ParquetFile(file).read()["number"].to_pylist()
        (bloom_offsets,) = zip(
            *duckdb.sql(
                f"SELECT bloom_filter_offset FROM parquet_metadata('{file}')"
            ).fetchall()
        )
        assert stored_keys == sorted(stored_keys) and all(bloom_offsets)


def test_admit_finds_all_duplicates_when_key_ranges_exceed_scan_limit(
    spark, index, monkeypatch
):
    monkeypatch.setattr(keyed, "STRETCHES", 4)
    rng = random.Random(3)
    int64_bounds = {-(2**63), 2**63 - 1}
    first_keys, second_keys = (
        set(rng.sample(range(3000), 800)) | int64_bounds for _ in range(2)
    )
    index.admit(numbers(spark, [*first_keys, None]), [DAY], 0)
    for _ in range(2):
        admitted_df = index.admit(numbers(spark, [*second_keys, None]), [DAY], 1)
        assert collect_tuples(admitted_df, "number") == [
            (None,),
            *zip(sorted(second_keys - first_keys)),
        ]


def test_large_index_uses_multiple_scans_to_read_one_page_per_sparse_key(
    spark, index, monkeypatch
):
    monkeypatch.setattr(keyed, "STRETCHES", 8)
    index.append_batch(
        spark.range(200_000).select(
            lit(DAY).alias("run_date"), col("id").alias("number")
        ),
        0,
    )
    duplicate_keys = range(7, 200_000, 5000)
    rows_scanned = {}
    for scan_bytes in (1 << 30, 1 << 16):
        monkeypatch.setattr(keyed, "BYTES_PER_SCAN", scan_bytes)
        matched_df = index.probe(numbers(spark, duplicate_keys), [DAY], 1)
        rows_scanned[scan_bytes] = count_scanned_rows(matched_df, index.path)
        assert collect_tuples(matched_df, "number") == list(zip(duplicate_keys))
    assert (
        rows_scanned[1 << 16]
        <= len(duplicate_keys) * keyed.PAGE_ROWS
        < 150_000
        < rows_scanned[1 << 30]
    )


def make_range_df(spark, *range_args, date=DAY):
    return spark.range(*range_args).select(
        lit(date).alias("run_date"), col("id").alias("number")
    )


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lookup_uses_one_join_regardless_of_scan_count(spark, index, monkeypatch):
    monkeypatch.setattr(keyed, "STRETCHES", 20)
    monkeypatch.setattr(keyed, "BYTES_PER_SCAN", 1)
    index.append_batch(make_range_df(spark, 100_000), 0)
    duplicates_df = make_range_df(spark, 7, 100_000, 2000)
    for matched_df in (
        index.probe(duplicates_df, [DAY], 1),
        index.read_matching(duplicates_df, ["number"]),
    ):
        assert (
            get_optimized_plan(matched_df).count("parquet") >= 3
            and get_optimized_plan(matched_df).count("Join ") == 1
        )
        assert count_scanned_rows(matched_df, index.path) <= 50 * keyed.PAGE_ROWS
        assert collect_tuples(matched_df, "number") == list(
            zip(range(7, 100_000, 2000))
        )


def test_probe_uses_one_scan_for_dense_partition_and_one_page_for_late_key(
    spark, index, monkeypatch
):
    monkeypatch.setattr(keyed, "BYTES_PER_SCAN", 1)
    index.append_batch(
        make_range_df(spark, 0, 60_000, 2).union(
            make_range_df(spark, 30_000, date=day(-1))
        ),
        0,
    )
    incoming_df = make_range_df(spark, 0, 60_000, 3).union(
        make_range_df(spark, 7, 8, date=day(-1))
    )
    matched_df = index.probe(incoming_df, [day(-1), DAY], 1)
    assert (
        get_optimized_plan(matched_df).count("parquet") == 2
        and count_scanned_rows(matched_df, index.path) <= 30_000 + keyed.PAGE_ROWS
    )
    assert collect_tuples(matched_df, "run_date", "number") == [
        (day(-1), 7),
        *((DAY, number) for number in range(0, 60_000, 6)),
    ]


def test_merge_nearby_ranges_merges_only_across_small_gaps():
    key_ranges = [(0, 0), (1000, 1100), (1110, 1200), (1205, 1300)]
    assert keyed.merge_nearby_ranges(key_ranges, 1) == [(0, 0), (1000, 1300)]
    assert keyed.merge_nearby_ranges(key_ranges, 3) == [
        (0, 0),
        (1000, 1100),
        (1110, 1300),
    ]
    assert (
        keyed.merge_nearby_ranges(key_ranges, 4) == key_ranges
        and keyed.merge_nearby_ranges([], 1) == []
    )


def test_upsert_looks_up_trades_once_without_rereading_its_own_writes(
    spark, frame, output_dir
):
    current_trades = CurrentTrades(spark, output_dir)
    for load_id, trade_numbers in enumerate([range(2000), [7, *range(2000, 4000)]]):
        prints = [
            {"trade_number": number, "row_id": 4000 * load_id + number}
            for number in trade_numbers
        ]
        with counting_scans(current_trades.used_prints.path) as row_counts:
            current_trades.upsert(frame("trade_prints", prints))
    assert 0 < sum(row_counts) <= keyed.PAGE_ROWS
    assert collect_tuples(
        current_trades.table.read().where("copies <> 1"),
        "trade_number",
        "row_id",
        "copies",
    ) == [(7, 4007, 2)]
    assert current_trades.table.read().count() == 4000


@pytest.mark.parametrize(
    "kind, one, other", [("bigint", -(2**63), 2**63 - 1), ("string", "A", "")]
)
def test_insert_missing_skips_existing_keys_including_null(
    spark, output_dir, kind, one, other
):
    schema = f"run_date date, name {kind}, load int"
    table = KeyedTable(spark, output_dir, schema, "name")
    for load_id, keys in enumerate([(None, one), (None, one, other)]):
        table.insert_missing(
            create_df(spark, schema, [(DAY, key, load_id) for key in keys]), ["name"]
        )
    assert collect_tuples(table.read(), "load", "name") == [
        (0, None),
        (0, one),
        (1, other),
    ]


def test_load_with_one_existing_trade_scans_only_matching_pages(
    spark, frame, output_dir
):
    served_trades = ServedTrades(spark, output_dir)
    current_trades = CurrentTrades(spark, output_dir)
    for load_id, trade_numbers in enumerate(
        [range(10_000), [7, *range(10_000, 10_100)]]
    ):
        prints = [
            {"trade_number": number, "row_id": 20_000 * load_id + number}
            for number in trade_numbers
        ]
        with counting_scans(served_trades.table.path) as served_row_counts:
            served_trades.load_new(
                frame(
                    "feed_pages",
                    [{"page_id": load_id, "body": make_feed_body(*prints)}],
                )
            )
        with counting_scans(current_trades.used_prints.path) as print_row_counts:
            current_trades.upsert(frame("trade_prints", prints))
    assert (
        0 < sum(served_row_counts) <= keyed.PAGE_ROWS
        and 0 < sum(print_row_counts) <= 3 * keyed.PAGE_ROWS
    )
    assert served_trades.table.read().count() == 10_100
    assert collect_tuples(current_trades.table.read().groupBy("copies").count()) == [
        (1, 10_099),
        (2, 1),
    ]


def test_compute_key_ranges_splits_at_largest_gaps(cluster_spark):
    keys_df = numbers(cluster_spark, [1, 2, 3, 3, 5, 70, 1000, 1001, None]).select(
        "number"
    )
    assert compute_key_ranges(keys_df, 3) == [(1, 5), (70, 70), (1000, 1001)]
    assert compute_key_ranges(keys_df, 9) == [(1, 3), (5, 5), (70, 70), (1000, 1001)]
    assert compute_key_ranges(keys_df.where("number IS NULL"), 9) == []


def test_symbol_totals_uses_rocksdb_state_store_without_changing_session_config(
    spark, frame, tmp_path, output_dir
):
    job = SymbolTotals(spark, output_dir)
    original_conf = spark.conf.getAll
    frame("trade_prints", [{}, {"code": "OTHER"}]).write.parquet(f"{tmp_path}/landing")
    job.start(f"{tmp_path}/landing").awaitTermination()
    assert (
        any(Path(job.checkpoint_dir).rglob("*.changelog"))
        and spark.conf.getAll == original_conf
    )
    assert spark.read.format("statestore").load(job.checkpoint_dir).count() == 2
