"""Tests for read consistency during compaction and data skipping when filtering compacted prints by size."""

import random
import shutil

import pytest

from bellsift.cli import main
from bellsift.screens.history import History
from bellsift.sources.prints import LOT_5000
from bellsift.sources.tables import read_table
from bellsift.storage.prints import PrintTable
from bellsift.storage.published import PublishedTable
from tests.support.compare import (
    assert_same_rows,
    list_data_files,
    create_df,
    collect_tuples,
)
from tests.support.made_up import day
from tests.support.scans import count_scanned_rows


@pytest.fixture
def table(spark, frame, output_dir):
    """Return a table loaded with three batches, each containing the same print for each of three dates."""
    print_table = PrintTable(spark, output_dir)
    for batch_id in range(3):
        print_table.load(
            frame("trade_prints", [{"run_date": day(offset)} for offset in range(3)]),
            batch_id,
        )
    return print_table


def test_reads_are_consistent_before_during_and_after_compaction(spark, table):
    expected = collect_tuples(table.read())
    before_df = table.read()
    original_files = list_data_files(table.path)
    table.write_copies([day(0), day(1)])
    assert (
        collect_tuples(table.read()) == expected and len(table.read().inputFiles()) == 9
    )
    results = table.compact([day(0), day(1), day(7)])
    assert results == [(day(offset), 2, 3, 3, 3, 1) for offset in (0, 1)]
    assert collect_tuples(table.compactions.read().drop("recorded_at")) == results
    parquet_df = spark.read.parquet(table.path).select(*table.schema.names)
    assert (
        collect_tuples(table.read())
        == collect_tuples(before_df)
        == collect_tuples(parquet_df)
        == expected
    )
    assert len(table.read().inputFiles()) == 5 and original_files < list_data_files(
        table.path
    )


def test_recompacts_only_partitions_with_late_data(table, frame):
    table.compact(table.dates())
    table.load(frame("trade_prints", [{"run_date": day(1)}]), 3)
    snapshot_df = table.read()
    assert (
        table.compact(table.dates()) == [(day(1), 3, 4, 2, 4, 1)]
        and table.compact(table.dates()) == []
    )
    expected = collect_tuples(snapshot_df)
    for folder in table.superseded():
        shutil.rmtree(folder)
    assert len(expected) == 10 and collect_tuples(table.read()) == expected
    assert (
        len(list_data_files(table.path) - list_data_files(table.compactions.path)) == 3
    )


def test_size_filter_pushdown_skips_small_prints_after_compaction(
    spark, frame, output_dir
):
    table = PrintTable(spark, output_dir)
    rng = random.Random(0)
    for batch_id in range(4):
        table.load(
            frame(
                "trade_prints", [{"lot": str(rng.randrange(5500))} for _ in range(5000)]
            ),
            batch_id,
        )
    before_df = table.large(LOT_5000)
    total_bytes = sum(file.stat().st_size for file in list_data_files(output_dir))
    (result,) = table.compact(table.dates(), target_bytes=total_bytes // 8 + 1)
    after_df = table.large(LOT_5000)
    pushed_filters = (
        after_df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .apply("PushedFilters")
    )
    assert (
        "GreaterThanOrEqual(lot,5000)" in pushed_filters
        and "GreaterThanOrEqual(price,60)" in pushed_filters
    )
    assert (
        result.files_after == 8
        and count_scanned_rows(before_df) == 20_000
        and count_scanned_rows(after_df) < 6000
    )
    assert collect_tuples(after_df) == collect_tuples(before_df)


def test_compaction_removes_superseded_versions(spark, output_dir):
    schema = "run_date date, symbol string, version int"
    table = PublishedTable(
        spark, output_dir, schema, ["symbol"], lambda df: df.where("version = 1")
    )
    for version in range(2):
        table.append_batch(create_df(spark, schema, [(day(0), "A", version)]), version)
    assert table.compact([day(0)]) == [(day(0), 1, 2, 2, 1, 1)] and collect_tuples(
        table.read()
    ) == [(day(0), "A", 1)]


def test_shortlist_from_compacted_prints_matches_raw_input(
    spark, odd_dir, tmp_path, output_dir
):
    read_table(spark, odd_dir, "trade_prints").repartition(2).write.parquet(
        f"{tmp_path}/landing"
    )
    main(
        [
            "stream",
            "print-ingest",
            "--landing",
            f"{tmp_path}/landing",
            "--output",
            output_dir,
            "--max-files",
            "1",
        ]
    )
    main(["compact", "print-ingest", "--output", output_dir])
    table = PrintTable(spark, f"{output_dir}/typed_prints")
    assert collect_tuples(table.compactions.read(), "run_date") == list(
        zip(table.dates()[:-1])
    )
    assert_same_rows(
        History(spark, odd_dir, print_table=table).trade_picks(),
        History(spark, odd_dir).trade_picks(),
    )
