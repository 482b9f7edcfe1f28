"""Test the report catalog: read and write modes, SQL access and shuffle-free bucketed joins."""

import uuid

import pytest
from pyspark.sql.functions import lit

from bellsift.cli import main
from bellsift.jobs.screeners import NonregScreener, Run
from bellsift.reports.catalog import QUOTES_TABLE, ReportCatalog, estimate_num_buckets
from bellsift.runtime.workspace import materialize
from tests.support.compare import list_data_files, create_df, collect_tuples
from tests.support.made_up import (
    NON_REGULAR_CELLS,
    day,
    make_exchange_cells,
    make_exchange_html,
    make_usable_details,
)


def make_database_name():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def catalog(cluster_spark, output_dir):
    return ReportCatalog(cluster_spark, output_dir, make_database_name(), buckets=4)


@pytest.fixture
def picks(cluster_spark):
    schema = "symbol string, run_date date, price bigint"
    return lambda *rows: create_df(
        cluster_spark, schema, [(symbol, day(offset), 100) for offset, symbol in rows]
    )


def read_report_keys(catalog, name):
    return [
        ((date - day(0)).days, symbol)
        for date, symbol in collect_tuples(catalog.report(name), "run_date", "symbol")
    ]


def test_read_append_and_overwrite_apply_only_to_target_report(catalog, picks):
    catalog.report("Higher Price", "append", picks((0, "KEPT")))
    other_report_files = list_data_files(
        catalog.table("Higher Price").path.removeprefix("file:")
    )
    catalog.report("Daily", "overwrite", picks((0, "A"), (1, "B")))
    catalog.report("Daily", "append", picks((1, "B")))
    assert read_report_keys(catalog, "Daily") == [(0, "A"), (1, "B"), (1, "B")]
    catalog.report(
        "Daily", "overwrite", catalog.report("Daily").where("symbol = 'B'").distinct()
    )
    assert read_report_keys(catalog, "Daily") == [(1, "B")] and read_report_keys(
        catalog, "Higher Price"
    ) == [(0, "KEPT")]
    assert other_report_files and all(file.exists() for file in other_report_files)


def test_catalog_lists_empty_reports_and_rejects_invalid_arguments(catalog, picks):
    descriptions = {
        table.description
        for table in catalog.spark.catalog.listTables(catalog.database)
    }
    assert descriptions == {
        "Daily",
        "Cummulative",
        "Higher Price",
        "Non Regular",
        "> 5000 Lot",
        "Quotes",
    }
    assert (
        catalog.report("> 5000 Lot").isEmpty()
        and "total_lot" in catalog.report("> 5000 Lot").columns
    )
    with pytest.raises(KeyError, match="Weekly"):
        catalog.report("Weekly")
    for mode, df in (("write", picks()), ("read", picks()), ("append", None)):
        with pytest.raises(ValueError):
            catalog.report("Daily", mode, df)
    with pytest.raises(ValueError, match="in use"):
        ReportCatalog(catalog.spark, "/another/folder", catalog.database)


def test_reopened_tables_join_without_a_shuffle(catalog, picks, output_dir):
    quotes = [
        ("A", day(0), 500, 1.0),
        ("A", day(1), 120, 1.0),
        ("A", day(2), 90, 1.0),
        ("A", day(3), 1, 0.0),
    ]
    schema = "symbol string, run_date date, close_price bigint, lots double"
    catalog.report(QUOTES_TABLE, "overwrite", create_df(catalog.spark, schema, quotes))
    catalog.report("Daily", "append", picks((0, "A"), (0, "a")))
    catalog.report("Non Regular", "append", picks((2, "A")))

    reopened = ReportCatalog(catalog.spark, output_dir, make_database_name(), buckets=7)
    tracked_df = reopened.tracked_picks()
    joined_df = catalog.spark.sql(
        "SELECT * FROM {0}.daily JOIN {0}.quotes USING (symbol)".format(
            reopened.database
        )
    )
    for df in (tracked_df, joined_df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "Exchange" not in plan
    assert joined_df.count() == 4
    assert collect_tuples(
        tracked_df,
        "tab_name",
        "symbol",
        "sessions_since",
        "last_close",
        "best_close",
        "price_factor",
    ) == [
        ("Daily", "A", 2, 90, 120, 0.9),
        ("Daily", "a", 0, None, None, None),
        ("Non Regular", "A", 0, None, None, None),
    ]


def test_bucket_count_scales_with_largest_row_count_regardless_of_compression(spark):
    small_df = spark.range(10)
    large_df = materialize(spark.range(3_000_000).select(lit(100).alias("close_price")))
    assert (
        estimate_num_buckets(small_df.limit(0)) == estimate_num_buckets(small_df) == 2
    )
    assert (
        estimate_num_buckets(large_df) == estimate_num_buckets(small_df, large_df) == 6
    )


def test_append_uses_more_tasks_than_buckets_and_writes_one_file_per_date_and_bucket(
    cluster_spark, output_dir
):
    table = ReportCatalog(
        cluster_spark, output_dir, make_database_name(), buckets=2
    ).table(QUOTES_TABLE)
    quotes = [(f"S{i}", day(offset)) for i in range(20) for offset in range(10)]
    table.append(create_df(cluster_spark, "symbol string, run_date date", quotes))
    files = list_data_files(table.path.removeprefix("file:"))
    task_ids = {file.name.split("-")[1] for file in files}
    assert len(files) == 10 * table.buckets and len(task_ids) > table.buckets
    assert collect_tuples(table.read(), "symbol", "run_date") == sorted(quotes)


def test_screener_publishes_picks_and_removes_stale_ones(catalog, land, tmp_path):
    def run_screener(**cells):
        pages = [{"html": make_exchange_html([make_exchange_cells(**cells)])}]
        data_dir = land(exchange_pages=pages, detail_pages=make_usable_details("AAAAA"))
        NonregScreener(
            Run(catalog.spark, data_dir, f"{tmp_path}/screens", catalog=catalog)
        ).execute()
        return collect_tuples(
            catalog.report("Non Regular"), "symbol", "list_pos", "price", "value_ratio"
        )

    assert run_screener(**NON_REGULAR_CELLS) == [("AAAAA", 1, 100, 5.0)]
    assert run_screener() == []


def test_cli_writes_and_displays_report(picks, tmp_path, output_dir, capsys):
    picks((0, "SHOWN")).write.parquet(f"{tmp_path}/rows")
    catalog_args = ["--catalog", output_dir, "--database", make_database_name()]
    main(
        [
            "report",
            "Daily",
            *catalog_args,
            "--mode",
            "append",
            "--source",
            f"{tmp_path}/rows",
        ]
    )
    main(["sql", "SELECT lower(symbol) FROM daily", *catalog_args])
    stdout = capsys.readouterr().out
    assert "SHOWN" in stdout and "shown" in stdout
