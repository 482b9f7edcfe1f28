"""Test the physical plan properties that determine query scalability."""

import pytest

from bellsift.functions.dates import DateRange
from bellsift.operators import ranking
from bellsift.plans import exchange, grids, pages, trades
from bellsift.runtime.workspace import materialize
from bellsift.screens.accumulation import get_daily_picks
from bellsift.screens.history import History
from bellsift.sources.tables import read_table
from tests.support.made_up import day


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that prints query plans without truncation."""
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    verbose_session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return verbose_session


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        trades.trade_shortlist,
        trades.trade_filter_variants,
        grids.accumulation_cumulative_list,
        exchange.nonreg_high_ratio,
    ],
)
def test_screen_scans_source_table_once(session, odd_dir, query, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    result_df = query(session, odd_dir)
    assert [get_physical_plan(df).count("FileScan") for df in materialized_dfs] == [
        1
    ] and odd_dir not in get_physical_plan(result_df)


def test_unused_columns_are_pruned(session, odd_dir):
    assert "ReadSchema: struct<page_id:bigint,ticked:string>" in get_physical_plan(
        pages.screener_ticked_rows(session, odd_dir)
    )
    top_symbols_plan = get_physical_plan(trades.trade_top_symbols(session, odd_dir))
    assert (
        "ReadSchema: struct<run_date:date,code:string,price:string,lot:string>"
        in top_symbols_plan
    )


def test_date_and_view_filters_are_pushed_down(session, odd_dir):
    filtered_df = read_table(session, odd_dir, "feed_pages").where(
        DateRange(first=day(1)).holds()
    )
    assert f"GreaterThanOrEqual(run_date,{day(1)})" in get_physical_plan(filtered_df)
    assert f"EqualTo(run_date,{day(1)})" in get_physical_plan(
        History(session, odd_dir, [day(1)]).trade_picks()
    )
    assert "EqualTo(summary_mode,daily)" in get_physical_plan(
        get_daily_picks(read_table(session, odd_dir, "screener_rows"))
    )


def test_skewed_groups_are_partially_aggregated_before_every_shuffle(session, odd_dir):
    plan_lines = get_physical_plan(History(session, odd_dir).picks()).splitlines()
    shuffle_inputs = [
        child for line, child in zip(plan_lines, plan_lines[1:]) if "Exchange" in line
    ]
    assert shuffle_inputs and all("partial" in line.lower() for line in shuffle_inputs)


def test_shortlist_ranking_avoids_per_date_row_number_window_for_any_input_size(
    session, cluster_spark, odd_dir
):
    for spark_session in (session, cluster_spark):
        plan_lines = get_physical_plan(
            grids.accumulation_daily_list(spark_session, odd_dir)
        ).splitlines()
        windows = [line for line in plan_lines if "Window" in line]
        assert len(windows) == 1 and "sum(_rows" in windows[0]


def test_verdict_filter_does_not_duplicate_json_parsing(session, odd_dir):
    assert (
        get_physical_plan(
            pages.feed_page_cursor(session, odd_dir).where("verdict = 'prints'")
        ).count("from_json")
        == 1
    )
