"""Tests for incremental refresh jobs: the mart, the completeness check, stored views and stage counts."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, date_add, lit, sqrt

from bellsift.cli import main
from bellsift.jobs.completeness import FeedCompleteness
from bellsift.jobs.loads import GridHistory
from bellsift.jobs.mart import SymbolDayMart
from bellsift.jobs.screeners import LargeTradeScreener, NonregScreener, Run
from bellsift.operators.counts import ObservedStageCounts, stage_counts, count_by_stage
from bellsift.screens.history import History
from tests.support.compare import list_data_files, collect_tuples
from tests.support.made_up import (
    NON_REGULAR_CELLS,
    day,
    make_exchange_cells,
    make_exchange_html,
    make_feed_body,
)


def test_mart_rebuilds_only_affected_dates_and_recovers_from_failure(
    spark, land, output_dir, monkeypatch
):
    input_dir = land(
        exchange_rows=[NON_REGULAR_CELLS, {"run_date": day(1)}, {}],
        trade_prints=[{"trade_action": "sell"}],
    )
    mart = SymbolDayMart(spark, output_dir)
    history = History(spark, input_dir)
    assert mart.refresh(
        replace(history, last_row_ids={"exchange_rows": 2, "trade_prints": 0})
    ) == [day(0), day(1)]
    assert collect_tuples(mart.table.read([day(0)]), "net_lot", "reports") == [
        (0, ["higher_price", "non_regular"])
    ]
    unaffected_files = list_data_files(f"{mart.table.path}/run_date={day(1)}")

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(mart.progress, "record", None)
        mart.refresh(history)
    assert mart.refresh(history) == [day(0)]
    rows = collect_tuples(
        mart.table.read(), "run_date", "large_prints", "net_lot", "reports"
    )
    assert rows == [(day(0), 1, -5000, ["lot_5000"]), (day(1), 0, 0, [])]
    files_before = list_data_files(output_dir)
    main(["refresh-mart", "--input", input_dir, "--output", output_dir])
    assert unaffected_files < files_before == list_data_files(output_dir)


def test_missing_trades_are_tracked_until_feed_returns_them(spark, land, output_dir):
    def run_completeness_check(pages):
        prints = [
            {"trade_number": 3, "code": None},
            {"trade_number": 3, "lot": "9,000", "price": "59"},
            {},
        ]
        main(
            [
                "check-feed",
                "--input",
                land(feed_pages=pages, trade_prints=prints),
                "--output",
                output_dir,
            ]
        )
        return FeedCompleteness(spark, output_dir)

    trades_matching_both_filters = (
        {"trade_number": number, "price": "1,000"} for number in (1, 2)
    )
    pages = [
        {"body": make_feed_body({"trade_number": 1, "lot": "N/A"})},
        {
            "body": make_feed_body(*trades_matching_both_filters),
            "min_lot": 1000,
            "price_from": 1000,
        },
        {"body": None, "run_date": day(1)},
    ]
    job = run_completeness_check(pages)
    assert collect_tuples(
        job.missing.read(),
        "trade_number",
        "lot",
        "sighted_in",
        "page_id",
        "row_no",
        "row_id",
    ) == [
        (2, "5,000", "feed_pages", 2, 2, None),
        (3, "5,000", "trade_prints", None, None, 1),
    ]
    assert collect_tuples(job.summary.read()) == [
        (day(0), 1000, 1000, 2, 0, 0, None, None),
        (day(0), 5000, 60, 3, 2, 10_000, 2, 3),
        (day(1), 5000, 60, 0, 0, 0, None, None),
    ]
    assert (
        run_completeness_check(
            [*pages, {"body": make_feed_body({"trade_number": 2}, {"trade_number": 3})}]
        )
        .missing.read()
        .isEmpty()
    )


def test_selecting_views_by_join_prunes_other_partitions(
    cluster_spark, frame, output_dir
):
    modes = ("daily", "cumulative", "")
    methods = ("non-retail", "market maker")
    views = [
        {"summary_mode": mode, "flow_method": method}
        for mode in modes
        for method in methods
    ]
    history = GridHistory(cluster_spark, output_dir)
    history.start_from(
        frame(
            "screener_rows",
            [view | {"run_date": day(n)} for view in views for n in range(3)],
        )
    )
    assert history.views().where("summary_mode = ''").count() == 6
    # Deliberately corrupt the files outside the selected partition so that the query fails if it opens any of them.
    for file in list_data_files(output_dir):
        if f"{day(1)}/mode=daily/method=market maker" not in str(file):
            file.write_bytes(b"not parquet")
    listings_df = frame(
        "screener_rows",
        [{"run_date": day(1), "flow_method": "market maker"}, {"symbol": "OTHER"}],
    )
    picks_df = listings_df.join(frame("detail_pages", [{"symbol": "AAAAA"}]), "symbol")
    result_df = history.behind("daily", picks_df)
    assert collect_tuples(result_df, "run_date", "summary_mode", "flow_method") == [
        (day(1), "daily", methods[1])
    ]


def test_overwriting_date_removes_stale_views(spark, frame, output_dir):
    history = GridHistory(spark, output_dir)
    history.start_from(frame("screener_rows", [{}, {"summary_mode": "cumulative"}]))
    history.start_from(frame("screener_rows", [{"symbol": "NEW"}]))
    assert collect_tuples(history.table.read(), "summary_mode", "symbol") == [
        ("daily", "NEW")
    ]


def test_observed_stage_counts_are_exact_and_need_no_scan(spark):
    df = spark.range(100_000).withColumn(
        "run_date", date_add(lit(day(0)), sqrt(col("id") * 900).cast("int"))
    )
    counts = ObservedStageCounts()
    stages = {"all": True, "some": col("id") % 7 == 0, "none": False}
    counts.store(df, **stages)
    assert not counts.table(spark).inputFiles()
    assert collect_tuples(counts.table(spark)) == collect_tuples(
        stage_counts(count_by_stage(df, **stages))
    )


def test_screeners_record_stage_counts_per_date(cluster_spark, land, output_dir):
    summary_html = make_exchange_html(
        [make_exchange_cells(**NON_REGULAR_CELLS), make_exchange_cells(nilai="-")]
    )
    duplicate_pages = [{"body": make_feed_body({}, {"lot": "N/A"})}] * 2
    input_dir = land(
        exchange_pages=[{"html": summary_html}, {}],
        feed_pages=[*duplicate_pages, {"run_date": day(1)}],
    )

    def run_and_collect_counts(screener_cls):
        screener = screener_cls(Run(cluster_spark, input_dir, output_dir))
        screener.execute()
        return [
            dict(
                collect_tuples(
                    screener.stage_counts().read([day(n)]), "stage", "row_count"
                )
            )
            for n in range(2)
        ]

    common_counts = {
        "pages": 2,
        "accepted_pages": 1,
        "page_rows": 2,
        "readable_rows": 1,
    }
    assert run_and_collect_counts(NonregScreener) == [
        common_counts | {"picked": 2, "higher_price": 0, "non_regular": 0},
        {},
    ]
    first_day_counts, second_day_counts = run_and_collect_counts(LargeTradeScreener)
    assert first_day_counts == common_counts | {"picked": 1, "lot_5000": 0}
    assert second_day_counts == dict.fromkeys(first_day_counts, 0) | {"pages": 1}
