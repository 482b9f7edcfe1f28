"""Test batch job outputs, failure recovery and idempotency. All malformed input is synthetic."""

import pytest
from pyspark.sql.functions import col, get, raise_error, when

from bellsift.functions.dates import DateRange
from bellsift.functions.html import tidy
from bellsift.jobs import end_of_day, intake
from bellsift.jobs.backfill import Outbox, ShortlistHistory
from bellsift.jobs.delivery import Corrections, RetryQueue
from bellsift.jobs.loads import CurrentTrades, GridHistory, QuoteHistory, ServedTrades
from bellsift.jobs.screeners import (
    DAILY_SCREENERS,
    AccumulationScreener,
    LargeTradeScreener,
    NonregScreener,
    Run,
)
from bellsift.runtime.workspace import materialize
from bellsift.screens.history import History
from bellsift.sources import detail, feed, grid
from bellsift.sources.prints import InvalidPrintError
from tests.support import brute_force
from tests.support.compare import assert_same_rows, list_data_files, collect_tuples
from tests.support.made_up import (
    NON_REGULAR_CELLS,
    after_open,
    day,
    make_exchange_cells,
    make_exchange_html,
    make_feed_body,
    make_grid_html,
    make_usable_details,
)


def test_accumulation_screener_writes_all_outputs_idempotently(spark, land, output_dir):
    daily_rows = [
        ["NOPAGE", "100"],
        ["GOOD ⭐", "100"],
        ["GOOD", "100"],
        ["ODD", "1,250"],
        ["BLANK", "100"],
    ]
    pages = [
        {"html": make_grid_html(daily_rows)},
        {
            "html": make_grid_html([["GOOD", "100"], ["SLOW", "200"]]),
            "summary_mode": "cumulative",
        },
        {"html": make_grid_html([["GOOD", "100"]], title="no date")},
    ]
    details = [
        *make_usable_details("GOOD", "SLOW", "BLANK"),
        {"symbol": "BLANK", "html": None},
    ]
    screener = AccumulationScreener(
        Run(spark, land(screener_pages=pages, detail_pages=details), output_dir)
    )
    screener.execute()
    screener.execute()

    reports = collect_tuples(screener.stored_reports(), "report", "list_pos", "symbol")
    assert reports == [("cumulative", 1, "SLOW"), ("daily", 1, "GOOD")]
    messages_df = (
        screener.outbox().read().withColumn("first_file", get("attachments", 0))
    )
    assert collect_tuples(messages_df, "report_no", "list_pos", "first_file") == [
        (1, 0, "screenshot/2025-09-01_nr_daily.png"),
        (1, 1, "screenshot/2025-09-01_GOOD_tc_overview.png"),
        (2, 0, "screenshot/2025-09-01_nr_cummulative.png"),
        (2, 1, "screenshot/2025-09-01_SLOW_tc_overview.png"),
    ]
    assert collect_tuples(screener.quarantine().read(), "reason", "symbol") == [
        ("bad_price", "ODD"),
        ("no_date", None),
        ("no_detail_page", "GOOD "),
        ("no_detail_page", "NOPAGE"),
        ("unusable_detail_page", "BLANK"),
    ]
    counts = dict(collect_tuples(screener.stage_counts().read(), "stage", "row_count"))
    assert counts == dict(
        pages=3,
        accepted_pages=2,
        page_rows=7,
        first_listings=7,
        picked=5,
        daily=1,
        cumulative=1,
    )


def test_nonreg_screener_writes_and_overwrites_only_processed_dates(
    spark, land, output_dir
):
    def run_screener(pages, dates=DateRange()):
        screener = NonregScreener(
            Run(
                spark,
                land(exchange_pages=pages, detail_pages=make_usable_details("AAAAA")),
                output_dir,
                dates,
            )
        )
        screener.execute()
        return screener

    original_html = make_exchange_html([make_exchange_cells(**NON_REGULAR_CELLS)])
    run_screener(
        [{"run_date": day(offset), "html": original_html} for offset in range(3)],
        DateRange(last=day(1)),
    )
    revised_html = make_exchange_html(
        [
            make_exchange_cells(**NON_REGULAR_CELLS, tertinggi="500"),
            make_exchange_cells(kode_saham="BAD", nilai="-"),
        ]
    )
    screener = run_screener([{"run_date": day(1), "html": revised_html}])

    expected_editions = [
        (day(0), "higher_price"),
        (day(0), "non_regular"),
        (day(1), "non_regular"),
    ]
    assert (
        collect_tuples(screener.stored_reports(), "run_date", "report")
        == expected_editions
    )
    assert collect_tuples(screener.outbox().read(), "run_date", "report") == sorted(
        expected_editions * 2
    )
    rejects = collect_tuples(
        screener.quarantine().read(), "symbol", "reason", "raw_value"
    )
    assert rejects == [("BAD", "bad_measure", '{"nilai":"-"}')]


def test_large_trade_screener_deduplicates_refetched_pages(spark, land, output_dir):
    first_body = make_feed_body({"trade_number": 1}, {"trade_number": 2, "lot": "N/A"})
    pages = [
        {"http_status": 429},
        {"body": first_body},
        {"body": first_body},
        {"cursor_sent": "2", "body": make_feed_body({"trade_number": 1})},
    ]
    config = Run(
        spark,
        land(feed_pages=pages, detail_pages=make_usable_details("AAAAA")),
        output_dir,
        link_base="https://charts.example",
    )
    screener = LargeTradeScreener(config)
    screener.execute()
    reports = collect_tuples(screener.stored_reports(), "total_count", "link")
    assert reports == [(2, "https://charts.example/stock_detail/AAAAA")]
    rejects = collect_tuples(
        screener.quarantine().read(), "reason", "page_id", "raw_value"
    )
    assert rejects == [("bad_lot", 2, "N/A"), ("http_error", 1, "429")]


@pytest.mark.parametrize(
    "table, failing", [("feed_pages", "trades"), ("screener_pages", "accumulation")]
)
def test_end_of_day_isolates_screener_failure_and_resumes(
    spark, odd_dir, output_dir, table, failing
):
    other_screeners = [name for name in DAILY_SCREENERS if name != failing]
    broken_config = Run(
        spark, odd_dir, output_dir, table_paths={table: f"{odd_dir}/not landed"}
    )
    assert end_of_day.run_screeners(broken_config, "today") == {
        failing: "failed"
    } | dict.fromkeys(other_screeners, "finished")
    first_run_files = list_data_files(output_dir)

    config = Run(spark, odd_dir, output_dir)
    assert end_of_day.run_screeners(config, "today") == {
        failing: "finished"
    } | dict.fromkeys(other_screeners, "skipped")
    assert first_run_files < list_data_files(output_dir)
    assert_same_rows(
        end_of_day.read_edition_summaries(config), brute_force.stored_editions(odd_dir)
    )
    attempts_df = end_of_day.attempts(config).read().where(col("screener") == failing)
    assert collect_tuples(attempts_df, "attempt", "outcome") == [
        (1, "failed"),
        (1, "started"),
        (2, "finished"),
        (2, "started"),
    ]
    outbox_screeners = collect_tuples(
        spark.read.parquet(f"{output_dir}/outbox").select("screener").distinct()
    )
    assert outbox_screeners == sorted(zip(DAILY_SCREENERS))


def test_backfill_resumes_after_last_completed_date(
    spark, land, output_dir, monkeypatch
):
    history = History(
        spark, land(screener_rows=[{"run_date": day(offset)} for offset in range(3)])
    )
    interrupted_job = ShortlistHistory(spark, output_dir)
    assert interrupted_job.backfill(history, DateRange(last=day(0))) == [day(0)]
    completed_files = list_data_files(interrupted_job.table.path)

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(interrupted_job.finished, "record", raise_interrupted)
    with pytest.raises(InterruptedError):
        interrupted_job.backfill(history, step=1)

    resumed_job = ShortlistHistory(spark, output_dir)
    assert resumed_job.backfill(history) == [day(1), day(2)]
    assert resumed_job.backfill(history) == []
    assert collect_tuples(resumed_job.table.read(), "run_date") == [
        (day(0),),
        (day(1),),
        (day(2),),
    ]
    assert completed_files < list_data_files(resumed_job.table.path)


def test_requeueing_a_date_does_not_duplicate_messages(spark, land, output_dir):
    history = History(spark, land(screener_rows=[{}], trade_prints=[{}]))
    outbox = Outbox(spark, output_dir)
    outbox.queue(history)
    outbox.queue(history)
    queued = collect_tuples(outbox.table.read(), "message_no", "report", "symbol")
    assert queued == [
        (1, "daily", None),
        (2, "daily", "AAAAA"),
        (3, "lot_5000", None),
        (4, "lot_5000", "AAAAA"),
    ]


def test_exchange_page_upsert_is_idempotent(spark, frame, output_dir):
    history = QuoteHistory(spark, output_dir)
    history.start_from(
        frame(
            "exchange_rows",
            [{"kode_saham": "OLD", "run_date": day(-1)}, {}, {"kode_saham": "SAFE"}],
        )
    )
    old_partition_files = list_data_files(f"{history.table.path}/run_date={day(-1)}")
    rows = [
        make_exchange_cells(penutupan="200"),
        make_exchange_cells(kode_saham="NEW"),
        make_exchange_cells(kode_saham="SAFE", volume=""),
    ]
    for _ in range(2):
        history.upsert(frame("exchange_pages", [{"html": make_exchange_html(rows)}]))
        stored = collect_tuples(
            history.table.read(), "symbol", "close_price", "outcome"
        )
        assert stored == [
            ("AAAAA", 200, "updated"),
            ("NEW", 100, "inserted"),
            ("OLD", 100, "kept"),
            ("SAFE", 100, "kept"),
        ]
        assert collect_tuples(history.quarantine.read(), "reason", "raw_value") == [
            ("bad_measure", '{"volume":""}')
        ]
    assert (
        list_data_files(f"{history.table.path}/run_date={day(-1)}")
        == old_partition_files
    )


def test_recaptured_view_is_fully_replaced(spark, frame, output_dir):
    history = GridHistory(spark, output_dir)
    history.start_from(
        frame(
            "screener_rows",
            [{"symbol": "GONE"}, {"symbol": "STAYS", "liquid_only": True}],
        )
    )
    html = make_grid_html([["200", "NEW"]], headers=["price", "symbol"])
    for _ in range(2):
        history.replace_views(
            frame(
                "screener_pages",
                [{"html": html}, {"html": html, "summary_mode": "cumulative"}],
            )
        )
        stored = collect_tuples(history.table.read(), "outcome", "symbol", "price")
        assert stored == [
            ("added", "NEW", "200"),
            ("kept", "STAYS", "100"),
            ("replaced", "NEW", "200"),
        ]


def test_upsert_keeps_latest_print_regardless_of_batch_order(spark, frame, output_dir):
    trades = CurrentTrades(spark, output_dir)
    amended_df = frame("trade_prints", [{"row_id": 9, "trade_number": 1, "lot": "900"}])
    trades.upsert(amended_df, "later")
    trades.upsert(
        frame(
            "trade_prints",
            [{"trade_number": 1}, {"trade_number": 1}, {"trade_number": None}],
        ),
        "earlier",
    )
    trades.upsert(amended_df, "later")
    assert collect_tuples(trades.table.read(), "row_id", "lot", "copies") == [
        (9, 900, 3)
    ]


def test_served_trades_resume_after_last_loaded_page(spark, frame, output_dir):
    pages = [
        {"body": make_feed_body({"trade_number": 1})},
        {"body": make_feed_body({"trade_number": 1, "lot": "9"}, {"trade_number": 2})},
    ]
    ServedTrades(spark, output_dir).load_new(frame("feed_pages", pages[:1]))
    trades = ServedTrades(spark, output_dir)
    trades.load_new(frame("feed_pages", pages))
    files = list_data_files(output_dir)
    trades.load_new(frame("feed_pages", pages))
    assert collect_tuples(trades.table.read(), "trade_number", "page_id", "lot") == [
        (1, 1, "5,000"),
        (2, 2, "5,000"),
    ]
    assert list_data_files(output_dir) == files


def test_invalid_prints_are_quarantined_or_raise_in_strict_mode(frame, output_dir):
    prints_df = frame(
        "trade_prints", [{}, {"code": None, "price": "x"}, {"lot": "7.5"}]
    )
    with pytest.raises(InvalidPrintError):
        intake.ingest_prints(prints_df, output_dir, strict=True)
    assert not list_data_files(output_dir)
    accepted, rejected = intake.ingest_prints(prints_df, output_dir)
    assert collect_tuples(accepted.read(), "row_id", "lot") == [(1, 5000)]
    assert collect_tuples(rejected.read(), "reason", "price", "lot") == [
        ("bad_lot", "100", "7.5"),
        ("no_code", "x", "5,000"),
    ]


def test_corrected_rows_are_removed_from_quarantine(frame, output_dir):
    _, quarantine = intake.ingest_exchange_rows(
        frame("exchange_rows", [{"nilai": "-", "kode_saham": ""}]), output_dir
    )
    assert collect_tuples(quarantine.read(), "column_name", "reason") == [
        ("kode_saham", "missing"),
        ("nilai", "unreadable"),
    ]
    accepted, quarantine = intake.ingest_exchange_rows(
        frame("exchange_rows", [{}]), output_dir
    )
    assert accepted.read().count() == 1 and quarantine.read().isEmpty()


def test_invalid_sheet_rows_are_quarantined_with_reason(spark, frame, output_dir):
    cells = [
        ["date", "symbol", "price"],
        ["#REF!", "A", "1"],
        ["05-9-2024", "", "1"],
        ["2024-09-05", "A"],
    ]
    intake.import_sheets(
        frame(
            "sheet_rows",
            [{"row_no": n, "cells": row} for n, row in enumerate(cells, 1)],
        ),
        output_dir,
    )
    rejected_df = spark.read.parquet(f"{output_dir}/imported_reports_quarantine")
    assert collect_tuples(rejected_df, "row_no", "reason") == [
        (2, "bad_date"),
        (3, "no_symbol"),
        (4, "bad_price"),
    ]


def test_import_recovers_from_failure_between_table_writes(
    spark, frame, output_dir, monkeypatch
):
    cells = [["date", "symbol", "price"], ["#REF!", "A", "1"], ["2024-09-05", "A", "1"]]
    sheet_df = frame(
        "sheet_rows", [{"row_no": n, "cells": row} for n, row in enumerate(cells, 1)]
    )
    original_add_edition = intake.add_edition

    def fail_on_quarantine_write(df, path, edition):
        if path.endswith("quarantine"):
            raise InterruptedError
        original_add_edition(df, path, edition)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(intake, "add_edition", fail_on_quarantine_write)
        intake.import_sheets(sheet_df, output_dir)
    for _ in range(2):
        assert collect_tuples(intake.import_sheets(sheet_df, output_dir), "row_no") == [
            (3,)
        ]
        assert collect_tuples(
            spark.read.parquet(f"{output_dir}/imported_reports_quarantine"), "row_no"
        ) == [(2,)]


def test_incremental_run_does_not_parse_old_pages(
    spark, frame, tmp_path, output_dir, monkeypatch
):
    def land_and_screen(offset):
        title = f"[{day(offset)}]"
        metadata = {"page_id": offset, "fetched_at": after_open(offset)}
        pages = {
            "screener_pages": [
                metadata | {"html": make_grid_html([["AAAAA", "100"]], title=title)}
            ],
            "detail_pages": [
                metadata | make_usable_details("AAAAA")[0],
                {"page_id": -offset, "symbol": "OTHER", "html": ""},
            ],
        }
        for name, rows in pages.items():
            frame(name, rows).write.mode("append").parquet(
                f"{tmp_path}/landed/{name}.parquet"
            )
        screener = AccumulationScreener(
            Run(spark, f"{tmp_path}/landed", output_dir, DateRange(day(offset)))
        )
        screener.execute()
        return collect_tuples(screener.stored_reports(), "run_date")

    def tidy_only_page_2(page):
        return when(col("page_id") == 2, tidy(page)).otherwise(
            raise_error("a needless page was parsed")
        )

    assert land_and_screen(1) == [(day(1),)]
    for source in (grid, detail):
        monkeypatch.setattr(source, "tidy", tidy_only_page_2)
    assert land_and_screen(2) == [(day(1),), (day(2),)]


def test_refetch_detection_does_not_read_records_column(frame):
    refetched_df = feed.find_refetched_pages(
        materialize(
            feed.parse_pages(frame("feed_pages", [{"body": make_feed_body({})}] * 3))
        )
    )
    assert collect_tuples(refetched_df) == [(2,), (3,)]
    assert "records" not in refetched_df._jdf.queryExecution().executedPlan().toString()


def test_corrected_pages_and_new_screenshots_clear_quarantine_and_missing_files(
    spark, land, output_dir
):
    def run_screener(title, kinds):
        next_day_page = {
            "html": make_grid_html([], title=title),
            "fetched_at": after_open(90_000),
        }
        pages = [{"html": make_grid_html([["AAAAA", "100"]])}, next_day_page]
        screenshots = [{"file_path": f"{day(0)}_{kind}.png"} for kind in kinds]
        data_dir = land(
            screener_pages=pages,
            detail_pages=make_usable_details("AAAAA"),
            page_shots=screenshots,
        )
        config = Run(
            spark, data_dir, output_dir, file_listing=f"{data_dir}/page_shots.parquet"
        )
        screener = AccumulationScreener(config)
        screener.execute()
        rejects = collect_tuples(
            end_of_day.read_quarantine(config), "run_date", "reason"
        )
        return (
            rejects,
            collect_tuples(screener.missing_files().read(), "slot"),
            collect_tuples(screener.outbox().read(), "has_caption"),
        )

    kinds = [
        "nr_daily",
        "m_daily",
        "AAAAA_tc_overview",
        "AAAAA_tc_detail",
        "AAAAA_bp",
        "AAAAA_pc",
    ]
    assert run_screener("", kinds[1:]) == (
        [(None, "no_date")],
        [(0,)],
        [(False,), (True,)],
    )
    assert run_screener(f"[{day(0)}]", kinds * 2) == ([], [], [(True,), (True,)])


@pytest.mark.parametrize("order", [(1, 9), (9, 1)])
def test_history_is_independent_of_page_load_order(spark, frame, output_dir, order):
    quotes = QuoteHistory(spark, output_dir)
    grids = GridHistory(spark, output_dir)
    for page_id in order:
        exchange_html = make_exchange_html(
            [make_exchange_cells(penutupan=f"{page_id}00")]
        )
        quotes.upsert(
            frame("exchange_pages", [{"page_id": page_id, "html": exchange_html}])
        )
        grids.replace_views(
            frame(
                "screener_pages",
                [{"page_id": page_id, "html": make_grid_html([["A", f"{page_id}"]])}],
            )
        )
    assert collect_tuples(quotes.table.read(), "close_price", "outcome") == [
        (900, "inserted")
    ]
    assert collect_tuples(grids.table.read(), "price", "outcome") == [("9", "added")]


def test_delivered_messages_are_removed_from_retry_queue(
    spark, land, frame, output_dir
):
    outbox = Outbox(spark, output_dir)
    retries = RetryQueue(spark, output_dir)
    outbox.queue(History(spark, land(trade_prints=[{}])))
    attempts = [
        (1, 0, "timeout"),
        (1, 5, "DELIVERED"),
        (1, 5, None),
        (7, 0, "delivered"),
        (None, 0, "delivered"),
    ]
    attempts += [(1, 9, "delivered"), (2, 9, "delivered"), (2, 10, "rejected")]
    receipts = [
        dict(
            receipt_id=receipt_id,
            message_no=message_no,
            sent_at=after_open(seconds),
            outcome=outcome,
        )
        for receipt_id, (message_no, seconds, outcome) in enumerate(attempts)
    ]
    retries.refresh(outbox.table.read(), frame("delivery_receipts", receipts[:5]))
    queued = collect_tuples(
        retries.table.read(), "retry_pos", "attempts", "last_sent_at", "last_outcome"
    )
    assert queued == [(1, 2, after_open(5), None), (2, 0, None, None)]
    retries.refresh(outbox.table.read(), frame("delivery_receipts", receipts))
    assert retries.table.read().isEmpty() and collect_tuples(
        retries.quarantine.read(), "receipt_id"
    ) == [(3,), (4,)]


def test_late_arriving_rows_produce_corrections_until_reverted(spark, land, output_dir):
    late_arrival = {"fetched_at": after_open(54_000), "received_at": after_open(54_000)}
    quotes = [NON_REGULAR_CELLS, late_arrival]
    prints = [{}, {"code": "A MOVED"}, late_arrival, late_arrival | {"code": "NEW"}]
    corrections = Corrections(spark, output_dir)
    corrections.refresh(History(spark, land(exchange_rows=quotes, trade_prints=prints)))
    assert collect_tuples(
        corrections.table.read(),
        "report",
        "symbol",
        "correction",
        "evening_pos",
        "final_pos",
    ) == [
        ("higher_price", "AAAAA", "withdrawn", 1, None),
        ("lot_5000", "AAAAA", "revised", 2, 1),
        ("lot_5000", "NEW", "added", None, 3),
        ("non_regular", "AAAAA", "withdrawn", 1, None),
    ]
    corrections.refresh(
        History(spark, land(exchange_rows=[*quotes, NON_REGULAR_CELLS | late_arrival]))
    )
    assert corrections.table.read().isEmpty()
