"""The streaming jobs batch by batch: late rows, withdrawn picks, repeated batches and restarts."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bellsift.plans import streams_sql
from bellsift.runtime.workspace import materialize
from bellsift.sources.tables import read_table, read_table_at
from bellsift.storage import tables
from bellsift.streaming.ingest import FeedIngest, PrintDedup
from bellsift.streaming.intraday import BuyBursts, IntradayBars, WatchlistAlerts
from bellsift.streaming.screens import (
    AccumulationLists,
    NonregScreen,
    SymbolTotals,
    TradeShortlist,
)
from tests.support.compare import (
    assert_same_rows,
    list_data_files,
    create_sql_connection,
    fetch_sql_rows,
    collect_tuples,
)
from tests.support.made_up import (
    JSON_SUFFIXES,
    NON_REGULAR_CELLS,
    after_open,
    day,
    make_feed_body,
    write_table,
)

SECONDS_TO_MIDNIGHT = 15 * 3600


@pytest.fixture
def deliver(tmp_path):
    """Lands a batch and restarts the job, which gets it twice, as when it stopped just before its checkpoint."""
    landing = tmp_path / "delivered"
    landing.mkdir()

    def deliver_twice(job, number, *rows):
        def process_twice(batch, batch_id):
            stored = materialize(batch, job.spark)
            for _ in range(2):
                type(job).process(job, stored, batch_id)

        numbered = [
            {"row_id": 100 * number + n, "page_id": 100 * number + n} | row
            for n, row in enumerate(rows)
        ]
        write_table(landing / f"{number}.parquet", job.source, numbered)
        job.process = process_twice
        job.start(str(landing)).awaitTermination()

    return deliver_twice


def make_timed_print(seconds, landed=None, **cells):
    return {
        "traded_at": after_open(seconds),
        "received_at": after_open(seconds if landed is None else landed),
        **cells,
    }


def test_feed_pages_are_ingested_or_quarantined_once(spark, output_dir, deliver):
    job = FeedIngest(spark, output_dir)
    deliver(job, 0, {"body": make_feed_body({}, {"price": None})}, {"body": None})
    deliver(job, 1, {"body": make_feed_body({})})
    assert collect_tuples(job.result(), "page_id", "row_no") == [(0, 1), (100, 1)]
    assert collect_tuples(job.quarantine.read(), "reason") == [
        ("bad_json",),
        ("bad_price",),
    ]


def test_a_feed_page_with_anything_after_its_object_is_not_ingested(
    spark, output_dir, deliver
):
    job = FeedIngest(spark, output_dir)
    deliver(job, 0, *({"body": make_feed_body({}) + tail} for tail in JSON_SUFFIXES))
    assert job.result().isEmpty() and collect_tuples(
        job.quarantine.read(), "reason"
    ) == [("bad_json",)] * len(JSON_SUFFIXES)


def test_a_trade_passes_once_but_unnumbered_prints_always(spark, output_dir, deliver):
    job = PrintDedup(spark, output_dir)
    deliver(job, 0, {"trade_number": 1}, {"trade_number": 1}, {"trade_number": None})
    deliver(
        job,
        1,
        {"trade_number": 1, "lot": "9"},
        {"trade_number": None},
        {"trade_number": 1, "run_date": day(1)},
    )
    assert collect_tuples(job.result(), "row_id") == [(0,), (2,), (101,), (102,)]


def test_a_symbol_leaves_the_shortlist_with_its_first_sell(spark, output_dir, deliver):
    job = TradeShortlist(spark, output_dir)
    busier = [
        {"code": f"BUSY{number}", "trade_action": "sell"} for number in range(15)
    ] * 5
    deliver(job, 0, {}, {}, {}, *busier)
    assert ("AAAAA", "no_sells") in collect_tuples(job.result(), "symbol", "screen")
    deliver(job, 1, {"trade_action": "sell"})
    assert ("AAAAA",) not in collect_tuples(job.result(), "symbol")
    assert job.outbox.read().count() == 16


def test_a_revision_withdraws_a_days_only_pick(spark, output_dir, deliver):
    job = NonregScreen(spark, output_dir)
    deliver(job, 0, NON_REGULAR_CELLS, {"volume": None})
    assert collect_tuples(job.result(), "report", "row_id") == [
        ("higher_price", 0),
        ("non_regular", 0),
    ]
    deliver(job, 1, {})
    assert job.result().isEmpty()


def test_a_better_view_displaces_an_earlier_listing(spark, output_dir, deliver):
    job = AccumulationLists(spark, output_dir)
    deliver(
        job,
        0,
        {"summary_mode": "cumulative"},
        {"symbol": "FALLS", "flow_method": "market maker"},
    )
    assert collect_tuples(job.result(), "symbol", "report") == [
        ("AAAAA", "cumulative"),
        ("FALLS", "daily"),
    ]
    deliver(job, 1, {"liquid_only": True}, {"symbol": "FALLS", "price": "50"})
    assert collect_tuples(job.result(), "symbol", "report") == [("AAAAA", "daily")]


@pytest.mark.parametrize("bridge", [SECONDS_TO_MIDNIGHT - 10, SECONDS_TO_MIDNIGHT + 10])
def test_a_late_print_joins_two_bursts_across_midnight(
    spark, output_dir, deliver, bridge
):
    job = BuyBursts(spark, output_dir)
    deliver(
        job,
        0,
        *(
            make_timed_print(bridge + offset)
            for offset in (-62, -61, -60, 60, 120, 180, 240.000001)
        ),
    )
    assert collect_tuples(job.result(), "prints") == [(3,), (3,)]
    deliver(job, 1, make_timed_print(bridge, landed=bridge + 3600))
    assert collect_tuples(job.result(), "first_at", "last_at", "prints") == [
        (after_open(bridge - 62), after_open(bridge + 180), 7)
    ]


def test_a_watched_symbol_alerts_once_a_day(spark, frame, output_dir, deliver):
    lists = frame(
        "screener_rows",
        [
            {"run_date": day(-9), "symbol": "STALE"},
            {"run_date": day(-3)},
            {"symbol": "TODAY"},
        ],
    )
    job = WatchlistAlerts(spark, output_dir, lambda: lists)
    deliver(
        job,
        0,
        {"lot": "45,000"},
        *({"code": code, "lot": "90,000"} for code in ("STALE", "TODAY")),
    )
    assert job.result().isEmpty()
    deliver(job, 1, {"trade_action": "sell"}, {}, {})
    deliver(job, 2, {"lot": "90,000"})
    assert collect_tuples(job.result()) == [
        (day(0), "AAAAA", day(-3), 101, 100, 2, 50_000)
    ]


def test_bars_keep_the_latest_punctual_print_and_release_finished_state(
    spark, frame, tmp_path, output_dir
):
    job = IntradayBars(spark, output_dir)
    landing = str(tmp_path / "landing")
    batches = [
        [make_timed_print(299, price="110"), make_timed_print(1499, landed=899)],
        [
            make_timed_print(299, landed=899, price="120", row_id=9),
            make_timed_print(298, landed=899),
            make_timed_print(9000),
        ],
    ]
    for batch in batches:
        frame("trade_prints", batch).write.mode("append").parquet(landing)
        job.start(landing).awaitTermination()
    bars = collect_tuples(
        job.result(), "bar_start", "open_price", "close_price", "prints"
    )
    assert bars == [
        (after_open(0), 110, 120, 2),
        (after_open(1200), 100, 100, 1),
        (after_open(9000), 100, 100, 1),
    ]
    assert spark.read.format("statestore").load(job.checkpoint_dir).count() == 1


def test_a_stream_that_fails_after_writing_resumes_without_repeats(
    spark, frame, tmp_path, output_dir, monkeypatch
):
    job = SymbolTotals(spark, output_dir)
    landing = str(tmp_path / "landing")
    frame("trade_prints", [{}, {}]).write.parquet(landing)

    def write_then_fail(*batch):
        SymbolTotals.apply_batch(job, *batch)
        raise InterruptedError

    monkeypatch.setattr(job, "apply_batch", write_then_fail)
    with pytest.raises(StreamingQueryException):
        job.start(landing).awaitTermination()
    frame("trade_prints", [{"row_id": 3}]).write.mode("append").parquet(landing)
    SymbolTotals(spark, output_dir).start(landing, max_files=1).awaitTermination()
    assert collect_tuples(job.result(), "total_count") == [(3,)]


@pytest.mark.parametrize("batches", [1, 7])
def test_no_result_depends_on_the_batches(
    spark, odd_dir, output_dir, monkeypatch, batches
):
    def check(kind, statement):
        inputs = (
            [partial(read_table, spark, odd_dir, "screener_rows")]
            if kind is WatchlistAlerts
            else []
        )
        job = kind(spark, f"{output_dir}/{kind.__name__}", *inputs)
        expected = fetch_sql_rows(create_sql_connection(odd_dir), statement)
        assert_same_rows(
            job.replay(read_table(spark, odd_dir, kind.source), batches).select(
                *expected[0]
            ),
            expected,
        )

    statements = {
        TradeShortlist: streams_sql.STREAM_TRADE_SHORTLIST,
        WatchlistAlerts: streams_sql.STREAM_WATCHLIST_ALERTS,
        NonregScreen: streams_sql.STREAM_NONREG_SCREEN,
        AccumulationLists: streams_sql.STREAM_ACCUMULATION_LISTS,
        BuyBursts: streams_sql.STREAM_BUY_BURSTS,
        FeedIngest: streams_sql.STREAM_FEED_INGEST,
        PrintDedup: streams_sql.STREAM_PRINT_DEDUP,
        SymbolTotals: streams_sql.STREAM_SYMBOL_TOTALS,
        IntradayBars: streams_sql.STREAM_INTRADAY_BARS,
    }
    monkeypatch.setattr(tables, "COMPACT_BETWEEN", (5, 5))
    with ThreadPoolExecutor(max_workers=5) as pool:
        list(pool.map(check, statements, statements.values()))


def test_a_batch_writes_only_its_own_totals_and_takes_no_file_from_a_reader(
    spark, output_dir, deliver, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_BETWEEN", (3, 4))
    job = SymbolTotals(spark, output_dir)
    deliver(
        job,
        0,
        *({"code": f"S{number}", "run_date": day(number % 2)} for number in range(80)),
    )
    before = list_data_files(job.totals.path)
    deliver(job, 1, {"code": "S0"})
    assert [
        pq.read_metadata(file).num_rows
        for file in list_data_files(job.totals.path) ^ before
    ] == [1]
    opened_early = job.result()
    for batch_id in range(2, 9):
        deliver(job, batch_id, {"code": "S0"})
        if batch_id == 5:
            job.totals.compact([day(0)])
    assert len(job.totals.read([day(0)]).inputFiles()) <= 4
    assert collect_tuples(opened_early.groupBy("total_count").count()) == [
        (1, 79),
        (2, 1),
    ]
    assert collect_tuples(job.result().groupBy("total_count").count()) == [
        (1, 79),
        (9, 1),
    ]


def test_a_running_job_follows_a_new_watchlist(
    spark, frame, tmp_path, output_dir, deliver
):
    grids = str(tmp_path / "grids")
    frame("screener_rows", [{"run_date": day(-30), "symbol": "OLD"}]).write.parquet(
        grids
    )
    job = WatchlistAlerts(
        spark, output_dir, partial(read_table_at, spark, grids, "screener_rows")
    )
    deliver(job, 0, *({"code": code, "lot": "50,000"} for code in ("OLD", "NEW")))
    frame("screener_rows", [{"symbol": "NEW"}]).write.mode("append").parquet(grids)
    deliver(
        job,
        1,
        *(
            {"code": code, "lot": "50,000", "run_date": day(1)}
            for code in ("OLD", "NEW")
        ),
    )
    alerts = collect_tuples(job.result(), "symbol", "run_date", "list_date")
    assert alerts == [("NEW", day(1), day(0)), ("OLD", day(0), day(-30))]


def test_a_job_with_an_interval_follows_the_folder_until_it_is_stopped(
    spark, frame, tmp_path, output_dir
):
    job = SymbolTotals(spark, output_dir)
    landing = tmp_path / "landing"
    landing.mkdir()
    running = job.start(str(landing), interval="1 second")
    try:
        for row_id in (1, 2):
            frame("trade_prints", [{"row_id": row_id}]).write.mode("append").parquet(
                str(landing)
            )
            # The first wait may end with a trigger that had listed the folder just before the file landed.
            running.processAllAvailable()
            running.processAllAvailable()
            assert collect_tuples(job.result(), "total_count") == [(row_id,)]
    finally:
        running.stop()
