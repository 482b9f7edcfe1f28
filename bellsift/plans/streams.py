"""Queries that replay the stored history through a streaming job, restarting it between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bellsift.runtime.workspace import resolve_output_dir
from bellsift.sources.tables import read_table
from bellsift.streaming.base import StreamJob
from bellsift.streaming.ingest import FeedIngest, PrintDedup
from bellsift.streaming.intraday import BuyBursts, IntradayBars, WatchlistAlerts
from bellsift.streaming.relay import FeedRelay
from bellsift.streaming.screens import (
    AccumulationLists,
    NonregScreen,
    SymbolTotals,
    TradeShortlist,
)


def _replay_stream(
    kind: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *inputs: Callable
) -> DataFrame:
    job = kind(spark, resolve_output_dir(spark, output_dir, "stream"), *inputs)
    return job.replay(read_table(spark, data_dir, kind.source))


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest feed pages into a typed table of trade prints as they arrive."""
    return _replay_stream(FeedIngest, spark, data_dir, output_dir)


def stream_feed_relay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream deduplicated, timestamped trades from feed pages into the live prints table."""
    return _replay_stream(FeedRelay, spark, data_dir, output_dir).drop("row_id")


def stream_print_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the print stream, including trades that are redelivered days later."""
    return _replay_stream(PrintDedup, spark, data_dir, output_dir)


def stream_symbol_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each symbol's daily large-print totals as prints arrive."""
    return _replay_stream(SymbolTotals, spark, data_dir, output_dir)


def stream_trade_shortlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the large-trade shortlist and its outbox as prints arrive."""
    shortlist = _replay_stream(TradeShortlist, spark, data_dir, output_dir)
    return shortlist.select(
        "run_date", "symbol", "list_pos", "screen", "total_count", "total_lot"
    )


def stream_nonreg_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the picks of both non-regular screens as captures and their revisions arrive."""
    return _replay_stream(NonregScreen, spark, data_dir, output_dir)


def stream_accumulation_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily and cumulative shortlists, handling grid views that arrive out of order."""
    return _replay_stream(AccumulationLists, spark, data_dir, output_dir)


def stream_intraday_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build five-minute OHLC and buy-volume bars from prints received within ten minutes of their trade time."""
    return _replay_stream(IntradayBars, spark, data_dir, output_dir)


def stream_buy_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of large buys per symbol, which suggest a large order being executed in slices."""
    return _replay_stream(BuyBursts, spark, data_dir, output_dir)


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per day for each symbol on the previous daily shortlist whose large buys reach 50,000 lots."""
    read_grid_rows = partial(read_table, spark, data_dir, "screener_rows")
    return _replay_stream(WatchlistAlerts, spark, data_dir, output_dir, read_grid_rows)
