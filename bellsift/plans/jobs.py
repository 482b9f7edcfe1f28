"""Queries that run a batch job end to end over all dates and return its stored output."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, minute, when, zeroifnull

from bellsift.functions.dates import DateRange
from bellsift.functions.links import detail_link
from bellsift.jobs.backfill import ShortlistHistory
from bellsift.jobs.completeness import FeedCompleteness
from bellsift.jobs.end_of_day import read_outbox, read_quarantine
from bellsift.jobs.loads import CurrentTrades, GridHistory, QuoteHistory, ServedTrades
from bellsift.jobs.mart import SymbolDayMart
from bellsift.jobs.screeners import (
    SCREENERS,
    AccumulationScreener,
    LargeTradeScreener,
    NonregScreener,
    Run,
    Screener,
)
from bellsift.operators.batches import split_by_range
from bellsift.reports.catalog import QUOTES_TABLE, ReportCatalog, estimate_num_buckets
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize, resolve_output_dir
from bellsift.screens.history import History
from bellsift.screens.trades import METRIC_COLUMNS
from bellsift.sources.prints import LOT_1000, LOT_5000
from bellsift.sources.tables import read_table, get_table_path
from bellsift.storage import feed_export
from bellsift.storage.prints import PrintTable

PRINT_LOADS = 3
SMALL_LOADS = 5
MART_REFRESHES = 3


def _run_screener(
    kind: type[Screener],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    **options,
) -> DataFrame:
    screener = kind(
        Run(
            spark, data_dir, resolve_output_dir(spark, output_dir, kind.name), **options
        )
    )
    screener.execute()
    return screener.stored_reports()


def _run_all_screeners(
    spark: SparkSession, data_dir: str, output_dir: str | None, **options
) -> Run:
    config = Run(
        spark, data_dir, resolve_output_dir(spark, output_dir, "end-of-day"), **options
    )
    run_concurrently(
        spark, *(screener_cls(config).execute for screener_cls in SCREENERS.values())
    )
    return config


def accumulation_screener_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the accumulation screener on the saved grid pages and return its stored daily and cumulative reports."""
    reports = _run_screener(AccumulationScreener, spark, data_dir, output_dir)
    return reports.select(
        "run_date", "report", "symbol", "list_pos", "flow_method", "price", "link"
    )


def nonreg_screener_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the non-regular screener on the saved exchange pages and return its two stored reports."""
    reports = _run_screener(NonregScreener, spark, data_dir, output_dir)
    return reports.select(
        "run_date",
        "report",
        "symbol",
        "list_pos",
        "close_price",
        "value_ratio",
        "premium_pct",
        "link",
    )


def large_trade_screener_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the large-trade screener on the saved feed pages and return its stored report."""
    report = _run_screener(LargeTradeScreener, spark, data_dir, output_dir)
    return report.select(
        "run_date", "symbol", "list_pos", "screen", *METRIC_COLUMNS, "link"
    )


def lot_1000_screener_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the large-trade screener for lot >= 1000 and price >= 1000 and return its stored report."""
    report = _run_screener(
        LargeTradeScreener, spark, data_dir, output_dir, size=LOT_1000
    )
    return report.select(
        "run_date", "symbol", "list_pos", "screen", *METRIC_COLUMNS, "link"
    )


def end_of_day_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all screeners with the screenshot listing and return the queued messages with their available attachments."""
    config = _run_all_screeners(
        spark, data_dir, output_dir, file_listing=get_table_path(data_dir, "page_shots")
    )
    return read_outbox(config).select(
        "run_date",
        "report",
        "list_pos",
        "symbol",
        "body",
        "expected_paths",
        "attachments",
        "has_caption",
    )


def end_of_day_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all screeners and return every quarantined page, row and pick with its rejection reason."""
    rejects = read_quarantine(_run_all_screeners(spark, data_dir, output_dir))
    return rejects.select(
        "screener",
        "item",
        "run_date",
        "page_id",
        "row_no",
        "report",
        "symbol",
        "reason",
    )


def shortlist_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all five shortlists over the full history in two runs, the second resuming where the first ended."""
    history = History(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir, "backfill")
    if sessions := history.sessions:
        ShortlistHistory(spark, target_dir).backfill(
            history, DateRange(last=sessions[(len(sessions) - 1) // 2])
        )
    resumed_job = ShortlistHistory(spark, target_dir)
    resumed_job.backfill(history)
    return resumed_job.table.read()


def exchange_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the quote history, upsert the saved exchange pages and return each quote with its merge outcome."""
    history = QuoteHistory(spark, resolve_output_dir(spark, output_dir, "quotes"))
    history.start_from(read_table(spark, data_dir, "exchange_rows"))
    history.upsert(read_table(spark, data_dir, "exchange_pages"))
    return history.table.read().select(
        "run_date", "symbol", "close_price", "traded_value", "nonreg_value", "outcome"
    )


def screener_history_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the grid history, replace views from the saved grid pages and return each view with its load outcome."""
    history = GridHistory(spark, resolve_output_dir(spark, output_dir, "grids"))
    history.start_from(read_table(spark, data_dir, "screener_rows"))
    history.replace_views(read_table(spark, data_dir, "screener_pages"))
    return history.views()


def trade_amendment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert batches of trade prints in arrival order, keeping the latest record for each trade."""
    trades = CurrentTrades(spark, resolve_output_dir(spark, output_dir, "trades"))
    batches = split_by_range(
        read_table(spark, data_dir, "trade_prints"), "received_at", PRINT_LOADS
    )
    for batch_id, batch in enumerate(batches):
        trades.upsert(batch, f"history-{batch_id}")
    return trades.table.read()


def feed_drain_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed pages into one trade table in two incremental runs, inserting only new trades."""
    trades = ServedTrades(spark, resolve_output_dir(spark, output_dir, "served"))
    pages = read_table(spark, data_dir, "feed_pages")
    first_batch, *_ = split_by_range(pages, "page_id", 2)
    trades.load_new(first_batch)
    trades.load_new(pages)
    return trades.table.read()


def feed_keyset_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each day's large prints as keyset-paginated JSON, 100 per page, and return the page manifest."""
    path = f"{resolve_output_dir(spark, output_dir, 'export')}/feed_export"
    feed_export.write_pages(
        feed_export.paginate_prints(read_table(spark, data_dir, "trade_prints")), path
    )
    return feed_export.build_page_manifest(feed_export.read_pages(spark, path))


def feed_completeness_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the known trades missing from the feed pages for each requested day and size filter."""
    job = FeedCompleteness(spark, resolve_output_dir(spark, output_dir, "completeness"))
    job.check(
        read_table(spark, data_dir, "feed_pages"),
        read_table(spark, data_dir, "trade_prints"),
    )
    return job.summary.read()


def print_table_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load typed prints in small batches, interrupt and resume compaction of closed dates, and return daily totals."""
    table = PrintTable(
        spark, f"{resolve_output_dir(spark, output_dir, 'prints')}/typed_prints"
    )
    # Split by minute of the hour so that every session spans the batches, simulating intraday loads.
    prints = read_table(spark, data_dir, "trade_prints").withColumn(
        "minute", minute("received_at")
    )
    for batch_id, batch in enumerate(split_by_range(prints, "minute", SMALL_LOADS)):
        table.load(batch, batch_id)

    closed_dates = table.dates()[:-1]
    midpoint = len(closed_dates) // 2
    table.compact(closed_dates[:midpoint])
    table.write_copies(closed_dates[midpoint : midpoint + 1])
    counts_at_interruption = materialize(
        table.read().groupBy("run_date").agg(count("*").alias("prints_at_stop"))
    )
    table.compact(closed_dates)

    aggregations = [count("*").alias("prints"), F.sum("lot").alias("total_lot")]
    for size_filter in (LOT_5000, LOT_1000):
        lot = when(size_filter.passes(), col("lot"))
        aggregations += [
            count(lot).alias(f"prints_{size_filter.min_lot}"),
            zeroifnull(F.sum(lot)).alias(size_filter.report),
        ]
    compacted_dates = (
        table.compactions.read()
        .select("run_date", lit(True).alias("compacted"))
        .distinct()
    )
    compaction_status = compacted_dates.join(
        counts_at_interruption, "run_date", "right"
    ).fillna(False, ["compacted"])
    return compaction_status.join(
        table.read().groupBy("run_date").agg(*aggregations), "run_date", "right"
    )


def named_report_tracker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five reports and the quotes as catalog tables and query each pick's subsequent performance."""
    history = History(spark, data_dir).with_stored_quotes()
    target_dir = resolve_output_dir(spark, output_dir, "catalog")
    database = f"reports_{sha256(target_dir.encode()).hexdigest()[:12]}"
    shortlists = materialize(history.shortlists())
    catalog = ReportCatalog(
        spark, target_dir, database, estimate_num_buckets(history.quotes, shortlists)
    )
    with_latest_date = shortlists.join(
        shortlists.groupBy("report").agg(F.max("run_date").alias("newest")), "report"
    )
    run_concurrently(
        spark,
        lambda: catalog.write_shortlists(
            materialize(with_latest_date.where("run_date < newest")), "overwrite"
        ),
        lambda: catalog.report(
            QUOTES_TABLE, "overwrite", history.quotes.withColumn("link", detail_link())
        ),
    )
    catalog.write_shortlists(
        materialize(with_latest_date.where("run_date = newest")), "append"
    )
    return catalog.tracked_picks()


def symbol_day_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally build the symbol-day mart of quotes, large prints, grid flows and reports in arrival order."""
    mart = SymbolDayMart(spark, resolve_output_dir(spark, output_dir, "mart"))
    for snapshot in History(spark, data_dir).as_it_grew(MART_REFRESHES):
        mart.refresh(snapshot)
    return mart.table.read()
