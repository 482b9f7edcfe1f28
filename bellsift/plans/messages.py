"""Queries that render the shortlists of the stored history as messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from bellsift.jobs.backfill import Outbox
from bellsift.jobs.delivery import Corrections, RetryQueue
from bellsift.operators.calendar import collect_distinct_dates
from bellsift.reports.attachments import match_files
from bellsift.reports.messages import (
    AccumulationFormat,
    NonregFormat,
    TradeFormat,
    build_summary_parts,
)
from bellsift.runtime.workspace import materialize, resolve_output_dir
from bellsift.screens import accumulation, trades
from bellsift.screens.history import History
from bellsift.screens.lists import build_shortlists
from bellsift.sources.prints import LOT_1000, LOT_5000
from bellsift.sources.tables import read_table
from bellsift.storage.tables import DatePartitionedTable


def msg_accumulation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the summary messages for the daily and cumulative reports, grouping symbols by flow method."""
    shortlists = build_shortlists(
        History(spark, data_dir).accumulation_picks(), "flow_method"
    )
    return (
        AccumulationFormat().summaries(shortlists).select("run_date", "report", "body")
    )


def msg_accumulation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a message for each symbol on the daily accumulation shortlist."""
    picks = accumulation.get_daily_picks(read_table(spark, data_dir, "screener_rows"))
    return picks.select(
        "run_date", "symbol", AccumulationFormat().symbol_body().alias("body")
    )


def msg_accumulation_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a message for each symbol on the cumulative accumulation shortlist."""
    picks = (
        History(spark, data_dir)
        .accumulation_picks()
        .where(col("report") == accumulation.CUMULATIVE)
    )
    return picks.select(
        "run_date", "symbol", AccumulationFormat().symbol_body().alias("body")
    )


def msg_nonreg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the summary messages for the two non-regular shortlists."""
    shortlists = build_shortlists(
        History(spark, data_dir).nonreg_picks(), "tanggal_perdagangan_terakhir"
    )
    return NonregFormat().summaries(shortlists).select("run_date", "report", "body")


def msg_nonreg_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a message for each symbol on a non-regular shortlist, with rounding and thousands separators."""
    picks = History(spark, data_dir).nonreg_picks()
    return picks.select(
        "run_date", "report", "symbol", NonregFormat().symbol_body().alias("body")
    )


def msg_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the summary messages for the large-trade shortlist under both size filters."""
    totals = trades.aggregate_totals_by_report(
        read_table(spark, data_dir, "trade_prints"), [LOT_5000, LOT_1000]
    )
    return (
        TradeFormat()
        .summaries(build_shortlists(trades.picks(totals)))
        .select("run_date", "report", "body")
    )


def msg_trade_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a message for each symbol on the large-trade shortlist, with its trade counts, lots and values."""
    picks = History(spark, data_dir).trade_picks()
    return picks.select("run_date", "symbol", TradeFormat().symbol_body().alias("body"))


def msg_summary_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render summaries of all five reports in chunks of at most 100 symbols to fit chat message size limits."""
    return build_summary_parts(History(spark, data_dir).shortlists())


def message_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue the messages for all five reports in one outbox table and return them numbered in delivery order."""
    outbox = Outbox(spark, resolve_output_dir(spark, output_dir, "messages"))
    outbox.queue(History(spark, data_dir))
    return outbox.table.read().select(
        "run_date", "message_no", "report", "symbol", "body"
    )


def message_attachments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the available screenshots for each accumulation message and record missing ones in a separate table."""
    history = History(spark, data_dir)
    shortlists = build_shortlists(history.accumulation_picks())
    attachments = materialize(
        match_files(shortlists, read_table(spark, data_dir, "shot_files"))
    )
    key_columns = ("run_date", "report", "list_pos", "slot", "symbol")
    missing = attachments.where(isnull("file_path")).select(*key_columns, "file_name")
    target_dir = resolve_output_dir(spark, output_dir, "attachments")
    DatePartitionedTable(spark, f"{target_dir}/missing_files", missing.schema).replace(
        missing, collect_distinct_dates(history.grid_rows)
    )
    return attachments.where(isnotnull("file_path")).select(
        *key_columns, "file_path", "has_caption"
    )


def message_delivery_retry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the outbox messages that have no successful delivery receipt, with retry order and attempt counts."""
    target_dir = resolve_output_dir(spark, output_dir, "retries")
    outbox = Outbox(spark, target_dir)
    retry_queue = RetryQueue(spark, target_dir)
    outbox.queue(History(spark, data_dir))
    retry_queue.refresh(
        outbox.table.read(), read_table(spark, data_dir, "delivery_receipts")
    )
    return retry_queue.table.read()


def report_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return picks added, withdrawn or changed by late-arriving prints or revised quotes after the end-of-day report."""
    corrections = Corrections(
        spark, resolve_output_dir(spark, output_dir, "corrections")
    )
    corrections.refresh(History(spark, data_dir))
    return corrections.table.read()
