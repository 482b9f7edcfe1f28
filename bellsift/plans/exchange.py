"""Queries over the stored rows of the exchange's daily summary."""

from pyspark.sql import DataFrame, SparkSession

from bellsift.analytics import audits, flows, returns, sketches
from bellsift.functions.links import detail_link
from bellsift.jobs.intake import ingest_exchange_rows
from bellsift.runtime.workspace import resolve_output_dir
from bellsift.screens import nonreg
from bellsift.screens.lists import build_shortlists
from bellsift.sources.quotes import (
    LOT_SOURCE_COLUMNS,
    get_latest_quotes,
    with_last_trade_date,
)
from bellsift.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_rows")


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_quotes(_rows(spark, data_dir))


def exchange_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote per symbol and day, with numeric columns parsed and shares converted to lots."""
    numeric_columns = (
        "close_price",
        "low_price",
        "high_price",
        "traded_value",
        "nonreg_value",
        "nonreg_trades",
        *LOT_SOURCE_COLUMNS,
    )
    quotes = _load_quotes(spark, data_dir).withColumn("link", detail_link())
    return quotes.select(
        "run_date", "symbol", "row_id", *numeric_columns, "frekuensi", "link"
    )


def exchange_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid rows, quarantine invalid ones and return one record per value that failed validation."""
    _, quarantine = ingest_exchange_rows(
        _rows(spark, data_dir), resolve_output_dir(spark, output_dir, "captures")
    )
    return quarantine.read()


def exchange_localized_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's last trade date as report text and as a date, plus the days since that trade."""
    dated_rows = with_last_trade_date(_rows(spark, data_dir))
    return dated_rows.select(
        "row_id", "kode_saham", "date_text", "last_trade_date", "idle_days"
    )


def exchange_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that the exchange revised between snapshots of the same symbol and day."""
    return audits.find_quote_revisions(_rows(spark, data_dir))


def nonreg_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's non-regular value ratio and price premium relative to the regular market."""
    metrics = nonreg.with_metrics(_load_quotes(spark, data_dir))
    return metrics.select(
        "run_date",
        "symbol",
        "value_ratio",
        "avg_price",
        "avg_nonreg_price",
        "premium_pct",
    )


def nonreg_high_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's symbols where a few negotiated trades totaled at least three times the regular turnover."""
    picks = nonreg.picks(_load_quotes(spark, data_dir), [nonreg.HIGH_RATIO])
    return build_shortlists(
        picks,
        "close_price",
        "traded_value",
        "nonreg_value",
        "nonreg_trades",
        "value_ratio",
    ).drop("report")


def nonreg_high_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's symbols with sizeable negotiated trades averaging at least 1% above the day's high."""
    picks = nonreg.picks(_load_quotes(spark, data_dir), [nonreg.HIGHER_PRICE])
    return build_shortlists(
        picks, "close_price", "high_price", "value_ratio", "premium_pct"
    ).drop("report")


def nonreg_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 20 high-ratio threshold combinations, counting the picks and how many rose at the next close."""
    return returns.sweep_thresholds(_load_quotes(spark, data_dir))


def unusual_volume_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes whose regular volume is at least three times the symbol's trailing median."""
    return flows.find_unusual_volume(_load_quotes(spark, data_dir))


def approx_ratio_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank of each quote's non-regular value ratio over the full history."""
    return sketches.estimate_ratio_percentiles(_load_quotes(spark, data_dir))
