"""Queries that read, import and write report sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bellsift.functions.links import detail_link
from bellsift.jobs.intake import import_sheets
from bellsift.operators.calendar import collect_distinct_dates
from bellsift.runtime.workspace import materialize, resolve_output_dir
from bellsift.screens import accumulation
from bellsift.sources import quotes, sheets
from bellsift.sources.tables import read_table
from bellsift.storage.sheets import AppendSheet, CsvSheet

DAILY_SHEET_SCHEMA = "run_date date, symbol string, flow_method string, price bigint"
MARKET_SHEET_SCHEMA = (
    "symbol string, run_date date, close_price bigint, lots double, traded_value bigint, "
    "frekuensi string, selisih string, link string"
)


def sheet_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of the exported report tabs, labeled with the column header from its tab."""
    return sheets.explode_cells_by_header(
        sheets.data_rows(read_table(spark, data_dir, "sheet_rows"))
    )


def sheet_history_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import historical report tabs into one typed table, deduplicating days that were appended twice."""
    return import_sheets(
        read_table(spark, data_dir, "sheet_rows"),
        resolve_output_dir(spark, output_dir, "sheet-import"),
    )


def report_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the daily report's history, its latest day and a rerun of that day to a sheet, then read it back.

    Appends are not idempotent, so the rerun duplicates the latest day's rows, as it would in a spreadsheet.
    """
    daily_picks = accumulation.get_daily_picks(
        read_table(spark, data_dir, "screener_rows")
    )
    picks = materialize(
        daily_picks.select("run_date", "symbol", "flow_method", "price", "rank_key")
    )
    is_latest_date = col("run_date").isin(collect_distinct_dates(picks)[-1:])
    sheet = AppendSheet(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'sheets')}/daily_sheet",
        DAILY_SHEET_SCHEMA,
    )
    for batch_no, batch_filter in enumerate(
        [~is_latest_date, is_latest_date, is_latest_date], start=1
    ):
        sheet.append(picks.where(batch_filter), ["run_date", "rank_key"], batch_no)
    return sheet.read()


def report_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the previous day's market sheet as CSV, overwrite it with the latest day's, then read it back."""
    exchange_rows = read_table(spark, data_dir, "exchange_rows")
    latest_dates = quotes.get_latest_quote_dates(exchange_rows, 2)
    market_quotes = quotes.get_latest_quotes(exchange_rows).withColumn(
        "link", detail_link()
    )
    sheet = CsvSheet(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'sheets')}/market_sheet",
        MARKET_SHEET_SCHEMA,
    )
    for publish_dates in (latest_dates[1:], latest_dates[:1]):
        sheet.publish(market_quotes.where(col("run_date").isin(publish_dates)))
    return sheet.read()
