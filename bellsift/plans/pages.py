"""Queries over saved pages: grids, exchange summaries, feed responses and detail pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from bellsift.analytics.feed import (
    profile_fields,
    check_filter_compliance,
    validate_pagination_chains,
)
from bellsift.runtime.workspace import materialize, resolve_output_dir
from bellsift.sources import detail, exchange, feed, grid
from bellsift.sources.tables import read_table
from bellsift.storage.quarantine import QuarantineTable


def _quarantine_rejects(
    rejects: DataFrame, pages: DataFrame, output_dir: str | None, name: str
) -> None:
    spark = rejects.sparkSession
    QuarantineTable(
        spark, f"{resolve_output_dir(spark, output_dir, name)}/{name}"
    ).refresh(rejects, pages)


def screener_grid_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse saved grid pages into rows with named columns, date and view. Quarantine invalid pages."""
    pages = materialize(grid.parse_pages(read_table(spark, data_dir, "screener_pages")))
    _quarantine_rejects(
        grid.rejected_pages(pages), pages, output_dir, "screener_pages_quarantine"
    )
    return grid.page_rows(pages)


def screener_page_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid page's trading date, its fetch date and the lag between them in days."""
    pages = grid.with_page_dates(read_table(spark, data_dir, "screener_pages"))
    lag_days = datediff("fetch_date", "run_date").alias("lag_days")
    return pages.select("page_id", "label_text", "run_date", "fetch_date", lag_days)


def screener_ticked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-based indexes of the rows that the user selected on each grid page."""
    return grid.extract_selected_rows(read_table(spark, data_dir, "screener_pages"))


def exchange_table_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse saved exchange pages into rows, regardless of column order. Quarantine invalid pages."""
    pages = materialize(
        exchange.parse_pages(read_table(spark, data_dir, "exchange_pages"))
    )
    _quarantine_rejects(
        exchange.quarantine_invalid_pages(pages),
        pages,
        output_dir,
        "exchange_pages_quarantine",
    )
    return exchange.page_rows(pages)


def exchange_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each exchange page's layout and report added or missing headers."""
    return exchange.build_layout_report(
        exchange.parse_pages(read_table(spark, data_dir, "exchange_pages"))
    )


def exchange_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each exchange capture to market time and check that its date picker shows the capture month."""
    return exchange.check_calendar_month(read_table(spark, data_dir, "exchange_pages"))


def feed_page_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse saved feed responses into trade prints, in fetch order. Quarantine unreadable pages."""
    pages = materialize(feed.parse_pages(read_table(spark, data_dir, "feed_pages")))
    _quarantine_rejects(
        feed.rejected_pages(pages), pages, output_dir, "feed_pages_quarantine"
    )
    return feed.explode_prints(pages)


def feed_page_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed page's response type and next pagination cursor."""
    return feed.get_page_cursors(
        feed.parse_pages(read_table(spark, data_dir, "feed_pages"))
    )


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each field in the feed's prints and flag the first with "lot" in its name."""
    return profile_fields(read_table(spark, data_dir, "feed_pages"))


def feed_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the returned prints that violate the requested size filter, per day and filter."""
    return check_filter_compliance(read_table(spark, data_dir, "feed_pages"))


def feed_cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved pagination chain is complete, or the cursor to resume fetching from."""
    return validate_pagination_chains(read_table(spark, data_dir, "feed_pages"))


def detail_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each symbol's latest detail page has the charts required for a report."""
    return detail.get_latest_status(read_table(spark, data_dir, "detail_pages"))


def detail_inline_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the chart images embedded in detail pages, stripping their data URI headers."""
    return detail.extract_inline_images(read_table(spark, data_dir, "detail_pages"))
