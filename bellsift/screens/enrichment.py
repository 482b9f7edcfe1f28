"""Validate picks against detail pages. A pick is only reported if its charts can be shown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from bellsift.functions.dates import to_market_date
from bellsift.operators.joins import as_of_join
from bellsift.operators.ranking import keep_last
from bellsift.runtime.workspace import materialize
from bellsift.sources.detail import validate_selected_pages, get_latest_captures
from bellsift.sources.quarantine import to_quarantine_rows


def _detail_failure_reason(is_usable: Column) -> Column:
    return when(is_usable.isNull(), "no_detail_page").when(
        ~is_usable, "unusable_detail_page"
    )


def with_latest_detail_status(picks: DataFrame, pages: DataFrame) -> DataFrame:
    """Add `detail_failure`, null if the symbol's latest detail page is usable. Only those pages are parsed."""
    page_statuses = validate_selected_pages(
        pages, get_latest_captures(pages).join(picks, "symbol", "left_semi")
    )
    picks_with_status = picks.join(
        page_statuses.select("symbol", "usable"), "symbol", "left"
    )
    return picks_with_status.withColumn(
        "detail_failure", _detail_failure_reason(col("usable"))
    ).drop("usable")


def with_detail_status_as_of(picks: DataFrame, pages: DataFrame) -> DataFrame:
    """Add `page_id`, `has_balance_chart` and `detail_failure` from the detail page as of each pick's date.

    Uses the latest page fetched on or before that date, in the market time zone. Later pages are
    ignored, so validation of historical picks is point-in-time correct.
    """
    captures = pages.select(
        "symbol",
        to_market_date("fetched_at").alias("run_date"),
        "fetched_at",
        "page_id",
    )
    latest_daily_captures = keep_last(
        captures, ["symbol", "run_date"], ["fetched_at", "page_id"]
    ).drop("fetched_at")
    picks_with_page = materialize(
        as_of_join(picks, latest_daily_captures, ["symbol"], "run_date", "page").select(
            *picks.columns, "page.*"
        )
    )
    picks_with_status = picks_with_page.join(
        validate_selected_pages(pages, picks_with_page.select("page_id").distinct()),
        ["symbol", "page_id"],
        "left",
    )
    failure_reason = _detail_failure_reason(col("usable")).alias("detail_failure")
    return picks_with_status.select(
        *picks.columns, "page_id", "has_balance_chart", failure_reason
    )


def filter_confirmed_picks(picks_with_status: DataFrame) -> DataFrame:
    """Return the picks that have a usable detail page."""
    return picks_with_status.where(col("detail_failure").isNull()).drop(
        "detail_failure"
    )


def quarantine_failed_lookups(picks_with_status: DataFrame) -> DataFrame:
    """Return quarantine rows for picks without a usable detail page, including their target report."""
    failed_picks = picks_with_status.where(col("detail_failure").isNotNull())
    return to_quarantine_rows(
        failed_picks.select("run_date", "report", "symbol", "detail_failure"),
        "pick",
        "detail_failure",
    )
