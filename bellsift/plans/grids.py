"""Queries over the stored rows of the accumulation grids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bellsift.analytics.audits import compute_view_coverage
from bellsift.analytics.picks import apply_announcement_cooldown
from bellsift.functions.links import chart_paths, detail_link
from bellsift.runtime.workspace import materialize, resolve_output_dir
from bellsift.screens import accumulation, enrichment
from bellsift.screens.lists import build_shortlists
from bellsift.sources.tables import (
    CUMULATIVE_CELLS,
    DAILY_CELLS,
    FLAG_CELLS,
    read_table,
)
from bellsift.storage.quarantine import QuarantineTable


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screener_rows")


def _format_shortlist(picks: DataFrame, *cells: str) -> DataFrame:
    return (
        build_shortlists(picks, "flow_method", "price", *FLAG_CELLS, *cells)
        .drop("report")
        .withColumn("link", detail_link())
    )


def screener_view_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four views per day and mode in priority order, dropping blank rows and duplicates within a view."""
    combined_views = accumulation.union_views(_rows(spark, data_dir), "symbol", "price")
    return combined_views.select(
        "row_id", "run_date", "summary_mode", "branch", "union_pos", "symbol", "price"
    )


def screener_view_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the eight views exist per day and how many symbols each adds to higher-priority views."""
    return compute_view_coverage(_rows(spark, data_dir))


def screener_liquid_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five liquid symbols of each unfiltered view, applying the liquidity filter before the limit."""
    top_symbols = accumulation.get_top_liquid_symbols(_rows(spark, data_dir))
    return top_symbols.select(
        "run_date",
        "summary_mode",
        "flow_method",
        "list_pos",
        "symbol",
        "row_id",
        "price",
    )


def screener_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols listed in both the non-retail and market maker grids on the same day."""
    common_symbols = accumulation.get_method_agreement(_rows(spark, data_dir))
    return common_symbols.select(
        "run_date",
        "summary_mode",
        "symbol",
        "non_retail_flow",
        "market_maker_flow",
        "both_positive",
    )


def accumulation_daily_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily accumulation shortlist per date from each symbol's first listing, if priced above 50."""
    return _format_shortlist(
        accumulation.get_daily_picks(_rows(spark, data_dir)), *DAILY_CELLS
    )


def accumulation_cumulative_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative accumulation shortlist per date, excluding symbols on that date's daily shortlist."""
    picks = accumulation.picks(accumulation.get_first_listings(_rows(spark, data_dir)))
    return _format_shortlist(
        picks.where(col("report") == accumulation.CUMULATIVE), *CUMULATIVE_CELLS
    )


def shortlist_detail_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich daily picks with chart paths and the detail page as of their run date, quarantining failed lookups."""
    shortlists = build_shortlists(accumulation.get_daily_picks(_rows(spark, data_dir)))
    enriched_picks = materialize(
        enrichment.with_detail_status_as_of(
            shortlists, read_table(spark, data_dir, "detail_pages")
        )
    )
    quarantine = QuarantineTable(
        spark, f"{resolve_output_dir(spark, output_dir, 'picks')}/picks_quarantine"
    )
    quarantine.refresh(
        enrichment.quarantine_failed_lookups(enriched_picks), _rows(spark, data_dir)
    )
    return enrichment.filter_confirmed_picks(enriched_picks).select(
        "run_date",
        "symbol",
        "list_pos",
        "page_id",
        "has_balance_chart",
        chart_paths().alias("attachments"),
    )


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily picks to announce, with a seven-day cooldown per symbol after each announcement."""
    return apply_announcement_cooldown(
        accumulation.get_daily_picks(_rows(spark, data_dir))
    )
