"""Queries over the stored trade prints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bellsift.analytics import audits, baskets, cutoffs, flows, sketches
from bellsift.jobs.intake import ingest_prints
from bellsift.runtime.workspace import resolve_output_dir
from bellsift.screens import trades
from bellsift.screens.lists import build_shortlists
from bellsift.sources.prints import (
    LOT_1000,
    LOT_5000,
    SizeFilter,
    typed_prints,
    parse_valid_prints,
    with_side_columns,
    with_size_flags,
)
from bellsift.sources.tables import read_table


def _load_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_prints")


def trade_prints_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed prints with their trade value, side and size filter flags."""
    prints = parse_valid_prints(_load_prints(spark, data_dir))
    df = with_side_columns(
        prints.select(
            "row_id", "run_date", "symbol", "price", "lot", "trade_value", "is_buy"
        )
    )
    return with_size_flags(df)


def trade_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest prints into typed and quarantine tables, and return the quarantined rows with rejection reasons."""
    _, quarantine = ingest_prints(
        _load_prints(spark, data_dir),
        resolve_output_dir(spark, output_dir, "prints"),
        strict,
    )
    return quarantine.read().select(
        "row_id", "run_date", "trade_number", "reason", "raw_value"
    )


def trade_symbol_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prints of all sizes into each symbol's daily totals by side, with its last price and price change."""
    prints = typed_prints(_load_prints(spark, data_dir)).dropna(subset="symbol")
    return trades.symbol_totals(prints).select(
        *trades.SYMBOL_DAY_KEY, *trades.METRIC_COLUMNS
    )


def trade_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 symbols per day by large-print count and by large-print volume in lots."""
    ranked = trades.get_top_symbols(
        trades.aggregate_totals_by_report(_load_prints(spark, data_dir))
    )
    return ranked.select(
        "run_date", "ranked_by", "list_pos", "symbol", "total_count", "total_lot"
    )


def trade_buy_dominant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols whose large prints were mostly buys on a day when the price was down."""
    matches = trades.aggregate_totals_by_report(_load_prints(spark, data_dir)).where(
        trades.is_buy_dominant()
    )
    return matches.select(
        "run_date",
        "symbol",
        "price",
        "price_change",
        "total_count",
        "buy_count",
        "sell_count",
    )


def trade_no_sells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols with at least three large prints and no large sells in a day."""
    matches = trades.aggregate_totals_by_report(_load_prints(spark, data_dir)).where(
        trades.has_no_sells()
    )
    return matches.select(
        "run_date", "symbol", "price", "total_count", "total_lot", "total_value"
    )


def trade_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily large-trade shortlist of symbols that pass any of the four screens, in screen order."""
    picks = trades.picks(
        trades.aggregate_totals_by_report(_load_prints(spark, data_dir))
    )
    return build_shortlists(picks, "screen", *trades.METRIC_COLUMNS).drop("report")


def trade_shortlist_metric_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the large-trade shortlist, deduplicating symbols whose metrics are all identical."""
    picks = trades.picks(
        trades.aggregate_totals_by_report(_load_prints(spark, data_dir))
    )
    return build_shortlists(
        trades.deduplicate_by_metrics(picks), "total_count", "total_lot", "dropped"
    ).drop("report")


def trade_filter_variants(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[SizeFilter] = (LOT_5000, LOT_1000),
) -> DataFrame:
    """Compare the daily large-trade shortlists produced by different size filters."""
    return trades.compare_size_filters(_load_prints(spark, data_dir), sizes)


def trade_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feed latency and duplicate deliveries to determine when a day's screen is reliable."""
    return audits.compute_feed_timeliness(_load_prints(spark, data_dir))


def trade_net_flow_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's net large-print flow over rolling windows of 3, 5, 10 and 20 sessions."""
    return flows.compute_rolling_net_flow(_load_prints(spark, data_dir))


def approx_lot_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's median, 90th and 99th percentile print size."""
    return sketches.estimate_lot_quantiles(_load_prints(spark, data_dir))


def approx_buying_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative counts of distinct symbols with large buys."""
    return sketches.estimate_buying_breadth(_load_prints(spark, data_dir))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate print counts for heavy hitters: symbols that make up roughly 1% or more of a day's feed."""
    return sketches.find_heavy_hitters(_load_prints(spark, data_dir))


def basket_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that repeatedly trade simultaneously, so one basket order isn't counted as multiple signals."""
    return baskets.find_symbol_components(_load_prints(spark, data_dir))


def adaptive_lot_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-symbol large-print threshold as an alternative to the fixed 5000 lots."""
    return cutoffs.compute_lot_cutoffs(_load_prints(spark, data_dir))
