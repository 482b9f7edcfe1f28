"""Non-regular market screens: negotiated trades with a high value or price relative to the regular market."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from bellsift.sources.tables import string_columns_ddl

HIGHER_PRICE = "higher_price"
HIGH_RATIO = "non_regular"
REPORTS = (HIGHER_PRICE, HIGH_RATIO)

MIN_CLOSE = 60
HIGH_RATIO_MIN_RATIO = 3
HIGH_RATIO_MAX_TRADES = 5
HIGHER_PRICE_MIN_RATIO = 1
HIGHER_PRICE_MIN_PREMIUM_PCT = 1

FIGURES_SCHEMA = (
    "tanggal_perdagangan_terakhir string, date_text string, last_trade_date date, "
    "close_price bigint, low_price bigint, high_price bigint, traded_value bigint, lots double, "
    "nonreg_value bigint, nonreg_trades bigint, nonreg_lots double, offer_lots double, bid_lots double, "
    "value_ratio double, avg_price double, avg_nonreg_price double, premium_pct double, "
    + string_columns_ddl(
        "open_price",
        "selisih",
        "frekuensi",
        "listed_shares",
        "tradeble_shares",
        "offer",
        "bid",
    )
)


def with_metrics(quotes_df: DataFrame) -> DataFrame:
    """Add `value_ratio`, both markets' average prices and `premium_pct` over the day's high.

    The ratio is 0 when there is no regular turnover. The other metrics are null on division by zero,
    never NaN, which Spark would sort above every number.
    """

    def average_price(value_col: str, lots_col: str) -> Column:
        return try_divide(value_col, lots_col) / 100

    avg_nonreg_price = average_price("nonreg_value", "nonreg_lots")
    return quotes_df.withColumns(
        {
            "value_ratio": coalesce(
                try_divide("nonreg_value", "traded_value"), lit(0.0)
            ),
            "avg_price": average_price("traded_value", "lots"),
            "avg_nonreg_price": avg_nonreg_price,
            "premium_pct": try_divide(
                avg_nonreg_price - col("high_price"), "high_price"
            )
            * 100,
        }
    )


def _is_tradable() -> Column:
    """Check that the symbol is not a penny stock and has orders on both sides of the book."""
    return (
        (col("close_price") >= MIN_CLOSE)
        & (col("offer_volume") > 0)
        & (col("bid_volume") > 0)
    )


def has_high_ratio(
    min_ratio: Column | float = HIGH_RATIO_MIN_RATIO,
    max_trades: Column | int = HIGH_RATIO_MAX_TRADES,
) -> Column:
    """Match tradable quotes with up to `max_trades` negotiated trades totalling at least `min_ratio` times regular turnover."""
    return (
        _is_tradable()
        & (col("value_ratio") >= min_ratio)
        & (col("nonreg_trades") <= max_trades)
    )


def has_higher_price() -> Column:
    """Match tradable quotes whose negotiated trades meet the minimum value ratio and premium over the day's high."""
    return (
        _is_tradable()
        & (col("value_ratio") >= HIGHER_PRICE_MIN_RATIO)
        & (col("premium_pct") >= HIGHER_PRICE_MIN_PREMIUM_PCT)
    )


_REPORT_RULES = {HIGHER_PRICE: has_higher_price, HIGH_RATIO: has_high_ratio}


def qualifying_reports(reports: Sequence[str] = REPORTS) -> Column:
    """Return an array of the reports a quote qualifies for. Requires the columns added by `with_metrics`."""
    return array_compact(
        array(*(when(_REPORT_RULES[report](), report) for report in reports))
    )


def picks(quotes_df: DataFrame, reports: Sequence[str] = REPORTS) -> DataFrame:
    """Return one row per quote and qualifying report, with metrics.

    The higher-price report ranks by premium and the high-ratio report by ratio. Ties are broken by symbol, ascending.
    """
    rank_metric = when(col("report") == HIGHER_PRICE, col("premium_pct")).otherwise(
        col("value_ratio")
    )
    return (
        with_metrics(quotes_df)
        .withColumn("report", explode(qualifying_reports(reports)))
        .withColumn("rank_key", struct((-rank_metric).alias("standing"), "symbol"))
    )
