"""Evaluate picks by their subsequent price performance."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from bellsift.operators.frames import union_by_name
from bellsift.screens import nonreg

HORIZONS = (1, 3, 5, 10, 20)
SWEEP_RATIOS = (2, 3, 5, 10, 20)
SWEEP_TRADE_LIMITS = (1, 3, 5, 10)
_MARKET = "market"


def later(column: str, offset: int = 1) -> Column:
    """Return `column` from `offset` quotes ahead for the same symbol, ignoring date gaps; null if there is none."""
    return lead(column, offset).over(Window.partitionBy("symbol").orderBy("run_date"))


def change_pct(start_price: Column, end_price: Column) -> Column:
    """Return the percentage price change, or null if the start price is 0."""
    return (try_divide(end_price, start_price) - 1) * 100


def track_picks(picks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add each pick's closing price statistics over later days with trades, and the ratio of last close to `price`.

    Each symbol's closes are collected into one array, bounded by the number of dates. The only grouping and
    join key is therefore the symbol, so tables bucketed by symbol need no shuffle.
    """
    sorted_closes = sort_array(
        collect_list(struct("run_date", "close_price")), asc=False
    )
    closes_by_symbol = (
        quotes.where("lots > 0").groupBy("symbol").agg(sorted_closes.alias("closes"))
    )
    later_closes = F.filter("closes", lambda quote: quote["run_date"] > col("run_date"))
    latest_quote = get("closes", 0)
    return (
        picks.join(closes_by_symbol, "symbol", "left")
        .withColumn("closes", later_closes)
        .select(
            *picks.columns,
            zeroifnull(array_size("closes")).cast("bigint").alias("sessions_since"),
            latest_quote["run_date"].alias("last_date"),
            latest_quote["close_price"].alias("last_close"),
            array_max("closes.close_price").alias("best_close"),
            array_min("closes.close_price").alias("worst_close"),
            try_divide(latest_quote["close_price"], "price").alias("price_factor"),
        )
    )


def compute_forward_returns(
    picks: DataFrame, quotes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute forward returns per report and horizon, benchmarked against the whole market on the same dates.

    The market is modeled as an extra report that picks every quote, so returns are computed only once.
    """
    returns = quotes.select(
        "run_date",
        "symbol",
        *(
            change_pct(col("close_price"), later("close_price", horizon)).alias(
                str(horizon)
            )
            for horizon in horizons
        ),
    )
    pick_reports = picks.groupBy("run_date", "symbol").agg(
        collect_list("report").alias("reports")
    )
    reports_with_market = coalesce(
        array_append("reports", _MARKET), array(lit(_MARKET))
    )
    daily_stats = (
        returns.join(pick_reports, ["run_date", "symbol"], "full")
        .withColumn("report", explode(reports_with_market))
        .unpivot(
            ["run_date", "report"],
            [str(horizon) for horizon in horizons],
            "horizon",
            "return_pct",
        )
        .groupBy("run_date", "report", "horizon")
        .agg(
            count("*").alias("picks"),
            count("return_pct").alias("measured"),
            count_if(col("return_pct") > 0).alias("rises"),
            F.sum("return_pct").alias("return_sum"),
        )
    )
    is_market = col("report") == _MARKET
    market_mean = F.max(when(is_market, try_divide("return_sum", "measured")))
    return (
        daily_stats.withColumn(
            "market_sum",
            market_mean.over(Window.partitionBy("run_date", "horizon"))
            * col("measured"),
        )
        .where(~is_market)
        .groupBy("report", col("horizon").cast("int").alias("horizon"))
        .agg(
            *(F.sum(name).alias(name) for name in ("picks", "measured", "rises")),
            try_divide(F.sum("return_sum"), F.sum("measured")).alias("mean_return_pct"),
            try_divide(F.sum("market_sum"), F.sum("measured")).alias(
                "market_return_pct"
            ),
        )
    )


def sweep_thresholds(
    quotes: DataFrame,
    ratios: Sequence[int] = SWEEP_RATIOS,
    trade_limits: Sequence[int] = SWEEP_TRADE_LIMITS,
) -> DataFrame:
    """For each threshold combination of the high-ratio screen, count its picks and those whose next close was higher."""
    param_grid = inline(
        array(
            *(
                struct(lit(ratio).alias("min_ratio"), lit(limit).alias("max_trades"))
                for ratio, limit in product(ratios, trade_limits)
            )
        )
    )
    picks = (
        nonreg.with_metrics(quotes)
        .withColumn("next_close", later("close_price"))
        .where(nonreg.has_high_ratio(min(ratios), max(trade_limits)))
        .select("*", param_grid)
        .where(nonreg.has_high_ratio(col("min_ratio"), col("max_trades")))
        .select("min_ratio", "max_trades", "symbol", "close_price", "next_close")
    )
    placeholder_rows = quotes.sparkSession.range(1, numPartitions=1).select(param_grid)
    return (
        union_by_name([picks, placeholder_rows])
        .groupBy("min_ratio", "max_trades")
        .agg(
            count("symbol").alias("picks"),
            count_distinct("symbol").alias("symbols"),
            count("next_close").alias("measured"),
            count_if(col("next_close") > col("close_price")).alias("rises"),
        )
    )
