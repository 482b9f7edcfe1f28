"""Backtest each report as a portfolio that buys its picks at the next session's open and sells at its close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    product,
    when,
)

from bellsift.functions.numbers import parse_whole_number
from bellsift.operators.calendar import collect_distinct_dates

_SESSION_KEY = ["report", "session_date"]


def backtest(picks: DataFrame, quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the trade ledger and equity curves for the picks. Both inputs are scanned multiple times.

    Each pick is scheduled for the first session after its run date and is skipped, not deferred, if it can't be
    bought then. The ledger lists each scheduled pick with `buy_price` and `sell_price`, or the reason in `skipped`.
    Trades are equally weighted and have no transaction costs.
    """
    session_dates = lit(collect_distinct_dates(quotes)).cast("array<date>")
    prices = quotes.select(
        col("run_date").alias("session_date"),
        "symbol",
        parse_whole_number("open_price", max_digits=18, separator=".").alias("open"),
        "close_price",
    )
    next_session = get(
        F.filter(session_dates, lambda day: day > col("run_date")), 0
    ).alias("session_date")
    # The calendar has one row per date, so it is small enough to broadcast.
    calendar = broadcast(
        picks.select("run_date").distinct().select("run_date", next_session).dropna()
    )
    is_traded = col("open") > 0
    skip_reason = (
        when(col("close_price").isNull(), "no_quote")
        .when(is_traded, None)
        .otherwise("no_open_price")
    )
    ledger = (
        picks.join(calendar, "run_date")
        .join(prices, ["session_date", "symbol"], "left")
        .select(
            "run_date",
            *_SESSION_KEY,
            "symbol",
            when(is_traded, col("open")).alias("buy_price"),
            when(is_traded, col("close_price")).alias("sell_price"),
            skip_reason.alias("skipped"),
        )
    )
    report_sessions = (
        picks.select("report")
        .distinct()
        .withColumn("session_date", explode(session_dates))
    )
    return ledger, _compute_equity_curves(report_sessions, ledger)


def _compute_equity_curves(report_sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute cumulative equity and drawdown ratios. The windows run over one row per report and session."""
    daily_stats = ledger.groupBy(*_SESSION_KEY).agg(
        count("*").alias("picks_due"),
        count("buy_price").alias("trades"),
        avg(col("sell_price") / col("buy_price")).alias("day_factor"),
    )
    cumulative_window = Window.partitionBy("report").orderBy("session_date")
    return (
        report_sessions.join(daily_stats, _SESSION_KEY, "left")
        .fillna({"picks_due": 0, "trades": 0, "day_factor": 1.0})
        .withColumn("equity", product("day_factor").over(cumulative_window))
        .withColumn(
            "peak_share",
            col("equity") / greatest(F.max("equity").over(cumulative_window), lit(1.0)),
        )
        .withColumn("worst_share", F.min("peak_share").over(cumulative_window))
    )
