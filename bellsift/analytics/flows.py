"""Per-symbol time series of large-print order flow and regular trading volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lit,
    shiftright,
    sort_array,
    unix_date,
    when,
)

from bellsift.operators.calendar import sessions
from bellsift.operators.frames import union_by_name
from bellsift.sources.prints import large_prints
from bellsift.sources.quotes import SHARES_PER_LOT

FLOW_WINDOW_SIZES = (3, 5, 10, 20)
SURROUNDING_DAYS = 7
BASELINE_QUOTES = 20
MIN_BASELINE_QUOTES = 10
UNUSUAL_VOLUME_MULTIPLIER = 3


def compute_daily_flow(raw_prints: DataFrame) -> DataFrame:
    """Aggregate large prints per day and symbol into print and buy counts, total lots and net flow (buys minus sells)."""
    sign = when(col("is_buy"), 1).otherwise(-1)
    return (
        large_prints(raw_prints)
        .groupBy("run_date", "symbol")
        .agg(
            F.count("*").alias("prints"),
            count_if("is_buy").alias("buys"),
            F.sum("lot").alias("total_lot"),
            F.sum(sign * col("lot")).alias("net_lot"),
            F.sum(sign * col("trade_value")).alias("net_value"),
        )
    )


def compute_rolling_net_flow(
    raw_prints: DataFrame, window_sizes: Sequence[int] = FLOW_WINDOW_SIZES
) -> DataFrame:
    """Compute rolling net large-print flow for each window size, and count net buying days in the largest window.

    Windows are measured in sessions, including those in which the symbol had no large prints.
    """

    def trailing_window(size: int) -> Window:
        return (
            Window.partitionBy("symbol").orderBy("session_no").rangeBetween(1 - size, 0)
        )

    calendar = broadcast(sessions(raw_prints).select("run_date", "session_no"))
    buying_days = count_if(col("net_value") > 0).over(
        trailing_window(max(window_sizes))
    )
    return (
        compute_daily_flow(raw_prints)
        .join(calendar, "run_date")
        .select(
            "run_date",
            "symbol",
            "net_value",
            *(
                F.sum("net_value").over(trailing_window(size)).alias(f"net_{size}")
                for size in window_sizes
            ),
            buying_days.cast("int").alias(f"buying_days_{max(window_sizes)}"),
        )
    )


def compute_flow_around_picks(
    picks: DataFrame, raw_prints: DataFrame, days: int = SURROUNDING_DAYS
) -> DataFrame:
    """Sum the symbol's large-print counts and net lots over the calendar days before and after each pick.

    Picks are unioned with daily flow and windowed by symbol to avoid a range join.
    """
    picks_and_flow = union_by_name(
        [
            picks.select("run_date", "symbol", lit(True).alias("is_pick")),
            compute_daily_flow(raw_prints),
        ]
    )
    symbol_window = Window.partitionBy("symbol").orderBy(unix_date("run_date"))
    windows = {
        "before": symbol_window.rangeBetween(-days, -1),
        "after": symbol_window.rangeBetween(1, days),
    }
    window_sums = {
        f"{measure}_{period}": coalesce(F.sum(measure).over(window), lit(0))
        for measure in ("prints", "net_lot")
        for period, window in windows.items()
    }
    return (
        picks_and_flow.withColumns(window_sums)
        .where("is_pick")
        .select("run_date", "symbol", *window_sums)
    )


def _doubled_median(sorted_values: Column) -> Column:
    """Return twice the median of a sorted array, which keeps the result an integer."""
    count = array_size(sorted_values)
    return get(sorted_values, shiftright(count - 1, 1)) + get(
        sorted_values, shiftright(count, 1)
    )


def find_unusual_volume(
    quotes: DataFrame, multiplier: int = UNUSUAL_VOLUME_MULTIPLIER
) -> DataFrame:
    """Return quotes whose volume is at least `multiplier` times the symbol's trailing median volume."""
    baseline_window = (
        Window.partitionBy("symbol")
        .orderBy("run_date")
        .rowsBetween(-BASELINE_QUOTES, -1)
    )
    baselines = quotes.withColumn(
        "baseline", sort_array(collect_list("volume").over(baseline_window))
    )
    baseline_size = array_size("baseline")
    twice_median = _doubled_median(col("baseline"))
    median_lots = twice_median / 2 / SHARES_PER_LOT
    return baselines.where(
        (baseline_size >= MIN_BASELINE_QUOTES)
        & (col("volume") * 2 >= twice_median * multiplier)
        & (twice_median > 0)
    ).select(
        "run_date",
        "symbol",
        "lots",
        baseline_size.alias("baseline_quotes"),
        median_lots.alias("median_lots"),
        (col("lots") / median_lots).alias("multiple"),
    )
