"""Approximate aggregations using mergeable sketches. Only fixed-size sketches are shuffled, never the rows."""

from bisect import bisect_right

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    inline,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from bellsift.runtime.workspace import materialize
from bellsift.screens.nonreg import with_metrics
from bellsift.sources.prints import large_prints, parse_valid_prints

LOT_PERCENTILES = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
RATIO_STEPS = 250
# A theta sketch that keeps the 2**14 lowest hashes has a standard error of 0.8%.
SKETCH_BITS = 14
# With this many counters, the error of a frequent-items estimate is below 0.1% of the day's prints.
MAX_TRACKED_SYMBOLS = 4096
# Midpoint between the share that must be reported (1%) and the share that must be excluded (0.5%).
HEAVY_HITTER_SHARE = 0.0075


def estimate_lot_quantiles(raw_prints: DataFrame) -> DataFrame:
    """Estimate lot size percentiles per symbol. Every estimate is a value that occurs in the data."""
    estimates = percentile_approx(
        "lot", [percent / 100 for percent in LOT_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        parse_valid_prints(raw_prints)
        .groupBy("symbol")
        .agg(
            count("*").alias("prints"),
            *(
                estimates[index].alias(f"lot_p{percent}")
                for index, percent in enumerate(LOT_PERCENTILES)
            ),
        )
    )


def estimate_buying_breadth(raw_prints: DataFrame) -> DataFrame:
    """Estimate the daily, rolling seven-day and cumulative distinct counts of symbols with large buys.

    The prints are scanned once to build one sketch per day; the windows only merge those sketches.
    A theta sketch depends only on the set of symbols, so the estimates are unaffected by duplicate
    prints or the table's file layout.
    """
    # Hash the symbols because the sketch skips empty strings, and an empty code counts as a symbol.
    daily_sketches = (
        large_prints(raw_prints)
        .where("is_buy")
        .groupBy("run_date")
        .agg(
            count("*").alias("prints"),
            theta_sketch_agg(xxhash64("symbol"), SKETCH_BITS).alias("sketch"),
        )
    )

    def estimate_distinct_count(window: WindowSpec) -> Column:
        return theta_sketch_estimate(
            theta_union_agg("sketch", SKETCH_BITS).over(window)
        )

    date_window = Window.orderBy(unix_date("run_date"))
    return daily_sketches.select(
        "run_date",
        "prints",
        theta_sketch_estimate("sketch").alias("symbols_day"),
        estimate_distinct_count(date_window.rangeBetween(-6, 0)).alias("symbols_week"),
        estimate_distinct_count(
            date_window.rangeBetween(Window.unboundedPreceding, 0)
        ).alias("symbols_to_date"),
    )


def find_heavy_hitters(
    raw_prints: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return symbols estimated to have at least `min_share` of a day's prints, including invalid prints."""
    top_k = expr(f"approx_top_k(code, {int(1 / min_share) * 2}, {MAX_TRACKED_SYMBOLS})")
    daily_top_k = (
        raw_prints.where(col("code").isNotNull())
        .groupBy("run_date")
        .agg(count("*").alias("day_prints"), top_k.alias("leaders"))
    )
    candidates = daily_top_k.select(
        "run_date", "day_prints", inline("leaders").alias("symbol", "est_prints")
    )
    heavy_hitters = candidates.where(col("est_prints") >= col("day_prints") * min_share)
    return heavy_hitters.select("run_date", "symbol", "day_prints", "est_prints")


def estimate_ratio_percentiles(quotes: DataFrame) -> DataFrame:
    """Estimate the percentile rank (`cume_dist`) of each value ratio among quotes traded in both markets.

    Ratios are bucketed by `RATIO_STEPS` approximate quantiles to avoid a global sort of the history.
    """
    traded_quotes = with_metrics(quotes).where(
        (col("traded_value") > 0) & (col("nonreg_value") > 0)
    )
    ratios = materialize(traded_quotes.select("run_date", "symbol", "value_ratio"))
    probabilities = [step / RATIO_STEPS for step in range(1, RATIO_STEPS + 1)]
    quantiles = ratios.approxQuantile(
        "value_ratio", probabilities, 1 / QUANTILE_ACCURACY
    )
    bounds = [float("-inf"), 0.0, *sorted(set(quantiles))]
    ranks = expr(
        f"array({', '.join(f'{bisect_right(quantiles, bound) / RATIO_STEPS}d' for bound in bounds)})"
    )
    bucketed = Bucketizer(
        splits=[*bounds, float("inf")], inputCol="value_ratio", outputCol="step"
    ).transform(ratios)
    return bucketed.withColumn(
        "ratio_percentile", get(ranks, col("step").cast("int"))
    ).drop("step")
