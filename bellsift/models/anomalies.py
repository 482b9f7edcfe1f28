"""Per-symbol detection of anomalous days, using signals from all three sources.

Each signal is converted to a robust z-score against the symbol's median. Medians and absolute
deviations keep the anomalies themselves from distorting the baseline. The variance is an equal
blend of the symbol's and the market's; otherwise the first small move in a flat series would
outrank everything else. A symbol with a short history is shrunk toward the market baseline, and
its own statistics gain weight with each additional day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    log1p,
    median,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from bellsift.analytics.flows import compute_daily_flow
from bellsift.operators.frames import union_by_name
from bellsift.operators.ranking import with_row_number
from bellsift.runtime.workspace import materialize
from bellsift.screens import accumulation, nonreg
from bellsift.screens.history import History
from bellsift.sources.prints import LOT_5000

# Days of history needed for a symbol's baseline to use only its own data.
FULL_HISTORY_DAYS = 10
SIGNALS = ("large_lots", "buy_pressure", "negotiated_value", "grid_flow")

# Converts a mean absolute deviation to a standard deviation, assuming a normal distribution.
_MEAN_ABS_DEV_SCALE = 1.2533


def compute_daily_signals(history: History) -> DataFrame:
    """Compute the signals for each symbol and date present in any source. Missing signals default to 0.

    * `large_lots`: log of the day's large-print volume, in multiples of the minimum print size.
    * `buy_pressure`: large buys minus large sells, as a z-score under a binomial model with p = 0.5.
    * `negotiated_value`: log of the ratio of non-regular to regular turnover.
    * `grid_flow`: net flow from the daily grids, with a sign-preserving log-like (asinh) transform.
    """
    prints_df = compute_daily_flow(history.prints).select(
        "run_date",
        "symbol",
        log1p(col("total_lot") / LOT_5000.min_lot).alias("large_lots"),
        ((col("buys") * 2 - col("prints")) / sqrt("prints")).alias("buy_pressure"),
    )
    quotes_df = nonreg.with_metrics(history.quotes).select(
        "run_date", "symbol", log1p("value_ratio").alias("negotiated_value")
    )
    grids_df = accumulation.get_flows_by_method(
        history.grid_rows, [accumulation.DAILY]
    ).select(
        "run_date",
        "symbol",
        asinh(coalesce("non_retail_flow", "market_maker_flow") / 10).alias("grid_flow"),
    )
    signal_cols = (coalesce(F.max(name), lit(0.0)).alias(name) for name in SIGNALS)
    return (
        union_by_name([prints_df, quotes_df, grids_df])
        .groupBy("symbol", "run_date")
        .agg(*signal_cols)
    )


def _add_z_scores(signals_df: DataFrame) -> DataFrame:
    """Compute each signal's z-score against the symbol's baseline as `<signal>_z`."""
    window = Window.partitionBy("symbol")
    medians = {f"{name}_median": median(name).over(window) for name in SIGNALS}
    residuals = {name: col(name) - col(f"{name}_median") for name in SIGNALS}
    deviations = {
        f"{name}_deviation": avg(F.abs(residual)).over(window)
        for name, residual in residuals.items()
    }
    stats_df = materialize(
        signals_df.withColumns(
            {**medians, "baseline_days": count("*").over(window)}
        ).withColumns(deviations)
    )
    market_stats = stats_df.agg(
        *(zeroifnull(avg(name)).alias(name) for name in medians),
        *(
            zeroifnull(avg(residual**2)).alias(f"{name}_variance")
            for name, residual in residuals.items()
        ),
    ).first()
    symbol_weight = least(
        (col("baseline_days") - 1) / (FULL_HISTORY_DAYS - 1), lit(1.0)
    )

    def compute_z_score(name: str) -> Column:
        baseline = (
            symbol_weight * col(f"{name}_median")
            + (1 - symbol_weight) * market_stats[f"{name}_median"]
        )
        symbol_variance = (col(f"{name}_deviation") * _MEAN_ABS_DEV_SCALE) ** 2
        stddev = sqrt(
            symbol_weight / 2 * symbol_variance
            + (1 - symbol_weight / 2) * market_stats[f"{name}_variance"]
        )
        # Round so that floating-point summation order can't affect the ranking.
        return F.round(zeroifnull(try_divide(col(name) - baseline, stddev)), 6).alias(
            f"{name}_z"
        )

    return stats_df.select(
        "run_date", "symbol", "baseline_days", *map(compute_z_score, SIGNALS)
    )


def rank_anomalies(signals_df: DataFrame) -> DataFrame:
    """Rank every symbol and date by anomaly score, with the most anomalous at `overall_rank` 1.

    `<signal>_z` is a signal's z-score, `score` is the L2 norm of all four, and `main_signal` is the
    signal with the largest absolute z-score. `symbol_rank` ranks the dates within each symbol.
    """
    magnitudes = [
        struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
        for name in SIGNALS
    ]
    symbol_window = Window.partitionBy("symbol").orderBy(desc("score"), "run_date")
    scored_df = (
        _add_z_scores(signals_df)
        .withColumn("score", sqrt(sum(col(f"{name}_z") ** 2 for name in SIGNALS)))
        .withColumn(
            "main_signal", when(col("score") > 0, greatest(*magnitudes)["name"])
        )
        .withColumn("symbol_rank", row_number().over(symbol_window))
    )
    ranked_df = with_row_number(
        scored_df, [], [desc("score"), "symbol", "run_date"], "overall_rank"
    )
    detail_cols = ("symbol_rank", "baseline_days", *(f"{name}_z" for name in SIGNALS))
    return ranked_df.select(
        "overall_rank", "run_date", "symbol", "score", "main_signal", *detail_cols
    )
