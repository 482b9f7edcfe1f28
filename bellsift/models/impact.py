"""Per-symbol price impact of the imbalance between large buys and large sells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    least,
    regr_intercept,
    regr_slope,
    try_divide,
    var_pop,
    when,
)

from bellsift.analytics.flows import compute_daily_flow
from bellsift.analytics.returns import change_pct, later

MIN_OBSERVATIONS = 10
MIN_SPAN = 0.01
EPSILON = 1e-9


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def fit_price_impact(
    raw_prints_df: DataFrame,
    quotes_df: DataFrame,
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Fit a per-symbol least-squares regression of the next return, in percent, on the daily lot imbalance.

    The imbalance ranges from -1 (only large sells) to 1 (only large buys). Symbols with too few
    observations, or where either variable is nearly constant, are excluded.
    """
    returns_df = quotes_df.select(
        "run_date",
        "symbol",
        change_pct(col("close_price"), later("close_price")).alias("y"),
    )
    imbalances_df = compute_daily_flow(raw_prints_df).select(
        "run_date", "symbol", (col("net_lot") / col("total_lot")).alias("x")
    )
    r_squared = try_divide(covar_pop("x", "y") ** 2, var_pop("x") * var_pop("y"))
    fits_df = (
        imbalances_df.join(
            returns_df.where(col("y").isNotNull()), ["run_date", "symbol"]
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            _snap_to_zero(regr_slope("y", "x")).alias("slope"),
            _snap_to_zero(regr_intercept("y", "x")).alias("intercept"),
            _snap_to_zero(r_squared).alias("r_squared"),
            least(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("span"),
        )
    )
    return fits_df.where(
        (col("observations") >= min_observations) & (col("span") > MIN_SPAN)
    ).drop("span")
