"""Compute a large-print threshold per symbol by iteratively trimming outliers until none remain.

Each pass removes prints whose lot size exceeds `factor` times the mean of the remaining prints.
Trimming runs on a lot-size histogram and uses integer arithmetic, so rounding cannot misclassify a print.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from bellsift.operators.frames import with_columns_once, union_by_name
from bellsift.operators.joins import lookup_join
from bellsift.runtime.workspace import materialize
from bellsift.sources.prints import parse_valid_prints

OUTLIER_FACTOR = 4
# Histograms with up to this many distinct lot sizes (about 2 MB) are trimmed within a single row.
MAX_IN_ROW_HISTOGRAM_SIZE = 65536


def compute_lot_cutoffs(
    raw_prints: DataFrame,
    factor: int = OUTLIER_FACTOR,
    narrow: int = MAX_IN_ROW_HISTOGRAM_SIZE,
) -> DataFrame:
    """Return each symbol's largest non-outlier lot size, its retained and outlier print counts, and its pass count."""
    histogram = materialize(
        parse_valid_prints(raw_prints)
        .groupBy("symbol", "lot")
        .agg(count("*").alias("prints"))
    )
    high_cardinality_symbols = (
        histogram.groupBy("symbol")
        .count()
        .where(col("count") > narrow)
        .select("symbol")
    )
    if high_cardinality_symbols.isEmpty():
        trimmed_stats = _trim_outliers_in_row(histogram, factor)
    else:
        trimmed_stats = union_by_name(
            [
                _trim_outliers_in_row(
                    lookup_join(
                        histogram, high_cardinality_symbols, ["symbol"], "left_anti"
                    ),
                    factor,
                ),
                _trim_outliers_distributed(
                    materialize(
                        lookup_join(
                            histogram, high_cardinality_symbols, ["symbol"], "left_semi"
                        )
                    ),
                    factor,
                ),
            ]
        )
    return trimmed_stats.select(
        "symbol",
        col("passes").alias("rounds"),
        col("kept_prints").alias("ordinary_prints"),
        (col("all_prints") - col("kept_prints")).alias("outsized_prints"),
        "cutoff_lot",
        (col("kept_lots") / col("kept_prints")).alias("mean_lot"),
    )


def _lot_threshold(total_lots: Column, print_count: Column, factor: int) -> Column:
    """Return `factor` times the mean lot size, rounded down to an integer."""
    return call_function("div", total_lots * factor, print_count)


def _retained_total_aggs() -> list[Column]:
    return [
        F.sum("prints").alias("kept_prints"),
        F.sum(col("lot") * col("prints")).alias("kept_lots"),
    ]


def _trim_outliers_in_row(histogram: DataFrame, factor: int) -> DataFrame:
    """Run all passes in a single fold over the histogram, in descending order of lot size.

    A lot size within the current threshold starts the next pass, or becomes the cutoff if it is also
    within the recomputed threshold.
    """

    def make_state(
        passes: Column,
        threshold: Column,
        print_count: Column,
        total_lots: Column,
        cutoff: Column,
    ) -> Column:
        field_names = ("passes", "limit", "kept_prints", "kept_lots", "cutoff_lot")
        return struct(
            *(
                value.alias(name)
                for name, value in zip(
                    field_names, (passes, threshold, print_count, total_lots, cutoff)
                )
            )
        )

    def trim_bin(acc: Column, lot_bin: Column) -> Column:
        lot = lot_bin["lot"]
        passes = acc["passes"]
        threshold = acc["limit"]
        next_threshold = _lot_threshold(acc["kept_lots"], acc["kept_prints"], factor)
        remaining = (
            acc["kept_prints"] - lot_bin["prints"],
            acc["kept_lots"] - lot * lot_bin["prints"],
            acc["cutoff_lot"],
        )
        return (
            when(acc["cutoff_lot"].isNotNull(), acc)
            .when(lot > threshold, make_state(passes, threshold, *remaining))
            .when(
                lot > next_threshold, make_state(passes + 1, next_threshold, *remaining)
            )
            .otherwise(acc.withField("cutoff_lot", lot))
        )

    symbol_histograms = histogram.groupBy("symbol").agg(
        *_retained_total_aggs(), collect_list(struct("lot", "prints")).alias("bars")
    )
    null_bigint = lit(None).cast("bigint")
    initial_state = make_state(
        lit(0), null_bigint, col("kept_prints"), col("kept_lots"), null_bigint
    )
    final_states = with_columns_once(
        symbol_histograms,
        end=aggregate(sort_array("bars", asc=False), initial_state, trim_bin),
    )
    return final_states.select(
        "symbol", col("kept_prints").alias("all_prints"), "end.*"
    ).drop("limit")


def _trim_outliers_distributed(histogram: DataFrame, factor: int) -> DataFrame:
    """Run each pass as a distributed aggregation over the symbols that have not yet converged."""
    retained_aggs = [*_retained_total_aggs(), F.max("lot").alias("cutoff_lot")]
    symbol_stats = histogram.groupBy("symbol").agg(
        F.sum("prints").alias("all_prints"), lit(0).alias("passes"), *retained_aggs
    )
    threshold = _lot_threshold(col("kept_lots"), col("kept_prints"), factor)
    converged_dfs = []
    while True:
        symbol_stats = materialize(symbol_stats)
        converged_dfs.append(symbol_stats.where(col("cutoff_lot") <= threshold))
        unconverged = symbol_stats.where(col("cutoff_lot") > threshold)
        if unconverged.isEmpty():
            return union_by_name(converged_dfs)
        next_pass = unconverged.select(
            "symbol",
            "all_prints",
            (col("passes") + 1).alias("passes"),
            threshold.alias("limit"),
        )
        retained_bins = lookup_join(histogram, next_pass, ["symbol"]).where(
            col("lot") <= col("limit")
        )
        symbol_stats = retained_bins.groupBy("symbol", "all_prints", "passes").agg(
            *retained_aggs
        )
