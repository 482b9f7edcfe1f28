"""Large-trade screens: select symbols by the count, volume or buy/sell imbalance of their large prints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    get,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from bellsift.functions import ColumnOrName, as_column
from bellsift.functions.text import string_array_literal
from bellsift.operators.ranking import keep_first, top_n_per_group
from bellsift.screens.lists import SHORTLIST_KEY, build_shortlists
from bellsift.sources.prints import (
    LOT_5000,
    SizeFilter,
    parse_valid_prints,
    with_side_columns,
)

TOP = 15
SCREENS = ("top_count", "top_lot", "buy_dominant", "no_sells")
BUY_DOMINANT_ABOVE_PRINTS = 10
NO_SELLS_MIN_PRINTS = 3

SYMBOL_DAY_KEY = ("run_date", "symbol")
LAST_VALUE_COLUMNS = ("price", "price_change")
SUM_COLUMNS = (
    "total_count",
    "total_lot",
    "total_value",
    "buy_count",
    "sell_count",
    "buy_lot",
    "sell_lot",
    "buy_value",
    "sell_value",
)
METRIC_COLUMNS = (*LAST_VALUE_COLUMNS, *SUM_COLUMNS)
FIGURES_SCHEMA = f"price bigint, price_change string, {', '.join(f'{name} bigint' for name in SUM_COLUMNS)}"


def symbol_totals(
    prints_df: DataFrame,
    extra_keys: Sequence[str] = (),
    order_by: ColumnOrName = "row_id",
) -> DataFrame:
    """Aggregate counts, lots and values per symbol and day, in total and by side.

    `price` and `price_change` each take their last non-null value according to `order_by`.
    """

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    return (
        with_side_columns(prints_df)
        .groupBy("symbol", "run_date", *extra_keys)
        .agg(
            *(
                max_by(name, when(col(name).isNotNull(), as_column(order_by))).alias(
                    name
                )
                for name in LAST_VALUE_COLUMNS
            ),
            count("*").alias("total_count"),
            sum_or_zero("lot").alias("total_lot"),
            sum_or_zero("trade_value").alias("total_value"),
            count("buy_lot").alias("buy_count"),
            count("sell_lot").alias("sell_count"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("buy_lot", "sell_lot", "buy_value", "sell_value")
            ),
        )
    )


def aggregate_totals_by_report(
    raw_df: DataFrame,
    size_filters: Sequence[SizeFilter] = (LOT_5000,),
    order_by: ColumnOrName = "row_id",
) -> DataFrame:
    """Compute `symbol_totals` for each size filter, keyed by `report`, in one pass over the raw prints."""
    reports = array(
        *(
            when(size_filter.passes(), size_filter.report)
            for size_filter in size_filters
        )
    )
    large_prints_df = (
        parse_valid_prints(raw_df)
        .withColumn("report", explode(reports))
        .where(col("report").isNotNull())
    )
    return symbol_totals(large_prints_df, ["report"], order_by)


def is_buy_dominant() -> Column:
    """Check that buys outnumber sells, the print count exceeds the threshold and the price change is negative."""
    return (
        (col("buy_count") > col("sell_count"))
        & (col("total_count") > BUY_DOMINANT_ABOVE_PRINTS)
        & col("price_change").contains("-")
    )


def has_no_sells() -> Column:
    """Check that there are at least `NO_SELLS_MIN_PRINTS` large prints and all are buys."""
    return (col("sell_count") == 0) & (col("total_count") >= NO_SELLS_MIN_PRINTS)


def get_top_symbols(totals_df: DataFrame, top: int = TOP) -> DataFrame:
    """Return each day's top symbols by `count` and by `lot`, labelled in `ranked_by`. Ties are broken by symbol, ascending."""
    metrics = create_map(lit("count"), "total_count", lit("lot"), "total_lot")
    exploded_df = totals_df.select("*", explode(metrics).alias("ranked_by", "measure"))
    return top_n_per_group(
        exploded_df,
        ["run_date", "ranked_by"],
        [desc("measure"), "symbol"],
        top,
        "list_pos",
    )


def picks(totals_df: DataFrame, top: int = TOP) -> DataFrame:
    """Return the symbols that pass any of the four `SCREENS`, each labelled with its first matching screen.

    Expects the output of `aggregate_totals_by_report`. Each symbol is exploded into one row per candidate
    screen, so the totals are read once rather than four times.
    """

    def build_candidate(
        screen_no: Column, metric: Column, partition_key: Column
    ) -> Column:
        return struct(
            screen_no.alias("screen_no"),
            (-metric).alias("standing"),
            partition_key.alias("contest"),
        )

    # The top-N screens rank all symbols together. The others partition by symbol, so the limit drops no rows.
    shared_partition_key = lit(None).cast("string")
    candidates = array(
        build_candidate(lit(0), col("total_count"), shared_partition_key),
        build_candidate(lit(1), col("total_lot"), shared_partition_key),
        build_candidate(
            when(is_buy_dominant(), 2).when(has_no_sells(), 3), lit(0), col("symbol")
        ),
    )
    candidates_df = totals_df.select("*", inline(candidates)).where(
        col("screen_no").isNotNull()
    )
    qualified_df = top_n_per_group(
        candidates_df,
        [*SHORTLIST_KEY, "screen_no", "contest"],
        ["standing", "symbol"],
        top,
        "place",
    )
    return keep_first(qualified_df, [*SHORTLIST_KEY, "symbol"], ["screen_no"]).select(
        *SHORTLIST_KEY,
        "symbol",
        struct("screen_no", "standing", "symbol").alias("rank_key"),
        get(string_array_literal(SCREENS), "screen_no").alias("screen"),
        *METRIC_COLUMNS,
    )


def deduplicate_by_metrics(picks_df: DataFrame) -> DataFrame:
    """Deduplicate picks with identical metrics, such as one stock under two codes, keeping the best ranked.

    `dropped` is the number of duplicates removed.
    """
    return picks_df.groupBy(*SHORTLIST_KEY, *METRIC_COLUMNS).agg(
        min_by("symbol", "rank_key").alias("symbol"),
        F.min("rank_key").alias("rank_key"),
        (count("*") - 1).alias("dropped"),
    )


def compare_size_filters(
    raw_df: DataFrame, size_filters: Sequence[SizeFilter]
) -> DataFrame:
    """Pivot each shortlisted symbol's position, screen and lots by size filter.

    Each column's suffix is the filter's report name without the `lot_` prefix, e.g. `pos_5000`, `lot_1000`.
    """
    shortlists_df = build_shortlists(
        picks(aggregate_totals_by_report(raw_df, size_filters)), "screen", "total_lot"
    )
    columns_by_prefix = {"pos": "list_pos", "screen": "screen", "lot": "total_lot"}
    return shortlists_df.groupBy(*SYMBOL_DAY_KEY).agg(
        *(
            F.max(when(col("report") == size_filter.report, col(column))).alias(
                f"{prefix}_{size_filter.report.removeprefix('lot_')}"
            )
            for size_filter in size_filters
            for prefix, column in columns_by_prefix.items()
        )
    )
