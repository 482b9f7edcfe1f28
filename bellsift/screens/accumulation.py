"""Accumulation screens for symbols that non-retail traders or market makers have been buying.

A trading session has eight grid *views*: two modes (daily and cumulative) by two flow methods, each
with and without the liquidity filter. `VIEW_BRANCHES` lists the four views of a mode in priority order.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from bellsift.functions.numbers import (
    are_whole_numbers,
    parse_decimal_number,
    parse_whole_number,
)
from bellsift.functions.text import is_filled
from bellsift.operators.ranking import keep_first, top_n_per_group, with_row_number
from bellsift.sources.quarantine import to_quarantine_rows
from bellsift.sources.tables import (
    CUMULATIVE_CELLS,
    DAILY_CELLS,
    FLAG_CELLS,
    GRID_CELLS,
    string_columns_ddl,
)

DAILY = "daily"
CUMULATIVE = "cumulative"
REPORTS = (DAILY, CUMULATIVE)
NON_RETAIL = "non-retail"
MARKET_MAKER = "market maker"
VIEW_BRANCHES = tuple(product((NON_RETAIL, MARKET_MAKER), (False, True)))

# A price at or below the exchange's floor indicates an illiquid stock.
PRICE_FLOOR = 50
LIQUID_TOP_N = 5

METRICS_SCHEMA = f"flow_method string, price bigint, {string_columns_ddl(*FLAG_CELLS, *DAILY_CELLS, *CUMULATIVE_CELLS)}"


def branch() -> Column:
    """Return the 0-based index of a row's view in `VIEW_BRANCHES`, or null for an unknown flow method."""
    method = col("flow_method")
    return when(method == NON_RETAIL, 0).when(method == MARKET_MAKER, 2) + col(
        "liquid_only"
    ).cast("int")


def filter_known_views(
    grid_rows: DataFrame, modes: Sequence[str] = REPORTS
) -> DataFrame:
    """Filter to the given modes and the two known flow methods, and add `branch`."""
    is_known_view = col("summary_mode").isin(*modes) & col("flow_method").isin(
        NON_RETAIL, MARKET_MAKER
    )
    return grid_rows.where(is_known_view).withColumn("branch", branch())


def get_first_listings(
    grid_rows: DataFrame,
    modes: Sequence[str] = REPORTS,
    order: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return the first row from the highest-priority view for each date, mode (added as `report`) and symbol."""
    listings = filter_known_views(grid_rows, modes).where(is_filled("symbol"))
    first_listings = keep_first(
        listings, ["symbol", "run_date", "summary_mode"], ["branch", *order]
    )
    return first_listings.withColumns(
        {"report": col("summary_mode"), "rank_key": struct("branch", *order)}
    )


def _filter_by_price(listings: DataFrame) -> DataFrame:
    """Keep first listings priced above the floor. There is no fallback to a symbol's later listings."""
    return listings.withColumn("price", parse_whole_number("price")).where(
        col("price") > PRICE_FLOOR
    )


def picks(listings: DataFrame) -> DataFrame:
    """Return first listings priced above the floor, excluding daily picks from that day's cumulative report."""
    return keep_first(
        _filter_by_price(listings), ["symbol", "run_date"], [col("report") != DAILY]
    )


def get_daily_picks(grid_rows: DataFrame) -> DataFrame:
    """Return the daily report's picks without reading the cumulative views."""
    return _filter_by_price(get_first_listings(grid_rows, [DAILY]))


def quarantine_invalid_prices(listings: DataFrame) -> DataFrame:
    """Return quarantine rows for first listings rejected because their price cannot be parsed."""
    invalid_listings = listings.where(~are_whole_numbers(["price"])).drop("report")
    return to_quarantine_rows(invalid_listings, "row", lit("bad_price"), col("price"))


def deduplicate_view_rows(grid_rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each known view, dropping rows whose grid cells are all null."""
    non_empty_rows = filter_known_views(grid_rows).dropna(
        "all", subset=list(GRID_CELLS)
    )
    return non_empty_rows.groupBy(
        "run_date", "summary_mode", "branch", *GRID_CELLS
    ).agg(F.min("row_id").alias("row_id"))


def union_views(grid_rows: DataFrame, *columns: str) -> DataFrame:
    """Union each mode's four views in priority order, keeping `columns` and numbering rows as `union_pos`."""
    partition_key = ("run_date", "summary_mode")
    projected = deduplicate_view_rows(grid_rows).select(
        "row_id", *partition_key, "branch", *columns
    )
    return with_row_number(projected, partition_key, ["branch", "row_id"], "union_pos")


def get_top_liquid_symbols(
    grid_rows: DataFrame, top_n: int = LIQUID_TOP_N
) -> DataFrame:
    """Return the top N liquid symbols in each unfiltered view. Illiquid rows are excluded before ranking."""
    view_key = ("run_date", "summary_mode", "flow_method")
    liquid_rows = grid_rows.where(
        ~col("liquid_only") & is_filled("symbol") & col("likuid").contains("v")
    )
    return top_n_per_group(
        keep_first(liquid_rows, ["symbol", *view_key], ["row_id"]),
        view_key,
        ["row_id"],
        top_n,
        "list_pos",
    )


def get_flows_by_method(
    grid_rows: DataFrame, modes: Sequence[str] = REPORTS
) -> DataFrame:
    """Return each method's net flow per date, mode and symbol, and whether both methods list the symbol.

    Daily mode uses the current session's net flow; cumulative mode uses the five-session net flow.
    """
    net_flow = when(col("summary_mode") == DAILY, col("dn_0")).otherwise(col("cn_5"))
    listing = struct("liquid_only", "row_id", net_flow.alias("flow"))
    first_listing_exprs = {
        name: F.min(when(col("flow_method") == method, listing))
        for name, method in (
            ("non_retail_flow", NON_RETAIL),
            ("market_maker_flow", MARKET_MAKER),
        )
    }
    return (
        filter_known_views(grid_rows, modes)
        .where(is_filled("symbol"))
        .groupBy("symbol", "run_date", "summary_mode")
        .agg(
            *(
                parse_decimal_number(expr["flow"]).alias(name)
                for name, expr in first_listing_exprs.items()
            ),
            (F.min("flow_method") != F.max("flow_method")).alias("listed_by_both"),
        )
    )


def get_method_agreement(grid_rows: DataFrame) -> DataFrame:
    """Return symbols listed by both methods on the same date, flagging those where both net flows are positive."""
    both_positive = coalesce(
        (col("non_retail_flow") > 0) & (col("market_maker_flow") > 0), lit(False)
    )
    return (
        get_flows_by_method(grid_rows)
        .where("listed_by_both")
        .withColumn("both_positive", both_positive)
    )
