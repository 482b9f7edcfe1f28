"""Checks of the captured data against itself and across sources, to tell when a day can be trusted."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from bellsift.analytics.returns import change_pct
from bellsift.functions.dates import to_micros, micros_between
from bellsift.functions.numbers import parse_decimal_number
from bellsift.functions.text import is_filled
from bellsift.operators.counts import stage_counts, count_by_stage
from bellsift.operators.frames import union_by_name
from bellsift.operators.joins import lookup_join
from bellsift.operators.ranking import with_previous_row
from bellsift.screens import accumulation, nonreg
from bellsift.screens.history import History
from bellsift.screens.lists import count_picks_by_report
from bellsift.sources.prints import LOT_5000, typed_prints, parse_valid_prints
from bellsift.sources.quotes import MEASURE_COLUMN_MAP, QUOTE_KEY, parse_valid_quotes

# The grids round to two decimals, so a gap up to this is no disagreement.
CHANGE_TOLERANCE_PCT = 0.011


def compute_feed_timeliness(raw_prints: DataFrame) -> DataFrame:
    """For each day, how late and how repetitive the feed was. Unreadable prints count too."""
    delay = micros_between("traded_at", "received_at")
    counts = {
        "prints": F.count("*"),
        "no_time": count_if(isnull("traded_at")),
        "early": count_if(delay < 0),
        "over_minute": count_if(delay > to_micros(timedelta(minutes=1))),
        "over_hour": count_if(delay > to_micros(timedelta(hours=1))),
    }
    trades = raw_prints.groupBy("trade_number", "run_date").agg(
        *(count.alias(name) for name, count in counts.items()),
        (F.min("lot") != F.max("lot")).alias("is_amended"),
        F.max(delay).alias("max_delay_us"),
    )
    has_number = col("trade_number").isNotNull()
    return trades.groupBy("run_date").agg(
        F.sum("prints").alias("prints"),
        F.sum(when(has_number, 0).otherwise(col("prints"))).alias("no_number"),
        F.sum("no_time").alias("no_time"),
        F.sum(when(has_number, col("prints") - 1).otherwise(0)).alias("repeats"),
        count_if(has_number & col("is_amended")).alias("amended_trades"),
        *(F.sum(name).alias(name) for name in ("early", "over_minute", "over_hour")),
        F.max("max_delay_us").alias("max_delay_us"),
    )


def reconcile_feed(raw_prints: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each day and symbol, whether the feed's prints fit the exchange's quote.

    Prints are added up by price first, so a busy symbol meets its quote with one row for each price.
    Quotes are added below a left join, because a hot key can't be split in a full one.
    """
    by_price = (
        parse_valid_prints(raw_prints)
        .groupBy(*QUOTE_KEY, "price")
        .agg(F.count("*").alias("prints"), F.sum("lot").alias("lot"))
    )
    is_outside = ~col("price").between(col("low_price"), col("high_price"))
    has_quote = col("lots").isNotNull()
    limits = quotes.select(*QUOTE_KEY, "lots", "low_price", "high_price")
    days = (
        union_by_name([lookup_join(by_price, limits, QUOTE_KEY, "left"), limits])
        .groupBy(*QUOTE_KEY)
        .agg(
            coalesce(F.sum("prints"), lit(0)).alias("prints"),
            coalesce(F.sum("lot"), lit(0)).alias("feed_lots"),
            F.max("lots").alias("exchange_lots"),
            F.sum(when(is_outside, col("prints")).when(has_quote, 0)).alias(
                "outside_range"
            ),
        )
    )
    verdict = (
        when(isnull("exchange_lots"), "no_quote")
        .when(col("prints") == 0, "no_prints")
        .when(col("feed_lots") > col("exchange_lots"), "excess_volume")
        .when(col("outside_range") > 0, "bad_prices")
        .otherwise("ok")
    )
    return days.withColumn("verdict", verdict)


def find_quote_revisions(exchange_rows: DataFrame) -> DataFrame:
    """One row for each measure that changed from one readable capture of a symbol's day to the next."""
    captures = parse_valid_quotes(exchange_rows).withColumn(
        "values", array(*MEASURE_COLUMN_MAP.values())
    )
    pairs = with_previous_row(
        captures.select(*QUOTE_KEY, "row_id", "values"),
        QUOTE_KEY,
        "row_id",
        ["row_id", "values"],
    )
    measures = pairs.where(col("values") != col("previous.values")).select(
        "*", posexplode(lit(list(MEASURE_COLUMN_MAP))).alias("place", "column_name")
    )
    return measures.select(
        "row_id",
        "column_name",
        "run_date",
        "symbol",
        col("previous.row_id").alias("previous_row_id"),
        get("previous.values", "place").alias("old_value"),
        get("values", "place").alias("new_value"),
    ).where(col("old_value") != col("new_value"))


def find_price_change_mismatches(
    grid_rows: DataFrame, quotes: DataFrame, tolerance: float = CHANGE_TOLERANCE_PCT
) -> DataFrame:
    """The daily grid rows whose one-day price change isn't the one that the exchange's closes give."""
    timeline = Window.partitionBy("symbol").orderBy("run_date")
    changes = quotes.select(
        *QUOTE_KEY,
        lag("run_date").over(timeline).alias("previous_date"),
        change_pct(lag("close_price").over(timeline), col("close_price")).alias(
            "exchange_pct"
        ),
    )
    shown = grid_rows.where(
        (col("summary_mode") == accumulation.DAILY) & is_filled("symbol")
    ).select("row_id", *QUOTE_KEY, parse_decimal_number("pct_1d").alias("shown_pct"))
    return (
        lookup_join(shown, changes, QUOTE_KEY)
        .where(F.abs(col("shown_pct") - col("exchange_pct")) > tolerance)
        .select(
            "row_id", "run_date", "symbol", "previous_date", "shown_pct", "exchange_pct"
        )
    )


def compute_view_coverage(grid_rows: DataFrame) -> DataFrame:
    """For each day, all eight views with their rows, their symbols and those that no better view has."""
    branches = range(len(accumulation.VIEW_BRANCHES))
    symbols = grid_rows.groupBy("run_date", "summary_mode", "symbol").agg(
        array(*(count_if(accumulation.branch() == place) for place in branches)).alias(
            "rows"
        ),
        F.min(accumulation.branch()).alias("best_branch"),
    )

    def view(mode: str, place: int) -> Column:
        method, liquid_only = accumulation.VIEW_BRANCHES[place]
        rows = when(col("summary_mode") == mode, col("rows")[place]).otherwise(0)
        is_listed = is_filled("symbol") & (rows > 0)
        return struct(
            lit(mode).alias("summary_mode"),
            lit(method).alias("flow_method"),
            lit(liquid_only).alias("liquid_only"),
            F.sum(rows).alias("row_count"),
            count_if(is_listed).alias("symbols"),
            count_if(is_listed & (col("best_branch") == place)).alias("new_symbols"),
        )

    views = array(
        *(view(mode, place) for mode in accumulation.REPORTS for place in branches)
    )
    return (
        symbols.groupBy("run_date")
        .agg(views.alias("views"))
        .select("run_date", inline("views"))
    )


def count_screener_stages(history: History) -> DataFrame:
    """For each `screener` and day, the rows that it reads, accepts and shortlists."""
    is_valid = isnotnull("symbol") & isnotnull("price") & isnotnull("lot")
    tallies = {
        "accumulation": [
            count_by_stage(history.grid_rows, raw=True),
            count_by_stage(
                accumulation.deduplicate_view_rows(history.grid_rows), stacked=True
            ),
            count_picks_by_report(history.accumulation_picks(), accumulation.REPORTS),
        ],
        "nonreg": [
            count_by_stage(history.exchange_rows, raw=True),
            count_by_stage(
                nonreg.with_metrics(history.quotes),
                quotes=True,
                non_regular=nonreg.has_high_ratio(),
                higher_price=nonreg.has_higher_price(),
            ),
        ],
        "trades": [
            count_by_stage(
                typed_prints(history.prints),
                raw=True,
                valid=is_valid,
                large=is_valid & LOT_5000.passes(),
            ),
            count_picks_by_report(history.trade_picks(), [LOT_5000.report]),
        ],
    }
    return union_by_name(
        stage_counts(*parts).select(lit(name).alias("screener"), "*")
        for name, parts in tallies.items()
    )
