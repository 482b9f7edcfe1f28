"""Data mart with one row per symbol and date, refreshed incrementally as new or late-arriving rows land."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from bellsift.operators.frames import union_by_name
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize, scratch_scope
from bellsift.screens import accumulation, nonreg, trades
from bellsift.screens.history import TABLES, History
from bellsift.storage.ledger import RunLog
from bellsift.storage.tables import DatePartitionedTable

_SCHEMA = (
    "run_date date, symbol string, close_price bigint, lots double, value_ratio double, large_prints bigint, "
    "net_lot bigint, non_retail_flow double, market_maker_flow double, reports array<string>"
)
_QUOTE_COLUMNS = ("close_price", "lots", "value_ratio")
_FLOW_COLUMNS = ("non_retail_flow", "market_maker_flow")


def symbol_days(history: History) -> DataFrame:
    """Return the metrics and `reports` for each symbol and date with a quote, a large print or a grid row.

    Each source is first reduced to one or two rows per symbol and date, then all are combined in one aggregation.
    """
    key = trades.SYMBOL_DAY_KEY
    quotes = nonreg.with_metrics(history.quotes).select(
        *key, *_QUOTE_COLUMNS, nonreg.qualifying_reports().alias("reports")
    )
    quotes, totals = run_concurrently(
        history.spark,
        lambda: materialize(quotes),
        lambda: materialize(history.large_totals),
    )
    net_lot = col("buy_lot") - col("sell_lot")
    prints = totals.select(
        *key, col("total_count").alias("large_prints"), net_lot.alias("net_lot")
    )
    daily_flows = (
        when(col("summary_mode") == accumulation.DAILY, col(name)).alias(name)
        for name in _FLOW_COLUMNS
    )
    flows = accumulation.get_flows_by_method(history.grid_rows).select(
        *key, *daily_flows
    )
    picks = (history.accumulation_picks(), trades.picks(totals))
    facts = union_by_name(
        [
            quotes,
            prints,
            flows,
            *(df.select(*key, array("report").alias("reports")) for df in picks),
        ]
    )
    return facts.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in (*_QUOTE_COLUMNS, *_FLOW_COLUMNS)),
        *(zeroifnull(F.max(name)).alias(name) for name in ("large_prints", "net_lot")),
        sort_array(flatten(collect_list("reports"))).alias("reports"),
    )


class SymbolDayMart:
    """The stored `symbol_days` table with a watermark per source. Rows must arrive in `row_id` order."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = DatePartitionedTable(spark, f"{output_dir}/symbol_days", _SCHEMA)
        self.progress = RunLog(
            spark,
            f"{output_dir}/symbol_days_progress",
            "source string, last_row_id bigint",
        )

    def refresh(self, history: History) -> list[date]:
        """Rebuild the partitions with new source rows and return their dates. Writes nothing if there are none.

        The scan for new rows skips files below the watermarks. Watermarks are updated last, so an
        interrupted run rebuilds the same dates on retry.
        """
        if history.dates is not None:
            raise ValueError(
                "progress is kept for whole tables, so the history must have all its sessions"
            )
        watermarks = dict(
            self.progress.read().groupBy("source").max("last_row_id").collect()
        )

        def read_new_rows(source: str) -> DataFrame:
            is_new = (
                col("row_id") > watermarks[source]
                if source in watermarks
                else lit(True)
            )
            return (
                history.table(source)
                .where(is_new)
                .select(lit(source).alias("source"), "run_date", "row_id")
            )

        max_row_ids = (
            union_by_name(map(read_new_rows, TABLES))
            .groupBy("source", "run_date")
            .max("row_id")
            .collect()
        )
        dates = sorted({day for _, day, _ in max_row_ids})
        if dates:
            with scratch_scope(history.spark):
                self.table.replace(symbol_days(history.on(dates)), dates)
            self.progress.record(
                *dict(
                    sorted((source, row_id) for source, _, row_id in max_row_ids)
                ).items()
            )
        return dates
