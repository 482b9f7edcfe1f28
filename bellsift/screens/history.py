"""Compute all five reports from the stored rows of past trading sessions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bellsift.operators.calendar import collect_distinct_dates
from bellsift.operators.frames import union_by_name
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize
from bellsift.screens import accumulation, nonreg, trades
from bellsift.screens.lists import SHORTLIST_KEY, build_shortlists
from bellsift.sources.prints import LOT_5000
from bellsift.sources.quotes import get_latest_quotes
from bellsift.sources.tables import read_table
from bellsift.storage.prints import PrintTable

TABLES = ("screener_rows", "exchange_rows", "trade_prints")


@dataclass
class History:
    """A view of the three raw tables collected by the screeners, optionally filtered to `dates`.

    Each day's reports are independent, so filtering by date doesn't affect the remaining results.
    `last_row_ids` maps table names to an inclusive upper bound on `row_id` for point-in-time reads. If
    `print_table` is set, large prints are read from it, with the size filter pushed down to the scan.
    """

    spark: SparkSession
    data_dir: str
    dates: Sequence[date] | None = None
    last_row_ids: Mapping[str, int] = field(default_factory=dict)
    print_table: PrintTable | None = None

    def on(self, dates: Sequence[date]) -> "History":
        """Return a copy filtered to the given session dates."""
        return replace(self, dates=dates)

    def as_it_grew(self, num_snapshots: int) -> list["History"]:
        """Return cumulative snapshots at evenly spaced `row_id` cutoffs per table, ending with the full history."""
        id_ranges = {
            name: self.table(name)
            .agg(F.min("row_id"), F.max("row_id"))
            .fillna(0)
            .first()
            for name in TABLES
        }
        cutoffs = [
            {
                name: low + (high - low) * n // num_snapshots
                for name, (low, high) in id_ranges.items()
            }
            for n in range(1, num_snapshots)
        ]
        return [
            *(replace(self, last_row_ids=last_row_ids) for last_row_ids in cutoffs),
            self,
        ]

    def with_stored_quotes(self) -> "History":
        """Return a copy with the cleaned quotes materialized, to avoid recomputing them on each read."""
        history = replace(self)
        history.quotes = materialize(self.quotes)
        return history

    def table(self, name: str) -> DataFrame:
        """Read one of the `TABLES`, applying the row ID and date filters."""
        df = read_table(self.spark, self.data_dir, name)
        if name in self.last_row_ids:
            df = df.where(col("row_id") <= self.last_row_ids[name])
        return (
            df
            if self.dates is None
            else df.where(col("run_date").isin(list(self.dates)))
        )

    @cached_property
    def grid_rows(self) -> DataFrame:
        """Raw rows from the accumulation grids."""
        return self.table("screener_rows")

    @cached_property
    def exchange_rows(self) -> DataFrame:
        """Raw rows from the exchange summary."""
        return self.table("exchange_rows")

    @cached_property
    def prints(self) -> DataFrame:
        """Raw prints from the trade feed."""
        return self.table("trade_prints")

    @cached_property
    def quotes(self) -> DataFrame:
        """The latest valid quote for each symbol and day."""
        return get_latest_quotes(self.exchange_rows)

    @cached_property
    def sessions(self) -> list[date]:
        """Distinct session dates across all three tables, oldest first."""
        tables = (self.grid_rows, self.exchange_rows, self.prints)
        return collect_distinct_dates(
            union_by_name(df.select("run_date") for df in tables)
        )

    @cached_property
    def large_totals(self) -> DataFrame:
        """Daily totals per symbol for prints that pass the large-trade report's size filter."""
        if self.print_table is None:
            return trades.aggregate_totals_by_report(self.prints)
        large_prints_df = self.print_table.large(LOT_5000, self.dates)
        return trades.symbol_totals(large_prints_df).withColumn(
            "report", lit(LOT_5000.report)
        )

    def accumulation_picks(self) -> DataFrame:
        """Return the picks for the daily and cumulative reports."""
        return accumulation.picks(accumulation.get_first_listings(self.grid_rows))

    def nonreg_picks(self) -> DataFrame:
        """Return the picks for the two non-regular reports, using the closing price as `price`."""
        return nonreg.picks(self.quotes).withColumn("price", col("close_price"))

    def trade_picks(self) -> DataFrame:
        """Return the picks for the large-trade report."""
        return trades.picks(self.large_totals)

    def picks(self) -> DataFrame:
        """Return the `run_date`, `report` and `symbol` of every pick."""
        screens = (self.accumulation_picks, self.nonreg_picks, self.trade_picks)
        return union_by_name(
            screen().select(*SHORTLIST_KEY, "symbol") for screen in screens
        )

    def shortlists(self) -> DataFrame:
        """Return every pick with its `list_pos` and `price`."""
        return union_by_name(
            run_concurrently(
                self.spark,
                lambda: build_shortlists(self.accumulation_picks(), "price"),
                lambda: build_shortlists(self.nonreg_picks(), "price"),
                lambda: build_shortlists(self.trade_picks(), "price"),
            )
        )
