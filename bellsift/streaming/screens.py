"""Streaming versions of the screens in `bellsift.screens`, updated intraday. Files may arrive in any order.

Each job keeps one state store entry per symbol and day. A batch receives only the changed entries and
merges them into the stored lists. Rows may arrive any number of days late, so state never expires.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    col,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from bellsift.functions.links import DEFAULT_LINK_BASE
from bellsift.functions.text import is_filled
from bellsift.operators.frames import union_by_name
from bellsift.operators.ranking import keep_last
from bellsift.reports.messages import MESSAGE_SCHEMA, TradeFormat
from bellsift.runtime.session import run_concurrently
from bellsift.screens import accumulation, nonreg, trades
from bellsift.screens.lists import build_shortlists
from bellsift.sources.prints import LOT_5000, SizeFilter, large_prints
from bellsift.sources.quotes import parse_valid_quotes
from bellsift.streaming.base import StreamJob

_KEY_COLUMNS = list(trades.SYMBOL_DAY_KEY)


class SymbolTotals(StreamJob):
    """Maintains large-print totals per symbol and day. A late print counts toward its original day.

    Each batch appends the running totals of its symbols to `totals`. For each symbol and day, the row
    with the highest `total_count` is current, and is the one `result` returns.
    """

    source = "trade_prints"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, size: SizeFilter = LOT_5000
    ) -> None:
        super().__init__(spark, output_dir)
        self.size = size
        self.totals = self.published_table(
            "totals",
            f"run_date date, symbol string, {trades.FIGURES_SCHEMA}",
            order=["symbol"],
            fold=lambda versions: keep_last(versions, _KEY_COLUMNS, ["total_count"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return trades.symbol_totals(large_prints(stream, self.size)).select(
            *self.totals.schema.names
        )

    def apply_batch(self, batch: DataFrame, batch_id: int, dates: list[date]) -> None:
        self.totals.append_batch(batch, batch_id)

    def result(self) -> DataFrame:
        return self.totals.fold(self.totals.read())


class TradeShortlist(SymbolTotals):
    """Maintains the large-trade shortlist and queues a message when a symbol first enters a day's list.

    A symbol that stops qualifying, e.g. after its first large sell, is removed. Totals only increase, so a
    symbol can't enter without a new print, and the list can be rebuilt from the previous list and the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        size: SizeFilter = LOT_5000,
        link_base: str = DEFAULT_LINK_BASE,
    ) -> None:
        super().__init__(spark, output_dir, size)
        self.wording = TradeFormat(link_base, size)
        self.shortlist = self.table(
            "shortlist",
            f"run_date date, symbol string, list_pos bigint, screen string, {trades.FIGURES_SCHEMA}",
        )
        self.announced = self.state_table(
            "announced", "run_date date, symbol string", "symbol"
        )
        self.outbox = self.published_table("outbox", MESSAGE_SCHEMA, ["symbol"])

    def apply_batch(self, batch: DataFrame, batch_id: int, dates: list[date]) -> None:
        def update_shortlist(existing: DataFrame) -> DataFrame:
            candidates = union_by_name(
                [existing.join(batch, _KEY_COLUMNS, "left_anti"), batch]
            )
            return build_shortlists(
                trades.picks(self._in_report(candidates)),
                "screen",
                *trades.METRIC_COLUMNS,
            )

        run_concurrently(
            self.spark,
            lambda: self.totals.append_batch(batch, batch_id),
            lambda: self.shortlist.merge(dates, update_shortlist),
        )
        new_picks = self.announced.admit(
            self.shortlist.read(dates).join(batch, _KEY_COLUMNS, "left_semi"),
            dates,
            batch_id,
        )
        self.outbox.append_batch(
            self.wording.symbol_messages(self._in_report(new_picks)), batch_id
        )

    def _in_report(self, df: DataFrame) -> DataFrame:
        return df.withColumn("report", lit(self.size.report))

    def result(self) -> DataFrame:
        return self.shortlist.read()


class NonregScreen(StreamJob):
    """Maintains the picks of both non-regular screens. A revised quote snapshot can add or remove a pick.

    Each snapshot is evaluated once on arrival, and only the latest snapshot's result is kept in state.
    """

    source = "exchange_rows"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = "run_date date, report string, symbol string, row_id bigint, value_ratio double"
        self.picks = self.table("picks", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        snapshots = nonreg.with_metrics(parse_valid_quotes(stream)).withColumn(
            "reports", nonreg.qualifying_reports()
        )
        latest_quotes = snapshots.groupBy(*_KEY_COLUMNS).agg(
            max_by(struct("row_id", "value_ratio", "reports"), "row_id").alias(
                "latest"
            ),
            bool_or(array_size("reports") > 0).alias("ever_passed"),
        )
        return latest_quotes.where("ever_passed").select(*_KEY_COLUMNS, "latest.*")

    def apply_batch(self, batch: DataFrame, batch_id: int, dates: list[date]) -> None:
        batch_picks = batch.withColumn("report", explode("reports"))
        self.picks.merge(
            dates,
            lambda existing: union_by_name(
                [existing.join(batch, _KEY_COLUMNS, "left_anti"), batch_picks]
            ),
        )

    def result(self) -> DataFrame:
        return self.picks.read()


class AccumulationLists(StreamJob):
    """Maintains the daily and cumulative shortlists as the eight views arrive, in any order.

    The job doesn't wait for any view: a row from a higher-priority view replaces the symbol's earlier row.
    """

    source = "screener_rows"
    output_mode = "update"
    _rank = ("branch", "row_id")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.lists = self.table(
            "shortlists",
            "run_date date, symbol string, report string, list_pos bigint, flow_method string, price bigint, "
            "branch int, row_id bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_rows = (
            accumulation.filter_known_views(stream)
            .where(is_filled("symbol"))
            .withColumnRenamed("summary_mode", "report")
        )
        listing = struct(*self._rank, "report", "flow_method", "price")
        top_listings = (
            F.min(when(col("report") == report, listing))
            for report in accumulation.REPORTS
        )
        return valid_rows.groupBy(*_KEY_COLUMNS).agg(
            array(*top_listings).alias("listings")
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.select(*_KEY_COLUMNS, inline(array_compact("listings")))

    def apply_batch(self, batch: DataFrame, batch_id: int, dates: list[date]) -> None:
        def update_shortlists(existing: DataFrame) -> DataFrame:
            picks = union_by_name(
                [
                    existing.join(batch, _KEY_COLUMNS, "left_anti"),
                    accumulation.picks(batch),
                ]
            )
            return build_shortlists(
                picks.withColumn("rank_key", struct(*self._rank)),
                "flow_method",
                "price",
                *self._rank,
            )

        self.lists.merge(dates, update_shortlists)

    def result(self) -> DataFrame:
        return self.lists.read().drop(*self._rank)
