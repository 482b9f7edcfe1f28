"""Render shortlists as message rows. Delivery is left to a downstream sender.

Each report produces one summary (`list_pos` 0, null symbol) followed by one message per symbol.
Empty reports produce no messages. Each day's delivery order is `report_no`, then `list_pos`.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from bellsift.functions.dates import to_numeric_date_text
from bellsift.functions.links import (
    DEFAULT_LINK_BASE,
    chart_paths,
    detail_link,
    grid_paths,
)
from bellsift.functions.text import render_template, lookup_constant
from bellsift.operators.lists import concat_in_order
from bellsift.reports import templates
from bellsift.screens import accumulation, trades
from bellsift.screens.lists import SHORTLIST_KEY, report_no
from bellsift.sources.prints import LOT_5000, SizeFilter
from bellsift.sources.tables import CUMULATIVE_CELLS, DAILY_CELLS, FLAG_CELLS

MESSAGE_SCHEMA = (
    "run_date date, report string, report_no int, list_pos bigint, symbol string, body string, "
    "attachments array<string>"
)

# This many five-letter symbols fit within the common 1024-character limit for image captions.
SUMMARY_PART_SIZE = 100


def _build_messages(df: DataFrame, body: Column, attachments: Column) -> DataFrame:
    position_columns = (report_no().alias("report_no"), "list_pos", "symbol")
    return df.select(
        *SHORTLIST_KEY,
        *position_columns,
        body.alias("body"),
        attachments.alias("attachments")
    )


class MessageFormat(ABC):
    """Base class for formatting a screener's shortlists. `columns` lists the columns shown in its messages."""

    columns: tuple[str, ...]
    summary_template = templates.SUMMARY
    titles = templates.TITLES

    def __init__(self, link_base: str = DEFAULT_LINK_BASE) -> None:
        self.link = detail_link(link_base)

    @abstractmethod
    def _summary_fields(self) -> dict[str, Column]:
        """Return the per-row expression to concatenate for each summary template field. Nulls are skipped."""

    @abstractmethod
    def symbol_body(self) -> Column:
        """Return the message body for a pick."""

    def charts(self) -> Column:
        """Return the chart screenshot paths for a pick."""
        return chart_paths()

    def summaries(self, shortlists: DataFrame) -> DataFrame:
        """Build one summary message per date and report, listing its symbols in shortlist order."""
        aggregated = concat_in_order(
            shortlists, SHORTLIST_KEY, "list_pos", ", ", **self._summary_fields()
        )
        summary_rows = aggregated.withColumns(
            {"list_pos": lit(0).cast("bigint"), "symbol": lit(None).cast("string")}
        )
        body = render_template(
            self.summary_template, title=lookup_constant(self.titles, "report")
        )
        return _build_messages(summary_rows, body, grid_paths())

    def symbol_messages(self, shortlists: DataFrame) -> DataFrame:
        """Build one message per shortlisted symbol, with its chart screenshots attached."""
        return _build_messages(shortlists, self.symbol_body(), self.charts())

    def messages(self, shortlists: DataFrame) -> DataFrame:
        """Return the union of summary and symbol messages. This scans `shortlists` twice."""
        return self.summaries(shortlists).unionByName(self.symbol_messages(shortlists))


class AccumulationFormat(MessageFormat):
    """Message format for the daily and cumulative reports. Summaries group symbols by flow method."""

    columns = ("flow_method", "price", *FLAG_CELLS, *DAILY_CELLS, *CUMULATIVE_CELLS)
    summary_template = templates.ACCUMULATION_SUMMARY

    def _summary_fields(self) -> dict[str, Column]:
        methods = {
            "non_retail": accumulation.NON_RETAIL,
            "market_maker": accumulation.MARKET_MAKER,
        }
        return {
            field: when(col("flow_method") == method, col("symbol"))
            for field, method in methods.items()
        }

    def symbol_body(self) -> Column:
        daily_body = render_template(templates.DAILY_SYMBOL, link=self.link)
        cumulative_body = render_template(templates.CUMULATIVE_SYMBOL, link=self.link)
        return when(col("report") == accumulation.DAILY, daily_body).otherwise(
            cumulative_body
        )


class NonregFormat(MessageFormat):
    """Message format for the non-regular reports. Summaries use the first symbol's last trade date."""

    columns = (
        "tanggal_perdagangan_terakhir",
        "close_price",
        "high_price",
        "lots",
        "traded_value",
        "frekuensi",
        "nonreg_lots",
        "nonreg_value",
        "nonreg_trades",
        "value_ratio",
        "avg_nonreg_price",
        "premium_pct",
    )

    def _summary_fields(self) -> dict[str, Column]:
        day = when(
            col("list_pos") == 1, to_numeric_date_text("tanggal_perdagangan_terakhir")
        )
        return {"day": day, "symbols": col("symbol")}

    def symbol_body(self) -> Column:
        return render_template(templates.NONREG_SYMBOL, link=self.link)

    def charts(self) -> Column:
        """Return screenshot paths named by the symbol's last trade date, formatted as in the reports."""
        return chart_paths(day=to_numeric_date_text("tanggal_perdagangan_terakhir"))


class TradeFormat(MessageFormat):
    """Message format for the large-trade reports."""

    columns = trades.METRIC_COLUMNS

    def __init__(
        self, link_base: str = DEFAULT_LINK_BASE, size: SizeFilter = LOT_5000
    ) -> None:
        super().__init__(link_base)
        self.titles = {
            size.report: templates.CUSTOM_SIZE_TITLE.format(size=size)
        } | templates.TITLES

    def _summary_fields(self) -> dict[str, Column]:
        return {
            "day": when(col("list_pos") == 1, col("run_date").cast("string")),
            "symbols": col("symbol"),
        }

    def symbol_body(self) -> Column:
        return render_template(templates.TRADE_SYMBOL, link=self.link)


def build_summary_parts(
    shortlists: DataFrame, part_size: int = SUMMARY_PART_SIZE
) -> DataFrame:
    """Split each shortlist's summary into messages of at most `part_size` symbols.

    A full summary grows with the number of symbols, but chat services enforce a message length limit.
    """
    part_no = ceil(col("list_pos") / part_size).alias("part_no")
    parts = shortlists.groupBy(*SHORTLIST_KEY, part_no).agg(
        F.min("list_pos").alias("first_pos"),
        F.max("list_pos").alias("last_pos"),
        array_join(
            sort_array(collect_list(struct("list_pos", "symbol")))["symbol"], ", "
        ).alias("symbols"),
    )
    body = render_template(
        templates.SUMMARY_PART, title=lookup_constant(templates.TITLES, "report")
    )
    return parts.select(
        *SHORTLIST_KEY, "part_no", "first_pos", "last_pos", body.alias("body")
    )


def with_message_number(messages: DataFrame, shortlists: DataFrame) -> DataFrame:
    """Add `message_no`, a 1-based sequence number per date across the reports in `shortlists`.

    Messages already have a position within their report, so offsetting by the message count of earlier
    reports avoids sorting them. With one row per date and report, the offsets are small enough to broadcast.
    """
    message_counts = shortlists.groupBy(*SHORTLIST_KEY).agg(
        (count("*") + 1).alias("length")
    )
    running_total = F.sum("length").over(
        Window.partitionBy("run_date").orderBy(report_no())
    )
    offsets = message_counts.select(
        *SHORTLIST_KEY, (running_total - col("length") + 1).alias("start")
    )
    message_no = (col("start") + col("list_pos")).alias("message_no")
    return messages.join(broadcast(offsets), list(SHORTLIST_KEY)).select(
        *messages.columns, message_no
    )
