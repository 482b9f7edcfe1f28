"""Build the retry queue for undelivered messages and the corrections to delivered ones."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from bellsift.functions.dates import to_market_date
from bellsift.functions.links import DEFAULT_LINK_BASE
from bellsift.operators.calendar import collect_distinct_dates
from bellsift.operators.frames import union_by_name
from bellsift.operators.ranking import keep_last, with_row_number
from bellsift.reports.messages import MessageFormat, NonregFormat, TradeFormat
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import scratch_scope
from bellsift.screens import nonreg, trades
from bellsift.screens.history import History
from bellsift.screens.lists import SHORTLIST_KEY, build_shortlists
from bellsift.sources.quotes import get_latest_quotes
from bellsift.sources.tables import SCHEMAS
from bellsift.storage.tables import DatePartitionedTable

DELIVERED = "delivered"
_MESSAGE_KEY = ["run_date", "message_no"]


class RetryQueue:
    """Undelivered outbox messages, numbered in send order by `retry_pos`."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = (
            "run_date date, message_no bigint, retry_pos bigint, report string, symbol string, body string, "
            "attempts bigint, last_sent_at timestamp, last_outcome string"
        )
        self.table = DatePartitionedTable(spark, f"{output_dir}/retry_queue", schema)
        self.quarantine = DatePartitionedTable(
            spark, f"{output_dir}/unmatched_receipts", SCHEMAS["delivery_receipts"]
        )

    def refresh(self, outbox: DataFrame, receipts: DataFrame) -> None:
        """Queue messages that have no receipt with the exact outcome `delivered`. The outbox is not modified.

        Receipts for a message with the same `sent_at` count as one attempt, using the last-arriving receipt's outcome.
        Receipts that match no message are quarantined.
        """
        spark = self.table.spark
        delivered = (
            receipts.where(col("outcome") == DELIVERED).select(*_MESSAGE_KEY).distinct()
        )
        attempt_stats = (
            keep_last(receipts, [*_MESSAGE_KEY, "sent_at"], ["receipt_id"])
            .groupBy(*_MESSAGE_KEY)
            .agg(
                count("*").alias("attempts"),
                F.max("sent_at").alias("last_sent_at"),
                max_by("outcome", "sent_at").alias("last_outcome"),
            )
        )
        pending = outbox.join(delivered, _MESSAGE_KEY, "left_anti").join(
            attempt_stats, _MESSAGE_KEY, "left"
        )
        dates = collect_distinct_dates(
            union_by_name(df.select("run_date") for df in (outbox, receipts))
        )
        with scratch_scope(spark):
            queue = with_row_number(
                pending.fillna(0, ["attempts"]), [], _MESSAGE_KEY, "retry_pos"
            )
            run_concurrently(
                spark,
                lambda: self.table.replace(queue, dates),
                lambda: self.quarantine.replace(
                    receipts.join(outbox, _MESSAGE_KEY, "left_anti"), dates
                ),
            )


class Corrections:
    """Picks `added`, `withdrawn` or `revised` by late-arriving prints and quotes since the evening report."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = (
            "run_date date, report string, symbol string, correction string, "
            "evening_pos bigint, final_pos bigint, evening_body string, final_body string"
        )
        self.table = DatePartitionedTable(spark, f"{output_dir}/corrections", schema)

    def refresh(self, history: History, link_base: str = DEFAULT_LINK_BASE) -> None:
        """Compare reports built from the data available at the end of each day with reports built from all data.

        Only dates with late-arriving rows are screened. A change in list position alone is not a correction.
        """

        def render_nonreg_edition(df: DataFrame) -> DataFrame:
            return _render_edition(
                nonreg.picks(get_latest_quotes(df)), NonregFormat(link_base)
            )

        def render_trade_edition(df: DataFrame) -> DataFrame:
            return _render_edition(
                trades.picks(trades.aggregate_totals_by_report(df)),
                TradeFormat(link_base),
            )

        with scratch_scope(history.spark):
            changes = run_concurrently(
                history.spark,
                lambda: _diff_editions(
                    history.exchange_rows, "fetched_at", render_nonreg_edition
                ),
                lambda: _diff_editions(
                    history.prints, "received_at", render_trade_edition
                ),
            )
            sessions = union_by_name(
                df.select("run_date") for df in (history.exchange_rows, history.prints)
            )
            self.table.replace(union_by_name(changes), collect_distinct_dates(sessions))


def _render_edition(picks: DataFrame, message_format: MessageFormat) -> DataFrame:
    return build_shortlists(
        picks.withColumn("body", message_format.symbol_body()), "body"
    )


def _diff_editions(
    df: DataFrame,
    arrival_time_col: str,
    render_edition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    is_late = to_market_date(arrival_time_col) > col("run_date")
    affected = df.where(col("run_date").isin(collect_distinct_dates(df.where(is_late))))
    on_time = affected.where(~is_late)
    editions = run_concurrently(
        df.sparkSession,
        lambda: render_edition(on_time),
        lambda: render_edition(affected),
    )
    evening, final = (
        edition.withColumnsRenamed({"list_pos": f"{name}_pos", "body": f"{name}_body"})
        for name, edition in zip(("evening", "final"), editions)
    )
    correction = (
        when(col("evening_pos").isNull(), "added")
        .when(col("final_pos").isNull(), "withdrawn")
        .when(col("evening_body") != col("final_body"), "revised")
    )
    compared = evening.join(final, [*SHORTLIST_KEY, "symbol"], "full").withColumn(
        "correction", correction
    )
    return compared.where(col("correction").isNotNull())
