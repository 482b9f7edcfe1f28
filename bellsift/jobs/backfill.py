"""Backfill historical shortlists and their messages from stored rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bellsift.functions.dates import DateRange
from bellsift.functions.links import DEFAULT_LINK_BASE
from bellsift.operators.calendar import collect_distinct_dates
from bellsift.operators.frames import union_by_name
from bellsift.reports.messages import (
    MESSAGE_SCHEMA,
    AccumulationFormat,
    MessageFormat,
    NonregFormat,
    TradeFormat,
    with_message_number,
)
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize, scratch_scope
from bellsift.screens.history import History
from bellsift.screens.lists import SHORTLIST_KEY, build_shortlists
from bellsift.storage.ledger import RunLog
from bellsift.storage.tables import DatePartitionedTable

# About one quarter: large enough to keep a cluster busy, small enough to limit the work lost on failure.
SESSIONS_PER_BATCH = 64


class ShortlistHistory:
    """A table of all five shortlists for every session, with a log of completed dates."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = (
            "run_date date, report string, symbol string, list_pos bigint, price bigint"
        )
        self.table = DatePartitionedTable(
            spark, f"{output_dir}/shortlist_history", schema
        )
        self.finished = RunLog(spark, f"{output_dir}/finished_dates", "run_date date")

    def backfill(
        self,
        history: History,
        dates: DateRange = DateRange(),
        step: int = SESSIONS_PER_BATCH,
    ) -> list[date]:
        """Backfill the unfinished sessions in the range in batches of `step` and return their dates.

        A date is marked complete only after it is written, so a rerun overwrites partially written partitions.
        """
        finished_dates = set(collect_distinct_dates(self.finished.read()))
        pending_dates = [
            day
            for day in history.sessions
            if day in dates and day not in finished_dates
        ]
        for start in range(0, len(pending_dates), step):
            batch_dates = pending_dates[start : start + step]
            with scratch_scope(history.spark):
                self.table.replace(history.on(batch_dates).shortlists(), batch_dates)
            self.finished.record(*((day,) for day in batch_dates))
        return pending_dates


class Outbox:
    """Messages for all five reports, numbered in delivery order within each day."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = DatePartitionedTable(
            spark, f"{output_dir}/message_queue", f"{MESSAGE_SCHEMA}, message_no bigint"
        )

    def queue(self, history: History, link_base: str = DEFAULT_LINK_BASE) -> None:
        """Render and queue messages for the history's sessions. Requeuing a session overwrites its messages."""

        def render_messages(
            picks: DataFrame, message_format: MessageFormat
        ) -> tuple[DataFrame, DataFrame]:
            shortlists = materialize(build_shortlists(picks, *message_format.columns))
            return shortlists.select(*SHORTLIST_KEY), message_format.messages(
                shortlists
            )

        dates, *screener_results = run_concurrently(
            self.table.spark,
            lambda: history.sessions,
            lambda: render_messages(
                history.accumulation_picks(), AccumulationFormat(link_base)
            ),
            lambda: render_messages(history.nonreg_picks(), NonregFormat(link_base)),
            lambda: render_messages(history.trade_picks(), TradeFormat(link_base)),
        )
        shortlists, messages = zip(*screener_results)
        self.table.replace(
            with_message_number(union_by_name(messages), union_by_name(shortlists)),
            dates,
        )
