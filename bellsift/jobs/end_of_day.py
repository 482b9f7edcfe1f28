"""Scheduled end-of-day job. Screeners share one output directory but fail and resume independently."""

import logging
from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, min_by, when

from bellsift.jobs.screeners import DAILY_SCREENERS, SCREENERS, Run, Screener
from bellsift.operators.frames import union_by_name
from bellsift.runtime.session import run_concurrently
from bellsift.screens.lists import SHORTLIST_KEY
from bellsift.storage.ledger import RunLog

STARTED = "started"
FINISHED = "finished"
FAILED = "failed"
SKIPPED = "skipped"

_log = logging.getLogger(__name__)


def _build_screeners(config: Run, screeners: Sequence[str]) -> list[Screener]:
    return [SCREENERS[name](config) for name in screeners]


def attempts(config: Run) -> RunLog:
    """Return the log of screener attempts and their outcomes. An attempt with only a `started` entry was killed."""
    schema = "run_id string, screener string, attempt int, outcome string, error string"
    return RunLog(config.spark, f"{config.output_dir}/ledger", schema)


def run_screeners(
    config: Run, run_id: str, screeners: Sequence[str] = DAILY_SCREENERS
) -> dict[str, str]:
    """Run the screeners concurrently and return each outcome: finished, failed or skipped.

    Failures are recorded and do not stop other screeners. Rerunning with the same `run_id`
    skips finished screeners; a new `run_id` reruns all of them.
    """
    run_log = attempts(config)
    prior_counts = Counter(
        run_log.read()
        .where(col("run_id") == run_id)
        .select("screener", "outcome")
        .collect()
    )
    selected = {
        screener.name: screener for screener in _build_screeners(config, screeners)
    }
    pending = {
        name: screener
        for name, screener in selected.items()
        if not prior_counts[name, FINISHED]
    }

    def build_log_entry(name: str, outcome: str, error: str | None = None) -> tuple:
        return run_id, name, prior_counts[name, STARTED] + 1, outcome, error

    def run_screener(name: str) -> str:
        try:
            pending[name].execute()
        except Exception as error:
            _log.error("the %s screener failed: %s", name, error)
            run_log.record(
                build_log_entry(name, FAILED, f"{type(error).__name__}: {error}")
            )
            return FAILED
        run_log.record(build_log_entry(name, FINISHED))
        return FINISHED

    run_log.record(*(build_log_entry(name, STARTED) for name in pending))
    outcomes = run_concurrently(
        config.spark, *(partial(run_screener, name) for name in pending)
    )
    return dict.fromkeys(selected, SKIPPED) | dict(zip(pending, outcomes))


def read_edition_summaries(
    config: Run, screeners: Sequence[str] = DAILY_SCREENERS
) -> DataFrame:
    """Summarize stored output by date and report: symbol count, message count, and first and last listed symbol."""
    selected = _build_screeners(config, screeners)
    reports = union_by_name(
        screener.stored_reports().select(*SHORTLIST_KEY, "symbol", "list_pos")
        for screener in selected
    )
    messages = union_by_name(
        screener.outbox().read().select(*SHORTLIST_KEY, lit(True).alias("is_message"))
        for screener in selected
    )
    return (
        union_by_name([reports, messages])
        .groupBy(*SHORTLIST_KEY)
        .agg(
            count("list_pos").alias("symbols"),
            count("is_message").alias("messages"),
            min_by("symbol", "list_pos").alias("first_symbol"),
            max_by("symbol", "list_pos").alias("last_symbol"),
        )
    )


def read_outbox(config: Run, screeners: Sequence[str] = DAILY_SCREENERS) -> DataFrame:
    """Read and union the screeners' outboxes from the output directory."""
    return union_by_name(
        screener.outbox().read() for screener in _build_screeners(config, screeners)
    )


def read_quarantine(
    config: Run, screeners: Sequence[str] = DAILY_SCREENERS
) -> DataFrame:
    """Read quarantined records, labeled by `screener`. `run_date` is null for pages without a session date."""
    dfs = (
        screener.quarantine().read().withColumn("screener", lit(screener.name))
        for screener in _build_screeners(config, screeners)
    )
    return union_by_name(dfs).withColumn(
        "run_date", when(col("is_dated"), col("run_date"))
    )
