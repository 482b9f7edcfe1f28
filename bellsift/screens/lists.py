"""Shared helpers for the screens.

A screen returns *picks*: rows with `run_date`, `report`, `symbol` and a `rank_key` that sorts the
best pick first. Row numbering is a separate step, so picks can be filtered beforehand and
callers that don't need positions avoid the sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, array_position, col

from bellsift.functions.text import string_array_literal
from bellsift.operators.counts import count_by_stage
from bellsift.operators.ranking import with_row_number

# All reports, in delivery order.
REPORTS = ("daily", "cumulative", "higher_price", "non_regular", "lot_5000", "lot_1000")
SHORTLIST_KEY = ("run_date", "report")


def report_no() -> Column:
    """Return the 1-based position of `report` in delivery order. Reports for custom size filters sort last."""
    return array_position(
        array_append(string_array_literal(REPORTS), col("report")), col("report")
    ).cast("int")


def build_shortlists(picks_df: DataFrame, *columns: str) -> DataFrame:
    """Rank picks into shortlists with `run_date`, `report`, `symbol`, a 1-based `list_pos` and the given columns."""
    projected_df = picks_df.select(*SHORTLIST_KEY, "symbol", "rank_key", *columns)
    return with_row_number(
        projected_df, SHORTLIST_KEY, ["rank_key"], "list_pos"
    ).select(*SHORTLIST_KEY, "symbol", "list_pos", *columns)


def count_picks_by_report(picks_df: DataFrame, reports: Sequence[str]) -> DataFrame:
    """Count picks per day for each of the given reports."""
    return count_by_stage(
        picks_df, **{report: col("report") == report for report in reports}
    )
