"""Analyze how picks recur across reports and over time. The input is `History.shortlists` or a subset of it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
    when,
)

from bellsift.functions.text import string_array_literal, lookup_constant
from bellsift.operators.calendar import sessions
from bellsift.operators.frames import union_by_name
from bellsift.operators.ranking import top_n_per_group
from bellsift.runtime.workspace import materialize
from bellsift.screens.lists import SHORTLIST_KEY, REPORTS
from bellsift.sources.sheets import TAB_TO_REPORT

DIGEST_SIZE = 15
MIN_STREAK_DAYS = 2
COOLDOWN_DAYS = 7


def find_multi_report_picks(shortlists: DataFrame) -> DataFrame:
    """Return symbols picked by multiple reports on the same day, listing those reports in delivery order."""
    ordered_reports = array_intersect(
        string_array_literal(REPORTS), collect_list("report")
    )
    daily_picks = shortlists.groupBy("run_date", "symbol").agg(
        count("*").cast("int").alias("report_count"),
        array_join(ordered_reports, ",").alias("reports"),
        F.min("list_pos").alias("best_pos"),
    )
    return daily_picks.where(col("report_count") > 1)


def _with_edition_index(shortlists: DataFrame) -> DataFrame:
    """Add each row's index among its report's publication dates. That calendar is small, so it is broadcast."""
    picks = materialize(shortlists.select(*SHORTLIST_KEY, "symbol", "list_pos"))
    return picks.join(broadcast(sessions(picks, ["report"])), list(SHORTLIST_KEY))


def find_streaks(shortlists: DataFrame, min_days: int = MIN_STREAK_DAYS) -> DataFrame:
    """Find runs of consecutive report editions that include a symbol, and flag those that are ongoing."""
    # Gaps and islands: the edition index minus the row number is constant within a streak.
    streak_id = col("session_no") - row_number().over(
        Window.partitionBy("report", "symbol").orderBy("session_no")
    )
    streak_groups = (
        _with_edition_index(shortlists)
        .withColumn("missed", streak_id)
        .groupBy("report", "symbol", "missed")
    )
    return (
        streak_groups.agg(
            F.min("run_date").alias("start_date"),
            F.max("run_date").alias("end_date"),
            count("*").cast("int").alias("streak_days"),
            F.min("list_pos").alias("best_pos"),
            bool_or(col("next_date").isNull()).alias("ongoing"),
        )
        .where(col("streak_days") >= min_days)
        .drop("missed")
    )


def compute_turnover(shortlists: DataFrame) -> DataFrame:
    """Return the symbols that `entered` or `left` a report between consecutive editions."""
    symbol_window = Window.partitionBy("report", "symbol").orderBy("run_date")
    appearances = _with_edition_index(shortlists).withColumns(
        {
            "seen_before": lag("run_date").over(symbol_window),
            "seen_after": lead("run_date").over(symbol_window),
        }
    )

    def is_absent_on(edition_date_col: str, adjacent_pick_col: str) -> Column:
        return col(edition_date_col).isNotNull() & ~col(edition_date_col).eqNullSafe(
            col(adjacent_pick_col)
        )

    def build_event(
        movement: str, date_col: str, previous_date_col: str, first_time: Column
    ) -> Column:
        dates = (
            col(date_col).alias("run_date"),
            col(previous_date_col).alias("previous_date"),
        )
        return struct(
            *dates, lit(movement).alias("movement"), first_time.alias("first_time")
        )

    entry_event = build_event(
        "entered", "run_date", "previous_date", first_time=isnull("seen_before")
    )
    exit_event = build_event("left", "next_date", "run_date", first_time=lit(False))
    events = array(
        when(is_absent_on("previous_date", "seen_before"), entry_event),
        when(is_absent_on("next_date", "seen_after"), exit_event),
    )
    turnover = appearances.select("report", "symbol", "list_pos", inline(events)).where(
        col("movement").isNotNull()
    )
    return turnover.select(
        "report",
        "run_date",
        "symbol",
        "previous_date",
        "movement",
        "list_pos",
        "first_time",
    )


def build_weekly_digest(picks: DataFrame, size: int = DIGEST_SIZE) -> DataFrame:
    """Return each week's most frequently picked symbols, breaking ties by highest report count, then by symbol."""
    weekly_counts = picks.groupBy(
        trunc("run_date", "week").alias("week_start"), "symbol"
    ).agg(
        count("*").alias("picks"),
        array_size(collect_set("run_date")).cast("bigint").alias("pick_days"),
        array_size(collect_set("report")).cast("bigint").alias("report_count"),
    )
    top_symbols = top_n_per_group(
        weekly_counts,
        ["week_start"],
        [desc("picks"), desc("report_count"), "symbol"],
        size,
        "list_pos",
    )
    return top_symbols.select(
        "week_start", "list_pos", "symbol", "picks", "pick_days", "report_count"
    )


def summarize_pick_history(picks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Summarize the full pick history per report and symbol, combining legacy report tabs with current picks.

    `sheet_rows` are typed rows from `bellsift.sources.sheets`. `sheet_days` is the number of `pick_days` found in
    the tabs. Dates are deduplicated, so one that was appended twice or appears in both sources counts once.
    """
    report = lookup_constant(TAB_TO_REPORT, "tab_name").alias("report")
    sheet_picks = (
        sheet_rows.where(isnull("reason"))
        .select(report, "symbol", "report_date")
        .dropna()
    )
    pick_date = coalesce("run_date", "report_date")
    return (
        union_by_name([picks, sheet_picks])
        .groupBy("report", "symbol")
        .agg(
            F.min(pick_date).alias("first_date"),
            F.max(pick_date).alias("last_date"),
            array_size(collect_set(pick_date)).alias("pick_days"),
            array_size(collect_set("report_date")).alias("sheet_days"),
        )
    )


def apply_announcement_cooldown(
    picks: DataFrame, cooldown_days: int = COOLDOWN_DAYS
) -> DataFrame:
    """Filter a single report's picks to those at least `cooldown_days` after the symbol's last announced pick.

    A suppressed pick doesn't reset the cooldown, so each decision depends on the previous one. This is
    computed as a fold over each symbol's picks, of which there is at most one per day.
    """

    def append_unless_in_cooldown(announced: Column, pick: Column) -> Column:
        days_elapsed = datediff(
            pick["run_date"], try_element_at(announced, lit(-1))["run_date"]
        )
        return when(days_elapsed < cooldown_days, announced).otherwise(
            array_append(announced, pick)
        )

    def with_index(pick: Column, index: Column) -> Column:
        return pick.withField("place", index)

    sorted_picks = transform(
        sort_array(collect_list(struct("run_date", "price"))), with_index
    )
    picks_by_symbol = picks.groupBy("symbol").agg(sorted_picks.alias("picks"))
    announcements = picks_by_symbol.select(
        "symbol",
        array_size("picks").alias("pick_count"),
        aggregate("picks", F.slice("picks", 1, 0), append_unless_in_cooldown).alias(
            "announced"
        ),
    )
    next_announced_index = coalesce(
        get("announced", col("index") + 1)["place"], "pick_count"
    )
    return announcements.select(
        "*", posexplode_outer("announced").alias("index", "alert")
    ).select(
        "symbol",
        "alert.run_date",
        (col("index") + 1).alias("alert_no"),
        "alert.price",
        (next_announced_index - col("alert.place") - 1).alias("muted_after"),
    )
