"""Intraday signals from the live feed: price bars, buy bursts and watchlist alerts."""

import math
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_first,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
)

from bellsift.functions.dates import to_micros, to_market_date, micros_between
from bellsift.operators.calendar import collect_distinct_dates
from bellsift.operators.frames import union_by_name
from bellsift.operators.ranking import keep_last, top_n_per_group
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize
from bellsift.screens import accumulation
from bellsift.sources.prints import LOT_5000, large_prints, parse_valid_prints
from bellsift.storage.landed_files import compute_files_fingerprint
from bellsift.streaming.base import StreamJob

BAR_LENGTH = "5 minutes"
BAR_TOLERANCE = timedelta(minutes=10)

BURST_GAP = timedelta(seconds=60)
BURST_TOLERANCE = timedelta(hours=1)
BURST_MIN_PRINTS = 3

ALERT_LOT = 50_000
DEFAULT_SHORTLIST_AGE = timedelta(days=5)


def _is_on_time(tolerance: timedelta) -> Column:
    """Check whether a print was received within `tolerance` of its trade time, in either direction."""
    return F.abs(micros_between("traded_at", "received_at")) <= to_micros(tolerance)


class IntradayBars(StreamJob):
    """Maintains OHLCV bars per symbol. Files must arrive in `received_at` order.

    A bar is written on its first print, and each batch that updates it appends a new version. The
    version with the most `prints` is current, so a batch never rewrites the day's other bars.
    """

    source = "trade_prints"
    arrival_order = "received_at"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, bar_length: str = BAR_LENGTH
    ) -> None:
        super().__init__(spark, output_dir)
        self.bar_length = bar_length
        self.versions = self.published_table(
            "bar_versions",
            "run_date date, symbol string, bar_start timestamp, open_price bigint, high_price bigint, "
            "low_price bigint, close_price bigint, prints bigint, total_lot bigint, buy_lot bigint",
            order=["symbol", "bar_start"],
            fold=lambda versions: keep_last(
                versions, ["symbol", "bar_start"], ["prints"]
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # One print may be early by the full tolerance and the next equally late, so the watermark delay is
        # twice the tolerance. This evicts completed bars from state without dropping any on-time print.
        on_time_prints = parse_valid_prints(stream).where(_is_on_time(BAR_TOLERANCE))
        watermarked = on_time_prints.withWatermark(
            "traded_at", f"{2 * BAR_TOLERANCE.total_seconds():.0f} seconds"
        )
        trade_order = struct("traded_at", "row_id")
        bars = watermarked.groupBy(
            "symbol", F.window("traded_at", self.bar_length)
        ).agg(
            min_by("price", trade_order).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", trade_order).alias("close_price"),
            count("*").alias("prints"),
            F.sum("lot").alias("total_lot"),
            F.sum(when(col("is_buy"), col("lot")).otherwise(0)).alias("buy_lot"),
        )
        bar_start = col("window.start")
        return bars.withColumns(
            {"bar_start": bar_start, "run_date": to_market_date(bar_start)}
        ).drop("window")

    def apply_batch(self, batch: DataFrame, batch_id: int, dates: list[date]) -> None:
        self.versions.append_batch(batch, batch_id)

    def result(self) -> DataFrame:
        return self.versions.fold(self.versions.read()).drop("run_date")


class BuyBursts(StreamJob):
    """Sessionizes each symbol's large buys into bursts, with at most one minute between consecutive buys.

    A session window would only emit a burst after the watermark passed it, two hours later.
    This job emits a burst in the batch containing its third print, then extends or merges it as needed.
    Each batch appends the bursts it changed, which supersede any they contain. It reads only the
    earlier buy runs that overlap or adjoin its time range; runs are stored by end time.
    """

    source = "trade_prints"
    arrival_order = "received_at"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = (
            "run_date date, symbol string, first_at timestamp, last_at timestamp, "
            "prints bigint, total_lot bigint, total_value bigint"
        )
        self.runs = self.state_table(
            "buying_runs",
            f"{schema}, last_micros bigint",
            "last_micros",
            _drop_contained_bursts,
        )
        self.bursts = self.published_table(
            "bursts", schema, ["symbol", "first_at"], _drop_contained_bursts
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        buys = large_prints(stream).where(col("is_buy") & _is_on_time(BURST_TOLERANCE))
        return buys.select(
            to_market_date("traded_at").alias("run_date"),
            "symbol",
            col("traded_at").alias("first_at"),
            col("traded_at").alias("last_at"),
            lit(1).alias("prints"),
            col("lot").alias("total_lot"),
            col("trade_value").alias("total_value"),
            lit(True).alias("is_new"),
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        # Prints in the same clock minute always belong to the same burst. Pre-aggregating them leaves
        # only one row per minute to sort, even for the busiest symbol.
        minute = unix_micros("first_at") - pmod(
            unix_micros("first_at"), to_micros(BURST_GAP)
        )
        return _aggregate_runs(batch.withColumn("minute", minute), "run_date", "minute")

    def apply_batch(self, batch: DataFrame, batch_id: int, dates: list[date]) -> None:
        batch_start, batch_end = batch.agg(
            F.min(unix_micros("first_at")), F.max(unix_micros("last_at"))
        ).first()
        gap = to_micros(BURST_GAP)
        min_date = dates[0] - timedelta(days=1)
        prior_runs = self.runs.read_earlier(
            [day for day in self.runs.dates() if day >= min_date], batch_id
        )
        nearby_runs = prior_runs.where(
            (col("last_micros") >= batch_start - gap)
            & (unix_micros("first_at") <= batch_end + gap)
        )
        runs = union_by_name(
            [
                _drop_contained_bursts(nearby_runs.join(batch, "symbol", "left_semi")),
                batch,
            ]
        )
        changed_runs = materialize(_merge_adjacent_runs(runs).where("is_new"))
        state_rows = changed_runs.withColumns(
            {
                "run_date": to_market_date("last_at"),
                "last_micros": unix_micros("last_at"),
            }
        )
        bursts = changed_runs.where(col("prints") >= BURST_MIN_PRINTS).withColumn(
            "run_date", to_market_date("first_at")
        )
        run_concurrently(
            self.spark,
            lambda: self.runs.append_batch(state_rows, batch_id),
            lambda: self.bursts.append_batch(bursts, batch_id),
        )

    def result(self) -> DataFrame:
        return _drop_contained_bursts(self.bursts.read()).drop("run_date")


def _aggregate_runs(runs: DataFrame, *group_cols: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("prints", "total_lot", "total_value"))
    time_bounds = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    return runs.groupBy("symbol", *group_cols).agg(
        *time_bounds, *sums, bool_or("is_new").alias("is_new")
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge each symbol's runs that overlap or are at most `BURST_GAP` apart."""
    window = Window.partitionBy("symbol").orderBy("first_at")
    gap = micros_between(
        F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "first_at",
    )
    flagged_runs = runs.withColumn("starts_anew", gap > to_micros(BURST_GAP))
    return _aggregate_runs(
        flagged_runs.withColumn("chain", count_if("starts_anew").over(window)), "chain"
    )


def _drop_contained_bursts(bursts: DataFrame) -> DataFrame:
    """Drop burst versions whose time range is contained in a larger burst."""
    window = Window.partitionBy("symbol").orderBy("first_at", desc("prints"))
    max_prior_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn("reach", max_prior_end)
        .where("reach IS NULL OR reach < last_at")
        .drop("reach")
    )


class WatchlistAlerts(StreamJob):
    """Alerts once a day when large buys of a symbol from the previous daily shortlist add up to `alert_lot`.

    Files must arrive in `row_id` order. Each batch calls `read_grid_rows` for the latest grids,
    so a running job picks up each day's new shortlist. Each day's watchlist is persisted and
    recomputed only when the grid files change.
    """

    source = "trade_prints"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        read_grid_rows: Callable[[], DataFrame],
        alert_lot: int = ALERT_LOT,
    ) -> None:
        super().__init__(spark, output_dir)
        self.alert_lot = alert_lot
        self.read_grid_rows = read_grid_rows
        buy_schema = (
            "run_date date, symbol string, list_date date, row_id bigint, price bigint"
        )
        self.watchlists = self.table(
            "state/watchlists",
            "run_date date, symbol string, list_date date, grids string",
        )
        self.buys = self.state_table(
            "watched_buys", f"{buy_schema}, lot bigint", "symbol"
        )
        self.outbox = self.published_table(
            "outbox",
            f"{buy_schema}, prints_so_far bigint, lot_so_far bigint",
            ["row_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            large_prints(stream)
            .where("is_buy")
            .select("row_id", "run_date", "symbol", "price", "lot")
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        # Every large print meets the minimum lot size, so a symbol's first `max_prints` prints always
        # reach the alert threshold, and later ones can't affect the alert.
        max_prints = math.ceil(self.alert_lot / LOT_5000.min_lot)
        return top_n_per_group(
            batch, ["symbol", "run_date"], ["row_id"], max_prints, "prints_so_far"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int, dates: list[date]) -> None:
        watched_buys = materialize(
            batch.join(self._watchlists(dates), ["run_date", "symbol"])
        )
        buys = union_by_name(
            [
                self.buys.probe(watched_buys, dates, batch_id),
                watched_buys.withColumn("is_new", lit(True)),
            ]
        )
        window = Window.partitionBy("symbol", "run_date").orderBy(
            asc_nulls_first("is_new"), "row_id"
        )
        running_totals = {
            "prints_so_far": count("*").over(window),
            "lot_so_far": F.sum("lot").over(window),
        }
        # Buys after the alert are never stored, which bounds the state per symbol and day.
        is_before_alert = col("lot_so_far") - col("lot") < self.alert_lot
        new_buys = materialize(
            buys.withColumns(running_totals).where(col("is_new") & is_before_alert)
        )
        run_concurrently(
            self.spark,
            lambda: self.buys.append_batch(new_buys, batch_id),
            lambda: self.outbox.append_batch(
                new_buys.where(col("lot_so_far") >= self.alert_lot), batch_id
            ),
        )

    def _watchlists(self, dates: list[date]) -> DataFrame:
        """Return up-to-date watchlists for `dates`. Each date's null-symbol row stores the `grids` fingerprint."""
        grid_rows = self.read_grid_rows()
        fingerprint = compute_files_fingerprint(grid_rows)
        cached_dates = collect_distinct_dates(
            self.watchlists.read(dates).where(col("grids") == fingerprint)
        )
        if stale_dates := [day for day in dates if day not in cached_dates]:
            shortlists, list_dates = self._lists_in_force(grid_rows, stale_dates)
            prior_dates = F.filter(
                lit(list_dates).cast("array<date>"),
                lambda list_date: list_date < col("run_date"),
            )
            run_dates = self.spark.range(1).select(
                explode(lit(stale_dates)).alias("run_date")
            )
            date_lookup = run_dates.withColumn("list_date", array_max(prior_dates))
            watched_symbols = shortlists.join(broadcast(date_lookup), "list_date")
            self.watchlists.replace(
                union_by_name(
                    [watched_symbols, date_lookup.withColumn("grids", lit(fingerprint))]
                )
            )
        return self.watchlists.read(dates).drop("grids")

    @staticmethod
    def _lists_in_force(
        grid_rows: DataFrame, dates: list[date]
    ) -> tuple[DataFrame, list[date]]:
        """Return the candidate shortlists and their dates. Older grids are read only if no recent one has picks."""
        prior_rows = grid_rows.where(col("run_date") < dates[-1])
        for rows in (
            prior_rows.where(col("run_date") >= dates[0] - DEFAULT_SHORTLIST_AGE),
            prior_rows,
        ):
            shortlists = materialize(
                accumulation.get_daily_picks(rows).select(
                    col("run_date").alias("list_date"), "symbol"
                )
            )
            list_dates = collect_distinct_dates(shortlists, "list_date")
            if list_dates and list_dates[0] < dates[0]:
                break
        return shortlists, list_dates

    def result(self) -> DataFrame:
        return self.outbox.read()
