"""Incrementally loaded history tables. Each load rewrites only the affected date partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from bellsift.operators.calendar import collect_distinct_dates
from bellsift.operators.frames import union_by_name
from bellsift.operators.joins import lookup_join
from bellsift.operators.ranking import keep_first, keep_last
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize
from bellsift.sources import exchange, feed, grid, quotes
from bellsift.sources.prints import parse_valid_prints
from bellsift.sources.quarantine import QUARANTINE_SCHEMA
from bellsift.sources.tables import (
    GRID_CELLS,
    PAGE_ORDER,
    VIEW_COLUMNS,
    VIEW_SCHEMA,
    string_columns_ddl,
)
from bellsift.storage.keyed import KeyedTable
from bellsift.storage.landed_files import ProcessedFileLog
from bellsift.storage.ledger import RunLog
from bellsift.storage.tables import DatePartitionedTable, AppendTable
from bellsift.storage.views import ViewPartitionedTable

_QUARANTINE_KEY = (*PAGE_ORDER, "reason")


def _with_default_page_order(df: DataFrame) -> DataFrame:
    """Mark rows with no source page as `kept`, with null page order columns so they sort before any page."""
    null_page_columns = {
        "page_id": lit(None).cast("bigint"),
        "row_no": lit(None).cast("int"),
    }
    return df.withColumns({**null_page_columns, "outcome": lit("kept")})


class QuoteHistory:
    """The latest quote for each symbol and date. `outcome` records how page loads have changed it."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        measures_ddl = ", ".join(
            f"{name} bigint" for name in quotes.MEASURE_COLUMN_MAP.values()
        )
        text_ddl = string_columns_ddl(*quotes.TEXT_CELLS)
        schema = f"run_date date, symbol string, {measures_ddl}, {text_ddl}, page_id bigint, row_no int, outcome string"
        self.table = DatePartitionedTable(spark, f"{output_dir}/quote_history", schema)
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quote_history_quarantine", QUARANTINE_SCHEMA
        )

    def start_from(self, exchange_rows: DataFrame) -> None:
        """Seed the table with the latest quotes in `exchange_rows`, marked as `kept`."""
        self.table.replace(
            _with_default_page_order(quotes.get_latest_quotes(exchange_rows))
        )

    def upsert(self, pages: DataFrame) -> None:
        """Upsert quotes from saved pages, marking seeded quotes as `updated` and others as `inserted`.

        Invalid rows are quarantined and never remove a stored quote. The quote from the latest page
        takes precedence regardless of load order, so the merge is idempotent.
        """
        parsed = materialize(exchange.parse_pages(pages))
        rows = exchange.page_rows(parsed)
        updates = materialize(quotes.get_latest_quotes(rows, PAGE_ORDER))
        merge_key = list(quotes.QUOTE_KEY)

        def merge_quotes(existing: DataFrame) -> DataFrame:
            outcome = when(col("outcome").isin("kept", "updated"), "updated").otherwise(
                "inserted"
            )
            incoming = updates.join(
                existing.select(*merge_key, "outcome"), merge_key, "left"
            ).withColumn("outcome", outcome)
            is_newer = struct(*PAGE_ORDER) > col("update")
            joined = existing.join(
                updates.select(*merge_key, struct(*PAGE_ORDER).alias("update")),
                merge_key,
                "left",
            )
            retained = joined.where(coalesce(is_newer, lit(True)))
            return keep_last(union_by_name([retained, incoming]), merge_key, PAGE_ORDER)

        rejected = exchange.quarantine_invalid_pages(parsed).unionByName(
            quotes.quarantine_invalid_rows(rows)
        )
        run_concurrently(
            self.table.spark,
            lambda: self.table.merge(collect_distinct_dates(updates), merge_quotes),
            lambda: self.quarantine.insert_missing(rejected, _QUARANTINE_KEY),
        )


class GridHistory:
    """The rows of every grid view. Each view is a ranking, so a new snapshot replaces the entire view."""

    view = ("run_date", *VIEW_COLUMNS)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        order_ddl = "row_id bigint, page_id bigint, row_no int"
        schema = f"run_date date, {VIEW_SCHEMA}, {order_ddl}, {string_columns_ddl(*GRID_CELLS)}, outcome string"
        self.table = ViewPartitionedTable(spark, f"{output_dir}/grid_history", schema)
        self.quarantine = AppendTable(
            spark, f"{output_dir}/grid_history_quarantine", QUARANTINE_SCHEMA
        )

    def start_from(self, grid_rows: DataFrame) -> None:
        """Seed the table with unmodified grid rows, marked as `kept`. `row_id` preserves their order."""
        self.table.replace(
            _with_default_page_order(grid_rows), collect_distinct_dates(grid_rows)
        )

    def replace_views(self, pages: DataFrame) -> None:
        """Load saved pages, marking seeded views as `replaced` and others as `added`.

        The load is idempotent, and snapshots older than a stored view's latest page are ignored.
        """
        parsed = materialize(grid.parse_pages(pages))
        rows = materialize(grid.page_rows(parsed))

        def merge_views(existing: DataFrame) -> DataFrame:
            max_page_id = F.max("page_id")
            existing_views = existing.groupBy(*self.view).agg(
                F.max("outcome").alias("outcome"), max_page_id.alias("stored_page")
            )
            outcome = when(
                col("outcome").isin("kept", "replaced"), "replaced"
            ).otherwise("added")
            view_updates = (
                lookup_join(
                    rows.groupBy(*self.view).agg(max_page_id.alias("new_page")),
                    existing_views,
                    self.view,
                    "left",
                )
                .where("stored_page IS NULL OR stored_page <= new_page")
                .select(*self.view, outcome.alias("outcome"))
            )
            return union_by_name(
                [
                    lookup_join(existing, view_updates, self.view, "left_anti"),
                    lookup_join(rows, view_updates, self.view),
                ]
            )

        run_concurrently(
            self.table.spark,
            lambda: self.table.merge(collect_distinct_dates(rows), merge_views),
            lambda: self.quarantine.insert_missing(
                grid.rejected_pages(parsed), _QUARANTINE_KEY
            ),
        )

    def behind(self, report: str, picks: DataFrame) -> DataFrame:
        """Read the source views for the given daily or cumulative report picks, without scanning other views."""
        return self.table.read_views(picks.withColumn("summary_mode", lit(report)))

    def views(self) -> DataFrame:
        """Return the outcome, row count and distinct symbol count for each stored view."""
        grouped = self.table.read().groupBy(*self.view, "outcome")
        return grouped.agg(
            count("*").alias("row_count"), count_distinct("symbol").alias("symbols")
        )


class CurrentTrades:
    """One row per trade, holding its latest print and the number of `copies` received.

    Prints are deduplicated across loads by `row_id`, so each is counted once. They are
    indexed by trade, so a load looks up previous prints only for the trades it contains.
    """

    key = ("trade_number", "run_date")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = "run_date date, trade_number bigint, row_id bigint, symbol string, price bigint, lot bigint, is_buy boolean"
        self.table = DatePartitionedTable(
            spark, f"{output_dir}/current_trades", f"{schema}, copies bigint"
        )
        self.used_prints = KeyedTable(
            spark, f"{output_dir}/used_prints", schema, "trade_number"
        )
        self.loaded_files = ProcessedFileLog(spark, f"{output_dir}/loaded_print_files")

    def load_new(self, landing_path: str) -> None:
        """Upsert unprocessed print files from the landing path. Does nothing if there are no new files."""
        self.loaded_files.take_new(landing_path, "trade_prints", self.upsert)

    def upsert(self, raw_prints: DataFrame, load_id: str | None = None) -> None:
        """Upsert prints. Loads may overlap or arrive out of order; an already applied `load_id` is skipped."""
        keyed_prints = parse_valid_prints(raw_prints).where(
            col("trade_number").isNotNull()
        )
        incoming = materialize(keyed_prints.select(*self.used_prints.schema.names))
        dates = collect_distinct_dates(incoming)
        lookup_keys = (
            incoming.where(col("run_date").isin(self.used_prints.held(dates)))
            .select(*self.key)
            .distinct()
        )
        prior_prints = materialize(
            self.used_prints.read_matching(lookup_keys, ["trade_number"])
        )

        def merge_trades(existing: DataFrame) -> DataFrame:
            latest = max_by(
                struct("row_id", "symbol", "price", "lot", "is_buy"), "row_id"
            )
            new_prints = lookup_join(
                incoming, prior_prints, ["row_id", *self.key], "left_anti"
            )
            prints_by_trade = union_by_name([prior_prints, new_prints]).groupBy(
                *self.key
            )
            updates = prints_by_trade.agg(
                latest.alias("latest"), count("*").alias("copies")
            ).select("*", "latest.*")
            return union_by_name(
                [
                    existing.join(
                        prior_prints.select(*self.key).distinct(),
                        list(self.key),
                        "left_anti",
                    ),
                    updates,
                ]
            )

        # Write the prints first so every stored trade has its prints recorded, even if the run is interrupted.
        self.used_prints.insert_missing(
            incoming, ["trade_number", "row_id"], found=prior_prints
        )
        self.table.merge(dates, merge_trades, load_id)


class ServedTrades:
    """The first occurrence of each trade returned by the feed, across all size filters.

    The table is indexed by trade number, so a stale page in a load doesn't trigger a scan of the whole day.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        print_ddl = string_columns_ddl(*feed.PRINT_FIELD_MAP.values())
        schema = f"run_date date, trade_number bigint, page_id bigint, min_lot int, {print_ddl}"
        self.table = KeyedTable(
            spark, f"{output_dir}/served_trades", schema, "trade_number"
        )
        self.progress = RunLog(
            spark, f"{output_dir}/loaded_pages", "last_page_id bigint"
        )

    def load_new(self, pages: DataFrame) -> None:
        """Insert new trades from pages above the `page_id` watermark. Does nothing if there are no new pages."""
        (watermark,) = self.progress.read().agg(F.max("last_page_id")).first()
        new_pages = (
            pages if watermark is None else pages.where(col("page_id") > watermark)
        )
        (last_page_id,) = new_pages.agg(F.max("page_id")).first()
        if last_page_id is None:
            return
        feed_prints = feed.explode_prints(feed.parse_pages(new_pages), "min_lot").where(
            col("trade_number").isNotNull()
        )
        deduplicated = keep_first(feed_prints, ["trade_number", "run_date"], PAGE_ORDER)
        self.table.insert_missing(materialize(deduplicated), ["trade_number"])
        self.progress.record((last_page_id,))
