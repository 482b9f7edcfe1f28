"""End-to-end jobs for the three screeners, from landed pages to report tables and outbox messages.

A run writes these tables under its output directory:

* `reports/<report>`: the shortlists, one table per report;
* `outbox`: the report messages, to be delivered in `run_date`, `report_no` and `list_pos` order;
* `missing_files`: the expected screenshots that were not found, if the run has a file listing;
* `quarantine`: every rejected page, row and pick, with the rejection reason;
* `stage_counts`: the row count of each stage, observed during execution.

The last four are shared, with one subdirectory per `screener`. All tables are partitioned by `run_date`:
a run writes the partitions it has pages for, overwriting any that already exist.

A run limited to a date range parses only those dates' pages and the latest detail page of each picked symbol.
Grid pages are looked up in `page_dates`, an index that is updated incrementally with newly landed files.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from bellsift.functions.dates import DateRange
from bellsift.functions.links import DEFAULT_LINK_BASE, detail_link
from bellsift.operators.calendar import collect_distinct_dates
from bellsift.operators.counts import ObservedStageCounts
from bellsift.operators.frames import union_by_name
from bellsift.operators.joins import transform_by_ids
from bellsift.reports.attachments import (
    MISSING_FILES_SCHEMA,
    match_attachments,
    with_resolved_attachments,
)
from bellsift.reports.catalog import ReportCatalog
from bellsift.reports.messages import (
    MESSAGE_SCHEMA,
    AccumulationFormat,
    MessageFormat,
    NonregFormat,
    TradeFormat,
)
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize, scratch_scope
from bellsift.screens import accumulation, enrichment, nonreg, trades
from bellsift.screens.lists import build_shortlists
from bellsift.sources import exchange, feed, grid, prints, quotes
from bellsift.sources.tables import PAGE_ORDER, read_table_at, get_table_path
from bellsift.storage.page_dates import PageDateIndex
from bellsift.storage.quarantine import QuarantineTable
from bellsift.storage.tables import DatePartitionedTable

COUNTS_SCHEMA = "run_date date, stage string, row_count bigint"
OUTBOX_SCHEMA = f"{MESSAGE_SCHEMA}, expected_paths array<string>, has_caption boolean"


@dataclass(frozen=True)
class Run:
    """Input paths, output paths and date range for a screener run.

    `table_paths` overrides the paths of landed tables stored outside `input_dir`. If a `file_listing`
    path is set, messages attach only the screenshots that exist. `size` is the filter used to request the
    large-trade screener's feed pages. If `catalog` is set, the reports are also published to it by name.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    dates: DateRange = DateRange()
    link_base: str = DEFAULT_LINK_BASE
    table_paths: Mapping[str, str] = field(default_factory=dict)
    file_listing: str | None = None
    size: prints.SizeFilter = prints.LOT_5000
    catalog: ReportCatalog | None = None

    def path_of(self, name: str) -> str:
        """Return the path of a landed table."""
        return self.table_paths.get(name, get_table_path(self.input_dir, name))

    def landed(self, name: str) -> DataFrame:
        """Read a landed table with its declared schema."""
        return read_table_at(self.spark, self.path_of(name), name)


@dataclass(frozen=True)
class ScreeningResult:
    """A screener's parsed pages, picks and rejects, before the detail lookup."""

    pages: DataFrame
    accepted_pages: DataFrame
    picks: DataFrame
    rejects: list[DataFrame]


class Screener(ABC):
    """Base job that validates, ranks, renders and writes picks. Subclasses implement reading and screening."""

    name: str
    reports: tuple[str, ...]
    figures_schema: str
    message_format: type[MessageFormat]

    def __init__(self, config: Run) -> None:
        self.run = config
        self.wording = self.message_format(config.link_base)

    @abstractmethod
    def screen(self, counts: ObservedStageCounts) -> ScreeningResult:
        """Parse the pages in the run's date range once and apply the screens. Rejects may derive from observed rows."""

    def report_table(self, report: str) -> DatePartitionedTable:
        """Return the output table for one of this screener's reports."""
        schema = (
            f"run_date date, report string, symbol string, list_pos bigint, {self.figures_schema}, "
            "link string, attachments array<string>"
        )
        return DatePartitionedTable(
            self.run.spark, f"{self.run.output_dir}/reports/{report}", schema
        )

    def _share_of(self, table_name: str) -> str:
        return f"{self.run.output_dir}/{table_name}/screener={self.name}"

    def outbox(self) -> DatePartitionedTable:
        """Return this screener's partition of the `outbox` table."""
        return DatePartitionedTable(
            self.run.spark, self._share_of("outbox"), OUTBOX_SCHEMA
        )

    def missing_files(self) -> DatePartitionedTable:
        """Return this screener's partition of the `missing_files` table."""
        return DatePartitionedTable(
            self.run.spark, self._share_of("missing_files"), MISSING_FILES_SCHEMA
        )

    def quarantine(self) -> QuarantineTable:
        """Return this screener's partition of the `quarantine` table."""
        return QuarantineTable(self.run.spark, self._share_of("quarantine"))

    def stage_counts(self) -> DatePartitionedTable:
        """Return this screener's partition of the `stage_counts` table."""
        return DatePartitionedTable(
            self.run.spark, self._share_of("stage_counts"), COUNTS_SCHEMA
        )

    def stored_reports(self) -> DataFrame:
        """Read and union all of this screener's report tables."""
        return union_by_name(
            self.report_table(report).read() for report in self.reports
        )

    def execute(self) -> None:
        """Screen the run's date range and write reports, messages, rejects and stage counts.

        If every page for a date is rejected, that date's existing reports and messages are preserved.
        """
        with scratch_scope(self.run.spark):
            counts = ObservedStageCounts()
            self._store(self.screen(counts), counts)

    def _store(self, result: ScreeningResult, counts: ObservedStageCounts) -> None:
        spark = self.run.spark
        listing_path = self.run.file_listing
        dates, picks_df, rejects_df = run_concurrently(
            spark,
            lambda: collect_distinct_dates(result.accepted_pages),
            lambda: counts.store(result.picks, picked=True),
            lambda: materialize(union_by_name(result.rejects)),
        )
        enriched_df = enrichment.with_latest_detail_status(
            picks_df, self.run.landed("detail_pages")
        )
        ranked_df = build_shortlists(
            enrichment.filter_confirmed_picks(enriched_df),
            *StructType.fromDDL(self.figures_schema).names,
        )
        shortlists_df = counts.store(
            ranked_df, **{report: col("report") == report for report in self.reports}
        )

        def write_report(report: str) -> None:
            report_df = shortlists_df.where(col("report") == report)
            output_df = report_df.withColumns(
                {
                    "link": detail_link(self.run.link_base),
                    "attachments": self.wording.charts(),
                }
            )
            self.report_table(report).replace(output_df, dates)
            if self.run.catalog:
                self.run.catalog.replace_sessions(report, output_df, dates)

        def write_messages() -> None:
            messages_df = self.wording.messages(shortlists_df)
            attachments_df = None
            if listing_path:
                attachments_df = materialize(
                    match_attachments(
                        messages_df, read_table_at(spark, listing_path, "page_shots")
                    )
                )
                self.missing_files().replace(
                    attachments_df.where(col("file_path").isNull()), dates
                )
            self.outbox().replace(
                with_resolved_attachments(messages_df, attachments_df), dates
            )

        def write_rejects() -> None:
            self.quarantine().refresh(
                union_by_name(
                    [rejects_df, enrichment.quarantine_failed_lookups(enriched_df)]
                ),
                result.pages,
            )

        def write_counts() -> None:
            self.stage_counts().replace(counts.table(spark))

        report_writers = (partial(write_report, report) for report in self.reports)
        run_concurrently(
            spark, *report_writers, write_messages, write_rejects, write_counts
        )


class AccumulationScreener(Screener):
    """Builds the daily and cumulative reports from saved grid pages."""

    name = "accumulation"
    reports = accumulation.REPORTS
    figures_schema = accumulation.METRICS_SCHEMA
    message_format = AccumulationFormat

    def _parsed_pages(self) -> DataFrame:
        raw_df = self.run.landed("screener_pages")
        dates = self.run.dates
        if dates == DateRange():
            return materialize(grid.parse_pages(raw_df))
        index = PageDateIndex(self.run.spark, f"{self.run.output_dir}/page_dates")
        page_ids = index.page_ids(self.run.path_of("screener_pages"), dates)
        return transform_by_ids(
            raw_df, page_ids, partial(grid.parse_pages, dates=dates)
        )

    def screen(self, counts: ObservedStageCounts) -> ScreeningResult:
        pages_df = self._parsed_pages()
        is_accepted = col("verdict") == "ok"
        rows_df = counts.store(
            grid.page_rows(
                counts.watch(pages_df, pages=True, accepted_pages=is_accepted)
            ),
            page_rows=True,
        )
        listings_df = counts.store(
            accumulation.get_first_listings(rows_df, order=PAGE_ORDER),
            first_listings=True,
        )
        return ScreeningResult(
            pages=pages_df,
            accepted_pages=pages_df.where(is_accepted),
            picks=accumulation.picks(listings_df),
            rejects=[
                grid.rejected_pages(pages_df),
                accumulation.quarantine_invalid_prices(listings_df),
            ],
        )


class NonregScreener(Screener):
    """Builds the higher-price and high-ratio reports from saved exchange pages."""

    name = "nonreg"
    reports = nonreg.REPORTS
    figures_schema = nonreg.FIGURES_SCHEMA
    message_format = NonregFormat

    def screen(self, counts: ObservedStageCounts) -> ScreeningResult:
        is_accepted = col("verdict") == "ok"
        parsed_df = exchange.parse_pages(
            self.run.landed("exchange_pages").where(self.run.dates.holds())
        )
        pages_df = counts.store(parsed_df, pages=True, accepted_pages=is_accepted)
        rows_df = exchange.page_rows(pages_df)
        observed_df = counts.watch(
            rows_df, page_rows=True, readable_rows=quotes.is_readable()
        )
        return ScreeningResult(
            pages=pages_df,
            accepted_pages=pages_df.where(is_accepted),
            picks=quotes.with_last_trade_date(
                nonreg.picks(quotes.get_latest_quotes(rows_df, PAGE_ORDER))
            ),
            rejects=[
                exchange.quarantine_invalid_pages(pages_df),
                quotes.quarantine_invalid_rows(observed_df),
            ],
        )


class LargeTradeScreener(Screener):
    """Builds the report of symbols with large trade prints from saved feed pages.

    Each size filter has its own report and partition of the shared tables, so several can use one output directory.
    """

    name = "trades"
    figures_schema = f"screen string, {trades.FIGURES_SCHEMA}"
    message_format = TradeFormat

    def __init__(self, config: Run) -> None:
        super().__init__(config)
        self.reports = (config.size.report,)
        self.wording = TradeFormat(config.link_base, config.size)
        if config.size != prints.LOT_5000:
            self.name = f"trades_{config.size.report}"

    def screen(self, counts: ObservedStageCounts) -> ScreeningResult:
        size_filter = self.run.size
        matches_filter = (col("min_lot") == size_filter.min_lot) & (
            col("price_from") == size_filter.min_price
        )
        raw_df = self.run.landed("feed_pages").where(
            matches_filter & self.run.dates.holds()
        )
        parsed_df = counts.store(feed.parse_pages(raw_df), pages=True)
        deduped_df = parsed_df.join(
            materialize(feed.find_refetched_pages(parsed_df)), "page_id", "left_anti"
        )
        is_accepted = col("verdict").isin(*feed.VALID_VERDICTS)
        prints_df = feed.explode_prints(
            counts.watch(deduped_df, accepted_pages=is_accepted)
        )
        observed_df = counts.watch(
            prints_df, page_rows=True, readable_rows=prints.is_valid()
        )
        return ScreeningResult(
            pages=parsed_df,
            accepted_pages=parsed_df.where(is_accepted),
            picks=trades.picks(
                trades.aggregate_totals_by_report(
                    feed.explode_prints(deduped_df), [size_filter], struct(*PAGE_ORDER)
                )
            ),
            rejects=[
                feed.rejected_pages(parsed_df),
                prints.quarantine_invalid_prints(observed_df),
            ],
        )


SCREENERS = {
    screener_cls.name: screener_cls
    for screener_cls in (AccumulationScreener, NonregScreener, LargeTradeScreener)
}
DAILY_SCREENERS = tuple(SCREENERS)
