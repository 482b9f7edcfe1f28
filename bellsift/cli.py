"""Run batch or streaming stock screeners on landed pages and trade prints."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from bellsift.functions.dates import MARKET_UTC_OFFSET, DateRange
from bellsift.functions.links import DEFAULT_LINK_BASE, detail_link
from bellsift.jobs.backfill import Outbox, ShortlistHistory
from bellsift.jobs.completeness import FeedCompleteness
from bellsift.jobs.delivery import Corrections, RetryQueue
from bellsift.jobs.end_of_day import FAILED, run_screeners
from bellsift.jobs.loads import CurrentTrades, GridHistory, QuoteHistory, ServedTrades
from bellsift.jobs.mart import SymbolDayMart
from bellsift.jobs.response_import import ResponseImport
from bellsift.jobs.screeners import DAILY_SCREENERS, SCREENERS, Run
from bellsift.plans.catalog import get_named_queries
from bellsift.reports.catalog import (
    BUCKETS,
    DATABASE,
    MODES,
    QUOTES_TABLE,
    REPORT_NAMES,
    ReportCatalog,
)
from bellsift.runtime.session import build_session
from bellsift.runtime.workspace import materialize
from bellsift.screens.history import History
from bellsift.sources.prints import LOT_5000, get_size_filter
from bellsift.sources.responses import read_feed_stream
from bellsift.sources.tables import read_table, read_table_at, get_table_path
from bellsift.storage.prints import PrintTable
from bellsift.storage.published import TARGET_FILE_BYTES
from bellsift.streaming.base import StreamJob
from bellsift.streaming.ingest import FeedIngest, PrintDedup, PrintIngest
from bellsift.streaming.intraday import BuyBursts, IntradayBars, WatchlistAlerts
from bellsift.streaming.relay import FeedRelay
from bellsift.streaming.screens import (
    AccumulationLists,
    NonregScreen,
    SymbolTotals,
    TradeShortlist,
)

LOADS = (
    "quote-rows",
    "quote-pages",
    "grid-rows",
    "grid-pages",
    "served-trades",
    "current-trades",
)
STREAMS = {
    "feed-ingest": FeedIngest,
    "feed-relay": FeedRelay,
    "print-ingest": PrintIngest,
    "print-dedup": PrintDedup,
    "symbol-totals": SymbolTotals,
    "trade-shortlist": TradeShortlist,
    "nonreg-screen": NonregScreen,
    "accumulation-lists": AccumulationLists,
    "intraday-bars": IntradayBars,
    "buy-bursts": BuyBursts,
    "watchlist-alerts": WatchlistAlerts,
}


def _load_history(options: argparse.Namespace) -> History:
    spark = build_session()
    date_range = DateRange(options.first, options.last)
    history = History(
        spark,
        options.input,
        print_table=options.print_table and PrintTable(spark, options.print_table),
    )
    return history.on([day for day in history.sessions if day in date_range])


def _build_catalog(options: argparse.Namespace) -> ReportCatalog:
    return ReportCatalog(
        build_session(), options.catalog, options.database, options.buckets
    )


def _build_stream_job(
    name: str, output_dir: str, grid_rows_path: str | None = None
) -> StreamJob:
    spark, job_class = build_session(), STREAMS[name]
    readers = (
        [partial(read_table_at, spark, grid_rows_path, "screener_rows")]
        if job_class is WatchlistAlerts
        else []
    )
    return job_class(spark, output_dir, *readers)


def _build_run_config(options: argparse.Namespace) -> Run:
    return Run(
        build_session(),
        options.input,
        options.output,
        DateRange(options.first, options.last),
        options.link_base,
        file_listing=options.file_listing,
        size=get_size_filter(options.min_lot, options.min_price),
        catalog=options.catalog and _build_catalog(options),
    )


def end_of_day(options: argparse.Namespace) -> int:
    """Run the screeners on the landed pages. Rerun to retry any that failed."""
    today = datetime.now(timezone(MARKET_UTC_OFFSET)).date()
    run_id = (
        options.run_id or f"{today} for {options.first or ''}..{options.last or ''}"
    )
    outcomes = run_screeners(
        _build_run_config(options), run_id, options.screener or DAILY_SCREENERS
    )
    for screener, outcome in outcomes.items():
        print(f"{screener}: {outcome}")
    return 1 if FAILED in outcomes.values() else 0


def screen(options: argparse.Namespace) -> None:
    """Run one screener on the landed pages, whether or not it has run before."""
    SCREENERS[options.screener](_build_run_config(options)).execute()


def backfill(options: argparse.Namespace) -> None:
    """Backfill shortlists for past sessions from the stored rows, skipping completed dates."""
    built_sessions = ShortlistHistory(build_session(), options.output).backfill(
        _load_history(options)
    )
    print(f"built {len(built_sessions)} sessions")


def queue(options: argparse.Namespace) -> None:
    """Render and enqueue messages for past sessions from the stored rows, numbered in delivery order."""
    history = _load_history(options)
    Outbox(history.spark, options.output).queue(history, options.link_base)


def retry(options: argparse.Namespace) -> None:
    """Build a retry queue of the queued messages that have no successful delivery receipt."""
    spark = build_session()
    receipts = read_table_at(spark, options.receipts, "delivery_receipts")
    RetryQueue(spark, options.output).refresh(
        Outbox(spark, options.queued).table.read(), receipts
    )


def correct(options: argparse.Namespace) -> None:
    """List the picks changed by late-arriving prints or revised quotes since their end-of-day reports."""
    history = _load_history(options)
    Corrections(history.spark, options.output).refresh(history, options.link_base)


def load(options: argparse.Namespace) -> None:
    """Initialize a history table from rows, or incrementally load newly landed pages or prints."""
    spark = build_session()
    match options.what:
        case "quote-rows":
            QuoteHistory(spark, options.output).start_from(
                read_table(spark, options.input, "exchange_rows")
            )
        case "quote-pages":
            QuoteHistory(spark, options.output).upsert(
                read_table(spark, options.input, "exchange_pages")
            )
        case "grid-rows":
            GridHistory(spark, options.output).start_from(
                read_table(spark, options.input, "screener_rows")
            )
        case "grid-pages":
            GridHistory(spark, options.output).replace_views(
                read_table(spark, options.input, "screener_pages")
            )
        case "served-trades":
            ServedTrades(spark, options.output).load_new(
                read_table(spark, options.input, "feed_pages")
            )
        case "current-trades":
            CurrentTrades(spark, options.output).load_new(
                get_table_path(options.input, "trade_prints")
            )


def import_responses(options: argparse.Namespace) -> None:
    """Load new pages from a directory of saved responses into the screeners' input tables."""
    job = ResponseImport(build_session(), options.output)
    job.load_new(options.responses)
    for reason, count in sorted(job.quarantine().groupBy("reason").count().collect()):
        print(f"{reason}: {count}")


def check_feed(options: argparse.Namespace) -> None:
    """List trades missing from the feed pages by reconciling against the other size filter and the stored prints."""
    spark = build_session()
    pages = read_table(spark, options.input, "feed_pages").where(
        DateRange(options.first, options.last).holds()
    )
    FeedCompleteness(spark, options.output).check(
        pages, read_table(spark, options.input, "trade_prints")
    )


def refresh_mart(options: argparse.Namespace) -> None:
    """Refresh the symbol-day mart, rebuilding only the sessions that have new rows."""
    spark = build_session()
    print(
        f"rebuilt {len(SymbolDayMart(spark, options.output).refresh(History(spark, options.input)))} sessions"
    )


def publish(options: argparse.Namespace) -> None:
    """Rebuild reports and quotes for past sessions from the stored rows and publish them to the catalog."""
    catalog = _build_catalog(options)
    history = _load_history(options).with_stored_quotes()
    link = detail_link(options.link_base)
    shortlists = materialize(history.shortlists().withColumn("link", link))
    for name in REPORT_NAMES:
        catalog.replace_sessions(
            name, shortlists.where(shortlists["report"] == name), history.dates
        )
    catalog.table(QUOTES_TABLE).replace(
        history.quotes.withColumn("link", link), history.dates
    )


def report(options: argparse.Namespace) -> None:
    """Show a report by name, optionally appending to it or overwriting it first."""
    source_df = options.source and build_session().read.parquet(options.source)
    _build_catalog(options).report(options.name, options.mode, source_df).show(
        options.rows, truncate=False
    )


def sql(options: argparse.Namespace) -> None:
    """Run a SQL statement on the catalog tables, such as SHOW TABLES or a join of daily and quotes."""
    catalog = _build_catalog(options)
    session = catalog.spark.newSession()
    session.catalog.setCurrentDatabase(catalog.database)
    session.sql(options.statement).show(options.rows, truncate=False)


def stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables from a directory of incoming Parquet files or saved responses."""
    if (STREAMS[options.job] is WatchlistAlerts) != bool(options.grid_rows):
        raise SystemExit(
            "--grid-rows goes with the watchlist-alerts job, and only with that"
        )
    if options.responses and (
        STREAMS[options.job].source != "feed_pages" or options.max_files
    ):
        raise SystemExit(
            "--responses goes only with feed-ingest and feed-relay, and without --max-files"
        )
    job = _build_stream_job(options.job, options.output, options.grid_rows)
    if options.responses:
        job.follow(
            read_feed_stream(job.spark, options.responses), options.interval
        ).awaitTermination()
    else:
        job.start(
            options.landing, options.interval, options.max_files
        ).awaitTermination()


def compact(options: argparse.Namespace) -> None:
    """Compact small files in a streaming job's tables. Safe while the job and its readers are running."""
    date_range = DateRange(options.first, options.last)
    for table in _build_stream_job(options.job, options.output).published_tables:
        # The latest partition is still receiving data, so skip it unless an end date is given.
        eligible_dates = table.dates() if options.last else table.dates()[:-1]
        for result in table.compact(
            [day for day in eligible_dates if day in date_range], options.file_bytes
        ):
            print(
                f"{table.path} {result.run_date}: {result.files_before} files to {result.files_after}"
            )
        if options.list_superseded:
            print(*table.superseded(), sep="\n")


def query(options: argparse.Namespace) -> None:
    """Run a named query and save its result, or show its first rows."""
    query_fn = get_named_queries()[options.name]
    kwargs = {"output_dir": options.output} if options.output else {}
    if kwargs and "output_dir" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{options.name} stores no tables; use --save for its result")
    result = query_fn(build_session(), options.input, **kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query_fn in get_named_queries().items():
        print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    source, target, dates, links, pages, history, catalog = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    source.add_argument("--input", required=True, help="folder of the landed tables")
    target.add_argument(
        "--output", required=True, help="folder of the tables that the job keeps"
    )
    dates.add_argument(
        "--from",
        dest="first",
        type=date.fromisoformat,
        help="first session, as yyyy-mm-dd",
    )
    dates.add_argument(
        "--to", dest="last", type=date.fromisoformat, help="last session, as yyyy-mm-dd"
    )
    links.add_argument(
        "--link-base", default=DEFAULT_LINK_BASE, help="site that symbols link to"
    )
    pages.add_argument(
        "--file-listing",
        help="table of the screenshots that exist; messages get only those",
    )
    pages.add_argument(
        "--min-lot",
        type=int,
        default=LOT_5000.min_lot,
        help="least lot that the feed was asked for",
    )
    pages.add_argument(
        "--min-price",
        type=int,
        default=LOT_5000.min_price,
        help="least price that it was asked for",
    )
    history.add_argument(
        "--print-table",
        help="typed_prints of the print-ingest job, to take the large prints from",
    )
    for group in (pages, catalog):
        group.add_argument(
            "--catalog",
            required=group is catalog,
            help="folder of the tables that are known by name",
        )
        group.add_argument(
            "--database",
            default=DATABASE,
            help="name of that folder in the session's catalog",
        )
        group.add_argument(
            "--buckets",
            type=int,
            default=BUCKETS,
            help="buckets of its tables, if the folder is new",
        )

    parser = argparse.ArgumentParser(prog="bellsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    command = add_command(end_of_day, source, target, dates, links, pages)
    command.add_argument(
        "--screener",
        action="append",
        choices=SCREENERS,
        help="default: the three daily screeners",
    )
    command.add_argument(
        "--run-id",
        help="attempts with one id resume each other; default: today and the dates",
    )

    add_command(screen, source, target, dates, links, pages).add_argument(
        "screener", choices=SCREENERS
    )
    add_command(backfill, source, target, dates, history)
    add_command(queue, source, target, dates, links, history)
    add_command(correct, source, target, dates, links).set_defaults(print_table=None)
    add_command(check_feed, source, target, dates)
    add_command(refresh_mart, source, target)
    add_command(import_responses, target).add_argument(
        "--responses", required=True, help="folder of saved responses"
    )

    add_command(publish, source, catalog, dates, links, history)
    command = add_command(report, catalog)
    sql_command = add_command(sql, catalog)
    command.add_argument("name", choices=[*REPORT_NAMES.values(), QUOTES_TABLE])
    command.add_argument("--mode", choices=MODES, default="read")
    command.add_argument("--source", help="Parquet table of the rows to write")
    sql_command.add_argument("statement")
    for display_command in (command, sql_command):
        display_command.add_argument(
            "--rows", type=int, default=20, help="rows to show"
        )

    command = add_command(retry, target)
    command.add_argument(
        "--queued", required=True, help="output folder of the queue command"
    )
    command.add_argument(
        "--receipts", required=True, help="the sender's delivery_receipts table"
    )

    add_command(load, source, target).add_argument("what", choices=LOADS)

    command = add_command(stream, target)
    command.add_argument("job", choices=STREAMS)
    stream_source = command.add_mutually_exclusive_group(required=True)
    stream_source.add_argument(
        "--landing", help="folder in which the source table's files land"
    )
    stream_source.add_argument(
        "--responses", help="folder in which the feed's responses are saved"
    )
    command.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    command.add_argument("--max-files", type=int, help="most files in one batch")
    command.add_argument(
        "--grid-rows", help="the screener_rows table that watchlists are made from"
    )

    command = add_command(compact, target, dates)
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size of file to aim for",
    )
    command.add_argument(
        "--list-superseded",
        action="store_true",
        help="print the folders that may now expire",
    )

    command = add_command(query, source)
    command.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="see the queries command",
    )
    command.add_argument(
        "--output", help="new folder for the tables that the query stores on its way"
    )
    command.add_argument(
        "--save", help="new folder to write the whole result to, as Parquet"
    )
    command.add_argument("--rows", type=int, default=20, help="rows to show")

    add_command(queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    return options.action(options) or 0
