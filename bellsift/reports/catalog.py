"""Expose the five reports and the quotes as catalog tables, so consumers don't depend on storage paths."""

import math
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bellsift.analytics.returns import track_picks
from bellsift.operators.frames import union_by_name
from bellsift.runtime.folders import Folder
from bellsift.runtime.session import run_concurrently
from bellsift.screens import accumulation, nonreg, trades
from bellsift.sources.quotes import LOT_SOURCE_COLUMNS, MEASURE_COLUMN_MAP
from bellsift.sources.sheets import TAB_TO_REPORT
from bellsift.storage.named import BucketedTable, register_database

DATABASE = "bellsift"
BUCKETS = 16
QUOTES_TABLE = "Quotes"
MODES = ("read", "append", "overwrite")
REPORT_NAMES = {report: name for name, report in TAB_TO_REPORT.items()}

_ROWS_PER_BUCKET = 500_000
# Spark's maximum bucket count.
_MAX_BUCKETS = 100_000
_METRIC_SCHEMAS = {
    **dict.fromkeys(accumulation.REPORTS, accumulation.METRICS_SCHEMA),
    **dict.fromkeys(nonreg.REPORTS, f"price bigint, {nonreg.FIGURES_SCHEMA}"),
    "lot_5000": f"screen string, {trades.FIGURES_SCHEMA}",
}
_QUOTE_COLUMNS = [
    "row_id bigint",
    *(f"{n} bigint" for n in MEASURE_COLUMN_MAP.values()),
    *(f"{n} double" for n in LOT_SOURCE_COLUMNS),
]


def estimate_num_buckets(quotes: DataFrame, *reports: DataFrame) -> int:
    """Estimate the bucket count that lets a task sort one bucket of the largest table in memory.

    Uses row counts because compressed file size is a poor indicator of memory usage.
    """
    max_row_count = max(table.count() for table in (quotes, *reports))
    return min(max(2, math.ceil(max_row_count / _ROWS_PER_BUCKET)), _MAX_BUCKETS)


class ReportCatalog:
    """A directory of tables registered as a database in the session: `SELECT * FROM bellsift.higher_price`.

    Each report table has its screener's metric columns; metrics omitted on write are null.
    `buckets` applies only to a new directory; see `estimate_num_buckets`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str = DATABASE,
        buckets: int = BUCKETS,
    ) -> None:
        def open_table(
            table_name: str, display_name: str, columns_ddl: str
        ) -> BucketedTable:
            schema = f"run_date date, symbol string, {columns_ddl}"
            return BucketedTable(
                spark,
                f"{database}.{table_name}",
                f"{folder}/{table_name}",
                schema,
                buckets,
                display_name,
            )

        self.spark, self.database = spark, database
        folder = Folder(spark, folder).qualified_path
        register_database(spark, database, folder)
        self.tables = {
            name: open_table(
                report, name, f"list_pos bigint, {_METRIC_SCHEMAS[report]}, link string"
            )
            for report, name in REPORT_NAMES.items()
        }
        self.tables[QUOTES_TABLE] = open_table(
            "quotes",
            QUOTES_TABLE,
            ", ".join([*_QUOTE_COLUMNS, "frekuensi string", "link string"]),
        )

    def table(self, name: str) -> BucketedTable:
        """Look up a table by display name, such as `Higher Price` or `Quotes`."""
        if name not in self.tables:
            raise KeyError(
                f"there is no report {name!r}, only {', '.join(self.tables)}"
            )
        return self.tables[name]

    def report(
        self, name: str, mode: str = "read", df: DataFrame | None = None
    ) -> DataFrame:
        """Read a report by name, first writing `df` if `mode` is `append` or `overwrite`."""
        table = self.table(name)
        match mode, df:
            case "append", DataFrame():
                table.append(df)
            case "overwrite", DataFrame():
                table.overwrite(df)
            case _ if mode != "read" or df is not None:
                raise ValueError(
                    f"the mode is one of {', '.join(MODES)}, and only reading goes without rows"
                )
        return table.read()

    def write_shortlists(self, shortlists: DataFrame, mode: str) -> None:
        """Split the shortlists by `report` and append to or overwrite all five report tables."""
        shortlists_by_report = {
            name: shortlists.where(col("report") == report)
            for report, name in REPORT_NAMES.items()
        }
        run_concurrently(
            self.spark,
            *(
                partial(self.report, name, mode, df)
                for name, df in shortlists_by_report.items()
            ),
        )

    def replace_sessions(
        self, report: str, df: DataFrame, dates: Collection[date]
    ) -> None:
        """Idempotently overwrite the given dates with a screener's rows. Reports not in the catalog are ignored."""
        if report in REPORT_NAMES:
            with_price = (
                df
                if "price" in df.columns
                else df.withColumn("price", col("close_price"))
            )
            self.table(REPORT_NAMES[report]).replace(with_price, dates)

    def tracked_picks(self) -> DataFrame:
        """Return all stored picks with their report name as `tab_name` and their performance based on stored quotes."""

        def track_report_picks(name: str) -> DataFrame:
            picks = self.report(name).select(
                lit(name).alias("tab_name"), "run_date", "symbol", "list_pos", "price"
            )
            return track_picks(picks, self.report(QUOTES_TABLE))

        # A union loses bucketing information, so join each report first.
        return union_by_name(map(track_report_picks, REPORT_NAMES.values()))
