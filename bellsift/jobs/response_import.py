"""Incrementally load saved response files into the page tables that the screeners read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, octet_length, sha2
from pyspark.sql.types import StructType

from bellsift.operators.frames import union_by_name
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize, scratch_scope
from bellsift.sources import exchange, feed, grid
from bellsift.sources.response_files import ResponseFolder
from bellsift.sources.responses import (
    PAGE_SPECS,
    validate_captures,
    list_files,
    read_pages,
)
from bellsift.sources.tables import SCHEMAS, get_table_path
from bellsift.storage.tables import add_edition, get_next_edition, read_or_empty

_QUARANTINE = (
    "reason string, path string, size bigint, log string, position bigint, entry string"
)
_RECORDS = {
    "feed": lambda pages: feed.explode_prints(feed.parse_pages(pages)),
    "exchange": lambda pages: exchange.page_rows(exchange.parse_pages(pages)),
    "grid": lambda pages: grid.page_rows(grid.parse_pages(pages)),
}


class ResponseImport:
    """Loader for the four page tables in `output_dir`, which the screeners use as their input directory.

    Loaded pages are identified from the tables themselves, and each table is appended to atomically, so an
    interrupted run can be retried without data loss or duplicates. The source files are never modified.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self._quarantine_path = f"{output_dir}/responses_quarantine"

    def pages(self, source: str) -> DataFrame:
        """Read the imported pages for a source: `feed`, `exchange`, `grid` or `detail`."""
        table = PAGE_SPECS[source].table
        return read_or_empty(
            self.spark,
            get_table_path(self.output_dir, table),
            StructType.fromDDL(SCHEMAS[table]),
        )

    def quarantine(self) -> DataFrame:
        """Return the files and log lines rejected by the last run, each with a `reason`."""
        return read_or_empty(
            self.spark, self._quarantine_path, StructType.fromDDL(_QUARANTINE)
        )

    def load_new(self, responses_dir: str) -> None:
        """Append pages that are not yet loaded. If a page's file or log line arrives late, a later run loads it."""
        folder = ResponseFolder(responses_dir)
        with scratch_scope(self.spark):
            captures = materialize(
                validate_captures(list_files(self.spark, folder), folder)
            )

            def load_source(source: str) -> None:
                path = get_table_path(self.output_dir, PAGE_SPECS[source].table)
                valid = captures.where(
                    col("reason").isNull() & (col("source") == source)
                )
                new_captures = materialize(
                    valid.join(self.pages(source), "page_id", "left_anti")
                )
                add_edition(
                    read_pages(new_captures, folder, source),
                    path,
                    get_next_edition(self.spark, path),
                )

            rejected = captures.where(col("reason").isNotNull()).select(
                *StructType.fromDDL(_QUARANTINE).names
            )
            write_quarantine = partial(
                rejected.write.mode("overwrite").parquet, self._quarantine_path
            )
            run_concurrently(
                self.spark,
                *(partial(load_source, source) for source in PAGE_SPECS),
                write_quarantine,
            )

    def manifest(self) -> DataFrame:
        """List each imported page with its content size, SHA-256 checksum and number of parsed `records`."""

        def build_source_manifest(source: str) -> DataFrame:
            pages = self.pages(source)
            content_col = PAGE_SPECS[source].content
            size_and_checksum = (
                octet_length(content_col).cast("bigint").alias("size_bytes"),
                sha2(content_col, 256).alias("sha256"),
            )
            metadata = pages.select(
                lit(source).alias("source"), "page_id", "fetched_at", *size_and_checksum
            )
            if source not in _RECORDS:
                return metadata
            counts = (
                _RECORDS[source](pages)
                .groupBy("page_id")
                .agg(count("*").alias("records"))
            )
            return (
                metadata.join(counts, "page_id", "left")
                .select(*metadata.columns, "records")
                .fillna(0, ["records"])
            )

        return union_by_name(map(build_source_manifest, PAGE_SPECS))
