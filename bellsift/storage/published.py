"""Append-only tables that support concurrent readers. Files are never deleted from under a reader.

Batches are stored as plain Parquet partitions, `run_date=D/batch_id=N`. Compaction writes a sorted copy of a
date alongside them, then commits it to a log. After the commit, `read` uses that copy plus any later batches.
Before the commit, or if compaction fails, `read` uses the same files as before, so readers always see every row.
"""

import math
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, create_map, lit

from bellsift.operators.frames import union_by_name
from bellsift.runtime.folders import Folder
from bellsift.storage.ledger import RunLog
from bellsift.storage.tables import (
    AppendTable,
    date_partition_name,
    create_empty_df,
    partition_overwrite_writer,
)

TARGET_FILE_BYTES = 128 << 20

# The leading underscore hides these from readers that load the table directory as plain Parquet.
_COMPACTED_DATA_DIR = "_compacted/rows"
_COMPACTION_LOG_DIR = "_compacted/records"
_COMPACTION_LOG_SCHEMA = "run_date date, last_batch bigint, rows_before bigint, files_before bigint, rows_after bigint, files_after bigint"


class CompactionRecord(NamedTuple):
    """Log entry for a date's compacted copy, which supersedes its batches up to and including `last_batch`."""

    run_date: date
    last_batch: int
    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


class PublishedTable:
    """A single-writer table with increasing batch IDs. One compaction at a time may run alongside the writer.

    Compacted dates are sorted by `order`, so filters on the leading sort column can skip files and
    pages. If later rows supersede earlier ones, `fold` drops the outdated rows; without it all rows are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: Sequence[str],
        fold: Callable | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.order = order
        self.fold = fold
        self.compactions = RunLog(
            spark, f"{path}/{_COMPACTION_LOG_DIR}", _COMPACTION_LOG_SCHEMA
        )
        self._batches = AppendTable(spark, path, schema)
        self._folder = Folder(spark, path)
        self.schema = self._batches.schema

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Retrying with the same rows and batch ID is idempotent."""
        self._batches.append_batch(df, batch_id)

    def dates(self) -> list[date]:
        """Return the dates that have data, in ascending order."""
        return sorted({*self._batches.dates(), *self._copied_up_to()})

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given dates, or all dates by default. The DataFrame remains valid after later compactions."""
        compacted_through = self._copied_up_to()
        run_dates = (
            {*self._batches.dates(), *compacted_through}
            if dates is None
            else set(dates)
        )
        return self._scan(
            folder
            for day in run_dates
            for folder in self._folders(day, compacted_through)
        ).drop("_file")

    def compact(
        self, dates: Collection[date], target_bytes: int = TARGET_FILE_BYTES
    ) -> list[CompactionRecord]:
        """Compact the given dates into files of about `target_bytes`, skipping dates with no new batches."""
        records = self.write_copies(dates, target_bytes)
        self.compactions.record(*records)
        return records

    def write_copies(
        self, dates: Collection[date], target_bytes: int = TARGET_FILE_BYTES
    ) -> list[CompactionRecord]:
        """Write uncommitted compacted copies. Readers don't see them, and the next compaction rewrites them."""
        compacted_through = self._copied_up_to()
        latest_ids = {
            day: max(self._batch_ids(day), default=-1) for day in sorted(dates)
        }
        pending = {
            day: batch_id
            for day, batch_id in latest_ids.items()
            if batch_id > compacted_through.get(day, -1)
        }
        if not pending:
            return []
        sources = {day: self._folders(day, compacted_through) for day in pending}
        last_batch = create_map(
            *(lit(value) for pair in pending.items() for value in pair)
        )[col("run_date")]
        df = self._dealt_to_files(sources, target_bytes).withColumn(
            "last_batch", last_batch
        )
        sorted_df = df.sortWithinPartitions("run_date", "last_batch", *self.order)
        partition_overwrite_writer(sorted_df, "run_date", "last_batch").parquet(
            f"{self.path}/{_COMPACTED_DATA_DIR}"
        )

        counts_before = self._census(
            folder for folders in sources.values() for folder in folders
        )
        counts_after = self._census(
            _compacted_partition_path(*partition) for partition in pending.items()
        )
        records = [
            CompactionRecord(day, pending[day], *counts_before[day], *counts_after[day])
            for day in pending
        ]
        if not self.fold and any(
            record.rows_before != record.rows_after for record in records
        ):
            raise OSError(
                f"a copy in {self.path} has other rows than its date, and is not used: {records}"
            )
        return records

    def superseded(self) -> list[str]:
        """Return the directories `read` no longer uses, which retention can expire once older readers finish."""
        folders = []
        for day, last_batch in sorted(self._copied_up_to().items()):
            compacted_ids = self._numbers(
                f"{_COMPACTED_DATA_DIR}/{date_partition_name(day)}", "last_batch="
            )
            folders += [
                _batch_partition_path(day, batch_id)
                for batch_id in self._batch_ids(day)
                if batch_id <= last_batch
            ]
            folders += [
                _compacted_partition_path(day, batch_id)
                for batch_id in compacted_ids
                if batch_id < last_batch
            ]
        return [f"{self.path}/{folder}" for folder in folders]

    def _dealt_to_files(
        self, sources: dict[date, list[str]], target_bytes: int
    ) -> DataFrame:
        """Repartition for the target file size: range-partition large dates and keep each small date in one file."""

        def read_partitions(folders: Iterable[str]) -> DataFrame:
            df = self._scan(folders).drop("_file")
            return (self.fold(df) if self.fold else df).select(*self.schema.names)

        num_files = {
            day: math.ceil(sum(map(self._folder.size, sources[day])) / target_bytes)
            for day in sources
        }
        small_df = read_partitions(
            folder for day in sources if num_files[day] <= 1 for folder in sources[day]
        )
        large_dfs = (
            read_partitions(sources[day]).repartitionByRange(
                num_files[day], *self.order
            )
            for day in sources
            if num_files[day] > 1
        )
        return union_by_name(
            [small_df.repartition(len(sources), "run_date"), *large_dfs]
        )

    def _copied_up_to(self) -> dict[date, int]:
        last_batches_df = self.compactions.read().groupBy("run_date").max("last_batch")
        return (
            dict(last_batches_df.collect())
            if self._folder.has(_COMPACTION_LOG_DIR)
            else {}
        )

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        return sorted(
            int(name.removeprefix(prefix))
            for name in self._folder.names(folder, f"{prefix}*")
        )

    def _batch_ids(self, day: date) -> list[int]:
        return self._numbers(date_partition_name(day), "batch_id=")

    def _folders(self, day: date, compacted_through: dict[date, int]) -> list[str]:
        """Return the directories that together contain each row of a date exactly once."""
        if day not in compacted_through:
            return (
                [date_partition_name(day)]
                if self._folder.has(date_partition_name(day))
                else []
            )
        uncompacted_paths = (
            _batch_partition_path(day, batch_id)
            for batch_id in self._batch_ids(day)
            if batch_id > compacted_through[day]
        )
        return [
            _compacted_partition_path(day, compacted_through[day]),
            *uncompacted_paths,
        ]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths_by_root: dict[str, list[str]] = {}
        for folder in folders:
            paths_by_root.setdefault(
                _COMPACTED_DATA_DIR if folder.startswith(_COMPACTED_DATA_DIR) else "",
                [],
            ).append(f"{self.path}/{folder}")
        scans = (
            self.spark.read.schema(self.schema)
            .option("basePath", f"{self.path}/{root}")
            .parquet(*paths)
            for root, paths in paths_by_root.items()
        )
        dfs = (
            scan.select(*self.schema.names, col("_metadata.file_path").alias("_file"))
            for scan in scans
        )
        return union_by_name([create_empty_df(self.spark, self.schema), *dfs])

    def _census(self, folders: Iterable[str]) -> dict[date, tuple[int, int]]:
        counts_df = (
            self._scan(folders)
            .groupBy("run_date")
            .agg(count("*"), count_distinct("_file"))
        )
        return {
            day: (num_rows, num_files)
            for day, num_rows, num_files in counts_df.collect()
        }


def _batch_partition_path(day: date, batch_id: int) -> str:
    return f"{date_partition_name(day)}/batch_id={batch_id}"


def _compacted_partition_path(day: date, last_batch: int) -> str:
    return f"{_COMPACTED_DATA_DIR}/{date_partition_name(day)}/last_batch={last_batch}"
