"""Date-partitioned Parquet tables with idempotent writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct
from pyspark.sql.types import StructType

from bellsift.functions import ColumnOrName, any_of, as_column
from bellsift.operators.frames import with_columns_once
from bellsift.runtime.folders import Folder
from bellsift.runtime.sizing import rebalance_for_write

# Spark ignores names with a leading underscore, so these can be stored inside the table directory.
_STAGED = "_merge/staged"
_APPLIED = "_merge/applied"
_LOAD_MARK = "_load-"
_DATE_MARK = "_date-"
_PUBLISHED_MARK = "_published"

# Batch count thresholds for compacting a date of an append table: at the lower one if the batches have grown
# it by at least 25%, and always at the upper one. This limits write amplification to a few rewrites a day.
COMPACT_BETWEEN = (16, 256)
_COMPACTED = "compacted"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_exprs = [
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it doesn't exist yet."""
    if not Folder(spark, path).has():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def partition_overwrite_writer(
    rows: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer, which replaces only the partitions present in `rows`.

    Also used to append rows as a new partition, because Spark's append mode would commit orphaned
    files from an earlier killed job along with its own.
    """
    return (
        rows.write.partitionBy(*partition_columns)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def get_next_edition(spark: SparkSession, path: str) -> int:
    """Return the highest `edition=N` partition value under `path` plus one, or 1 if there are none."""
    names = Folder(spark, path).names(pattern="edition=*")
    return 1 + max((int(name.removeprefix("edition=")) for name in names), default=0)


def add_edition(rows: DataFrame, path: str, edition: int) -> None:
    """Atomically write the rows as an `edition` partition, leaving other editions unchanged."""
    partition_overwrite_writer(
        rows.withColumn("edition", lit(edition)), "edition"
    ).parquet(path)


class _Table(ABC):
    """A plain Parquet table partitioned by `run_date`. Supports one writer at a time.

    Writes resolve columns by name and touch only the affected dates, so their cost scales with
    the new data rather than the table's history.
    """

    file_options: Mapping[str, bool | float] = {}

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)

    def dates(self) -> list[date]:
        """Return all partition dates in ascending order."""
        return list_partition_dates(self._folder)

    def held(self, dates: Collection[date]) -> list[date]:
        """Return the subset of `dates` that have an existing partition."""
        return (
            [day for day in sorted(dates) if self._folder.has(date_partition_name(day))]
            if self._folder.has()
            else []
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given dates, or all dates by default. An unwritten table reads as empty, with its full schema."""
        if dates is None:
            return read_or_empty(self.spark, self.path, self.schema)
        paths = [f"{self.path}/{date_partition_name(day)}" for day in self.held(dates)]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return (
            reader.parquet(*paths).select(*self.schema.names)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def read_matching(self, rows: DataFrame, key: Sequence[ColumnOrName]) -> DataFrame:
        """Read existing rows that match `rows` on date and key, using null-safe equality.

        Each date's range of the leading key column is pushed down to the scan to skip files. If `rows`
        is small, Spark broadcasts its keys, so unmatched existing rows are not shuffled.
        """
        return self._matching(self._near(rows, key[0]), rows, key)

    @staticmethod
    def _matching(
        existing_df: DataFrame, rows: DataFrame, key: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Semi-join `existing_df` to `rows` on date and key, using one join regardless of the number of scans."""
        join_key = struct("run_date", *key)
        # With a plain key, the optimizer would push the join, with all of `rows`, into each branch of a union.
        keyed_df = with_columns_once(existing_df, _held=join_key)
        lookup_df = rows.select(join_key.alias("_wanted"))
        return keyed_df.join(
            lookup_df, col("_held") == col("_wanted"), "left_semi"
        ).drop("_held")

    def _near(self, rows: DataFrame, column: ColumnOrName) -> DataFrame:
        """Read candidate rows within the per-date min/max of `column` in `rows`, plus nulls where `rows` has them."""
        key_col = as_column(column)
        ranges = (
            rows.groupBy("run_date")
            .agg(F.min(key_col), F.max(key_col), bool_or(key_col.isNull()))
            .collect()
        )
        range_filters = [
            (col("run_date") == day)
            & (key_col.between(min_key, max_key) | (key_col.isNull() & has_null))
            for day, min_key, max_key, has_null in ranges
        ]
        return self.read([day for day, *_ in ranges]).where(any_of(range_filters))

    def _write(self, rows: DataFrame, **subpartitions: Column | int | str) -> None:
        partition_columns = ["run_date", *subpartitions]
        df = rows.select(
            *self.schema.names,
            *(lit(value).alias(name) for name, value in subpartitions.items()),
        )
        partition_overwrite_writer(
            self._arranged(df, partition_columns), *partition_columns
        ).options(**self.file_options).parquet(self.path)

    def _arranged(self, rows: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        """Distribute rows across tasks for a write partitioned by `partition_columns`."""
        return rebalance_for_write(rows, partition_columns[0])

    def _rewrite(
        self,
        dates: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        load_id: str = "",
    ) -> None:
        """Overwrite the given dates with `transform(existing rows)`, staging the full result first."""
        transform(self.read(dates)).select(*self.schema.names).write.mode(
            "overwrite"
        ).parquet(f"{self.path}/{_STAGED}")
        for marker in [
            *(f"{_DATE_MARK}{day}" for day in dates),
            f"{_LOAD_MARK}{load_id}",
        ]:
            self._folder.mark(f"{_STAGED}/{marker}")
        self._publish_staged()

    def _publish_staged(self) -> None:
        """Publish the staged rows if a load marker shows they are complete and still pending."""
        for load_id in self._marks(_LOAD_MARK):
            staged_df = self.spark.read.schema(self.schema).parquet(
                f"{self.path}/{_STAGED}"
            )
            self._put_in_place(
                staged_df, list(map(date.fromisoformat, self._marks(_DATE_MARK)))
            )
            if load_id:
                self._folder.mark(f"{_APPLIED}/{_LOAD_MARK}{load_id}")
            self._folder.move(
                f"{_STAGED}/{_LOAD_MARK}{load_id}", f"{_STAGED}/{_PUBLISHED_MARK}"
            )

    def _marks(self, kind: str) -> list[str]:
        return [
            name.removeprefix(kind) for name in self._folder.names(_STAGED, f"{kind}*")
        ]

    @abstractmethod
    def _put_in_place(self, rows: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the given date partitions with `rows`."""


class DatePartitionedTable(_Table):
    """A table whose date partitions are fully overwritten when recomputed or updated."""

    def replace(self, rows: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the partitions present in `rows` and truncate any other partitions of `dates`."""
        old_files = {
            leaf: self._any_file(leaf)
            for day in self.held(dates)
            for leaf in self._leaf_folders(day)
        }
        self._write(rows)
        # Dynamic overwrite skips partitions with no new rows. Detect them by checking if an old file remains.
        for leaf, old_file in old_files.items():
            if old_file and self._folder.has(old_file):
                empty_df = create_empty_df(self.spark, self.schema).drop("run_date")
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{leaf}")

    def merge(
        self,
        dates: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        load_id: str | int | None = None,
    ) -> None:
        """Overwrite the given dates with `transform(existing rows)`, exactly once per `load_id`.

        The full result is staged before the table is modified. If a run fails while publishing it,
        the next merge recovers from the staged copy, so existing rows are neither lost nor
        transformed twice. An idempotent transform doesn't need a `load_id`.
        """
        self._publish_staged()
        encoded_load_id = "" if load_id is None else quote(str(load_id), safe="")
        if dates and not self._folder.has(f"{_APPLIED}/{_LOAD_MARK}{encoded_load_id}"):
            self._rewrite(dates, transform, encoded_load_id)

    def _put_in_place(self, rows: DataFrame, dates: Collection[date]) -> None:
        self.replace(rows, dates)

    def _leaf_folders(self, day: date) -> list[str]:
        return [date_partition_name(day)]

    def _any_file(self, folder: str) -> str | None:
        return next(
            (f"{folder}/{name}" for name in self._folder.names(folder, "[^_.]*")), None
        )


class AppendTable(_Table):
    """An append table partitioned by date and batch ID. Write cost scales with the batch size.

    `fold` aggregates or deduplicates rows when later ones add to or supersede earlier ones. It must return
    the same result whether or not some of its input has already been reduced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: Callable = lambda rows: rows,
    ) -> None:
        super().__init__(spark, path, schema)
        self.fold = fold

    def append_batch(self, rows: DataFrame, batch_id: int | str) -> None:
        """Append a batch. Retrying with the same batch ID overwrites the earlier attempt."""
        self._write(rows, batch_id=batch_id)

    def insert_missing(
        self,
        rows: DataFrame,
        key: Sequence[ColumnOrName],
        found: DataFrame | None = None,
    ) -> None:
        """Insert rows whose key is not yet in their date partition, leaving existing rows unchanged.

        Keys in `rows` must be unique and are compared with null-safe equality. To skip the lookup, pass
        the existing rows with these keys, or a superset of them, as `found`.
        """
        join_key = struct("run_date", *key)
        existing_keys_df = (
            self.read_matching(rows, key) if found is None else found
        ).select(join_key.alias("known"))
        self.append_batch(
            rows.join(existing_keys_df, join_key == col("known"), "left_anti"),
            str(uuid.uuid4()),
        )

    def compact(self, dates: Collection[date], next_batch_id: int | str) -> None:
        """Compact each date that meets the thresholds into a single batch. Call this before applying each batch.

        Dates that already contain `next_batch_id` are skipped, because that batch is about to be retried.
        Partitions are rewritten in place, so this is unsafe for tables with other readers; see `PublishedTable`.
        """

        def needs_compaction(day: date) -> bool:
            batches = list(self._folder.names(date_partition_name(day), "batch_id=*"))
            if (
                len(batches) < COMPACT_BETWEEN[0]
                or f"batch_id={next_batch_id}" in batches
            ):
                return False
            compacted_bytes = self._folder.size(
                f"{date_partition_name(day)}/batch_id={_COMPACTED}"
            )
            return (
                len(batches) >= COMPACT_BETWEEN[1]
                or 4 * self._folder.size(date_partition_name(day))
                >= 5 * compacted_bytes
            )

        self._publish_staged()
        if dates_to_compact := list(filter(needs_compaction, dates)):
            self._rewrite(dates_to_compact, self.fold)

    def _put_in_place(self, rows: DataFrame, dates: Collection[date]) -> None:
        for day in dates:
            day_df = (
                rows.where(col("run_date") == day)
                .drop("run_date")
                .withColumn("batch_id", lit(_COMPACTED))
            )
            writer = (
                self._arranged(day_df, ["batch_id"])
                .write.partitionBy("batch_id")
                .mode("overwrite")
            )
            options = {**self.file_options, "partitionOverwriteMode": "static"}
            writer.options(**options).parquet(f"{self.path}/{date_partition_name(day)}")


def list_partition_dates(table: Folder) -> list[date]:
    """Return a table's partition dates in ascending order."""
    return sorted(
        date.fromisoformat(name.removeprefix("run_date="))
        for name in table.names(pattern="run_date=*")
    )


def date_partition_name(day: date) -> str:
    """Return the partition directory name for a date."""
    return f"run_date={day.isoformat()}"
