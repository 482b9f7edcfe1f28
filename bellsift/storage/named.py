"""Tables registered in the session catalog, so they can be listed and queried in SQL."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct
from pyspark.sql.types import StructType

from bellsift.operators.calendar import collect_distinct_dates
from bellsift.operators.frames import union_by_name
from bellsift.runtime.folders import Folder
from bellsift.runtime.sizing import rebalance_for_write
from bellsift.runtime.workspace import materialize, scratch_scope
from bellsift.storage.tables import create_empty_df, list_partition_dates

_BUCKET_MARKER_PREFIX = "_buckets-"


def register_database(spark: SparkSession, name: str, path: str) -> None:
    """Register a folder as a database. Raise ValueError if the name is already in use for another folder."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} COMMENT {_to_sql_literal(path)} LOCATION {_to_sql_literal(path)}"
    )
    if (registered_path := spark.catalog.getDatabase(name).description) != path:
        raise ValueError(
            f"the database {name} is already in use, as {registered_path!r}"
        )


class BucketedTable:
    """A single-writer external Parquet table, partitioned by `run_date` and bucketed by `symbol`.

    Tables with the same bucket count can be joined and grouped on `symbol` without a shuffle. All state is
    stored in the table's folder, so reopening the table restores it without a metastore. The bucket count
    is fixed when the table is first opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: str,
        buckets: int,
        title: str,
    ) -> None:
        self.spark = spark
        self.name = name
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)
        marker = next(
            self._folder.names(pattern=f"{_BUCKET_MARKER_PREFIX}*"),
            f"{_BUCKET_MARKER_PREFIX}{buckets}",
        )
        self._folder.mark(marker)
        self.buckets = int(marker.removeprefix(_BUCKET_MARKER_PREFIX))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY (run_date) CLUSTERED BY (symbol) INTO {self.buckets} BUCKETS "
            f"COMMENT {_to_sql_literal(title)} LOCATION {_to_sql_literal(path)}"
        )
        spark.catalog.recoverPartitions(name)

    def read(self) -> DataFrame:
        """Read all rows. A table that was never written to returns an empty DataFrame with the full schema."""
        return self.spark.table(self.name).select(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append rows. As in all writes, columns are matched by name and missing ones are filled with nulls."""
        self._in_buckets(rows).write.insertInto(self.name)

    def replace(self, rows: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the date partitions present in `rows`, and truncate any other partitions listed in `dates`.

        The rows are materialized first, so they may be derived from this table, and a failure to compute
        them leaves it unchanged.
        """
        with scratch_scope(self.spark):
            staged = materialize(rows, self.spark)
            self._in_buckets(staged).write.insertInto(self.name, overwrite=True)
            if existing_dates := set(dates) & set(list_partition_dates(self._folder)):
                empty_df = create_empty_df(self.spark, self.schema).drop("run_date")
                for day in existing_dates - set(collect_distinct_dates(staged)):
                    statement = f"INSERT OVERWRITE {self.name} PARTITION (run_date = '{day}') TABLE {{nothing}}"
                    self.spark.sql(statement, nothing=empty_df)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self.replace(rows, list_partition_dates(self._folder))

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by date and bucket, limiting small files without sending a bucket's full history to one task."""
        aligned = union_by_name([create_empty_df(self.spark, self.schema), rows])
        with_file_key = aligned.withColumn(
            "_file", struct("run_date", pmod(F.hash("symbol"), lit(self.buckets)))
        )
        return rebalance_for_write(with_file_key, "_file").select(
            *self.spark.table(self.name).columns
        )


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
