"""A durable log of job progress that the next run can resume from."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, current_timestamp, inline, lit, struct
from pyspark.sql.types import StructField, StructType, TimestampType

from bellsift.storage.tables import read_or_empty


class RunLog:
    """An append-only Parquet table of run metadata, with a `recorded_at` timestamp on each entry.

    Threads may share an instance. A lock serializes writes because Spark can't append to one folder concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._lock = threading.Lock()

    def record(self, *entries: tuple) -> None:
        """Append entries atomically as a single file. Each entry's values must be in schema order."""
        if not entries:
            return
        rows = [struct(*map(lit, entry)).cast(self.schema) for entry in entries]
        recorded_at = current_timestamp().alias("recorded_at")
        entries_df = self.spark.range(1, numPartitions=1).select(
            inline(array(*rows)), recorded_at
        )
        with self._lock:
            entries_df.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all recorded entries."""
        full_schema = StructType(
            [*self.schema, StructField("recorded_at", TimestampType())]
        )
        return read_or_empty(self.spark, self.path, full_schema)
