"""Base class for streaming jobs: source setup, checkpointing, startup and replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bellsift.operators.batches import split_by_range
from bellsift.operators.calendar import collect_distinct_dates
from bellsift.runtime.folders import Folder
from bellsift.runtime.session import run_concurrently, clone_session
from bellsift.runtime.workspace import materialize, scratch_scope
from bellsift.sources.tables import SCHEMAS
from bellsift.storage.keyed import KeyedTable
from bellsift.storage.published import PublishedTable
from bellsift.storage.tables import DatePartitionedTable

REPLAY_BATCHES = 3

# Keep state on executor disks rather than on the heap, and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """Streams files of the `source` table from a landing directory and updates the tables in `output_dir`.

    Spark retries an unfinished batch after a restart, so `apply_batch` must be idempotent.
    The tables are tied to the checkpoint, so give each job its own `output_dir`.

    Jobs in `update` output mode aggregate in the state store. The number of state partitions is fixed on
    the first run: the session's shuffle partition count if set, otherwise one per core.
    """

    source: str
    arrival_order = "row_id"
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.checkpoint_dir = f"{output_dir}/checkpoints/{type(self).__name__}"
        self.published_tables: list[PublishedTable] = []
        self._state_tables: list[KeyedTable] = []

    def table(self, name: str, schema: str) -> DatePartitionedTable:
        """Return a date-partitioned output table that batches update in place."""
        return DatePartitionedTable(self.spark, f"{self.output_dir}/{name}", schema)

    def published_table(
        self, name: str, schema: str, order: Sequence[str], fold: Callable | None = None
    ) -> PublishedTable:
        """Register an append-only table for downstream readers. Compaction runs separately from the job."""
        self.published_tables.append(
            PublishedTable(self.spark, f"{self.output_dir}/{name}", schema, order, fold)
        )
        return self.published_tables[-1]

    def state_table(
        self, name: str, schema: str, key: str, fold: Callable = lambda df: df
    ) -> KeyedTable:
        """Register a state table that is private to this job and compacted between batches."""
        self._state_tables.append(
            KeyedTable(self.spark, f"{self.output_dir}/state/{name}", schema, key, fold)
        )
        return self._state_tables[-1]

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, returning `run_date` and only the columns needed downstream."""

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a prepared batch, for example by pre-aggregating it, before it is applied to the stored state."""
        return batch_df

    @abstractmethod
    def apply_batch(
        self, batch_df: DataFrame, batch_id: int, dates: list[date]
    ) -> None:
        """Update the tables with a reduced batch covering the given dates."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize a micro-batch once and apply it, unless it is empty."""
        with scratch_scope(self.spark):
            reduced_df = materialize(self.condense(batch_df), self.spark)
            if dates := collect_distinct_dates(reduced_df):
                for table in self._state_tables:
                    table.compact(dates, batch_id)
                self.apply_batch(reduced_df, batch_id, dates)

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists.

        With a trigger `interval` such as `1 minute`, the job runs until stopped; otherwise it processes
        the available files and exits. `max_files` caps the files per batch, oldest first.
        """
        reader = (
            self._stream_session()
            .readStream.schema(SCHEMAS[self.source])
            .option("recursiveFileLookup", "true")
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return self.follow(reader.parquet(landing_dir), interval)

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Like `start`, but for any stream with the source schema. A checkpoint is tied to its original source."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint_dir)
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    def _stream_session(self) -> SparkSession:
        if self.output_mode != "update":
            return self.spark
        num_partitions = (
            self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or self.spark.sparkContext.defaultParallelism
        )
        return clone_session(
            self.spark,
            {**STATE_STORE_SETTINGS, _SHUFFLE_PARTITIONS_KEY: str(num_partitions)},
        )

    def replay(
        self, history_df: DataFrame, num_batches: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Replay historical rows through the job, unchanged and in arrival order, and return its result.

        This shows what the job would have done in past trading sessions. It simulates scheduled runs:
        after each batch lands, the job resumes from its checkpoint, catches up and stops.
        """
        folder = Folder(self.spark, f"{self.output_dir}/replay")
        batches = {
            f"batch-{n}": df
            for n, df in enumerate(
                split_by_range(history_df, self.arrival_order, num_batches)
            )
        }
        write_tasks = (
            partial(df.write.parquet, f"{folder.path}/waiting/{name}")
            for name, df in batches.items()
        )
        run_concurrently(self.spark, *write_tasks)
        for name in batches:
            folder.move(f"waiting/{name}", f"landed/{name}")
            self.start(f"{folder.path}/landed").awaitTermination()
        return self.result()
