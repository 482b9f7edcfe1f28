"""Ingest feed pages into a deduplicated live table of prints for downstream streaming and batch jobs.

Pages overlap, feed drains are repeated, and both size filters return the largest trades. Without
deduplication, these trades would be counted several times and inflate their symbols' shortlist ranking.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from bellsift.operators.ranking import keep_first, with_row_number
from bellsift.runtime.folders import Folder
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize
from bellsift.sources import feed
from bellsift.sources.quarantine import QUARANTINE_SCHEMA
from bellsift.sources.tables import PAGE_ORDER, SCHEMAS
from bellsift.storage.tables import read_or_empty
from bellsift.streaming.base import StreamJob

# Number of low bits in `row_id` that hold a print's position in its batch. The high bits hold the batch ID.
_POSITION_BITS = 36
_OUTPUT_TABLE_DIR = "trade_prints.parquet"
_STAGING_DIR = "state/staged_prints"


class FeedRelay(StreamJob):
    """Writes the first occurrence of each trade in the feed to the `trade_prints` table in `output_dir`.

    Batch jobs can use `output_dir` as their input, and streaming jobs on prints can use `landing_dir`.
    Values pass through unchanged, even if malformed, as do all prints without a trade number. `row_id`
    increases in fetch order, provided pages arrive in that order. Unparseable pages are quarantined.

    A file source treats every new file name as new data, so a replayed batch must not rewrite its files.
    Each batch is staged, committed with a single directory rename, and never modified again. This requires
    a file system with atomic renames, such as HDFS.
    """

    source = "feed_pages"
    arrival_order = "page_id"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.landing_dir = f"{output_dir}/{_OUTPUT_TABLE_DIR}"
        self.seen = self.state_table(
            "served_numbers", "run_date date, trade_number bigint", "trade_number"
        )
        self.quarantine = self.published_table(
            "feed_pages_quarantine", QUARANTINE_SCHEMA, PAGE_ORDER
        )
        self._folder = Folder(spark, output_dir)
        self._schema = StructType.fromDDL(SCHEMAS["trade_prints"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = feed.parse_pages(stream, feed.TIMED_PRINT_TYPE)
        return parsed.select(
            "page_id", "run_date", "fetched_at", "http_status", "verdict", "records"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int, dates: list[date]) -> None:
        run_concurrently(
            self.spark,
            lambda: self._land(feed.explode_timed_prints(batch), batch_id, dates),
            lambda: self.quarantine.append_batch(feed.rejected_pages(batch), batch_id),
        )

    def _land(self, prints: DataFrame, batch_id: int, dates: list[date]) -> None:
        batch_dir = f"{_OUTPUT_TABLE_DIR}/batch_id={batch_id}"
        if self._folder.has(batch_dir):
            return
        dedup_key = [
            "trade_number",
            when(isnull("trade_number"), struct(*PAGE_ORDER)),
            "run_date",
        ]
        new_prints = self.seen.admit(
            materialize(keep_first(prints, dedup_key, PAGE_ORDER)), dates, batch_id
        )
        numbered = with_row_number(
            new_prints.withColumn("batch_id", lit(batch_id)),
            ["batch_id"],
            PAGE_ORDER,
            "place",
        )
        rows = numbered.withColumn(
            "row_id", col("place") + (batch_id << _POSITION_BITS)
        ).select(*self._schema.names)
        rows.write.mode("overwrite").parquet(f"{self.output_dir}/{_STAGING_DIR}")
        self._folder.move(_STAGING_DIR, batch_dir)

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self.landing_dir, self._schema)
