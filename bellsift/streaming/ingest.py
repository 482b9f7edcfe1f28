"""Streaming jobs that ingest, parse and deduplicate trade prints from the feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from bellsift.operators.ranking import keep_first
from bellsift.runtime.session import run_concurrently
from bellsift.sources import feed, prints
from bellsift.sources.quarantine import QUARANTINE_SCHEMA
from bellsift.sources.tables import PAGE_ORDER, SCHEMAS
from bellsift.storage.prints import PrintTable
from bellsift.streaming.base import StreamJob


class FeedIngest(StreamJob):
    """Appends valid prints from incoming feed pages to `prints` and quarantines invalid pages and prints.

    To ingest a directory of saved responses, pass the result of `read_feed_stream` to `follow`.
    """

    source = "feed_pages"
    arrival_order = "page_id"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.prints = self.published_table(
            "feed_prints",
            "page_id bigint, row_no int, run_date date, trade_number bigint, symbol string, "
            "price bigint, lot bigint, is_buy boolean",
            order=("lot", "price", *PAGE_ORDER),
        )
        self.quarantine = self.published_table(
            "feed_prints_quarantine", QUARANTINE_SCHEMA, PAGE_ORDER
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return feed.parse_pages(stream_df).select(
            "page_id", "run_date", "http_status", "verdict", "records"
        )

    def apply_batch(
        self, batch_df: DataFrame, batch_id: int, dates: list[date]
    ) -> None:
        prints_df = feed.explode_prints(batch_df)
        rejected_df = feed.rejected_pages(batch_df).unionByName(
            prints.quarantine_invalid_prints(prints_df)
        )
        run_concurrently(
            self.spark,
            lambda: self.prints.append_batch(
                prints.parse_valid_prints(prints_df), batch_id
            ),
            lambda: self.quarantine.append_batch(rejected_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.prints.read()


class PrintIngest(StreamJob):
    """Appends incoming prints to the typed print table and quarantines those that fail to parse."""

    source = "trade_prints"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.prints = PrintTable(spark, f"{output_dir}/typed_prints")
        self.published_tables.append(self.prints)
        quarantine_schema = f"{SCHEMAS[self.source]}, reason string"
        self.quarantine = self.published_table(
            "typed_prints_quarantine", quarantine_schema, ["row_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply_batch(
        self, batch_df: DataFrame, batch_id: int, dates: list[date]
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: self.prints.load(batch_df, batch_id),
            lambda: self.quarantine.append_batch(
                prints.get_rejected_prints(batch_df), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.prints.read()


class PrintDedup(StreamJob):
    """Deduplicates prints, keeping the first for each trade no matter how late a duplicate arrives.

    This requires tracking every trade ever seen, which is too much for the executors' state stores. Trade
    numbers are kept in a date-partitioned index instead, so dates absent from a batch add no processing cost.
    Prints with a null trade number can't be deduplicated and are always kept.
    """

    source = "trade_prints"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.seen = self.state_table(
            "seen_trades", "run_date date, trade_number bigint", "trade_number"
        )
        self.passed = self.published_table(
            "passed_prints",
            "row_id bigint, run_date date, trade_number bigint, "
            "code string, trade_action string, price string, lot string",
            order=("trade_number", "row_id"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.passed.schema.names)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        dedup_key = [
            "trade_number",
            when(isnull("trade_number"), col("row_id")),
            "run_date",
        ]
        return keep_first(batch_df, dedup_key, ["row_id"])

    def apply_batch(
        self, batch_df: DataFrame, batch_id: int, dates: list[date]
    ) -> None:
        self.passed.append_batch(self.seen.admit(batch_df, dates, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.passed.read()
