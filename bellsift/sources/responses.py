"""Readers for folders of saved responses: one raw content file per page, plus capture logs with their metadata.

A capture log is a `.jsonl` file at any depth. The producer appends a line to a log after saving each response:

    {"source": "feed", "file": "7.json", "page_id": 7, "drain_id": 2, "run_date": "2025-10-01", ...}

`source` is `feed`, `exchange`, `grid` or `detail`. `file` is a path under the log's folder, and is omitted if
the request returned no content. The optional `size_bytes` prevents importing a partially copied file. The
remaining keys are the columns of the source's page table, with dates and times in ISO 8601.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    from_json,
    lit,
    make_valid_utf8,
    regexp_extract,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from bellsift.functions import any_of
from bellsift.operators.frames import with_columns_once, union_by_name
from bellsift.operators.joins import lookup_join
from bellsift.runtime.workspace import materialize
from bellsift.sources.response_files import (
    CONTENT_SCHEMA,
    LOG_BYTES_PER_TASK,
    LOG_SUFFIX,
    FeedDataSource,
    ResponseFolder,
)
from bellsift.sources.tables import SCHEMAS, VIEW_COLUMNS

_LOG_SPLIT_BYTES = 16 << 20
_CONTENT_BYTES_PER_TASK = 512 << 20


class PageSpec(NamedTuple):
    """A source's target `table`, its `content` column, and the `required` columns that must be non-null."""

    table: str
    content: str
    required: tuple[str, ...]


PAGE_SPECS = {
    "feed": PageSpec(
        "feed_pages", "body", ("drain_id", "run_date", "min_lot", "price_from")
    ),
    "exchange": PageSpec("exchange_pages", "html", ("run_date",)),
    "grid": PageSpec("screener_pages", "html", VIEW_COLUMNS),
    "detail": PageSpec("detail_pages", "html", ("symbol",)),
}


def list_files(spark: SparkSession, folder: ResponseFolder) -> DataFrame:
    """Return the `path` and `size` of every file, including empty ones. Listing runs breadth-first on executors."""
    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    levels = []
    while not folders.isEmpty():
        repartitioned = (
            folders.repartition(spark.sparkContext.defaultParallelism)
            if levels
            else folders
        )
        levels.append(
            materialize(
                repartitioned.mapInArrow(
                    folder.list_folders, "path string, size bigint"
                )
            )
        )
        folders = levels[-1].where("size IS NULL")
    return union_by_name(levels).where("size IS NOT NULL")


def _parsed(entries: DataFrame) -> DataFrame:
    """Parse each JSON entry into a `page` struct and flag valid entries with `is_sound`."""
    page_fields = {
        field.name: field
        for spec in PAGE_SPECS.values()
        for field in StructType.fromDDL(SCHEMAS[spec.table])
    }
    metadata_schema = StructType.fromDDL(
        "source string, file string, size_bytes bigint, damage string"
    )
    options = {"columnNameOfCorruptRecord": "damage", "timeZone": "UTC"}
    page = col("page")

    def is_valid_for_source(source: str) -> Column:
        required = ("page_id", "fetched_at", *PAGE_SPECS[source].required)
        return page["source"].eqNullSafe(source) & ~any_of(
            [page[name].isNull() for name in required]
        )

    parsed = with_columns_once(
        entries,
        page=from_json(
            "entry", StructType([*metadata_schema, *page_fields.values()]), options
        ),
    )
    return parsed.withColumn(
        "is_sound",
        page["damage"].isNull() & any_of(list(map(is_valid_for_source, PAGE_SPECS))),
    )


def validate_captures(files: DataFrame, folder: ResponseFolder) -> DataFrame:
    """Validate the capture logs against the file listing, returning one row per log entry or unreferenced file.

    Entry rows have `log`, `position`, `entry`, `source` and `page_id`, plus their file's `path` and `size`.
    `reason` is null for a loadable page. Otherwise it is `bad_entry`, `repeated_page` (an earlier entry has
    the same source and ID), `missing_file`, `incomplete_file` or `unlisted_file`.
    """
    is_log = col("path").endswith(LOG_SUFFIX)
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    split_starts = explode(sequence(lit(0), col("size"), lit(_LOG_SPLIT_BYTES))).alias(
        "start"
    )
    splits = (
        files.where(is_log)
        .select(col("path").alias("log"), split_starts)
        .repartition(parallelism)
    )
    lines = splits.withColumn("stop", col("start") + _LOG_SPLIT_BYTES).mapInArrow(
        folder.read_logs, "log string, position bigint, entry string"
    )
    path = concat(regexp_extract("log", "(?s).*/", 0), "page.file").alias("path")
    entries = materialize(
        _parsed(lines).select(
            *lines.columns,
            "is_sound",
            "page.source",
            "page.page_id",
            "page.size_bytes",
            path,
        )
    )
    page_key = ["source", "page_id"]
    log_position = struct("log", "position")
    first_occurrences = (
        entries.where("is_sound")
        .groupBy(*page_key)
        .agg(F.min(log_position).alias("first_place"))
    )
    reason = (
        when(~col("is_sound"), "bad_entry")
        .when(log_position > col("first_place"), "repeated_page")
        .when(col("path").isNotNull() & col("size").isNull(), "missing_file")
        .when(col("size") != col("size_bytes"), "incomplete_file")
    )
    validated = lookup_join(
        entries.join(files, "path", "left"), first_occurrences, page_key, "left"
    ).withColumn("reason", reason)
    unlisted_files = (
        files.where(~is_log)
        .join(entries, "path", "left_anti")
        .withColumn("reason", lit("unlisted_file"))
    )
    return union_by_name(
        [validated.drop("is_sound", "size_bytes", "first_place"), unlisted_files]
    )


def read_pages(captures: DataFrame, folder: ResponseFolder, source: str) -> DataFrame:
    """Read one source's validated captures as rows of its page table, range-partitioned by `page_id`.

    Only the referenced files are opened. Captures are repartitioned before the read, so content is never shuffled.
    """
    page_count, total_bytes = captures.agg(
        count("*"), zeroifnull(F.sum("size"))
    ).first()
    parallelism = captures.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(page_count // 100, parallelism),
        math.ceil(total_bytes / _CONTENT_BYTES_PER_TASK),
    )
    repartitioned = (
        captures.repartitionByRange(num_partitions, "page_id")
        .sortWithinPartitions("page_id")
        .select("entry", "path")
    )
    return _to_page_rows(
        repartitioned.mapInArrow(folder.read_files, CONTENT_SCHEMA), source
    )


def read_feed_stream(
    spark: SparkSession, location: str, log_bytes_per_task: int = LOG_BYTES_PER_TASK
) -> DataFrame:
    """Read a folder's feed responses as a stream of `feed_pages` that can resume partway through a drain.

    Lines that aren't valid feed entries are skipped; import the folder to find the malformed ones. If a
    referenced file has not landed yet, the batch fails and is retried on restart, so no page is lost.
    """
    spark.dataSource.register(FeedDataSource)
    reader = spark.readStream.format(FeedDataSource.name()).option(
        "logBytesPerTask", log_bytes_per_task
    )
    return _to_page_rows(reader.load(location), "feed")


def _to_page_rows(contents: DataFrame, source: str) -> DataFrame:
    """Convert valid entries and their content to rows of the source's page table.

    Invalid UTF-8, such as at the end of a truncated file, is decoded to replacement characters.
    """
    spec = PAGE_SPECS[source]
    text = make_valid_utf8(col("content").cast("string")).alias(spec.content)
    columns = StructType.fromDDL(SCHEMAS[spec.table]).names
    return (
        _parsed(contents)
        .where("is_sound")
        .select(*(text if c == spec.content else f"page.{c}" for c in columns))
    )
