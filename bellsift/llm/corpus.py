"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bellsift.operators.frames import unique_column_name
from bellsift.runtime.folders import TemporaryFolder
from bellsift.runtime.workspace import shared_folder
from bellsift.sources.tables import get_table_path

WHITESPACE_CHARS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_KEY = ("doc_id", "version")
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `embeddings` or `pages`."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs_df.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def with_version(texts_df: DataFrame) -> DataFrame:
    """Add `version`, a 32-bit hash of `text` that distinguishes different texts with the same `doc_id`."""
    return texts_df.withColumn("version", F.hash("text"))


def join_on_text_key(
    docs_df: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to annotations keyed by `doc_id` and `version`. The join is null-safe on `doc_id`.

    No join type filters the documents before the shuffle, so joins within one query reuse the same exchange.
    """
    doc_id_col, version_col = (unique_column_name(docs_df, name) for name in TEXT_KEY)
    join_condition = col("doc_id").eqNullSafe(col(doc_id_col)) & (
        F.hash(col("text").cast("string")) == col(version_col)
    )
    renamed_df = annotations_df.withColumnsRenamed(
        {"doc_id": doc_id_col, "version": version_col}
    )
    return docs_df.join(renamed_df, join_condition, how).drop(doc_id_col, version_col)


@contextmanager
def temporary_table(
    rows: DataFrame, **options: bool | int | str
) -> Iterator[DataFrame]:
    """Write `rows` to Parquet in the shared directory with the given options, yield the table, and delete it on exit."""
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, shared_folder(spark))
    try:
        rows.write.options(**options).parquet(f"{temp_dir.path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")
    finally:
        temp_dir.remove()
