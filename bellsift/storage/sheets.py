"""Human-readable report sheets, stored as row-numbered Parquet or as CSV with a header."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from bellsift.operators.ranking import with_row_number
from bellsift.runtime.folders import Folder
from bellsift.storage.tables import partition_overwrite_writer, read_or_empty

HEADER_ROWS = 1

_SHEET_FILE_PATTERN = re.compile(r"\.?(?:part-.*\.csv|_SUCCESS)(?:\.crc)?|_temporary")

# These options let whitespace, commas, quotes and line breaks round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class AppendSheet:
    """An append-only Parquet table where `sheet_row` is each row's spreadsheet row number."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(f"sheet_row bigint, batch_no int, {schema}")

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return read_or_empty(self.spark, self.path, self.schema)

    def append(self, df: DataFrame, order: Sequence[str], batch_no: int) -> None:
        """Append rows after the last used row, numbered by `order`. Existing rows are never merged or rewritten."""
        (last_row_number,) = (
            self.read().agg(coalesce(F.max("sheet_row"), lit(HEADER_ROWS))).first()
        )
        numbered_df = with_row_number(df, [], order, "sheet_row").withColumns(
            {"sheet_row": col("sheet_row") + last_row_number, "batch_no": lit(batch_no)}
        )
        output_df = numbered_df.select(
            *self.schema.names, lit(last_row_number).alias("after_row")
        )
        partition_overwrite_writer(output_df, "after_row").parquet(self.path)


class CsvSheet:
    """A directory of CSV files containing the latest version of a report."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def publish(self, df: DataFrame) -> None:
        """Overwrite the previous report. Raise `FileExistsError` if the directory contains unrelated files."""
        names = Folder(self.spark, self.path).names()
        unexpected_files = [
            name for name in names if not _SHEET_FILE_PATTERN.fullmatch(name)
        ]
        if unexpected_files:
            raise FileExistsError(
                f"{self.path} holds {unexpected_files[0]}, which is no part of a published sheet"
            )
        writer = df.select(*self.schema.names).write.options(
            **_CSV_OPTIONS, quoteAll="true"
        )
        writer.mode("overwrite").csv(self.path)

    def read(self) -> DataFrame:
        """Read the current report. CSV doesn't distinguish empty strings from nulls; both are read as null."""
        reader = self.spark.read.schema(self.schema).options(
            **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
        )
        return reader.csv(self.path)
