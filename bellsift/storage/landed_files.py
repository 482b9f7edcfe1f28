"""File tracking for incremental loads of landed tables, so each run reads only unprocessed files."""

import uuid
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, unix_micros

from bellsift.runtime.sizing import get_input_size_bytes
from bellsift.runtime.workspace import materialize
from bellsift.sources.tables import read_table_at
from bellsift.storage.tables import add_edition, get_next_edition, read_or_empty

# Maximum number of file IDs in a scan's filter. Larger backlogs are loaded in several batches.
LOAD_FILES = 10_000


class ProcessedFileLog:
    """A log of the files a job has processed. A rewritten file counts as a new file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def take_new(
        self, landed_path: str, table: str, load_batch: Callable[[DataFrame], None]
    ) -> None:
        """Pass the rows of any unprocessed files to `load_batch`. Processed files are listed but never opened.

        Files are loaded in path order, in batches of up to `LOAD_FILES`. Each batch is recorded after it loads,
        so a restart retries the interrupted batch and skips the completed ones.
        """
        all_files = (
            self.spark.read.format("binaryFile").load(landed_path).select(_file_id())
        )
        new_files = materialize(
            all_files.join(
                read_or_empty(self.spark, self.path, all_files.schema),
                "file_id",
                "left_anti",
            )
        )
        landed_rows, pending_files = (
            read_table_at(self.spark, landed_path, table),
            new_files,
        )
        while file_ids := [
            file_id for (file_id,) in pending_files.orderBy("file_id").take(LOAD_FILES)
        ]:
            load_batch(landed_rows.where(_file_id().isin(file_ids)))
            add_edition(
                pending_files.where(col("file_id") <= file_ids[-1]),
                self.path,
                get_next_edition(self.spark, self.path),
            )
            pending_files = new_files.where(col("file_id") > file_ids[-1])


def compute_files_fingerprint(rows: DataFrame) -> str:
    """Hash the paths and total size of a DataFrame's input files. Return a random value if it has none."""
    files = sorted(rows.inputFiles())
    return (
        sha256(f"{files} {get_input_size_bytes(rows)}".encode()).hexdigest()
        if files
        else uuid.uuid4().hex
    )


def _file_id() -> Column:
    modified_micros = unix_micros("_metadata.file_modification_time")
    return concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_micros
    ).alias("file_id")
