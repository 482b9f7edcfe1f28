"""Count the rows that Parquet scans decode after file, row group and page pruning."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def count_scanned_rows(df: DataFrame, folder: str = "") -> int:
    """Return the number of rows output by the DataFrame's scans of a folder, before any filter or join."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    total = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            if folder in leaf.relation().location().rootPaths().mkString():
                (
                    leaf.executeColumnar()
                    if leaf.supportsColumnar()
                    else leaf.execute()
                ).count()
                total += leaf.metrics().apply("numOutputRows").value()
    return total


@contextmanager
def counting_scans(folder: str) -> Iterator[list[int]]:
    """Record the number of rows scanned from a folder for each Parquet write inside the block."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        counts.append(count_scanned_rows(writer._df, folder))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", count_and_write)
        yield counts
