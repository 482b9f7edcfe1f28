"""Tree-reduce a DataFrame to one bounded-size summary without collecting every task's result on the driver."""

import math
from collections.abc import Callable, Iterator
from itertools import chain
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

FAN_IN = 8

T = TypeVar("T")


def tree_reduce(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], T],
    combine: Callable[[T, T], T],
) -> T | None:
    """Summarize each non-empty partition and combine about `FAN_IN` results at a time. Return None for empty input."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield pa.record_batch(
                {
                    "summary": [
                        cloudpickle.dumps(summarize(chain([first_batch], batches)))
                    ]
                }
            )

    def merge(left: T | None, right: T | None) -> T | None:
        return (
            right if left is None else left if right is None else combine(left, right)
        )

    summaries_rdd = df.mapInArrow(summarize_partition, "summary binary").rdd.map(
        lambda row: cloudpickle.loads(row.summary)
    )
    depth = math.ceil(math.log(max(summaries_rdd.getNumPartitions(), FAN_IN), FAN_IN))
    return summaries_rdd.treeAggregate(None, merge, merge, depth)
