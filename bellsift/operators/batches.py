"""Split stored history into sequential batches."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import TimestampType


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split `df` into `num_batches` equal-width ranges of a non-null integer or timestamp column.

    Each batch is a range filter, so its scan skips files outside the range.
    """
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    numeric_col = unix_micros(column) if is_timestamp else col(column)
    min_value, max_value = df.agg(F.min(numeric_col), F.max(numeric_col)).first()
    if min_value is None or num_batches == 1:
        return [df]
    bounds = [
        lit(min_value + (max_value - min_value) * i // num_batches)
        for i in range(1, num_batches)
    ]
    above_bounds = [
        col(column) > (timestamp_micros(bound) if is_timestamp else bound)
        for bound in bounds
    ]
    return [
        df.where(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise([lit(True), *above_bounds, lit(False)])
    ]
