"""Lookup joins by key and as-of joins by date."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    last,
    lit,
    percentile_approx,
    struct,
    zeroifnull,
)

from bellsift.operators.frames import union_by_name
from bellsift.runtime.workspace import materialize

# Limits each broadcast to a few tens of megabytes.
MAX_BROADCAST_IDS = 2_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per non-null key.

    Adaptive query execution only splits skewed partitions when both sides come directly from a
    shuffle, which is not true of a table just grouped by the join key. Packing the key into a
    struct forces that shuffle. A small lookup table is still broadcast.
    """
    key_struct = struct(*join_keys)
    keyed_df = lookup_df.withColumn("_key", key_struct).drop(*join_keys)
    return df.join(keyed_df, key_struct == col("_key"), how).drop("_key")


def transform_by_ids(
    df: DataFrame,
    ids_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    batch_size: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Apply a row-wise `transform` to the rows matching `ids_df` (one integer column) and materialize the result.

    To avoid shuffling large rows for the join, the IDs are broadcast in ascending batches of about
    `batch_size`. Each batch's range filter lets the scan skip files outside that range.
    """
    (id_col,) = ids_df.columns
    ids_df = materialize(ids_df)
    count, min_id, max_id = ids_df.agg(
        F.count(id_col), zeroifnull(F.min(id_col)), zeroifnull(F.max(id_col))
    ).first()
    quantiles = [offset / count for offset in range(batch_size, count, batch_size)]
    bounds = (
        ids_df.agg(percentile_approx(id_col, quantiles, 100 * len(quantiles))).first()[
            0
        ]
        if quantiles
        else []
    )
    results = []
    for lower, upper in pairwise([min_id - 1, *bounds, max_id]):
        in_batch = col(id_col).between(lower + 1, upper)
        results.append(
            materialize(
                transform(
                    df.where(in_batch).join(
                        broadcast(ids_df.where(in_batch)), id_col, "left_semi"
                    )
                )
            )
        )
    return union_by_name(results)


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    join_keys: Sequence[str],
    date_col: str,
    output_col: str,
) -> DataFrame:
    """Add the struct `output_col` with the latest history row for the same key on or before each row's date.

    Both sides are unioned and forward-filled per key, which avoids join fan-out. Deduplicate the
    history to one row per key and date first.
    """
    payload = struct(
        *(
            column
            for column in history_df.columns
            if column not in (*join_keys, date_col)
        )
    )
    lookup_df = history_df.select(
        *join_keys, date_col, payload.alias(output_col), lit(False).alias("_asks")
    )
    combined_df = union_by_name([df.withColumn("_asks", lit(True)), lookup_df])
    window = (
        Window.partitionBy(*join_keys)
        .orderBy(date_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined_df.withColumn(
            output_col, last(output_col, ignorenulls=True).over(window)
        )
        .where("_asks")
        .drop("_asks")
    )
