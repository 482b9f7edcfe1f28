"""Order-dependent operators that avoid sending a large group to a single task.

Every operator requires a sort order with no ties within a group, so that results are deterministic
across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from bellsift.functions import ColumnOrName
from bellsift.operators.frames import unique_column_name
from bellsift.runtime.workspace import materialize


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in the column `name`.

    For counts up to 1000, Spark applies the limit in each map task before the shuffle (a partial
    `WindowGroupLimit` in the plan), so a skewed group shuffles no more rows than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return (
        rows.withColumn(name, row_number)
        .where(col(name) <= count)
        .withColumn(name, col(name).cast("bigint"))
    )


def keep_first(
    rows: DataFrame, group_cols: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by keeping the first row of each group. Null is treated as a regular key value."""
    rank_col = unique_column_name(rows, "_place")
    return top_n_per_group(rows, group_cols, order, 1, rank_col).drop(rank_col)


def keep_last(
    rows: DataFrame, group_cols: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by keeping the last row of each group. Null is treated as a regular key value."""
    return keep_first(rows, group_cols, [desc(column) for column in order])


def with_row_number(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a consecutive 1-based row number within each group. The `group_cols` must not be null.

    Intended for a few large groups, such as trading days, each of which a window would sort in a single
    task. Rows are range-partitioned, numbered within each partition, and offset by the group's row count
    in preceding partitions. The sort runs eagerly and is materialized to the shared directory.
    """
    # Range bounds are sampled, so both uses below must read the same materialized result.
    partitioned_df = materialize(
        rows.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("_rows")
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *group_cols, "_range", (rows_before + 1 - col("_first")).alias("_shift")
        )
    )
    row_number = col("_serial") + col("_shift")
    # Safe to broadcast: the number of offsets is at most the number of groups plus partitions.
    return partitioned_df.join(broadcast(offsets_df), [*group_cols, "_range"]).select(
        *rows.columns, row_number.alias(name)
    )


def with_previous_row(
    rows: DataFrame, group_cols: Sequence[str], unique_id: str, columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `columns` from the group's preceding row in `unique_id` order, if any.

    Rows are range-partitioned into roughly equal sizes, regardless of ID distribution. Most rows find their
    predecessor in their own partition; only a group's first and last row in each need the cross-partition window.
    """
    values = struct(*columns)
    partitioned_df = rows.repartitionByRange(*group_cols, unique_id).withColumn(
        "_range", spark_partition_id()
    )
    local_window = Window.partitionBy(*group_cols, "_range").orderBy(unique_id)
    lagged_df = partitioned_df.withColumns(
        {
            "_before": lag(values).over(local_window),
            "_after": lead(unique_id).over(local_window),
        }
    )
    is_interior = col("_before").isNotNull() & col("_after").isNotNull()
    boundary_window = Window.partitionBy(
        *group_cols, when(is_interior, col("_range"))
    ).orderBy(unique_id)
    previous = coalesce("_before", lag(values).over(boundary_window))
    return lagged_df.withColumn("previous", previous).drop(
        "_range", "_before", "_after"
    )
