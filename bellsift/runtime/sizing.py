"""Choose an execution strategy based on input size."""

from pyspark.sql import DataFrame

SMALL_INPUT_SETTING = "spark.bellsift.smallInputBytes"
SMALL_INPUT_DEFAULT = 8 * 1024 * 1024


def is_small_input(df: DataFrame, num_tasks: int = 1) -> bool:
    """Return whether the total source size is below the small-input threshold multiplied by `num_tasks`.

    Does not trigger a Spark job. Sums the source sizes instead of relying on the optimizer's output
    size estimate. A source of unknown size is treated as large.
    """
    threshold_bytes = num_tasks * int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_DEFAULT))
    )
    return get_input_size_bytes(df) < threshold_bytes


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's source files."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def repartition_for_parsing(pages: DataFrame) -> DataFrame:
    """Repartition a small batch input so that parsing uses all cores. Large inputs are not shuffled."""
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(parallelism, "page_id")
        if not pages.isStreaming and is_small_input(pages, parallelism)
        else pages
    )


def rebalance_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Cluster rows by output partition so that each is written as a few well-sized files.

    Adaptive query execution splits large partitions across tasks as needed. Small inputs are repartitioned
    explicitly, since it would coalesce them into a single task that writes every file sequentially.
    """
    if is_small_input(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_column
        )
    return df.hint("rebalance", partition_column)
