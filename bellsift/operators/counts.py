"""Daily row counts for each stage of a job."""

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    from_json,
    inline,
    lit,
    to_json,
    when,
)

from bellsift.operators.frames import union_by_name
from bellsift.runtime.workspace import materialize

# A frequent-items sketch is exact as long as all distinct items fit. This capacity covers 270 years of dates.
_MAX_DATES = 100_000


def count_by_stage(rows: DataFrame, **stages: Column | bool) -> DataFrame:
    """Count the rows matching each stage condition per `run_date`, in a single pass."""
    return rows.groupBy("run_date").agg(
        *(count_if(lit(condition)).alias(stage) for stage, condition in stages.items())
    )


def stage_counts(*count_dfs: DataFrame) -> DataFrame:
    """Unpivot counts to `run_date`, `stage` and `row_count`. Stages missing for a date are filled with 0."""
    wide_df = union_by_name(count_dfs)
    stages = [column for column in wide_df.columns if column != "run_date"]
    grouped = wide_df.unpivot("run_date", stages, "stage", "row_count").groupBy(
        "run_date", "stage"
    )
    return grouped.agg(coalesce(F.sum("row_count"), lit(0)).alias("row_count"))


class ObservedStageCounts:
    """Collects stage counts as observed metrics during a job's writes, avoiding an extra pass.

    Spark deduplicates metrics from retried tasks only in a job's final stage, so observe rows after the last shuffle.
    """

    def __init__(self) -> None:
        self._observations: list[Observation] = []

    def watch(self, rows: DataFrame, **stages: Column | bool) -> DataFrame:
        """Attach an observation that counts the rows matching each condition per `run_date` on the first action."""

        def count_by_date(condition: Column | bool) -> Column:
            matched_date = when(lit(condition), col("run_date"))
            capacity = lit(_MAX_DATES)
            return to_json(
                call_function("approx_top_k", matched_date, capacity, capacity)
            )

        observation = Observation()
        self._observations.append(observation)
        return rows.observe(
            observation,
            *(
                count_by_date(condition).alias(stage)
                for stage, condition in stages.items()
            ),
        )

    def store(self, rows: DataFrame, **stages: Column | bool) -> DataFrame:
        """Materialize the rows and record their stage counts in the same pass."""
        return materialize(self.watch(rows, **stages))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the counts in the `stage_counts` format. Blocks until all observations have completed."""
        counts_by_stage = {
            stage: {
                entry["item"]: entry["count"]
                for entry in json.loads(counts_json)
                if entry.get("item")
            }
            for observation in self._observations
            for stage, counts_json in observation.get.items()
        }
        rows = [
            {"run_date": run_date, "stage": stage, "row_count": counts.get(run_date, 0)}
            for run_date in set().union(*counts_by_stage.values())
            for stage, counts in counts_by_stage.items()
        ]
        schema = "array<struct<run_date: date, stage: string, row_count: bigint>>"
        return spark.range(1, numPartitions=1).select(
            inline(from_json(lit(json.dumps(rows)), schema))
        )
