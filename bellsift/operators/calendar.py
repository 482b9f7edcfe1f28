"""Date list helpers. List sizes are bounded by the number of calendar days, regardless of row count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, get, posexplode, sort_array

from bellsift.functions import ColumnOrName


def collect_distinct_dates(
    df: DataFrame, column: ColumnOrName = "run_date"
) -> list[date]:
    """Collect the distinct non-null dates in ascending order."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def sessions(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and `run_date`, with its `session_no`, `previous_date` and `next_date`.

    Only dates present in the data count as sessions, so weekends and holidays leave no gaps.
    """
    calendars_df = df.groupBy(*group_cols).agg(
        sort_array(collect_set("run_date")).alias("days")
    )
    return calendars_df.select(
        "*", posexplode("days").alias("session_no", "run_date")
    ).select(
        *group_cols,
        "run_date",
        "session_no",
        get("days", col("session_no") - 1).alias("previous_date"),
        get("days", col("session_no") + 1).alias("next_date"),
    )
