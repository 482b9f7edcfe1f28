"""Helpers to union DataFrames, name temporary columns and avoid recomputing expensive expressions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive new columns, such as a parsed page, so that each is evaluated only once.

    With `withColumn`, the optimizer inlines the expression into every filter on the column, and
    each copy is evaluated separately. A generator acts as a barrier to that inlining.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return an unused temporary column name, appending underscores to the lowercase `name` as needed."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
