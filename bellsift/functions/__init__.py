"""Column expressions that use only built-in Spark functions and run entirely in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, since a chain of thousands would overflow Spark's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it for every element of an array."""
    return transform(array(value), lambda x: func(x))[0]
