"""Small general-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    get,
    lit,
    nullif,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_non_empty(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Return whether every given string is non-null and non-empty. The result is never null."""
    column = as_column(first)
    non_empty = column.isNotNull() & (column != "")
    return non_empty & is_non_empty(*others) if others else non_empty


def empty_as_null(value: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(value, lit(""))


def first_label(labels: ColumnOrName) -> Column:
    """Return the first element of a prediction array, or null if the array is null or empty."""
    return get(labels, 0)


def argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum in an array."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute an expensive expression.

    Catalyst pushes a filter below a projection by inlining the projected expression, but stops at a
    generator. The result must be selected as a top-level column.
    """
    return explode(array(value))
