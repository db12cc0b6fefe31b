"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def concat_true_condition_names(
    conditions: dict[str, Column], separator: str = ","
) -> Column:
    """Concatenate the names of the true conditions in order; return an empty string if none are true."""
    return F.concat_ws(
        separator, *(F.when(condition, name) for name, condition in conditions.items())
    )
