"""Reshape columns into rows in a single pass over the input."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_records(records: Iterable[dict[str, Column | str | int]]) -> Column:
    """Return a `select` expression that emits one row per record. Non-Column values are treated as literals.

    Unlike `unpivot`, this supports multiple value columns with arbitrary names.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
