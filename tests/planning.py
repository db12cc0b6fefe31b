"""Helpers for inspecting query plans and partition skew."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from offblock.sources.store import Store

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_shuffle_input_operators(df: DataFrame) -> list[str]:
    """Return the name of the child operator of each shuffle exchange."""
    return re.findall(r"- Exchange .*\n\W*(\w+)", get_query_plan(df))


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.select("*", F.spark_partition_id().alias("task")).toArrow().to_pandas().task
    )
    return partition_ids.value_counts(normalize=True).max()


def capture_write_plans(monkeypatch, mode: str = "simple") -> list[str]:
    """Return a list that accumulates the query plan of each subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans.append(get_query_plan(writer._df, mode))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def count_rows_in_new_files(store: Store, table_name: str) -> int:
    """Count the table's rows in files added since the previous snapshot."""
    latest = store.snapshot()
    new_files = set(latest.read(table_name).inputFiles()) - set(
        store.snapshot(latest.version - 1).read(table_name).inputFiles()
    )
    return store.spark.read.parquet(*new_files).count() if new_files else 0
