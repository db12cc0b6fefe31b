"""Helpers for running vectorized code in Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import offblock
from offblock.filesystem import FileSystem
from offblock.scratch import get_checkpoint_dir

# Vectorized code needs tens of bytes of memory per byte of input text.
SLICE_BYTES = 2 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

type Columns = Sequence[pa.Array | np.ndarray | list]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_library_lock = Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain columns in schema order."""
    spark = df.sparkSession
    _distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        # By default a task holds several copies of a 64 MB batch, all outside the Spark-managed heap.
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(
                    list(map(_as_arrow, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    return df.mapInArrow(process_batches, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each slice of a DataFrame with a `text` column. It may return any number of rows."""
    return map_partitions(df, lambda batches: map(func, slices(batches)), schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the `keep` columns plus the `added_ddl` columns computed from `text`. Null text is treated as empty."""
    return map_column(docs, F.coalesce("text", F.lit("")), func, added_ddl, keep)


def map_column(
    df: DataFrame,
    source_col: Column,
    func: Callable[[pa.Array], Columns],
    added_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the `keep` columns plus the `added_ddl` columns computed from a non-null string or array column."""
    fields = StructType.fromDDL(added_ddl)
    keep = [name for name in keep if name.lower() not in fields.names]
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`").alias(f"kept_{n}")
        for n, name in enumerate(keep)
    ]
    input_df = df.select(*passthrough_cols, source_col.alias("source"))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [*batch.columns[:-1], *func(batch["source"])]
            for batch in slices(batches, "source")
        )

    return map_partitions(
        input_df, process_batches, StructType([*input_df.schema.fields[:-1], *fields])
    ).toDF(*keep, *fields.names)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `SLICE_BYTES`, measured on a string or integer array column."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.multiply(values.value_lengths(), 4)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, stop in split_by_size(sizes.to_numpy(), SLICE_BYTES):
            yield batch[start:stop]


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into (start, stop) ranges of about `target_size` in total. A range's last item may overshoot."""
    return iter_equal_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // target_size)


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) indices of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer column so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        group_ids = batch[column].to_numpy()
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start or (
            pending and pending[0][column][0].as_py() != group_ids[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _as_arrow(column: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)


def _distribute_library(spark: SparkSession) -> None:
    """Ship the package to the executors once, unless it was imported from an archive they already have."""
    package_dir = Path(offblock.__file__).parent
    with _library_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        checkpoint_dir = get_checkpoint_dir(spark)
        fs = FileSystem(spark, checkpoint_dir)
        path = f"{fs.make_temporary_folder(checkpoint_dir).location}/offblock-{uuid4().hex}.zip"
        fs.write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.url(path))
        _contexts_with_library.add(spark.sparkContext)
