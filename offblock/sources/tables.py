"""Readers for input tables at `<data_dir>/<name>.parquet`, each a single file or a folder of files."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from offblock.functions.dates import DEFAULT_CALENDAR, Calendar
from offblock.schemas import DIM_DATE, TABLE_SCHEMAS, WAREHOUSE_TABLES
from offblock.sources.store import Snapshot, Store

FILES_PER_BATCH = 10_000

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read input tables with their declared schemas, in the order given.

    If `data_dir` is a store, read the equivalent warehouse tables from a single snapshot.
    """
    snapshot = Store(spark, data_dir).snapshot()
    if snapshot.version:
        return [
            snapshot.read(WAREHOUSE_TABLES.get(name, name)).select(
                TABLE_SCHEMAS[name].names
            )
            for name in names
        ]
    return [read_parquet(spark, f"{data_dir}/{name}.parquet", name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return read_tables(spark, data_dir, name)[0]


def read_calendar(spark: SparkSession, data_dir: str) -> Calendar:
    """Return the warehouse's calendar, or the default calendar if `data_dir` has no date dimension."""
    snapshot = Store(spark, data_dir).snapshot()
    return read_stored_calendar(snapshot) if DIM_DATE in snapshot else DEFAULT_CALENDAR


def read_star(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame, Calendar]:
    """Read the star schema: flights, carriers, airports and the calendar."""
    return *read_tables(
        spark, data_dir, "flights", "carriers", "airports"
    ), read_calendar(spark, data_dir)


def read_stored_calendar(warehouse: Snapshot) -> Calendar:
    """Return the calendar spanning the date range of the stored date dimension."""
    return Calendar(
        *warehouse.read(DIM_DATE).agg(F.min("date_key"), F.max("date_key")).first()
    )


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the schema of the named input table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that reads each new file once. Limits file listing parallelism unless already set."""
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is None:
        # By default each file in a batch gets its own listing task, which costs more than reading a small file.
        spark.conf.set(
            _LISTING_TASKS_SETTING, 2 * spark.sparkContext.defaultParallelism
        )
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        # By default, files over a week older than the newest file would be ignored.
        maxFileAge="36500d",
        # Without this, a file name containing [ or { makes Spark read the rest of its batch twice.
        recursiveFileLookup=True,
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and new files."""
    if Store(spark, data_dir).snapshot().version:
        raise ValueError(
            f"{data_dir} is a store, whose files are replaced; a stream needs a folder that files land in"
        )
    # The batch reader fails if the table is missing, whereas a glob would silently match nothing.
    schema = read_parquet(spark, f"{data_dir}/{name}.parquet", name).schema
    # The file source accepts a folder or a glob, and only a glob can also match a single file.
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the plan, so that reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
