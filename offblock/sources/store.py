"""A versioned store of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place leaves readers with a partial table if the job fails. Here every write
goes to a new folder, and a job commits by publishing a small manifest that lists the current folders
and files. Nothing is overwritten or deleted, so earlier versions stay readable until an
administrator cleans up their files. A store supports one writer at a time.
"""

import json
import math
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from os import PathLike, fspath
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.concurrency import run_concurrently
from offblock.errors import ConcurrentUpdateError
from offblock.filesystem import FileSystem
from offblock.scratch import scratch_path, scratch_scope

# DataFrames with this integer column are partitioned by it on write.
PARTITION_COLUMN = "part"

# In a two-table write, the struct column that holds a side table row. It is null for main table rows.
SET_ASIDE = "set_aside"

# Approximate maximum number of rows per sort task. This many flights take about 350 MB.
ROWS_PER_SORT = 1_000_000

_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
# The number of small files a task reads under Spark's defaults.
_FILES_PER_SCAN = 32
_WRITE_FOLDER_PATTERN = r"[^/]+/v\d+-[0-9a-f]{12}"


class Snapshot:
    """The tables of a store as of one version. A table's `entries` are folders and files, relative to the store root."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, manifest: dict
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        self._notes: dict[str, int | str] = manifest["notes"]
        self._schemas: dict[str, dict] = manifest["schemas"]
        self._entries: dict[str, list[str]] = manifest["folders"]

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def names(self) -> list[str]:
        return sorted(self._entries)

    def note(self, key: str) -> int | str | None:
        """Return the metadata a job recorded about a table or its own progress, or None."""
        return self._notes.get(key)

    def entries(
        self, name: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's folders and files in write order, optionally limited to `partitions`."""
        if name not in self:
            raise KeyError(f"no table {name} in version {self.version} of {self.root}")
        return [
            entry
            for entry in self._entries[name]
            if partitions is None or _parse_partition(entry) in partitions
        ]

    def paths(self, name: str, partitions: Collection[int] | None = None) -> list[str]:
        return [f"{self.root}/{entry}" for entry in self.entries(name, partitions)]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table. With `partitions`, all other partitions are pruned before file listing."""
        return self.read_entries(name, self.entries(name, partitions))

    def read_entries(self, name: str, entries: Collection[str]) -> DataFrame:
        """Read the given folders or files of a table."""
        reader = self.spark.read.schema(StructType.fromJson(self._schemas[name]))
        df = reader.parquet(*(f"{self.root}/{entry}" for entry in entries))
        return df.select(f"{SET_ASIDE}.*") if self._is_set_aside(name) else df

    def create_views(self) -> None:
        """Register each Parquet table as a temporary view of the same name. Filters on `part` prune partitions."""
        for name, schema in self._schemas.items():
            if any(f"/{PARTITION_COLUMN}=" in entry for entry in self._entries[name]):
                reader = self.spark.read.options(
                    basePath=f"{self.root}/{name}", ignoreInvalidPartitionPaths=True
                )
                df = reader.schema(
                    StructType.fromJson(schema).add(PARTITION_COLUMN, "long")
                ).parquet(*self.paths(name))
            else:
                df = self.read(name)
            df.createOrReplaceTempView(name)

    def _is_set_aside(self, name: str) -> bool:
        return name in self._schemas and StructType.fromJson(
            self._schemas[name]
        ).names == [SET_ASIDE]


class Transaction(Snapshot):
    """The next version of a store. It reads its own writes, which other readers see only after commit.

    Writes do not repartition, so apply `range_partition_and_sort` first to get fewer files with narrow key ranges.
    """

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table."""
        self._list(name, self._write(name, df))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed."""
        self.exchange(name, [], df)

    def exchange(
        self,
        name: str,
        stale: Collection[str],
        df: DataFrame,
        rows_per_file: int | None = None,
    ) -> None:
        """Replace a table's `stale` entries, or individual files within them, with `df`. The rest is unchanged."""
        if self._is_set_aside(name):
            df = df.select(F.struct("*").alias(SET_ASIDE))
        stale, existing = set(stale), []
        stale_parents = set(map(dirname, stale))
        for entry in self._entries.get(name, []):
            existing += self._children(entry) if entry in stale_parents else [entry]
        if unknown := stale.difference(existing):
            raise ValueError(f"{name} does not hold {sorted(unknown)}")
        self._list(
            name,
            [entry for entry in existing if entry not in stale]
            + self._write(name, df, rows_per_file),
        )

    def replace_split(
        self,
        name: str,
        columns: Sequence[str],
        side_table: str,
        df: DataFrame,
        append: bool = False,
    ) -> DataFrame:
        """Write two tables in one pass: non-null `SET_ASIDE` structs to `side_table`, and all other rows to `name`.

        The main table exposes only `columns`. Returns all written rows with all their columns.
        """
        folder = self._new_folder(name)
        flag_column = f"is_{SET_ASIDE}"
        df.withColumn(flag_column, F.isnotnull(SET_ASIDE)).write.partitionBy(
            flag_column
        ).parquet(f"{self.root}/{folder}")
        partition_entries = self._children(folder)
        for table, table_columns, flag in (name, columns, "false"), (
            side_table,
            [SET_ASIDE],
            "true",
        ):
            self._schemas[table] = StructType(
                [df.schema[column] for column in table_columns]
            ).jsonValue()
            existing = self._entries.get(table, []) if append else []
            self._list(
                table,
                existing
                + [entry for entry in partition_entries if entry.endswith(flag)],
            )
        return self.spark.read.schema(df.schema).parquet(
            *(f"{self.root}/{entry}" for entry in partition_entries)
        )

    def replace_files(self, name: str, write: Callable[[str], None]) -> str:
        """Replace a non-Parquet output by calling `write` with a new folder path. Return that path."""
        folder = self._new_folder(name)
        write(f"{self.root}/{folder}")
        self._list(name, [folder])
        return f"{self.root}/{folder}"

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def unlist(self, name: str) -> None:
        """Drop a table from this version, if it exists, without deleting its files."""
        for section in self._entries, self._schemas, self._notes:
            section.pop(name, None)

    def set_note(self, key: str, value: int | str) -> None:
        """Set a metadata value to commit with this version. A table's note is cleared when the table changes."""
        self._notes[key] = value

    def _list(self, name: str, entries: list[str]) -> None:
        self._entries[name] = entries
        self._notes.pop(name, None)

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self.version:06d}-{uuid4().hex[:12]}"

    def _children(self, folder: str) -> list[str]:
        return _children(FileSystem(self.spark, self.root), self.root, folder)

    def _write(
        self, name: str, df: DataFrame, rows_per_file: int | None = None
    ) -> list[str]:
        folder = self._new_folder(name)
        is_partitioned = PARTITION_COLUMN in df.columns
        writer = (
            df.write.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else df.write
        )
        (writer.partitionBy(PARTITION_COLUMN) if is_partitioned else writer).parquet(
            f"{self.root}/{folder}"
        )
        self._schemas[name] = df.drop(PARTITION_COLUMN).schema.jsonValue()
        return self._children(folder) if is_partitioned or rows_per_file else [folder]


class Store:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | PathLike) -> None:
        self.spark = spark
        self.root = fspath(root).rstrip("/")
        self._files = FileSystem(spark, fspath(root))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent view of all tables as of `version`, which defaults to the latest."""
        version = self._latest_version() if version is None else version
        return Snapshot(self.spark, self.root, version, self._listing(version))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits. Nothing is committed if the block raises.

        DataFrames materialized inside the block are deleted on exit, so read results back from the store.
        """
        version = self._latest_version() + 1
        manifest = self._listing(version - 1)
        with scratch_scope():
            yield Transaction(self.spark, self.root, version, manifest)
        if not self._files.publish_text(
            self._listing_path(version), json.dumps(manifest)
        ):
            raise ConcurrentUpdateError(
                f"version {version} of {self.root} already exists"
            )

    def unused_paths(self, versions_kept: int = 1) -> Iterator[str]:
        """Yield paths unreferenced by the latest `versions_kept` versions, except any a running job may be writing."""
        if versions_kept < 1:
            raise ValueError("the latest version is always kept")
        latest = self._latest_version()
        manifests = map(
            self._listing, range(max(latest - versions_kept, 0) + 1, latest + 1)
        )
        referenced = {
            entry
            for manifest in manifests
            for entries in manifest["folders"].values()
            for entry in entries
        }
        ancestor_folders = {
            *map(dirname, referenced),
            *map(dirname, map(dirname, referenced)),
        }

        def find_unused(entry: str) -> Iterator[str]:
            if entry in ancestor_folders and entry not in referenced:
                for child in _children(self._files, self.root, entry):
                    yield from find_unused(child)
            elif entry not in referenced:
                yield f"{self.root}/{entry}"

        for table in self._files.names_in(self.root) if latest else []:
            for folder in _children(self._files, self.root, table):
                if (
                    re.fullmatch(_WRITE_FOLDER_PATTERN, folder)
                    and int(re.search(r"/v(\d+)", folder)[1]) <= latest
                ):
                    yield from find_unused(folder)

    def _listing_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:06d}.json"

    def _listing(self, version: int) -> dict:
        if version == 0:
            return {"notes": {}, "schemas": {}, "folders": {}}
        return json.loads(self._files.read_text(self._listing_path(version)))

    def _latest_version(self) -> int:
        # Versions are consecutive from 1, so an exponential search avoids listing all of them.
        version, step = 0, 1
        while step:
            if self._files.exists(self._listing_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def open_store(spark: SparkSession, root: str | None = None) -> Store:
    """Open the store at `root`, or by default a new temporary store that lasts as long as the application."""
    return Store(spark, root or scratch_path(spark, "store"))


def range_partition_and_sort(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Range-partition rows evenly and sort them, so that each file covers a narrow key range for data skipping.

    Triggers a count. Large inputs get an explicit partition count, above `spark.sql.shuffle.partitions`
    if needed, because Spark otherwise coalesces partitions by compressed size regardless of row count.
    """
    spark = df.sparkSession
    num_tasks = estimate_sort_partitions(df)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_large = num_tasks > min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )
    partitioned = (
        df.repartitionByRange(max(num_tasks, shuffle_partitions), *sort_keys)
        if is_large
        else df.repartitionByRange(*sort_keys)
    )
    return partitioned.sortWithinPartitions(*sort_keys)


@contextmanager
def sortable_scans(stored: DataFrame) -> Iterator[None]:
    """Limit scan partition size for writes in the block, so that each task can sort its partition of `stored`.

    Spark sizes scan partitions by compressed bytes, and sorted files decompress to about 50 times that.
    Partitions are sized for half of `ROWS_PER_SORT` at the densest file's bytes per row, leaving memory for
    a broadcast table. Only a single row group can exceed this, and one task has already sorted it before.
    """
    spark = stored.sparkSession
    file_stats = (
        stored.select("_metadata.file_path", "_metadata.file_size")
        .groupBy("file_path", "file_size")
        .count()
    )
    row_count, bytes_per_row = file_stats.agg(
        F.sum("count"), F.min(F.col("file_size") / F.col("count"))
    ).first()
    if (row_count or 0) <= ROWS_PER_SORT // 2:
        yield
        return
    sql_conf = spark._jsparkSession.sessionState().conf()
    partition_bytes = min(
        math.ceil(bytes_per_row * ROWS_PER_SORT / 2), sql_conf.filesMaxPartitionBytes()
    )
    open_cost = min(partition_bytes // _FILES_PER_SCAN, sql_conf.filesOpenCostInBytes())
    previous_conf = {
        setting: spark.conf.get(setting, None)
        for setting in (_SCAN_BYTES_SETTING, _OPEN_COST_SETTING)
    }
    spark.conf.set(_SCAN_BYTES_SETTING, partition_bytes)
    spark.conf.set(_OPEN_COST_SETTING, open_cost)
    try:
        yield
    finally:
        for setting, value in previous_conf.items():
            if value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, value)


def estimate_sort_partitions(df: DataFrame) -> int:
    """Count the rows and return the number of partitions needed to sort them."""
    return -(-df.count() // ROWS_PER_SORT)


def source_file() -> Column:
    """Return each row's file path as `Transaction.exchange` expects it. Requires a direct scan of a stored table."""
    return F.regexp_extract(
        "_metadata.file_path", f".*/({_WRITE_FOLDER_PATTERN}/.*)", 1
    ).alias("source_file")


def _children(fs: FileSystem, root: str, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in sorted(fs.names_in(f"{root}/{folder}"))
        if name[0] not in "._"
    ]


def _parse_partition(entry: str) -> int:
    if not (match := re.search(rf"/{PARTITION_COLUMN}=(-?\d+)", entry)):
        raise ValueError(f"{entry} belongs to a table without partitions")
    return int(match[1])
