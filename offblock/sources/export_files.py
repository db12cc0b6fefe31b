"""Read export files from a landing folder as numbered lines of text.

Spark's CSV reader cannot skip a preamble of unknown length, and its text reader does not number
lines. These readers return `(file_name, line_no, line_text)` for `operators.exports` to parse.
"""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.filesystem import FileSystem
from offblock.functions.text import strip_byte_order_mark
from offblock.operators.joins import join_lookup
from offblock.scratch import materialize
from offblock.sources.tables import FILES_PER_BATCH, file_stream_reader, literal_table

# Files up to this size, a fraction of one input split, are read whole.
WHOLE_FILE_BYTES = 16 * 2**20

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _file_name() -> Column:
    """Return the decoded file name. Spark reports it percent-encoded, with + as a literal rather than a space."""
    encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")


def _with_split_offsets(text_df: DataFrame) -> DataFrame:
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return text_df.select(_file_name(), split_start, F.col("value").alias("line_text"))


def has_readable_name(file_name: Column) -> Column:
    """Check that a file name has no colon. Hadoop parses one as a URI scheme delimiter and cannot open the file."""
    return ~file_name.contains(":")


def list_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """List each `file_name` from Spark's file index, because a scan would miss empty files."""
    input_files = spark.read.format("binaryFile").load(folder)._jdf.inputFiles()
    # `DataFrame.inputFiles` would call into the JVM several times for each file.
    joined_urls = spark._jvm.scala.Predef.genericWrapArray(input_files).mkString("\n")
    urls = filter(None, joined_urls.split("\n"))
    return literal_table(
        spark, [(unquote(url.rpartition("/")[2]),) for url in urls], "file_name string"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's `file_name`, `size_bytes` and `modified_at` (null for empty files) without opening it."""
    file_metadata = (
        spark.read.format("binaryFile")
        .load(folder)
        .select(_file_name(), "length", "modificationTime")
    )
    return (
        list_file_names(spark, folder)
        .join(file_metadata, "file_name", "left")
        .select(
            "file_name",
            F.zeroifnull("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )


def read_lines(
    spark: SparkSession,
    folder: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    skipping: Collection[str] = (),
) -> DataFrame:
    """Read a folder's files as numbered lines. Files in `skipping` or with unreadable names are not opened.

    Lines of small files are numbered as they are read. Larger files are read in parallel splits and
    numbered afterwards, so there is no file size limit. Byte order marks are stripped.
    """
    should_read = has_readable_name(_file_name()) & ~_file_name().isin(*skipping)
    is_small = F.col("_metadata.file_size") <= whole_file_bytes
    small_files = spark.read.text(folder, wholetext=True).filter(should_read & is_small)
    line_arrays = small_files.select(
        _file_name(),
        F.split(strip_byte_order_mark(F.col("value")), "\n").alias("pieces"),
    )
    trailing_empty_count = (F.element_at("pieces", -1) == "").cast("int")
    lines = F.slice("pieces", 1, F.array_size("pieces") - trailing_empty_count)
    small_file_lines = line_arrays.select(
        "file_name", F.posexplode(lines).alias("line_no", "line_text")
    )
    small_file_lines = small_file_lines.withColumn(
        "line_no", F.col("line_no").cast("long")
    )

    large_file_lines = _with_split_offsets(
        spark.read.text(folder, lineSep="\n").filter(should_read & ~is_small)
    )
    return (
        small_file_lines
        if large_file_lines.isEmpty()
        else small_file_lines.unionByName(number_lines(large_file_lines))
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of arriving files, each file within one micro-batch. Pass each batch to `number_lines`.

    Files in subfolders, such as an archive of processed files, are not read. A file with an
    unreadable name is not opened either, but produces one row with a null `line_text`.
    """
    top_level_path = F.concat(
        F.lit(f"{FileSystem(spark, folder).url_path(folder)}/"),
        F.col("_metadata.file_name"),
    )
    is_top_level = F.col("_metadata.file_path").endswith(top_level_path)
    is_readable = has_readable_name(_file_name())
    lines = (
        file_stream_reader(spark, files_per_batch)
        .text(folder, lineSep="\n")
        .filter(is_top_level & is_readable)
    )
    files = file_stream_reader(spark, files_per_batch).load(
        folder, "binaryFile", _LISTING_SCHEMA
    )
    unreadable_files = files.filter(is_top_level & ~is_readable).withColumn(
        "value", F.lit(None).cast("string")
    )
    return _with_split_offsets(lines).union(_with_split_offsets(unreadable_files))


def number_lines(split_lines: DataFrame, even_out: bool = False) -> DataFrame:
    """Assign per-file line numbers. The input must come directly from a text scan and include `split_start`.

    A task reads a split's lines in order, so its consecutive ids only need an offset for the lines in
    the file's earlier splits. The ids are materialized because another scan might split differently.
    `even_out` repartitions the lines evenly, to avoid skew when file sizes vary widely.
    """
    split_key = ["file_name", "split_start"]
    indexed_lines = split_lines.withColumn(
        "read_order", F.monotonically_increasing_id()
    )
    indexed_lines = materialize(
        indexed_lines.repartition("read_order") if even_out else indexed_lines
    )
    split_stats = indexed_lines.groupBy(*split_key).agg(
        F.count("*").alias("lines"),
        F.min("read_order").alias("first"),
        F.max("read_order").alias("last"),
    )
    line_count = F.col("lines")
    first_id = F.col("first")
    lines_before = (
        F.sum(line_count).over(Window.partitionBy("file_name").orderBy("split_start"))
        - line_count
    )
    duplicate_read_error = F.raise_error(
        F.concat("file_name", F.lit(" was read more than once"))
    )
    offset = F.when(
        F.col("last") - first_id < line_count, lines_before - first_id
    ).otherwise(duplicate_read_error)
    offsets = materialize(split_stats.select(*split_key, offset.alias("shift")))
    return join_lookup(
        indexed_lines, offsets, split_key, spread_by=["read_order"]
    ).select(
        "file_name",
        (F.col("read_order") + F.col("shift")).alias("line_no"),
        "line_text",
    )
