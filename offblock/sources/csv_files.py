"""CSV readers and writers for load files, samples and manually maintained lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# About 25 MB per file, so that files can be loaded in parallel and each fits in a task's memory.
RECORDS_PER_FILE = 250_000

# Matches one record: the text up to the next unquoted line feed.
_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'

# Escape quotes by doubling them, and disable the whitespace trimming that Spark's writer does by default.
_CSV_WITH_HEADER_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_records(records: DataFrame, folder: str) -> None:
    """Write a column of serialized CSV records as UTF-8 files with LF endings and no header."""
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        folder, lineSep="\n"
    )


def read_records(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Read each record in a folder of headerless CSV files as `line_text`, including empty lines.

    With `multiline`, quoted fields may contain line feeds. Each file is then read whole, which
    is safe for the size-limited files from `write_records`.
    """
    if not multiline:
        return spark.read.text(folder, lineSep="\n").toDF("line_text")
    text = F.col("value")
    terminated_text = F.when(text.endswith("\n"), text).otherwise(
        F.concat(text, F.lit("\n"))
    )
    records = F.explode(F.regexp_extract_all(terminated_text, F.lit(_RECORD_PATTERN)))
    return spark.read.text(folder, wholetext=True).select(records.alias("line_text"))


def write_csv_with_header(df: DataFrame, folder: str) -> None:
    """Write CSV with a header, preserving whitespace in values."""
    df.write.options(**_CSV_WITH_HEADER_OPTIONS).csv(folder, lineSep="\n")


def read_csv_with_header(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read CSV with a header, failing if the header or a value does not match the schema."""
    reader = spark.read.options(
        **_CSV_WITH_HEADER_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema)
