"""Parse export file lines into rows of named string columns.

An export starts with a variable-length preamble, and its columns can be in any order. These
functions take lines as `(file_name, line_no, line_text)`. They detect each file's layout once and
join it back to the lines, so a file never has to be collected into a single partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.text import split_fields, strip_byte_order_mark
from offblock.operators.joins import join_lookup
from offblock.schemas import EXPORT_HEADERS, NULL_MARKERS
from offblock.scratch import materialize

# A header line starts with one of the prefixes or contains the fragment.
HEADER_PREFIXES = ("Carrier Code", '"Carrier Code')
HEADER_FRAGMENT = "Carrier Code,Date"


def _strip_bom_and_cr(lines: DataFrame) -> DataFrame:
    """Strip any leading byte order mark and trailing carriage return from each line."""
    without_bom = strip_byte_order_mark(F.col("line_text"))
    return lines.withColumn("line_text", F.rtrim(without_bom, F.lit("\r")))


def _is_header(text: Column) -> Column:
    is_match = text.contains(HEADER_FRAGMENT)
    for prefix in HEADER_PREFIXES:
        is_match |= text.startswith(prefix)
    return is_match


def find_headers(lines: DataFrame) -> DataFrame:
    """Return each `file_name` with the `header_line` and `headings` of its first header, or nulls if it has none."""
    text = F.col("line_text")
    # A file's non-header lines collapse into one group, so only header text is shuffled.
    candidates = (
        _strip_bom_and_cr(lines)
        .groupBy("file_name", F.when(_is_header(text), text).alias("header"))
        .agg(F.min("line_no").alias("line_no"))
    )
    header_line = F.when(F.isnotnull("header"), F.col("line_no"))
    first_headers = candidates.groupBy("file_name").agg(
        F.min(header_line).alias("header_line"),
        F.min_by("header", header_line).alias("header"),
    )
    return first_headers.select(
        "file_name", "header_line", split_fields(F.col("header")).alias("headings")
    )


def header_positions() -> dict[str, Column]:
    """Return each export column's first position in `headings` (1-based, or 0 if absent)."""
    return {
        column: F.zeroifnull(F.array_position("headings", header)).cast("int")
        for column, header in EXPORT_HEADERS.items()
    }


def parse_export_rows(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse each non-blank line after a header into `file_name`, `line_no` and the export columns.

    Fields are mapped by header name. Missing fields and null markers become null, as does every field
    of a row with more fields than its header. Pass materialized `headers` from `find_headers` to parse
    a subset of files; any extra columns in `headers` are passed through to the output.
    """
    headers = materialize(find_headers(lines)) if headers is None else headers
    passthrough_cols = [
        name for name in headers.columns if name not in ("header_line", "headings")
    ]
    layouts = headers.select(
        *passthrough_cols,
        "header_line",
        F.array_size("headings").alias("width"),
        *(
            (position - 1).alias(column)
            for column, position in header_positions().items()
        ),
    )
    text = F.col("line_text")
    data_lines = join_lookup(
        _strip_bom_and_cr(lines), layouts, ["file_name"], spread_by=["line_no"]
    ).filter(
        (F.col("line_no") > F.col("header_line")) & (F.ltrim(text, F.lit(" \t")) != "")
    )
    tokenized = data_lines.withColumn("fields", split_fields(text))
    fields = F.when(F.array_size("fields") <= F.col("width"), F.col("fields"))
    parsed = tokenized.select(
        *passthrough_cols,
        "line_no",
        *(F.get(fields, column).alias(column) for column in EXPORT_HEADERS),
    )
    null_markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return parsed.withColumns(
        {c: F.expr(f"IF({c} IN ({null_markers}), NULL, {c})") for c in EXPORT_HEADERS}
    )
