"""String expressions for trimming, matching and padding, and for splitting and quoting CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.functions.columns import as_column

ASCII_WHITESPACE = " \t\n\v\f\r"

# Matches a comma followed by a quoted or unquoted field.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def strip_byte_order_mark(text: Column) -> Column:
    has_bom = text.startswith("\N{BYTE ORDER MARK}")
    return F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's `trim` only removes spaces."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this rejects a trailing line break."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def pad_two_digits(number: Column) -> Column:
    """Zero-pad an hour or month to two digits so that the string sorts in numeric order."""
    return F.lpad(number.cast("string"), 2, "0")


def _unquote(field: Column) -> Column:
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV record into a variable-length array of unquoted, untrimmed fields.

    `from_csv` needs a fixed schema and cannot distinguish missing fields from empty ones. Nearly
    all records have no quotes and use a plain split.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def quote_field(text: Column | str) -> Column:
    """Format a string as a CSV field, quoting it only if it contains a comma, quote or line break."""
    text, quote = as_column(text), F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
