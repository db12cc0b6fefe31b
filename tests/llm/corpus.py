"""Builders for small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Output and intermediate column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key row value name level position count size weight shard region label score kept ids".split(),
    *"fingerprint removed start license component_id _salt".split(),
    "odd.name",
)


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace randomly chosen words in the text with unique tokens."""
    words = text.split()
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


LONG_TEXT = random_text("long", 400_000)

EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (4, random_text("repeated", 60), "b"),
    (4, random_text("repeated", 60), "b"),
    (5, random_text("one text", 60), "b"),
    (5, random_text("another text with the same id", 60), None),
    (None, random_text("repeated", 60), "a"),
    (None, None, None),
    (-(2**63), "Ünï cödé\N{NO-BREAK SPACE}\N{PILE OF POO} 漢字 \x00", "é"),
    (2**63 - 1, LONG_TEXT, "a"),
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 2) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    records = [dict(zip(_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).coalesce(
        partitions
    )


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
