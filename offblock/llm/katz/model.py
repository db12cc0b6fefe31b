"""Storage for the Katz backoff model (Katz, 1987).

The probability of a word w given the context h is

    discount(count(h w)) * count(h w) / total(h)       if the model has the n-gram h w,
    backoff(h) * P(w | h without its oldest word)      otherwise,

where the backoff weight of h normalizes its probabilities to sum to 1, and is 1 if h is not in the model.
The probability mass discounted from unigrams is divided equally among unseen words.

A model is a directory of Parquet tables, partitioned by n-gram order. Column `w0` is the
predicted word, `w1` the preceding word, and so on.

    grams/order=k      w0 ... w(k-1), count
    contexts/order=k   w1 ... w(k-1), total, backoff
    frequent           word, count
    summary.json       written last

For order 2 and above, tables are also partitioned by pass, and n-grams are stored in single-shard
bundles that can be shuffled without deserializing them. `KatzModel.read` expands them into rows.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.filesystem import FileSystem
from offblock.llm.katz.passes import PASS, Pass
from offblock.llm.support import bundles
from offblock.llm.support.tasks import map_partitions

# `frequencies` maps each count to the number of n-grams in the bundle with that count.
BUNDLES_SCHEMA = f"shard int, bundle binary, frequencies map<long, long>, {PASS} int"
NGRAMS_PER_BUNDLE = 2**14
_MAX_BUFFERED_BUNDLES = 32


@dataclass(frozen=True)
class ModelSummary:
    """Model statistics. `discounts[k - 1][c]` applies to k-grams seen c times; the last entry covers higher counts."""

    order: int
    tokens: int
    distinct_tokens: int
    word_total: int
    unseen_words: int
    unseen_probability: float
    discounts: list[list[float]]
    passes: int
    shards_per_pass: int


@dataclass(frozen=True)
class KatzModel:
    """Reader and writer for a model stored in a directory."""

    spark: SparkSession
    folder: str

    def summary(self) -> ModelSummary:
        return ModelSummary(
            **json.loads(
                FileSystem(self.spark, self.folder).read_text(
                    f"{self.folder}/summary.json"
                )
            )
        )

    def publish(self, summary: ModelSummary) -> None:
        FileSystem(self.spark, self.folder).publish_text(
            f"{self.folder}/summary.json", json.dumps(asdict(summary))
        )

    def read(self, table: str, order: int | None = None) -> DataFrame:
        stored = self.stored(table, order)
        return explode_ngrams(stored, order) if "bundle" in stored.columns else stored

    def stored(
        self, table: str, order: int | None = None, current_pass: Pass | None = None
    ) -> DataFrame:
        """Read a table in its storage format. If a pass is given, the partitions of other passes are pruned."""
        if order in (None, 1):
            return self.spark.read.parquet(self._path(table, order))
        schema = (
            BUNDLES_SCHEMA
            if table == "grams"
            else f"{contexts_schema(order)}, {PASS} int"
        )
        df = self.spark.read.schema(schema).parquet(self._path(table, order))
        return (
            df.filter(F.col(PASS) == current_pass.number) if current_pass else df
        ).drop(PASS)

    def write(self, df: DataFrame, table: str, order: int | None = None) -> DataFrame:
        """Write a table, which must not already exist, and return it read back from storage."""
        writer = df.write.partitionBy(PASS) if PASS in df.columns else df.write
        writer.parquet(self._path(table, order), compression="zstd")
        return self.spark.read.schema(df.schema).parquet(self._path(table, order))

    def append(self, df: DataFrame, table: str, order: int, current_pass: Pass) -> None:
        """Write one pass as a new partition of a table, creating the table if needed."""
        df.write.parquet(
            f"{self._path(table, order)}/{PASS}={current_pass.number}",
            compression="zstd",
        )

    def _path(self, table: str, order: int | None) -> str:
        return (
            f"{self.folder}/{table}"
            if order is None
            else f"{self.folder}/{table}/order={order}"
        )


def word_columns(order: int) -> list[str]:
    return [f"w{offset}" for offset in range(order)]


def contexts_schema(order: int) -> str:
    return ", ".join(
        [
            *(f"{name} long" for name in word_columns(order)[1:]),
            "total long",
            "backoff double",
        ]
    )


def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize stored bundles into words and counts, a bounded number of bundles at a time."""
    return map(
        bundles.unbundle,
        batched(
            (row for batch in batches for row in batch.to_pylist()),
            _MAX_BUFFERED_BUNDLES,
        ),
    )


def explode_ngrams(stored: DataFrame, order: int) -> DataFrame:
    """Expand stored bundles into one row per n-gram."""
    schema = ", ".join(f"{name} long" for name in [*word_columns(order), "count"])
    return map_partitions(stored.select("bundle"), opened, schema)


def discount_counts(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return counts * np.take(discounts, counts, mode="clip")


def discount_count_column(count: Column, discounts: list[float]) -> Column:
    return (
        count * F.lit(discounts)[F.least(count, F.lit(len(discounts) - 1)).cast("int")]
    )
