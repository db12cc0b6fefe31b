"""Tokenise a corpus into a directory of token files, and read it back.

Each task streams a range of document ids into files whose names include the task attempt id. The
manifest is the source of truth, and Spark commits it from successful attempts only. A lost executor
can therefore leave an orphan file behind, but cannot corrupt the corpus.
"""

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offblock.filesystem import FileSystem
from offblock.llm.support.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    slices,
    split_by_size,
)
from offblock.llm.support.words import as_strings
from offblock.llm.tokens.file_format import TokenFile, TokenFileWriter
from offblock.llm.tokens.pfor import PERCENTILE
from offblock.llm.tokens.word_cache import WordCache, build_id_lists
from offblock.scratch import release_shuffle_files

TOKENS_PER_FILE = 2**27

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | PathLike,
    end_id: int,
    percentile: float = PERCENTILE,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenise each text in full, append `end_id`, and write the ids to a new directory in `doc_id` order.

    `tokenizer_file` is a JSON file from the tokenizers library and is only needed on the driver. No
    special tokens are added, and any that appear in a text are encoded as plain text. Files roll over
    once they reach `file_tokens` tokens. Executors must be able to access `output_dir` through
    pyarrow: a shared mount, HDFS, S3 or GCS.

    A null or empty text produces only `end_id`. Null document ids sort first, duplicate rows are
    kept, and different texts with the same id are ordered deterministically. Empty input produces an
    empty manifest. Extra columns are ignored.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    output_fs = FileSystem(spark, output_dir)
    url = output_fs.url(output_dir)
    settings = Path(tokenizer_file).read_text(encoding="utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        (fs, root), task, chunks = _open_folder(url), TaskContext.get(), slices(batches)
        for file_index, first_chunk in enumerate(chunks):
            file_name = f"tokens-{task.partitionId():08d}-{file_index:06d}-{task.taskAttemptId()}.pfor"
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                writer = TokenFileWriter(stream, percentile)
                for chunk in chain([first_chunk], chunks):
                    encoded = _build_encoder(settings)(chunk["text"])
                    lengths = encoded.value_lengths().to_numpy()
                    writer.add(
                        chunk["doc_id"],
                        lengths + 1,
                        np.insert(encoded.flatten(), np.cumsum(lengths), end_id),
                    )
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            yield [file_name], [writer.n_documents], [writer.n_tokens]

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    sort_keys = F.col("doc_id"), F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_partitions(sorted_texts, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/{_MANIFEST}"
    )
    release_shuffle_files(spark)


def read_manifest(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return one row per `file`, with its `n_documents`, `n_tokens` and global token offset `start`."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{token_dir}/{_MANIFEST}")
    return manifest.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    )


def read_token_files(
    spark: SparkSession, token_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document, with its `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` is an array, or packed little-endian unsigned 32-bit integers if `as_bytes` is set.
    """
    url = FileSystem(spark, token_dir).url(token_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = _open_folder(url)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                yield from _documents(TokenFile(stream), entry["start"], as_bytes)

    manifest = read_manifest(spark, token_dir).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return map_partitions(
        manifest,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def _documents(
    token_file: TokenFile, file_offset: int, as_bytes: bool
) -> Iterator[Columns]:
    for start, stop in split_by_size(4 * np.diff(token_file.offsets), SLICE_BYTES):
        offsets = token_file.offsets[start : stop + 1]
        ids = token_file.ids(offsets[0], offsets[-1])
        lengths = np.diff(offsets)
        if as_bytes:
            column = as_strings(
                ids.astype("<u4").view(np.uint8), 4 * (offsets - offsets[0])
            ).view(pa.large_binary())
        else:
            column = build_id_lists(ids, lengths)
        yield token_file.doc_ids[start:stop], file_offset + offsets[
            :-1
        ], lengths, column


def _open_folder(url: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))


@lru_cache(maxsize=2)
def _build_encoder(settings: str) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(settings)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_words(words: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return build_id_lists(
            encoding.ids, np.bincount(encoding.word_ids, minlength=len(words))
        )

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        encoded = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(encoded, pa.list_(pa.int32()))

    return (
        WordCache(encode_words).encode
        if _supports_word_cache(json.loads(settings))
        else encode_texts
    )


def _supports_word_cache(settings: dict) -> bool:
    """Return whether a tokenizer only splits on the byte-level regex and encodes each piece deterministically."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not settings.get("normalizer")
        and not settings["model"].get("dropout")
        and all(token["special"] for token in settings.get("added_tokens", []))
    )
