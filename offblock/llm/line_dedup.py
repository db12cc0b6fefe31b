"""Corpus-wide deduplication of lines, paragraphs and passages.

Each unit of text is normalised and hashed, the digests are grouped over the whole corpus, and all
occurrences but the earliest are removed. Only digests and offsets are grouped, never texts.

A passage pasted into the middle of a line changes that line's digest, so word n-grams count as
units too. Their start positions depend only on the surrounding words (winnowing; Schleimer et al.,
2003), so every copy of a long enough passage yields some of the same n-grams. The passage's exact
boundaries are then found by comparing the context of its outermost n-grams with the context of
their first occurrence.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, takewhile
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from offblock.llm.support.rows import with_unique_key, spread_join, unpack_rows
from offblock.llm.support.tasks import Columns, map_slices
from offblock.llm.support.words import (
    Words,
    as_strings,
    distinct,
    hash_spans,
    offsets_to_parent_indices,
    split_words,
    text_bytes,
    hash_windows,
)
from offblock.operators.joins import broadcast_if_small, salted_join
from offblock.scratch import materialize, materialize_split, pinned_step

_LINE_BREAK = re.compile(r"\r?\n")


@dataclass(frozen=True)
class DedupUnits:
    """Deduplication granularity: lines, or paragraphs if `paragraphs` is set, of at least `min_words` words.

    The default minimum is one word because boilerplate is short. A duplicate passage of at least
    `passage_words` words is removed wherever it occurs; None disables this. Matching ignores case,
    Unicode compatibility forms and the type of whitespace.
    """

    paragraphs: bool = False
    min_words: int = 1
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.passage_words is not None and self.passage_words < 6:
            raise ValueError("a passage needs at least six words")


LINES = DedupUnits()


class _TokenizedText(NamedTuple):
    """Hashes of one text's normalised words, with their start and end offsets in code points."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def around(
        self, start: int, end: int, passage_words: int
    ) -> tuple[list[int], list[int]]:
        """Return the word hashes before and after a unit, nearest first, as far as a passage can extend past its n-grams."""
        (first, stop), context_size = (
            self.starts.searchsorted([start, end]),
            passage_words - passage_words // 2,
        )
        return (
            self.hashes[:first][::-1][:context_size].tolist(),
            self.hashes[stop:][:context_size].tolist(),
        )

    def widened(self, unit: dict, passage_words: int | None) -> tuple[int, int]:
        """Return a unit's span, extended to the enclosing passage if its first occurrence is in a matching passage."""
        span = unit["start"], unit["end"]
        if unit.get("before") is None:
            return span
        (first, stop), (before, after) = self.starts.searchsorted(span), self.around(
            *span, passage_words
        )
        first -= sum(takewhile(bool, map(eq, before, unit["before"])))
        stop += sum(takewhile(bool, map(eq, after, unit["after"])))
        return (
            (int(self.starts[first]), int(self.ends[stop - 1]))
            if stop - first >= passage_words
            else span
        )


def find_duplicate_units(
    docs: DataFrame, units: DedupUnits = LINES, rank: str = "doc_id"
) -> DataFrame:
    """Return each duplicate unit's `doc_id`, `start` and `end`, and the kept occurrence's `first_id` and `first_start`."""
    return _find_duplicates(with_unique_key(docs), units, rank).drop(
        "key", "words", "first_key", "first_end"
    )


def remove_duplicate_units(
    docs: DataFrame, units: DedupUnits = LINES, rank: str = "doc_id"
) -> DataFrame:
    """Remove duplicate units from each `text`, and add the `removed` spans and the `removed_chars` count.

    Keeps the occurrence with the lowest value in the `rank` column, nulls last, and then the first
    in its text. Spans are half-open ranges [`start`, `end`) in code points of the original text.

    Every row is returned, even if all of its text is removed. A null text becomes empty. Among tied
    rows, including duplicate rows, exactly one keeps a unit. Empty input gives empty output, and
    existing columns with the same names as the new ones are replaced.
    """
    rows = with_unique_key(docs)
    duplicates = _find_duplicates(rows, units, rank)
    if units.passage_words:
        duplicates = _with_context_words(duplicates, rows, units.passage_words)
    spans = duplicates.groupBy("key").agg(
        F.collect_list(F.struct(duplicates.drop("key").columns)).alias("spans")
    )
    row_without_text = (
        F.col("row").withField("text", F.lit(None).cast("string")).alias("row")
    )
    with_spans = rows.join(spans, "key", "left").select(
        row_without_text, "text", "spans"
    )

    def deduplicate_text(
        text: str, words: _TokenizedText, duplicate_units: list[dict] | None
    ) -> tuple:
        return _remove_spans(
            text,
            (
                words.widened(unit, units.passage_words)
                for unit in duplicate_units or []
            ),
        )

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        texts, batch_spans = batch["text"], batch["spans"]
        words = _iter_tokenized_texts(pc.if_else(batch_spans.is_valid(), texts, ""))
        return batch["row"], *zip(
            *map(deduplicate_text, texts.to_pylist(), words, batch_spans.to_pylist()),
            strict=True,
        )

    result_schema = StructType.fromDDL(
        "text string, removed array<struct<start: long, end: long>>, removed_chars long"
    )
    cleaned = map_slices(
        with_spans,
        deduplicate_batch,
        StructType([with_spans.schema["row"], *result_schema]),
    )
    return unpack_rows(
        cleaned.withColumn("row", F.col("row").withField("text", F.col("text"))),
        result_schema.names[1:],
    )


@pinned_step
def _find_duplicates(rows: DataFrame, units: DedupUnits, rank: str) -> DataFrame:
    texts = rows.select("key", "doc_id", F.col("row")[rank].alias("rank"), "text")

    def extract_batch_units(batch: pa.RecordBatch) -> Columns:
        text_indices, *unit_columns = _extract_units(batch["text"], units)
        return *batch.drop_columns("text").take(text_indices).columns, *unit_columns

    unit_schema = StructType.fromDDL(
        "start int, end int, words int, digest_high long, digest_low long"
    )
    occurrences = materialize(
        map_slices(
            texts,
            extract_batch_units,
            StructType([*texts.schema.fields[:-1], *unit_schema]),
        )
    )
    digest_cols = unit_schema.names[-2:]
    earliest = F.min(
        F.struct(F.isnull("rank"), "rank", "key", "start", "end", "doc_id")
    ).alias("first")
    duplicate_digests = (
        occurrences.groupBy(digest_cols)
        .agg(earliest, F.count("*").alias("times"))
        .filter("times > 1")
    )
    # In text that repeats with a short period, an n-gram overlaps its own first occurrence.
    is_later = (F.col("key") != F.col("first.key")) | (
        F.col("start") >= F.col("first.end")
    )
    duplicates = salted_join(
        occurrences, duplicate_digests, digest_cols, "inner", ["key", "start"]
    ).filter(is_later)
    first_cols = (
        F.col("first")[name].alias(f"first_{name}") for name in ("key", "start", "end")
    )
    return duplicates.select(
        "key",
        "doc_id",
        "start",
        "end",
        "words",
        F.col("first.doc_id").alias("first_id"),
        *first_cols,
    )


@pinned_step
def _with_context_words(
    repeats: DataFrame, rows: DataFrame, passage_words: int
) -> DataFrame:
    """Return each duplicate's span, with the context words `before` and `after` the kept occurrence.

    Context is only added to the outermost spans in a chain of overlapping duplicates.
    """
    # A line shorter than an n-gram is removed as is. It may first occur anywhere, so it must not mask a passage's last n-gram.
    is_short = F.col("words") < passage_words // 2
    preceding_window = Window.partitionBy("key", is_short).rowsBetween(
        Window.unboundedPreceding, -1
    )
    overlaps_left = F.max("end").over(preceding_window.orderBy("start", "end")) > F.col(
        "start"
    )
    overlaps_right = F.min("start").over(
        preceding_window.orderBy(F.desc("end"), F.desc("start"))
    ) < F.col("end")
    interior, boundary = materialize_split(
        repeats, is_short | (overlaps_left & overlaps_right)
    )
    first_spans = materialize(
        boundary.groupBy("first_key").agg(
            F.collect_set(F.array("first_start", "first_end")).alias("spans")
        )
    )
    first_docs = rows.select(F.col("key").alias("first_key"), "text").join(
        broadcast_if_small(first_spans), "first_key"
    )

    def extract_context(batch: pa.RecordBatch) -> Columns:
        texts = zip(
            batch["first_key"].to_pylist(),
            _iter_tokenized_texts(batch["text"]),
            batch["spans"].to_pylist(),
            strict=True,
        )
        records = (
            (key, *span, *words.around(*span, passage_words))
            for key, words, spans in texts
            for span in spans
        )
        return list(zip(*records, strict=True))

    schema = "first_key long, first_start int, first_end int, before array<long>, after array<long>"
    contexts = map_slices(first_docs, extract_context, schema)
    boundary = spread_join(boundary, contexts, contexts.columns[:3], by="key")
    return boundary.unionByName(interior, allowMissingColumns=True).select(
        "key", "start", "end", "before", "after"
    )


def _extract_units(texts: pa.Array, units: DedupUnits) -> Columns:
    """Return each unit's text index, start and end offsets, word count, and the two halves of its digest."""
    (data, _), words = text_bytes(texts), _split_normalized_words(texts)
    line_numbers = np.searchsorted(np.flatnonzero(data == ord("\n")), words.starts)
    breaks = np.flatnonzero(np.diff(line_numbers) >= (2 if units.paragraphs else 1)) + 1
    bounds = distinct(np.concatenate([breaks, words.offsets]))
    has_min_words = np.diff(bounds) >= units.min_words
    first_indices, stop_indices = bounds[:-1][has_min_words], bounds[1:][has_min_words]
    if units.passage_words:
        ngram_size = units.passage_words // 2
        ngram_starts = np.setdiff1d(
            _find_minimizer_starts(words, ngram_size, units.passage_words),
            first_indices[stop_indices - first_indices == ngram_size],
        )
        first_indices, stop_indices = np.concatenate(
            [first_indices, ngram_starts]
        ), np.concatenate([stop_indices, ngram_starts + ngram_size])
    hashes = memoryview(words.hashes)
    digests = b"".join(
        xxh3_128_digest(hashes[a:b])
        for a, b in zip(first_indices.tolist(), stop_indices.tolist(), strict=True)
    )
    text_indices = np.searchsorted(words.offsets, first_indices, side="right") - 1
    starts, ends = _to_code_point_offsets(
        texts, text_indices, words.starts[first_indices], words.ends[stop_indices - 1]
    )
    return (
        text_indices,
        starts,
        ends,
        stop_indices - first_indices,
        *np.frombuffer(digests, np.int64).reshape(-1, 2).T,
    )


def _iter_tokenized_texts(texts: pa.Array) -> Iterator[_TokenizedText]:
    words = _split_normalized_words(texts)
    starts, ends = _to_code_point_offsets(
        texts, offsets_to_parent_indices(words.offsets), words.starts, words.ends
    )
    return (
        _TokenizedText(words.hashes[a:b].view(np.int64), starts[a:b], ends[a:b])
        for a, b in pairwise(words.offsets)
    )


def _to_code_point_offsets(
    texts: pa.Array, text_indices: np.ndarray, *byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the concatenated texts to code point offsets within each text."""
    data, offsets = text_bytes(texts)
    positions = np.stack([offsets[text_indices], *byte_offsets])
    positions -= np.searchsorted(np.flatnonzero(data >> 6 == 0b10), positions)
    return positions[1:] - positions[0]


def _split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into words, rehashing non-ASCII words after NFKC normalisation and lowercasing."""
    (data, _), words = text_bytes(texts), split_words(texts)
    non_ascii = distinct(
        np.searchsorted(words.starts, np.flatnonzero(data >= 0xC0), side="right") - 1
    )
    if len(non_ascii):
        words_and_gaps = as_strings(
            data,
            np.column_stack([words.starts[non_ascii], words.ends[non_ascii]]).ravel(),
        )
        normalized, bounds = text_bytes(
            pc.utf8_lower(pc.utf8_normalize(words_and_gaps[::2], "NFKC"))
        )
        words.hashes[non_ascii] = hash_spans(
            normalized.tobytes(), bounds[:-1], bounds[1:]
        )
    return words


def _find_minimizer_starts(
    words: Words, ngram_size: int, passage_words: int
) -> np.ndarray:
    """Return the start of each passage's minimizer: the n-gram whose first three words have the lowest hash."""
    positions = np.arange(len(words.hashes))
    passage_starts = np.flatnonzero(
        positions + passage_words
        <= words.offsets[1:][offsets_to_parent_indices(words.offsets)]
    )
    trigram_hashes = hash_windows(words.hashes, 3).view(np.int64)
    rolling_min = trigram_hashes >> 32 << 32 | positions[: len(trigram_hashes)]
    window_size = 1
    n_candidates = passage_words - ngram_size + 1
    while window_size < n_candidates:
        step = min(window_size, n_candidates - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    minimizer_starts = rolling_min[passage_starts] % 2**32
    return minimizer_starts[np.diff(minimizer_starts, prepend=-1) != 0]


def _remove_spans(
    text: str, spans: Iterable[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]], int]:
    """Merge spans separated only by whitespace and remove them. Whole lines are removed with their line break."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and not text[merged[-1][1] : start].strip():
            start, end = merged[-1][0], max(end, merged.pop()[1])
        if text[start - 1 : start] in ("", "\n") and (
            line_break := _LINE_BREAK.match(text, end)
        ):
            end = line_break.end()
        merged.append((start, end))
    bounds = [0, *(offset for span in merged for offset in span), len(text)]
    remaining = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return remaining, merged, len(text) - len(remaining)
