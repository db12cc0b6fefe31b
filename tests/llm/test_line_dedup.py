"""Test that line, paragraph and passage deduplication preserves first occurrences and all unique text."""

import random
import re
import unicodedata

import pytest

from offblock.llm import queries
from offblock.llm.line_dedup import (
    DedupUnits,
    remove_duplicate_units,
    find_duplicate_units,
)
from tests.building import read_rows
from tests.comparing import collect_sorted
from tests.llm.corpus import LONG_TEXT, documents, documents_from_texts, random_text


@pytest.mark.parametrize("paragraphs", [False, True])
def test_duplicate_units_match_sequential_scan(
    spark, paragraphs, nothing_fits_in_memory
):
    rng = random.Random(0)
    lines = [
        "Été is here",
        " été  IS\there\r",
        "ﬁne 漢字 day",
        "fine 漢字 day",
        "too short",
        "",
        " ",
        "a b c",
    ]
    lines.append("a     b     c")
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(150)]
    unit_pattern = r"\S(?:[^\n]*\S)?" + (
        r"(?:[^\S\n]*\n[^\n]*\S)*" if paragraphs else ""
    )
    first_seen, expected = {}, []
    for doc_id, text in enumerate(texts):
        for match in re.finditer(unit_pattern, text):
            words = tuple(unicodedata.normalize("NFKC", match[0]).lower().split())
            if len(words) >= 3 and first_seen.setdefault(
                words, (doc_id, match.start())
            ) != (doc_id, match.start()):
                expected.append((doc_id, *match.span(), *first_seen[words]))
    assert (
        collect_sorted(
            find_duplicate_units(
                documents_from_texts(spark, texts), DedupUnits(paragraphs, 3, None)
            )
        )
        == expected
    )


def test_keeps_top_ranked_occurrence_and_removes_duplicates_with_their_newlines(spark):
    page = "né\nAll the best\r\nall the  best\nown words"
    rows = [(1, page, "web"), (2, "all the best", "book"), (0, "all the best", None)]
    deduped_df = remove_duplicate_units(
        documents(spark, rows), DedupUnits(min_words=3), rank="source"
    )
    assert collect_sorted(deduped_df, "doc_id", "text", "removed", "removed_chars") == [
        (0, "", [(0, 12)], 12),
        (1, "né\nown words", [(3, 31)], 28),
        (2, "all the best", [], 0),
    ]


def test_removes_short_duplicate_lines(spark):
    texts = [
        f"Home\n{random_text(n, 30)}\nSign up for our weekly letter" for n in range(3)
    ]
    deduped_rows = collect_sorted(
        remove_duplicate_units(documents_from_texts(spark, texts)), "doc_id", "text"
    )
    assert deduped_rows == [
        (0, texts[0]),
        (1, f"{random_text(1, 30)}\n"),
        (2, f"{random_text(2, 30)}\n"),
    ]


def test_removes_entire_duplicate_passage_containing_previously_seen_short_lines(spark):
    passages = [
        [
            random_text((n, line_no), num_words)
            for line_no, num_words in enumerate((2, 12, 40, 12, 2))
        ]
        for n in range(20)
    ]
    excerpts = [f"{lines[3]}\n{lines[1]}" for lines in passages]
    texts = [
        f"{marker}{n} " + "\n".join(lines) + f" {marker}{n}"
        for marker in ("old", "new")
        for n, lines in enumerate(passages)
    ]
    deduped_rows = collect_sorted(
        remove_duplicate_units(documents_from_texts(spark, excerpts + texts)),
        "doc_id",
        "text",
    )
    assert [text.split() for _, text in deduped_rows[40:]] == [
        [f"new{n}"] * 2 for n in range(20)
    ]


def test_removes_duplicate_fifty_word_passages_within_lines(spark):
    text_parts = [
        (
            random_text(("before", n), n % 40),
            random_text(n % 150, 50),
            random_text(("after", n), n % 7),
        )
        for n in range(300)
    ]
    repetitive_text = "again " * 100
    deduped_rows = collect_sorted(
        remove_duplicate_units(
            documents_from_texts(spark, [*map(" ".join, text_parts), repetitive_text])
        ),
        "doc_id",
        "text",
    )
    for (doc_id, text), (prefix, passage, suffix) in zip(
        deduped_rows, text_parts, strict=False
    ):
        assert text.startswith(prefix) and text.endswith(suffix)
        remaining_words = text[len(prefix) : len(text) - len(suffix)].split()
        assert remaining_words == (passage.split() if doc_id < 150 else [])
    assert 25 <= len(deduped_rows[-1][1].split()) <= 50


def test_near_duplicate_retains_only_changed_words(spark, nothing_fits_in_memory):
    passages = [
        random_text(("part", n), num_words).replace("w", "é")
        for n, num_words in enumerate((50, 51, 77, 400))
    ]
    original = " old ".join(passages)
    near_duplicate = " 新 ".join(["first", *passages, "last"]).upper()
    deduped_rows = collect_sorted(
        remove_duplicate_units(documents_from_texts(spark, [original, near_duplicate])),
        "doc_id",
        "text",
    )
    assert deduped_rows == [(0, original), (1, "FIRST 新  新  新  新  新 LAST")]


def test_query_removes_exactly_the_reported_spans(spark, small_dir):
    originals = {
        doc["doc_id"]: doc["text"] for doc in read_rows(small_dir, "documents")
    }
    deduped_rows = queries.texts_without_repeats(spark, small_dir).collect()
    for row in deduped_rows:
        text = originals.pop(row.doc_id)
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text
    assert not originals and sum(row.removed_chars > 0 for row in deduped_rows) == 88


def test_query_removes_all_duplicate_lines_and_preserves_unique_text(spark, small_dir):
    removed_spans = {
        row.doc_id: row.removed
        for row in queries.texts_without_repeats(spark, small_dir).collect()
    }
    first_seen = {}

    def find_duplicate_offsets(doc_id: int, units: list[list[re.Match]]) -> set[int]:
        offsets = set()
        for unit in filter(None, units):
            location = doc_id, unit[0].start()
            if (
                first_seen.setdefault(
                    tuple(
                        unicodedata.normalize("NFKC", word[0]).lower() for word in unit
                    ),
                    location,
                )
                != location
            ):
                offsets.update(word.start() for word in unit)
        return offsets

    for doc_id, text in sorted(
        (doc["doc_id"], doc["text"]) for doc in read_rows(small_dir, "documents")
    ):
        lines = [
            list(re.compile(r"\S+", re.ASCII).finditer(text, *line.span()))
            for line in re.finditer(".+", text)
        ]
        words = [word for line in lines for word in line]
        dup_line_offsets = find_duplicate_offsets(doc_id, lines)
        dup_ngram_offsets = find_duplicate_offsets(
            doc_id, [words[n : n + 25] for n in range(len(words) - 24)]
        )
        removed_offsets = {
            word.start()
            for word in words
            if any(start <= word.start() < end for start, end in removed_spans[doc_id])
        }
        assert (
            dup_line_offsets <= removed_offsets <= dup_line_offsets | dup_ngram_offsets
        )


def test_edge_case_rows(odd_docs):
    deduped_df = remove_duplicate_units(odd_docs)
    assert deduped_df.columns == [
        *odd_docs.drop("removed").columns,
        "removed",
        "removed_chars",
    ]
    rows = collect_sorted(deduped_df, "doc_id", "text", "removed_chars")
    assert [row[:2] for row in rows if row[2]] == [(None, ""), (4, "")]
    assert len(rows) == 11 and (1, "", 0) in rows and rows[-1][1] == LONG_TEXT


def test_empty_table(no_docs):
    assert remove_duplicate_units(no_docs).select("removed").collect() == []
