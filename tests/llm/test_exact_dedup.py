"""Test that block-based exact deduplication groups texts if and only if they are identical."""

from itertools import product

from offblock.llm import exact_dedup, queries, sql
from offblock.llm.exact_dedup import mark_exact_duplicates
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted
from tests.llm.corpus import documents_from_texts
from tests.planning import capture_write_plans


def test_query_matches_sql_without_python_udfs(spark, small_dir, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    assert_matches_sql(
        queries.exact_duplicates(spark, small_dir), sql.EXACT_DUPLICATES, small_dir
    )
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


def test_groups_are_exact_despite_hash_collisions_and_sampling(spark, monkeypatch):
    # Force all blocks into one hash bucket and preassign IDs to only some of the frequent blocks.
    for name, value in {"BUCKETS": 1, "SAMPLE_ONE_IN": 2, "MOST_FREQUENT": 3}.items():
        monkeypatch.setattr(exact_dedup, name, value)
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("aé", repeat=length)
    ]
    texts += [*texts[::3], *["aéaéa"] * 200, "A", "a ", "e\N{COMBINING ACUTE ACCENT}"]
    marked = mark_exact_duplicates(documents_from_texts(spark, texts), block_bytes=2)
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    expected = [
        (doc_id, max_ids[text], texts.count(text), doc_id == max_ids[text])
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted(marked, "doc_id", "keep_id", "group_size", "kept") == expected


def test_edge_case_rows(odd_docs):
    marked = mark_exact_duplicates(odd_docs, block_bytes=2**19)
    assert marked.columns == [
        *odd_docs.drop("kept").columns,
        "keep_id",
        "group_size",
        "kept",
    ]
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 5, 5, -(2**63), 2**63 - 1)
    ]
    empty = [(None, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True)]
    duplicates = [(None, 4, 3, False), (4, 4, 3, False), (4, 4, 3, True)]
    assert collect_sorted(
        marked, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(singletons + empty + duplicates)


def test_empty_table(no_docs):
    assert mark_exact_duplicates(no_docs).select("keep_id").collect() == []
