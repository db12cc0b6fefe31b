"""Test the metric-space similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import queries, sql
from offblock.llm.jaccard import (
    Similarity,
    mark_near_duplicates,
    regions,
    seeding,
    similarity_join,
)
from offblock.llm.jaccard.components import roots
from offblock.llm.jaccard.space import Points, join_points
from offblock.llm.support import bundles
from offblock.sources.tables import literal_table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    sort_rows,
    collect_sorted,
)
from tests.llm.corpus import replace_words, documents_from_texts, random_text, tokenize


def shingle_set(text: str, width: int) -> frozenset:
    words = tokenize(text)
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold_pct: int
) -> dict[tuple[int, int], float]:
    return {
        (a, b): len(left & right) / len(left | right)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    }


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def adversarial_texts() -> list[str]:
    """Generate a near-duplicate cluster, a long similarity chain, boilerplate-heavy texts and short texts."""
    cluster = [replace_words(random_text("crowd", 100), n % 5, n) for n in range(70)]
    chain = [
        " ".join(random_text("chain", 200).split()[3 * n : 3 * n + 60])
        for n in range(30)
    ]
    boilerplate = [
        f"{random_text('frame', 90)} {random_text(n // 2, 4 + n)}" for n in range(30)
    ]
    texts = [*cluster, *chain, *boilerplate, "one", "ONE", "one two", "É", "é", "", ""]
    random.Random(0).shuffle(texts)
    return texts


@pytest.fixture
def tiny_leaves(monkeypatch):
    monkeypatch.setattr(regions, "LEAF_DOCUMENTS", 16)
    monkeypatch.setattr(seeding, "SAMPLE_ONE_IN", 3)


@settings(deadline=None, max_examples=60)
@given(st.randoms(use_true_random=False), st.integers(30, 100), st.booleans())
def test_join_points_matches_brute_force(rng, threshold_pct, spanning):
    starts = [rng.randrange(60) for _ in range(90)]
    sets = [frozenset(range(start, start + rng.randint(1, 20))) for start in starts]
    edge_batches = join_points(
        Points([np.array(sorted(s)) for s in sets]),
        Similarity(1, threshold_pct),
        spanning,
    )
    pairs = {
        tuple(sorted(pair))
        for left, right, _ in edge_batches
        for pair in zip(left, right, strict=True)
    }
    expected = brute_force_similar_pairs(sets, threshold_pct)
    assert reference_connected_components(90, pairs) == reference_connected_components(
        90, expected
    )
    assert spanning or pairs == set(expected)


def test_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, medium_dir),
        sql.NEAR_DUPLICATE_GROUPS,
        medium_dir,
    )


def test_groups_are_exact_when_regions_exceed_task_size(
    spark, tiny_leaves, monkeypatch
):
    monkeypatch.setattr(bundles, "FAN_OUT", 8)
    texts = adversarial_texts()
    sets = [shingle_set(text, 5) for text in texts]
    labels = reference_connected_components(
        len(texts), brute_force_similar_pairs(sets, 80)
    )
    marked = mark_near_duplicates(documents_from_texts(spark, texts))
    expected = [(n, len(sets[n]), label, label == n) for n, label in enumerate(labels)]
    assert (
        collect_sorted(marked, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_returns_all_edges_between_distinct_shingle_sets(spark, tiny_leaves):
    # The shorter texts share 17 (exactly at the threshold) and 16 (below it) of the first text's 20 shingles.
    boundary_texts = [
        " ".join(random_text("edge", 23).split()[:num_words])
        for num_words in (23, 20, 19)
    ]
    texts = [*boundary_texts, *adversarial_texts()]
    sets = [shingle_set(text, 4) for text in texts]
    classes, edges = similarity_join(
        documents_from_texts(spark, texts), Similarity(4, 85)
    )
    class_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    assert collect_sorted(classes, "doc_id", "class_id") == list(enumerate(class_ids))
    expected = {
        pair: jaccard
        for pair, jaccard in brute_force_similar_pairs(sets, 85).items()
        if set(pair) <= set(class_ids)
    }
    assert (0, 1) in expected and (0, 2) not in expected
    assert_same_rows(
        edges.collect(), [(*pair, jaccard) for pair, jaccard in expected.items()]
    )


def test_region_with_multiple_clusters_is_partitioned_into_cells(
    spark, tiny_leaves, monkeypatch
):
    texts = [replace_words(random_text(n % 6, 80), 1 + n % 2, n) for n in range(66)]
    members = documents_from_texts(spark, texts).selectExpr(
        "0L AS region", "doc_id AS key", "76 AS n_shingles", "text"
    )
    monkeypatch.setattr(
        regions,
        "_tiles",
        lambda unsplit: unsplit.filter("assert_true(key < 0, 'not split') IS NULL"),
    )
    edges = regions.join_regions(members, Similarity(), spanning=False)
    assert collect_sorted(edges, "low", "high") == sorted(
        brute_force_similar_pairs([shingle_set(text, 5) for text in texts], 80)
    )


def test_shuffled_chain_has_min_node_as_root(spark):
    nodes = random.Random(0).sample(range(-5, 35), 40)
    edges = [(min(pair), max(pair)) for pair in zip(nodes, nodes[1:], strict=False)]
    actual = roots(literal_table(spark, [*edges, (50, 60)], "low long, high long"))
    assert collect_sorted(actual) == [*((node, -5) for node in range(-4, 35)), (60, 50)]


def test_edge_case_rows(odd_docs):
    marked = mark_near_duplicates(odd_docs)
    assert marked.columns[:-4] == odd_docs.drop("kept", "component_id").columns
    singletons = [
        (doc_id, doc_id, 1, True)
        for doc_id in (None, 1, 2, 3, 5, 5, -(2**63), 2**63 - 1)
    ]
    duplicates = [(None, 4, 3, False), (4, 4, 3, False), (4, 4, 3, True)]
    assert collect_sorted(
        marked, "doc_id", "component_id", "component_size", "kept"
    ) == sort_rows(singletons + duplicates)


def test_empty_table(no_docs):
    assert mark_near_duplicates(no_docs).select("component_id").collect() == []
