"""Test SimHash fingerprints against a reference implementation, and near-duplicate search against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offblock.llm import simhash
from offblock.llm.simhash import (
    count_near,
    compute_fingerprints,
    likeness,
    find_near_pairs,
)
from offblock.llm.support.words import mix, shingles, split_words
from offblock.sources.tables import literal_table
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import replace_words, documents_from_texts, random_text
from tests.llm.test_jaccard import shingle_set
from tests.planning import capture_write_plans


def plain_fingerprint(text: str) -> str:
    (shingle_hashes,) = shingles(split_words(pa.array([text])), 5)
    votes = [0] * 128
    for shingle_hash, count in Counter(shingle_hashes.tolist()).items():
        second_hash = int(mix(np.array([shingle_hash], np.uint64))[0])
        bits = int.from_bytes(
            shingle_hash.to_bytes(8, "little") + second_hash.to_bytes(8, "little")
        )
        for bit in range(128):
            votes[bit] += count.bit_length() * (1 if bits >> bit & 1 else -1)
    return f"{sum((vote > 0) << bit for bit, vote in enumerate(votes)):032x}"


def test_fingerprints_match_reference(spark):
    texts = [
        random_text(1, 200),
        random_text(2, 300, vocabulary=2),
        "two words",
        "",
        "a b c d e f",
    ]
    assert collect_sorted(
        compute_fingerprints(documents_from_texts(spark, texts))
    ) == list(enumerate(map(plain_fingerprint, texts)))


def test_similarity_decreases_with_more_edits(spark):
    text = random_text(0, 1000)
    fingerprints_df = compute_fingerprints(
        documents_from_texts(
            spark,
            [
                text.upper(),
                replace_words(text, 2, 0),
                replace_words(text, 60, 0),
                random_text(1, 1000),
            ],
        )
    )
    similarity_df = fingerprints_df.withColumn(
        "likeness", likeness("fingerprint", F.lit(plain_fingerprint(text)))
    )
    uppercased, lightly_edited, heavily_edited, unrelated = (
        value for _, value in collect_sorted(similarity_df, "doc_id", "likeness")
    )
    assert (
        1
        == uppercased
        >= lightly_edited
        > 0.9
        > heavily_edited
        > 0.65
        > unrelated
        > 0.35
    )


@pytest.mark.parametrize(
    ("radius", "chance"), [(0, 16), (6, 16), (3, 2**-40), (27, 16)]
)
def test_finds_each_near_pair_once_with_skewed_buckets(
    spark, monkeypatch, radius, chance
):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", 20)
    monkeypatch.setattr(simhash, "CHANCE_FINGERPRINTS", chance)
    monkeypatch.setattr(simhash, "TABLES_AT_ONCE", 10)
    rng = random.Random(0)
    centers = [0, 2**128 - 1, rng.getrandbits(128)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(128), n % 6)) for n in range(90)
    ]
    values = {center ^ mask for center in centers for mask in flip_masks}
    fingerprints_df = literal_table(
        spark,
        [(f"{value:032x}",) for value in values] * 2 + [(None,)],
        "fingerprint string",
    )
    pairs = find_near_pairs(fingerprints_df, radius).collect()
    actual_pairs = [
        (*sorted((int(left, 16), int(right, 16))), distance)
        for left, right, distance in pairs
    ]
    distances = (
        (a, b, (a ^ b).bit_count()) for a, b in combinations(sorted(values), 2)
    )
    assert sorted(actual_pairs) == [pair for pair in distances if pair[2] <= radius]


@pytest.mark.parametrize(("most_parts", "radius"), [(32, 27), (2, 6), (2, 27)])
def test_shuffles_by_bucket_only_above_partition_limit(
    spark, monkeypatch, most_parts, radius
):
    monkeypatch.setattr(simhash, "PART_FINGERPRINTS", 40, raising=False)
    monkeypatch.setattr(simhash, "MOST_PARTS", most_parts, raising=False)
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", 20)
    monkeypatch.setattr(simhash, "TABLES_AT_ONCE", 10)
    rng = random.Random(0)
    plans = capture_write_plans(monkeypatch)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(128), n % 18)) for n in range(90)
    ]
    values = {
        center ^ mask
        for center in (0, 2**128 - 1, rng.getrandbits(128))
        for mask in flip_masks
    }
    pairs_df = find_near_pairs(
        literal_table(
            spark, [(f"{value:032x}",) for value in values], "fingerprint string"
        ),
        radius,
    )
    actual_pairs = [
        (*sorted((int(left, 16), int(right, 16))), distance)
        for left, right, distance in pairs_df.collect()
    ]
    distances = (
        (a, b, (a ^ b).bit_count()) for a, b in combinations(sorted(values), 2)
    )
    assert sorted(actual_pairs) == [pair for pair in distances if pair[2] <= radius]
    assert ("hashpartitioning(bucket" in "".join(plans)) == (
        len(values) > 40 * most_parts
    )


@pytest.mark.parametrize("count", [10, 10**4, 10**5, 10**7])
def test_pairs_within_radius_collide_in_at_least_one_table(count):
    masks = [
        high << 64 | low
        for high, low in simhash._build_table_masks(count, simhash.RADIUS).tolist()
    ]
    rng = random.Random(0)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(128), simhash.RADIUS))
        assert not all(mask & differing_bits for mask in masks)


def test_finds_near_duplicates_with_high_jaccard_similarity(spark):
    originals = [random_text(n, 400) for n in range(100)]
    texts = [
        *originals,
        *(replace_words(text, 5 + n % 5, n) for n, text in enumerate(originals)),
    ]
    shingle_sets = [shingle_set(text, 5) for text in texts]
    jaccard = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(range(len(texts)), 2)
    }
    expected_pairs = {pair for pair, similarity in jaccard.items() if similarity >= 0.8}
    fingerprints_df = compute_fingerprints(documents_from_texts(spark, texts))
    doc_ids = {fingerprint: doc_id for doc_id, fingerprint in fingerprints_df.collect()}
    actual_pairs = {
        tuple(sorted((doc_ids[left], doc_ids[right])))
        for left, right, _ in find_near_pairs(fingerprints_df).collect()
    }
    assert len(expected_pairs) >= 80 and len(
        actual_pairs & expected_pairs
    ) >= 0.95 * len(expected_pairs)
    assert all(jaccard[pair] > 0.5 for pair in actual_pairs)


def test_near_duplicate_counts_include_exact_duplicates(spark):
    values = ["0" * 32] * 3 + ["0" * 31 + "7", "f" * 32, None]
    counts_df = count_near(
        literal_table(spark, list(enumerate(values)), "id int, fingerprint string")
    )
    assert [n_near for _, n_near in collect_sorted(counts_df, "id", "n_near")] == [
        3,
        3,
        3,
        3,
        0,
        None,
    ]


def test_near_duplicate_counts_are_exact_for_dense_cluster(spark):
    rng = random.Random(0)
    values = [
        sum(1 << bit for bit in rng.sample(range(128), n % 24)) for n in range(400)
    ]
    counts_df = count_near(
        literal_table(
            spark, [(f"{value:032x}",) for value in values], "fingerprint string"
        )
    )
    expected = [
        (f"{a:032x}", sum((a ^ b).bit_count() <= simhash.RADIUS for b in values) - 1)
        for a in values
    ]
    assert collect_sorted(counts_df) == sort_rows(expected)


def test_edge_case_rows(odd_docs):
    counts_df = count_near(
        compute_fingerprints(odd_docs, keep=odd_docs.drop("text").columns)
    )
    assert counts_df.columns == [
        *odd_docs.drop("text", "fingerprint").columns,
        "fingerprint",
        "n_near",
    ]
    blank_rows = [(doc_id, 3) for doc_id in (1, 2, 3, None)]
    duplicate_rows = [(4, 2), (4, 2), (None, 2)]
    unique_rows = [(doc_id, 0) for doc_id in (5, 5, -(2**63), 2**63 - 1)]
    assert collect_sorted(counts_df, "doc_id", "n_near") == sort_rows(
        blank_rows + duplicate_rows + unique_rows
    )


def test_empty_table(no_docs):
    assert count_near(compute_fingerprints(no_docs)).collect() == []
