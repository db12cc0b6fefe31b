"""Jaccard similarity join and near-duplicate detection for documents.

Documents with identical shingle sets form an equivalence class, and only one representative per
class (`leader`) is joined. No pair is approximated or missed: results are exact unless two different
shingles have a 64-bit hash collision.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from offblock.llm.jaccard.components import roots
from offblock.llm.jaccard.regions import join_regions
from offblock.llm.jaccard.seeding import first_regions
from offblock.llm.jaccard.space import Similarity
from offblock.llm.support.rows import (
    join_results,
    with_unique_key,
    spread_join,
    drop_by_key,
)
from offblock.llm.support.tasks import Columns, map_texts
from offblock.llm.support.words import build_shingle_sets
from offblock.operators.joins import broadcast_if_small
from offblock.scratch import materialize, pinned_step

NEAR_DUPLICATE_SIMILARITY = Similarity(words=5, percent=80)


class SimilarityJoin(NamedTuple):
    """`classes` maps each `doc_id` to its `n_shingles` and `class_id`, the minimum id in its class.

    `links` has one row per pair of similar classes: `class_id`, `other_class_id` and `jaccard`.
    """

    classes: DataFrame
    links: DataFrame


def mark_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Add `n_shingles`, `component_id`, `component_size` and `kept` columns to each document.

    Documents are grouped into the connected components of the similarity graph. A component's id is
    its minimum `doc_id`, and that document is kept. Texts that are null or have no words match nothing,
    including each other. Null ids sort last, and exactly one row is kept on ties. Empty input gives
    empty output. Existing columns with the same names as the new ones are overwritten.
    """
    rows = with_unique_key(docs)
    return join_results(rows, _assign_components(rows, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return the documents that `mark_near_duplicates` marks as kept, with their columns unchanged."""
    rows = with_unique_key(docs)
    return drop_by_key(
        rows, _assign_components(rows, similarity).filter(~F.col("kept"))
    )


def similarity_join(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> SimilarityJoin:
    """Find all similar pairs of distinct shingle sets. Edge cases are handled as in `mark_near_duplicates`.

    The pair count is quadratic in the size of a near-duplicate cluster, so prefer that function for clustering.
    """
    rows = with_unique_key(docs)
    classes = _group_by_shingle_set(rows, similarity.words)
    edges = _find_similarity_edges(rows, classes, similarity, spanning=False)
    for side, other_side in ("low", "high"), ("high", "low"):
        class_ids = classes.filter("key = leader").select(
            F.col("key").alias(side), F.col("class_id").alias(f"{side}_id")
        )
        edges = materialize(spread_join(edges, class_ids, [side], by=other_side))
    return SimilarityJoin(
        classes.select("doc_id", "n_shingles", "class_id"),
        edges.select(
            F.col("low_id").alias("class_id"),
            F.col("high_id").alias("other_class_id"),
            "jaccard",
        ),
    )


@pinned_step
def _group_by_shingle_set(rows: DataFrame, width: int) -> DataFrame:
    """Return each document's `n_shingles`, plus the representative key and id of its equivalence class."""

    def fingerprint_texts(texts: pa.Array) -> Columns:
        sets = build_shingle_sets(texts, width)
        return list(map(len, sets)), [
            xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
        ]

    fingerprints = materialize(
        map_texts(
            rows,
            fingerprint_texts,
            "n_shingles long, digest binary",
            keep=["key", "doc_id"],
        )
    )
    representatives = fingerprints.groupBy("digest").agg(
        F.min("key").alias("leader"), F.min("doc_id").alias("class_id")
    )
    return spread_join(
        fingerprints, representatives, ["digest"], "left", by="key"
    ).select(
        "key",
        "doc_id",
        "n_shingles",
        F.coalesce("leader", "key").alias("leader"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
    )


def _find_similarity_edges(
    rows: DataFrame, classes: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    total_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    representatives = classes.filter("key = leader").select("key", "n_shingles")
    regions = first_regions(rows, representatives, total_shingles, similarity)
    return join_regions(
        rows.select("key", "text").join(broadcast_if_small(regions), "key"),
        similarity,
        spanning,
    )


@pinned_step
def _assign_components(rows: DataFrame, similarity: Similarity) -> DataFrame:
    classes = _group_by_shingle_set(rows, similarity.words)
    class_roots = roots(
        _find_similarity_edges(rows, classes, similarity, spanning=True)
    ).withColumnRenamed("node", "leader")
    members = spread_join(classes, class_roots, ["leader"], "left", by="key")
    members = materialize(
        members.select(
            "key", "doc_id", "n_shingles", F.coalesce("root", "leader").alias("root")
        )
    )
    components = members.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first"),
        F.count("*").alias("component_size"),
    )
    return spread_join(members, components, ["root"], by="key").select(
        "key",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        (F.col("key") == F.col("first.key")).alias("kept"),
    )
