"""Fit the quality classifier on all labelled documents and apply it to a corpus."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.quality.discriminant import Discriminant, compute_moments
from offblock.llm.quality.statistics import STATISTICS, compute_text_statistics
from offblock.llm.support.rows import with_unique_key, drop_by_key
from offblock.llm.support.tasks import Columns, map_partitions, map_texts, slices
from offblock.operators.joins import join_lookup
from offblock.scratch import materialize, scratch_scope

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
THRESHOLD = 0.3

_MOMENTS_SHAPE = 2, len(STATISTICS) + 1, len(STATISTICS) + 1


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.1,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit on every document whose `doc_id` is labelled 0 or 1 in `label_col`, using only text features.

    Moments are aggregated on the executors, so only two small matrices are collected. Other label
    values, null ids and labels without a document are ignored. Labels are deduplicated, but
    documents are not. With fewer than two classes, all texts get the same score.
    """

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        moments = np.zeros(_MOMENTS_SHAPE)
        for batch in slices(batches):
            features = compute_text_statistics(batch["text"])
            classes = batch["label"].to_numpy()
            moments += [
                compute_moments(features[classes == 0]),
                compute_moments(features[classes == 1]),
            ]
        yield np.arange(moments.size), moments.ravel()

    with scratch_scope():
        valid_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
            "doc_id", F.col(label_col).cast("int").alias("label")
        )
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        labelled = join_lookup(
            texts, materialize(valid_labels.distinct()), ["doc_id"], spread_by=["text"]
        )
        cells = (
            map_partitions(labelled, accumulate_moments, "cell int, value double")
            .groupBy("cell")
            .sum("value")
            .collect()
        )
    moments = np.zeros(_MOMENTS_SHAPE)
    for cell, value in cells:
        moments.flat[cell] = value
    return Discriminant.from_moments(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: Discriminant, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and a `score` from 0 to 1 for each row: the probability of label 1.

    The score depends only on the full text, so duplicate rows get the same score. A null text is
    scored as empty. Empty input gives empty output, and a `score` column in `keep` is replaced.
    """
    return map_texts(
        docs,
        lambda texts: [model.probability(compute_text_statistics(texts))],
        "score double",
        keep,
    )


def keep_good(
    docs: DataFrame, model: Discriminant, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least `threshold`, with their columns unchanged."""
    rows = with_unique_key(docs)
    return drop_by_key(
        rows,
        materialize(
            score_quality(rows, model, keep=["key"]).filter(F.col("score") < threshold)
        ),
    )
