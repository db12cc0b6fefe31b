"""Test the quality classifier, including its recall on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offblock.llm import queries
from offblock.llm.quality import Discriminant, fit_quality, keep_good, score_quality
from offblock.llm.quality.discriminant import compute_moments
from offblock.llm.quality.statistics import STATISTICS, compute_text_statistics
from offblock.llm.tables import read_labels
from offblock.sources.tables import literal_table
from tests.building import read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS


def create_labels_df(spark, *rows: tuple):
    return literal_table(spark, rows, "doc_id long, quality int")


def test_meets_minimum_recall_on_held_out_documents(spark, large_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, large_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    held_out = [
        label
        for label in read_rows(large_dir, "labels")
        if scores[label["doc_id"]].held_out
    ]
    for quality, min_recall in (0, 0.95), (1, 0.995):
        is_correct = [
            scores[label["doc_id"]].predicted == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert np.mean(is_correct) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    flipped_label_col = F.expr(
        "IF(crc32(STRING(doc_id)) % 5 = 0, 1 - quality, quality)"
    )
    read_labels(spark, small_dir).withColumn(
        "quality", flipped_label_col
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        *(
            queries.quality_scores(spark, data_dir).collect()
            for data_dir in (small_dir, str(tmp_path))
        )
    )


def test_probabilities_match_regularized_qda_formula():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + n / 50 for n in (40, 90)
    ]
    points = rng.normal(size=(20, 3))
    total_covariance = np.cov(np.vstack(class_samples).T, bias=True)

    def compute_weighted_density(samples: np.ndarray) -> np.ndarray:
        covariance = 0.9 * (
            0.8 * np.cov(samples.T, bias=True) + 0.2 * total_covariance
        ) + 0.1 * np.diag(np.diag(total_covariance))
        centered = points - samples.mean(axis=0)
        squared_mahalanobis = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        return (
            (len(samples) + 1)
            * np.exp(-squared_mahalanobis / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    negative_density, positive_density = map(compute_weighted_density, class_samples)
    model = Discriminant.from_moments(
        np.array([compute_moments(samples) for samples in class_samples]),
        pooling=0.2,
        shrinkage=0.1,
    )
    assert model.probability(points) == pytest.approx(
        positive_density / (negative_density + positive_density)
    )


def test_statistics_cover_full_text_and_are_independent_of_batching():
    texts = [
        "spam spam",
        "spam",
        "",
        "plain words " * 50_000,
        "plain words " * 50_000 + "$",
    ]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert batch_stats.tolist() == [
        compute_text_statistics(pa.array([text]))[0].tolist() for text in texts
    ]
    assert (batch_stats[:, STATISTICS.index("symbols")] > 0).tolist() == [False] * 4 + [
        True
    ]


def test_edge_case_rows_and_labels(spark, odd_docs):
    labels_df = create_labels_df(
        spark, (1, 0), (2, 0), (4, 1), (4, 1), (5, 1), (3, None), (None, 0), (9, 7)
    )
    model = fit_quality(odd_docs, labels_df)
    scored_df = score_quality(odd_docs, model, keep=odd_docs.columns)
    assert scored_df.columns == [*odd_docs.drop("score").columns, "score"]
    scores = scored_df.select("text", "score").collect()
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and len({row.score for row in scores if not row.text}) == 1
    )
    filtered_df = keep_good(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        row.text for row in scores if row.score >= 0.3
    )


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(3, 1)], 2 / 3)])
def test_scores_are_constant_when_a_class_is_missing(spark, odd_docs, labels, score):
    scored_df = score_quality(
        odd_docs, fit_quality(odd_docs, create_labels_df(spark, *labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )


def test_empty_table(spark, no_docs):
    assert (
        score_quality(
            no_docs, fit_quality(no_docs, create_labels_df(spark, (1, 1)))
        ).collect()
        == []
    )
