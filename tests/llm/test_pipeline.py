"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from offblock.llm.queries import RANKS_FILE
from offblock.llm.tables import tokenizer_file
from offblock.llm.tokens import BytePairEncoding
from tests.building import read_rows
from tests.llm.test_jaccard import (
    brute_force_similar_pairs,
    reference_connected_components,
    shingle_set,
)
from tests.llm.test_tokens import build_reference_encoding


def test_each_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    tokenized_rows = corpus_pipeline.run(spark, small_dir, str(tmp_path)).collect()
    docs = {doc["doc_id"]: doc for doc in read_rows(small_dir, "documents")}
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        row.asDict() == docs[row.doc_id] for rows in stage_outputs for row in rows
    )
    quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted(row.doc_id for row in rows) for rows in stage_outputs
    )

    assert all(
        (label["doc_id"] in quality_ids) == label["quality"]
        for label in read_rows(small_dir, "labels")
    )
    assert exact_dedup_ids == sorted(
        {docs[doc_id]["text"]: doc_id for doc_id in quality_ids}.values()
    )
    similar_pairs = brute_force_similar_pairs(
        [shingle_set(docs[doc_id]["text"], 5) for doc_id in exact_dedup_ids], 80
    )
    assert near_dedup_ids == sorted(
        {
            exact_dedup_ids[component]
            for component in reference_connected_components(
                len(exact_dedup_ids), similar_pairs
            )
        }
    )
    assert len(docs) > len(quality_ids) > len(exact_dedup_ids) > len(near_dedup_ids)
    assert (
        set(mixed_ids) < set(near_dedup_ids)
        and 1 < max(Counter(mixed_ids).values()) <= 3
    )
    encode = build_reference_encoding(
        BytePairEncoding.from_file(tokenizer_file(RANKS_FILE))
    ).encode_ordinary
    assert sorted((row.doc_id, row.ids) for row in tokenized_rows) == [
        (n, encode(docs[n]["text"])) for n in mixed_ids
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_table(
    spark, small_dir, odd_docs, no_docs, stage
):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    result_df = run_stage(spark, odd_docs, small_dir)
    assert result_df.columns == (
        ["doc_id", "source", "ids"] if stage == "tokenize" else odd_docs.columns
    )
    assert result_df.count() >= {"exact_dedup": 7, "near_dedup": 9, "tokenize": 11}.get(
        stage, 1
    )
    assert run_stage(spark, no_docs, small_dir).collect() == []
