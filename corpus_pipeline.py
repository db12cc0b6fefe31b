"""Corpus pipeline that turns raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's output and is written to Parquet before the next one starts.
Null text is treated as empty, null or duplicate IDs are passed through, identical rows count as
duplicates, and empty input produces empty output. Every stage except the last preserves its
input columns, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from offblock.llm.exact_dedup import drop_exact_duplicates
from offblock.llm.jaccard import drop_near_duplicates
from offblock.llm.mixing import cyclic_weights, mix_sources
from offblock.llm.quality import fit_quality, keep_good
from offblock.llm.queries import RANKS_FILE, SOURCE_WEIGHTS
from offblock.llm.tables import read_documents, read_labels, tokenizer_file
from offblock.llm.tokens import BytePairEncoding
from offblock.scratch import release_shuffle_files, scratch_path, scratch_scope
from offblock.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled subset and drop documents predicted to be low quality."""
    return keep_good(docs, fit_quality(docs, read_labels(spark, sf_dir)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster.

    Documents are clustered using a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each at most three times, so that source proportions match their weights."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each sampled document, returning its `doc_id`, `source` and token `ids`."""
    return BytePairEncoding.from_file(tokenizer_file(RANKS_FILE)).encode(
        docs, keep=["doc_id", "source"]
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage writes to `<output_dir>/<stage name>`. `output_dir` defaults to a scratch directory.
    """
    output_dir = output_dir or scratch_path(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        release_shuffle_files(spark)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenise a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder, which gets one table per stage"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
