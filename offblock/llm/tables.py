"""Inputs for the corpus queries: tables at `<data_dir>/<name>.parquet` and vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with `doc_id`, `text`, `source` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `quality` labels for a subset of documents, keyed by `doc_id`: 1 for good and 0 for poor."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)
