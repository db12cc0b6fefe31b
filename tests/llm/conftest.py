"""Fixtures for the edge-case and empty corpora that every operator must handle."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from offblock.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.settings import configured


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="package")
def odd_docs(spark) -> DataFrame:
    """Build an edge-case corpus.

    Covers nulls in every column, empty and very long texts, duplicate rows and IDs, and column name conflicts.
    """
    return with_conflicting_columns(materialize(documents(spark, EDGE_CASE_ROWS)))


@pytest.fixture(scope="package")
def no_docs(spark) -> DataFrame:
    return materialize(documents(spark, []))
