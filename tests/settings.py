"""Context managers for temporarily overriding configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from offblock.operators import joins, skew


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def everything_large(spark: SparkSession) -> Iterator[None]:
    """Treat every lookup table as too large to broadcast and every frequent key as skewed."""
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(joins, "ROWS_PER_SALT", 20)
        patch.setattr(skew, "HOT_ROWS", 1)
        yield
