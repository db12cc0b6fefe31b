"""Tests for the load file, staging, the fact table and the database."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from offblock.operators import sql
from offblock.operators.numbering import is_contiguous_from_one, add_row_numbers
from offblock.plans import queries, warehouse
from offblock.scratch import materialize
from offblock.sources.tables import literal_table, read_table
from tests.building import dimension_dfs, flight, flights_df
from tests.comparing import collect_sorted

CSV_LINE = (
    "Q1,2023-05-10,100,T1,QAA,QBB,08:00:00,08:00:00,60,60,5,08:10:00,10,0,0,0,0,0,0"
)


@pytest.mark.parametrize("ids", [[], [2, 3, 1], [0, 1, 2], [1, 3, 3, 3, 5], [1, None]])
def test_checks_id_contiguity_without_grouping(spark, ids):
    (is_valid,) = (
        literal_table(spark, [(n,) for n in ids], "id long")
        .agg(is_contiguous_from_one("id"))
        .first()
    )
    assert is_valid == (set(ids) == set(range(1, len(ids) + 1)))


def test_duplicate_rows_across_files_get_contiguous_row_numbers(
    spark, configure, nothing_fits_in_memory
):
    configure({"spark.sql.files.maxRecordsPerFile": "70"})
    duplicates_df = materialize(
        spark.range(1000, numPartitions=5).select(F.lit("x").alias("same"))
    )
    assert collect_sorted(add_row_numbers(duplicates_df, "id", first=11)) == [
        (n, "x") for n in range(11, 1011)
    ]


def test_add_row_numbers_rejects_rows_filtered_after_materialization(spark):
    with pytest.raises(PySparkException, match="pinned after they are filtered"):
        add_row_numbers(
            materialize(spark.range(9, numPartitions=1)).filter("id != 4"), "number"
        )


def test_audit_reports_status_for_each_foreign_key(spark, store):
    flights = flights_df(
        spark, [flight(destination_airport="FAR"), flight(carrier_code="q1")]
    )
    with store.update() as update:
        statuses = warehouse.audit_foreign_keys(update, flights, *dimension_dfs(spark))
    assert statuses == {
        "fk_flights_carrier": "fail",
        "fk_flights_origin": "pass",
        "fk_flights_date": "pass",
    }
