"""Test that every query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from offblock.audits import queries as audits
from offblock.audits import sql as audits_sql
from offblock.catalog import discover_queries
from offblock.plans import queries as plans
from offblock.plans import sql as plans_sql
from offblock.reports import queries as reports
from offblock.reports import sql as reports_sql
from offblock.rotations import queries as rotations
from offblock.rotations import sql as rotations_sql
from offblock.streaming import queries as streams
from offblock.streaming import sql as streams_sql
from tests.comparing import assert_matches_sql, run_sql
from tests.settings import configured, everything_large

PACKAGES = [
    (reports, reports_sql),
    (audits, audits_sql),
    (plans, plans_sql),
    (rotations, rotations_sql),
    (streams, streams_sql),
]
QUERY_SQL_PAIRS = {
    name: (query, getattr(sql_module, name.upper()))
    for query_module, sql_module in PACKAGES
    for name, query in discover_queries(query_module).items()
    if hasattr(sql_module, name.upper())
}

NON_DEFAULT_SPARK_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def submit_selected_comparisons(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the selected tests' comparisons concurrently, since a single query leaves most cores idle."""

    def compare(query, sql: str) -> None:
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, *QUERY_SQL_PAIRS[name])
            for name in sorted(selected_names)
        }


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark) -> dict[str, Future]:
    return submit_selected_comparisons(
        request, spark, request.getfixturevalue(request.param)
    )


@pytest.fixture(scope="module")
def unusual_comparisons(request, spark, awkward_dir) -> dict[str, Future]:
    with configured(spark, NON_DEFAULT_SPARK_CONF), everything_large(spark):
        return submit_selected_comparisons(request, spark, awkward_dir)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_result_does_not_depend_on_session_settings(
    unusual_comparisons, awkward_dir, name
):
    _, sql = QUERY_SQL_PAIRS[name]
    assert run_sql(sql, awkward_dir)[
        1
    ], "the awkward tables should give this query some rows"
    unusual_comparisons[name].result()
