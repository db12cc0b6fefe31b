"""End-to-end CLI tests, from ingesting export files to generating reports."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from offblock.cli import main
from offblock.schemas import CLEAN_FLIGHTS, DIM_DATE, FACT
from offblock.streaming.ingest import LANDED_FLIGHTS
from tests.building import HEADER, arrow_table, flight, tombstone, write_files
from tests.comparing import collect_sorted

# Synthetic flights whose carrier and origin exist in the starter dimensions.
EXPORT = f"""Departures

{HEADER}
AA,01/15/2022,1,T1,JFK,06:00,06:20,180,175,20,06:35,15,20,0,0,0,0
AA,01-16-2022,2,,JFK,06:00,00:00,180,0,0,00:00,0,0,0,0,0,0
"""


@pytest.fixture
def run(spark, store, capsys):
    def run_command(name: str, *options: object) -> str:
        main([name, "--store", store.root, *map(str, options)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def exports(tmp_path) -> str:
    return write_files(
        tmp_path / "exports", {"mia_2024.csv": EXPORT, "notes.txt": "not an export"}
    )


def test_rebuild_report_merge_and_reload(run, exports, store, tmp_path):
    assert "'published': 2" in run(
        "rebuild", "--exports", exports, "--starter-dimensions"
    )
    assert re.search(
        r"American Airlines *\|Major *\|2 *\|1 *\|50.0 *\|20.0 *\|15.0 *\|0.0",
        run("report"),
    )
    run("report", "--late-minutes", 30)
    assert store.read("headline_kpis").first().on_time_pct == 100

    pq.write_table(
        arrow_table("flight_revisions", [tombstone(1, 1, day=1)]),
        tmp_path / "feed.parquet",
    )
    assert "deleted=1" in run("merge", "--revisions", tmp_path / "feed.parquet")
    pq.write_table(arrow_table("staged_flights", [flight()]), tmp_path / "new.parquet")
    assert "slices reloaded: 1" in run("reload", "--download", tmp_path / "new.parquet")
    assert collect_sorted(store.read(FACT), "flight_id") == [(2,), (3,)]


def test_starter_dimensions_are_opt_in(run, exports):
    with pytest.raises(SystemExit, match="--carriers and --airports"):
        run("rebuild", "--exports", exports)


def test_reports_filename_without_origin_and_recovers_year_first_date(
    run, store, tmp_path
):
    file_contents = {
        "download.csv": EXPORT,
        "mia_2024.csv": EXPORT.replace("01/15/2022", "2022-01-15"),
    }
    report = run("clean", "--exports", write_files(tmp_path / "in", file_contents))
    assert re.search(r"download.csv *\|NULL *\|unlisted", report)
    assert "rows recovered: 1" in run("recover") and "rows recovered: 0" in run(
        "recover"
    )
    assert collect_sorted(
        store.read(CLEAN_FLIGHTS), "flight_number", "origin_airport"
    ) == [(1, "MIA"), (2, "MIA")]


def test_extend_find_and_unused(run, exports, store):
    assert "'published': 1" in run(
        "rebuild",
        "--exports",
        exports,
        "--starter-dimensions",
        "--last-day",
        "2022-01-15",
    )
    assert "flights admitted: 1" in run("extend", "--until", "2022-01-31")
    find_output = run("find", "--carrier", "AA", "--days", "2022-01-16", "2022-01-20")
    assert re.findall(r"\|(\d+) *\|AA", find_output) == ["2"]
    unused_paths = run("unused").split()
    assert (
        store.snapshot(2).paths(DIM_DATE)[0] in unused_paths
        and store.snapshot().paths(DIM_DATE)[0] not in unused_paths
    )


def test_reloaded_download_is_visible_to_named_queries(run, exports, store, tmp_path):
    run("rebuild", "--exports", exports, "--starter-dimensions")
    run("clean", "--exports", write_files(tmp_path / "new", {"atl_2024.csv": EXPORT}))
    run("reload")
    main(
        [
            "query",
            "--name",
            "airport_comparison",
            "--data",
            store.root,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    rows = pq.read_table(tmp_path / "out").to_pylist()
    assert {row["city"]: row["total_flights"] for row in rows} == {
        "Atlanta": 2,
        "Miami": 2,
    }


def test_sql_supports_time_travel(spark, run, store):
    for count in 2, 5:
        with store.update() as update:
            update.replace("numbers", spark.range(count))
    total_sql = "SELECT concat('total ', sum(id)) FROM numbers"
    assert "total 10" in run("sql", "--statement", total_sql)
    assert "total 1 " in run("sql", "--statement", total_sql, "--version", 1)
    assert run("tables").split() == [
        "version",
        "2",
        "numbers",
        *store.snapshot().paths("numbers"),
    ]


def test_watch_ingests_only_new_files(run, exports, store, tmp_path):
    run("watch", "--exports", exports)
    write_files(tmp_path / "exports", {"atl_2024.csv": EXPORT})
    run("watch", "--exports", exports)
    assert (
        collect_sorted(store.read(LANDED_FLIGHTS), "origin_airport")
        == [("ATL",)] * 2 + [("MIA",)] * 2
    )


def test_named_queries(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert re.search(r"^seasonal_pattern +Delay", capsys.readouterr().out, re.MULTILINE)
    main(
        [
            "query",
            "--name",
            "seasonal_pattern",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert pq.read_table(tmp_path / "out").num_rows == 4
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "--name", "nonsense", "--data", small_dir])


def test_only_jobs_can_persist_tables(small_dir, store):
    main(
        [
            "query",
            "--name",
            "build_dimensions",
            "--data",
            small_dir,
            "--keep-in",
            store.root,
        ]
    )
    assert store.snapshot().names() == ["dim_airport", "dim_carrier", "dim_date"]
    with pytest.raises(SystemExit, match="stores no tables"):
        main(
            [
                "query",
                "--name",
                "monthly_trend",
                "--data",
                small_dir,
                "--keep-in",
                store.root,
            ]
        )
