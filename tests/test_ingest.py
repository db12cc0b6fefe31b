"""Tests for ingestion, from export files to clean flights and the published star schema."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from offblock.audits.files import locate_headers, audit_manifest_coverage
from offblock.audits.profiles import profile_clock_ranges
from offblock.errors import ValidationError
from offblock.functions.dates import Calendar
from offblock.operators import sql
from offblock.plans import ingest, warehouse
from offblock.reports import standard
from offblock.schemas import (
    CLEAN_FLIGHTS,
    DIM_CARRIER,
    DIM_DATE,
    FACT,
    REJECTED_FLIGHTS,
)
from offblock.sources.export_files import (
    list_files,
    number_lines,
    read_lines,
    stream_lines,
)
from offblock.sources.lookups import manifest_from_file_names
from offblock.sources.tables import read_table, read_tables
from offblock.streaming.ingest import LANDED_FILES, export_ingest_job
from tests.awkward import BOM
from tests.building import (
    HEADER,
    dimension_dfs,
    read_export_texts,
    manifest_df,
    write_files,
)
from tests.comparing import assert_matches_sql, collect_sorted

# Synthetic export; flights 108 to 111 and the footer are intentionally invalid.
EXPORT = f"""Departure export
Filters: one origin, one carrier

{HEADER}
Q1,01/15/2022,101,N101,QBB,06:00,05:55,180,175,-5,06:10,15,0,0,0,0,0
Q1,01-16-2022,0102,N102,FAR,06:30,06:44,330,328,14,07:04,20,0,0,0,0,0
Q1,7/4/2023,103,N103,FAR,8:05,08:20,200,205,15,08:45,25,10,0,5,0,5
Q1,07/05/2023,104,,FAR,12:00,00:00,190,0,0,00:00,0,0,0,0,0,0
Q1,02/29/2024,105,N105,FAR,23:00,24:00,195,190,60,24:18,18,20,10,0,1,24
Q1,10/01/2025,106,N106,FAR,23:30,23:40,360,0,10,24:00,20,0,0,0,0,0
Q1,02/28/2026,107.0,N107,FAR,08:30,,150,,oops,,,,,,,
Q1,2022-01-15,108,N108,QBB,09:00,09:00,180,180,0,09:10,10,0,0,0,0,0
Q1,02/30/2023,109,,QBB,09:00,00:00,180,0,0,00:00,0,0,0,0,0,0
Q1,,110,N110,QBB,09:00,09:00,180,180,0,09:10,10,0,0,0,0,0
Q1,03/01/2023,111,N111,,09:00,09:00,180,180,0,09:10,10,0,0,0,0,0

End of export
"""
CLEAN_ROWS = f"(SELECT {sql.FLIGHT_COLUMN_LIST} FROM {sql.converted(sql.EXPORT_ROWS)} WHERE is_clean)"


@pytest.fixture
def landing(tmp_path) -> str:
    return write_files(tmp_path / "landing", {"qaa_q1.csv": EXPORT})


@pytest.fixture
def rebuild(spark, landing, store):
    def run(carriers=None, **options) -> dict[str, int]:
        manifest, (default_carriers, airports) = manifest_from_file_names(
            spark, landing
        ), dimension_dfs(spark)
        return warehouse.rebuild(
            spark,
            landing,
            manifest,
            carriers or default_carriers,
            airports,
            store.root,
            **options,
        )

    return run


@pytest.mark.parametrize("whole_file_bytes", [0, 10_000, 10**9])
def test_line_numbers_are_independent_of_file_splits(
    spark, awkward_dir, tmp_path, configure, whole_file_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    landing_dir = write_files(tmp_path / "landing", read_export_texts(awkward_dir))
    lines = read_lines(spark, landing_dir, whole_file_bytes)
    source_lines = collect_sorted(read_table(spark, awkward_dir, "export_lines"))
    assert collect_sorted(lines) == [
        (file, line_no, text.removeprefix(BOM)) for file, line_no, text in source_lines
    ]


def test_number_lines_rejects_file_read_twice(spark):
    split_df = spark.range(3, numPartitions=1).selectExpr(
        "'a.csv' file_name", "0L split_start", "'' line_text"
    )
    with pytest.raises(PySparkException, match="a.csv was read more than once"):
        number_lines(split_df.union(split_df).repartition(2))


@pytest.mark.parametrize("whole_file_bytes", [0, 10**9])
def test_read_lines_handles_missing_trailing_newline_and_invalid_utf8(
    spark, tmp_path, whole_file_bytes
):
    (tmp_path / "a.csv").write_bytes(b"caf\xe9\n\nlast")
    lines = read_lines(spark, str(tmp_path), whole_file_bytes)
    assert collect_sorted(lines, "line_no", "line_text") == [
        (0, "caf\N{REPLACEMENT CHARACTER}"),
        (1, ""),
        (2, "last"),
    ]


def test_clean_exports_matches_sql(spark, data_dir, tmp_path, store):
    landing_dir = write_files(tmp_path / "landing", read_export_texts(data_dir))
    with store.update() as update:
        totals = ingest.clean_exports(
            update, landing_dir, read_table(spark, data_dir, "export_manifest")
        )
    assert_matches_sql(store.read(CLEAN_FLIGHTS), CLEAN_ROWS, data_dir)
    assert totals["clean_rows"] == store.read(CLEAN_FLIGHTS).count()
    assert totals["rows_dropped"] == store.read(ingest.DROPPED_ROWS).count()
    assert totals["raw_rows"] == totals["clean_rows"] + totals["rows_dropped"]


def test_rebuild_matches_sql_and_kpis_from_exports(spark, data_dir, tmp_path, store):
    landing_dir = write_files(tmp_path / "landing", read_export_texts(data_dir))
    lookups = read_tables(spark, data_dir, "export_manifest", "carriers", "airports")
    counts = warehouse.rebuild(spark, landing_dir, *lookups, store.root)
    fact_df = store.read(FACT)
    expected_sql = f"""SELECT *, {sql.HOUR} AS departure_hour, month(flight_date)::INT AS flight_month
        FROM {sql.conform_to_staging(CLEAN_ROWS, "wrap")} WHERE {sql.IS_VALID} AND {sql.HAS_VALID_FOREIGN_KEYS}"""
    assert_matches_sql(fact_df.drop("flight_id"), expected_sql, data_dir)
    assert collect_sorted(fact_df, "flight_id") == [
        (n,) for n in range(1, counts["published"] + 1)
    ]

    report, outcomes = warehouse.carrier_kpis_from_exports(landing_dir, *lookups)
    assert (
        report.collect()
        == standard.carrier_comparison(
            standard.report_totals(fact_df), lookups[1]
        ).collect()
    )
    assert outcomes == {
        "used": counts["published"],
        "dropped": counts["dropped"],
        "invalid": counts["quarantined"],
    }


def test_ingest_reconciles_all_files_and_rows(spark, landing, tmp_path, store, caplog):
    write_files(
        tmp_path / "landing", {"junk.csv": "no header here\n", "extra.csv": EXPORT}
    )
    manifest = manifest_df(
        spark, {"qaa_q1.csv": "QAA", "junk.csv": "QBB", "gone.csv": "QCC"}
    )
    with store.update() as update:
        ingest.clean_exports(update, landing, manifest)
    assert collect_sorted(store.read(ingest.INGEST_REPORT)) == [
        ("extra.csv", None, "unlisted", 0, 0, 0, 0, 0),
        ("gone.csv", "QCC", "absent", 0, 0, 0, 0, 0),
        ("junk.csv", "QBB", "no_header", 0, 0, 0, 0, 0),
        ("qaa_q1.csv", "QAA", "read", 12, 2, 5, 7, 1),
    ]
    assert "gone.csv: absent" in caplog.text and "junk.csv: no_header" in caplog.text
    assert collect_sorted(
        store.read(ingest.DROPPED_ROWS), "line_no", "reasons", "flight_date"
    ) == [
        (11, "bad_date", "2022-01-15"),
        (12, "bad_date", "02/30/2023"),
        (13, "missing_date", None),
        (14, "missing_destination", "03/01/2023"),
        (16, "missing_date,missing_flight_number,missing_destination", None),
    ]
    assert collect_sorted(
        audit_manifest_coverage(list_files(spark, landing), manifest)
    ) == [
        ("extra.csv", "unlisted", None, len(EXPORT)),
        ("gone.csv", "missing", "QCC", None),
        ("junk.csv", "arrived", "QBB", 15),
        ("qaa_q1.csv", "arrived", "QAA", len(EXPORT)),
    ]


def test_unreadable_and_unlisted_files_are_skipped_and_reported(
    spark, landing, tmp_path, store, caplog
):
    unlisted_files = {f"stray {i}.csv": "x" for i in range(30)}
    write_files(
        tmp_path / "landing",
        {"qaa 12:30.csv": EXPORT, "qbb 13:30.csv": EXPORT, **unlisted_files},
    )
    manifest = manifest_df(spark, {"qaa_q1.csv": "QAA", "qbb 13:30.csv": "QBB"})
    expected = {"qaa_q1.csv": "read", "qbb 13:30.csv": "unreadable_name"}
    expected |= dict.fromkeys([*unlisted_files, "qaa 12:30.csv"], "unlisted")

    assert (
        warehouse.carrier_kpis_from_exports(landing, manifest, *dimension_dfs(spark))[
            1
        ]["used"]
        == 7
    )
    assert (
        all(name in caplog.text for name in unlisted_files)
        and "skipped in all: 32" in caplog.text
    )
    export_ingest_job(lambda: manifest).catch_up(stream_lines(spark, landing), store)
    assert (
        dict(collect_sorted(store.read(LANDED_FILES), "file_name", "status"))
        == expected
    )
    # Intentionally not a valid gzip file.
    write_files(tmp_path / "landing", {"broken.gz": "plain text"})
    assert (
        warehouse.rebuild(spark, landing, manifest, *dimension_dfs(spark), store.root)[
            "published"
        ]
        == 7
    )
    statuses = dict(
        collect_sorted(store.read(ingest.INGEST_REPORT), "file_name", "status")
    )
    assert statuses == expected | {"broken.gz": "unlisted"}


def test_empty_file_is_reported_as_arrived_without_header(spark, tmp_path, store):
    landing_dir = write_files(tmp_path / "landing", {"a+b é.csv": ""})
    manifest = manifest_df(spark, {"a+b é.csv": "QAA"})
    assert collect_sorted(
        audit_manifest_coverage(list_files(spark, landing_dir), manifest)
    ) == [("a+b é.csv", "arrived", "QAA", 0)]
    with store.update() as update:
        ingest.clean_exports(update, landing_dir, manifest)
    assert collect_sorted(store.read(ingest.INGEST_REPORT), "status") == [
        ("no_header",)
    ]


def test_end_to_end_reports_match_hand_calculated_values(
    spark, landing, store, rebuild
):
    assert collect_sorted(locate_headers(read_lines(spark, landing))) == [
        ("qaa_q1.csv", 3, 17, 13)
    ]
    assert rebuild() == {
        "raw": 12,
        "dropped": 5,
        "clean": 7,
        "quarantined": 0,
        "published": 7,
    }
    clock_profiles = profile_clock_ranges(store.read(CLEAN_FLIGHTS)).collect()
    assert [profile.out_of_range for profile in clock_profiles] == [0, 1, 2]

    fact_df = store.read(FACT)
    midnight_df = fact_df.filter(F.col("wheels_off_time") == "00:00:00")
    assert collect_sorted(midnight_df, "flight_number", "is_cancelled") == [
        (104, 1),
        (106, 0),
    ]

    totals = standard.report_totals(fact_df)
    reports = standard.all_reports(totals, store.read(DIM_CARRIER))
    assert {
        name: list(map(tuple, report.collect())) for name, report in reports.items()
    } == {
        "headline_kpis": [(7, 1, 14.29, 18, 19, 50.0)],
        "carrier_comparison": [("Quill Air", "Major", 7, 1, 14.29, 18.8, 19.6, 50.0)],
        "seasonal_pattern": [
            ("Winter", 4, 23.0, 50.0),
            ("Summer", 1, 15.0, 0.0),
            ("Autumn", 1, 10.0, 100.0),
        ],
        "monthly_trend": [
            (1, "January", 2, 4.5),
            (2, "February", 2, 60.0),
            (7, "July", 1, 15.0),
            (10, "October", 1, 10.0),
        ],
        "hourly_pattern": [(6, 2, 4.5), (8, 2, 15.0), (23, 2, 35.0)],
        "delay_cause_totals": [(30, 29, 5, 10, 1)],
    }
    assert collect_sorted(standard.headline_kpis(totals, decimal_averages=True)) == [
        (7, 1, 14.29, 18.8, 19.6, 50.0)
    ]


def test_rebuild_writes_rows_once_during_cleaning_and_twice_after(
    spark, rebuild, monkeypatch
):
    written_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_flights(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if "tail_number" in writer._df.columns:
            written_counts.append(
                spark.read.schema("tail_number string").parquet(path).count()
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_flights)
    counts = rebuild()
    assert (
        written_counts[0] == counts["raw"]
        and sum(written_counts[1:]) == 2 * counts["clean"]
    )


def test_row_counts_reconcile_without_broadcast_joins(rebuild, nothing_fits_in_memory):
    assert rebuild() == {
        "raw": 12,
        "dropped": 5,
        "clean": 7,
        "quarantined": 0,
        "published": 7,
    }


def test_rebuild_quarantines_foreign_key_violations(tmp_path, store, rebuild):
    unmatched_export = (
        f"{HEADER}\nZZ,05/05/2023,1,,QBB,10:00,,60\nQ1,05/05/2023,2,,QBB,10:75,,\n"
    )
    write_files(tmp_path / "landing", {"xxx_zz.csv": unmatched_export})
    counts = rebuild(calendar=Calendar(date(2022, 1, 1), date(2025, 12, 31)))
    assert (counts["published"], counts["quarantined"]) == (6, 3)
    assert dict(store.read(warehouse.ROW_COUNTS).collect()) == counts
    assert collect_sorted(store.read(REJECTED_FLIGHTS), "flight_number", "reasons") == [
        (1, "fk_flights_carrier,fk_flights_origin"),
        (
            2,
            "scheduled_elapsed_minutes:not_null,scheduled_departure_time:valid_clock,fk_flights_origin",
        ),
        (107, "fk_flights_date"),
    ]


def test_interrupted_rebuild_keeps_published_tables_and_resumes_after_cleaning(
    tmp_path, store, rebuild, monkeypatch
):
    rebuild()
    write_files(tmp_path / "landing", {"qbb_q1.csv": EXPORT})

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "ingest_totals", interrupt)
        rebuild(calendar=Calendar(date(2022, 1, 1), date(2022, 1, 31)))
    assert (store.read(FACT).count(), store.read(DIM_DATE).count()) == (7, 1520)

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "clean_exports", interrupt)
        assert rebuild()["published"] == store.read(FACT).count() == 14
    assert rebuild(accept_year_first=True)["published"] == 16


@pytest.mark.parametrize("fault", ["repeated key", "null"])
def test_invalid_dimension_aborts_rebuild(spark, store, rebuild, fault):
    carriers, _ = dimension_dfs(spark)
    if fault == "null":
        carriers = carriers.withColumn(
            "carrier_type", F.nullif("carrier_type", F.lit("Low-Cost"))
        )
    else:
        carriers = carriers.union(carriers.limit(1))
    with pytest.raises(ValidationError, match="dim_carrier"):
        rebuild(carriers)
    assert FACT not in store.snapshot() and DIM_DATE not in store.snapshot()
