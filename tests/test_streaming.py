"""Streaming results match batch results regardless of batching, input order and restarts."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from offblock.operators.sql import EXPORT_ROWS, FLIGHT_COLUMN_LIST, converted
from offblock.plans import upserts
from offblock.sources.export_files import stream_lines
from offblock.sources.tables import read_table, stream_table
from offblock.streaming import episodes, ingest, monitors, queries, sql
from offblock.streaming.job import StreamJob
from tests.building import (
    arrow_table,
    read_export_texts,
    flight,
    flights_df,
    read_rows,
    write_files,
)
from tests.comparing import assert_matches_sql, collect_sorted
from tests.planning import count_rows_in_new_files


def split_into_batches(data_dir: str, table: str, num_batches: int) -> list[list[dict]]:
    rows = read_rows(data_dir, table)
    random.Random(1).shuffle(rows)
    return [rows[offset::num_batches] for offset in range(num_batches)]


def write_batch(data_dir: Path, table: str, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.stream_ingest_quality_alerts, "raw_departures"),
        (queries.stream_daily_carrier_kpis, "flights"),
        (queries.stream_airport_delay_windows, "flights"),
        (queries.stream_delay_episodes, "flights"),
        (queries.stream_latest_revisions, "flight_revisions"),
        (queries.stream_revision_lateness, "flight_revisions"),
    ],
)
def test_out_of_order_batches_with_restarts_match_sql(
    spark, awkward_dir, tmp_path, store, query, table
):
    write_batch(tmp_path, "carriers", read_rows(awkward_dir, "carriers"))
    for rows in [*split_into_batches(awkward_dir, table, 3), []]:
        write_batch(tmp_path, table, rows)
        query(spark, str(tmp_path), store.root)
    result_df = query(spark, str(tmp_path), store.root)
    assert store.snapshot().version == 4
    assert_matches_sql(result_df, getattr(sql, query.__name__.upper()), awkward_dir)


@pytest.mark.parametrize("stop", ["before publishing", "after publishing"])
def test_interrupted_batch_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, store, stop
):
    job = ingest.quality_counters()

    def fold_then_fail(update, batch_df):
        job.fold(update, batch_df)
        if update.version == 2:
            raise InterruptedError

    class FailAfterPublishJob(StreamJob):
        def apply(self, store, batch_df, batch_id):
            super().apply(store, batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError

    for rows in split_into_batches(awkward_dir, "raw_departures", 3):
        write_batch(tmp_path, "raw_departures", rows)
    stream_df = stream_table(spark, str(tmp_path), "raw_departures", files_per_batch=1)
    failing_jobs = {
        "before publishing": replace(job, fold=fold_then_fail),
        "after publishing": FailAfterPublishJob(job.name, job.fold, job.prepare),
    }
    with pytest.raises(StreamingQueryException):
        failing_jobs[stop].catch_up(stream_df, store)
    job.catch_up(stream_df, store)
    assert store.snapshot().version == 3
    assert_matches_sql(
        ingest.read_quality_alerts(store), sql.STREAM_INGEST_QUALITY_ALERTS, awkward_dir
    )


def test_export_files_are_ingested_exactly_once(
    spark, awkward_dir, tmp_path, store, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    job = ingest.export_ingest_job(
        lambda: read_table(spark, awkward_dir, "export_manifest")
    )
    exports = list(read_export_texts(awkward_dir).items())
    for new_exports in [], exports[:2], exports[2:], []:
        landing_dir = write_files(tmp_path / "landing zone é", dict(new_exports))
        write_files(Path(landing_dir, "archive"), dict(new_exports[:1]))
        job.catch_up(stream_lines(spark, landing_dir, files_per_batch=4), store)
    clean_rows_sql = f"SELECT file_name, {FLIGHT_COLUMN_LIST} FROM {converted(EXPORT_ROWS)} WHERE is_clean"
    assert_matches_sql(store.read(ingest.LANDED_FLIGHTS), clean_rows_sql, awkward_dir)
    files = store.read(ingest.LANDED_FILES).collect()
    assert sorted(file.file_name for file in files) == sorted(dict(exports))
    assert {file.status for file in files} == {"read", "no_header", "unlisted"}
    assert (
        sum(file.clean_rows for file in files)
        == store.read(ingest.LANDED_FLIGHTS).count()
    )


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path, store):
    first_batch, second_batch = split_into_batches(awkward_dir, "raw_departures", 2)
    write_batch(tmp_path, "raw_departures", first_batch)
    stream_df = stream_table(spark, str(tmp_path), "raw_departures")
    streaming_query = ingest.quality_counters().start(
        stream_df, store, "200 milliseconds"
    )
    try:
        streaming_query.processAllAvailable()
        pq.write_table(
            arrow_table("raw_departures", second_batch), tmp_path / "arriving"
        )
        (tmp_path / "arriving").rename(
            tmp_path / "raw_departures.parquet" / "second.parquet"
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_matches_sql(
        ingest.read_quality_alerts(store), sql.STREAM_INGEST_QUALITY_ALERTS, awkward_dir
    )


def test_checkpoint_rollback_raises(spark, store):
    job = StreamJob("numbers", lambda update, df: update.append("numbers", df))
    batch_df = spark.range(1)
    for batch_id in 0, 1, 1:
        job.apply(store, batch_df, batch_id)
    with pytest.raises(RuntimeError, match="went back to 0"):
        job.apply(store, batch_df, 0)
    assert store.read("numbers").count() == 2


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "flights")


def test_late_arriving_record_merges_episodes_across_midnight(spark, store):
    job = episodes.delay_stretches()
    flight_date = flight()["flight_date"]
    before_midnight = flight(
        scheduled_departure_time="22:30:00", departure_delay_minutes=15
    )
    after_midnight = flight(
        flight_date=flight_date.replace(day=11),
        scheduled_departure_time="00:30:00",
        is_cancelled=1,
    )
    job.apply(store, flights_df(spark, [before_midnight, after_midnight]), 0)
    assert episodes.read_episodes(store).count() == 2
    late_record = flight(
        scheduled_departure_time="23:30:00", departure_delay_minutes=20
    )
    job.apply(store, flights_df(spark, [late_record]), 1)
    assert collect_sorted(
        episodes.read_episodes(store), "flights", "cancelled", "delay_minutes"
    ) == [(3, 1, 35)]


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (monitors.daily_carrier_kpis, 1),
        (monitors.airport_delay_windows, 3),
        (episodes.delay_stretches, 1),
    ],
)
def test_single_flight_batch_writes_only_its_own_aggregates(
    spark, small_dir, store, job, rows
):
    batches = read_table(spark, small_dir, "flights"), flights_df(
        spark, [flight(is_cancelled=1)]
    )
    for batch_id, batch_df in enumerate(batches):
        job().apply(store, job().prepare(batch_df), batch_id)
    assert count_rows_in_new_files(store, job().name) == rows


def test_appends_are_compacted_in_tiers(spark, store, monkeypatch):
    monkeypatch.setattr(upserts, "PIECES_PER_MERGE", 2)
    for num_appends in range(1, 8):
        with store.update() as update:
            upserts.append_with_compaction(
                update,
                "sums",
                spark.range(1, 2, 1, 1),
                lambda df: df.selectExpr("sum(id) AS id"),
            )
        assert collect_sorted(store.read("sums")) == [
            (tier_size,) for tier_size in (1, 2, 4) if num_appends & tier_size
        ]
    with pytest.raises(ValueError, match="is a store"):
        stream_table(spark, store.root, "flights")


def test_batch_of_many_small_files_uses_few_tasks(spark, tmp_path, store):
    num_files = 100 * spark.sparkContext.defaultParallelism
    batch_sizes = []
    landing_dir = write_files(
        tmp_path / "landing", {f"f{i}.csv": "line\n" for i in range(num_files)}
    )
    job = StreamJob(
        "counting", lambda _, batch_df: batch_sizes.append(batch_df.count())
    )
    streaming_query = job.start(
        stream_lines(spark, landing_dir, num_files), store, "1 second"
    )
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(str(streaming_query.runId))
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert batch_sizes == [num_files]
    assert 0 < sum(stage.numCompletedTasks for stage in stages) < num_files / 4
