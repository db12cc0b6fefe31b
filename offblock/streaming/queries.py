"""Query entry points that run each streaming job over a directory of input tables.

Each query processes the input files not yet ingested into the store at `output_dir` and returns the
cumulative result. Without an `output_dir`, it uses a new store in the session's shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.totals import STANDARD_KPIS
from offblock.sources.store import Store, open_store
from offblock.sources.tables import read_table, stream_table
from offblock.streaming import episodes, ingest, monitors, revisions
from offblock.streaming.job import StreamJob


def _run_available_now(
    job: StreamJob,
    table: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> Store:
    store = open_store(spark, output_dir)
    job.catch_up(stream_table(spark, data_dir, table), store)
    return store


def stream_ingest_quality_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return quality counters per file, with an alert when over 1% of its rows have a date parse failure."""
    store = _run_available_now(
        ingest.quality_counters(), "raw_departures", spark, data_dir, output_dir
    )
    return ingest.read_quality_alerts(store)


def stream_daily_carrier_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily KPIs per carrier, including all late-arriving records."""
    store = _run_available_now(
        monitors.daily_carrier_kpis(), "flights", spark, data_dir, output_dir
    )
    daily_kpis = monitors.read_daily_kpis(
        store, read_table(spark, data_dir, "carriers")
    )
    return daily_kpis.select(
        "carrier_code", "flight_date", "carrier_name", *STANDARD_KPIS
    )


def stream_airport_delay_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return delays and cancellations per origin over three-hour windows that slide hourly."""
    store = _run_available_now(
        monitors.airport_delay_windows(), "flights", spark, data_dir, output_dir
    )
    return monitors.read_delay_windows(store)


def stream_delay_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each origin's late and cancelled departures into episodes with gaps of at most one hour."""
    return episodes.read_episodes(
        _run_available_now(
            episodes.delay_stretches(), "flights", spark, data_dir, output_dir
        )
    )


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest revision of each revised flight."""
    store = _run_available_now(
        revisions.latest_state_job(), "flight_revisions", spark, data_dir, output_dir
    )
    return store.read(revisions.LATEST_REVISIONS)


def stream_revision_lateness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily revision counts, bucketed by lag since the flight date."""
    store = _run_available_now(
        revisions.lateness_job(), "flight_revisions", spark, data_dir, output_dir
    )
    return revisions.read_lateness(store)
