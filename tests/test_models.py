"""Tests that evaluate models on held-out flights."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from offblock.models import queries
from offblock.models.backtest import DEFAULT_CUTOFF, backtest
from offblock.models.forecast import DEFAULT_FIRST_MONTH, forecast_monthly_delay
from offblock.models.route_types import (
    PROFILE_FEATURES,
    cluster_routes,
    build_route_profiles,
)
from offblock.models.schedule import CANCELLATION, LATE_DEPARTURE, TAXI_OUT, fit
from offblock.sources.tables import read_table
from tests.building import flight, flights_df
from tests.comparing import collect_sorted, run_sql

parametrize_outcomes = pytest.mark.parametrize(
    "outcome", [LATE_DEPARTURE, CANCELLATION, TAXI_OUT], ids=lambda o: o.label
)


def area_under_roc(labels, scores) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.predict_late_departure, LATE_DEPARTURE),
        (queries.predict_cancellation, CANCELLATION),
    ],
)
def test_classifiers_meet_holdout_auc_and_calibration_thresholds(
    spark, large_dir, store, query, outcome
):
    predictions = query(spark, large_dir, store.root).toArrow().to_pandas()
    labels = predictions[outcome.label]
    scores = predictions[outcome.prediction]
    assert area_under_roc(labels, scores) >= 0.62
    assert scores.mean() == pytest.approx(labels.mean(), rel=0.15)
    metrics = store.read(f"{outcome.prediction}_quality").first()
    assert metrics.flights == len(predictions)
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(labels, scores), abs=1e-4
    )


@pytest.mark.parametrize(
    "outcome", [LATE_DEPARTURE, CANCELLATION], ids=lambda o: o.label
)
def test_classifiers_generalize_from_smaller_training_set(
    spark, medium_dir, store, outcome
):
    predictions = (
        backtest(store, read_table(spark, medium_dir, "flights"), outcome)
        .toArrow()
        .to_pandas()
    )
    labels = predictions[outcome.label]
    scores = predictions[outcome.prediction]
    assert area_under_roc(labels, scores) >= 0.6
    # Only about 130 of these flights are cancelled, so the observed rate is itself noisy.
    assert (
        0.5 <= scores.mean() / labels.mean() <= 2
        and abs(scores.mean() - labels.mean()) <= 0.05
    )


def test_taxi_out_model_beats_constant_baseline(spark, large_dir, store):
    predictions = (
        queries.predict_taxi_out(spark, large_dir, store.root).toArrow().to_pandas()
    )
    rmse = math.sqrt(
        ((predictions.predicted_minutes - predictions.taxi_out_minutes) ** 2).mean()
    )
    assert rmse <= 0.7 * predictions.taxi_out_minutes.std()
    assert store.read(
        "predicted_minutes_quality"
    ).first().root_mean_squared_error == pytest.approx(rmse)


@parametrize_outcomes
def test_predictions_are_independent_of_holdout_outcomes_and_partitioning(
    spark, medium_dir, store, outcome
):
    flights = read_table(spark, medium_dir, "flights")
    is_holdout = F.col("flight_date") >= DEFAULT_CUTOFF
    perturbed_df = flights.repartition(5).withColumns(
        {
            "departure_delay_minutes": F.col("departure_delay_minutes")
            + is_holdout.cast("int") * 50,
            "taxi_out_minutes": F.col("taxi_out_minutes") + is_holdout.cast("int") * 50,
            "tail_number": F.when(~is_holdout, F.col("tail_number")),
        }
    )
    original_predictions, perturbed_predictions = (
        collect_sorted(backtest(store, df, outcome), "flight_id", outcome.prediction)
        for df in (flights, perturbed_df)
    )
    assert original_predictions == perturbed_predictions


@parametrize_outcomes
def test_every_holdout_flight_gets_valid_prediction(spark, data_dir, store, outcome):
    flights = read_table(spark, data_dir, "flights")
    predictions = collect_sorted(backtest(store, flights, outcome))
    holdout_df = outcome.labelled(flights).where(F.col("flight_date") >= DEFAULT_CUTOFF)
    assert [row[:2] for row in predictions] == collect_sorted(
        holdout_df, "flight_id", outcome.label
    )
    assert all(
        0 <= row[2] < (1 if outcome.is_probability else math.inf) for row in predictions
    )


@parametrize_outcomes
@pytest.mark.parametrize(
    "past", [[], [flight()], [flight(), flight(carrier_code="X1")]]
)
def test_predicts_with_little_or_no_training_data(spark, store, outcome, past):
    unseen_flight = flight(
        flight_date=date(2025, 6, 1), carrier_code="??", origin_airport="???"
    )
    ((_, _, prediction),) = backtest(
        store, flights_df(spark, [*past, unseen_flight]), outcome
    ).collect()
    assert 0 <= prediction <= (0.5 if outcome.is_probability else 10)


@parametrize_outcomes
def test_fit_learns_weight_per_origin_at_high_cardinality(spark, outcome):
    disruptions = [
        {"is_cancelled": 1},
        {"departure_delay_minutes": 30, "taxi_out_minutes": 40},
    ]
    flights = [
        flight(origin_airport=str(n), **(overrides if n % 2 else {}))
        for n in range(5000)
        for overrides in disruptions
    ]
    weights = dict(fit(outcome.labelled(flights_df(spark, flights)), outcome).collect())
    assert all(weights[f"origin={n}"] * (1 if n % 2 else -1) > 0 for n in range(5000))


def test_forecast_beats_carrier_mean_baseline(spark, large_dir):
    baseline_sql = """SELECT carrier_code, avg(departure_delay_minutes) FROM flights
        WHERE is_cancelled = 0 AND departure_delay_minutes IS NOT NULL AND flight_date < '2025-03-01'
        GROUP BY 1"""
    carrier_means = dict(run_sql(baseline_sql, large_dir)[1])
    forecasts = queries.forecast_monthly_delay(spark, large_dir).toArrow().to_pandas()
    assert len(forecasts) == 12 * len(carrier_means)

    def weighted_abs_error(predicted) -> float:
        return (
            (predicted - forecasts.actual_delay_min).abs() * forecasts.flights
        ).sum()

    assert weighted_abs_error(forecasts.forecast_delay_min) <= 0.9 * weighted_abs_error(
        forecasts.carrier_code.map(carrier_means)
    )


def test_forecast_is_finite_and_ignores_holdout_flights(spark, data_dir):
    flights = read_table(spark, data_dir, "flights")
    train_df = flights.where(F.col("flight_date") < DEFAULT_FIRST_MONTH).repartition(3)
    full_forecast, train_only_forecast = (
        collect_sorted(
            forecast_monthly_delay(df),
            "carrier_code",
            "month_start",
            "forecast_delay_min",
        )
        for df in (flights, train_df)
    )
    assert full_forecast == train_only_forecast and all(
        math.isfinite(row[2]) for row in full_forecast
    )


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_route_clusters_are_compact_ordered_and_deterministic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clustered_df = queries.cluster_route_profiles(spark, data_dir)
    routes = clustered_df.toArrow().to_pandas()
    profiles = routes[list(PROFILE_FEATURES)].to_numpy()
    points = (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)
    centroids = np.array(
        [points[routes.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == routes.cluster).mean() >= 0.98
    assert ((points - centroids[routes.cluster]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    repartitioned_df = read_table(spark, data_dir, "flights").repartition(3)
    assert collect_sorted(
        cluster_routes(build_route_profiles(repartitioned_df))
    ) == collect_sorted(clustered_df)


@pytest.mark.parametrize("delays", [[], [5], [5, 5, 5], [5, 5, 40]])
def test_fewer_profiles_than_clusters(spark, delays):
    flights = [
        flight(destination_airport=str(n), departure_delay_minutes=d)
        for n, d in enumerate(delays)
    ]
    clustered_df = cluster_routes(build_route_profiles(flights_df(spark, flights * 20)))
    assert collect_sorted(clustered_df, "avg_delay_min", "cluster") == [
        (delay, int(delay > 5)) for delay in delays
    ]
