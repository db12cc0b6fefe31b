"""Predict flight outcomes from schedule features alone.

Each model is a generalised linear model with one weight per term, such as `origin=MIA` or `hour=7`.
Flights with the same terms are aggregated into one weighted row, so fitting takes a single pass over
the flights. A model is a plain table of weights that can be stored, read and joined like any other.

Weights are fitted by Newton's method, using aggregates over co-occurring term pairs. Unlike Spark's
built-in solvers, this both supports any number of terms and converges tightly enough to be reproducible.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.columns import as_flag
from offblock.functions.flights import departure_hour, has_delay, is_late, is_operated
from offblock.operators.joins import join_lookup
from offblock.operators.reshape import stack_records
from offblock.operators.totals import sums
from offblock.schemas import NATURAL_KEY
from offblock.scratch import materialize
from offblock.sources.tables import literal_table

INTERCEPT = "intercept"

# Much finer than the weights' uncertainty, but much coarser than floating-point noise from parallel summation.
_WEIGHT_DECIMALS = 6

# Step tolerance and iteration limit. Convergence is quadratic, so the remaining error is about the last step squared.
_LAST_STEP, _MOST_STEPS = 1e-4, 50


@dataclass(frozen=True)
class Outcome:
    """A prediction target and the factors used to predict it.

    `labelled` filters to flights with a known outcome and provides it in the column named by `label`.
    `shrinkage` is the L2 regularisation strength, which pulls the weights of rare terms toward zero.
    """

    label: str
    prediction: str
    is_probability: bool
    factors: tuple[str, ...]
    labelled: Callable[[DataFrame], DataFrame]
    shrinkage: float = 3.0


LATE_DEPARTURE = Outcome(
    label="is_late",
    prediction="late_probability",
    is_probability=True,
    factors=("carrier", "origin", "month", "weekday", "hour"),
    labelled=lambda flights: flights.where(has_delay()).withColumn(
        "is_late", as_flag(is_late())
    ),
)
CANCELLATION = Outcome(
    label="is_cancelled",
    prediction="cancel_probability",
    is_probability=True,
    factors=("carrier", "origin", "month", "hour"),
    labelled=lambda flights: flights,
)
TAXI_OUT = Outcome(
    label="taxi_out_minutes",
    prediction="predicted_minutes",
    is_probability=False,
    factors=("carrier", "origin", "hour"),
    labelled=lambda flights: flights.where(
        is_operated() & F.isnotnull("taxi_out_minutes")
    ),
)


def _feature_terms(outcome: Outcome) -> dict[str, Column]:
    levels = {
        "carrier": F.col("carrier_code"),
        "origin": F.col("origin_airport"),
        "month": F.month("flight_date"),
        "weekday": F.weekday("flight_date") + 1,
        "hour": departure_hour(),
    }
    return {
        factor: F.concat_ws("=", F.lit(factor), levels[factor])
        for factor in outcome.factors
    }


def fit(train_df: DataFrame, outcome: Outcome) -> DataFrame:
    """Fit a model to labelled flights and return a `weight` for every `term` in the training data."""
    terms = [term.alias(factor) for factor, term in _feature_terms(outcome).items()]
    stats = materialize(
        train_df.groupBy(terms).agg(
            F.count("*").alias("flights"), F.sum(outcome.label).alias("total")
        )
    )
    count, total, *term_sets = stats.agg(
        *sums("flights", "total"), *map(F.collect_set, outcome.factors)
    ).first()
    prior = pd.Series(
        0.0, [INTERCEPT, *sorted(term for term_set in term_sets for term in term_set)]
    )
    if count:
        prior[INTERCEPT] = (
            math.log((total + 1) / (count - total + 1))
            if outcome.is_probability
            else total / count
        )

    def to_df(weights: pd.Series) -> DataFrame:
        return literal_table(
            train_df.sparkSession, list(weights.items()), "term string, weight double"
        )

    weights = prior
    for _ in range(_MOST_STEPS):
        scored = _with_score(
            stats,
            map(F.col, outcome.factors),
            weights[INTERCEPT],
            to_df(weights),
            outcome.factors,
        )
        step = _newton_step(
            _aggregate_term_pairs(scored, outcome), weights - prior, outcome.shrinkage
        )
        if not outcome.is_probability or np.abs(step).max() < _LAST_STEP:
            return to_df((weights + step).round(_WEIGHT_DECIMALS))
        # Cap the step size: the logit link is highly non-linear, so a large step would overshoot.
        weights = weights + step / max(np.abs(step).max(), 1)
    raise ArithmeticError(f"the model of {outcome.label} did not converge")


def predict(flights: DataFrame, weights: DataFrame, outcome: Outcome) -> DataFrame:
    """Add a prediction column using stored model weights. Also works for flights that have not yet departed."""
    intercept = weights.where(F.col("term") == INTERCEPT).first().weight
    scored = _with_score(
        flights, _feature_terms(outcome).values(), intercept, weights, NATURAL_KEY
    )
    return scored.withColumn(
        outcome.prediction, F.greatest(_apply_inverse_link(outcome), F.lit(0.0))
    ).drop("_score")


def _with_score(
    df: DataFrame,
    terms: Iterable[Column],
    intercept: float,
    weights: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    scored = df.withColumn("_score", F.lit(float(intercept)))
    for term in terms:
        joined = join_lookup(
            scored.withColumn("term", term),
            weights,
            ["term"],
            "left",
            spread_by=spread_by,
        )
        scored = joined.withColumn(
            "_score", F.col("_score") + F.zeroifnull("weight")
        ).drop("term", "weight")
    return scored


def _apply_inverse_link(outcome: Outcome) -> Column:
    return (
        1 / (1 + F.exp(-F.col("_score"))) if outcome.is_probability else F.col("_score")
    )


def _aggregate_term_pairs(scored: DataFrame, outcome: Outcome) -> pd.DataFrame:
    """Sum `residual` and `curvature` for each co-occurring term pair (`one`, `other`), including self-pairs.

    The size of the collected result depends on carrier and origin cardinality, not on the number of flights.
    """
    expected = _apply_inverse_link(outcome)
    count = F.col("flights")
    variance = expected * (1 - expected) if outcome.is_probability else 1.0
    terms = [F.lit(INTERCEPT), *map(F.col, outcome.factors)]
    pairs = stack_records(
        {"one": left, "other": right}
        for left, right in combinations_with_replacement(terms, 2)
    )
    fitted = scored.withColumns(
        {"residual": F.col("total") - count * expected, "curvature": count * variance}
    )
    return (
        fitted.select("*", pairs)
        .groupBy("one", "other")
        .agg(*sums("residual", "curvature"))
        .toArrow()
        .to_pandas()
    )


def _newton_step(
    pairs: pd.DataFrame, deviations: pd.Series, shrinkage: float
) -> np.ndarray:
    """Solve the sparse linear system for the weight update using preconditioned conjugate gradients."""
    is_diagonal = pairs.one == pairs.other
    size = len(deviations)
    self_pairs = (
        pairs[is_diagonal].set_index("one").reindex(deviations.index, fill_value=0)
    )
    rows, cols = (
        deviations.index.get_indexer(pairs[name][~is_diagonal])
        for name in ("one", "other")
    )
    off_diag = pairs.curvature[~is_diagonal].to_numpy()
    diag = self_pairs.curvature.to_numpy() + shrinkage

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        cross_sum = np.bincount(rows, off_diag * vector[cols], size) + np.bincount(
            cols, off_diag * vector[rows], size
        )
        return diag * vector + cross_sum

    residual = (self_pairs.residual - shrinkage * deviations).to_numpy()
    step, direction = np.zeros(size), residual / diag
    initial_error = error = residual @ direction
    while error > initial_error * 1e-26:
        hessian_product = apply_hessian(direction)
        alpha = error / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        prev_error = error
        error = residual @ (residual / diag)
        direction = residual / diag + error / prev_error * direction
    return step
