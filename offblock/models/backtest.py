"""Model backtesting with a time-based train/test split."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.models.quality import amount_quality, probability_quality
from offblock.models.schedule import Outcome, fit, predict
from offblock.sources.store import Store

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = date(2025, 1, 1)


def backtest(
    store: Store, flights: DataFrame, outcome: Outcome, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on flights before `cutoff` and score the remaining flights with the persisted model.

    Writes the tables `<prediction>_model`, `_scores` and `_quality`, and returns the scores.
    """
    model_table, scores_table, quality_table = (
        f"{outcome.prediction}_{s}" for s in ("model", "scores", "quality")
    )
    labelled = outcome.labelled(flights)
    is_training = F.col("flight_date") < cutoff
    evaluate = probability_quality if outcome.is_probability else amount_quality
    with store.update() as update:
        update.replace(model_table, fit(labelled.filter(is_training), outcome))
        scored = predict(
            labelled.filter(~is_training), update.read(model_table), outcome
        )
        update.replace(
            scores_table, scored.select("flight_id", outcome.label, outcome.prediction)
        )
        update.replace(
            quality_table,
            evaluate(update.read(scores_table), outcome.label, outcome.prediction),
        )
        log.info("%s: %s", quality_table, update.read(quality_table).first().asDict())
    return store.read(scores_table)
