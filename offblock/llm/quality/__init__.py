"""Document quality classification using regularised quadratic discriminant analysis."""

from offblock.llm.quality.classifier import (
    THRESHOLD,
    fit_quality,
    keep_good,
    score_quality,
)
from offblock.llm.quality.discriminant import Discriminant

__all__ = ["THRESHOLD", "Discriminant", "fit_quality", "keep_good", "score_quality"]
