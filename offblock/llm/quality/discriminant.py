"""Regularised quadratic discriminant analysis for two classes (Friedman, 1989)."""

from dataclasses import dataclass

import numpy as np

# Variance floor for features that are constant in the training data.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution, with its covariance stored as a Cholesky factor."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each sample, up to a constant that depends only on the dimension."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        return (
            -np.square(whitened).sum(axis=0) / 2 - np.log(self.factor.diagonal()).sum()
        )


@dataclass(frozen=True)
class Discriminant:
    """A binary classifier with one Gaussian each for labels 0 and 1, and the prior log odds of label 1."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "Discriminant":
        """Fit the model from the `compute_moments` output for each class.

        Each class covariance is shrunk towards the overall covariance by `pooling`, then towards
        the diagonal of the overall covariance by `shrinkage`. An empty class uses the overall moments.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        overall_moments = moments.sum(axis=0)
        _, overall_covariance = _mean_and_covariance(overall_moments)
        diagonal = np.diag(np.maximum(overall_covariance.diagonal(), _MIN_VARIANCE))

        def fit_gaussian(class_moments: np.ndarray) -> Gaussian:
            mean, covariance = _mean_and_covariance(
                class_moments if class_moments[0, 0] else overall_moments
            )
            pooled = (1 - pooling) * covariance + pooling * overall_covariance
            return Gaussian(
                mean,
                np.linalg.cholesky((1 - shrinkage) * pooled + shrinkage * diagonal),
            )

        n_poor, n_good = moments[:, 0, 0]
        return cls(
            fit_gaussian(moments[0]),
            fit_gaussian(moments[1]),
            float(np.log((n_good + 1) / (n_poor + 1))),
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each sample."""
        log_odds = (
            self.prior_log_odds
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def compute_moments(features: np.ndarray) -> np.ndarray:
    """Return the sample count, feature sums and sums of products as one matrix, additive across batches."""
    augmented = np.column_stack([np.ones(len(features)), features])
    return augmented.T @ augmented


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
