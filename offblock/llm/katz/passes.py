"""Process a model in passes, so that only one pass's shuffle files are on disk at a time.

Backoff weights and token probabilities depend only on unigrams and on entries with the same `w1`.
Passes therefore use `w1` as the partition key, and results do not depend on the number of passes.
"""

from dataclasses import dataclass

import numpy as np

# Below this token count, shuffles are too small to be worth splitting.
TOKENS_PER_PASS = 2**22
# At this many passes, one pass's shuffle files are smaller than the model itself.
MOST_PASSES = 8

# Partition column for model entries, giving one directory per pass.
PASS = "pass"


@dataclass(frozen=True)
class Pass:
    """One of `count` passes."""

    number: int
    count: int

    def takes(self, w1: np.ndarray) -> np.ndarray:
        return w1 % self.count == self.number


def plan_passes(tokens: int) -> list[Pass]:
    """Return the passes for a model trained on the given number of tokens."""
    n_passes = min(tokens // TOKENS_PER_PASS + 1, MOST_PASSES)
    return [Pass(number, n_passes) for number in range(n_passes)]
