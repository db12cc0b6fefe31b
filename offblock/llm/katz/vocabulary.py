"""Integer encoding of tokens.

Words are identified by hash. The most frequent words are encoded by frequency rank instead, which makes
n-grams much smaller. This only affects the encoding: the model retains every word seen in training.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.llm.support.words import split_words

MOST_RANKED = 2**20

# All hashes are greater than any rank. The smallest serves as both the end token and the start-of-text padding.
FIRST_HASH = BOUNDARY = 2**62


class Vocabulary:
    """Index of up to `MOST_RANKED` frequent words, with their `counts` in rank order."""

    def __init__(self, frequent_words: DataFrame) -> None:
        table = frequent_words.toArrow().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        self._words = pd.Index(table["word"].to_numpy())
        self.counts = table["count"].to_numpy()

    def codes(self, words: np.ndarray) -> np.ndarray:
        ranks = self._words.get_indexer(words)
        return np.where(ranks >= 0, ranks, words)

    def grams(self, texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return columns of token codes at lags 0 to `order` - 1, and the token count of each text."""
        hashes, offsets = tokenize_to_hashes(texts)
        columns = [self.codes(hashes)]
        while len(columns) < order:
            columns.append(np.roll(columns[-1], 1))
            columns[-1][offsets[:-1]] = columns[0][-1]
        return columns, np.diff(offsets)


def tokenize_to_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the ASCII-lowercased words, with an end token after each text, and the text offsets."""
    words = split_words(texts)
    hashes = (words.hashes >> 2).view(np.int64) | FIRST_HASH
    return np.insert(hashes, words.offsets[1:], BOUNDARY), words.offsets + np.arange(
        len(words.offsets)
    )
