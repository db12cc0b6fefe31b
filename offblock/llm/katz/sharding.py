"""Shard assignment that co-locates each token with all model entries its probability can depend on.

Those entries share the token's previous word, so that word is the shard key. To reduce skew, a
frequent word is split over a square grid of cells: the token selects the column, and the word two
positions back selects the row. An entry missing one of these keys is replicated across a whole row or
column. Finally, a shard skewed by a few hot n-grams is replicated, and documents are spread over its replicas.
"""

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.katz.model import KatzModel, explode_ngrams, word_columns
from offblock.llm.katz.vocabulary import Vocabulary
from offblock.llm.support.words import (
    mix,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# Limit each cell to half a shard's load so that hash assignment keeps the shards balanced.
_CELLS_PER_SHARD = 2


class Sharding:
    """Shard layout of a model, sized for a single pass. Stores only a few numbers per shard."""

    def __init__(
        self,
        order: int,
        tokens: int,
        vocabulary: Vocabulary,
        num_passes: int,
        shards: int,
    ) -> None:
        self._order = order
        self._tokens = max(tokens // num_passes, 1)
        self._shards = shards
        self._axes = ["w0", "w2"][: order - 1]
        cells_per_word = vocabulary.counts / self._tokens * shards * _CELLS_PER_SHARD
        self._sides = np.append(
            np.ceil(cells_per_word[cells_per_word > 1] ** (1 / len(self._axes))), 1
        ).astype(np.int64)
        self._copies = np.ones(shards, np.int64)
        self._first_copy = lengths_to_offsets(self._copies)

    def copy_busy_shards(self, model: KatzModel) -> None:
        """Set each shard's replica count in proportion to its expected token load."""
        num_tasks = max(
            self._shards, int(model.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        hot_threshold = self._tokens / num_tasks
        hot_bundles = model.stored("grams", self._order).filter(
            F.array_max(F.map_keys("frequencies")) > hot_threshold
        )
        hot_ngrams = (
            explode_ngrams(hot_bundles, self._order)
            .filter(F.col("count") > hot_threshold)
            .toArrow()
        )
        shard_ids = self.home(
            {name: hot_ngrams[name].to_numpy() for name in word_columns(self._order)}
        )
        loads = 1 / self._shards + np.bincount(
            shard_ids, hot_ngrams["count"].to_numpy() / self._tokens, self._shards
        )
        self._copies = np.round(loads * num_tasks).astype(np.int64)
        self._first_copy = lengths_to_offsets(self._copies)

    def __len__(self) -> int:
        """Return the number of shards, including replicas."""
        return int(self._first_copy[-1])

    def home(self, words: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the single shard where each entry is aggregated, substituting a hash for any missing word."""
        fallback_keys = {
            axis: mix(*words.values()).view(np.int64)
            for axis in self._axes
            if axis not in words
        }
        return self._cells({**words, **fallback_keys})[1]

    def needs_only_at_home(self, length: int) -> bool:
        """Return whether n-grams of this length contain all the words needed to select a single cell."""
        return length > len(self._axes)

    def to_copies(self, bundles_df: DataFrame) -> DataFrame:
        """Emit each bundle once per replica of its shard."""
        offsets = F.from_json(
            F.lit(json.dumps(self._first_copy.tolist())), "array<int>"
        )
        shard = F.col("shard")
        return bundles_df.select(
            F.explode(F.sequence(offsets[shard], offsets[shard + 1] - 1)).alias(
                "shard"
            ),
            "bundle",
        )

    def of_tokens(
        self, words: Mapping[str, np.ndarray], doc_keys: np.ndarray
    ) -> np.ndarray:
        """Return the shard replica for each token, given its words by column name and its document key."""
        _, shard_ids = self._cells(words)
        return (
            self._first_copy[shard_ids]
            + mix(doc_keys).view(np.int64) % self._copies[shard_ids]
        )

    def of_entries(
        self, words: Mapping[str, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each entry index with every shard replica that needs the entry."""
        entry_indices, shard_ids = self._cells(words)
        parent_indices, replicas = _expand_ranges(self._copies[shard_ids])
        return (
            entry_indices[parent_indices],
            self._first_copy[shard_ids[parent_indices]] + replicas,
        )

    def _cells(self, words: Mapping[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        entry_indices = np.arange(len(words["w1"]))
        grid_sizes = self._sides.take(words["w1"], mode="clip")
        cell_ids = np.zeros(len(entry_indices), np.int64)
        for axis in self._axes:
            if axis in words:
                cell_ids = (
                    cell_ids * grid_sizes + words[axis][entry_indices] % grid_sizes
                )
            else:
                parent_indices, coordinates = _expand_ranges(grid_sizes)
                entry_indices = entry_indices[parent_indices]
                grid_sizes = grid_sizes[parent_indices]
                cell_ids = cell_ids[parent_indices] * grid_sizes + coordinates
        return entry_indices, (
            mix(words["w1"][entry_indices], cell_ids) % self._shards
        ).view(np.int64)


def _expand_ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with 0 <= j < lengths[i], as two parallel arrays."""
    offsets = lengths_to_offsets(lengths)
    parent_indices = offsets_to_parent_indices(offsets)
    return parent_indices, np.arange(len(parent_indices)) - offsets[parent_indices]
