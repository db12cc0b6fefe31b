"""Route n-grams to model shards and look up their probabilities."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.katz.model import (
    KatzModel,
    ModelSummary,
    discount_counts,
    opened,
    word_columns,
)
from offblock.llm.katz.passes import Pass
from offblock.llm.katz.sharding import Sharding
from offblock.llm.katz.vocabulary import FIRST_HASH, Vocabulary
from offblock.llm.support import bundles
from offblock.llm.support.words import mix

# Sentinel word id meaning that no rare-word count lookup is pending.
RESOLVED = 0

# Sorts after the model's table names, so a shard's entries are loaded before its probes.
_PROBES = "visitors"
_MAX_BUFFERED_BUNDLES = _BATCHES_AT_ONCE = 32


class Shard:
    """In-memory index of the model entries needed to score one shard's tokens."""

    def __init__(self, summary: ModelSummary, word_probabilities: np.ndarray) -> None:
        self._discounts = summary.discounts
        self._word_probabilities = word_probabilities
        self._tables: dict[tuple[str, int], tuple[pd.Index, np.ndarray]] = {}

    def load(self, table: str, order: int, columns: np.ndarray) -> None:
        n_words = order if table == "grams" else order - 1
        hash_index = pd.Index(mix(*columns[:n_words]))
        # On a hash collision, the first entry is used for both.
        unique_rows = slice(None) if hash_index.is_unique else ~hash_index.duplicated()
        self._tables[table, order] = (
            hash_index[unique_rows],
            columns[n_words:, unique_rows].copy(),
        )

    def probabilities(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each P(`words[0]` | `words[1:]`) and the rare word, if any, whose unigram factor is still pending."""
        order = len(words)
        if order == 1:
            return lookup_unigram_probabilities(words[0], self._word_probabilities)
        result = np.ones(words.shape[1])
        pending_words = np.full(words.shape[1], RESOLVED)
        context_matches, (totals, backoffs) = self._find(
            "contexts", order, words[1:], n_values=2
        )
        result[context_matches] = backoffs.view(np.float64)
        seen, (counts,) = self._find(
            "grams", order, words[:, context_matches], n_values=1
        )
        result[context_matches[seen]] = (
            discount_counts(counts, self._discounts[order - 1]) / totals[seen]
        )
        unseen = np.delete(np.arange(len(result)), context_matches[seen])
        lower_order_probabilities, pending_words[unseen] = self.probabilities(
            words[:-1, unseen]
        )
        result[unseen] *= lower_order_probabilities
        return result, pending_words

    def _find(
        self, table: str, order: int, words: np.ndarray, n_values: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up word sequences in a table, returning the indices of the matches and their values."""
        if (table, order) not in self._tables:
            return np.empty(0, np.int64), np.empty((n_values, 0), np.int64)
        hash_index, values = self._tables[table, order]
        positions = hash_index.get_indexer(mix(*words))
        matches = np.flatnonzero(positions >= 0)
        return matches, values[:, positions[matches]]


def lookup_unigram_probabilities(
    token_ids: np.ndarray, probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up the probabilities of ranked words. Unranked words get a placeholder of 1 and are returned as pending."""
    is_ranked = token_ids < FIRST_HASH
    result = np.ones(len(token_ids))
    result[is_ranked] = probabilities[token_ids[is_ranked]]
    return result, np.where(is_ranked, RESOLVED, token_ids)


def route_model_entries(
    model: KatzModel, table: str, order: int, sharding: Sharding, current_pass: Pass
) -> DataFrame:
    """Return a table's entries for the current pass, bundled for the shards that need them."""
    stored = model.stored(table, order, current_pass)

    def route_entries(columns: dict[str, np.ndarray]) -> bundles.Records:
        entries, shards = sharding.of_entries(columns)
        return shards, *(column[entries] for column in columns.values())

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[bundles.Records]:
        for batch in map(pa.concat_batches, batched(batches, _BATCHES_AT_ONCE)):
            yield route_entries(
                {name: batch[name].to_numpy() for name in batch.column_names}
            )

    def route_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[bundles.Records]:
        return (
            route_entries(
                dict(zip([*word_columns(order), "count"], ngrams, strict=True))
            )
            for ngrams in opened(batches)
        )

    if table == "contexts":
        entry_bundles = bundles.bundle_by_shard(stored, route_rows, len(sharding))
    elif sharding.needs_only_at_home(order):
        entry_bundles = sharding.to_copies(stored)
    else:
        entry_bundles = bundles.bundle_by_shard(
            stored.select("bundle"), route_bundles, len(sharding)
        )
    return _tag_with_table(entry_bundles, table, order)


def partition_by_shard(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition bundles by shard, then sort each partition by shard and `sort_columns`."""
    return df.repartition("shard").sortWithinPartitions("shard", *sort_columns)


def cogroup_entries_and_probes(
    entries: Iterable[DataFrame], probes: DataFrame
) -> DataFrame:
    """Cogroup by shard, ordering the `route_model_entries` output before the probe bundles to look up in it."""
    return partition_by_shard(
        reduce(DataFrame.union, [*entries, _tag_with_table(probes, _PROBES, 0)]),
        "table",
        "length",
    )


def iter_shard_probes(
    batches: Iterator[pa.RecordBatch], summary: ModelSummary, vocabulary: Vocabulary
) -> Iterator[tuple[Shard, np.ndarray]]:
    """Yield (loaded shard, probe batch) pairs from a partition of `cogroup_entries_and_probes` output."""
    word_probabilities = (
        discount_counts(vocabulary.counts, summary.discounts[0]) / summary.word_total
    )
    for rows in bundles.group_by_shard(batches):
        shard = Shard(summary, word_probabilities)
        for (table, order), group in groupby(rows, itemgetter("table", "length")):
            if table != _PROBES:
                shard.load(table, order, bundles.unbundle(group))
                continue
            for probes in map(bundles.unbundle, batched(group, _MAX_BUFFERED_BUNDLES)):
                yield shard, probes


def _tag_with_table(df: DataFrame, table: str, order: int) -> DataFrame:
    return df.withColumns({"table": F.lit(table), "length": F.lit(order)})
