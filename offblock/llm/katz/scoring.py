"""Score documents with a sharded model that does not need to fit on a single machine.

Tokens and model entries are shuffled to shards, where each token backs off from the highest-order n-gram
to the unigram. A join to look up the unigram count is needed only for words too rare to have a rank.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.katz.coding import encode_text_slices, decoded, get_ngrams_at
from offblock.llm.katz.lookup import (
    RESOLVED,
    partition_by_shard,
    cogroup_entries_and_probes,
    route_model_entries,
    lookup_unigram_probabilities,
    iter_shard_probes,
)
from offblock.llm.katz.model import (
    KatzModel,
    ModelSummary,
    discount_count_column,
    word_columns,
)
from offblock.llm.katz.passes import Pass
from offblock.llm.katz.sharding import Sharding
from offblock.llm.katz.vocabulary import Vocabulary
from offblock.llm.support import bundles
from offblock.llm.support.rows import with_unique_key
from offblock.llm.support.tasks import Columns, map_partitions
from offblock.llm.support.words import mix
from offblock.operators.joins import salted_join
from offblock.scratch import materialize, pinned_step

# Partial log-probability sums per document, for its resolved tokens and for each rare `w0` pending a count lookup.
_SUMS_SCHEMA = "key long, w0 long, tokens long, score double"


@pinned_step
def score_documents(
    docs: DataFrame, model: KatzModel, smoothing: float = 0.1
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_tokens`, `n_known`, `score` and `base_score`.

    `score` is the model's log10 probability of the whole text, including the end token, and is always finite.
    `base_score` is a unigram baseline with additive `smoothing`. A null or empty text is scored as just
    the end token. Null ids and duplicate rows are scored like any others, empty input gives empty
    output, and extra columns are ignored.
    """
    rows = with_unique_key(docs)
    summary = model.summary()
    vocabulary = model.spark.sparkContext.broadcast(Vocabulary(model.read("frequent")))
    texts = materialize(encode_text_slices(rows.select("key", "text"), vocabulary))

    def smoothed_probability[T: (np.ndarray, Column)](count: T) -> T:
        return (count + smoothing) / (
            summary.tokens + smoothing * (summary.distinct_tokens + 1)
        )

    known_probability = (
        discount_count_column(F.col("count"), summary.discounts[0]) / summary.word_total
    )
    word_probability = F.coalesce(known_probability, F.lit(summary.unseen_probability))
    passes = [Pass(number, summary.passes) for number in range(summary.passes)]
    sharding = Sharding(
        summary.order,
        summary.tokens,
        vocabulary.value,
        summary.passes,
        summary.shards_per_pass,
    )
    sharding.copy_busy_shards(model)
    key_shards = bundles.required_shard_count(
        (texts.agg(F.sum("tokens")).first()[0] or 0) // summary.passes
    )
    sums = (
        _compute_backoff_sums(
            texts, model, summary, vocabulary, sharding, key_shards, current
        )
        for current in passes
    )
    scores = _aggregate_document_scores(
        reduce(DataFrame.union, sums), model, word_probability
    )
    base_scores = _aggregate_document_scores(
        _compute_unigram_sums(texts, vocabulary, smoothed_probability),
        model,
        smoothed_probability(F.zeroifnull("count")),
    )
    scored_docs = rows.select("key", "doc_id").join(scores, "key")
    return scored_docs.join(
        base_scores.select("key", F.col("score").alias("base_score")), "key"
    ).drop("key")


def _sum_log_probabilities(
    keys: np.ndarray, probabilities: np.ndarray, pending_words: np.ndarray
) -> Columns:
    return _merge_partial_sums(
        keys, pending_words, np.ones_like(keys), np.log10(probabilities)
    )


def _merge_partial_sums(
    keys: np.ndarray,
    pending_words: np.ndarray,
    token_counts: np.ndarray,
    scores: np.ndarray,
) -> Columns:
    partial_sums = pa.table(
        {"key": keys, "w0": pending_words, "tokens": token_counts, "score": scores}
    )
    sums = partial_sums.group_by(["key", "w0"], use_threads=False).aggregate(
        [("tokens", "sum"), ("score", "sum")]
    )
    return [column.to_numpy() for column in sums.columns]


@pinned_step
def _compute_unigram_sums(
    texts: DataFrame,
    vocabulary: Broadcast,
    probability: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        probabilities = probability(vocabulary.value.counts)
        return (
            _sum_log_probabilities(
                keys, *lookup_unigram_probabilities(token_ids, probabilities)
            )
            for keys, token_ids in decoded(batches)
        )

    return map_partitions(texts, aggregate_partition, _SUMS_SCHEMA)


@pinned_step
def _compute_backoff_sums(
    texts: DataFrame,
    model: KatzModel,
    summary: ModelSummary,
    vocabulary: Broadcast,
    sharding: Sharding,
    key_shards: int,
    current: Pass,
) -> DataFrame:
    column_names = word_columns(summary.order)

    def select_pass_ngrams(keys: np.ndarray, token_ids: np.ndarray) -> list[np.ndarray]:
        positions = np.flatnonzero(np.roll(current.takes(token_ids), 1))
        return [keys[positions], *get_ngrams_at(token_ids, positions, summary.order)]

    def route_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[bundles.Records]:
        for chunks in batched(
            (select_pass_ngrams(*text_slice) for text_slice in decoded(batches)),
            2 * current.count,
        ):
            keys, *words = np.concatenate(chunks, axis=1)
            yield sharding.of_tokens(
                dict(zip(column_names, words, strict=True)), keys
            ), keys, *words

    def score_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[bundles.Records]:
        for shard, probes in iter_shard_probes(batches, summary, vocabulary.value):
            sums = _sum_log_probabilities(probes[0], *shard.probabilities(probes[1:]))
            yield mix(sums[0]) % key_shards, *sums

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for *int_columns, scores in map(
            bundles.unbundle, bundles.group_by_shard(batches)
        ):
            yield _merge_partial_sums(*int_columns, scores.view(np.float64))

    entries = [
        route_model_entries(model, table, order, sharding, current)
        for table in ("contexts", "grams")
        for order in range(2, summary.order + 1)
    ]
    probe_bundles = bundles.bundle_by_shard(texts, route_tokens, len(sharding))
    # A document has partial sums in nearly as many shards as it has words, so bundle these for the shuffle too.
    return map_partitions(
        partition_by_shard(
            bundles.bundle_by_shard(
                cogroup_entries_and_probes(entries, probe_bundles),
                score_tokens,
                key_shards,
            )
        ),
        aggregate_partition,
        _SUMS_SCHEMA,
    )


@pinned_step
def _aggregate_document_scores(
    sums: DataFrame, model: KatzModel, probability: Column
) -> DataFrame:
    """Aggregate sums per document, scoring pending words with `probability`, an expression over a nullable `count`."""
    token_count = F.col("tokens")
    resolved_sums = sums.filter(F.col("w0") == RESOLVED).select(
        "key", token_count, token_count.alias("known"), "score"
    )
    pending_with_counts = salted_join(
        sums.filter(F.col("w0") != RESOLVED),
        model.read("grams", 1),
        ["w0"],
        "left",
        ["key"],
    )
    known_count = F.when(F.col("count").isNull(), 0).otherwise(token_count)
    rare_word_sums = pending_with_counts.select(
        "key",
        token_count,
        known_count,
        F.col("score") + token_count * F.log10(probability),
    )
    totals = (
        F.sum(token_count).alias("n_tokens"),
        F.sum("known").alias("n_known"),
        F.sum("score").alias("score"),
    )
    return resolved_sums.union(rare_word_sums).groupBy("key").agg(*totals)
