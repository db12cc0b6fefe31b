"""Count the n-grams of a corpus and derive discounts and backoff weights from the counts."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.katz import vocabulary as words
from offblock.llm.katz.lookup import (
    RESOLVED,
    partition_by_shard,
    cogroup_entries_and_probes,
    route_model_entries,
    lookup_unigram_probabilities,
    iter_shard_probes,
)
from offblock.llm.katz.model import (
    BUNDLES_SCHEMA,
    NGRAMS_PER_BUNDLE,
    KatzModel,
    ModelSummary,
    contexts_schema,
    discount_counts,
    discount_count_column,
    opened,
    word_columns,
)
from offblock.llm.katz.passes import PASS, Pass, plan_passes
from offblock.llm.katz.sharding import Sharding
from offblock.llm.support import bundles
from offblock.llm.support.tasks import Columns, map_partitions, map_slices, slices
from offblock.llm.support.words import mix
from offblock.operators.joins import salted_join
from offblock.scratch import (
    materialize,
    release_shuffle_files,
    scratch_path,
    scratch_scope,
)

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_MAX_BUFFERED_SLICES = 4
_MAX_BUFFERED_BUNDLES = 512


@scratch_scope()
def train_katz(
    docs: DataFrame, folder: str, order: int = 3, keep_singletons: bool = True
) -> KatzModel:
    """Train a Katz backoff model of n-grams up to `order` on all full texts and write it to a new folder.

    Tokens are ASCII-lowercased words plus one end token per text; a null or empty text yields only the end
    token. Duplicate rows are all counted, and other columns are ignored. Every n-gram is stored by default.
    If `keep_singletons` is False, multi-word n-grams that occur once are pruned and handled by backoff, but
    still contribute to totals and discounts. Empty input gives a model where every word is out of vocabulary.
    """
    if order < 2:
        raise ValueError("backing off takes an order of 2 or more")
    spark = docs.sparkSession
    model = KatzModel(spark, folder)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    vocabulary, frequencies = _count_words(texts, model)
    num_tokens = _total_occurrences(frequencies)
    discounts = [good_turing(frequencies)]
    passes = plan_passes(num_tokens)
    min_count = 1 if keep_singletons else 2
    sharding = Sharding(
        order,
        num_tokens,
        vocabulary.value,
        len(passes),
        bundles.required_shard_count(3 * num_tokens // len(passes)),
    )
    unpruned_model = (
        model if keep_singletons else KatzModel(spark, scratch_path(spark, "counted"))
    )
    for length in range(2, order + 1):
        ngrams = unpruned_model.write(
            _count_ngrams(texts, vocabulary, length, sharding, len(passes)),
            "grams",
            length,
        )
        count_histogram = (
            ngrams.select(F.explode("frequencies")).groupBy("key").agg(F.sum("value"))
        )
        discounts.append(good_turing(Counter(dict(count_histogram.collect()))))
        if not keep_singletons:
            model.write(
                map_partitions(ngrams, _drop_singletons, BUNDLES_SCHEMA),
                "grams",
                length,
            )
        release_shuffle_files(spark)

    discounted_total = sum(
        float(discount_counts(np.int64(count), discounts[0])) * freq
        for count, freq in frequencies.items()
    )
    word_total = num_tokens + (discounted_total >= num_tokens)
    # Estimate the number of unseen words from the singleton and doubleton counts (Chao, 1984).
    num_unseen = 1 + frequencies[1] * (frequencies[1] - 1) // (2 * frequencies[2] + 2)
    unseen_probability = (1 - discounted_total / word_total) / num_unseen
    unigram_stats = (
        num_tokens,
        frequencies.total(),
        word_total,
        num_unseen,
        unseen_probability,
    )
    summary = ModelSummary(order, *unigram_stats, discounts, len(passes), len(sharding))
    with scratch_scope():
        model.write(
            _compute_unigram_contexts(
                model, unpruned_model, summary, vocabulary, min_count
            ),
            "contexts",
            2,
        )
    for length in range(3, order + 1):
        for current_pass in passes:
            contexts = _compute_ngram_contexts(
                model,
                unpruned_model,
                summary,
                vocabulary,
                min_count,
                sharding,
                length,
                current_pass,
            )
            model.append(contexts, "contexts", length, current_pass)
            release_shuffle_files(spark)
    model.publish(summary)
    return model


def good_turing(frequencies: Counter[int]) -> list[float]:
    """Return Katz discounts for counts 0 to `MAX_DISCOUNTED_COUNT` + 1, given the number of n-grams with each count.

    A count is left undiscounted if the frequencies are too irregular to give a discount between 0 and 1.
    """
    discounts = [1.0] * (MAX_DISCOUNTED_COUNT + 2)
    cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * frequencies[MAX_DISCOUNTED_COUNT + 1]
    if cutoff_mass < frequencies[1]:
        correction = cutoff_mass / frequencies[1]
        for count in filter(frequencies.get, range(1, MAX_DISCOUNTED_COUNT + 1)):
            turing_ratio = (
                (count + 1) * frequencies[count + 1] / (count * frequencies[count])
            )
            if correction < turing_ratio < 1:
                discounts[count] = (turing_ratio - correction) / (1 - correction)
    return discounts


def _compute_count_histogram(ngram_counts: DataFrame) -> Counter[int]:
    """Return the number of n-grams with each count. N tokens yield at most sqrt(2N) distinct counts."""
    return Counter(dict(ngram_counts.groupBy("count").agg(F.count("*")).collect()))


def _total_occurrences(frequencies: Counter[int]) -> int:
    return sum(count * freq for count, freq in frequencies.items())


def _sum_by(
    key_columns: Sequence[np.ndarray], *values: np.ndarray | None
) -> list[np.ndarray]:
    """Return the distinct keys, followed by the per-key sums of each value array. Pass None to count rows."""
    group_ids, unique_hashes = pd.factorize(mix(*key_columns))
    representative_rows = np.empty(len(unique_hashes), np.int64)
    representative_rows[group_ids] = np.arange(len(group_ids))
    return [
        *(column[representative_rows] for column in key_columns),
        *(np.bincount(group_ids, value) for value in values),
    ]


def _count_by(
    key_columns: Sequence[np.ndarray], counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the distinct keys, followed by a column with the total count per key."""
    *distinct_keys, totals = _sum_by(key_columns, counts)
    return [*distinct_keys, totals.astype(np.int64)]


def _count_words(texts: DataFrame, model: KatzModel) -> tuple[Broadcast, Counter[int]]:
    """Write the count of every word and rank the most frequent words, up to the `MOST_RANKED` limit."""
    partial_counts = map_slices(
        texts,
        lambda batch: _count_by(words.tokenize_to_hashes(batch["text"])[:1]),
        "word long, count long",
    )
    with scratch_scope():
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        frequencies = _compute_count_histogram(word_counts)
        counts = np.array(sorted(frequencies, reverse=True), np.int64)
        count_cutoff = counts[
            np.cumsum([frequencies[count] for count in counts]) > words.MOST_RANKED
        ].max(initial=0)
        frequent_words = model.write(
            word_counts.where(F.col("count") > int(count_cutoff)), "frequent"
        )
        vocabulary = model.spark.sparkContext.broadcast(
            words.Vocabulary(frequent_words)
        )

        def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                (vocabulary.value.codes(batch["word"].to_numpy()), batch["count"])
                for batch in batches
            )

        model.write(
            map_partitions(word_counts, encode_words, "w0 long, count long"), "grams", 1
        )
    return vocabulary, frequencies


def _count_ngrams(
    texts: DataFrame,
    vocabulary: Broadcast,
    length: int,
    sharding: Sharding,
    num_passes: int,
) -> DataFrame:
    """Return all n-grams and their counts in storage format. Each slice is pre-aggregated before the shuffle."""
    column_names = word_columns(length)
    num_shards = len(sharding)

    def count_slice(batch: pa.RecordBatch) -> bundles.Records:
        *ngrams, counts = _count_by(vocabulary.value.grams(batch["text"], length)[0])
        return (
            ngrams[1] % num_passes * num_shards
            + sharding.home(dict(zip(column_names, ngrams, strict=True))),
            *ngrams,
            counts,
        )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[bundles.Records]:
        for buffered_slices in batched(slices(batches), _MAX_BUFFERED_SLICES):
            yield list(
                map(
                    np.concatenate, zip(*map(count_slice, buffered_slices), strict=True)
                )
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in bundles.group_by_shard(batches):
            totals = np.empty((length + 1, 0), np.int64)
            for chunk in batched(rows, _MAX_BUFFERED_BUNDLES):
                *ngrams, counts = np.concatenate(
                    [totals, bundles.unbundle(chunk)], axis=1
                )
                totals = np.stack(_count_by(ngrams, counts))
            # Sorting by the previous word reduces storage size by a third.
            yield _serialize_ngrams(
                totals.take(np.argsort(totals[1]), axis=1),
                *divmod(chunk[0]["shard"], num_shards),
            )

    return map_partitions(
        partition_by_shard(
            bundles.bundle_by_shard(texts, emit_partial_counts, num_passes * num_shards)
        ),
        merge_counts,
        BUNDLES_SCHEMA,
    )


def _serialize_ngrams(ngrams: np.ndarray, pass_number: int, shard: int) -> Columns:
    """Serialize the n-grams and counts of one shard and pass into storage rows."""
    _, payloads = bundles.bundle(
        np.arange(ngrams.shape[1]) // NGRAMS_PER_BUNDLE, *ngrams
    )
    counts_by_bundle = (
        ngrams[-1, start : start + NGRAMS_PER_BUNDLE]
        for start in range(0, ngrams.shape[1], NGRAMS_PER_BUNDLE)
    )
    frequencies = [
        list(zip(*np.unique(counts, return_counts=True), strict=True))
        for counts in counts_by_bundle
    ]
    return [shard] * len(payloads), payloads, frequencies, [pass_number] * len(payloads)


def _drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        ngrams = bundles.unbundle([row])
        yield _serialize_ngrams(
            ngrams.compress(ngrams[-1] > 1, axis=1), row[PASS], row["shard"]
        )


def _compute_unigram_contexts(
    model: KatzModel,
    unpruned_model: KatzModel,
    summary: ModelSummary,
    vocabulary: Broadcast,
    min_count: int,
) -> DataFrame:
    """Compute the `total` and `backoff` weight of each word that starts a bigram seen at least `min_count` times."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        unigram_probs = (
            discount_counts(vocabulary.value.counts, summary.discounts[0])
            / summary.word_total
        )
        for w0, w1, counts in opened(batches):
            keep_mask, (lower_order_probs, pending_words) = (
                counts >= min_count,
                lookup_unigram_probabilities(w0, unigram_probs),
            )
            discounted = discount_counts(counts, summary.discounts[1])
            yield _sum_by(
                [np.where(keep_mask, pending_words, RESOLVED), w1],
                counts,
                keep_mask * discounted,
                keep_mask * lower_order_probs,
            )

    schema = "w0 long, w1 long, occurrences double, seen double, shorter double"
    partial_sums = materialize(
        map_partitions(
            unpruned_model.stored("grams", 2).select("bundle"),
            compute_partial_sums,
            schema,
        )
    )
    rare_word_sums = salted_join(
        partial_sums.where(F.col("w0") != RESOLVED),
        model.read("grams", 1),
        ["w0"],
        "inner",
        ["w1"],
    )
    rare_word_sums = rare_word_sums.withColumn(
        "shorter",
        discount_count_column(F.col("count"), summary.discounts[0])
        / summary.word_total,
    )
    occurrences = F.sum("occurrences").cast("long")
    discounted = F.sum("seen")
    lower_order_probs = F.sum("shorter")
    # If discounting freed no probability mass, reserve one extra occurrence for words unseen in this context.
    total = occurrences + (discounted >= occurrences).cast("long")
    backoff = F.when(discounted > 0, (1 - discounted / total) / (1 - lower_order_probs))
    by_context = (
        partial_sums.where(F.col("w0") == RESOLVED)
        .unionByName(rare_word_sums.drop("count"))
        .groupBy("w1")
    )
    weights = by_context.agg(total.alias("total"), backoff.alias("backoff")).where(
        F.isnotnull("backoff")
    )
    return weights.withColumn(PASS, (F.col("w1") % summary.passes).cast("int"))


def _compute_ngram_contexts(
    model: KatzModel,
    unpruned_model: KatzModel,
    summary: ModelSummary,
    vocabulary: Broadcast,
    min_count: int,
    sharding: Sharding,
    length: int,
    current_pass: Pass,
) -> DataFrame:
    """Compute the same statistics as `_compute_unigram_contexts` for one pass's n-grams of length 3 or more.

    Each n-gram's suffix probability is looked up in its own shard. A context can span shards, so its sums are shuffled.
    """
    context_columns = word_columns(length)[1:]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[bundles.Records]:
        for shard, ngrams in iter_shard_probes(batches, summary, vocabulary.value):
            counts, (lower_order_probs, _) = ngrams[-1], shard.probabilities(
                ngrams[:-2]
            )
            keep_mask = counts >= min_count
            discounted = discount_counts(counts, summary.discounts[length - 1])
            *context, occurrences, discounted, lower_order_probs = _sum_by(
                ngrams[1:-1],
                counts,
                keep_mask * discounted,
                keep_mask * lower_order_probs,
            )
            shard_ids = sharding.home(dict(zip(context_columns, context, strict=True)))
            yield shard_ids, *context, occurrences.astype(
                np.int64
            ), discounted, lower_order_probs

    def compute_backoff_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for partial_sums in map(bundles.unbundle, bundles.group_by_shard(batches)):
            *context, occurrences, discounted, lower_order_probs = _sum_by(
                partial_sums[:-3], partial_sums[-3], *partial_sums[-2:].view(np.float64)
            )
            total = occurrences.astype(np.int64) + (discounted >= occurrences)
            yield [
                column[discounted > 0]
                for column in (
                    *context,
                    total,
                    (1 - discounted / total) / (1 - lower_order_probs),
                )
            ]

    suffix_entries = [
        route_model_entries(model, "contexts", length - 1, sharding, current_pass),
        route_model_entries(
            unpruned_model, "grams", length - 1, sharding, current_pass
        ),
    ]
    cogrouped = cogroup_entries_and_probes(
        suffix_entries,
        unpruned_model.stored("grams", length, current_pass).select("shard", "bundle"),
    )
    return map_partitions(
        partition_by_shard(
            bundles.bundle_by_shard(cogrouped, compute_partial_sums, len(sharding))
        ),
        compute_backoff_weights,
        contexts_schema(length),
    )
