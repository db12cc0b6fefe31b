"""Test the partitioned Katz backoff model against an in-memory reference implementation."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from offblock.llm import queries
from offblock.llm.katz import KatzModel, passes, score_documents, train_katz, vocabulary
from offblock.llm.katz.training import good_turing
from offblock.llm.support import bundles
from tests.building import read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents_from_texts, tokenize
from tests.planning import capture_write_plans

START, END = object(), object()


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [*[START] * (order - 1), *tokenize(text), END]
    return [tuple(tokens[n : n + order]) for n in range(len(tokens) - order + 1)]


class ReferenceKatzModel:
    def __init__(
        self, texts: list[str | None], order: int, keep_singletons: bool = True
    ) -> None:
        self.order = order
        self.least = 1 if keep_singletons else 2
        self.after = defaultdict(Counter)
        counts_by_order = [
            Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
            for n in range(1, order + 1)
        ]
        counts_of_counts = [Counter(counts.values()) for counts in counts_by_order]
        self.discounts = list(map(good_turing, counts_of_counts))
        self.unseen = 1 + math.comb(counts_of_counts[0][1], 2) // (
            counts_of_counts[0][2] + 1
        )
        for counts in counts_by_order:
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
        self.estimates = cache(self.estimates)

    def estimates(self, context: tuple) -> tuple[dict, float]:
        counts = self.after[context]
        discounts = self.discounts[len(context)]
        discounted = {
            word: n * discounts[min(n, 6)]
            for word, n in counts.items()
            if n >= self.least or not context
        }
        total = counts.total() + (sum(discounted.values()) >= counts.total())
        normalizer = (
            1 - sum(self.probability(context[1:], word) for word in discounted)
            if context
            else self.unseen
        )
        return {word: n / total for word, n in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / normalizer

    def probability(self, context: tuple, word: object) -> float:
        probabilities, backoff = self.estimates(context)
        return probabilities.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in extract_ngrams(text, self.order)
        )


def zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    words = (
        [f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(30))]
        for _ in range(count)
    )
    return list(map(" ".join, words))


def test_discounts_match_katz_formula_or_default_to_one():
    discounts = good_turing(Counter({1: 120, 2: 40, 3: 20, 4: 12, 5: 8, 6: 5}))
    assert discounts == pytest.approx([1, 5 / 9, 2 / 3, 11 / 15, 7 / 9, 2 / 3, 1])
    assert good_turing(Counter({1: 10, 2: 9, 3: 3})) == [1, 1, 0.5, 1, 1, 1, 1]
    assert good_turing(Counter({1: 5, 6: 1})) == good_turing(Counter()) == [1] * 7


@pytest.mark.parametrize(
    ("order", "keep_singletons", "most_ranked", "ways"),
    [(2, False, 0, 4), (4, True, 20, 1024)],
)
def test_scores_match_reference_and_probabilities_sum_to_one(
    spark, tmp_path, monkeypatch, order, keep_singletons, most_ranked, ways
):
    monkeypatch.setattr(bundles, "FAN_OUT", ways)
    monkeypatch.setattr(vocabulary, "MOST_RANKED", most_ranked)
    train_texts = zipf_texts(0, 300)
    train_katz(
        documents_from_texts(spark, train_texts), str(tmp_path), order, keep_singletons
    )
    reference = ReferenceKatzModel(train_texts, order, keep_singletons)
    texts = [*train_texts[:50], *zipf_texts(1, 100), "never seen"]
    scored_df = score_documents(
        documents_from_texts(spark, texts), KatzModel(spark, str(tmp_path))
    )
    assert_same_rows(
        scored_df.select("doc_id", "score").collect(),
        enumerate(map(reference.score, texts)),
    )
    for *context, _ in extract_ngrams(
        f"{train_texts[0]} {train_texts[1]} unseen w1", order
    ):
        in_vocab_mass = sum(
            reference.probability(tuple(context), word) for word in reference.after[()]
        )
        assert in_vocab_mass + reference.unseen * reference.probability(
            tuple(context), "unseen"
        ) == pytest.approx(1, abs=1e-12)


def test_multi_pass_training_and_scoring_match_reference(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(passes, "TOKENS_PER_PASS", 100)
    monkeypatch.setattr(passes, "MOST_PASSES", 3)
    train_texts = zipf_texts(0, 300)
    model = train_katz(documents_from_texts(spark, train_texts), str(tmp_path))
    file_partitions = (
        model.read("contexts", 3)
        .selectExpr("_metadata.file_path", "w1 % 3")
        .distinct()
        .collect()
    )
    assert len(file_partitions) == len(dict(file_partitions)) and set(
        dict(file_partitions).values()
    ) == {0, 1, 2}
    reference = ReferenceKatzModel(train_texts, order=3)
    texts = [*train_texts[:50], *zipf_texts(1, 100), "never seen"]
    scored_df = score_documents(documents_from_texts(spark, texts), model).select(
        "doc_id", "n_tokens", "score"
    )
    expected = [
        (doc_id, len(tokenize(text)) + 1, reference.score(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(scored_df.collect(), expected)


def test_scoring_prunes_model_partitions_and_scans_text_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(passes, "TOKENS_PER_PASS", 100)
    monkeypatch.setattr(passes, "MOST_PASSES", 2)
    texts = [*zipf_texts(0, 100), "again and " * 500, None]
    documents_from_texts(spark, texts).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    model = train_katz(docs_df, str(tmp_path / "model"))
    monkeypatch.undo()
    plans = capture_write_plans(monkeypatch, "formatted")
    scored_df = score_documents(docs_df, model).select("doc_id", "score")
    assert_same_rows(
        scored_df.collect(),
        enumerate(map(ReferenceKatzModel(texts, order=3).score, texts)),
    )
    assert len(re.findall(r"ReadSchema: .*text:string", "".join(plans))) == 1
    assert Counter(
        re.findall(r"PartitionFilters: .*pass#\d+ = (\d)", "".join(plans))
    ) == {"0": 4, "1": 4}


def test_singleton_ngrams_are_stored_and_discounted(spark, tmp_path):
    train_texts = zipf_texts(0, 300)
    model = train_katz(documents_from_texts(spark, train_texts), str(tmp_path))
    for order in (2, 3):
        counts = Counter(
            ngram for text in train_texts for ngram in extract_ngrams(text, order)
        )
        counts_of_counts = Counter(
            row["count"] for row in model.read("grams", order).collect()
        )
        assert counts_of_counts[1] > 0 and counts_of_counts == Counter(counts.values())
        assert 0 < model.summary().discounts[order - 1][1] < 1


def test_query_fits_on_training_split_and_scores_all_documents(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(small_dir, "documents")}
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in texts}
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], order=3
    )
    counts = reference.after[()]
    total = reference.after[()].total()

    def build_expected_row(doc_id: int) -> tuple:
        token_counts = [counts[token] for (token,) in extract_ngrams(texts[doc_id], 1)]
        unigram_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            doc_id,
            held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            unigram_score,
            reference.score(texts[doc_id]),
        )

    assert_same_rows(
        queries.language_model_scores(spark, small_dir).collect(),
        map(build_expected_row, texts),
    )


def test_edge_case_rows(odd_docs, no_docs, tmp_path):
    model = train_katz(odd_docs, str(tmp_path), order=2)
    reference = ReferenceKatzModel([text for _, text, _ in EDGE_CASE_ROWS], order=2)
    expected = [
        (doc_id, len(tokenize(text)) + 1, reference.score(text))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        score_documents(odd_docs, model)
        .select("doc_id", "n_tokens", "score")
        .collect(),
        expected,
    )
    assert score_documents(no_docs, model).collect() == []


def test_model_trained_on_empty_table_has_empty_vocabulary(spark, no_docs, tmp_path):
    scored_df = score_documents(
        documents_from_texts(spark, ["two words"]),
        train_katz(no_docs, str(tmp_path), order=2),
    )
    assert scored_df.collect() == [(0, 3, 0, 0.0, 0.0)]
