"""Test that mixing meets per-source targets and that shard composition matches a global random shuffle."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offblock.llm import queries
from offblock.llm.mixing import cyclic_weights, mix_sources
from offblock.llm.mixing.tree import assign_blocks_to_shards, sample_hypergeometric
from offblock.sources.tables import literal_table
from tests.building import read_rows
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, tokenize
from tests.planning import capture_write_plans


def reference_targets(sizes: Counter) -> dict:
    """Compute weighted targets, capping each at three times its source size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        rate = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if rate * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source], _ = 3 * sizes[source], weights.pop(source)


def test_query_meets_target_word_counts_without_python_udfs(
    spark, small_dir, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    report = {row.doc_id: row for row in queries.source_mix(spark, small_dir).collect()}
    sizes = Counter()
    sampled_sizes = Counter()
    reported_targets = {}
    for doc in read_rows(small_dir, "documents"):
        row = report.pop(doc["doc_id"])
        assert row.size == len(tokenize(doc["text"])) and row.taken <= 3 * row.size
        sizes[doc["source"]] += row.size
        sampled_sizes[doc["source"]] += row.taken
        reported_targets[doc["source"]] = row.target
    assert not report and reported_targets == pytest.approx(reference_targets(sizes))
    assert dict(sampled_sizes) == pytest.approx(reported_targets, abs=0.5)
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("cut_last", [False, True])
def test_mix_caps_sources_at_three_epochs_and_is_independent_of_partitioning(
    spark, cut_last
):
    sources = ["B"] * 2 + ["a"] * 14 + ["b"] * 200 + ["é"] * 34 + [None] * 50
    rows = [
        (n, random_text(n, 10 + n % 21), source) for n, source in enumerate(sources)
    ]
    sizes = sum(
        (Counter({source: len(tokenize(text))}) for _, text, source in rows), Counter()
    )

    def collect_mix(docs_df):
        mix = mix_sources(
            docs_df,
            cyclic_weights(docs_df, [5, 2, 1]),
            cut_last=cut_last,
            shards=5,
            block_words=40,
        )
        return sorted(
            mix.documents(with_places=True).collect(),
            key=lambda row: (row.shard, row.position),
        )

    sampled_rows = collect_mix(documents(spark, rows))
    assert sampled_rows == collect_mix(documents(spark, rows[::-1], partitions=5))
    sampled_sizes = sum(
        (Counter({row.source: len(tokenize(row.text))}) for row in sampled_rows),
        Counter(),
    )
    assert sampled_sizes["B"] == 3 * sizes["B"] and sampled_sizes["a"] == 3 * sizes["a"]
    assert dict(sampled_sizes) == pytest.approx(
        reference_targets(sizes), abs=0.5 if cut_last else 15
    )
    assert max(Counter(row.doc_id for row in sampled_rows).values()) == 3
    assert all(rows[row.doc_id][1].startswith(row.text) for row in sampled_rows)
    assert cut_last == any(rows[row.doc_id][1] != row.text for row in sampled_rows)
    for shard in range(5):
        positions = [row.position for row in sampled_rows if row.shard == shard]
        assert positions == list(range(len(positions))) and len(
            positions
        ) == pytest.approx(len(sampled_rows) / 5, rel=0.2)


@pytest.mark.parametrize(
    ("population", "marked", "draws"), [(20, 7, 10), (12, 11, 9), (5, 5, 2), (9, 3, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    sample_col = sample_hypergeometric(
        *(F.lit(n).cast("long") for n in (population, marked, draws)), F.col("id")
    )
    observed_counts = Counter(
        row[0] for row in spark.range(5000).select(sample_col).collect()
    )
    for outcome in range(draws + 1):
        num_combinations = math.comb(marked, outcome) * math.comb(
            population - marked, draws - outcome
        )
        assert observed_counts[outcome] / 5000 == pytest.approx(
            num_combinations / math.comb(population, draws),
            abs=0.025 if num_combinations else 0,
        )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample_col = sample_hypergeometric(
        *(F.lit(n).cast("long") for n in (10**10, 10**5, 5 * 10**9)), F.col("id")
    )
    mean, stddev = (
        spark.range(400)
        .select(sample_col.alias("draw"))
        .agg(F.avg("draw"), F.stddev("draw"))
        .first()
    )
    assert mean == pytest.approx(50_000, abs=40) and stddev == pytest.approx(
        158, rel=0.15
    )


def test_assigns_each_block_once_and_balances_shards(spark):
    quotas = {1: 6000, 2: 2999, 3: 1, 4: 0}
    assignments = assign_blocks_to_shards(
        literal_table(spark, list(quotas.items()), "source_no int, blocks long"),
        100,
        seed=1,
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, n) for source, num_blocks in quotas.items() for n in range(num_blocks)
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(100), 90)
    first_source_counts = Counter(
        row.shard for row in assignments if row.source_no == 1
    ).values()
    assert sum(
        (count - 60) ** 2 for count in first_source_counts
    ) / 100 == pytest.approx(90 * 2 / 9, rel=0.4)


def test_edge_case_rows_and_weights(spark, odd_docs):
    weights = [("a", 1.0), ("a", 1.0), (None, 1.0), ("b", None), ("absent", 9.0)]
    mix = mix_sources(
        odd_docs,
        literal_table(spark, weights, "source string, weight double"),
        shards=2,
    )
    assert collect_sorted(mix.report(), "size") == sorted(
        (len(tokenize(text)),) for _, text, _ in EDGE_CASE_ROWS
    )
    assert mix.documents().columns == odd_docs.columns
    copy_counts = Counter(collect_sorted(mix.documents(), "doc_id", "source"))
    # Source "a" is sampled for just over one epoch, and the partial epoch may end on either of its documents.
    assert copy_counts.pop((None, "a")) in (1, 2) and copy_counts == {
        (5, None): 3,
        (2**63 - 1, "a"): 1,
    }


def test_empty_table(no_docs):
    mix = mix_sources(no_docs, cyclic_weights(no_docs, [1]), shards=2)
    assert mix.report().collect() == mix.documents().collect() == []
