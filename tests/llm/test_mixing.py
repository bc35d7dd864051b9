"""Tests for source mixing: weighted targets, exact quotas, and shard assignment by sampling without replacement."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_dirty_rows,
    words,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tillworks.llm import mixing
from tillworks.llm.corpus import read_corpus_table
from tillworks.llm.hypergeometric import hypergeometric, multivariate_hypergeometric
from tillworks.llm.mixing import (
    MixSettings,
    cycled_weights,
    fixed_weights,
    mix_documents,
    plan_mix,
)
from tillworks.llm.queries import source_mix


def water_filling_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        level = (sizes.total() - sum(targets.values())) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source in weights
                if level * weights[source] > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def count_words_by_source(rows: list[tuple]) -> Counter:
    word_counts = Counter()
    for source, text in rows:
        word_counts[source] += len(words(text))
    return word_counts


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = hypergeometric(
        *(lit(count).cast("bigint") for count in (7, 5, 8)), col("id")
    )
    counts = dict(collect_rows(spark.range(20_000).groupBy(sample_col).count()))
    assert set(counts) == set(range(3, 8))
    for successes, count in counts.items():
        probability = (
            math.comb(7, successes) * math.comb(5, 8 - successes) / math.comb(12, 8)
        )
        assert count / 20_000 == pytest.approx(probability, abs=0.012)


def test_large_multivariate_samples_have_expected_sum_mean_and_std(spark):
    counts = np.array([600_000, 0, 300_000, 3, 99_997])
    sample_size = 500_000
    sample_col = multivariate_hypergeometric(
        lit(counts.tolist()), 5, lit(sample_size), col("id")
    )
    samples = np.array(
        [sample for (sample,) in collect_rows(spark.range(300).select(sample_col))]
    )
    assert (
        (samples.sum(axis=1) == sample_size).all()
        and (samples >= 0).all()
        and (samples <= counts).all()
    )
    proportions = counts / counts.sum()
    assert samples.mean(axis=0) == pytest.approx(sample_size * proportions, abs=60)
    assert samples.std(axis=0) == pytest.approx(
        np.sqrt(sample_size * proportions * (1 - proportions) / 2), rel=0.15
    )


def test_sample_from_thousands_of_categories_sums_to_sample_size(spark):
    sample_col = multivariate_hypergeometric(
        array_repeat(lit(3), 5000), 5000, lit(7000), col("id")
    )
    [(sample,)] = collect_rows(spark.range(1).select(sample_col))
    assert len(sample) == 5000 and sum(sample) == 7000 and set(sample) == {0, 1, 2, 3}


def test_sample_corpus_meets_word_count_targets(spark, corpus_dir):
    corpus = read_corpus_table(spark, corpus_dir, "documents")
    sizes = count_words_by_source(collect_rows(corpus, "source", "text"))
    targets = water_filling_targets(sizes)
    sampled_words = Counter()
    rows = source_mix(spark, corpus_dir).join(corpus, "doc_id").collect()
    for row in rows:
        assert (
            row.size == len(words(row.text))
            and row.source_size == sizes[row.source]
            and row.taken <= 3 * row.size
        )
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert len(rows) == corpus.count() and sampled_words == pytest.approx(
        targets, abs=0.5
    )


def test_shards_are_balanced_and_independent_of_partitioning(spark, settings):
    corpus = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "word", "en", "hot" if n % 3 else "rare") for n in range(3000)],
    )
    mix_settings = MixSettings(block_words=1, min_shards=7)
    weights = fixed_weights({"hot": 1, "rare": 3})
    placements = collect_rows(
        plan_mix(corpus, weights, mix_settings).placements, "doc_id", "epoch", "shard"
    )
    assert len({placement[:2] for placement in placements}) == len(placements) == 3000
    assert set(Counter(shard for *_, shard in placements).values()) == {428, 429}
    rare_per_shard = Counter(
        shard for doc_id, _, shard in placements if doc_id % 3 == 0
    )
    assert all(280 < count < 365 for count in rare_per_shard.values())
    with settings({"spark.sql.shuffle.partitions": 3}):
        rerun_df = plan_mix(corpus.repartition(5), weights, mix_settings).placements
        assert_same_rows(collect_rows(rerun_df, "doc_id", "epoch", "shard"), placements)


@pytest.mark.parametrize("whole_documents", [False, True])
def test_caps_small_sources_and_handles_edge_case_rows(spark, whole_documents):
    counts = {"Z": 40, "a": 1, "b": 3, "\uffff": 30, "😀": 9, None: 17}
    rows = [
        (source, random_text((source, n), 20))
        for source, count in counts.items()
        for n in range(count)
    ]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS] + [("wordless", None)]
    corpus = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, source) for doc_id, (source, text) in enumerate(rows)],
    )
    mix_settings = MixSettings(whole_documents=whole_documents, block_words=16)
    mixed_rows = collect_rows(
        mix_documents(with_dirty_rows(corpus), cycled_weights([1, 2, 3]), mix_settings),
        "source",
        "text",
    )
    sampled_words = count_words_by_source(mixed_rows)
    targets = water_filling_targets(count_words_by_source(rows))
    assert all(
        abs(sampled_words[source] - target) <= (10.5 if whole_documents else 0.5)
        for source, target in targets.items()
    )
    assert (
        max(Counter(mixed_rows).values()) == 3
        and set(mixed_rows).issubset(rows) == whole_documents
    )


def test_placement_plan_has_no_broadcast_or_python_udf(spark):
    placements_df = plan_mix(
        documents(spark, ["a b", "c"]), cycled_weights([1])
    ).placements
    assert not re.search(
        "Broadcast|Python|Arrow",
        placements_df._jdf.queryExecution().sparkPlan().toString(),
    )


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    assert mix_documents(documents(spark, []), cycled_weights([1])).count() == 0
    monkeypatch.setattr(mixing, "MAX_SOURCES", 0)
    with pytest.raises(ValueError, match="sources"):
        plan_mix(documents(spark, ["a"]), cycled_weights([1]))
