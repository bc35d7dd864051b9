"""The filters, pivots and blocks lose no link that a comparison of all pairs finds."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    random_text,
    with_dirty_rows,
    words,
)
from tests.support import assert_same_rows, collect_rows
from tillworks.llm import jaccard_join
from tillworks.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_similar_documents,
)
from tillworks.llm.queries import near_duplicate_groups


def shingles(text: str | None, width: int) -> set[tuple]:
    split = [word.encode().lower() for word in words(text)]
    return {
        tuple(split[start : start + width])
        for start in range(max(1, len(split) - width + 1))
        if split
    }


def brute_force_links(
    texts: list, similarity: SimilarityConfig
) -> list[tuple[int, int, float]]:
    sets = enumerate(shingles(text, similarity.shingle_words) for text in texts)
    scored = (
        (b, a, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(sets, 2)
        if x and y
    )
    return [
        (b, a, float(score))
        for b, a, score in scored
        if score >= Fraction(str(similarity.threshold))
    ]


def brute_force_groups(
    texts: list, similarity: SimilarityConfig
) -> list[tuple[int, int, int]]:
    labels = list(range(len(texts)))
    for a, b, _ in brute_force_links(texts, similarity):
        merged = {labels[a], labels[b]}
        labels = [min(merged) if label in merged else label for label in labels]
    return [
        (n, len(shingles(text, similarity.shingle_words)), labels[n])
        for n, text in enumerate(texts)
    ]


def generate_near_duplicates(seed: int, count: int = 150) -> list[str]:
    """Texts that descend from a few originals by small edits, so that many similarities lie near any threshold."""
    draw = random.Random(seed)
    texts = [
        words(random_text((seed, number), 40 + 15 * number)) for number in range(3)
    ]
    while len(texts) < count:
        text = list(draw.choice(texts))
        for _ in range(draw.randrange(4)):
            place = draw.randrange(len(text))
            text[place : place + draw.randrange(3)] = draw.choices(
                ["the", "The", "of", "É", "é"], k=draw.randrange(3)
            )
        texts.append(text)
    draw.shuffle(texts)
    return [" ".join(text) for text in texts]


def spy_on_pair_counts(step: str, monkeypatch) -> list[int]:
    """A list to which every call of one of the join's steps adds its number of different pairs."""
    counts = []
    run_step = getattr(jaccard_join._JaccardJoin, step)

    def counting(join, pairs):
        counts.append(pairs.distinct().count())
        return run_step(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, step, counting)
    return counts


def test_groups_match_plain_sql(spark, corpus_dir):
    assert_matches_reference_sql(spark, near_duplicate_groups, corpus_dir, "documents")


def test_groups_match_brute_force_when_all_work_is_split_finely(
    spark, split_hot_keys, small_shards, monkeypatch
):
    limits = dict(
        MAX_PIVOT_PASSES=2,
        AFFORDABLE_PAIRS_PER_POSTING=0,
        POSTINGS_PER_BLOCK=4,
        SHINGLES_PER_BATCH=1000,
    )
    for name, value in limits.items():
        monkeypatch.setattr(jaccard_join, name, value)
    texts = generate_near_duplicates(1)
    similarity = SimilarityConfig(3, 0.8)
    groups = cluster_similar_documents(documents(spark, texts), similarity)
    assert_same_rows(collect_rows(groups), brute_force_groups(texts, similarity))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(1, 0.9, orders=1), SimilarityConfig(5, 0.5, orders=6)],
)
def test_pairs_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(2, 80)
    links, copies = find_similar_pairs(documents(spark, texts), similarity)
    later = {
        number: texts.index(text)
        for number, text in enumerate(texts)
        if texts.index(text) < number
    }
    assert dict(collect_rows(copies)) == later
    expected = [
        link
        for link in brute_force_links(texts, similarity)
        if not later.keys() & link[:2]
    ]
    assert_same_rows(collect_rows(links), expected)


def test_the_further_orders_spare_verifications(spark, monkeypatch):
    verified = spy_on_pair_counts("_verified", monkeypatch)
    draw = random.Random(0)
    vocabulary = words(random_text(0, 300))
    corpus = documents(
        spark, [" ".join(draw.sample(vocabulary, 20)) for _ in range(200)]
    )
    for orders in (1, 3):
        find_similar_pairs(corpus, SimilarityConfig(1, 0.8, orders))
    assert verified[1] < verified[0] / 4


def test_a_large_group_of_near_copies_takes_a_linear_number_of_comparisons(
    spark, monkeypatch
):
    compared = spy_on_pair_counts("_links_among", monkeypatch)
    texts = [f"{random_text('original', 100)} copy{number}" for number in range(1500)]
    assert collect_rows(drop_near_duplicates(documents(spark, texts)), "doc_id") == [
        (0,)
    ]
    assert sum(compared) < 2 * len(texts)


def test_odd_rows_ties_and_an_empty_table(spark):
    at_threshold = [
        random_text("tie", 11),
        random_text("tie", 12),
        random_text("below", 10),
        random_text("below", 11),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        "one  One",
        *at_threshold,
    ]
    texts += [random_text("long", 30_000), random_text("long", 29_000)]
    similarity = SimilarityConfig(3, 0.9)
    groups = cluster_similar_documents(
        with_dirty_rows(documents(spark, texts)), similarity
    )
    assert_same_rows(collect_rows(groups), brute_force_groups(texts, similarity))
    assert cluster_similar_documents(documents(spark, [])).count() == 0
