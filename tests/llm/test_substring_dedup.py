"""Tests that anchor-based substring deduplication matches a brute-force sliding-window comparison."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    random_text,
    with_dirty_rows,
    words,
)
from tests.support import collect_rows
from tillworks.llm.queries import repeated_passages
from tillworks.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(texts: list[str | None], width: int) -> list[list[str]]:
    seen, results = set(), []
    for doc_words in map(words, texts):
        removed_positions = set()
        for start in range(len(doc_words) - width + 1):
            if (window := tuple(doc_words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        results.append(
            [
                word
                for position, word in enumerate(doc_words)
                if position not in removed_positions
            ]
        )
    return results


def collect_remaining_words(df) -> list[list[str]]:
    rows = collect_rows(df.orderBy("doc_id"), "text", "n_words", "n_removed")
    assert all(
        len(words(text)) == n_words - n_removed for text, n_words, n_removed in rows
    )
    return [words(text) for text, *_ in rows]


def test_digests_match_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(spark, repeated_passages, corpus_dir, "documents")


@pytest.mark.parametrize("width", [1, 2, 7, 12])
def test_small_vocabulary_texts_match_brute_force(spark, small_shards, width):
    rng = random.Random(width)
    vocabulary = words(random_text(0, {1: 900, 2: 50, 7: 3, 12: 2}[width]))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(60)]
    result_df = remove_repeated_passages(documents(spark, texts), min_words=width)
    assert collect_remaining_words(result_df) == brute_force_dedup(texts, width)


def test_finds_minimum_length_repeats_at_every_offset(spark, small_shards):
    texts = []
    for offset in range(11):
        for length in (19, 20):
            passage = random_text((offset, length), length)
            texts += [
                f"{random_text(len(texts), offset)} {passage}",
                f"{random_text(len(texts) + 1, 3)} {passage} end",
            ]
    result_df = remove_repeated_passages(documents(spark, texts))
    assert [
        count for (count,) in collect_rows(result_df.orderBy("doc_id"), "n_removed")
    ] == [0, 0, 0, 20] * 11


def test_finds_repeat_when_first_anchor_occurrence_has_different_context(
    spark, small_shards
):
    anchor = random_text("anchor", 10)
    prefix = random_text("before", 5)
    suffix = random_text("after", 5)
    texts = [
        anchor,
        f"{random_text(1, 5)} {prefix} {anchor} {suffix}",
        f"{prefix} {anchor} {suffix}",
        random_text(2, 2000),
    ]
    assert collect_remaining_words(
        remove_repeated_passages(documents(spark, texts))
    ) == brute_force_dedup(texts, 20)


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    passage = random_text("passage", 55)
    reformatted = passage.replace(" ", "\n ", 7)
    result_df = remove_repeated_passages(
        documents(spark, [passage, f" Intro\n\n{reformatted} \nThe\tend \n"])
    )
    assert collect_rows(result_df.filter("doc_id = 1"), "text", "repeats") == [
        (" Intro\n\nThe\tend \n", [(1, 55)])
    ]


def test_handles_edge_case_rows_and_empty_input(spark, small_shards):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 30_000,
        random_text("long", 30_000),
        random_text("long", 30_000),
    ]
    result_df = remove_repeated_passages(with_dirty_rows(documents(spark, texts)))
    assert collect_remaining_words(result_df) == brute_force_dedup(texts, 20)
    assert collect_rows(
        remove_repeated_passages(documents(spark, [None])), "text", "n_words"
    ) == [(None, 0)]
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_texts_are_shuffled_once(spark, corpus_dir):
    result_df = repeated_passages(spark, corpus_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
