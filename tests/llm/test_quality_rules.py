"""Tests for text statistics, per-host boilerplate removal, and quality filtering."""

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    random_text,
    with_dirty_rows,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tillworks.llm.quality_rules import (
    TEXT_STAT_COLUMNS,
    BoilerplateThresholds,
    apply_quality_rules,
    remove_frequent_lines,
    with_text_statistics,
)
from tillworks.llm.queries import quality_verdicts


def test_verdicts_match_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(spark, quality_verdicts, corpus_dir, "documents")


def test_verdicts_plan_prunes_text_reconstruction(spark, corpus_dir):
    assert (
        "array_except"
        not in quality_verdicts(spark, corpus_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )


def test_text_statistics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é😀 a\u00a0b\x0b<#>": (3, 8, 3, 0, 0),
        "a b\na b\na b \n\n\na b": (8, 8, 0, 2, 8),
        "a b c x a b c y": (8, 8, 0, 0, 6),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
    }
    actual = collect_rows(
        with_text_statistics(documents(spark, expected).coalesce(1)),
        "text",
        *TEXT_STAT_COLUMNS,
    )
    assert {text: tuple(counts) for text, *counts in actual} == expected


def test_removes_line_only_from_hosts_where_it_is_frequent(spark, split_hot_keys):
    hosts = ["shop"] * 4 + [None] * 4 + ["blog"] * 3
    footers = [
        f"Page {n}  of {'THE' if n % 2 else 'the'} site" for n in range(len(hosts))
    ]
    rows = [
        (n, f"{random_text(n, 60)}\n\n{footers[n]}\n{footers[n]}", "en", host)
        for n, host in enumerate(hosts)
    ]
    cleaned_df = remove_frequent_lines(create_df(spark, DOCUMENTS_SCHEMA, rows))
    expected = [
        (n, text, 0, 0) if host == "blog" else (n, f"{random_text(n, 60)}\n", 2, 10)
        for n, text, _, host in rows
    ]
    assert_same_rows(
        collect_rows(
            cleaned_df, "doc_id", "text", "n_removed_lines", "n_removed_words"
        ),
        expected,
    )


def test_removes_line_exceeding_either_threshold(spark):
    corpus = documents(
        spark,
        ["in five"] * 5 + ["in four"] * 4 + [random_text(n, 3) for n in range(11)],
    )
    for thresholds in (
        BoilerplateThresholds(max_documents=4, max_host_share=1),
        BoilerplateThresholds(max_host_share=0.2),
    ):
        assert collect_rows(
            remove_frequent_lines(corpus, limits=thresholds).agg(
                {"n_removed_lines": "sum"}
            )
        ) == [(5,)]


def test_rejects_mostly_boilerplate_documents_and_base_rule_failures(spark):
    notice = random_text("notice", 60)
    texts = [f"{notice}\n{random_text(count, count)}" for count in (0, 59, 60, 200)]
    texts += [random_text(1, 49), random_text(2, 50), "a b " * 40]
    verdicts = collect_rows(
        apply_quality_rules(documents(spark, texts)).orderBy("doc_id"),
        "base_failed",
        "kept",
    )
    rejected = (False, False)
    accepted = (False, True)
    base_failed = (True, False)
    assert verdicts == [
        rejected,
        rejected,
        accepted,
        accepted,
        base_failed,
        accepted,
        base_failed,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, random_text("long", 200_000)]
    result_df = apply_quality_rules(with_dirty_rows(documents(spark, texts)))
    expected = [(text, text is texts[-1], "extra") for text in texts]
    assert collect_rows(result_df.orderBy("doc_id"), "text", "kept", "line") == expected
    assert apply_quality_rules(documents(spark, [])).count() == 0
