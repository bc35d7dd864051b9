"""Tests that recurring template lines are removed regardless of their variable fields, while prose is preserved."""

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, with_dirty_rows
from tests.support import collect_rows
from tillworks.llm import line_templates
from tillworks.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_template_lines,
)
from tillworks.llm.queries import texts_without_templates

RULES = TemplateRules(min_documents=4)


def synthetic_boilerplate(seed: int) -> list[str]:
    return [
        f"Posted by {random_text(('name', seed), 1)} in the forum {['news', 'sport', 'arts'][seed % 3]}",
        f"{seed}:15 INFO  request from user{seed}@example.org",
        "All rights reserved.",
        f"Hello {random_text(('name', seed), 1)} your order has shipped",
        f"{random_text(('name', seed), 1)} and others like this",
    ]


def collect_texts(df) -> list[str | None]:
    return [text for (text,) in collect_rows(df.orderBy("doc_id"), "text")]


def test_replaces_variable_fields_with_wildcards(spark):
    corpus = documents(
        spark,
        ["\n".join([random_text(n, 7), *synthetic_boilerplate(n)]) for n in range(15)],
    )
    assert set(
        collect_rows(
            find_template_lines(corpus, RULES), "line_number", "template", "documents"
        )
    ) == {
        (1, "Posted by <*> in the forum <*>", 15),
        (2, "<*> INFO request from <*>", 15),
        (3, "All rights reserved.", 15),
        (4, "Hello <*> your order has shipped", 15),
        (5, "<*> and others like this", 15),
    }


def test_preserves_non_template_lines_with_broadcast_disabled(
    spark, split_hot_keys, monkeypatch
):
    monkeypatch.setattr(line_templates, "MAX_BROADCAST_LEAVES", 0)
    bodies = [f"Posted by {random_text(n, 5)}\n\n{n} {n + 1}\n " for n in range(12)]
    bodies[0] += "\nrepeated in one document" * 9
    bodies[1:4] = [f"{text}\nshared by three documents" for text in bodies[1:4]]
    corpus = documents(
        spark,
        ["\n".join([*synthetic_boilerplate(n), text]) for n, text in enumerate(bodies)],
    )
    cleaned_df = drop_template_lines(corpus, RULES)
    assert collect_texts(cleaned_df) == bodies and set(
        collect_rows(cleaned_df, "n_removed_lines")
    ) == {(5,)}


def test_replaces_rare_value_of_mostly_constant_field_with_wildcard(
    spark, split_hot_keys
):
    bylines = [
        f"This page was written by {name} today"
        for name in ["ann", *["staff"] * 6, "bo"]
    ]
    other_texts = ["This page was moved to another site"] * 4 + [
        "This page was left blank on purpose"
    ]
    matches_df = find_template_lines(documents(spark, bylines + other_texts), RULES)
    assert sorted(
        collect_rows(matches_df, "doc_id", "template", "documents", "first_doc_id")
    ) == [
        (0, "This page was written by <*> today", 8, 0),
        *((doc_id, bylines[1], 8, 0) for doc_id in range(1, 7)),
        (7, "This page was written by <*> today", 8, 0),
        *((doc_id, other_texts[0], 4, 8) for doc_id in range(8, 12)),
    ]


@pytest.mark.parametrize("block_size", [1, line_templates.TEMPLATES_PER_BLOCK])
def test_variant_matches_its_template_despite_more_frequent_sibling(
    spark, split_hot_keys, monkeypatch, block_size
):
    monkeypatch.setattr(line_templates, "TEMPLATES_PER_BLOCK", block_size)
    phrase_counts = {
        "written in English": 30,
        "written in French": 20,
        "edited in French": 35,
    }
    texts = [
        f"This page was {phrase} by staff"
        for phrase, count in phrase_counts.items()
        for _ in range(count)
    ]
    matches_df = find_template_lines(
        documents(spark, [*texts, "This page was written in French by bob"])
    )
    rows = sorted(
        collect_rows(matches_df, "doc_id", "template", "documents", "first_doc_id")
    )
    assert len(rows) == 86 and rows[-1] == (
        85,
        "This page was written in French by <*>",
        21,
        30,
    )


def test_preserves_line_combining_parts_of_two_templates(spark):
    texts = ["We are now open on all weekdays"] * 4 + [
        "We are now closed for the summer"
    ] * 4
    texts.append("We are now open for the summer")
    assert (
        collect_texts(drop_template_lines(documents(spark, texts), RULES))
        == [""] * 8 + texts[8:]
    )


@pytest.mark.parametrize(
    "levels", [["INFO", "INFO", "ERROR"], ["INFO", "WARN", "ERROR"]]
)
def test_detects_mostly_numeric_templates_separately(spark, levels):
    # Synthetic log lines.
    texts = [
        f"2024-01-01 12:00:{n:02d} {level} 500 {n}ms"
        for n, level in enumerate(levels * 4)
    ]
    assert sorted(
        collect_rows(
            find_template_lines(documents(spark, texts), RULES),
            "doc_id",
            "template",
            "documents",
        )
    ) == [
        (n, f"<*> <*> {level} <*> <*>", 4 * levels.count(level))
        for n, level in enumerate(levels * 4)
    ]


def test_groups_lines_without_constant_words_by_exact_text(spark, split_hot_keys):
    # Synthetic addresses and footer.
    footer = (
        "https://example.org/terms\ninfo@example.org\n版权所有©2024示例公司\n555 0100"
    )
    bodies = [f"https://example.org/{n}\n{n} {n + 1}" for n in range(4)]
    assert (
        collect_texts(
            drop_template_lines(
                documents(spark, [f"{text}\n{footer}" for text in bodies]), RULES
            )
        )
        == bodies
    )


def test_treats_value_repeated_in_numeric_lines_of_one_document_as_variable(spark):
    # Synthetic log lines.
    users = ["ann", "bo", "cy", *["staff"] * 4, "di", "ed"]
    texts = [
        "\n".join(f"2024-01-01 12:0{d}:0{n} login {user} {n}ms" for n in range(4))
        for d, user in enumerate(users)
    ]
    assert set(
        collect_rows(
            drop_template_lines(documents(spark, texts), RULES),
            "text",
            "n_removed_lines",
        )
    ) == {("", 4)}


def test_removes_multiword_line_shared_by_three_distinct_texts(spark, tmp_path):
    bodies = [f"{random_text(n, 8)}\nThank you" for n in range(3)]
    other_texts = [
        *[random_text("copied", 8)] * 3,
        *(f"{random_text(n, 8)}\nshared by only two" for n in (3, 4)),
    ]
    texts = [*(f"{text}\nAll rights  reserved." for text in bodies), *other_texts]
    corpus = documents(spark, texts)
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_texts(texts_without_templates(spark, str(tmp_path)))
        == bodies + other_texts
    )
    assert collect_texts(corpus_pipeline.drop_recurring_lines(spark, corpus, "")) == [
        texts[0],
        *bodies[1:],
        *other_texts,
    ]
    matches_df = find_template_lines(corpus, TemplateRules(min_verbatim_texts=3))
    assert sorted(collect_rows(matches_df)) == [
        (n, 2, "All rights reserved.", 3, 0) for n in range(3)
    ]


def test_normalizes_ascii_whitespace(spark):
    texts = [
        f"{sep}All{sep}rights{sep}reserved{sep}"
        for sep in (" ", "   ", "\t", "\x0b", "\x0c", "\r", "\u00a0")
    ]
    matches_df = find_template_lines(documents(spark, texts), RULES)
    assert sorted(collect_rows(matches_df, "doc_id", "template")) == [
        (doc_id, "All rights reserved") for doc_id in range(6)
    ]


def test_keep_first_preserves_first_occurrence(spark):
    text = f"{random_text(0, 30)}\n{random_text(1, 30)}"
    assert collect_texts(
        drop_template_lines(documents(spark, [text] * 4), RULES, keep_first=True)
    ) == [text, "", "", ""]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_line = random_text("long", 20_000)
    cleaned_df = drop_template_lines(
        with_dirty_rows(documents(spark, [*EDGE_CASE_TEXTS, *[long_line] * 4])), RULES
    )
    assert collect_texts(cleaned_df) == [*EDGE_CASE_TEXTS, "", "", "", ""] and set(
        collect_rows(cleaned_df, "leaf")
    ) == {("extra",)}
    assert drop_template_lines(documents(spark, [])).count() == 0
