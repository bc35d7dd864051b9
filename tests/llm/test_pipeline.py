"""End-to-end tests that each corpus pipeline stage takes effect and that clean documents pass through."""

import runpy
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_dirty_rows,
)
from tests.support import create_df, collect_rows
from tillworks.llm.corpus import DOCUMENT_COLUMNS
from tillworks.sources.tables import materialize


def test_injected_defects_are_removed_at_expected_stage(spark):
    clean_texts = {doc_id: random_text(doc_id, 80) for doc_id in range(30)}
    texts = {
        doc_id: f"{text}\nPosted by {random_text(-doc_id, 1)} in the forum"
        for doc_id, text in clean_texts.items()
    }
    texts |= {
        30: "too short",
        31: "spam " * 90,
        32: clean_texts[5],
        33: f"{clean_texts[6]} plus two",
    }
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", f"s{n % 3}") for n, text in texts.items()],
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""), "stage")
        stage_outputs.append(docs_df.collect())
    filtered, cleaned, deduplicated, mixed, packed = stage_outputs

    assert {row.doc_id for row in filtered} == texts.keys() - {30, 31}
    assert {row.doc_id: row.text for row in deduplicated} == clean_texts | {0: texts[0]}
    assert len(cleaned) == len(filtered) and all(
        row.n_chars == len(row.text) for row in cleaned
    )
    assert Counter(row.source for row in mixed) == {"s0": 5, "s1": 10, "s2": 15}
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.keep_quality, []),
        (corpus_pipeline.drop_recurring_lines, range(7)),
        (corpus_pipeline.keep_one_per_group, range(7)),
        (corpus_pipeline.mix_sources, range(3, 7)),
    ],
)
def test_stage_handles_edge_case_rows_with_null_columns(spark, stage, kept):
    result_df = stage(
        spark,
        with_dirty_rows(create_df(spark, DOCUMENTS_SCHEMA, enumerate(EDGE_CASE_TEXTS))),
        "",
    )
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert sorted(collect_rows(result_df, "doc_id", "text")) == [
        (doc_id, EDGE_CASE_TEXTS[doc_id]) for doc_id in kept
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns


def test_cli_runs_named_query(spark, corpus_dir, capsys, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["tillworks.llm", "nearest_embeddings", corpus_dir, "--k", "1", "--show", "50"],
    )
    runpy.run_module("tillworks.llm", run_name="__main__")
    assert capsys.readouterr().out.count("|   1|") == 10
