"""Tests for language identification on held-out texts and for bit error correction during decoding."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, documents, with_dirty_rows
from tests.support import create_df, collect_rows
from tillworks.llm.corpus import read_corpus_table
from tillworks.llm.language_id import (
    LanguageModel,
    fit_language_model,
    predict_languages,
    make_codewords,
)
from tillworks.llm.queries import predicted_languages


def synthetic_text(language: int, seed: int, num_words: int = 40) -> str:
    """Generate text in a synthetic language. All languages share one alphabet but use different syllables."""
    rng = random.Random(language)
    syllables = ["".join(rng.choices("aeiouklmnrstж", k=3)) for _ in range(12)]
    rng.seed(f"{language} {seed}")
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


def make_decoder_model(
    codewords: np.ndarray, reliability: np.ndarray | None = None
) -> LanguageModel:
    reliability = np.ones(codewords.shape) if reliability is None else reliability
    return LanguageModel(
        (), codewords, np.zeros(0), reliability / reliability.sum(axis=1, keepdims=True)
    )


def test_accuracy_on_held_out_sample_documents(spark, corpus_dir):
    predictions_df = predicted_languages(spark, corpus_dir).join(
        read_corpus_table(spark, corpus_dir, "documents"), "doc_id"
    )
    rows = predictions_df.filter("held_out").collect()
    assert len(rows) > 100 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


def test_learns_many_languages_from_bounded_sample(spark):
    rows = [
        (30 * language + n, synthetic_text(language, n), f"l{language}")
        for language in range(9)
        for n in range(30)
    ]
    rows += [(-1, None, "x"), (-2, "abc", None)]
    model = fit_language_model(
        with_dirty_rows(create_df(spark, DOCUMENTS_SCHEMA, rows)),
        sample_per_language=20,
    )
    texts = [synthetic_text(language, 99, 8) for language in range(9)]
    misleading_prefix_text = (
        f"{synthetic_text(0, 0, 200)} {synthetic_text(1, 0, 20_000)}"
    )
    corpus_df = documents(spark, [*texts, misleading_prefix_text, "qqq xxx"])
    predictions = predict_languages(corpus_df, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.ambiguous) for row in predictions[:10]] == [
        (f"l{n}", False) for n in [*range(9), 1]
    ]
    assert predictions[10].ambiguous and len(model.languages) == 9


def test_learns_rare_language_despite_class_imbalance(spark):
    rows = [
        (n, synthetic_text(int(n < 3), n), "rare" if n < 3 else "common")
        for n in range(600)
    ]
    model = fit_language_model(create_df(spark, DOCUMENTS_SCHEMA, rows))
    predictions_df = predict_languages(
        documents(spark, [synthetic_text(0, -1), synthetic_text(1, -1)]), model
    )
    assert collect_rows(predictions_df.orderBy("doc_id"), "lang_pred") == [
        ("common",),
        ("rare",),
    ]


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_decoding_corrects_bit_errors_below_half_min_hamming_distance(languages):
    codewords = make_codewords(languages)
    min_distance = min(
        (first != second).sum() for first, second in combinations(codewords, 2)
    )
    assert (
        min_distance >= codewords.shape[1] / 4
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    assert make_decoder_model(codewords).decode(margins).argmax(
        axis=1
    ).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    assert make_decoder_model(codewords).decode(margins).argmax() == 1
    assert (
        make_decoder_model(codewords, np.array([[0.9, 0.1], [0.9, 0.1]]))
        .decode(margins)
        .argmax()
        == 0
    )


def test_handles_texts_without_letters_single_language_and_empty_input(spark):
    corpus_df = with_dirty_rows(documents(spark, [None, "", " 12 ½ 😀", "字"]))
    for train_df, expected_last_row in [
        (corpus_df, ("en", 1.0, False)),
        (corpus_df.limit(0), ("und", 0.0, True)),
    ]:
        predictions_df = predict_languages(
            corpus_df, fit_language_model(train_df)
        ).orderBy("doc_id")
        assert collect_rows(predictions_df, "lang_pred", "score", "ambiguous") == [
            ("und", 0.0, True)
        ] * 3 + [expected_last_row]
    assert (
        predict_languages(documents(spark, []), fit_language_model(corpus_df)).count()
        == 0
    )
