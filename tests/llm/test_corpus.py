"""Tests for the primitives shared by all operators: deduplication by ID, word splitting and hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat

from tests.llm.support import words
from tests.support import create_df, collect_rows
from tillworks.llm.corpus import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    deduplicate_by_id,
    limit_arrow_batch_size,
)
from tillworks.llm.word_arrays import WordArray, iter_slices_by_size, hash_windows


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    dfs = [
        create_df(spark, "doc_id bigint, row string", ordered_rows)
        for ordered_rows in (rows, rows[::-1])
    ]
    results = [sorted(collect_rows(deduplicate_by_id(df))) for df in dfs]
    assert results[0] == results[1] and [doc_id for doc_id, _ in results[0]] == [1, 2]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab\x00é \n\x0b", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_window_hashes_match_iff_words_match(texts, width):
    word_array = WordArray(pa.array(texts, pa.string()))
    tokenized = [words(text) for text in texts]
    windows = [
        tuple(tokens[start : start + width])
        for tokens in tokenized
        for start in range(len(tokens) - width + 1)
    ]
    hashes = hash_windows(word_array.hashes(), width)[word_array.fits(width)].tolist()
    assert word_array.counts.tolist() == [len(tokens) for tokens in tokenized]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * 30, None, "", "yy", "x" * 8, "z"])
    assert list(iter_slices_by_size(texts, 10)) == [
        slice(0, 1),
        slice(1, 5),
        slice(5, 6),
    ]
    assert not list(iter_slices_by_size(texts[:0], 10))


def test_arrow_batch_size_is_limited_unless_overridden(spark):
    def get_max_batch_bytes(session) -> int:
        texts_df = session.range(200, numPartitions=1).select(repeat(lit("x"), 100_000))
        limit_arrow_batch_size(texts_df)
        sizes_df = texts_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches),
            "n long",
        )
        return max(collect_rows(sizes_df))[0]

    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(BATCH_BYTES_SETTING, "64m")
    assert (
        get_max_batch_bytes(default_session)
        < 1.1 * BATCH_BYTES
        < get_max_batch_bytes(tuned_session)
    )
