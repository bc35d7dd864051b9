"""Tests that token IDs match the reference tokenizer and that packed sequences are contiguous and nearly full."""

import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, with_dirty_rows
from tests.support import assert_same_rows, create_df, collect_rows
from tillworks.llm import tokenizing
from tillworks.llm.corpus import read_corpus_table
from tillworks.llm.packing import (
    pack_best_fit,
    pack_documents,
    pack_pieces,
    build_training_sequences,
)
from tillworks.llm.queries import packed_sequences

TRICKY_TEXTS = [
    "It's ΟΔΟΣ İ e\u0301 \u0301x 12,5 it 's",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "a\x85b\u2028c \u3000",
]
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def tokenizer_file(name: str = tokenizing.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(
    rows: list[tuple], capacity: int, tokenizer_path: str
) -> list[tuple]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    pieces = []
    for (doc_id, _), encoding in zip(rows, encodings):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(piece),
                    zlib.crc32(piece.tobytes()),
                )
            )
    return pieces


def sequence_lengths(packed_df, capacity: int) -> list[int]:
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == length_by_sequence[sequence_id] and offset + length <= capacity
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_matches_linear_scan_of_bins(case):
    capacity, lengths = case
    loads = {}
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        best_fit_load = max(
            (load for load in loads.values() if load + length <= capacity), default=0
        )
        assert offset == loads.get(bin_id, 0) == best_fit_load
        loads[bin_id] = offset + length


def test_sample_corpus_packs_within_one_percent_of_optimal(spark, corpus_dir):
    packed_df = packed_sequences(spark, corpus_dir)
    rows = collect_rows(
        read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    assert_same_rows(
        collect_rows(packed_df, *packed_df.columns[:5]),
        expected_pieces(rows, 2048, tokenizer_file()),
    )
    lengths = sequence_lengths(packed_df, 2048)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2048)


@pytest.mark.parametrize("name", [tokenizing.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_edge_case_texts_and_duplicate_rows(spark, name):
    texts = [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, "a " * 63, "a " * 64]
    packed_df = pack_documents(
        with_dirty_rows(documents(spark, texts)),
        tokenizer_file(name),
        capacity=64,
        keep_ids=False,
    )
    expected = expected_pieces(list(enumerate(texts)), 64, tokenizer_file(name))
    assert_same_rows(collect_rows(packed_df, *packed_df.columns[:5]), 2 * expected)
    assert sequence_lengths(packed_df, 64)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 100)
    encoder = tokenizing._CachingEncoder(
        Path(tokenizer_file()).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert encoder._works_word_by_word
    for text in [
        random_text(0, 30),
        random_text(1, 30),
        random_text(0, 40),
        "",
        random_text(1, 5),
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].as_py()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_per_word_encoding_matches_tokenizer_on_arbitrary_text():
    encoder = tokenizing._CachingEncoder(
        Path(tokenizer_file()).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.text(st.characters(codec="utf-8") | st.sampled_from("st 'Σ\n\u0301")),
            min_size=1,
        )
    )
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_same_token_ids()


def test_documents_round_trip_through_training_sequences(spark):
    texts = [random_text(n, n) for n in range(12)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_ids_by_doc = {}
    for sequence in build_training_sequences(
        pack_documents(documents(spark, texts), capacity=100)
    ).collect():
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        token_ids_by_doc |= {
            doc_id: piece.tolist() for doc_id, piece in zip(sequence.doc_ids, pieces)
        }
    assert token_ids_by_doc == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for n, text in enumerate(texts)
    }


def test_grouped_packing_adds_at_most_one_sequence_per_group(spark):
    lengths = np.random.default_rng(0).integers(1, 50, 4000).tolist()
    packed_df = pack_pieces(
        create_df(spark, PIECES_SCHEMA, [(7, 0, length) for length in lengths]),
        capacity=100,
        groups=8,
    )
    assert len(sequence_lengths(packed_df, 100)) <= sum(lengths) / 100 + 8


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack_documents(documents(spark, [])).count() == 0
    for length in (None, 0, 9):
        with pytest.raises(Exception, match="does not fit"):
            pack_pieces(
                create_df(spark, PIECES_SCHEMA, [(1, 0, length)]), capacity=8, groups=1
            ).collect()
