"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from tillworks.llm.corpus import BATCH_BYTES, limit_arrow_batch_size
from tillworks.llm.word_arrays import pack_binary, concat_ranges, iter_slices_by_size

DEFAULT_TOKENIZER = "word_bpe_49k.json"
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
TOKEN_ID_LIST_TYPE = pa.list_(pa.uint32())
MAX_REMEMBERED_BYTES = 48 * 2**20
ENCODE_BATCH_SIZE = 2000
PLAIN_WORD_PATTERN = "^[a-z]+$"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str | None, *, max_tokens: int, end_id: int
) -> DataFrame:
    """Encode each full ``text`` without special tokens, append ``end_id``, and split every ``max_tokens`` ids.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. It defaults to ``word_bpe_49k.json`` in the directory set by
    the ``TOKENIZER_DIR`` environment variable, and only needs to be readable from the driver.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and the ``ids`` as little-endian uint32. A null or empty text yields a single piece containing only
    ``end_id``. Rows with a null id are dropped. Duplicate ids are kept, because a data mix repeats documents
    intentionally.
    """
    limit_arrow_batch_size(documents)
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    texts = documents.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Broadcast values stay loaded in a Python worker, so its later tasks reuse the word cache.
        encoder = broadcast_state.value.setdefault(
            "encoder", _CachingEncoder(broadcast_state.value["definition"])
        )
        for batch in batches:
            for row_slice in iter_slices_by_size(batch["text"], BATCH_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    encoder.encode(batch["text"][row_slice]),
                    max_tokens,
                    end_id,
                )

    return texts.filter(col("doc_id").isNotNull()).mapInArrow(tokenize, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    token_counts = np.diff(offsets) + 1
    piece_counts = (token_counts + max_tokens - 1) // max_tokens
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(
        np.repeat(token_counts, piece_counts) - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids.to_numpy(), piece_counts),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": pack_binary(token_ids, lengths),
        }
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, provided tokens never depend on neighbouring words."""

    def __init__(self, definition: str):
        self._definition = definition
        self._remembered = pa.schema(
            {"word": pa.string(), "ids": TOKEN_ID_LIST_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._works_word_by_word:
            return self._encode_afresh(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        word_token_ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            word_token_ids.offsets.take(word_lists.offsets), word_token_ids.values
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_word_by_word(self) -> bool:
        """Whether the tokenizer marks word endings, drops whitespace, and passes plain words to its model as is."""
        tokenizer = self._tokenizer
        alphabet = pa.array([string.ascii_lowercase])
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        return (
            bool(getattr(tokenizer.model, "end_of_word_suffix", None))
            and not tokenizer.encode(string.whitespace, add_special_tokens=False).ids
            and self._encode_plain(alphabet) == self._encode_afresh(alphabet)
            and all(
                token.split() == [token] and not token.isalpha()
                for token in added_tokens
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        if self._remembered.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._remembered = self._remembered[: len(self._remembered) * 3 // 4]
        # Build the hash table on the batch's words, the smaller side, and probe it with the cached words.
        positions = pc.index_in(self._remembered["word"], value_set=words)
        hit_indices = positions.drop_null().to_numpy()
        hit_ids = self._remembered["ids"].filter(positions.is_valid())

        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        is_plain = pc.match_substring_regex(
            words.take(miss_indices), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_indices = miss_indices[is_plain]
        other_indices = miss_indices[~is_plain]
        miss_indices = np.append(plain_indices, other_indices)
        miss_ids = pa.concat_arrays(
            [
                self._encode_plain(words.take(plain_indices)),
                self._encode_afresh(words.take(other_indices)),
            ]
        )
        self._remembered = pa.concat_tables(
            [
                self._remembered,
                pa.table({"word": words.take(miss_indices), "ids": miss_ids}),
            ]
        )
        return pa.concat_arrays([*hit_ids.chunks, miss_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words by calling the model directly.

        Normalization and pre-tokenization are no-ops for these words and would take two thirds of the time.
        """
        tokenized_words = map(self._tokenizer.model.tokenize, words.to_pylist())
        return pa.array(
            [[token.id for token in tokens] for tokens in tokenized_words],
            TOKEN_ID_LIST_TYPE,
        )

    def _encode_afresh(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], TOKEN_ID_LIST_TYPE)]
        for start in range(0, len(texts), ENCODE_BATCH_SIZE):
            batch = texts[start : start + ENCODE_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)
