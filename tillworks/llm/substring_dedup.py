"""Exact substring deduplication: remove passages that occur earlier in the corpus, using fixed-block anchors.

Every document is split into blocks of half the minimum repeat length, so any repeat contains a full block of
its first occurrence. These blocks form the index, which is a tenth the size of an index of all windows.

1. **Probe.** Look up every block-length rolling window in the index. A block that matches anywhere other than
   its own position is an *anchor*, and each of its occurrences is a *hit*.
2. **Extend.** Extend each hit to the minimum repeat length, trying every split of words to its left and right.
   An extension is a duplicate if an earlier hit extends to the same words. Extensions are grouped by fingerprint
   rather than compared pairwise, because an anchor can have millions of hits and the earliest is not
   necessarily the longest match.
3. **Cut.** Merge overlapping duplicate extensions into maximal repeats and remove them from the text.

Fingerprints are 64 bits, and additional hash bits select the bucket. The false positive probability per
extension is therefore about 1e-13, regardless of corpus size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillworks.llm.corpus import deduplicate_by_id
from tillworks.llm.shards import (
    LOOKUP_REQUEST_SCHEMA,
    ShardLookup,
    resolve_lookups,
    estimate_shard_count,
    assign_shard,
)
from tillworks.llm.word_arrays import (
    WordArray,
    window_coverage_mask,
    combine_hashes,
    concat_ranges,
    hash_windows,
)

RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, repeats array<struct<start:int,length:int>>"

# Bit flags that a shard reports to the index for each window.
IS_BLOCK, IS_REPEATED = 1, 2


def remove_repeated_passages(documents: DataFrame, *, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the input.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Words must
    match exactly; whitespace between them is ignored.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``n_removed``, and the maximal ``repeats`` as 0-based word ranges. Other input columns are dropped.
    Each repeat is removed along with its trailing whitespace. Null, empty and short texts are unchanged, a
    later duplicate of an entire text loses all its words, and a text larger than a shard is not split.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word.")
    texts = deduplicate_by_id(documents.select(col("doc_id").cast("bigint"), "text"))
    num_shards = estimate_shard_count(texts)
    make_shard = partial(_DocumentShard, min_words=min_words, buckets=num_shards)
    # All three steps reuse this single shuffle of the texts.
    shards = texts.withColumn("shard", assign_shard("doc_id", num_shards)).groupBy(
        "shard"
    )

    probes = shards.applyInArrow(
        lambda docs: make_shard(docs).probe(), LOOKUP_REQUEST_SCHEMA
    )
    anchors = resolve_lookups(probes, np.uint32, np.uint8, _is_anchor).repartition(
        "shard"
    )
    extensions = shards.cogroup(anchors.groupBy("shard")).applyInArrow(
        lambda docs, shard_anchors: make_shard(docs).extend(shard_anchors),
        LOOKUP_REQUEST_SCHEMA,
    )
    duplicates = resolve_lookups(
        extensions, np.uint64, np.int64, _has_earlier_occurrence
    )
    responses = anchors.withColumn("of_probes", lit(True)).unionByName(
        duplicates.withColumn("of_probes", lit(False))
    )
    return shards.cogroup(responses.groupBy("shard")).applyInArrow(
        lambda docs, shard_responses: make_shard(docs).cut(shard_responses),
        RESULT_SCHEMA,
    )


def _is_anchor(windows: np.ndarray, facts: np.ndarray) -> np.ndarray:
    """Flag windows that are indexed blocks and occur more than once.

    Probes use 32-bit hashes. A false positive only produces extensions that are rejected later.
    """
    is_indexed = np.bincount(windows, facts & IS_BLOCK) > 0
    is_repeated = np.bincount(windows, 1 + (facts & IS_REPEATED)) > 1
    return (is_indexed & is_repeated)[windows]


def _has_earlier_occurrence(extensions: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(extensions), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, extensions, doc_ids)
    return min_doc_ids[extensions] < doc_ids


class _DocumentShard:
    """The documents of one shard, sorted by id so that earlier words have lower indices."""

    def __init__(self, documents: pa.Table, min_words: int, buckets: int):
        self.number = documents["shard"][0].as_py()
        self.documents = documents.sort_by("doc_id")
        self.min_words = min_words
        self.block_words = (min_words + 1) // 2
        self.buckets = buckets
        self.words = WordArray(self.documents["text"])
        self.windows = hash_windows(self.words.hashes(), self.block_words)

    def probe(self) -> pa.Table:
        """Build lookup requests for the shard's rolling windows, flagging those that are index blocks."""
        start_mask, lookup = self._probes()
        is_block = (concat_ranges(0, self.words.counts) % self.block_words == 0)[
            start_mask
        ]
        flags = np.where(lookup.counts > 1, IS_REPEATED, 0).astype(np.uint8)
        flags[lookup.inverse[is_block]] |= IS_BLOCK
        return lookup.questions(self.number, flags, np.uint32)

    def extend(self, anchors: pa.Table) -> pa.Table:
        """Build lookup requests for the shard's distinct extensions, each with the first ``doc_id`` containing it."""
        starts, lookup = self._extensions(anchors)
        doc_ids = np.repeat(self.documents["doc_id"].to_numpy(), self.words.counts)
        return lookup.questions(
            self.number, doc_ids[starts[lookup.first_places()]], np.uint64
        )

    def cut(self, responses: pa.Table) -> pa.Table:
        """Remove the duplicate passages and return the result rows."""
        starts, lookup = self._extensions(responses.filter(pc.field("of_probes")))
        is_duplicate = np.zeros(len(self.windows), bool)
        is_duplicate[starts] = True
        # Only an extension's first occurrence in this shard depends on other shards; the rest are duplicates.
        is_duplicate[starts[lookup.first_places()]] = lookup.answers(
            responses.filter(~pc.field("of_probes"))
        )
        return self._without(window_coverage_mask(is_duplicate, self.min_words))

    def _probes(self) -> tuple[np.ndarray, ShardLookup]:
        """Return a mask of the words that start a rolling window, and the lookup for those windows."""
        start_mask = self.words.fits(self.block_words)
        return start_mask, ShardLookup(self.windows[start_mask], self.buckets)

    def _hits(self, anchors: pa.Table) -> np.ndarray:
        """Return a mask of the words that start an anchor."""
        start_mask, lookup = self._probes()
        hit_mask = np.zeros_like(start_mask)
        hit_mask[start_mask] = lookup.answers(anchors)[lookup.inverse]
        return hit_mask

    def _extensions(self, anchors: pa.Table) -> tuple[np.ndarray, ShardLookup]:
        """Return the start indices of the extended hits, and the lookup for those extensions.

        A repeat's first full block starts less than one block length into it, which bounds the left extension.
        """
        candidate_mask = window_coverage_mask(
            self._hits(anchors)[::-1], self.block_words
        )[::-1]
        starts = np.flatnonzero(candidate_mask & self.words.fits(self.min_words))
        head = self.windows[starts]
        tail = self.windows[starts + self.min_words - self.block_words]
        return starts, ShardLookup(
            combine_hashes(head, tail), self.buckets, routes=combine_hashes(tail, head)
        )

    def _without(self, remove_mask: np.ndarray) -> pa.Table:
        words = self.words
        removed_counts = self.words.per_text(remove_mask)
        texts = self.documents["text"].to_pylist()
        repeats = [[] for _ in removed_counts]
        for row in np.flatnonzero(removed_counts):
            word_slice = slice(words.bounds[row], words.bounds[row + 1])
            edges = np.flatnonzero(
                np.diff(remove_mask[word_slice], prepend=False, append=False)
            )
            repeats[row] = [
                (start, end - start) for start, end in edges.reshape(-1, 2).tolist()
            ]
            text_end = words.text_bounds[row + 1] - 1
            keep_offsets = [
                words.text_bounds[row],
                *np.append(words.starts[word_slice], text_end)[edges],
                text_end,
            ]
            texts[row] = b"".join(
                words.content[start:end]
                for start, end in zip(keep_offsets[::2], keep_offsets[1::2])
            ).decode()
        return pa.table(
            {
                "doc_id": self.documents["doc_id"],
                "text": pa.array(texts, pa.string()),
                "n_words": words.counts,
                "n_removed": removed_counts,
                "repeats": pa.array(
                    repeats,
                    pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()})),
                ),
            }
        )
