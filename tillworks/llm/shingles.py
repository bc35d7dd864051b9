"""Word shingle sets and their prefixes under several global orderings, for prefix filtering.

Two sets whose Jaccard similarity reaches a threshold must share a shingle in their prefixes, under *any* ordering
common to all sets. Every ordering here starts with the shingles unique to one text. These cannot match, so a text
with enough of them has an empty prefix and is never compared. The first ordering continues from rare to common
shingles, which keeps the candidate set small. The others are random, so they act as independent filters.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.llm.shards import (
    LOOKUP_REQUEST_SCHEMA,
    ShardLookup,
    resolve_lookups,
    assign_shard,
)
from tillworks.llm.word_arrays import (
    WordArray,
    lengths_to_offsets,
    combine_hashes,
    hash_windows,
)

PROFILE_SCHEMA = """
    doc_id bigint, size bigint, unshared bigint, prefix array<bigint>, other_prefixes array<array<int>>, text string
"""


class ShingleSets:
    """The distinct shingles of each text as sorted 64-bit hashes. ASCII letters are lowercased first.

    A text shorter than ``shingle_words`` words yields a single shingle, and a text without words yields none.
    """

    def __init__(self, texts: pa.ChunkedArray, shingle_words: int):
        words = WordArray(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        hashes = hash_windows(word_hashes, shingle_words)
        is_shingle = words.fits(shingle_words)
        for n_words in range(1, shingle_words):
            starts = words.bounds[:-1][words.counts == n_words]
            short_text_hashes = word_hashes[
                starts[:, None] + np.arange(n_words)
            ].ravel()
            hashes[starts], is_shingle[starts] = (
                combine_hashes(
                    hash_windows(short_text_hashes, n_words)[::n_words], n_words
                ),
                True,
            )

        hashes = hashes[is_shingle]
        counts = words.per_text(is_shingle)
        bounds = lengths_to_offsets(counts)
        for start, end in zip(bounds, bounds[1:]):
            hashes[start:end].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        self.hashes = hashes[is_first_occurrence]
        self.bounds = lengths_to_offsets(is_first_occurrence)[bounds]
        self.sizes = np.diff(self.bounds)

    def of(self, row: int) -> slice:
        """Return the slice of ``hashes`` that holds the shingles of the text at ``row``."""
        return slice(self.bounds[row], self.bounds[row + 1])

    def overlap(self, row: int, other_row: int) -> int:
        """Return the number of shingles shared by two texts. Both must contain at least one word."""
        left = self.hashes[self.of(row)]
        right = self.hashes[self.of(other_row)]
        return np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )


def build_shingle_profiles(
    texts: DataFrame,
    excluded: DataFrame,
    *,
    shingle_words: int,
    threshold: Fraction,
    orders: int,
    shards: int
) -> DataFrame:
    """Build a profile for each row of ``texts`` whose ``doc_id`` is not in ``excluded``.

    Shingle frequencies are computed over all profiled rows. ``size`` is a text's shingle count, and ``unshared`` is
    the number that occur in no other text. ``prefix`` is its prefix under the first ordering without the unshared
    shingles, and ``other_prefixes`` holds the same for the other orderings, truncated to 32 bits. The prefixes and
    ``text`` are null if the text cannot reach the threshold with any other text.
    """

    def load_shard(table: pa.Table) -> tuple[pa.Table, ShingleSets, ShardLookup]:
        _, first_indices, id_counts = np.unique(
            table["doc_id"].to_numpy(), return_index=True, return_counts=True
        )
        table = table.take(first_indices[id_counts == 1])
        shingle_sets = ShingleSets(table["text"], shingle_words)
        return table, shingle_sets, ShardLookup(shingle_sets.hashes, shards)

    def build_requests(table: pa.Table) -> pa.Table:
        lookup = load_shard(table)[2]
        return lookup.questions(
            table["shard"][0].as_py(),
            np.minimum(lookup.counts, 255).astype(np.uint8),
            np.uint32,
        )

    def build_profiles(table: pa.Table, responses: pa.Table) -> pa.Table:
        table, shingle_sets, lookup = load_shard(table)
        return _build_profile_table(
            table,
            shingle_sets,
            lookup.answers(responses)[lookup.inverse],
            threshold,
            orders,
        )

    # The union adds a second row for each excluded id, and load_shard drops ids that occur more than once.
    # This avoids shuffling the texts for an anti join.
    combined = texts.unionByName(excluded.select("doc_id"), allowMissingColumns=True)
    by_shard = combined.withColumn("shard", assign_shard("doc_id", shards)).groupBy(
        "shard"
    )
    frequencies = resolve_lookups(
        by_shard.applyInArrow(build_requests, LOOKUP_REQUEST_SCHEMA),
        np.uint32,
        np.uint8,
        _compute_frequency_class,
    )
    return by_shard.cogroup(frequencies.groupBy("shard")).applyInArrow(
        build_profiles, PROFILE_SCHEMA
    )


def _compute_frequency_class(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return floor(log2) of each shingle's document frequency. Key collisions can only overestimate the frequency."""
    return np.log2(np.bincount(shingles, counts)).astype(np.uint8)[shingles]


def _build_profile_table(
    table: pa.Table,
    shingle_sets: ShingleSets,
    frequency_classes: np.ndarray,
    threshold: Fraction,
    orders: int,
) -> pa.Table:
    unshared_counts = np.diff(
        lengths_to_offsets(frequency_classes == 0)[shingle_sets.bounds]
    )
    min_overlap = -(-shingle_sets.sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = shingle_sets.sizes - min_overlap + 1 - unshared_counts
    is_candidate = (prefix_lengths > 0) & (shingle_sets.sizes > 0)

    prefixes = [None] * len(table)
    other_prefixes = [None] * len(table)
    for row in np.flatnonzero(is_candidate):
        frequency_order = np.argsort(
            frequency_classes[shingle_sets.of(row)], kind="stable"
        )
        shared_hashes, length = (
            shingle_sets.hashes[shingle_sets.of(row)][
                frequency_order[unshared_counts[row] :]
            ],
            prefix_lengths[row],
        )
        prefixes[row] = shared_hashes[:length].astype(np.int64)
        other_prefixes[row] = [
            np.sort(combine_hashes(shared_hashes, order))[:length].astype(np.int32)
            for order in range(1, orders)
        ]
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "size": shingle_sets.sizes,
            "unshared": unshared_counts,
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "other_prefixes": pa.array(other_prefixes, pa.list_(pa.list_(pa.int32()))),
            "text": pc.if_else(is_candidate, table["text"].combine_chunks(), None),
        }
    )
