"""Pack document pieces into as few training sequences as possible, using best-fit decreasing bin packing.

Pieces are partitioned evenly into groups of bounded size, and each task packs one group. Every group has the same
length distribution as the corpus, so partitioning costs about one partially filled sequence per group.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    crc32,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillworks.llm.tokenizing import tokenize_into_pieces

SEQUENCE_IDS_PER_GROUP = 2**32
PIECES_PER_BATCH = 1024


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
    group_pieces: int = 32_768,
) -> DataFrame:
    """Tokenize and pack the documents. Only documents longer than ``capacity`` tokens are split.

    Returns the output of ``tokenize_into_pieces`` (see it for edge cases) plus the ``ids_crc32`` checksum,
    ``sequence_id`` and ``offset``. If ``keep_ids`` is false, the token ids are dropped before the shuffle and the
    result is only a manifest. Each task holds at most roughly ``group_pieces`` pieces.
    """
    pieces = tokenize_into_pieces(
        documents, tokenizer_file, max_tokens=capacity, end_id=end_id
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    # Each token is at least one byte, which gives an upper bound on the piece count without tokenizing.
    max_pieces = documents.agg(
        count("*") + zeroifnull(F.sum(octet_length("text"))) / capacity
    ).first()[0]
    groups = max(1, math.ceil(max_pieces / group_pieces))
    return pack_pieces(
        pieces if keep_ids else pieces.drop("ids"), capacity=capacity, groups=groups
    )


def pack_pieces(pieces: DataFrame, *, capacity: int, groups: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are filled contiguously from offset 0 and hold at most ``capacity`` tokens. Ties in length are broken
    by ``doc_id`` and ``piece``, and duplicate rows are placed separately. All other columns are passed through.
    A length that is null, below 1 or above ``capacity`` fails the job.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            sort_keys = [
                ("length", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
            ]
            table = pa.Table.from_batches(partition_batches).sort_by(sort_keys)
            bin_ids, offsets = pack_best_fit(
                table["length"].fill_null(0).to_pylist(), capacity
            )
            sequence_ids = (
                bin_ids + TaskContext.get().partitionId() * SEQUENCE_IDS_PER_GROUP
            )
            packed = table.append_column("sequence_id", [sequence_ids]).append_column(
                "offset", [offsets]
            )
            yield from packed.to_batches(PIECES_PER_BATCH)

    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return pieces.repartition(groups).mapInArrow(pack_partition, schema)


def build_training_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``.

    Each row has the concatenated token ``ids``, the total ``length``, and the ``doc_ids`` and ``offsets`` of its
    pieces, which can be used to build attention masks.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in input order, in the fullest bin that fits it. Return each item's bin id and offset."""
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    open_bins = _BinCapacityTree(capacity)
    bin_count = 0
    for index, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}."
            )
        if best_fit := open_bins.take_tightest(length):
            bin_id, remaining = best_fit
        else:
            bin_id, remaining = bin_count, capacity
            bin_count += 1
        bin_ids[index], offsets[index] = bin_id, capacity - remaining
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bin_ids, offsets


class _BinCapacityTree:
    """A segment tree with one leaf per remaining capacity. Each node stores the maximum over its subtree's bins."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins_with_room = [[] for _ in range(self._leaves)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins_with_room[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the fullest bin that fits ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        remaining = node - self._leaves
        bin_id = self._bins_with_room[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most_room[node] = remaining if self._bins_with_room[remaining] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )
