"""Distributed lookup of every word window of a corpus in a table as large as the corpus itself.

One Spark row per window would shuffle many times the size of the text. Instead, documents are partitioned into
*shards* of bounded size, and hashes into the same number of *buckets*. Each shard sends each bucket one request row
with its distinct hashes packed as binary. The response preserves their order, so no positions are shuffled.
This also limits skew: even a hash that makes up a third of the corpus reaches its bucket only once per shard.

A task needs about 20 times a shard's text size in memory. Make shards as large as memory allows: once there are
more shards than words per shard, each row holds a single hash and batching has no benefit.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from tillworks.llm.corpus import get_shuffle_partitions
from tillworks.llm.word_arrays import pack_binary

SHARD_BYTES_CONF = "spark.tillworks.shardBytes"
DEFAULT_SHARD_BYTES = 4 * 2**20
MIN_SHARD_BYTES = 2**17
ROW_OVERHEAD_BYTES = 64

LOOKUP_REQUEST_SCHEMA = "shard int, bucket int, keys binary, facts binary"
LOOKUP_RESPONSE_SCHEMA = "shard int, bucket int, answers binary"


def estimate_shard_count(documents: DataFrame) -> int:
    """Return a shard count that keeps shards near or below the configured size and gives every task some work."""
    shard_bytes = int(
        documents.sparkSession.conf.get(SHARD_BYTES_CONF, str(DEFAULT_SHARD_BYTES))
    )
    total_bytes = (
        documents.agg(
            F.sum(zeroifnull(octet_length("text")) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return max(
        1,
        math.ceil(total_bytes / shard_bytes),
        min(get_shuffle_partitions(documents), total_bytes // MIN_SHARD_BYTES),
    )


def assign_shard(row_id: Column | str, num_shards: int) -> Column:
    """Return a row's shard. Only the id is hashed, so duplicate texts and hot sources are spread across shards."""
    return pmod(xxhash64(row_id), lit(num_shards)).cast("int")


class ShardLookup:
    """An index of one shard's distinct hashes. Rebuild it from the same hashes to match responses to requests.

    Attributes:
        inverse: for each input hash, its index among the distinct hashes.
        counts: number of occurrences of each distinct hash.
    """

    def __init__(
        self, hashes: np.ndarray, buckets: int, routes: np.ndarray | None = None
    ):
        """Assign each hash to a bucket by its upper 32 bits, or by those of its hash in ``routes`` if given."""
        self._distinct, self.inverse, self.counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        routing_hashes = (
            self._distinct if routes is None else routes[self.first_places()]
        )
        self._bucket = (((routing_hashes >> 32) * np.uint64(buckets)) >> 32).astype(
            np.int32
        )
        self._order = np.argsort(self._bucket, kind="stable")

    def first_places(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct hash in the input."""
        first_indices = np.full(len(self._distinct), len(self.inverse))
        np.minimum.at(first_indices, self.inverse, np.arange(len(self.inverse)))
        return first_indices

    def questions(self, shard: int, values: np.ndarray, key_type: type) -> pa.Table:
        """Build one request row per bucket, with the hashes truncated to ``key_type`` and one value per hash."""
        buckets, lengths = np.unique(self._bucket, return_counts=True)
        return pa.table(
            {
                "shard": np.full(len(buckets), shard, np.int32),
                "bucket": buckets,
                "keys": pack_binary(
                    self._distinct[self._order].astype(key_type), lengths
                ),
                "facts": pack_binary(values[self._order], lengths),
            }
        )

    def answers(self, responses: pa.Table) -> np.ndarray:
        """Decode the bucket responses into one result byte per distinct hash."""
        results = np.empty(len(self._order), np.uint8)
        results[self._order] = _unpack_binary(
            responses.sort_by("bucket")["answers"], np.uint8
        )
        return results


def resolve_lookups(
    requests: DataFrame,
    key_type: type,
    value_type: type,
    resolver: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Group lookup requests by bucket and compute their responses.

    ``resolver(key_indices, values)`` receives all entries of a bucket, with the keys encoded as dense zero-based
    indices, and returns one byte per entry.
    """

    def resolve_bucket(table: pa.Table) -> pa.Table:
        key_indices = np.unique(
            _unpack_binary(table["keys"], key_type), return_inverse=True
        )[1]
        results = resolver(
            key_indices, _unpack_binary(table["facts"], value_type)
        ).astype(np.uint8)
        lengths = (
            pc.binary_length(table["keys"]).to_numpy() // np.dtype(key_type).itemsize
        )
        return table.select(["shard", "bucket"]).append_column(
            "answers", pack_binary(results, lengths)
        )

    return requests.groupBy("bucket").applyInArrow(
        resolve_bucket, LOOKUP_RESPONSE_SCHEMA
    )


def _unpack_binary(column: pa.ChunkedArray, value_type: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), value_type)
