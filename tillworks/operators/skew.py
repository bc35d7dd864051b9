"""Hot key detection and salted joins for skewed data.

A table is logically divided into a few slices per shuffle partition. As in Spark's range partitioning,
the split points come from a sample whose size depends on the number of slices, not on the table size.
The sample only determines which task handles a row. Every row is processed, and results do not depend on it.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

MIN_SLICE_ROWS_CONF = "spark.tillworks.minRowsPerSlice"
DEFAULT_MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 4
MAX_SLICES_CONF = "spark.tillworks.maxSlices"
DEFAULT_MAX_SLICES = 8192
SAMPLE_ROWS_PER_SLICE = 40
TASK_ROWS_CONF = "spark.tillworks.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class SplitPoint(NamedTuple):
    """A boundary between two slices: the hash of the key it splits and its ``position`` serialized as JSON."""

    key_hash: int
    position: str


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a bigint. Collisions are harmless, as colliding keys are just split the same way."""
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def position(keys: Sequence[str], order_by: Sequence[Column] = ()) -> Column:
    """Build a struct that sorts rows by key hash and then by ``order_by``."""
    order_cols = (
        column.alias(f"order_{index}") for index, column in enumerate(order_by)
    )
    return struct(key_hash(keys).alias("key"), *order_cols)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` to bound the rows per task, given a total of about ``row_count`` rows.

    Spark never exceeds the session's shuffle partition count and coalesces partitions by compressed size, but
    narrow rows need many times that size in a sort or hash table. Input that fits in one task is returned as is.
    """
    spark = rows.sparkSession
    num_tasks = _compute_task_count(spark, row_count)
    if num_tasks < 2:
        return rows
    parallelism = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(max(num_tasks, parallelism), *keys)


def find_hot_key_splits(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
    row_count: int | None = None,
) -> list[SplitPoint]:
    """Return ascending split points for keys that span more than one slice. With no keys, the table is one group."""
    if row_count is None:
        row_count = rows.count()
    num_slices = _slice_count(rows.sparkSession, row_count, whole_table=not keys)
    if num_slices < 2:
        return []

    step = min(SAMPLE_ROWS_PER_SLICE, row_count // num_slices)
    sample_df = rows.sample(fraction=step * num_slices / row_count, seed=0)
    sorted_positions = sort_array(collect_list(position(keys, order_by)))
    quantiles = F.filter(sorted_positions, lambda _, index: index % step == step // 2)
    json_points = sample_df.agg(
        transform(quantiles, lambda point: to_json(point, LOSSLESS_JSON_OPTIONS))
    ).first()[0]
    splits = [SplitPoint(json.loads(point)["key"], point) for point in json_points]
    splits_per_key = Counter(split.key_hash for split in splits)
    return [split for split in splits if splits_per_key[split.key_hash] > 1]


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    like: DataFrame | None = None,
    cuts: Sequence[SplitPoint] | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join the possibly skewed ``rows`` to a ``lookup_df`` that has one or a few rows per key.

    A lookup under the session's broadcast threshold uses a regular join. Otherwise hot keys are salted
    with a hash of ``spread_by``, which keeps the salt deterministic across task retries, and only the
    lookup rows of those keys are replicated. Adaptive query execution cannot handle this skew when the
    lookup is itself an aggregate on the join key.

    Hot key detection scans the key columns of ``rows`` two extra times. If ``rows`` is expensive to compute, pass
    a cheap DataFrame with a similar key distribution as ``like``, or precomputed split points as ``cuts``.

    With ``bounded``, a non-broadcast lookup is also counted, and ``repartition_by_row_count`` bounds the rows per
    task for the join and all steps up to the next shuffle. ``like`` must then also be similar in size to ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched lookup rows of a hot key."
        )
    if rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise ValueError(f"The keys {keys} must have the same types on both sides.")
    if _is_auto_broadcast(lookup_df):
        return rows.join(lookup_df, list(keys), how)

    stats_source_df = rows if like is None else like
    row_count = stats_source_df.count() if bounded else None
    total_row_count = row_count + lookup_df.count() if bounded else 0
    if cuts is None:
        cuts = find_hot_key_splits(stats_source_df, keys, row_count=row_count)
    if not cuts:
        return _join(rows, lookup_df, keys, how, total_row_count)

    splits_per_key = Counter(split.key_hash for split in cuts)
    hot_key_hashes = list(splits_per_key)
    split_count_map = map_from_arrays(
        lit(hot_key_hashes).cast("array<bigint>"), lit(list(splits_per_key.values()))
    )
    max_salt = when(
        key_hash(keys).isin(hot_key_hashes), split_count_map[key_hash(keys)]
    ).otherwise(0)
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), max_salt + 1))
    replicated_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return _join(salted_df, replicated_df, [*keys, "_salt"], how, total_row_count).drop(
        "_salt"
    )


def _join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, row_count: int
) -> DataFrame:
    if _compute_task_count(rows.sparkSession, row_count) > 1:
        rows = repartition_by_row_count(rows, keys, row_count)
        # Each lookup partition now fits in memory, so use a shuffled hash join to avoid sorting either side.
        lookup_df = repartition_by_row_count(lookup_df, keys, row_count).hint(
            "shuffle_hash"
        )
    return rows.join(lookup_df, list(keys), how)


def _compute_task_count(spark: SparkSession, row_count: int) -> int:
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
    )


def _slice_count(spark: SparkSession, row_count: int, *, whole_table: bool) -> int:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices_by_size = row_count // int(
        spark.conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS))
    )
    if whole_table:
        # Split even a small table, so that a test run on a sample uses the same plan as the full job.
        slices_by_size = max(
            slices_by_size, min(num_partitions, row_count // SAMPLE_ROWS_PER_SLICE)
        )
    max_slices = int(spark.conf.get(MAX_SLICES_CONF, str(DEFAULT_MAX_SLICES)))
    return min(
        slices_by_size,
        max(
            num_partitions * SLICES_PER_PARTITION, _compute_task_count(spark, row_count)
        ),
        max_slices,
    )


def _is_auto_broadcast(lookup_df: DataFrame) -> bool:
    estimated_bytes = (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        estimated_bytes
        <= lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
