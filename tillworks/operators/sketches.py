"""Approximate aggregations that shuffle mergeable sketches instead of rows."""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    zeroifnull,
)

# HyperLogLog sketches with 2**14 registers take 16 kB and have a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Quantile sketches of this size have a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# A frequent-items sketch that tracks k values undercounts by less than this factor times rows / k.
FREQUENCY_ERROR_FACTOR = 3.5
MAX_TRACKED_VALUES = 100_000

TASK_GROUPS = 512


def group_by_task_bucket(df: DataFrame) -> GroupedData:
    """Group rows into a fixed number of buckets by Spark partition id.

    Building a sketch per bucket and then merging the buckets avoids having a single task merge a sketch
    from every task of a very large scan.
    """
    return df.withColumn("_task_group", spark_partition_id() % TASK_GROUPS).groupBy(
        "_task_group"
    )


def count_and_estimate_distinct(df: DataFrame, column: str) -> tuple[int, int]:
    """Return the exact row count and the approximate distinct count of an integer column."""
    partial_agg_df = group_by_task_bucket(df).agg(
        count("*").alias("rows"),
        hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    return tuple(
        partial_agg_df.agg(
            zeroifnull(F.sum("rows")), hll_sketch_estimate(hll_union_agg("sketch"))
        ).first()
    )


def filter_frequent_candidates(
    df: DataFrame, column: str, min_fraction: float
) -> DataFrame:
    """Drop rows whose value is known to occur in less than ``min_fraction`` of all rows. False positives may remain.

    If the threshold would require tracking more than ``MAX_TRACKED_VALUES`` values, all rows are kept.
    """
    # The sketch is guaranteed to report a value once its count exceeds twice the error bound.
    sketch_size = math.ceil(2 * FREQUENCY_ERROR_FACTOR / min_fraction)
    if sketch_size > MAX_TRACKED_VALUES:
        return df
    sketches_df = group_by_task_bucket(df).agg(
        expr(f"approx_top_k_accumulate({column}, {sketch_size})").alias("sketch")
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {sketch_size})"
    )
    # approx_top_k_combine fails in a task with no input sketch. A grouping key makes such tasks skip it.
    frequent_df = sketches_df.groupBy(lit("all")).agg(top_k.alias("values"))
    return df.join(
        broadcast(frequent_df.select(explode("values.item").alias(column))),
        column,
        "left_semi",
    )
