"""Helpers for creating, combining and deduplicating DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct


def create_single_row_df(spark: SparkSession, **values: Column) -> DataFrame:
    """Create a single-row DataFrame, such as a job log entry."""
    return spark.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in values.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), version_col).alias("latest")
    )
    return latest_df.select(*keys, "latest.*")
