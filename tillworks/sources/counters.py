"""Auto-increment ID counters for the tables in a data directory. Unlike the max stored ID, they survive deletes."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tillworks.operators.frames import create_single_row_df, union_all
from tillworks.sources.folders import is_committed
from tillworks.sources.schemas import SHOP_TABLES, Table
from tillworks.sources.tables import write_parquet

COUNTERS_SCHEMA = "table_name string, next_id bigint"


def has_counters(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains committed counters."""
    return is_committed(spark, _path(data_dir))


def read_counters(spark: SparkSession, data_dir: str) -> dict[Table, int]:
    """Return the next ID for each table that has a counter."""
    next_ids = dict(
        spark.read.schema(COUNTERS_SCHEMA).parquet(_path(data_dir)).collect()
    )
    return {
        table: next_ids[table.name] for table in SHOP_TABLES if table.name in next_ids
    }


def write_counters(
    spark: SparkSession, data_dir: str, counters: Mapping[Table, int]
) -> None:
    """Write ``counters`` alongside the tables in ``data_dir``."""
    counter_dfs = (
        create_single_row_df(
            spark, table_name=lit(table.name), next_id=lit(next_id).cast("bigint")
        )
        for table, next_id in counters.items()
    )
    write_parquet(union_all(counter_dfs), _path(data_dir))


def _path(data_dir: str) -> str:
    return f"{data_dir}/id_counters"
