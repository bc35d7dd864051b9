"""Dump the shop database to text files, restore it, and verify that the round trip is lossless."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    least,
    length,
    lit,
    when,
    zeroifnull,
)

from tillworks.operators.concurrency import run_concurrently
from tillworks.operators.frames import union_all
from tillworks.sources.dumps import dump_bytes, dump_table, read_dump
from tillworks.sources.folders import can_move, create_scratch_dir, try_move
from tillworks.sources.schemas import AUDIT_LOG, SHOP_TABLES, Table
from tillworks.sources.tables import read_table, write_table

DUMPED_TABLES = (*SHOP_TABLES, AUDIT_LOG)


def dump_database(spark: SparkSession, data_dir: str, dump_dir: str) -> None:
    """Write one directory of text files per table, overwriting any existing dump."""
    run_concurrently(
        DUMPED_TABLES,
        lambda table: dump_table(read_table(spark, data_dir, table), dump_dir, table),
    )


def restore_database(
    spark: SparkSession, dump_dir: str, data_dir: str
) -> dict[Table, int]:
    """Restore the dumped tables with their declared schemas and return each table's dump size in bytes.

    If any line is malformed, nothing is written to ``data_dir``. The tables are written to a staging directory during
    validation and then moved into place. If a move is not possible, the dump is validated first and then read again.
    """
    dump_sizes = _get_dump_sizes(spark, dump_dir)
    scratch_dir = f"{create_scratch_dir(spark, 'restore')}/tables"
    staging_dir = scratch_dir if can_move(spark, scratch_dir, data_dir) else None
    dump_dfs = run_concurrently(
        DUMPED_TABLES,
        lambda table: read_dump(
            spark, dump_dir, table, staging_dir=staging_dir, size=dump_sizes[table]
        ),
    )
    if not (staging_dir and try_move(spark, staging_dir, data_dir)):
        run_concurrently(
            DUMPED_TABLES, lambda table: write_table(dump_dfs[table], data_dir, table)
        )
    return dump_sizes


def compare_restored(
    spark: SparkSession,
    source_dir: str,
    dump_dir: str,
    restored_dir: str,
    dump_sizes: Mapping[Table, int] | None = None,
) -> DataFrame:
    """Return each table's dump size, metrics for the restored data, and count of rows present on only one side.

    Pass the ``dump_sizes`` returned by ``restore_database`` to avoid recomputing them.
    """
    dump_sizes = dump_sizes or _get_dump_sizes(spark, dump_dir)

    def compare_table(table: Table) -> DataFrame:
        combined_df = union_all(
            read_table(spark, data_dir, table).withColumn(
                "is_restored", lit(is_restored)
            )
            for data_dir, is_restored in ((source_dir, False), (restored_dir, True))
        )
        source_count = col("originals")
        restored_count = col("restored")
        null_count = sum(isnull(name).cast("bigint") for name in table.columns)
        text_lengths = (
            zeroifnull(length(field.name))
            for field in table.fields
            if field.type == "string"
        )
        metrics = {
            "row_count": restored_count,
            "null_cells": restored_count * null_count,
            "text_chars": restored_count * sum(text_lengths, lit(0).cast("bigint")),
            "differing_rows": when(
                least(source_count, restored_count) == 0, source_count + restored_count
            ),
        }
        return (
            combined_df.groupBy(*table.columns)
            .agg(
                count_if(~col("is_restored")).alias("originals"),
                count_if("is_restored").alias("restored"),
            )
            .agg(
                lit(table.name).alias("table_name"),
                lit(dump_sizes[table]).cast("bigint").alias("dump_bytes"),
                *(
                    zeroifnull(F.sum(metric)).alias(name)
                    for name, metric in metrics.items()
                ),
            )
        )

    return union_all(run_concurrently(DUMPED_TABLES, compare_table).values())


def _get_dump_sizes(spark: SparkSession, dump_dir: str) -> dict[Table, int]:
    return run_concurrently(
        DUMPED_TABLES, lambda table: dump_bytes(spark, dump_dir, table)
    )
