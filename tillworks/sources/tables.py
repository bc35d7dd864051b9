"""Parquet table readers and writers. Every writer returns a DataFrame that reads the data back from storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.dates import month_start
from tillworks.sources.folders import is_committed, reads_from, create_scratch_dir
from tillworks.sources.schemas import Table

# Always overwrite the whole table and write a _SUCCESS marker, regardless of cluster defaults.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return (
        spark.read.schema(table.schema)
        .parquet(table.path(data_dir))
        .select(*table.columns)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from ``data_dir`` and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.select(*(col(field.name).cast(field.type) for field in table.fields))


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    replace: bool = True,
    partition_by: Sequence[str] = (),
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet.

    With ``replace=False``, an existing committed table is kept. Unlike Spark's ``ignore`` mode, this
    does not treat partial output from an interrupted write as an existing table.
    """
    spark = df.sparkSession
    if replace or not is_committed(spark, path):
        # Overwriting an input path would make Spark delete the data and then fail to read it.
        if reads_from(df, path):
            raise ValueError(
                f"{path} cannot be replaced by rows that are read from it."
            )
        writer = df.write.mode("overwrite").options(**WRITE_OPTIONS)
        if max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", max_rows_per_file)
        writer.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def write_table(
    df: DataFrame, output_dir: str, table: Table, *, replace: bool = True
) -> DataFrame:
    """Write ``df`` with the table's declared schema, to the path that ``read_table`` expects."""
    return write_parquet(
        conform_to_schema(df, table), table.path(output_dir), replace=replace
    )


def write_partitioned_by_month(
    df: DataFrame,
    output_dir: str,
    table: Table,
    timestamp_col: str,
    *,
    replace: bool = True,
) -> DataFrame:
    """Write a table partitioned by the month of ``timestamp_col``, with a separate partition for nulls.

    The result includes the date partition column ``month``; filtering on it enables partition pruning.
    """
    with_month_df = conform_to_schema(df, table).withColumn(
        "month", month_start(timestamp_col).cast("date")
    )
    # Rebalance to coalesce small months into few files and split skewed months across many tasks.
    return write_parquet(
        with_month_df.hint("rebalance", "month"),
        table.path(output_dir),
        replace=replace,
        partition_by=["month"],
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage, so its lineage is truncated and the result survives executor loss."""
    return write_parquet(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")
