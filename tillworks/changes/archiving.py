"""Partition orders by month so that queries on a date range benefit from partition pruning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count, count_if, zeroifnull

from tillworks.sources.schemas import ORDERS, TIMESTAMP_TYPE
from tillworks.sources.tables import write_partitioned_by_month


def archive_orders(
    orders: DataFrame, output_dir: str, *, replace: bool = True
) -> DataFrame:
    """Write the orders partitioned by month and return control totals for each stored partition.

    With ``replace=False``, an existing table is not overwritten.
    """
    archived = write_partitioned_by_month(
        orders, output_dir, ORDERS, "order_date", replace=replace
    )
    return archived.groupBy(col("month").cast(TIMESTAMP_TYPE).alias("month")).agg(
        count("*").alias("row_count"),
        F.sum("total_amount").alias("amount_sum"),
        count_if(col("notes").isNull()).alias("null_notes"),
        zeroifnull(F.sum(char_length("notes"))).alias("note_chars"),
    )
