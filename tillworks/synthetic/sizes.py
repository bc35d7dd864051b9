"""Table size configuration for synthetic shop data."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillworks.sources.schemas import AUDIT_LOG, SHOP_TABLES
from tillworks.sources.tables import read_table


@dataclass(frozen=True)
class TableSizes:
    """The number of rows to generate for each table."""

    customers: int = 5000
    products: int = 100
    orders: int = 20_000
    order_items: int = 50_000
    audit_log: int = 1000


def resolve_table_sizes(
    spark: SparkSession, data_dir: str | None, **requested_sizes: int | None
) -> TableSizes:
    """Return the number of rows to generate for each table.

    A size passed as None falls back to the row count of that table in ``data_dir``,
    or to the default size if no directory is given.
    """
    tables_by_name = {table.name: table for table in (*SHOP_TABLES, AUDIT_LOG)}
    sizes = {
        name: (
            read_table(spark, data_dir, tables_by_name[name]).count()
            if size is None
            else size
        )
        for name, size in requested_sizes.items()
        if data_dir or size is not None
    }
    return TableSizes(**sizes)
