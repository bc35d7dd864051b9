"""Data quality checks exposed as named queries over a data directory.

When ``output_dir`` is set, the three constraint checks also perform a validated, all-or-nothing load: they write
all staged records to it, or raise ``ConstraintError`` and write nothing if any record violates a constraint.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.changes.loading import load_all_or_nothing
from tillworks.operators.frames import union_all
from tillworks.quality import checks, integrity, profiles
from tillworks.sources.folders import resolve_output_dir
from tillworks.sources.offers import stage_all_records
from tillworks.sources.schemas import (
    CUSTOMER_INTAKE,
    CUSTOMERS,
    INSERT_FEED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    Table,
)
from tillworks.sources.tables import read_table, read_tables


def check_unique(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the emails and SKUs that would be duplicated if all staged records were loaded."""
    _load_if_requested(spark, data_dir, output_dir)
    existing_tables = {
        table: read_table(spark, data_dir, table) for table in (CUSTOMERS, PRODUCTS)
    }
    return checks.find_unique_violations(
        existing_tables, _read_staged_records(spark, data_dir)
    )


def check_not_null(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the staged records with a missing value in each required column."""
    _load_if_requested(spark, data_dir, output_dir)
    return checks.count_missing_values(_read_staged_records(spark, data_dir))


def check_domain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the staged values that exceed their column's length limit or numeric range."""
    _load_if_requested(spark, data_dir, output_dir)
    return checks.find_out_of_range_values(_read_staged_records(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing customers, orders or products."""
    return integrity.find_orphan_references(*read_tables(spark, data_dir, *SHOP_TABLES))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total does not match the sum of their line items."""
    return integrity.find_order_total_mismatches(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by a shared email or phone, directly or transitively."""
    return integrity.find_duplicate_customer_groups(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the shop tables."""
    return profiles.profile_columns(_read_shop_tables(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the shop tables in one scan, using approximate distinct counts."""
    return profiles.approx_profile_columns(_read_shop_tables(spark, data_dir))


def column_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most common values of each string and integer column, to reveal skew and spelling variants."""
    return profiles.find_most_common_values(_read_shop_tables(spark, data_dir))


def approx_amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of list prices, order totals and sale prices."""
    amount_columns = {
        PRODUCTS: "price",
        ORDERS: "total_amount",
        ORDER_ITEMS: "unit_price",
    }
    return union_all(
        profiles.compute_amount_histogram(read_table(spark, data_dir, table), column)
        for table, column in amount_columns.items()
    )


def _load_if_requested(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> None:
    if output_dir is not None:
        existing_tables = {
            table: read_table(spark, data_dir, table) for table in SHOP_TABLES
        }
        load_all_or_nothing(
            _read_staged_records(spark, data_dir),
            existing_tables,
            resolve_output_dir(spark, data_dir, output_dir),
        )


def _read_staged_records(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    return stage_all_records(
        *read_tables(spark, data_dir, CUSTOMER_INTAKE, INSERT_FEED)
    )


def _read_shop_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {table.name: read_table(spark, data_dir, table) for table in SHOP_TABLES}
