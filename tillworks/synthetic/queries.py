"""Named queries that generate synthetic tables. Row counts default to those of the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.synthetic import generators
from tillworks.synthetic.sizes import resolve_table_sizes


def generate_customers(
    spark: SparkSession,
    data_dir: str | None = None,
    seed: int = 0,
    run_date: date | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Generate synthetic customers, defaulting to the source table's row count."""
    return generators.generate_customers(
        spark,
        resolve_table_sizes(spark, data_dir, customers=rows).customers,
        seed,
        run_date,
    )


def generate_products(
    spark: SparkSession,
    data_dir: str | None = None,
    seed: int = 0,
    run_date: date | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Generate synthetic products, defaulting to the source table's row count."""
    return generators.generate_products(
        spark,
        resolve_table_sizes(spark, data_dir, products=rows).products,
        seed,
        run_date,
    )


def generate_orders(
    spark: SparkSession,
    data_dir: str | None = None,
    seed: int = 0,
    run_date: date | None = None,
    rows: int | None = None,
    customers: int | None = None,
) -> DataFrame:
    """Generate synthetic orders, defaulting to the source data's order and customer counts."""
    sizes = resolve_table_sizes(spark, data_dir, orders=rows, customers=customers)
    return generators.generate_orders(
        spark, sizes.orders, sizes.customers, seed, run_date
    )


def generate_order_items(
    spark: SparkSession,
    data_dir: str | None = None,
    seed: int = 0,
    rows: int | None = None,
    orders: int | None = None,
    products: int | None = None,
) -> DataFrame:
    """Generate synthetic order items, defaulting to the source data's order item, order and product counts."""
    sizes = resolve_table_sizes(
        spark, data_dir, order_items=rows, orders=orders, products=products
    )
    return generators.generate_order_items(
        spark, sizes.order_items, sizes.orders, sizes.products, seed
    )


def generate_audit_log(
    spark: SparkSession,
    data_dir: str | None = None,
    seed: int = 0,
    run_date: date | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Generate synthetic audit entries, defaulting to the source table's row count."""
    return generators.generate_audit_log(
        spark,
        resolve_table_sizes(spark, data_dir, audit_log=rows).audit_log,
        seed,
        run_date,
    )
