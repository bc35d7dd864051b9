"""Data fixes, snapshots and usage metrics. Jobs write to a scratch directory unless ``output_dir`` is set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, trim, zeroifnull

from tillworks.functions.dates import day_start
from tillworks.functions.numbers import format_bytes
from tillworks.functions.text import ascii_lower
from tillworks.health.statements import (
    MONITORING_PATTERN,
    run_time_aggregates,
    get_timed_executions,
)
from tillworks.operators.mutations import (
    append,
    prepare_inserts,
    delete_where,
    next_id,
    update_where,
    with_defaults,
)
from tillworks.sources.folders import resolve_output_dir
from tillworks.sources.schemas import (
    CANCELLED,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    QUERY_LOG,
    STORAGE_FILES,
)
from tillworks.sources.tables import read_table, read_tables, write_parquet, write_table


def back_up_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the products table with its declared schema, overwriting any previous backup."""
    return write_table(
        read_table(spark, data_dir, PRODUCTS),
        resolve_output_dir(spark, data_dir, output_dir),
        PRODUCTS,
    )


def add_missing_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Insert a placeholder for each sold product missing from the products table, at its highest sale price."""
    products, order_items = read_tables(spark, data_dir, PRODUCTS, ORDER_ITEMS)
    max_prices = order_items.groupBy("product_id").agg(
        F.max("unit_price").alias("price")
    )
    missing = max_prices.join(products, "product_id", "left_anti").withColumn(
        "product_name", lit("Unknown product")
    )
    backfilled = append(
        products, with_defaults(missing, PRODUCTS, day_start(run_date)), PRODUCTS
    )
    return write_table(
        backfilled, resolve_output_dir(spark, data_dir, output_dir), PRODUCTS
    )


def add_missing_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Insert a placeholder with default values for each customer who has orders but no customer record."""
    customers, orders = read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    missing = (
        orders.select("customer_id")
        .distinct()
        .join(customers, "customer_id", "left_anti")
    )
    placeholders = missing.withColumns(
        {
            "customer_name": lit("Unknown customer"),
            "email": concat("customer_id", lit("@unknown.invalid")),
        }
    )
    backfilled = append(
        customers,
        with_defaults(placeholders, CUSTOMERS, day_start(run_date)),
        CUSTOMERS,
    )
    return write_table(
        backfilled, resolve_output_dir(spark, data_dir, output_dir), CUSTOMERS
    )


def reopen_cancelled_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Insert a pending copy of each cancelled order, with a new ID and the run date as its order date."""
    orders = read_table(spark, data_dir, ORDERS)
    copies = orders.filter(col("status") == CANCELLED).drop(
        "order_date", "status", "created_at", "updated_at"
    )
    reopened = prepare_inserts(
        copies, ORDERS, "order_id", next_id(orders, ORDERS), day_start(run_date)
    )
    return write_table(
        append(orders, reopened, ORDERS),
        resolve_output_dir(spark, data_dir, output_dir),
        ORDERS,
    )


def normalize_order_statuses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Trim and lowercase order statuses so that report filters match them, and set ``updated_at`` on changed rows."""
    clean_status = ascii_lower(trim("status"))
    new_values = {"status": clean_status, "updated_at": day_start(run_date)}
    normalized = update_where(
        read_table(spark, data_dir, ORDERS), col("status") != clean_status, new_values
    )
    return write_table(
        normalized, resolve_output_dir(spark, data_dir, output_dir), ORDERS
    )


def purge_void_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete order items with zero quantity or a discount above 100 percent."""
    is_void = (col("quantity") == 0) | (col("discount") > 100)
    remaining = delete_where(read_table(spark, data_dir, ORDER_ITEMS), is_void)
    return write_table(
        remaining, resolve_output_dir(spark, data_dir, output_dir), ORDER_ITEMS
    )


def stock_valuation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stock value per category at list prices, unless a valuation already exists."""
    return _write_valuation(spark, data_dir, output_dir, replace=False)


def refresh_stock_valuation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stock valuation and overwrite the existing one."""
    return _write_valuation(spark, data_dir, output_dir, replace=True)


def schema_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum file sizes per database schema. Shared files are grouped under a null schema."""
    size_bytes = zeroifnull(F.sum("size_bytes"))
    by_schema = (
        read_table(spark, data_dir, STORAGE_FILES)
        .groupBy("schemaname")
        .agg(size_bytes.alias("size_bytes"))
    )
    return by_schema.withColumn("size", format_bytes(col("size_bytes")))


def load_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call count and execution time per database user, excluding monitoring statements."""
    executions = get_timed_executions(read_table(spark, data_dir, QUERY_LOG))
    workload = executions.filter(~col("query_text").like(MONITORING_PATTERN))
    return (
        workload.select("exec_id", "user_name", "exec_ms")
        .distinct()
        .groupBy("user_name")
        .agg(*run_time_aggregates())
    )


def _write_valuation(
    spark: SparkSession, data_dir: str, output_dir: str | None, *, replace: bool
) -> DataFrame:
    by_category = (
        read_table(spark, data_dir, PRODUCTS)
        .filter(col("stock_quantity") > 0)
        .groupBy("category")
    )
    valuation = by_category.agg(
        F.sum("stock_quantity").alias("units"),
        F.sum(col("stock_quantity") * col("price")).alias("stock_value"),
    )
    return write_parquet(
        valuation,
        f"{resolve_output_dir(spark, data_dir, output_dir)}/stock_valuation",
        replace=replace,
    )
