"""Synthetic table generators. They never shuffle, and output is deterministic per seed regardless of partitioning."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    length,
    lit,
    lpad,
    make_dt_interval,
    struct,
    to_json,
)

from tillworks.functions.dates import day_start
from tillworks.functions.draws import RandomDraws
from tillworks.operators.mutations import with_defaults
from tillworks.sources.schemas import (
    AUDIT_LOG,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Table,
)
from tillworks.sources.tables import conform_to_schema

# Sampling weights for the values of each categorical column.
CITY_WEIGHTS = {"Denver": 0.30, "Portland": 0.42, "Seattle": 0.224, "Austin": 0.056}
STATE_WEIGHTS = {"CO": 0.30, "OR": 0.42, "WA": 0.224, "TX": 0.056}
CATEGORY_WEIGHTS = {
    "Climbing": 0.25,
    "Hiking": 0.375,
    "Camping": 0.28125,
    "Accessories": 0.09375,
}
STATUS_WEIGHTS = {
    "completed": 0.70,
    "shipped": 0.27,
    "pending": 0.0285,
    "cancelled": 0.0015,
}
PAYMENT_METHOD_WEIGHTS = {"credit_card": 0.5, "paypal": 0.4, "bank_transfer": 0.1}
SHIPPING_METHOD_WEIGHTS = {"standard": 0.6, "express": 0.36, "overnight": 0.04}
AUDIT_TABLE_WEIGHTS = {"orders": 0.5, "customers": 0.5}
AUDIT_OPERATION_WEIGHTS = {
    "INSERT": 0.30,
    "UPDATE": 0.42,
    "SELECT": 0.252,
    "DELETE": 0.028,
}

# Filler text for the notes column of every generated order.
ORDER_NOTES = "Order data padding for bloat. " * 5

ROWS_PER_TASK = 2_000_000


def generate_customers(
    spark: SparkSession, rows: int = 5000, seed: int = 0, run_date: date | None = None
) -> DataFrame:
    """Generate customers with sequential IDs. City, state and zip code are sampled independently."""
    rng = RandomDraws(seed, "customer_id")
    values = {
        "customer_name": _format_numbered_string("Customer ", "customer_id"),
        "email": _format_numbered_string("customer", "customer_id", "@example.com"),
        "phone": _format_numbered_string(
            "555-", lpad(col("customer_id").cast("string"), 4, "0")
        ),
        "address": _format_numbered_string("", "customer_id", " Main Street"),
        "city": rng.choice("city", CITY_WEIGHTS),
        "state": rng.choice("state", STATE_WEIGHTS),
        "zip_code": _zero_pad(rng.integer("zip_code", 0, 99_999), 5),
    }
    return _generate_table(spark, CUSTOMERS, rows, values, run_date)


def generate_products(
    spark: SparkSession, rows: int = 100, seed: int = 0, run_date: date | None = None
) -> DataFrame:
    """Generate products with sequential IDs, a random category, price and stock, and a SKU unique at any scale."""
    rng = RandomDraws(seed, "product_id")
    values = {
        "product_name": _format_numbered_string("Product ", "product_id"),
        "category": rng.choice("category", CATEGORY_WEIGHTS),
        "price": rng.money("price", 10, 510),
        "stock_quantity": rng.integer("stock_quantity", 0, 1000),
        "sku": _format_numbered_string("SKU-", _zero_pad(col("product_id"), 6)),
    }
    return _generate_table(spark, PRODUCTS, rows, values, run_date)


def generate_orders(
    spark: SparkSession,
    rows: int = 20_000,
    customers: int = 5000,
    seed: int = 0,
    run_date: date | None = None,
) -> DataFrame:
    """Generate orders for customer IDs 1 to ``customers``, dated at midnight within the year up to ``run_date``."""
    rng = RandomDraws(seed, "order_id")
    values = {
        "customer_id": rng.integer("customer_id", 1, customers),
        "order_date": day_start(run_date)
        - make_dt_interval(rng.integer("age", 0, 365).cast("int")),
        "status": rng.choice("status", STATUS_WEIGHTS),
        "total_amount": rng.money("total_amount", 10, 1010),
        "payment_method": rng.choice("payment_method", PAYMENT_METHOD_WEIGHTS),
        "shipping_method": rng.choice("shipping_method", SHIPPING_METHOD_WEIGHTS),
        "notes": lit(ORDER_NOTES),
    }
    return _generate_table(spark, ORDERS, rows, values, run_date)


def generate_order_items(
    spark: SparkSession,
    rows: int = 50_000,
    orders: int = 20_000,
    products: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Generate undiscounted line items for order IDs 1 to ``orders``. Unit prices are independent of product prices."""
    rng = RandomDraws(seed, "order_item_id")
    values = {
        "order_id": rng.integer("order_id", 1, orders),
        "product_id": rng.integer("product_id", 1, products),
        "quantity": rng.integer("quantity", 1, 6),
        "unit_price": rng.money("unit_price", 10, 510),
    }
    return _generate_table(spark, ORDER_ITEMS, rows, values)


def generate_audit_log(
    spark: SparkSession, rows: int = 1000, seed: int = 0, run_date: date | None = None
) -> DataFrame:
    """Generate audit entries with a random table and operation, and minimal JSON before and after images."""
    rng = RandomDraws(seed, "audit_id")
    row_id = col("audit_id").alias("id")
    values = {
        "table_name": rng.choice("table_name", AUDIT_TABLE_WEIGHTS),
        "operation": rng.choice("operation", AUDIT_OPERATION_WEIGHTS),
        "user_name": lit("app_user"),
        "old_data": to_json(struct(row_id)),
        "new_data": to_json(struct(row_id, lit(True).alias("modified"))),
    }
    return _generate_table(spark, AUDIT_LOG, rows, values, run_date)


def _generate_table(
    spark: SparkSession,
    table: Table,
    rows: int,
    values: Mapping[str, Column],
    run_date: date | None = None,
) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK)
    ids_df = spark.range(1, rows + 1, numPartitions=num_partitions).toDF(table.key)
    return conform_to_schema(
        with_defaults(ids_df.withColumns(values), table, day_start(run_date)), table
    )


def _format_numbered_string(
    before: str, number: Column | str, after: str = ""
) -> Column:
    return concat(lit(before), number, lit(after))


def _zero_pad(number: Column, min_width: int) -> Column:
    number_str = number.cast("string")
    return lpad(number_str, greatest(length(number_str), lit(min_width)), "0")
