"""Lookups and aggregations for order management."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    desc,
    greatest,
    lit,
    stddev_samp,
    struct,
    substring_index,
    to_json,
    unix_date,
    when,
)

from tillworks.functions.dates import (
    day_of,
    in_last_days,
    day_start,
    month_start,
    resolve_run_date,
    week_start,
)
from tillworks.functions.numbers import mean
from tillworks.operators.skew import skew_join
from tillworks.operators.windows import with_window_columns, with_serial_ids
from tillworks.sources.schemas import COMPLETED, CUSTOMERS, ORDERS, PENDING
from tillworks.sources.tables import read_table, read_tables


def all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders table with its declared schema, for browsing or export."""
    return read_table(spark, data_dir, ORDERS)


def recent_orders(
    spark: SparkSession, data_dir: str, days: int = 7, run_date: date | None = None
) -> DataFrame:
    """List the orders placed in the last ``days`` days."""
    recent = read_table(spark, data_dir, ORDERS).filter(
        in_last_days("order_date", days, run_date)
    )
    return recent.select(
        "order_id", "customer_id", "order_date", "status", "total_amount"
    )


def stuck_orders(
    spark: SparkSession, data_dir: str, days: int = 14, run_date: date | None = None
) -> DataFrame:
    """List the pending orders that have a positive total and are at least ``days`` days old."""
    is_overdue = col("order_date") <= day_start(
        resolve_run_date(run_date) - timedelta(days=days)
    )
    is_stuck = (col("status") == PENDING) & (col("total_amount") > 0) & is_overdue
    return (
        read_table(spark, data_dir, ORDERS)
        .filter(is_stuck)
        .select("order_id", "order_date", "total_amount")
    )


def future_dated_orders(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """List the orders dated after the run date, which are likely data entry errors."""
    days_ahead = datediff(day_of("order_date"), lit(resolve_run_date(run_date))).alias(
        "days_ahead"
    )
    is_future = col("order_date") >= day_start(
        resolve_run_date(run_date) + timedelta(days=1)
    )
    return (
        read_table(spark, data_dir, ORDERS)
        .filter(is_future)
        .select("order_id", "order_date", days_ahead)
    )


def largest_orders(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` orders by total amount."""
    priced_orders = read_table(spark, data_dir, ORDERS).filter(
        col("total_amount").isNotNull()
    )
    top_orders = priced_orders.orderBy(desc("total_amount"), "order_id").limit(limit)
    return top_orders.select("order_id", "customer_id", "total_amount")


def order_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each order by total amount as refund, small, medium, large or unpriced."""
    amount = col("total_amount")
    band = (
        when(amount < 0, "refund")
        .when(amount <= 100, "small")
        .when(amount <= 500, "medium")
    )
    band = band.when(amount > 500, "large").otherwise("unpriced")
    return read_table(spark, data_dir, ORDERS).select(
        "order_id", "total_amount", band.alias("band")
    )


def order_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to the week and month of its order date."""
    periods = (
        week_start("order_date").alias("week"),
        month_start("order_date").alias("month"),
    )
    return read_table(spark, data_dir, ORDERS).select("order_id", *periods)


def return_deadlines(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compute the return deadline for each completed order."""
    completed = read_table(spark, data_dir, ORDERS).filter(col("status") == COMPLETED)
    return completed.select(
        "order_id", (col("order_date") + timedelta(days=days)).alias("return_by")
    )


def order_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest timestamp, which starts its retention period."""
    last_activity = greatest("order_date", "created_at", "updated_at")
    return read_table(spark, data_dir, ORDERS).select(
        "order_id", last_activity.alias("last_activity")
    )


def invoice_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's invoice address: the billing address, falling back to the shipping address."""
    address = coalesce("billing_address", "shipping_address")
    return read_table(spark, data_dir, ORDERS).select(
        "order_id", address.alias("invoice_address")
    )


def invoice_numbers(
    spark: SparkSession, data_dir: str, first_number: int = 1
) -> DataFrame:
    """Assign gapless sequential invoice numbers to completed orders, ordered by ``order_id``."""
    completed = read_table(spark, data_dir, ORDERS).filter(col("status") == COMPLETED)
    return with_serial_ids(
        completed.select("order_id"), "invoice_number", "order_id", first_number
    )


def order_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each order as a JSON row image, to bootstrap an audit trail from the stored table."""
    order_date = substring_index(col("order_date").cast("string"), ".", 1).alias(
        "order_date"
    )
    fields = struct(
        col("order_id").alias("id"), "customer_id", order_date, "status", "total_amount"
    )
    image = to_json(fields, {"ignoreNullFields": "false"})
    return read_table(spark, data_dir, ORDERS).select("order_id", image.alias("image"))


def pending_order_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending orders with customer contact details, excluding orders with no matching customer."""
    orders, customers = read_tables(spark, data_dir, ORDERS, CUSTOMERS)
    joined = skew_join(
        orders.filter(col("status") == PENDING),
        customers,
        ["customer_id"],
        spread_by="order_id",
    )
    return joined.select("order_id", "customer_name", "email", "phone")


def order_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's city and state for each order, or nulls if there is no matching customer."""
    orders, customers = read_tables(spark, data_dir, ORDERS, CUSTOMERS)
    joined = skew_join(orders, customers, ["customer_id"], "left", spread_by="order_id")
    return joined.select("order_id", "city", "state")


def shipping_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pending order with an order date, count the earlier pending orders with the same shipping method."""
    pending = read_table(spark, data_dir, ORDERS).filter(
        (col("status") == PENDING) & col("order_date").isNotNull()
    )
    ranked = with_window_columns(
        pending,
        ["shipping_method"],
        ["order_date"],
        rank="place",
        spread_ties_by="order_id",
    )
    return ranked.select(
        "order_id", "shipping_method", (col("place") - 1).alias("orders_ahead")
    )


def order_book_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order count and revenue as a single row."""
    orders = read_table(spark, data_dir, ORDERS)
    return orders.agg(
        count("*").alias("orders"), F.sum("total_amount").alias("revenue")
    )


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue per week, starting Monday. Null order dates are grouped under a null week."""
    by_week = read_table(spark, data_dir, ORDERS).groupBy(
        week_start("order_date").alias("week")
    )
    return by_week.agg(
        count("*").alias("orders"), F.sum("total_amount").alias("revenue")
    )


def days_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days with no orders between the first and last order dates, which may indicate data loss."""
    order_days = read_table(spark, data_dir, ORDERS).select(
        unix_date(day_of("order_date")).alias("id")
    )
    min_day, max_day = order_days.agg(F.min("id"), F.max("id")).first()
    date_spine = (
        spark.range(0) if min_day is None else spark.range(min_day, max_day + 1)
    )
    missing_days = date_spine.join(order_days.distinct(), "id", "left_anti")
    return missing_days.select(date_from_unix_date(col("id").cast("int")).alias("day"))


def checkout_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per combination of payment and shipping method."""
    by_methods = read_table(spark, data_dir, ORDERS).groupBy(
        "payment_method", "shipping_method"
    )
    return by_methods.agg(count("*").alias("orders"))


def order_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and non-null order dates, totals and shipping addresses per status."""
    by_status = read_table(spark, data_dir, ORDERS).groupBy("status")
    return by_status.agg(
        count("*").alias("orders"),
        count("order_date").alias("dated"),
        count("total_amount").alias("priced"),
        count("shipping_address").alias("addressed"),
    )


def mean_order_by_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per shipping method."""
    by_method = read_table(spark, data_dir, ORDERS).groupBy("shipping_method")
    return by_method.agg(mean("total_amount").alias("avg_order_value"))


def amount_spread_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of order totals per payment method."""
    by_method = read_table(spark, data_dir, ORDERS).groupBy("payment_method")
    return by_method.agg(stddev_samp("total_amount").alias("order_value_stddev"))


def payment_method_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers and distinct order days per payment method."""
    by_method = read_table(spark, data_dir, ORDERS).groupBy("payment_method")
    return by_method.agg(
        count_distinct("customer_id").alias("customers"),
        count_distinct(day_of("order_date")).alias("days_used"),
    )
