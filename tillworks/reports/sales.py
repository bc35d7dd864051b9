"""Revenue reports by month, day and category."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    rank,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.dates import day_of, in_last_days, month_start
from tillworks.functions.numbers import line_value, safe_divide, rounded_sum
from tillworks.operators.frames import union_all
from tillworks.reports.lines import join_product_category, join_orders
from tillworks.sources.schemas import COMPLETED


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def monthly_revenue(
    orders: DataFrame, days: int = 90, run_date: date | None = None
) -> DataFrame:
    """Aggregate orders and revenue by calendar month for the last ``days`` days. The first month is partial."""
    return (
        orders.filter(in_last_days("order_date", days, run_date))
        .groupBy(month_start("order_date").alias("month"))
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    )


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Compute monthly partial aggregates of completed orders that can be merged incrementally."""
    return (
        orders.filter(col("status") == COMPLETED)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            count("*").alias("order_count"),
            count("total_amount").alias("amount_count"),
            F.sum("total_amount").alias("total_sales"),
            F.min("total_amount").alias("min_order"),
            F.max("total_amount").alias("max_order"),
        )
    )


def build_summary_from_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the sales summary from the output of ``monthly_totals``."""
    avg_order_value = safe_divide(col("total_sales"), col("amount_count")).alias(
        "avg_order_value"
    )
    return totals.select(
        "month",
        "order_count",
        "total_sales",
        avg_order_value,
        "min_order",
        "max_order",
        *extra_columns,
    )


def sales_summary(orders: DataFrame) -> DataFrame:
    """Compute the count, sum, mean, min and max of completed orders by month. Undated orders get a null month."""
    return build_summary_from_totals(monthly_totals(orders))


def daily_revenue_trend(orders: DataFrame, days: int = 30) -> DataFrame:
    """Compute orders and revenue per calendar day, with revenue and active customers over a rolling ``days`` window.

    Each order starts an activity interval that ends when the order leaves the window or the customer orders again.
    A customer's intervals never overlap, so summing them gives an exact distinct count, and only daily aggregates,
    not individual orders, are exploded across the window.
    """
    dated_orders = orders.filter(col("order_date").isNotNull()).withColumn(
        "day", day_of("order_date")
    )
    next_order_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    activity_intervals = (
        dated_orders.groupBy("customer_id", "day")
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
        .withColumn("active_days", least(datediff(next_order_day, "day"), lit(days)))
        .groupBy("day", "active_days")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("customers"),
        )
    )
    day_offset = col("age")
    rolling_totals = (
        activity_intervals.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", day_offset).alias("day"))
        .agg(
            F.sum(when(day_offset == 0, col("orders"))).alias("orders"),
            F.sum(when(day_offset == 0, col("revenue")))
            .cast("decimal(20,2)")
            .alias("revenue"),
            F.sum("revenue").cast("decimal(20,2)").alias(f"revenue_{days}d"),
            F.sum(when(day_offset < col("active_days"), col("customers"))).alias(
                f"customers_{days}d"
            ),
        )
    )
    date_range = dated_orders.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    return (
        date_range.select(explode("days").alias("day"))
        .join(rolling_totals, "day", "left")
        .fillna(0)
    )


def category_sales_rollup(
    products: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Roll up units, net revenue, orders and buyers of completed orders by category and month, category, and overall.

    Line items are pre-aggregated to one row per order and category, so distinct orders become a row count, with
    only each order's first row counted in the grand total. Distinct buyers are counted the same way, from one row
    per customer, category and month. This makes every metric additive, so only the monthly aggregates, not
    individual orders, are expanded for each rollup level.
    """
    completed_orders = orders.filter(col("status") == COMPLETED)
    per_order = (
        join_orders(
            join_product_category(order_items, products),
            completed_orders,
            like=order_items,
        )
        .groupBy(
            "order_id",
            "customer_id",
            month_start("order_date").alias("month"),
            "category",
        )
        .agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("value"))
        .withColumn(
            "nth_category",
            row_number().over(Window.partitionBy("order_id").orderBy("category")),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("category")
    per_buyer = (
        per_order.groupBy("customer_id", "category", "month")
        .agg(
            F.sum("units").alias("units"),
            F.sum("value").alias("value"),
            count("*").alias("orders"),
            count_if(col("nth_category") == 1).alias("orders_in_total"),
        )
        .withColumns(
            {
                "nth": row_number().over(customer_window),
                "category_start": rank().over(customer_window),
            }
        )
    )
    customer_id = col("customer_id")
    row_num = col("nth")
    per_month = per_buyer.groupBy("category", "month").agg(
        *(
            F.sum(name).alias(name)
            for name in ("units", "value", "orders", "orders_in_total")
        ),
        count(customer_id).alias("buyers"),
        count(when(row_num == col("category_start"), customer_id)).alias(
            "buyers_in_category"
        ),
        count(when(row_num == 1, customer_id)).alias("buyers_in_total"),
    )
    counts_by_level = (
        struct(
            lit(level_name).alias("level"),
            col(orders_col).alias("orders"),
            col(buyers_col).alias("buyers"),
        )
        for level_name, orders_col, buyers_col in (
            ("total", "orders_in_total", "buyers_in_total"),
            ("category", "orders", "buyers_in_category"),
            ("month", "orders", "buyers"),
        )
    )
    level = col("level")
    return (
        per_month.select(
            "category", "month", "units", "value", inline(array(*counts_by_level))
        )
        .groupBy(
            level,
            when(level != "total", col("category")).alias("category"),
            when(level == "month", col("month")).alias("month"),
        )
        .agg(
            F.sum("units").alias("units"),
            rounded_sum("value").alias("revenue"),
            zeroifnull(F.sum("orders")).alias("order_count"),
            zeroifnull(F.sum("buyers")).alias("unique_customers"),
        )
    )
