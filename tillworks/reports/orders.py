"""Reports that compare each order with its customer's order history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when, zeroifnull

from tillworks.functions.dates import day_of
from tillworks.functions.numbers import line_value, rounded_sum
from tillworks.operators.skew import find_hot_key_splits, skew_join
from tillworks.operators.windows import filter_above_group_mean, with_window_columns
from tillworks.sources.schemas import COMPLETED


def compute_line_totals(order_items: DataFrame) -> DataFrame:
    """Aggregate line count, units and discounted value per order. Lines with a null discount add no value."""
    return order_items.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        rounded_sum(line_value()).alias("line_total"),
    )


def above_average_orders(orders: DataFrame) -> DataFrame:
    """Return orders above their customer's average order value. The average includes the order itself."""
    return filter_above_group_mean(
        orders, "customer_id", "total_amount", row_id="order_id"
    )


def order_analysis(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich each completed order with line totals, the customer name and the customer's previous order count.

    Previous orders can have any status. Orders with the same timestamp or a null date do not count as previous.
    """
    is_undated = col("order_date").isNull()
    customer_keys = ["customer_id"]
    order_by = [is_undated, col("order_date")]
    splits = find_hot_key_splits(orders, customer_keys, order_by)
    ranked_orders = with_window_columns(
        orders,
        customer_keys,
        order_by,
        rank="place",
        spread_ties_by="order_id",
        cuts=splits,
    )
    completed_orders = ranked_orders.filter(col("status") == COMPLETED)
    customer_names = customers.select("customer_id", "customer_name")
    enriched_orders = skew_join(
        completed_orders,
        customer_names,
        customer_keys,
        "left",
        spread_by="order_id",
        cuts=splits,
    )
    return enriched_orders.join(
        compute_line_totals(order_items), "order_id", "left"
    ).select(
        "order_id",
        "customer_id",
        "total_amount",
        zeroifnull("line_count").alias("item_count"),
        col("units").alias("total_items"),
        "customer_name",
        when(is_undated, 0).otherwise(col("place") - 1).alias("previous_orders"),
    )


def order_running_history(orders: DataFrame) -> DataFrame:
    """Compute each dated order's sequence number, running spend and days since the previous order, per customer."""
    history = with_window_columns(
        orders.filter(col("order_date").isNotNull()),
        ["customer_id"],
        ["order_date", "order_id"],
        rank="order_number",
        sums={"running_spent": "total_amount"},
        lags={"previous_date": "order_date"},
    )
    days_since_previous = datediff(day_of("order_date"), day_of("previous_date"))
    return history.select(
        "order_id",
        "customer_id",
        "order_number",
        "running_spent",
        days_since_previous.alias("days_since_previous"),
    )
