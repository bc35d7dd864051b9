"""Skew-aware joins from line items to orders and products, where one key may account for most of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.operators.skew import skew_join


def join_orders(
    order_items: DataFrame, orders: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Inner join line items to ``orders``, adding ``customer_id`` and ``order_date``."""
    order_headers = orders.select("order_id", "customer_id", "order_date")
    return skew_join(
        order_items,
        order_headers,
        ["order_id"],
        spread_by="order_item_id",
        like=like,
        bounded=True,
    )


def filter_to_order_id_range(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Pre-filter line items to the ID range of ``orders``, dropping rows that cannot match in a join.

    IDs are sequential, so recent orders span a narrow range and predicate pushdown skips most of the line items.
    """
    min_id, max_id = orders.agg(F.min("order_id"), F.max("order_id")).first()
    return order_items.filter(col("order_id").between(min_id, max_id))


def join_product_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join line items to ``products``, adding ``category``."""
    categories = products.select("product_id", "category")
    return skew_join(
        order_items, categories, ["product_id"], spread_by="order_item_id", bounded=True
    )
