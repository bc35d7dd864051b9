"""Product reports: best sellers, market basket analysis and stock cover."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, when, zeroifnull

from tillworks.functions.dates import in_last_days, month_start
from tillworks.operators.baskets import find_frequent_pairs
from tillworks.operators.windows import top_n_per_group
from tillworks.reports.lines import join_orders, filter_to_order_id_range
from tillworks.sources.tables import materialize


def top_products(
    products: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    days: int = 30,
    limit: int = 20,
    run_date: date | None = None,
) -> DataFrame:
    """Return the top products by units sold in the last ``days`` days, with their distinct buyer counts."""
    recent_orders = orders.filter(in_last_days("order_date", days, run_date))
    sold_items = join_orders(
        filter_to_order_id_range(order_items, recent_orders), recent_orders
    )
    return (
        _aggregate_units_and_buyers(sold_items, "product_id")
        .join(products, "product_id")
        .orderBy(desc("total_sold"), "product_id")
        .limit(limit)
        .select("product_name", "category", "unique_customers", "total_sold")
    )


def top_products_per_category(
    products: DataFrame, order_items: DataFrame, orders: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top ``limit`` products by units sold for each category and month."""
    sold_items = join_orders(order_items, orders.filter(col("order_date").isNotNull()))
    monthly_sales = _aggregate_units_and_buyers(
        sold_items.withColumn("month", month_start("order_date")), "month", "product_id"
    )
    top_sellers = top_n_per_group(
        monthly_sales.join(products, "product_id"),
        ["month", "category"],
        [desc("total_sold"), "product_id"],
        limit,
    )
    return top_sellers.select(
        "month",
        "category",
        "position",
        "product_id",
        "product_name",
        "unique_customers",
        "total_sold",
    )


def product_stock_cover(
    products: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    days: int = 30,
    run_date: date | None = None,
) -> DataFrame:
    """Estimate each product's days of stock cover from its sales rate over the last ``days`` days."""
    recent_quantity = when(in_last_days("order_date", days, run_date), col("quantity"))
    sales = (
        join_orders(order_items, orders)
        .groupBy("product_id")
        .agg(
            F.sum(recent_quantity).alias("units"),
            F.max("order_date").alias("last_ordered"),
        )
    )
    days_of_cover = when(
        col("units") > 0, col("stock_quantity").cast("double") * days / col("units")
    )
    return products.join(sales, "product_id", "left").select(
        "product_id",
        "stock_quantity",
        zeroifnull("units").alias(f"units_{days}d"),
        days_of_cover.alias("days_of_cover"),
        "last_ordered",
    )


def products_bought_together(order_items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    basket_items = (
        order_items.filter(col("quantity") > 0)
        .select("order_id", "product_id")
        .distinct()
    )
    pairs = find_frequent_pairs(
        materialize(basket_items.toDF("basket", "item"), "baskets"), min_orders
    )
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )


def _aggregate_units_and_buyers(sold_items: DataFrame, *keys: str) -> DataFrame:
    return sold_items.groupBy(*keys).agg(
        count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").alias("total_sold"),
    )
