"""Lookups and aggregations for pricing and inventory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bround,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    repeat,
)

from tillworks.functions.numbers import (
    HUNDREDTH,
    line_value,
    net_unit_price,
    rounded_sum,
)
from tillworks.operators.skew import skew_join
from tillworks.operators.windows import filter_above_group_mean
from tillworks.reports.lines import join_orders
from tillworks.sources.schemas import ORDER_ITEMS, ORDERS, PENDING, PRODUCTS
from tillworks.sources.tables import read_table, read_tables


def picking_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products and quantities to pick for each pending order."""
    order_items, orders, products = read_tables(
        spark, data_dir, ORDER_ITEMS, ORDERS, PRODUCTS
    )
    pending_items = join_orders(order_items, orders.filter(col("status") == PENDING))
    joined = skew_join(
        pending_items,
        products,
        ["product_id"],
        spread_by="order_item_id",
        like=order_items,
    )
    return joined.select(
        "order_item_id", "order_id", "order_date", "sku", "product_name", "quantity"
    )


def lowest_stock(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the ``limit`` products with the lowest stock, with nulls last."""
    stock = read_table(spark, data_dir, PRODUCTS).select(
        "product_id", "product_name", "stock_quantity"
    )
    return stock.orderBy(asc_nulls_last("stock_quantity"), "product_id").limit(limit)


def stock_gauges(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    """Render the fraction of in-stock products per category as a text bar."""
    by_category = read_table(spark, data_dir, PRODUCTS).groupBy("category")
    counts = by_category.agg(
        count("*").alias("products"),
        count_if(col("stock_quantity") > 0).alias("in_stock"),
    )
    filled = floor(width * col("in_stock") / col("products")).cast("int")
    return counts.withColumn(
        "gauge", concat(repeat(lit("#"), filled), repeat(lit("."), width - filled))
    )


def premium_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products priced above the mean of their category."""
    premium = filter_above_group_mean(
        read_table(spark, data_dir, PRODUCTS), "category", "price", row_id="product_id"
    )
    return premium.select("product_id", "product_name", "category", "price")


def cash_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round list prices to whole units, using half-even (banker's) rounding to avoid upward bias."""
    cash_price = bround("price").cast("int")
    return read_table(spark, data_dir, PRODUCTS).select(
        "product_id", "price", cash_price.alias("cash_price")
    )


def price_tags(
    spark: SparkSession, data_dir: str, tax_percent: Decimal = Decimal("7.25")
) -> DataFrame:
    """Return each product's price including sales tax, rounded to two decimals, and its formatted price tag."""
    gross = (col("price") * lit(1 + tax_percent * HUNDREDTH)).cast("decimal(12,2)")
    tag = concat(lit("$"), gross.cast("string"))
    return read_table(spark, data_dir, PRODUCTS).select(
        "product_id", gross.alias("gross_price"), tag.alias("tag")
    )


def line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item's exact, unrounded value after discount."""
    return read_table(spark, data_dir, ORDER_ITEMS).select(
        "order_item_id", line_value().alias("line_value")
    )


def net_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item's unit price after discount, rounded to two decimals as on a receipt."""
    rounded_price = F.round(net_unit_price(), 2)
    return read_table(spark, data_dir, ORDER_ITEMS).select(
        "order_item_id", rounded_price.alias("net_unit_price")
    )


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order item count and units sold per product. Unsold products have a zero count and null units."""
    products, order_items = read_tables(spark, data_dir, PRODUCTS, ORDER_ITEMS)
    sales = order_items.groupBy("product_id").agg(
        count("*").alias("line_count"), F.sum("quantity").alias("units")
    )
    return (
        products.select("product_id", "product_name")
        .join(sales, "product_id", "left")
        .fillna(0, ["line_count"])
    )


def returned_products(
    spark: SparkSession, data_dir: str, min_returns: int = 1
) -> DataFrame:
    """List the products with at least ``min_returns`` returns, recorded as order items with a negative quantity."""
    products, items = read_tables(spark, data_dir, PRODUCTS, ORDER_ITEMS)
    returns = (
        items.filter(col("quantity") < 0)
        .groupBy("product_id")
        .count()
        .filter(col("count") >= min_returns)
    )
    return products.join(returns, "product_id", "left_semi").select(
        "product_id", "product_name", "sku"
    )


def discounts_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gross sales and discount amounts per product."""
    gross = col("quantity") * col("unit_price")
    by_product = read_table(spark, data_dir, ORDER_ITEMS).groupBy("product_id")
    return by_product.agg(
        F.sum(gross).alias("gross_sales"),
        rounded_sum(gross - line_value()).alias("discounts"),
    )


def sale_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum unit price at which each product was sold."""
    by_product = read_table(spark, data_dir, ORDER_ITEMS).groupBy("product_id")
    return by_product.agg(
        F.min("unit_price").alias("lowest_price"),
        F.max("unit_price").alias("highest_price"),
    )


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct products and total units for each order with at least one item."""
    by_order = read_table(spark, data_dir, ORDER_ITEMS).groupBy("order_id")
    return by_order.agg(
        count_distinct("product_id").alias("products"), F.sum("quantity").alias("units")
    )
