"""Reports exposed as named queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.reports import customers, orders, products, reach, sales
from tillworks.sources.folders import resolve_output_dir
from tillworks.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillworks.sources.tables import read_table, read_tables, write_parquet


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers, orders and products."""
    tables = (CUSTOMERS, ORDERS, PRODUCTS)
    return sales.table_counts(
        {table.name: read_table(spark, data_dir, table) for table in tables}
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, run_date: date | None = None, days: int = 90
) -> DataFrame:
    """Aggregate order count and revenue by month for the last 90 days."""
    return sales.monthly_revenue(read_table(spark, data_dir, ORDERS), days, run_date)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with rolling 30-day revenue and active customer counts."""
    return sales.daily_revenue_trend(read_table(spark, data_dir, ORDERS))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up completed sales by category and month, with subtotals and a grand total."""
    return sales.category_sales_rollup(
        *read_tables(spark, data_dir, PRODUCTS, ORDER_ITEMS, ORDERS)
    )


def approx_category_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly HLL buyer sketches per category, then estimate distinct buyers per month and trailing year."""
    sketches = reach.buyer_sketches(
        *read_tables(spark, data_dir, PRODUCTS, ORDER_ITEMS, ORDERS)
    )
    return reach.estimate_category_reach(
        write_parquet(
            sketches,
            f"{resolve_output_dir(spark, data_dir, output_dir)}/buyer_sketches",
        )
    )


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer name, including names with no orders."""
    return customers.orders_per_customer(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def orders_per_customer_preview(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Show the order counts of the first 100 customer names."""
    return customers.orders_per_customer_preview(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS), limit
    )


def frequent_big_spenders(
    spark: SparkSession, data_dir: str, amount_over: int = 500, orders_over: int = 5
) -> DataFrame:
    """List the customers with more than five orders above 500 each."""
    return customers.frequent_big_spenders(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS), amount_over, orders_over
    )


def customer_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    days_back: int = 90,
) -> DataFrame:
    """Aggregate completed orders of the last 90 days per customer name, sorted by spend descending."""
    return customers.customer_report(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS), days_back, run_date
    )


def recent_repeat_customers(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    days: int = 30,
    orders_over: int = 3,
) -> DataFrame:
    """Return lifetime totals for repeat customers who ordered in the last 30 days."""
    tables = read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    return customers.recent_repeat_customers(*tables, days, orders_over, run_date)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every customer record with lifetime order metrics."""
    return customers.customer_summary(*read_tables(spark, data_dir, CUSTOMERS, ORDERS))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer lifetime value as historical spend plus two years of projected spend."""
    return customers.customer_lifetime_value(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def customer_order_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's active months and weeks and order value statistics."""
    return customers.customer_order_patterns(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by month of first order."""
    return customers.customer_cohort_retention(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by completed order spend to show revenue concentration."""
    return customers.customer_spend_ranking(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def above_average_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders above their customer's average order value."""
    return orders.above_average_orders(read_table(spark, data_dir, ORDERS))


def order_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each completed order with line totals, the customer name and the customer's previous order count."""
    return orders.order_analysis(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS, CUSTOMERS)
    )


def order_running_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders, with running spend and days since the previous order."""
    return orders.order_running_history(read_table(spark, data_dir, ORDERS))


def top_products(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    days: int = 30,
    limit: int = 20,
) -> DataFrame:
    """Rank the 20 best-selling products of the last 30 days."""
    return products.top_products(
        *read_tables(spark, data_dir, PRODUCTS, ORDER_ITEMS, ORDERS),
        days,
        limit,
        run_date,
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Rank the three best-selling products of each category in each month."""
    return products.top_products_per_category(
        *read_tables(spark, data_dir, PRODUCTS, ORDER_ITEMS, ORDERS), limit
    )


def product_stock_cover(
    spark: SparkSession, data_dir: str, run_date: date | None = None, days: int = 30
) -> DataFrame:
    """Estimate each product's days of stock cover from its recent sales rate."""
    return products.product_stock_cover(
        *read_tables(spark, data_dir, PRODUCTS, ORDER_ITEMS, ORDERS), days, run_date
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift."""
    return products.products_bought_together(
        read_table(spark, data_dir, ORDER_ITEMS), min_orders
    )
