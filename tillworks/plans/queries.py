"""Multi-step jobs exposed as named queries. They write to a scratch directory if ``output_dir`` is omitted."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from tillworks.functions.dates import day_start
from tillworks.operators.frames import union_all
from tillworks.plans import (
    backups,
    database,
    report_sets,
    reporting_layer,
    shop_versions,
    summaries,
)
from tillworks.plans.shop_versions import VersionedShopStore
from tillworks.sources.folders import resolve_output_dir
from tillworks.sources.offers import stage_intake_records
from tillworks.sources.schemas import CUSTOMER_INTAKE, CUSTOMERS, ORDER_ITEMS, ORDERS
from tillworks.sources.tables import read_table, read_tables
from tillworks.synthetic.sizes import resolve_table_sizes

INSTALLED_OBJECTS_SQL = """
    SELECT 'order_analysis' AS object_name, count(*) AS row_count, zeroifnull(sum(previous_orders)) AS figure
    FROM order_analysis
    UNION ALL SELECT 'customer_summary', count(*), zeroifnull(sum(order_count)) FROM customer_summary
    UNION ALL SELECT 'customer_order_patterns', count(*), zeroifnull(sum(active_weeks)) FROM customer_order_patterns
    UNION ALL SELECT 'sales_summary', count(*), zeroifnull(sum(order_count)) FROM sales_summary
    UNION ALL SELECT 'audit_log', count(*), count(new_data) FROM audit_log
"""

LIFETIME_VALUES_SQL = """
    SELECT customer_id, customer_lifetime_value(customer_id) AS lifetime_value
    FROM (SELECT customer_id FROM shop_customers UNION SELECT customer_id FROM shop_orders)
"""

CUSTOMER_REPORTS_SQL = """
    SELECT 30 AS days_back, * FROM customer_report(30)
    UNION ALL SELECT 90, * FROM customer_report()
    UNION ALL SELECT 365, * FROM customer_report(days_back => 365)
"""

REPEAT_CUSTOMER_ACTIVITY_SQL = """
    SELECT customer_name, order_count, total_spent, zeroifnull(completed) AS completed_orders, largest_completed
    FROM recent_repeat_customers()
    LEFT JOIN (
        SELECT customer_name, count(*) AS completed, max(total_amount) AS largest_completed
        FROM order_analysis
        GROUP BY customer_name
    ) USING (customer_name)
"""


def seed_shop_database(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    seed: int = 0,
    run_date: date | None = None,
    customers: int | None = None,
    products: int | None = None,
    orders: int | None = None,
    order_items: int | None = None,
) -> DataFrame:
    """Generate a synthetic database, sized like the shop's by default, and return change counts per table."""
    sizes = resolve_table_sizes(
        spark,
        data_dir,
        customers=customers,
        products=products,
        orders=orders,
        order_items=order_items,
    )
    return database.seed_database(
        spark, resolve_output_dir(spark, data_dir, output_dir), sizes, seed, run_date
    )


def build_shop_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, clean, write and profile the shop tables, and return control totals for each."""
    return database.build_database(
        spark, data_dir, resolve_output_dir(spark, data_dir, output_dir)
    )


def serial_ids_across_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Copy, purge and load customers and orders in three separate jobs, and return the IDs each job issued."""
    customers, orders, intake = read_tables(
        spark, data_dir, CUSTOMERS, ORDERS, CUSTOMER_INTAKE
    )
    store = VersionedShopStore(
        spark, f"{resolve_output_dir(spark, data_dir, output_dir)}/versions"
    )
    now = day_start(run_date)
    store.create(customers, orders)
    store.run(
        1,
        customers=shop_versions.copy_customers(now),
        orders=shop_versions.copy_orders(now),
    )
    store.run(
        2,
        customers=shop_versions.purge_customer_copies,
        orders=shop_versions.purge_noted_orders,
    )
    store.run(
        3,
        customers=shop_versions.load_customers(stage_intake_records(intake)),
        orders=shop_versions.copy_orders(now),
    )
    return store.issued_ids()


def dump_and_restore_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five shop tables as a text dump for a SQL database, restore them, and compare every value."""
    base_dir = resolve_output_dir(spark, data_dir, output_dir)
    dump_dir = f"{base_dir}/dump"
    restored_dir = resolve_output_dir(spark, data_dir, f"{base_dir}/restored")
    backups.dump_database(spark, data_dir, dump_dir)
    sizes = backups.restore_database(spark, dump_dir, restored_dir)
    return backups.compare_restored(spark, data_dir, dump_dir, restored_dir, sizes)


def run_report_workload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write the six standard shop reports as one restartable batch, and return control totals for each."""
    reports = report_sets.run_shop_reports(
        spark, data_dir, resolve_output_dir(spark, data_dir, output_dir), run_date
    )
    metrics = {
        "table_counts": F.sum("row_count"),
        "orders_per_customer": F.sum("order_count"),
        "monthly_revenue": F.sum("revenue"),
        "frequent_big_spenders": count_distinct("customer_name"),
        "top_products": F.sum("total_sold"),
        "above_average_orders": F.sum("total_amount"),
    }
    return _compute_control_totals(reports, metrics, "decimal(38,2)")


def run_health_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the size, bloat, slow query and index usage reports, and return control totals for each."""
    reports = report_sets.run_health_reports(
        spark, data_dir, resolve_output_dir(spark, data_dir, output_dir)
    )
    metrics = {
        "dataset_size": F.sum("size_bytes"),
        "table_bloat": F.sum("live_tuples"),
        "slowest_queries": F.sum("calls"),
        "least_used_indexes": F.sum("idx_scan"),
    }
    return _compute_control_totals(reports, metrics, "bigint")


def sales_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the monthly summary of completed orders if it does not exist, and read it back."""
    return summaries.create_summary(
        read_table(spark, data_dir, ORDERS),
        resolve_output_dir(spark, data_dir, output_dir),
    )


def refresh_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the materialized monthly sales summary from the current orders, and read it back."""
    return summaries.refresh_summary(
        read_table(spark, data_dir, ORDERS),
        resolve_output_dir(spark, data_dir, output_dir),
    )


def install_reporting_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Install the SQL views, functions and tables, and query five of them by name for control totals."""
    reporting_layer.install_sql_layer(
        spark, data_dir, resolve_output_dir(spark, data_dir, output_dir), run_date
    )
    return spark.sql(INSTALLED_OBJECTS_SQL)


def sql_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the lifetime value SQL function for every customer ID in the customers or orders table."""
    reporting_layer.register_tables(spark, data_dir, CUSTOMERS, ORDERS)
    reporting_layer.create_sql_objects(spark, ["customer_lifetime_value"])
    return spark.sql(LIFETIME_VALUES_SQL)


def sql_customer_report(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Call the customer report SQL function with lookback windows of 30, 90 and 365 days."""
    reporting_layer.register_tables(spark, data_dir, CUSTOMERS, ORDERS)
    reporting_layer.create_sql_objects(spark, ["customer_report"], run_date)
    return spark.sql(CUSTOMER_REPORTS_SQL)


def sql_repeat_customer_activity(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Join the repeat customer function with the order analysis view in one SQL statement."""
    reporting_layer.register_tables(spark, data_dir, CUSTOMERS, ORDERS, ORDER_ITEMS)
    reporting_layer.create_sql_objects(
        spark, ["order_analysis", "recent_repeat_customers"], run_date
    )
    return spark.sql(REPEAT_CUSTOMER_ACTIVITY_SQL)


def _compute_control_totals(
    reports: Mapping[str, DataFrame], metrics: Mapping[str, Column], metric_type: str
) -> DataFrame:
    return union_all(
        df.agg(lit(name), count("*"), zeroifnull(metrics[name]).cast(metric_type)).toDF(
            "report", "row_count", "figure"
        )
        for name, df in reports.items()
    )
