"""Named jobs that modify the tables in a data directory. Without ``output_dir`` they write to scratch space.

By default, loads assign IDs after the maximum existing ID. With ``use_counters`` they continue from the data
directory's ID counters instead, so IDs of deleted rows are not reused, and write the updated counters with the output.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillworks.changes import copies, edits, merging
from tillworks.changes.loading import LoadResult, load
from tillworks.functions.dates import day_start
from tillworks.operators.frames import create_single_row_df
from tillworks.operators.mutations import next_id
from tillworks.sources.counters import read_counters, write_counters
from tillworks.sources.folders import resolve_output_dir
from tillworks.sources.offers import stage_feed_records, stage_intake_records
from tillworks.sources.schemas import (
    AUDIT_LOG,
    CUSTOMER_INTAKE,
    CUSTOMERS,
    INSERT_FEED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Table,
)
from tillworks.sources.tables import read_table, read_tables, write_parquet, write_table

log = logging.getLogger(__name__)


def load_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_counters: bool = False,
) -> DataFrame:
    """Append valid customers from the intake table and return the outcome of each input record."""
    staged_df = stage_intake_records(read_table(spark, data_dir, CUSTOMER_INTAKE))
    outcomes_df = _load_table(
        staged_df, CUSTOMERS, data_dir, output_dir, use_counters
    ).outcomes(offered=["email"])
    intake_id = col("source_id").alias("intake_id")
    return outcomes_df.select(
        intake_id, "outcome", "customer_id", "email", "country", "created_at"
    )


def load_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_counters: bool = False,
) -> DataFrame:
    """Append valid products from the JSON feed and return the outcome of each input record."""
    return _load_from_feed(spark, PRODUCTS, data_dir, output_dir, use_counters).drop(
        "description"
    )


def load_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_counters: bool = False,
) -> DataFrame:
    """Append valid orders from the JSON feed and return the outcome of each input record."""
    outcomes_df = _load_from_feed(spark, ORDERS, data_dir, output_dir, use_counters)
    return outcomes_df.drop("shipping_address", "billing_address")


def load_order_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_counters: bool = False,
) -> DataFrame:
    """Append valid order items from the JSON feed and return the outcome of each input record."""
    return _load_from_feed(spark, ORDER_ITEMS, data_dir, output_dir, use_counters)


def recompute_order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute each order's total from its line items and return the totals with an overflow flag."""
    orders, order_items = read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    totals = edits.compute_order_totals(order_items)
    updated_df = write_table(
        edits.update_order_totals(orders, totals),
        resolve_output_dir(spark, data_dir, output_dir),
        ORDERS,
    )
    flagged_df = updated_df.join(
        edits.find_overflowing_orders(orders, totals), "order_id", "left"
    )
    return flagged_df.select(
        "order_id", "total_amount", col("line_total").isNotNull().alias("overflowed")
    )


def clone_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Append a tagged copy of every order with a new ID and return the updated table."""
    updated_df = copies.append_order_copies(
        read_table(spark, data_dir, ORDERS), day_start(run_date)
    )
    return write_table(
        updated_df, resolve_output_dir(spark, data_dir, output_dir), ORDERS
    )


def clone_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Append a renamed copy of every customer, rejecting copies that exceed a length limit or duplicate an email."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    return copies.load_customer_copies(
        customers, day_start(run_date), resolve_output_dir(spark, data_dir, output_dir)
    ).table


def purge_marked_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete orders tagged as copies, report the deleted row count, and return the remaining orders."""
    orders = read_table(spark, data_dir, ORDERS)
    target_dir = resolve_output_dir(spark, data_dir, output_dir)
    remaining_df = write_table(copies.drop_order_copies(orders), target_dir, ORDERS)
    _report_row_count(
        spark, target_dir, ORDERS, "deleted", orders.count() - remaining_df.count()
    )
    return remaining_df


def purge_duplicate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete customers whose name marks them as a copy, report the deleted row count, and return the rest."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    target_dir = resolve_output_dir(spark, data_dir, output_dir)
    remaining_df = write_table(
        copies.drop_customer_copies(customers), target_dir, CUSTOMERS
    )
    _report_row_count(
        spark,
        target_dir,
        CUSTOMERS,
        "deleted",
        customers.count() - remaining_df.count(),
    )
    return remaining_df


def update_customer_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    condition: str = "true",
    suffix: str = edits.ADDRESS_SUFFIX,
) -> DataFrame:
    """Append a suffix to the address of customers matching a SQL condition (all customers by default)."""
    updated_df = edits.append_address_suffix(
        read_table(spark, data_dir, CUSTOMERS), expr(condition), suffix
    )
    return write_table(
        updated_df, resolve_output_dir(spark, data_dir, output_dir), CUSTOMERS
    )


def update_order_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    condition: str = "status = 'pending'",
) -> DataFrame:
    """Overwrite both addresses of orders matching a SQL condition and report the updated row count."""
    orders = read_table(spark, data_dir, ORDERS)
    target_dir = resolve_output_dir(spark, data_dir, output_dir)
    updated_df = write_table(
        edits.overwrite_addresses(orders, expr(condition)), target_dir, ORDERS
    )
    _report_row_count(
        spark, target_dir, ORDERS, "updated", orders.filter(condition).count()
    )
    return updated_df


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert intake records into the customers table by email and return each customer's merge action."""
    intake, customers = read_tables(spark, data_dir, CUSTOMER_INTAKE, CUSTOMERS)
    target_dir = resolve_output_dir(spark, data_dir, output_dir)
    return merging.upsert_customers(
        stage_intake_records(intake), customers, target_dir
    ).actions()


def merge_audit_into_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the audit log into the orders table and return each remaining order's merge action."""
    audit_log, orders = read_tables(spark, data_dir, AUDIT_LOG, ORDERS)
    result = merging.merge_order_audit_log(
        audit_log, orders, resolve_output_dir(spark, data_dir, output_dir)
    )
    return result.actions().select("order_id", *merging.ORDER_UPDATE_COLUMNS, "action")


def _report_row_count(
    spark: SparkSession, output_dir: str, table: Table, action: str, row_count: int
) -> None:
    """Log the affected row count and write it alongside the modified table."""
    log.info("%s %d %s", action.capitalize(), row_count, table.name)
    report_df = create_single_row_df(
        spark, action=lit(action), row_count=lit(row_count).cast("bigint")
    )
    write_parquet(report_df, f"{output_dir}/{table.name}_change_report")


def _load_table(
    staged_df: DataFrame,
    table: Table,
    data_dir: str,
    output_dir: str | None,
    use_counters: bool,
) -> LoadResult:
    spark = staged_df.sparkSession
    target_df = read_table(spark, data_dir, table)
    target_dir = resolve_output_dir(spark, data_dir, output_dir)
    if not use_counters:
        return load(staged_df, target_df, table, target_dir)
    counters = read_counters(spark, data_dir)
    # The counter may be stale if another job inserted rows without updating it.
    first_id = max(counters[table], next_id(target_df, table))
    result = load(staged_df, target_df, table, target_dir, first_id)
    write_counters(
        spark, target_dir, counters | {table: first_id + result.loaded.count()}
    )
    return result


def _load_from_feed(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    output_dir: str | None,
    use_counters: bool,
) -> DataFrame:
    staged_df = stage_feed_records(read_table(spark, data_dir, INSERT_FEED), table)
    outcomes_df = _load_table(
        staged_df, table, data_dir, output_dir, use_counters
    ).outcomes()
    result_df = outcomes_df.select(
        col("source_id").alias("feed_id"), "outcome", *table.columns
    )
    return result_df.drop("created_at", "updated_at")
