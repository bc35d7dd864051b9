"""Batch jobs that run and write the standard shop reports and the health reports."""

import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, localtimestamp

from tillworks.functions.dates import resolve_run_date
from tillworks.health.indexes import least_used_indexes
from tillworks.health.statements import slowest_queries
from tillworks.health.storage import dataset_size, table_bloat
from tillworks.operators.concurrency import run_concurrently
from tillworks.operators.frames import create_single_row_df
from tillworks.reports.customers import frequent_big_spenders, orders_per_customer
from tillworks.reports.orders import above_average_orders
from tillworks.reports.products import top_products
from tillworks.reports.sales import monthly_revenue, table_counts
from tillworks.sources.folders import list_data_files, is_committed
from tillworks.sources.schemas import (
    CUSTOMERS,
    INDEX_ACCESS,
    INDEX_CATALOG,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    QUERY_LOG,
    ROW_CHANGES,
    SHOP_TABLES,
    STORAGE_FILES,
)
from tillworks.sources.tables import read_tables, write_parquet


def run_shop_reports(
    spark: SparkSession, input_dir: str, output_dir: str, run_date: date | None = None
) -> dict[str, DataFrame]:
    """Write the six standard reports to ``<output_dir>/<run date>`` and return them keyed by name.

    A ``run_log`` table in the same directory records each report's outcome, duration and a fingerprint of its
    input files' paths, sizes and timestamps. A rerun skips reports that already succeeded on the same files.
    """
    run_date = resolve_run_date(run_date)
    customers, products, orders, order_items = read_tables(
        spark, input_dir, *SHOP_TABLES
    )
    fingerprints = run_concurrently(
        SHOP_TABLES, lambda table: _get_input_fingerprint(spark, table.path(input_dir))
    )
    tables_to_count = {"customers": customers, "orders": orders, "products": products}
    reports = {
        "table_counts": (
            [CUSTOMERS, ORDERS, PRODUCTS],
            lambda: table_counts(tables_to_count),
        ),
        "orders_per_customer": (
            [CUSTOMERS, ORDERS],
            lambda: orders_per_customer(customers, orders),
        ),
        "monthly_revenue": (
            [ORDERS],
            lambda: monthly_revenue(orders, run_date=run_date),
        ),
        "frequent_big_spenders": (
            [CUSTOMERS, ORDERS],
            lambda: frequent_big_spenders(customers, orders),
        ),
        "top_products": (
            [PRODUCTS, ORDER_ITEMS, ORDERS],
            lambda: top_products(products, order_items, orders, run_date=run_date),
        ),
        "above_average_orders": ([ORDERS], lambda: above_average_orders(orders)),
    }

    def run_report(name: str) -> DataFrame:
        tables, build_report = reports[name]
        return _run_report_if_stale(
            spark,
            f"{output_dir}/{run_date}",
            name,
            build_report,
            [fingerprints[table] for table in tables],
        )

    return run_concurrently(reports, run_report)


def run_health_reports(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write the four health reports, overwriting previous output, and return them keyed by name."""
    storage_files, row_changes, query_log, index_catalog, index_access = read_tables(
        spark,
        input_dir,
        STORAGE_FILES,
        ROW_CHANGES,
        QUERY_LOG,
        INDEX_CATALOG,
        INDEX_ACCESS,
    )
    reports = {
        "dataset_size": dataset_size(storage_files),
        "table_bloat": table_bloat(row_changes, storage_files),
        "slowest_queries": slowest_queries(query_log),
        "least_used_indexes": least_used_indexes(index_catalog, index_access),
    }
    return run_concurrently(
        reports, lambda name: write_parquet(reports[name], f"{output_dir}/{name}")
    )


def _get_input_fingerprint(spark: SparkSession, path: str) -> str:
    return f"{path}@{list_data_files(spark, path).agg(F.hex(bit_xor('version'))).first()[0]}"


def _run_report_if_stale(
    spark: SparkSession,
    run_dir: str,
    name: str,
    build_report: Callable[[], DataFrame],
    input_fingerprints: list[str],
) -> DataFrame:
    path = f"{run_dir}/{name}"
    log_dir = f"{run_dir}/run_log/report={name}"
    if is_committed(spark, f"{log_dir}/outcome=succeeded") and is_committed(
        spark, path
    ):
        # Check the output fingerprint too: a run on other inputs may have overwritten the report without logging it.
        if spark.read.parquet(f"{log_dir}/outcome=succeeded").first().files == [
            *input_fingerprints,
            _get_input_fingerprint(spark, path),
        ]:
            return spark.read.parquet(path)
    start_time = time.monotonic()

    def log_outcome(
        outcome: str, fingerprints: list[str], error: str | None = None
    ) -> None:
        timing_columns = {
            "finished_at": localtimestamp(),
            "seconds": lit(time.monotonic() - start_time),
        }
        log_entry = create_single_row_df(
            spark,
            **timing_columns,
            files=lit(fingerprints),
            error=lit(error).cast("string"),
        )
        write_parquet(log_entry, f"{log_dir}/outcome={outcome}")

    try:
        report_df = write_parquet(build_report(), path)
    except Exception as error:
        log_outcome("failed", input_fingerprints, str(error))
        raise
    log_outcome("succeeded", [*input_fingerprints, _get_input_fingerprint(spark, path)])
    return report_df
