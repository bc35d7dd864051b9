"""Named queries that replay stored tables through a streaming job in micro-batches and return its final table.

Rerunning a query with the same ``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.folders import resolve_output_dir
from tillworks.sources.schemas import (
    AUDIT_LOG,
    CUSTOMERS,
    INDEX_ACCESS,
    INSERT_FEED,
    ORDERS,
    QUERY_LOG,
    ROW_CHANGES,
)
from tillworks.sources.tables import read_table
from tillworks.streaming import monitoring, shop
from tillworks.streaming.jobs import replay_as_stream

REPLAY_BATCHES = 3


def stream_feed_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Deduplicate feed records, partition them by target table and quarantine invalid ones."""
    job_dir = resolve_output_dir(spark, data_dir, output_dir)
    return shop.feed_intake(
        replay_as_stream(spark, data_dir, INSERT_FEED, job_dir, batches), job_dir
    ).catch_up()


def stream_sales_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain the monthly sales summary from a stream of orders."""
    job_dir = resolve_output_dir(spark, data_dir, output_dir)
    return shop.live_sales_summary(
        replay_as_stream(spark, data_dir, ORDERS, job_dir, batches), job_dir
    ).catch_up()


def stream_repeat_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain a table of customers with more than three orders, including the date of their fourth order."""
    job_dir = resolve_output_dir(spark, data_dir, output_dir)
    orders_df = replay_as_stream(spark, data_dir, ORDERS, job_dir, batches)
    return shop.live_repeat_customers(
        orders_df, read_table(spark, data_dir, CUSTOMERS), job_dir
    ).catch_up()


def stream_customer_replica(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain a replica of the customer table by applying changes from the audit log."""
    job_dir = resolve_output_dir(spark, data_dir, output_dir)
    audit_log_df = replay_as_stream(spark, data_dir, AUDIT_LOG, job_dir, batches)
    return shop.customer_replica(
        audit_log_df, read_table(spark, data_dir, CUSTOMERS), job_dir
    ).catch_up()


def stream_statement_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain hourly call counts and run times per statement from the query log."""
    job_dir = resolve_output_dir(spark, data_dir, output_dir)
    return monitoring.live_statement_stats(
        replay_as_stream(spark, data_dir, QUERY_LOG, job_dir, batches), job_dir
    ).catch_up()


def stream_table_bloat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain live and dead row counts per table from the change log."""
    job_dir = resolve_output_dir(spark, data_dir, output_dir)
    return monitoring.live_table_bloat(
        replay_as_stream(spark, data_dir, ROW_CHANGES, job_dir, batches), job_dir
    ).catch_up()


def stream_unindexed_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Join the execution and index scan streams, and flag slow executions that used no index."""
    job_dir = resolve_output_dir(spark, data_dir, output_dir)
    streams = [
        replay_as_stream(spark, data_dir, table, job_dir, batches)
        for table in (QUERY_LOG, INDEX_ACCESS)
    ]
    return monitoring.unindexed_statements(*streams, job_dir).catch_up()
