"""Named queries that run the audit reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.audit import trail
from tillworks.audit.reconciliation import reconcile
from tillworks.sources.folders import resolve_output_dir
from tillworks.sources.schemas import AUDIT_LOG, CUSTOMERS, ORDERS
from tillworks.sources.tables import read_table, write_parquet


def audit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reads and writes per day, user and table."""
    return trail.audit_activity(read_table(spark, data_dir, AUDIT_LOG))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's audited activity to help detect bulk reads or writes."""
    return trail.user_sessions(read_table(spark, data_dir, AUDIT_LOG))


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that each audited update added, removed or changed."""
    return trail.audit_field_changes(read_table(spark, data_dir, AUDIT_LOG))


def audit_trail_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audited writes that are inconsistent with the previous write to the same row."""
    return trail.audit_trail_gaps(read_table(spark, data_dir, AUDIT_LOG))


def reconcile_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and customers whose stored state does not match their latest audited write."""
    stored_tables = {
        table: read_table(spark, data_dir, table) for table in (ORDERS, CUSTOMERS)
    }
    return reconcile(read_table(spark, data_dir, AUDIT_LOG), stored_tables)


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table of order statuses."""
    history = trail.order_status_history(read_table(spark, data_dir, AUDIT_LOG))
    return write_parquet(
        history,
        f"{resolve_output_dir(spark, data_dir, output_dir)}/order_status_history",
    )
