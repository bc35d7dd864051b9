"""Merge staged customers and audit-logged order changes into their target tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillworks.audit.trail import get_write_entries
from tillworks.changes.loading import (
    get_accepted_rows,
    rejection_reason,
    write_rejected_rows,
)
from tillworks.functions.json_objects import get_json_integer, get_json_string
from tillworks.functions.text import parse_as
from tillworks.operators.frames import get_latest_per_key
from tillworks.operators.mutations import merge, next_id, with_defaults
from tillworks.operators.windows import with_serial_ids
from tillworks.sources.schemas import CUSTOMERS, MONEY_TYPE, ORDERS, TIMESTAMP_TYPE
from tillworks.sources.tables import materialize, write_parquet, write_table

CUSTOMER_UPDATE_COLUMNS = (
    "customer_name",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "updated_at",
)
ORDER_UPDATE_COLUMNS = ("customer_id", "order_date", "status", "total_amount")


@dataclass(frozen=True)
class MergeResult:
    """Output of a merge: the updated table, the applied changes, and the rejected input rows."""

    table: DataFrame
    changes: DataFrame
    rejected: DataFrame

    def actions(self) -> DataFrame:
        """Return the table with each row's ``action``: ``inserted``, ``updated`` or ``kept``."""
        primary_key = self.table.columns[0]
        return self.table.join(
            self.changes.select(primary_key, "action"), primary_key, "left"
        ).fillna("kept", ["action"])


def upsert_customers(
    staged_df: DataFrame, customers: DataFrame, output_dir: str
) -> MergeResult:
    """Upsert customers by email, using the latest valid staged row for each email."""
    validated_df = staged_df.withColumn("reason", rejection_reason(CUSTOMERS))
    rejected_df = write_rejected_rows(validated_df, CUSTOMERS, output_dir)
    latest_df = get_latest_per_key(
        get_accepted_rows(validated_df, CUSTOMERS), ["email"], "source_id"
    )
    joined_df = materialize(
        latest_df.join(customers.select("email", "customer_id"), "email", "left"),
        "offers",
    )

    is_matched = col("customer_id").isNotNull()
    updates_df = joined_df.filter(is_matched).withColumn("action", lit("updated"))
    inserts_df = with_serial_ids(
        joined_df.filter(~is_matched),
        "customer_id",
        "source_id",
        next_id(customers, CUSTOMERS),
    )
    changes_df = updates_df.unionByName(
        inserts_df.withColumn("action", lit("inserted"))
    )
    changes_df = write_parquet(
        with_defaults(changes_df, CUSTOMERS, col("received_at")),
        f"{output_dir}/changed_customers",
    )
    merged_df = merge(customers, changes_df, CUSTOMERS, CUSTOMER_UPDATE_COLUMNS)
    return MergeResult(
        write_table(merged_df, output_dir, CUSTOMERS), changes_df, rejected_df
    )


def merge_order_audit_log(
    audit_log: DataFrame, orders: DataFrame, output_dir: str
) -> MergeResult:
    """Apply the latest valid audit entry for each order to the orders table.

    A valid entry has an order ID and, unless it is a delete, a customer ID. Other unparseable values
    become null. Inserted orders are timestamped with the entry's ``logged_at``.
    """
    is_delete = col("operation") == "DELETE"
    entries_df = get_write_entries(
        audit_log.filter(col("table_name") == ORDERS.name)
    ).withColumns(
        {
            "order_id": col("row_id"),
            "customer_id": get_json_integer("image", "customer_id"),
            "order_date": parse_as(
                get_json_string("image", "order_date"), TIMESTAMP_TYPE
            ),
            "status": get_json_string("image", "status"),
            "total_amount": parse_as(
                get_json_string("image", "total_amount"), MONEY_TYPE
            ),
        }
    )
    is_valid = col("order_id").isNotNull() & (
        is_delete | col("customer_id").isNotNull()
    )
    rejected_df = write_parquet(
        entries_df.filter(~is_valid).select(*audit_log.columns),
        f"{output_dir}/unusable_audit_entries",
    )

    valid_df = entries_df.filter(is_valid).select(
        "order_id", "audit_id", "operation", "logged_at", *ORDER_UPDATE_COLUMNS
    )
    existing_ids_df = orders.select("order_id", lit(True).alias("stored"))
    action = (
        when(is_delete, "deleted").when(col("stored"), "updated").otherwise("inserted")
    )
    changes_df = get_latest_per_key(valid_df, ["order_id"], "audit_id").join(
        existing_ids_df, "order_id", "left"
    )
    changes_df = with_defaults(
        changes_df.withColumn("action", action).drop("stored"), ORDERS, col("logged_at")
    )
    changes_df = write_parquet(changes_df, f"{output_dir}/changed_orders")
    return MergeResult(
        write_table(
            merge(orders, changes_df, ORDERS, ORDER_UPDATE_COLUMNS), output_dir, ORDERS
        ),
        changes_df,
        rejected_df,
    )
