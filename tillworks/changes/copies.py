"""Create and delete tagged duplicates of orders and customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from tillworks.changes.loading import LoadResult, load
from tillworks.operators.mutations import append, prepare_inserts, delete_where, next_id
from tillworks.sources.offers import stage_rows
from tillworks.sources.schemas import CUSTOMERS, ORDERS

# Marker values that identify copied rows. In the LIKE pattern, "_" matches any single character.
COPY_STATUS = "deleted"
COPY_NOTE = "DELETED ROW FOR BLOAT"
COPY_NAME_SUFFIX = "_dup"
COPY_NAME_PATTERN = "%_dup"
COPY_EMAIL_PREFIX = "dup_"


def build_order_copies(orders: DataFrame) -> DataFrame:
    """Return a tagged copy of each order, without an ID or defaults. ``source_id`` references the original."""
    source_df = orders.select(
        col("order_id").alias("source_id"), "customer_id", "order_date", "total_amount"
    )
    return source_df.withColumns({"status": lit(COPY_STATUS), "notes": lit(COPY_NOTE)})


def build_customer_copies(customers: DataFrame) -> DataFrame:
    """Return a renamed copy of each customer, without an ID or defaults. ``source_id`` references the original."""
    source_df = customers.withColumnRenamed("customer_id", "source_id").drop(
        "country", "created_at", "updated_at"
    )
    return source_df.withColumns(
        {
            "customer_name": concat("customer_name", lit(COPY_NAME_SUFFIX)),
            "email": concat(lit(COPY_EMAIL_PREFIX), "email"),
        }
    )


def append_order_copies(orders: DataFrame, now: Column) -> DataFrame:
    """Append a copy of each order, assigning IDs after the current maximum in original ID order."""
    return append(
        orders,
        prepare_inserts(
            build_order_copies(orders),
            ORDERS,
            "source_id",
            next_id(orders, ORDERS),
            now,
        ),
        ORDERS,
    )


def load_customer_copies(
    customers: DataFrame, now: Column, output_dir: str, first_id: int | None = None
) -> LoadResult:
    """Write the customers plus a copy of each, rejecting copies that exceed a length limit or duplicate an email."""
    staged_df = stage_rows(
        build_customer_copies(customers).withColumn("received_at", now), CUSTOMERS
    )
    return load(staged_df, customers, CUSTOMERS, output_dir, first_id)


def drop_order_copies(orders: DataFrame) -> DataFrame:
    """Remove orders whose note or status marks them as a copy."""
    return delete_where(
        orders, (col("notes") == COPY_NOTE) | (col("status") == COPY_STATUS)
    )


def drop_customer_copies(customers: DataFrame) -> DataFrame:
    """Remove customers whose name matches ``COPY_NAME_PATTERN``."""
    return delete_where(customers, col("customer_name").like(COPY_NAME_PATTERN))
