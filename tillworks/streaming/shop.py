"""Streaming jobs over the shop's feed, orders and audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from tillworks.audit.trail import get_write_entries
from tillworks.functions.json_objects import get_json_string, parse_json_objects
from tillworks.operators.frames import get_latest_per_key
from tillworks.operators.windows import top_n_per_group
from tillworks.reports.customers import compute_customer_totals
from tillworks.reports.sales import monthly_totals, build_summary_from_totals
from tillworks.sources.batched_table import BatchedTable
from tillworks.sources.offers import FEED_TARGET_TABLES, get_insertable_fields
from tillworks.sources.schemas import CUSTOMERS
from tillworks.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    create_foreach_batch_job,
)

REPLICATED_COLUMNS = ("customer_name", "email", "phone", "city")

CUSTOMER_STATE_SCHEMA = """
    customer_id bigint, order_count bigint, total_spent decimal(20,2), last_order timestamp_ntz,
    first_dates array<timestamp_ntz>
"""


def feed_intake(feed: DataFrame, folder: str) -> StreamJob:
    """Deduplicate feed records and route each to its target table's partition, or to ``quarantine`` with a reason."""
    target_table = col("target_table")
    is_known_target = coalesce(
        target_table.isin([table.name for table in FEED_TARGET_TABLES]), lit(False)
    )
    reject_reason = when(~is_known_target, "unknown_target").when(
        col("offer").isNull(), "malformed"
    )
    for table in FEED_TARGET_TABLES:
        for field in get_insertable_fields(table):
            if field.required:
                reject_reason = reject_reason.when(
                    (target_table == table.name)
                    & get_json_string("offer", field.name).isNull(),
                    "not_null",
                )

    routed_df = (
        parse_json_objects(deduplicate_stream(feed, "feed_id"), offer=col("payload"))
        .withColumn("reason", reject_reason)
        .withColumn(
            "destination",
            when(col("reason").isNull(), target_table).otherwise("quarantine"),
        )
        .select("feed_id", "destination", "reason", "received_at", "payload")
    )
    spark = feed.sparkSession
    path = f"{folder}/landed"
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", path)
    )

    def read_result() -> DataFrame:
        return (
            spark.read.schema(routed_df.schema).parquet(path).select(*routed_df.columns)
        )

    return StreamJob(spark, folder, writer, read_result)


def live_sales_summary(orders: DataFrame, folder: str) -> StreamJob:
    """Maintain the monthly sales summary. A backdated order updates the month of its order date."""
    totals_df = monthly_totals(orders)
    totals_table = BatchedTable(
        orders.sparkSession, f"{folder}/monthly_totals", totals_df.schema, ["month"]
    )
    return create_foreach_batch_job(
        totals_df,
        folder,
        totals_table.upsert,
        lambda: build_summary_from_totals(totals_table.read()),
    )


def live_repeat_customers(
    orders: DataFrame, customers: DataFrame, folder: str, orders_over: int = 3
) -> StreamJob:
    """Maintain totals for customers with more than ``orders_over`` orders, and the date they crossed that threshold.

    Only the earliest ``orders_over + 1`` order dates are stored, so the state per customer stays bounded.
    """
    max_dates = orders_over + 1
    schema = StructType.fromDDL(CUSTOMER_STATE_SCHEMA)
    state_table = BatchedTable(
        orders.sparkSession,
        f"{folder}/customer_progress",
        schema,
        ["customer_id"],
        "customer_id",
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_orders_df = batch_df.persist()
        earliest_orders_df = top_n_per_group(
            new_orders_df.dropna(subset="order_date"),
            ["customer_id"],
            ["order_date"],
            max_dates,
        )
        first_dates_df = earliest_orders_df.select(
            "customer_id", array("order_date").alias("first_dates")
        )
        partial_aggs_df = (
            state_table.read(
                before=batch_id, matching=new_orders_df.select("customer_id").distinct()
            )
            .unionByName(
                compute_customer_totals(new_orders_df), allowMissingColumns=True
            )
            .unionByName(first_dates_df, allowMissingColumns=True)
        )
        merged_df = partial_aggs_df.groupBy("customer_id").agg(
            F.sum("order_count").alias("order_count"),
            F.sum("total_spent").alias("total_spent"),
            F.max("last_order").alias("last_order"),
            F.slice(
                sort_array(flatten(collect_list("first_dates"))), 1, max_dates
            ).alias("first_dates"),
        )
        state_table.upsert(batch_id, merged_df)
        new_orders_df.unpersist()

    def read_result() -> DataFrame:
        repeat_customers_df = state_table.read().filter(
            col("order_count") > orders_over
        )
        enriched_df = customers.select("customer_id", "customer_name").join(
            repeat_customers_df, "customer_id"
        )
        return enriched_df.withColumn(
            "repeat_since", get("first_dates", orders_over)
        ).drop("first_dates")

    return create_foreach_batch_job(
        orders.select("customer_id", "order_date", "total_amount"),
        folder,
        process_batch,
        read_result,
    )


def customer_replica(
    audit_log: DataFrame, customers: DataFrame, folder: str
) -> StreamJob:
    """Maintain a replica of ``customers`` by applying each customer's latest audit entry (highest ``audit_id``).

    Deletes are kept as tombstones, so a late-arriving older entry cannot restore a deleted customer.
    """
    changes_df = get_write_entries(
        audit_log.filter(col("table_name") == CUSTOMERS.name)
    ).select(
        col("row_id").alias("customer_id"),
        *(get_json_string("image", name).alias(name) for name in REPLICATED_COLUMNS),
        col("audit_id").alias("last_audit_id"),
        (col("operation") == "DELETE").alias("deleted"),
    )
    latest_df = get_latest_per_key(
        changes_df.dropna(subset="customer_id"), ["customer_id"], "last_audit_id"
    )
    replica_table = BatchedTable(
        audit_log.sparkSession,
        f"{folder}/customer_replica",
        latest_df.schema,
        ["customer_id"],
    )
    if not replica_table.batches():
        replica_table.upsert(
            0,
            customers.withColumns({"last_audit_id": lit(None), "deleted": lit(False)}),
        )
    return create_foreach_batch_job(
        latest_df,
        folder,
        lambda batch_id, batch_df: replica_table.upsert(batch_id + 1, batch_df),
        lambda: replica_table.read().filter(~col("deleted")).drop("deleted"),
    )
