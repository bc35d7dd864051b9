"""Integrity checks for inconsistencies in the shop tables that no foreign key or trigger prevents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    nullif,
    regexp_replace,
    trim,
    when,
    zeroifnull,
)

from tillworks.functions.text import ascii_lower
from tillworks.operators.frames import union_all
from tillworks.operators.graphs import find_connected_components
from tillworks.operators.skew import skew_join
from tillworks.reports.customers import compute_customer_totals
from tillworks.reports.orders import compute_line_totals
from tillworks.sources.schemas import ORDER_ITEMS, ORDERS, Table
from tillworks.sources.tables import materialize


def find_orphan_references(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return foreign key values with no parent row, with the count and lowest ID of the referencing rows."""

    def find_orphans(
        table: Table, child_df: DataFrame, foreign_key: str, parent_df: DataFrame
    ) -> DataFrame:
        references = child_df.groupBy(foreign_key).agg(
            count("*").alias("row_count"), F.min(table.key).alias("first_row_id")
        )
        unmatched_df = references.join(
            parent_df, foreign_key, "left_anti"
        ).withColumnRenamed(foreign_key, "missing_id")
        return unmatched_df.select(
            lit(f"{table.name}.{foreign_key}").alias("link"), "*"
        )

    return union_all(
        [
            find_orphans(ORDERS, orders, "customer_id", customers),
            find_orphans(ORDER_ITEMS, order_items, "order_id", orders),
            find_orphans(ORDER_ITEMS, order_items, "product_id", products),
        ]
    )


def find_order_total_mismatches(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders whose stored total is null or differs from the sum of their line items."""
    totals_df = orders.join(
        compute_line_totals(order_items), "order_id", "left"
    ).select(
        "order_id",
        col("total_amount").alias("stored_total"),
        zeroifnull("line_total").alias("line_total"),
        zeroifnull("line_count").alias("line_count"),
    )
    difference = col("stored_total") - col("line_total")
    return totals_df.withColumn("difference", difference).filter(
        ~col("difference").eqNullSafe(0)
    )


def find_duplicate_customer_groups(
    customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Group customers linked transitively by a shared email or phone number, and count each group's orders.

    Each group's ID is its smallest ``customer_id``.
    """
    components = find_connected_components(
        _build_contact_edges(customers)
    ).withColumnRenamed("node", "customer_id")
    members = (
        customers.join(components, "customer_id", "left")
        .join(compute_customer_totals(orders), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("root", "customer_id").alias("group_id"),
            "order_count",
        )
    )
    members = materialize(members, "members")
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        zeroifnull(F.sum("order_count")).alias("group_orders"),
    )
    joined_df = skew_join(members, group_stats, ["group_id"], spread_by="customer_id")
    return joined_df.select("customer_id", "group_id", "group_size", "group_orders")


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Link each customer to the lowest ID with the same contact, so the edge count is linear, not quadratic."""
    email = nullif(ascii_lower(trim("email")), lit(""))
    phone = when(col("phone").rlike("[1-9]"), regexp_replace("phone", "[^0-9]", ""))
    contact_entries = explode(create_map(lit("email"), email, lit("phone"), phone))
    contacts = materialize(
        customers.select(
            "customer_id", contact_entries.alias("kind", "contact")
        ).dropna(),
        "contacts",
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("first"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = skew_join(
        contacts, shared_contacts, ["kind", "contact"], spread_by="customer_id"
    )
    return edges.select(col("first").alias("a"), col("customer_id").alias("b"))
