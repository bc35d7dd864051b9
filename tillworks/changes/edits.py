"""Standard bulk updates: recompute order totals from line items and pad addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, zeroifnull

from tillworks.operators.mutations import update_where
from tillworks.reports.orders import compute_line_totals
from tillworks.sources.schemas import MONEY_TYPE
from tillworks.sources.tables import materialize

# Padding written by the address updates to increase row size.
ADDRESS_SUFFIX = " - " + "Extra data for size. " * 3
SHIPPING_PADDING = "Shipping address padding. " * 3
BILLING_PADDING = "Billing address padding. " * 3


def compute_order_totals(order_items: DataFrame) -> DataFrame:
    """Materialize each order's ``line_total`` for reuse by ``update_order_totals`` and ``find_overflowing_orders``."""
    return materialize(
        compute_line_totals(order_items).select("order_id", "line_total"), "totals"
    )


def update_order_totals(
    orders: DataFrame, totals: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Set each matching order's total to the sum of its line items (0 if none), unless it would overflow the column."""
    new_total = zeroifnull("line_total").try_cast(MONEY_TYPE)
    joined_df = orders.join(totals, "order_id", "left")
    return update_where(
        joined_df, new_total.isNotNull() & condition, {"total_amount": new_total}
    ).drop("line_total")


def find_overflowing_orders(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the orders whose ``line_total`` overflows ``MONEY_TYPE``. These keep their existing total."""
    return totals.filter(col("line_total").try_cast(MONEY_TYPE).isNull()).join(
        orders.select("order_id"), "order_id"
    )


def append_address_suffix(
    customers: DataFrame, condition: Column | bool = True, suffix: str = ADDRESS_SUFFIX
) -> DataFrame:
    """Append ``suffix`` to the address of the matching customers. A null address stays null."""
    return update_where(
        customers, lit(condition), {"address": concat("address", lit(suffix))}
    )


def overwrite_addresses(orders: DataFrame, condition: Column) -> DataFrame:
    """Overwrite the shipping and billing addresses of the matching orders with padding text."""
    assignments = {
        "shipping_address": lit(SHIPPING_PADDING),
        "billing_address": lit(BILLING_PADDING),
    }
    return update_where(orders, condition, assignments)
