"""Approximate distinct buyers per category over any range of months, using monthly HyperLogLog (HLL) sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from tillworks.functions.dates import day_of, month_start
from tillworks.operators.sketches import DISTINCT_SKETCH_BITS
from tillworks.reports.lines import join_product_category, join_orders


def buyer_sketches(
    products: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the line item count and a mergeable HLL sketch of ``buyers`` per category and month."""
    sold_items = join_orders(
        join_product_category(order_items, products),
        orders.dropna(subset="order_date"),
        like=order_items,
    )
    return sold_items.groupBy("category", month_start("order_date").alias("month")).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("buyers"),
    )


def estimate_category_reach(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate each category's distinct buyers per month and rolling ``months`` window from ``buyer_sketches``."""
    is_current_month = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(
            "category",
            add_months(day_of("month"), col("age"))
            .cast("timestamp_ntz")
            .alias("month"),
        )
        .agg(
            F.max(when(is_current_month, col("line_count"))).alias("line_count"),
            F.max(when(is_current_month, hll_sketch_estimate("buyers"))).alias(
                "customers_month"
            ),
            hll_sketch_estimate(hll_union_agg("buyers")).alias(f"customers_{months}m"),
        )
        .dropna(subset="line_count")
    )
