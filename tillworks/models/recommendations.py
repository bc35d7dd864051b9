"""Product recommendations based on customer category affinity and product popularity.

Customers are modelled as Dirichlet-multinomial over categories. A product's score for a customer is

    purchases in its category * its share of that category + prior strength * its share of all purchases

where the prior strength is estimated from customers' category loyalty. Within a category this ranks
products by popularity. A customer's top products are therefore among the highest-ranked unpurchased ones
in each popularity ranking (``shelf``): one per category they bought from, plus a global one. This gives
exact results without a cross join of customers and products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.dates import day_start
from tillworks.operators.skew import repartition_by_row_count, skew_join
from tillworks.operators.windows import with_window_columns, top_n_per_group
from tillworks.reports.lines import join_product_category, join_orders
from tillworks.sources.tables import materialize, write_parquet

GLOBAL_CATEGORY = "whole shop"
PRIOR_STRENGTH_RANGE = (0.5, 1000.0)


def get_purchases_before(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct (customer, product, category) purchases from orders dated before ``cutoff``."""
    purchased_items = order_items.filter(col("quantity") > 0)
    prior_orders = orders.filter(col("order_date") < day_start(cutoff))
    order_lines = join_orders(
        join_product_category(purchased_items, products),
        prior_orders,
        like=purchased_items,
    )
    return order_lines.select("customer_id", "product_id", "category").distinct()


def fit(purchases: DataFrame, model_path: str) -> None:
    """Save each product's rank (``place``) and two score terms for both its category shelf and the global shelf."""
    category_shelf = to_json(struct("category"))
    buyer_counts = purchases.groupBy("product_id", "category").agg(
        F.count("*").alias("buyers")
    )
    shelf_products = materialize(
        buyer_counts.withColumn(
            "shelf", explode(array(category_shelf, lit(GLOBAL_CATEGORY)))
        ),
        "shelves",
    )
    shelf_totals = shelf_products.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    with_totals = skew_join(
        shelf_products, shelf_totals, ["shelf"], spread_by="product_id"
    )
    ranked = with_window_columns(
        with_totals,
        ["shelf"],
        [-col("buyers"), "product_id"],
        rank="place",
        like=shelf_products,
    )
    per_purchase_score = when(col("shelf") == GLOBAL_CATEGORY, 0).otherwise(
        col("buyers") / col("shelf_buyers")
    )
    base_score = col("buyers") * _estimate_prior_strength(purchases) / purchases.count()
    model = ranked.select(
        "shelf",
        "place",
        "product_id",
        per_purchase_score.alias("per_purchase"),
        base_score.alias("base"),
    )
    write_parquet(model, model_path)


def recommend_products(
    purchases: DataFrame, model_path: str, top_n: int = 10
) -> DataFrame:
    """Return each customer's ``top_n`` highest-scoring unpurchased products, with ``position`` and ``score``."""
    model = purchases.sparkSession.read.parquet(model_path)
    purchased_ranks = skew_join(
        purchases, model, ["product_id"], spread_by="customer_id", bounded=True
    )
    purchased_ranks = materialize(
        purchased_ranks.select("customer_id", "shelf", "place"), "owned"
    )
    partition_cols = ["customer_id", "shelf"]
    windowed = with_window_columns(
        purchased_ranks,
        partition_cols,
        ["place"],
        rank="nth",
        size="purchases",
        lags={"previous": "place"},
        bounded=True,
    )

    # Unpurchased ranks lie in the gap before each purchased rank and after the last. A rank is among the first
    # ``top_n`` unpurchased ones if it is at most ``top_n`` plus the number of purchased ranks before it.
    rank, row_number = col("place"), col("nth")
    gap_before = _sequence_or_empty(
        zeroifnull("previous") + 1, least(rank - 1, top_n + row_number - 1)
    )
    after_last = _sequence_or_empty(
        rank + 1, when(row_number == col("purchases"), top_n + row_number)
    )
    unpurchased_ranks = windowed.withColumn(
        "place", explode(concat(gap_before, after_last))
    )

    skew_proxy = purchased_ranks.withColumn(
        "place", 1 + pmod(xxhash64("customer_id", "place"), top_n)
    )
    candidates = skew_join(
        unpurchased_ranks,
        model,
        ["shelf", "place"],
        spread_by="customer_id",
        like=skew_proxy,
        bounded=True,
    )
    score = col("purchases") * col("per_purchase") + col("base")
    # A customer has at most ``top_n`` candidates per shelf, so the aggregation and ranking can share one shuffle.
    customer_candidates = candidates.select(
        "customer_id", "product_id", score.alias("score")
    ).repartition("customer_id")
    scored = (
        # A customer has at most one more shelf than purchases, so use the purchase count to estimate the shelf count.
        repartition_by_row_count(
            customer_candidates, ["customer_id"], top_n * purchases.count()
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    top_products = top_n_per_group(
        scored, ["customer_id"], [desc("score"), "product_id"], top_n
    )
    return top_products.select("customer_id", "position", "product_id", "score")


def _estimate_prior_strength(purchases: DataFrame) -> float:
    """Estimate the Dirichlet prior strength s by the method of moments.

    Two purchases by one customer share a category with probability (1 + s * q) / (1 + s), where q is the
    same probability for purchases by different customers.
    """
    count = col("count").cast("double")
    same_category_prob = try_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    ).alias("chance")
    per_customer = (
        purchases.groupBy("customer_id", "category")
        .count()
        .groupBy("customer_id")
        .agg(same_category_prob)
    )
    # Average as decimals so the result does not depend on task completion order.
    within_prob = per_customer.agg(
        avg(col("chance").cast("decimal(10,9)")).cast("double")
    ).first()[0]
    across_prob = (
        purchases.groupBy("category").count().agg(same_category_prob).first()[0]
    )
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if within_prob is None or within_prob <= across_prob:
        return max_strength
    return min(
        max((1 - within_prob) / (within_prob - across_prob), min_strength), max_strength
    )


def _sequence_or_empty(first: Column, last: Column) -> Column:
    return when(first <= last, sequence(first, last)).otherwise(array())
