"""Exact frequent item pair mining without enumerating every pair in every basket.

Three optimizations limit the work without affecting the result:

* Support pruning: an item in fewer than ``min_baskets`` baskets cannot be in a frequent pair and is dropped first.
* Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): a frequent pair must also co-occur outside either
  item's ``min_baskets - 1`` largest baskets. Items are therefore held out of their largest oversized baskets,
  which are then only checked for candidate pairs generated elsewhere.
* Blocking: the rest of an oversized basket is split into blocks, and block pairs are distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.operators.skew import skew_join
from tillworks.operators.windows import top_n_per_group
from tillworks.sources.tables import materialize


def find_frequent_pairs(
    basket_items_df: DataFrame, min_baskets: int, block_size: int = 1000
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_baskets`` baskets.

    ``basket_items_df`` must hold distinct (``basket``, ``item``) rows and is scanned several times. The result
    has the items ``a`` < ``b``, their co-occurrence count ``together``, their support counts ``with_a`` and
    ``with_b``, and their ``lift``. A basket with more than ``block_size`` items is treated as oversized.
    """
    support_df = basket_items_df.groupBy("item").agg(count("*").alias("baskets"))
    support_df = materialize(
        support_df.filter(col("baskets") >= min_baskets), "support"
    )
    frequent_df = skew_join(
        basket_items_df, support_df, ["item"], "left_semi", spread_by="basket"
    )
    sizes_df = basket_items_df.groupBy("basket").agg(count("*").alias("size"))
    basket_count, max_basket_size = sizes_df.agg(
        count("*"), zeroifnull(F.max("size"))
    ).first()

    if max_basket_size <= block_size:
        counts_df = _count_pairs(_expand_baskets(frequent_df))
    else:
        oversized_df = sizes_df.filter(col("size") > block_size)
        with_size_df = skew_join(
            frequent_df,
            oversized_df,
            ["basket"],
            "left",
            spread_by="item",
            like=basket_items_df,
        )
        counts_df = _count_pairs_with_large_baskets(
            materialize(with_size_df, "members"), min_baskets, block_size
        )

    pairs_df = materialize(counts_df.filter(col("together") >= min_baskets), "pairs")
    with_a_df = skew_join(
        pairs_df, support_df.toDF("a", "with_a"), ["a"], spread_by="b"
    )
    with_both_df = skew_join(
        with_a_df, support_df.toDF("b", "with_b"), ["b"], spread_by="a", like=pairs_df
    )
    lift = (
        col("together")
        * float(basket_count)
        / (col("with_a").cast("double") * col("with_b"))
    )
    return with_both_df.select(
        "a", "b", "together", "with_a", "with_b", lift.alias("lift")
    )


def _count_pairs_with_large_baskets(
    basket_items_df: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    regular_df = basket_items_df.filter(col("size").isNull())
    oversized_df = basket_items_df.filter(col("size").isNotNull())
    held_out_df = top_n_per_group(
        oversized_df, ["item"], [desc("size"), "basket"], min_baskets - 1
    )
    held_out_df = materialize(held_out_df.select("basket", "item"), "held-out")
    remaining_df = oversized_df.join(held_out_df, ["basket", "item"], "left_anti")
    candidates_df = _count_pairs(
        _expand_baskets(regular_df).unionByName(
            _expand_block_pairs(remaining_df, block_size)
        )
    )
    candidates_df = materialize(candidates_df, "candidates")

    held_out_by_item_df = held_out_df.groupBy("item").agg(collect_list("basket"))
    probe_df = skew_join(
        candidates_df,
        held_out_by_item_df.toDF("a", "of_a"),
        ["a"],
        "left",
        spread_by="b",
    )
    probe_df = skew_join(
        probe_df,
        held_out_by_item_df.toDF("b", "of_b"),
        ["b"],
        "left",
        spread_by="a",
        like=candidates_df,
    )
    held_out_a = coalesce("of_a", array())
    held_out_b = coalesce("of_b", array())
    probe_df = probe_df.withColumn(
        "basket", explode(array_union(held_out_a, held_out_b))
    )
    probe_df = probe_df.withColumn(
        "item",
        when(array_contains(held_out_a, col("basket")), col("b")).otherwise(col("a")),
    )
    matched_df = probe_df.join(oversized_df, ["basket", "item"], "left_semi").select(
        "a", "b", lit(1).alias("together")
    )
    return (
        candidates_df.unionByName(matched_df)
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )


def _expand_baskets(basket_items_df: DataFrame) -> DataFrame:
    """Return one row per basket item ``a``, with the items that sort after it in that basket as ``partners``."""
    baskets_df = basket_items_df.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded_df = baskets_df.select("items", posexplode("items").alias("place", "a"))
    return exploded_df.select(
        "a", F.slice("items", col("place") + 2, size("items")).alias("partners")
    )


def _expand_block_pairs(basket_items_df: DataFrame, block_size: int) -> DataFrame:
    with_block_count_df = basket_items_df.withColumn(
        "blocks", ceil(col("size") / block_size)
    )
    blocks = with_block_count_df.groupBy(
        "basket", "blocks", pmod(xxhash64("item"), "blocks").alias("own")
    )
    blocks = blocks.agg(collect_list("item").alias("items"))
    left_blocks_df = blocks.select(
        "basket", "own", explode(sequence("own", col("blocks") - 1)), "items"
    )
    right_blocks_df = blocks.select(
        "basket", explode(sequence(lit(0), "own")), "own", "items"
    )
    join_keys = ["basket", "left_block", "right_block"]
    # An explicit partition count stops Spark from coalescing these few, expensive rows into one task.
    num_partitions = int(
        basket_items_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left_df = left_blocks_df.toDF(*join_keys, "left").repartition(
        num_partitions, *join_keys
    )
    right_df = right_blocks_df.toDF(*join_keys, "right").repartition(
        num_partitions, *join_keys
    )
    greater_items = F.filter("right", lambda item: item > col("a"))
    partners = when(col("left_block") == col("right_block"), greater_items).otherwise(
        col("right")
    )
    return (
        left_df.join(right_df, join_keys)
        .withColumn("a", explode("left"))
        .select("a", partners.alias("partners"))
    )


def _count_pairs(partners_df: DataFrame) -> DataFrame:
    pairs_df = partners_df.select("a", explode("partners").alias("b"))
    grouped_pairs = pairs_df.groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return grouped_pairs.agg(count("*").alias("together"))
