"""Compare the skew-safe operators with naive implementations on data with a hot key."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lag,
    lit,
    rank,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, create_df, collect_rows
from tillworks.operators.baskets import find_frequent_pairs
from tillworks.operators.graphs import find_connected_components, resolve_roots
from tillworks.operators.skew import TASK_ROWS_CONF, find_hot_key_splits, skew_join
from tillworks.operators.windows import (
    compute_exact_medians,
    with_window_columns,
    with_serial_ids,
)
from tillworks.sources.tables import materialize


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(60)}"]),
            rng.choice([None, 50, 50, rng.randrange(100), rng.randrange(100)]),
            rng.choice([None, None, rng.randrange(-9, 99)]),
        )
        for row_id in rng.sample(range(-(2**61), 2**61), 900)
    ]
    return materialize(
        create_df(spark, "id bigint, key string, moment int, amount int", rows),
        "events",
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share the same `key` and `moment`."""
    skewed_value = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(600_000).select(
        "id", skewed_value.alias("key"), skewed_value.alias("moment")
    )


def max_partition_share(df, column: str) -> float:
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count_if(col(column) >= 0))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ranks_and_sums_with_ties_match_native_window(events, split_hot_keys, keys):
    assert find_hot_key_splits(events, keys, [col("moment")])
    actual_df = with_window_columns(
        events,
        keys,
        ["moment"],
        rank="r",
        size="n",
        sums={"s": "amount"},
        spread_ties_by="id",
    )
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("moment")
    expected_df = events.select(
        "*",
        rank().over(ordered_window),
        F.count("*").over(key_window),
        F.sum("amount").over(ordered_window),
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize("keys", [["key"], []])
def test_lags_match_native_window_with_poor_split_points(events, split_hot_keys, keys):
    biased_sample_df = events.filter(col("moment") > 50)
    actual_df = with_window_columns(
        events,
        keys,
        ["moment", "id"],
        sums={"s": "amount"},
        lags={"p": "amount"},
        like=biased_sample_df,
    )
    window = Window.partitionBy(*keys).orderBy("moment", "id")
    expected_df = events.select(
        "*", F.sum("amount").over(window), lag("amount").over(window)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_serial_ids_are_consecutive_and_ordered(events, split_hot_keys):
    numbered_rows = sorted(
        collect_rows(with_serial_ids(events, "serial", "id", 2**40), "id", "serial")
    )
    assert [serial for _, serial in numbered_rows] == list(range(2**40, 2**40 + 900))


def test_exact_medians(events, split_hot_keys):
    non_null_df = events.dropna(subset="amount")
    amounts_by_key = defaultdict(list)
    for key, amount in collect_rows(non_null_df, "key", "amount"):
        amounts_by_key[key].append(amount)
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in amounts_by_key.items()
    ]
    assert_same_rows(
        collect_rows(compute_exact_medians(non_null_df, ["key"], "amount", "id")),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(spark, events, split_hot_keys, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("cold 3", 3), (None, 4), ("unused", 5)]
    lookup_df = create_df(spark, "key string, value int", lookup_rows)
    joined_df = skew_join(events, lookup_df, ["key"], how, spread_by="id")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(events.join(lookup_df, "key", how))
    )


def test_skew_join_rejects_full_join_and_mismatched_key_types(events):
    with pytest.raises(ValueError, match="full join"):
        skew_join(events, events, ["key"], "full", spread_by="id")
    with pytest.raises(ValueError, match="same types"):
        skew_join(
            events, events.withColumn("moment", col("id")), ["moment"], spread_by="id"
        )


def test_hot_key_is_split_across_partitions(spark, lopsided, settings):
    lookup_df = spark.range(600_000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    ):
        assert max_partition_share(lopsided.join(lookup_df, "key"), "value") > 1 / 3
        assert (
            max_partition_share(
                skew_join(lopsided, lookup_df, ["key"], spread_by="id"), "value"
            )
            < 1 / 4
        )
        for keys in (["key"], []):
            ranked_df = with_window_columns(
                lopsided, keys, ["moment"], rank="place", spread_ties_by="id"
            )
            assert max_partition_share(ranked_df, "place") < 1 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bounded_join_matches_native_join(spark, events, settings, split_hot_keys, how):
    lookup_df = create_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("cold 3", 3), (None, 4), ("unused", 5)],
    )
    with settings({TASK_ROWS_CONF: 100}):
        joined_df = skew_join(
            events, lookup_df, ["key"], how, spread_by="id", bounded=True
        )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(events.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("keys", [["key"], ["id"], []])
def test_bounded_window_matches_native_window(events, settings, split_hot_keys, keys):
    with settings({TASK_ROWS_CONF: 100}):
        actual_df = with_window_columns(
            events, keys, ["moment", "id"], rank="r", lags={"p": "amount"}, bounded=True
        )
    window = Window.partitionBy(*keys).orderBy("moment", "id")
    expected_df = events.select("*", rank().over(window), lag("amount").over(window))
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_bounded_tasks_stay_small_with_few_shuffle_partitions(
    spark, lopsided, settings
):
    lookup_df = spark.range(600_000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    few_partitions_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 2,
    }
    with settings({**few_partitions_conf, TASK_ROWS_CONF: 15_000}):
        joined_df = skew_join(
            lopsided, lookup_df, ["key"], spread_by="id", bounded=True
        )
        assert max_partition_share(joined_df, "value") < 1 / 8
        ranked_df = with_window_columns(
            lopsided, ["key"], ["id"], rank="place", bounded=True
        )
        assert max_partition_share(ranked_df, "place") < 1 / 8


def test_uniform_keys_are_not_split(lopsided):
    assert find_hot_key_splits(lopsided, ["id"]) == []


def test_resolve_roots(spark, split_hot_keys):
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {node: 40 for node in range(100, 160)}
    parents |= {200: 200, 201: 202, 202: 203, 203: 201} | {
        node: node - 1 for node in range(204, 230)
    }

    def find_root_and_depth(node):
        visited = set()
        while node in parents and node not in visited:
            visited.add(node)
            node = parents[node]
        return (None, None) if node in visited else (node, len(visited))

    edges_df = create_df(spark, "node bigint, parent bigint", parents.items())
    assert_same_rows(
        collect_rows(resolve_roots(edges_df)),
        [(node, *find_root_and_depth(node)) for node in parents],
    )


def test_connected_components(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 2000), 150)
    edges = (
        list(zip(path, path[1:])) + [(999, leaf) for leaf in range(900, 990)] + [(5, 5)]
    )
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    components_df = find_connected_components(
        create_df(spark, "a bigint, b bigint", edges * 2)
    )
    assert_same_rows(collect_rows(components_df, "node", "root"), expected)


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 500), (3, 4), (2, 10), (1, 4)]
)
def test_frequent_pairs(spark, min_baskets, block_size):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [60, 45, 30, 30, 12, 9, *[3] * 25, 1]
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = materialize(
        create_df(spark, "basket bigint, item bigint", rows), "members"
    )
    assert_same_rows(
        collect_rows(find_frequent_pairs(basket_items_df, min_baskets, block_size)),
        expected,
    )


def test_frequent_pairs_avoids_enumerating_pairs_of_huge_basket(spark):
    """One basket holds all 100,000 items, each of them frequent, so enumerating its five billion pairs is infeasible."""
    items_df = spark.range(100_000).toDF("item")
    basket_ids = array(lit(-1), expr("item div 2"), expr("item div 2") + 100_000)
    pairs_df = find_frequent_pairs(
        items_df.withColumn("basket", explode(basket_ids)), 3
    )
    assert collect_rows(pairs_df.groupBy(col("b") - col("a"), "together").count()) == [
        (1, 3, 50_000)
    ]
