"""Tests that the models beat simple baselines on holdout data, with no leakage from the holdout set."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import assert_same_rows, collect_rows, run_sql
from tillworks.models import queries, recommendations
from tillworks.operators.skew import TASK_ROWS_CONF
from tillworks.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, QUERY_LOG
from tillworks.sources.tables import read_table, write_table

PAYING_CUSTOMERS_SQL = """
    SELECT customer_id, DATE '2025-06-18' - max(order_date)::DATE, count(*), sum(total_amount)
    FROM shop_orders
    WHERE status = 'completed' AND total_amount > 0 AND order_date < '2025-06-18'
    GROUP BY customer_id
"""

REORDERS_SQL = """
    SELECT customer_id, count(*) FILTER (order_date < '2025-03-20') AS prior_orders,
           bool_or(order_date >= '2025-03-20' AND order_date < '2025-06-18'),
           max(order_date) FILTER (order_date < '2025-03-20')
    FROM shop_orders
    GROUP BY customer_id
    HAVING prior_orders > 0
    ORDER BY customer_id
"""

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id, order_date < '2025-03-20'
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE quantity > 0 AND order_date IS NOT NULL
"""

DEMAND_SQL = """
    SELECT (category, order_date::DATE), count(DISTINCT order_id)
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE category IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
"""

LATER_EXECUTIONS_SQL = """
    SELECT DISTINCT exec_id, exec_ms
    FROM query_log
    WHERE query_text IS NOT NULL AND exec_ms >= 0 AND blocks_read >= 0 AND rows_returned >= 0
      AND started_at >= '2025-06-11'
"""


@pytest.fixture(params=["sf0.01", "sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir):
    """Return each dataset's path. The edge-case dataset is too small to measure accuracy, so only its output shape is checked."""
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def roc_auc(scores, labels: np.ndarray) -> float:
    num_positives = labels.sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def purchases(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_train in run_sql(data_dir, PURCHASES_SQL).fetchall():
        (train if is_train else holdout)[customer].add(product)
    return train, holdout


def test_customer_segments_have_low_within_cluster_variance(spark, data_dir):
    rows = collect_rows(queries.customer_segments(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in rows], run_sql(data_dir, PAYING_CUSTOMERS_SQL).fetchall()
    )
    labels = np.array([row[4] for row in rows])
    assert set(labels) <= set(range(5))
    if len(rows) >= 100:
        log_features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
        scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
            axis=0
        )
        centroids = np.array(
            [scaled_features[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.4 * (
            scaled_features**2
        ).sum()


def test_repeat_purchase_probabilities_meet_brier_score_and_auc_baselines(
    spark, data_dir
):
    rows = sorted(collect_rows(queries.repeat_purchase_model(spark, data_dir)))
    expected_rows = run_sql(data_dir, REORDERS_SQL).fetchall()
    assert [row[:3] for row in rows] == [
        expected_row[:3] for expected_row in expected_rows
    ]
    labels = np.array([row[2] for row in rows])
    probabilities = np.array([row[3] for row in rows])
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if len(rows) >= 1000:
        assert ((probabilities - labels) ** 2).mean() < labels.var()
        assert (
            roc_auc(probabilities, labels)
            >= roc_auc([expected_row[3] for expected_row in expected_rows], labels)
            - 0.03
        )


def test_recommendations_are_complete_exclude_purchased_and_beat_popularity_baseline(
    spark, data_dir
):
    train, holdout = purchases(data_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_customer = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, data_dir).collect()):
        recs_by_customer[row.customer_id].append(row)
    assert recs_by_customer.keys() <= train.keys()

    hits = baseline_hits = 0
    for customer, purchased in train.items():
        products, scores = {row.product_id for row in recs_by_customer[customer]}, [
            row.score for row in recs_by_customer[customer]
        ]
        expected_count = min(10, len(buyer_counts) - len(purchased))
        assert [row.position for row in recs_by_customer[customer]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(products - purchased) == expected_count
            and products <= buyer_counts.keys()
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += len(products & holdout[customer])
        baseline_recs = [
            product
            for product in best_sellers[: 10 + len(purchased)]
            if product not in purchased
        ]
        baseline_hits += len(holdout[customer].intersection(baseline_recs[:10]))
    if len(train) >= 1000:
        assert hits > baseline_hits


def test_recommendations_match_brute_force_scoring(
    spark, data_root, tmp_path, split_hot_keys
):
    data_dir = str(data_root / "sf0.001")
    actual = collect_rows(
        queries.product_recommendations(spark, data_dir, str(tmp_path))
    )
    model_rows = (
        spark.read.parquet(str(tmp_path / "recommendation_model"))
        .filter("per_purchase > 0")
        .collect()
    )
    expected = []
    for customer, purchased in purchases(data_dir)[0].items():
        category_counts = Counter(
            row.shelf for row in model_rows if row.product_id in purchased
        )
        scores = {
            row.product_id: category_counts[row.shelf] * row.per_purchase + row.base
            for row in model_rows
        }
        top_products = sorted(
            scores.keys() - purchased, key=lambda product: (-scores[product], product)
        )[:10]
        expected += [
            (customer, position, product, scores[product])
            for position, product in enumerate(top_products, start=1)
        ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("customers", [100, 400])
def test_recommendation_partition_size_stays_bounded_as_customer_count_grows(
    spark, tmp_path, settings, split_hot_keys, customers
):
    purchases_df = spark.range(2 * customers).selectExpr(
        "id div 2 AS customer_id",
        "id % 31 AS product_id",
        "string(id % 31 % 3) AS category",
    )
    model_path = str(tmp_path / "model")
    recommendations.fit(purchases_df, model_path)
    with settings({TASK_ROWS_CONF: 200}):
        rows = collect_rows(
            recommendations.recommend_products(purchases_df, model_path).withColumn(
                "task", spark_partition_id()
            )
        )
    assert len(rows) == 10 * customers
    assert max(Counter(row[-1] for row in rows).values()) <= 200
    assert_same_rows(
        [row[:-1] for row in rows],
        collect_rows(recommendations.recommend_products(purchases_df, model_path)),
    )


def test_demand_forecast_beats_trailing_four_week_mean(spark, data_dir):
    demand = Counter(dict(run_sql(data_dir, DEMAND_SQL).fetchall()))
    categories = {category for category, day in demand if day < date(2025, 5, 21)}
    baseline_days, forecast_days = (
        pd.date_range(start, periods=28).date for start in ("2025-04-23", "2025-05-21")
    )
    rows = collect_rows(queries.category_demand_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(c, day, demand[c, day]) for c in categories for day in forecast_days],
    )

    actual = np.array([row[2] for row in rows])
    forecast = np.array([row[3] for row in rows])
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if actual.sum() >= 2000:
        baseline = np.array(
            [np.mean([demand[row[0], day] for day in baseline_days]) for row in rows]
        )
        assert ((forecast - actual) ** 2).sum() <= 0.8 * (
            (baseline - actual) ** 2
        ).sum()


def test_statement_time_model_explains_most_of_the_variance(spark, data_dir):
    rows = collect_rows(queries.statement_time_model(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows], run_sql(data_dir, LATER_EXECUTIONS_SQL).fetchall()
    )
    actual, predicted = np.log1p(np.array([row[1:] for row in rows], dtype=float)).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if len(rows) >= 1000:
        assert ((predicted - actual) ** 2).mean() <= 0.3 * actual.var()


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (queries.repeat_purchase_model, "2025-03-20", "reordered"),
        (queries.product_recommendations, "2025-03-20", ""),
        (queries.category_demand_forecast, "2025-05-21", "actual_orders"),
        (queries.statement_time_model, "2025-06-11", "exec_ms"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, data_root, tmp_path, query, cutoff, outcome
):
    data_dir = str(data_root / "sf0.001")
    tables = {
        table: read_table(spark, data_dir, table)
        for table in (ORDERS, ORDER_ITEMS, PRODUCTS, QUERY_LOG)
    }
    tables[ORDERS] = tables[ORDERS].filter(col("order_date") < cutoff)
    inflated_exec_ms = when(col("started_at") >= cutoff, 100).otherwise(1) * col(
        "exec_ms"
    )
    tables[QUERY_LOG] = tables[QUERY_LOG].withColumn("exec_ms", inflated_exec_ms)
    for table, df in tables.items():
        write_table(df, str(tmp_path), table)
    assert_same_rows(
        *(
            collect_rows(query(spark, input_dir).drop(outcome))
            for input_dir in (str(tmp_path), data_dir)
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_segments,
        queries.repeat_purchase_model,
        queries.product_recommendations,
        queries.category_demand_forecast,
        queries.statement_time_model,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
