"""Test the core reports against hand-computed results for twelve orders."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, parse_datetime, create_df, collect_rows
from tillworks.operators.skew import TASK_ROWS_CONF
from tillworks.reports import customers as customer_reports
from tillworks.reports.orders import above_average_orders, order_analysis
from tillworks.reports.products import top_products
from tillworks.reports.sales import (
    category_sales_rollup,
    daily_revenue_trend,
    monthly_revenue,
)
from tillworks.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

RUN_DATE = date(2024, 3, 31)


@pytest.fixture(scope="module")
def customers(spark):
    return create_df(
        spark, CUSTOMERS, enumerate(["Ada", "Ada", "Bo", "Cy", "Di"], start=1)
    )


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (1, 1, "2020-02-29", "completed", "600.00"),
        (2, 1, "2023-12-31", "completed", "700.00"),
        (3, 1, "2024-01-01", "completed", "800.00"),
        (4, 1, "2024-03-10", "completed", "900.00"),
        (5, 1, "2024-03-10", "completed", "501.00"),
        (6, 1, "2024-03-11", "shipped", "500.01"),
        (7, 2, "2024-03-01", "completed", "500.00"),
        (8, 4, "2024-03-20", "completed", None),
        (9, 5, "2020-02-29", "pending", "10.00"),
        (10, 5, "2023-02-28", "completed", "30.00"),
        (11, 5, None, "completed", "20.00"),
        (12, 99, "2024-03-15", "completed", "40.00"),
    ]
    return create_df(spark, ORDERS, rows)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (1, 4, 1, 2),
        (2, 4, 2, 1),
        (3, 5, 1, 3),
        (4, 7, 2, 9),
        (5, 12, 2, 4),
        (6, 77, 1, 6),
        (7, 8, 9, 8),
    ]
    return create_df(spark, ORDER_ITEMS, rows)


def test_orders_per_customer_groups_by_name(customers, orders):
    counts_df = customer_reports.orders_per_customer(customers, orders)
    assert dict(collect_rows(counts_df)) == {"Ada": 7, "Bo": 0, "Cy": 1, "Di": 3}
    assert collect_rows(
        customer_reports.orders_per_customer_preview(customers, orders, limit=2)
    ) == [("Ada", 7), ("Bo", 0)]


def test_monthly_revenue_excludes_order_at_cutoff(orders):
    assert collect_rows(monthly_revenue(orders, run_date=RUN_DATE)) == [
        (parse_datetime("2024-03-01"), 6, Decimal("2441.01"))
    ]


def test_big_spender_thresholds_are_exclusive(customers, orders):
    assert collect_rows(customer_reports.frequent_big_spenders(customers, orders)) == [
        ("Ada",)
    ]
    assert (
        collect_rows(
            customer_reports.frequent_big_spenders(customers, orders, orders_over=6)
        )
        == []
    )


def test_top_products_break_ties_by_id_and_skip_unknown_products(spark, orders, lines):
    products = create_df(
        spark, PRODUCTS, [(1, "Rope", "Climbing"), (2, "Rope", "Camping"), (3, "Tent")]
    )
    ranked_df = top_products(products, lines, orders, run_date=RUN_DATE)
    assert collect_rows(ranked_df) == [
        ("Rope", "Climbing", 1, 5),
        ("Rope", "Camping", 2, 5),
    ]


def test_above_average_orders_excludes_order_equal_to_mean(orders):
    assert sorted(row.order_id for row in above_average_orders(orders).collect()) == [
        2,
        3,
        4,
        10,
    ]


def test_customer_report_sorts_null_spend_first(customers, orders):
    assert_same_rows(
        collect_rows(
            customer_reports.customer_report(customers, orders, run_date=RUN_DATE)
        ),
        [
            ("Cy", 1, None, None, parse_datetime("2024-03-20")),
            ("Ada", 3, Decimal("1901.00"), 1901 / 3, parse_datetime("2024-03-10")),
        ],
        ordered=True,
    )


def test_repeat_customers_report_lifetime_totals_by_id_not_name(customers, orders):
    repeat_customers_df = customer_reports.recent_repeat_customers(
        customers, orders, run_date=RUN_DATE
    )
    assert collect_rows(repeat_customers_df) == [("Ada", 6, Decimal("4001.01"))]


def test_order_analysis_counts_strictly_earlier_orders_of_any_status(
    customers, orders, lines
):
    assert_same_rows(
        collect_rows(
            order_analysis(orders, lines, customers).drop("customer_id", "total_amount")
        ),
        [
            (1, 0, None, "Ada", 0),
            (2, 0, None, "Ada", 1),
            (3, 0, None, "Ada", 2),
            (4, 2, 3, "Ada", 3),
            (5, 1, 3, "Ada", 3),
            (7, 1, 9, "Ada", 0),
            (8, 1, 8, "Cy", 0),
            (10, 0, None, "Di", 1),
            (11, 0, None, "Di", 0),
            (12, 1, 4, None, 0),
        ],
    )


def test_lifetime_value(customers, orders):
    lifetime_values = dict(
        collect_rows(customer_reports.customer_lifetime_value(customers, orders))
    )
    assert lifetime_values == pytest.approx({1: 6001.515, 2: 1500, 3: 0, 4: 0, 5: 120})


def test_order_patterns(customers, orders):
    patterns_df = customer_reports.customer_order_patterns(customers, orders).orderBy(
        "customer_id"
    )
    assert collect_rows(
        patterns_df,
        "active_months",
        "active_weeks",
        "total_orders",
        "order_value_stddev",
    ) == [
        (4, 5, 6, pytest.approx(163.0935)),
        (1, 1, 1, None),
        (0, 0, 0, None),
        (1, 1, 1, None),
        (2, 2, 3, pytest.approx(10)),
    ]


def test_trailing_window_spans_requested_days(orders):
    trend_df = (
        daily_revenue_trend(orders, days=5)
        .filter("day BETWEEN '2024-03-14' AND '2024-03-16'")
        .orderBy("day")
    )
    assert collect_rows(trend_df, "orders", "revenue_5d", "customers_5d") == [
        (0, Decimal("1901.01"), 1),
        (1, Decimal("540.01"), 2),
        (0, Decimal("40.00"), 1),
    ]


def test_rollup_counts_distinct_orders_and_customers_per_level(
    spark, settings, split_hot_keys
):
    march = parse_datetime("2024-03-01")
    april = parse_datetime("2024-04-01")
    products = create_df(
        spark, PRODUCTS, [(1, "Kite", "Toys"), (2, "Ball", "Toys"), (3, "Box", None)]
    )
    order_rows = [
        (1, 7, march),
        (2, 7, march),
        (3, 7, april),
        (4, 8, None),
        (5, None, april),
    ]
    orders = create_df(spark, ORDERS, [(*row, "completed") for row in order_rows])
    order_product_pairs = [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (3, 2),
        (4, 1),
        (4, 3),
        (5, 3),
    ]
    order_items = create_df(
        spark,
        ORDER_ITEMS,
        [
            (item_id, *pair, 1, "0.01", "50")
            for item_id, pair in enumerate(order_product_pairs)
        ],
    )
    with settings({TASK_ROWS_CONF: 2}):
        rollup_df = category_sales_rollup(products, order_items, orders)
    expected = [
        ("total", None, None, 8, Decimal("0.04"), 5, 2),
        ("category", "Toys", None, 5, Decimal("0.03"), 4, 2),
        ("category", None, None, 3, Decimal("0.02"), 3, 2),
        ("month", "Toys", march, 3, Decimal("0.02"), 2, 1),
        ("month", "Toys", april, 1, Decimal("0.01"), 1, 1),
        ("month", "Toys", None, 1, Decimal("0.01"), 1, 1),
        ("month", None, march, 1, Decimal("0.01"), 1, 1),
        ("month", None, april, 1, Decimal("0.01"), 1, 0),
        ("month", None, None, 1, Decimal("0.01"), 1, 1),
    ]
    assert_same_rows(collect_rows(rollup_df), expected)
