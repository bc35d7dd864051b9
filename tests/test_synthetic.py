"""Test that generated tables have the expected values and distributions and are deterministic."""

import json
import math
from datetime import date

import pandas as pd
import pytest

from tests.support import parse_datetime, collect_rows
from tillworks.backoffice.customers import campaign_groups
from tillworks.sources.schemas import (
    AUDIT_LOG,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from tillworks.sources.tables import read_table
from tillworks.synthetic import generators, queries

ROWS = 40_000
RUN_DATE = date(2024, 3, 1)


def assert_shares(values: pd.Series, expected: dict) -> None:
    assert values.value_counts(normalize=True).to_dict() == pytest.approx(
        expected, abs=2 / math.sqrt(len(values))
    )


def assert_uniform(values: pd.Series, low: float, high: float) -> None:
    assert low <= values.min() and values.max() <= high
    buckets = (
        ((values.astype(float) - low) / (high - low) * 4).clip(upper=3).astype(int)
    )
    assert_shares(buckets, dict.fromkeys(range(4), 0.25))


def test_customers(spark):
    customers = (
        generators.generate_customers(spark, ROWS, run_date=RUN_DATE)
        .toPandas()
        .set_index("customer_id")
    )
    non_random_columns = [
        "customer_name",
        "email",
        "phone",
        "address",
        "country",
        "created_at",
    ]
    expected = [
        "Customer 7",
        "customer7@example.com",
        "555-0007",
        "7 Main Street",
        "USA",
        parse_datetime("2024-03-01"),
    ]
    assert list(customers.loc[7, non_random_columns]) == expected
    assert customers.phone[12345] == "555-1234"
    assert customers.zip_code.str.fullmatch(r"\d{5}").all()
    assert_uniform(customers.zip_code.astype(int), 0, 99_999)
    expected_joint_shares = {
        city + state: city_share * state_share
        for city, city_share in generators.CITY_WEIGHTS.items()
        for state, state_share in generators.STATE_WEIGHTS.items()
    }
    assert_shares(customers.city + customers.state, expected_joint_shares)


def test_products(spark):
    products = generators.generate_products(spark, ROWS).toPandas()
    assert_shares(products.category, generators.CATEGORY_WEIGHTS)
    assert_uniform(products.price, 10, 510)
    assert_uniform(products.stock_quantity, 0, 1000)
    assert products.description.isna().all()


def test_skus_are_not_truncated(spark):
    products = generators.generate_products(spark, 1_000_001).filter(
        "product_id IN (42, 1000001)"
    )
    assert collect_rows(products, "sku") == [("SKU-000042",), ("SKU-1000001",)]


def test_orders(spark):
    orders = generators.generate_orders(
        spark, ROWS, customers=3, run_date=RUN_DATE
    ).toPandas()
    assert_shares(orders.customer_id, {1: 0.25, 2: 0.5, 3: 0.25})
    assert_shares(orders.status, generators.STATUS_WEIGHTS)
    assert_shares(orders.payment_method, generators.PAYMENT_METHOD_WEIGHTS)
    assert_shares(orders.shipping_method, generators.SHIPPING_METHOD_WEIGHTS)
    assert_uniform(orders.total_amount, 10, 1010)
    assert set(orders.order_date) == set(pd.date_range(end=RUN_DATE, periods=366))


def test_order_items(spark):
    order_items = generators.generate_order_items(
        spark, ROWS, orders=2**40, products=1
    ).toPandas()
    assert_shares(
        order_items.quantity, {1: 0.1, 2: 0.2, 3: 0.2, 4: 0.2, 5: 0.2, 6: 0.1}
    )
    assert_uniform(order_items.order_id, 1, 2**40)
    assert_uniform(order_items.unit_price, 10, 510)
    assert set(order_items.product_id) == {1} and set(order_items.discount) == {0}


def test_audit_log(spark):
    entries = (
        generators.generate_audit_log(spark, ROWS).toPandas().set_index("audit_id")
    )
    assert_shares(entries.table_name, generators.AUDIT_TABLE_WEIGHTS)
    assert_shares(entries.operation, generators.AUDIT_OPERATION_WEIGHTS)
    assert json.loads(entries.old_data[9]) == {"id": 9}
    assert json.loads(entries.new_data[9]) == {"id": 9, "modified": True}


def test_rows_depend_on_seed_not_partitioning(spark, monkeypatch):
    def generate_rows(seed):
        return collect_rows(
            generators.generate_orders(spark, 500, seed=seed, run_date=RUN_DATE)
        )

    baseline_rows = generate_rows(1)
    monkeypatch.setattr(generators, "ROWS_PER_TASK", 7)
    assert generate_rows(1) == baseline_rows != generate_rows(2)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.generate_customers, CUSTOMERS),
        (queries.generate_products, PRODUCTS),
        (queries.generate_orders, ORDERS),
        (queries.generate_order_items, ORDER_ITEMS),
        (queries.generate_audit_log, AUDIT_LOG),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_generated_table_matches_source_schema_and_row_count(
    spark, shop_dir, empty_dir, query, table
):
    source = read_table(spark, shop_dir, table)
    generated = query(spark, shop_dir)
    assert generated.dtypes == source.dtypes
    assert [row[0] for row in collect_rows(generated, table.key)] == list(
        range(1, source.count() + 1)
    )
    assert query(spark, empty_dir).isEmpty()


def test_campaign_groups_match_requested_control_share(spark, shop_dir):
    groups = campaign_groups(spark, shop_dir, control_share=0.3).toPandas()
    assert_shares(groups.campaign_group, {"control": 0.3, "treated": 0.7})
    assert groups.equals(campaign_groups(spark, shop_dir, control_share=0.3).toPandas())
