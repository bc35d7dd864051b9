"""Check that the reports' physical plans have the properties they need to scale."""

import re

import pytest

from tests.support import create_df
from tillworks.health.queries import table_bloat
from tillworks.operators import skew
from tillworks.plans.queries import sql_repeat_customer_activity
from tillworks.reports import queries as reports
from tillworks.reports.sales import category_sales_rollup
from tillworks.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def max_output_rows(node) -> int:
    """Return the largest output row count of this executed plan node or any of its descendants."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return max_output_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return max_output_rows(node.plan())
    row_metric = node.metrics().get("numOutputRows")
    children = node.children()
    child_maxima = (
        max_output_rows(children.apply(index)) for index in range(children.size())
    )
    return max(
        [row_metric.get().value() if row_metric.isDefined() else 0, *child_maxima]
    )


def test_customer_report_pushes_down_filters_and_prunes_columns(
    spark, shop_dir, capsys
):
    plan = explain_plan(reports.customer_report(spark, shop_dir), capsys)
    assert (
        "EqualTo(status,completed)" in plan
        and "GreaterThan(order_date,2025-03-20T00:00)" in plan
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "customer_id:bigint,customer_name:string",
        "customer_id:bigint,order_date:timestamp_ntz,status:string,total_amount:decimal(10,2)",
    ]


@pytest.mark.parametrize(
    "query",
    [
        reports.customer_summary,
        reports.customer_lifetime_value,
        reports.recent_repeat_customers,
    ],
    ids=lambda query: query.__name__,
)
def test_customer_metrics_scan_orders_once(spark, shop_dir, capsys, query):
    assert (
        len(
            re.findall(
                r"Location: .*shop_orders", explain_plan(query(spark, shop_dir), capsys)
            )
        )
        == 1
    )


def test_global_customer_ranking_avoids_single_partition(spark, shop_dir, capsys):
    plan = explain_plan(reports.customer_spend_ranking(spark, shop_dir), capsys)
    assert "SinglePartition" not in plan and "hashpartitioning(_slice" in plan


def test_recent_sales_push_down_order_id_lower_bound(spark, shop_dir, capsys):
    assert "GreaterThanOrEqual(order_id," in explain_plan(
        reports.top_products(spark, shop_dir), capsys
    )


def test_top_n_reports_apply_limit_before_shuffle(spark, shop_dir, capsys):
    assert "TakeOrderedAndProject" in explain_plan(
        reports.top_products(spark, shop_dir), capsys
    )
    assert "row_number(), 3, Partial" in explain_plan(
        reports.top_products_per_category(spark, shop_dir), capsys
    )


def test_table_bloat_scans_change_log_once(spark, shop_dir, capsys):
    assert (
        len(
            re.findall(
                r"Location: .*row_changes",
                explain_plan(table_bloat(spark, shop_dir), capsys),
            )
        )
        == 1
    )


def test_order_analysis_detects_hot_keys_once(
    spark, shop_dir, split_hot_keys, monkeypatch
):
    calls = []
    original_slice_count = skew._slice_count
    monkeypatch.setattr(
        skew,
        "_slice_count",
        lambda *args, **kwargs: calls.append(1)
        or original_slice_count(*args, **kwargs),
    )
    reports.order_analysis(spark, shop_dir)
    assert len(calls) == 1


def test_order_view_prunes_unused_windows_and_joins(spark, shop_dir, capsys):
    plan = explain_plan(sql_repeat_customer_activity(spark, shop_dir), capsys)
    assert "Window" not in plan and "shop_order_items" not in plan


def test_order_patterns_plan_has_no_expand(spark, shop_dir, capsys):
    assert "Expand" not in explain_plan(
        reports.customer_order_patterns(spark, shop_dir), capsys
    )


def test_rollup_does_not_duplicate_orders_per_grouping_level(spark):
    products = create_df(spark, PRODUCTS, [(1, "Kite", "Toys")])
    order_items = create_df(
        spark, ORDER_ITEMS, [(i, i, 1, 1, "2.00", "0") for i in range(200)]
    )
    orders = create_df(
        spark, ORDERS, [(i, i, "2024-03-01 10:00:00", "completed") for i in range(200)]
    )
    rollup_df = category_sales_rollup(products, order_items, orders)
    assert [(row.order_count, row.unique_customers) for row in rollup_df.collect()] == [
        (200, 200)
    ] * 3
    assert max_output_rows(rollup_df._jdf.queryExecution().executedPlan()) == 200
