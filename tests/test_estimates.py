"""Tests that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import groupby

import pytest

from tests.support import collect_rows, run_sql, write_data_dir
from tillworks.health.queries import approx_hot_rows, approx_statement_percentiles
from tillworks.plain_sql import get_reference_sql
from tillworks.quality.queries import (
    approx_amount_histograms,
    approx_column_profile,
    column_profile,
)
from tillworks.reports.queries import approx_category_reach
from tillworks.sources.schemas import ROW_CHANGES

AMOUNTS_SQL = """
    SELECT name, list(amount ORDER BY amount)
    FROM (
        SELECT 'price' AS name, price AS amount FROM shop_products
        UNION ALL SELECT 'total_amount', total_amount FROM shop_orders
        UNION ALL SELECT 'unit_price', unit_price FROM shop_order_items
    )
    WHERE amount IS NOT NULL
    GROUP BY name
"""

RUN_TIMES_SQL = """
    SELECT query_text, list(exec_ms ORDER BY exec_ms)
    FROM (SELECT DISTINCT * FROM query_log WHERE query_text IS NOT NULL AND exec_ms IS NOT NULL)
    GROUP BY query_text
"""

UPDATE_COUNTS_SQL = """
    SELECT (schemaname, tablename, row_key), count(DISTINCT seq)
    FROM row_changes
    WHERE operation = 'UPDATE' AND row_key IS NOT NULL
    GROUP BY ALL
"""

CUSTOMER_REACH_SQL = """
    WITH sold AS (
        SELECT category, date_trunc('month', order_date)::TIMESTAMP AS month, customer_id
        FROM shop_order_items JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)
        WHERE order_date IS NOT NULL
    )
    SELECT cell.category, cell.month, count(*) FILTER (sold.month = cell.month),
           count(DISTINCT customer_id) FILTER (sold.month = cell.month), count(DISTINCT customer_id)
    FROM (SELECT DISTINCT category, month FROM sold) cell
    JOIN sold ON sold.category IS NOT DISTINCT FROM cell.category
             AND sold.month BETWEEN cell.month - INTERVAL 11 MONTH AND cell.month
    GROUP BY cell.category, cell.month
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir):
    return {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 3) and (estimate > 0) == (
        exact > 0
    )


def is_quantile(value, sorted_values: list, quantile: float, tolerance: float) -> bool:
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    return (
        lower_rank < upper_rank
        and lower_rank / len(sorted_values) - tolerance
        <= quantile
        <= upper_rank / len(sorted_values) + tolerance
    )


def test_column_profile(spark, data_dir):
    exact = {
        row[:2]: row[2:5]
        for row in run_sql(data_dir, get_reference_sql(column_profile)).fetchall()
    }
    estimated = {
        row[:2]: row[2:] for row in collect_rows(approx_column_profile(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for column, (row_count, null_count, distinct_count) in estimated.items():
        assert (row_count, null_count) == exact[column][:2]
        assert (
            is_close_count(distinct_count, exact[column][2])
            and distinct_count <= row_count - null_count
        )


def test_amount_histograms(spark, data_dir):
    amounts = dict(run_sql(data_dir, AMOUNTS_SQL).fetchall())
    rows = sorted(approx_amount_histograms(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (name, k, len(amounts[name])) for name in sorted(amounts) for k in range(101)
    ]
    for name, group in groupby(rows, lambda row: row.column_name):
        bounds = [row.bound for row in group]
        assert bounds == sorted(bounds) and (bounds[0], bounds[-1]) == (
            amounts[name][0],
            amounts[name][-1],
        )
        assert all(
            is_quantile(bound, amounts[name], k / 100, 0.002)
            for k, bound in enumerate(bounds)
        )


def test_statement_percentiles(spark, data_dir):
    run_times = dict(run_sql(data_dir, RUN_TIMES_SQL).fetchall())
    rows = collect_rows(approx_statement_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (query_text, len(times)) for query_text, times in run_times.items()
    )
    for query_text, _, *estimates in rows:
        assert all(
            is_quantile(value, run_times[query_text], q, 0.005)
            for value, q in zip(estimates, (0.5, 0.95, 0.99))
        )


def test_category_reach(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in run_sql(data_dir, CUSTOMER_REACH_SQL).fetchall()
    }
    estimated = {
        row[:2]: row[2:] for row in collect_rows(approx_category_reach(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for group_key, (
        item_count,
        monthly_reach,
        trailing_year_reach,
    ) in estimated.items():
        assert item_count == exact[group_key][0]
        assert is_close_count(monthly_reach, exact[group_key][1]) and is_close_count(
            trailing_year_reach, exact[group_key][2]
        )


def assert_hot_rows(spark, data_dir):
    exact = dict(run_sql(data_dir, UPDATE_COUNTS_SQL).fetchall())
    total_updates = sum(exact.values())
    estimated = {
        row[:3]: row[3] for row in collect_rows(approx_hot_rows(spark, data_dir))
    }
    assert {
        key
        for key, update_count in exact.items()
        if update_count >= 0.002 * total_updates
    } <= estimated.keys()
    assert all(
        exact[key] >= 0.001 * total_updates >= abs(estimate - exact[key])
        for key, estimate in estimated.items()
    )


def test_hot_rows(spark, data_dir):
    assert_hot_rows(spark, data_dir)


@pytest.mark.parametrize(("rows", "copies"), [(60_000, 30_000), (2000, 100_000)])
def test_hot_rows_at_threshold_are_detected_despite_duplicate_events_for_cold_row(
    spark, tmp_path, rows, copies
):
    hot_threshold = rows // 500
    keys = [
        seq // hot_threshold if seq < 100 * hot_threshold else seq
        for seq in range(rows)
    ]
    updates = [
        (seq, "2025-06-01", "public", "orders", key, "UPDATE")
        for seq, key in enumerate(keys)
    ]
    assert_hot_rows(
        spark, write_data_dir(tmp_path, {ROW_CHANGES: updates + updates[-1:] * copies})
    )
