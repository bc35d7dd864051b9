"""Tests for back-office queries with custom business rules, using hand-computed values as of 2025-06-18."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, parse_datetime, collect_rows, write_data_dir
from tillworks.backoffice import customers, orders, products, upkeep
from tillworks.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

MISSING = object()

# Each entry is ((query, table, input columns, output column), cases). A case lists the input values, then the expected value.
PER_ROW_CASES = [
    (
        (customers.five_digit_zip_codes, CUSTOMERS, "zip_code", "zip_code"),
        [
            ("2134-1234", "02134"),
            ("90210-1234", "90210"),
            (" 501 ", "00501"),
            ("", None),
            ("n/a", None),
            ("123456", None),
        ],
    ),
    (
        (customers.phone_check_digits, CUSTOMERS, "phone", "last_digits"),
        [("+1 (555) 010-12 34", "1234"), ("12", "12"), (None, None)],
    ),
    (
        (
            customers.postal_labels,
            CUSTOMERS,
            "customer_name address city state zip_code",
            "label",
        ),
        [
            ("Ada", "1 Elm St", "Troy", "NY", "12180", "Ada, 1 Elm St, Troy, NY 12180"),
            ("Bo", None, "Troy", "NY", "1", None),
        ],
    ),
    (
        (customers.account_ages, CUSTOMERS, "created_at", "years"),
        [
            ("2023-06-18 00:00:00", 2),
            ("2023-06-18 00:00:01", 1),
            ("2025-06-19", MISSING),
            (None, MISSING),
        ],
    ),
    (
        (customers.suspected_copies, CUSTOMERS, "customer_name", "customer_name"),
        [
            ("Ada_dup", "Ada_dup"),
            ("holdup", "holdup"),
            ("dup", MISSING),
            ("Ada_DUP", MISSING),
        ],
    ),
    (
        (orders.recent_orders, ORDERS, "order_date", "order_id"),
        [
            ("2025-06-11 00:00:01", 0),
            ("2030-01-01", 1),
            ("2025-06-11 00:00:00", MISSING),
        ],
    ),
    (
        (orders.stuck_orders, ORDERS, "order_date status total_amount", "order_id"),
        [
            ("2025-06-04", "pending", 1, 0),
            ("2025-06-04 00:00:01", "pending", 1, MISSING),
            ("2025-01-01", "pending", 0, MISSING),
        ],
    ),
    (
        (orders.future_dated_orders, ORDERS, "order_date", "days_ahead"),
        [
            ("2025-06-18 23:59:59", MISSING),
            ("2025-06-19", 1),
            ("2026-06-18 12:00:00", 365),
        ],
    ),
    (
        (orders.order_size_bands, ORDERS, "total_amount", "band"),
        [
            ("-0.01", "refund"),
            (0, "small"),
            (100, "small"),
            ("100.01", "medium"),
            ("500.01", "large"),
            (None, "unpriced"),
        ],
    ),
    (
        (orders.return_deadlines, ORDERS, "order_date status", "return_by"),
        [
            ("2025-02-07 02:30:00", "completed", parse_datetime("2025-03-09 02:30:00")),
            ("2025-02-07", "shipped", MISSING),
        ],
    ),
    (
        (
            orders.order_last_activity,
            ORDERS,
            "order_date created_at updated_at",
            "last_activity",
        ),
        [
            ("2025-01-03", "2025-01-02", None, parse_datetime("2025-01-03")),
            (None, None, None, None),
        ],
    ),
    (
        (
            orders.invoice_addresses,
            ORDERS,
            "billing_address shipping_address",
            "invoice_address",
        ),
        [("bill", "ship", "bill"), (None, "ship", "ship")],
    ),
    (
        (orders.invoice_numbers, ORDERS, "status", "invoice_number"),
        [("completed", 1), ("cancelled", MISSING), ("completed", 2)],
    ),
    (
        (orders.order_images, ORDERS, "order_date", "image"),
        [
            (
                None,
                '{"id":0,"customer_id":null,"order_date":null,"status":null,"total_amount":null}',
            )
        ],
    ),
    (
        (products.premium_products, PRODUCTS, "category price", "price"),
        [("a", 1, MISSING), ("a", 2, MISSING), ("a", 3, 3), ("b", 9, MISSING)],
    ),
    (
        (products.cash_prices, PRODUCTS, "price", "cash_price"),
        [("0.50", 0), ("1.50", 2), ("2.50", 2), ("2.51", 3)],
    ),
    (
        (products.price_tags, PRODUCTS, "price", "tag"),
        [(100, "$107.25"), (2, "$2.15"), (0, "$0.00")],
    ),
    (
        (
            products.line_values,
            ORDER_ITEMS,
            "quantity unit_price discount",
            "line_value",
        ),
        [(3, "0.99", "12.5", Decimal("2.59875")), (-1, 5, 0, -5)],
    ),
    (
        (
            products.net_unit_prices,
            ORDER_ITEMS,
            "unit_price discount",
            "net_unit_price",
        ),
        [("0.05", 50, Decimal("0.03")), ("-0.05", 50, Decimal("-0.03"))],
    ),
    (
        (upkeep.normalize_order_statuses, ORDERS, "status", "updated_at"),
        [
            ("Completed ", parse_datetime("2025-06-18")),
            ("completed", None),
            (None, None),
        ],
    ),
    (
        (upkeep.purge_void_lines, ORDER_ITEMS, "quantity discount", "quantity"),
        [(0, None, MISSING), (1, "100.01", MISSING), (2, 100, 2), (3, None, 3)],
    ),
]

SHOP_DATA = {
    CUSTOMERS: [
        (1, "Ada", "ada@example.org"),
        (2, "Bo", "bo@example.org"),
        (3, "Cy", "cy@example.org"),
    ],
    ORDERS: [
        (1, 1, "2024-06-15 08:00:00", "cancelled", 10),
        (2, 1, "2024-06-15 20:00:00", "completed", 20),
        (3, 2, "2024-06-18 00:00:01", "pending", 5),
        (4, 7, None, "pending", None),
    ],
    PRODUCTS: [
        (1, "Pen", "office", 2, 10),
        (2, "Ink", "office", 5, 0),
        (3, "Pad", "office", 1, None),
    ],
    ORDER_ITEMS: [
        (1, 2, 1, 3, 2, 50),
        (2, 2, 1, -1, 2, 0),
        (3, 3, 9, 1, 4, 0),
        (4, 3, 9, 1, 6, 0),
    ],
}

FULL_RESULT_CASES = [
    (customers.lapsed_customers, "customer_id total_spent", [(1, 30)]),
    (customers.same_day_reorderers, "customer_id", [(1,)]),
    (orders.days_without_orders, "day", [(date(2024, 6, 16),), (date(2024, 6, 17),)]),
    (
        orders.weekly_revenue,
        "week revenue",
        [
            (parse_datetime("2024-06-10"), 30),
            (parse_datetime("2024-06-17"), 5),
            (None, None),
        ],
    ),
    (products.stock_gauges, "gauge", [("######..............",)]),
    (
        products.discounts_given,
        "product_id gross_sales discounts",
        [(1, 4, 3), (9, 10, 0)],
    ),
    (products.returned_products, "product_id", [(1,)]),
    (
        products.product_sales,
        "product_id line_count units",
        [(1, 2, 2), (2, 0, None), (3, 0, None)],
    ),
    (
        upkeep.add_missing_products,
        "product_id price stock_quantity",
        [(1, 2, 10), (2, 5, 0), (3, 1, None), (9, 6, 0)],
    ),
    (
        upkeep.add_missing_customers,
        "customer_id country",
        [(1, None), (2, None), (3, None), (7, "USA")],
    ),
    (
        upkeep.reopen_cancelled_orders,
        "order_id total_amount",
        [(1, 10), (2, 20), (3, 5), (4, None), (5, 10)],
    ),
    (upkeep.stock_valuation, "units stock_value", [(10, 20)]),
]


@pytest.mark.parametrize(
    "subject, cases",
    PER_ROW_CASES,
    ids=[subject[0].__name__ for subject, _ in PER_ROW_CASES],
)
def test_query_returns_expected_value_per_row(spark, tmp_path, subject, cases):
    query, table, input_columns, output_column = subject
    rows = [
        {table.key: row_id, **dict(zip(input_columns.split(), case))}
        for row_id, case in enumerate(cases)
    ]
    actual = collect_rows(
        query(spark, write_data_dir(tmp_path, {table: rows})), table.key, output_column
    )
    assert dict(actual) == {
        row_id: case[-1] for row_id, case in enumerate(cases) if case[-1] is not MISSING
    }


@pytest.mark.parametrize(
    "query, columns, expected",
    FULL_RESULT_CASES,
    ids=[case[0].__name__ for case in FULL_RESULT_CASES],
)
def test_query_returns_expected_rows(spark, tmp_path, query, columns, expected):
    assert_same_rows(
        collect_rows(
            query(spark, write_data_dir(tmp_path, SHOP_DATA)), *columns.split()
        ),
        expected,
    )
