"""A small edge-case shop dataset in which nearly every row is a boundary value, a tie or a malformed record.

All names, addresses and malformed payloads are synthetic.
"""

import json

from tillworks.sources import schemas

LARGE_ID = 2**62 + 1
MAX_LENGTH_NAME = "🎒" * 255

CUSTOMERS = [
    (
        1,
        "Guest",
        "guest@shop.example",
        "000-0000",
        None,
        None,
        None,
        None,
        None,
        "2020-01-01 00:00:00.750",
    ),
    (
        2,
        "Ada",
        "ada@shop.example",
        "555-0102",
        "1 Elm Row",
        "Ashby",
        "CO",
        "00001",
        "USA",
    ),
    (3, "Ada", " ADA@shop.example ", "(555) 0103", ""),
    (4, "ada", "four@shop.example", "5550103"),
    (5, "", "FOUR@shop.example", "none"),
    (6, "René", "É@shop.example", "000-0000"),
    (7, "René", "é@shop.example", "none"),
    (8, "Ada_dup", "dup_ada@shop.example"),
    (9, "Ann\ndup", ""),
    (10, "dup", " "),
    (11, "Ann_DUP", "eleven@shop.example", "555-0111"),
    (12, "Ann_dup ", "e" * 252),
    (13, MAX_LENGTH_NAME, "thirteen@shop.example"),
    (14, "～", "fourteen@shop.example", "5" * 51),
    (LARGE_ID, "🎒dup", "huge@shop.example", "555 0111"),
]

PRODUCTS = [
    (1, "Rope", "Climbing", "10.00", 30, None, "SKU-1"),
    (2, "Rope", "climbing", "0.05", -4, "", None),
    (3, "Tent", None, "99999999.99", None, None, None),
    (4, "Stove", "Climbing", "-0.50", 2**31 - 1, None, ""),
    (5, "Unsold", "Camping", "1.00", 0),
    (6, "Returned", "Climbing", "2.00", 7),
    (7, "Chalk", "Climbing", "3.00", 7),
]

ORDERS = [
    (
        1,
        2,
        "2020-02-29 12:00",
        "completed",
        "600.00",
        "Dock 1",
        None,
        "paypal",
        "express",
        "",
        "2020-02-29",
    ),
    (
        2,
        2,
        "2024-12-31",
        "completed",
        "700.00",
        None,
        None,
        None,
        None,
        "line\nbreak 🎒",
        "2025-01-01",
    ),
    (
        3,
        2,
        "2025-01-01",
        "completed",
        "800.00",
        None,
        None,
        None,
        None,
        None,
        "2025-05-01",
    ),
    (
        4,
        2,
        "2025-03-20",
        "completed",
        "900.00",
        None,
        None,
        None,
        None,
        None,
        "2025-06-01",
    ),
    (
        5,
        2,
        "2025-05-19 00:00:00.000001",
        "completed",
        "500.01",
        None,
        None,
        None,
        None,
        None,
        "2025-04-30",
    ),
    (6, 2, "2025-05-19 00:00:00.000001", "Completed", "501.00"),
    (7, 3, "2025-05-19", "completed", "500.00"),
    (8, 3, "2025-07-30", "completed ", "-20.00"),
    (9, 4, "2020-02-29", "pending", "10.00"),
    (10, 4, "2023-02-28", "completed", "30.00"),
    (11, 4, None, "completed", "20.00"),
    (12, 4, None, None, None),
    (13, 5, "2025-06-01", "completed", None),
    (14, 99, "2025-06-02", "completed", "40.00"),
    (15, 99, "2025-03-09 02:30", "deleted", "0.00"),
    (
        16,
        6,
        "2022-03-09 03:00",
        "pending",
        "5.00",
        "Old",
        "Old",
        None,
        None,
        "DELETED ROW FOR BLOAT",
    ),
    (
        17,
        6,
        "2025-03-09 02:30",
        None,
        "6.00",
        None,
        None,
        None,
        None,
        "deleted row for bloat",
    ),
    (18, 7, "2025-04-01", "completed", "7.00"),
    (
        19,
        7,
        "2025-04-01",
        "cancelled",
        "7.00",
        "Dock 2",
        None,
        "paypal",
        None,
        "changed my mind",
    ),
    (LARGE_ID, LARGE_ID, "2025-06-17 23:59:59", "completed", "99999999.99"),
    *((100 + n, 1, "2025-06-10", "completed", 490 + 2 * n) for n in range(8)),
    *(
        (
            200 + n,
            1,
            f"2025-0{1 + n % 6}-1{n}",
            "shipped" if n % 3 else "completed",
            n * 150 or None,
        )
        for n in range(10)
    ),
    *((300 + n, 1, None, "completed", "1.00") for n in range(5)),
]

ORDER_ITEMS = [
    (1, 5, 1, 2, "10.00", "0"),
    (2, 5, 2, 1, "0.05", "50"),
    (3, 5, 2, 1, "0.05", "50"),
    (4, 6, 1, 3, "10.00", None),
    (5, 6, 2, 1, "0.05", "50"),
    (6, 7, 1, 9, "1.00", "0"),
    (7, 7, 2, 1, "491.00", "0"),
    (8, 8, 6, -1, "0.05", "50"),
    (9, 14, 3, 2**31 - 1, "99999999.99", "33.33"),
    (10, 14, 4, 0, "5.00", "10"),
    (11, 77, 1, 6, "1.00", "0"),
    (12, 77, 88, 6, "1.00", "0"),
    (13, 13, 88, 8, "2.00", "999.99"),
    (14, 13, 1, 1, "2.00", "-5"),
    (15, 11, 88, 1, "20.00", "0"),
    (16, 11, 1, 1, "20.00", None),
    (17, 11, 3, 1, "20.00", None),
    (18, 1, 7, 1, "600.00", "0"),
    (19, 10, 4, 1, "30.00", "0"),
    (20, 9, 2, 1, "10.00", "0"),
    (LARGE_ID, LARGE_ID, 7, 1, "99999999.99", "0"),
    *((100 + n, 100, (1, 1, 4, 7, 6)[n % 5], 1, "3.33", "12.50") for n in range(15)),
    *((200 + n, 200 + n, 1, n, "1.00", "0") for n in range(10)),
]


def order_image(order_id, status="pending", **extra_fields) -> str:
    return json.dumps(
        {"id": order_id, "customer_id": 2, "status": status} | extra_fields
    )


def customer_image(customer_id, **extra_fields) -> str:
    return json.dumps({"id": customer_id, "customer_name": "Ada"} | extra_fields)


FIRST_IMAGE_REFORMATTED = (
    '{"total_amount":1.50,"status":"pending","customer_id":2,"id":500}'
)
UNPARSEABLE_IMAGE = order_image(2, order_date="2025-02-30 00:00:00", total_amount=1e9)
STATUS_STEP_IMAGES = [order_image(9, f"step {n // 2}") for n in range(11)]

AUDIT_LOG = [
    (
        1,
        "orders",
        "INSERT",
        "clerk",
        "2025-03-09 02:30",
        None,
        order_image(500, total_amount=1.5),
    ),
    (
        2,
        "orders",
        "UPDATE",
        "clerk",
        "2025-03-09 01:00",
        FIRST_IMAGE_REFORMATTED,
        order_image(500, notes=None),
    ),
    (
        3,
        "orders",
        "UPDATE",
        "clerk",
        None,
        order_image(500, notes=None),
        order_image(500, None, total_amount=12.345),
    ),
    (
        4,
        "orders",
        "UPDATE",
        None,
        "2025-03-10",
        order_image(500, "lost"),
        '{"id": 500}',
    ),
    (5, "orders", "DELETE", "clerk", "2025-03-10", order_image(1), None),
    (6, "orders", "DELETE", "clerk", "2025-03-10", order_image(1), None),
    (7, "orders", "DELETE", "clerk", "2025-03-10", order_image(2), None),
    (8, "orders", "INSERT", "clerk", "2025-03-10", None, UNPARSEABLE_IMAGE),
    (
        9,
        "orders",
        "INSERT",
        "clerk",
        "2025-03-10",
        None,
        order_image(3, order_date="2025-03-09 02:30:00"),
    ),
    (
        10,
        "orders",
        "INSERT",
        "clerk",
        "2025-03-10",
        None,
        order_image(3, total_amount="7.005"),
    ),
    (
        11,
        "orders",
        "UPDATE",
        "clerk",
        "2025-03-10",
        order_image(4, total_amount=5),
        order_image("4", total_amount="5"),
    ),
    (
        12,
        "orders",
        "update",
        "clerk",
        "2025-03-10",
        order_image(4),
        order_image(4, "shipped"),
    ),
    (13, "orders", "UPDATE", "clerk", "2025-03-10", "[]", order_image(3, "shipped")),
    (
        14,
        "orders",
        "UPDATE",
        "clerk",
        "2025-03-10",
        order_image(5),
        '{"id": 5, "customer_id": 2',
    ),
    (15, "orders", "DELETE", "clerk", "2025-03-11", order_image(600), None),
    (
        16,
        None,
        "UPDATE",
        "clerk",
        "2025-03-11",
        '{"id": 1, "a": 100, "B": 1}',
        '{"a": 1e2, "b": 1, "id": 1.5}',
    ),
    (17, "orders", None, "clerk", "2025-03-11", None, None),
    (
        20,
        "customers",
        "UPDATE",
        "clerk",
        "2025-03-11",
        customer_image(2),
        customer_image(2, city="Ely"),
    ),
    (23, "customers", "DELETE", "clerk", "2025-03-11", customer_image(3), None),
    *(
        (30 + n, "customers", "SELECT", "reader", "2025-03-11", '{"id": 1}', None)
        for n in range(4)
    ),
    *(
        (
            40 + n,
            "orders",
            "UPDATE",
            "job",
            f"2025-04-1{n}",
            STATUS_STEP_IMAGES[n],
            STATUS_STEP_IMAGES[n + 1],
        )
        for n in range(10)
    ),
    (
        24,
        "customers",
        "INSERT",
        "clerk",
        "2025-03-11",
        None,
        customer_image(700, email=None),
    ),
    (
        22,
        "customers",
        "UPDATE",
        "clerk",
        "2025-03-12",
        customer_image(3),
        customer_image(3, phone="555-0199"),
    ),
]

CUSTOMER_INTAKE = [
    (
        1,
        "2025-06-11 08:00",
        "New",
        "new@shop.example",
        "555-0201",
        "2 Oak Row",
        "Ely",
        "OR",
        "00002",
    ),
    (2, "2025-06-11 09:00", "Newer", "new@shop.example"),
    (3, "2025-06-11 10:00", "New", "NEW@shop.example"),
    (4, "2025-06-11 11:00", "Ada Again", "ada@shop.example"),
    (5, "2025-06-12", None, "e" * 256),
    (6, "2025-06-12", "No Email", None),
    (
        7,
        "2025-06-12",
        MAX_LENGTH_NAME + " ",
        "second.try@shop.example",
        "5" * 51,
        None,
        "c" * 101,
        "s" * 51,
        "z" * 21,
    ),
    (
        8,
        "2025-06-12",
        MAX_LENGTH_NAME,
        "second.try@shop.example",
        "5" * 50,
        None,
        "c" * 100,
        "s" * 50,
        "z" * 20,
    ),
    (9, "2025-06-13", "", ""),
    (LARGE_ID, "2025-06-10 00:00:00.123456", "Last", "last@shop.example"),
    *[(3, "2025-06-11 10:00", "New", "NEW@shop.example")] * 5,
]

FEED_PAYLOADS = [
    ("orders", '{"customer_id": 2}'),
    (
        "orders",
        '{"customer_id": "99", "order_date": null, "status": null, "total_amount": "-0.005"}',
    ),
    (
        "orders",
        '{"customer_id": 2, "order_date": "2025-03-09 02:30:00", "total_amount": 99999999.994}',
    ),
    (
        "orders",
        ' {"sender": {"status": "x"}, "order_id": 1, "notes": "\\"a\\"\\n\\u00e9", "customer_id": -1} ',
    ),
    ("orders", '{"customer_id": 2, "total_amount": 99999999.995}'),
    ("orders", '{"customer_id": 2, "total_amount": true}'),
    ("orders", '{"customer_id": 2, "order_date": "2025-02-30 00:00:00"}'),
    ("orders", '{"customer_id": 2, "order_date": "2025-06-11"}'),
    ("orders", '{"customer_id": 9223372036854775808}'),
    ("orders", '{"customer_id": 1.5}'),
    ("orders", json.dumps({"customer_id": "", "status": "s" * 51})),
    ("orders", json.dumps({"customer_id": 2, "payment_method": "🎒" * 51})),
    ("orders", json.dumps({"customer_id": 2, "shipping_method": "🎒" * 50})),
    ("orders", '{"Customer_ID": 2, "total_amount": "12,50"}'),
    ("orders", "{}"),
    ("orders", '{"customer_id": 2, "status": "pend'),
    ("orders", '{"customer_id": 2}}'),
    ("orders", '{"customer_id": 2},{"customer_id": 3}'),
    ("orders", "{'customer_id': 2}"),
    ("orders", '[{"customer_id": 2}]'),
    ("orders", "null"),
    ("orders", ""),
    ("orders", None),
    ("Orders", '{"customer_id": 2}'),
    (None, None),
    ("products", '{"product_name": "Axe", "price": "n/a", "sku": "NEW"}'),
    ("products", '{"product_name": "Axe", "price": 1.005, "sku": "NEW"}'),
    ("products", '{"product_name": "Axe", "price": 1, "sku": "NEW"}'),
    ("products", '{"product_name": "Axe", "price": 1, "sku": "SKU-1"}'),
    ("products", '{"product_name": "Axe", "price": 1, "sku": ""}'),
    (
        "products",
        '{"product_name": "", "price": 2e1, "stock_quantity": null, "sku": null}',
    ),
    ("products", '{"product_name": "Axe", "price": "3", "stock_quantity": "-7"}'),
    ("products", '{"product_name": "Axe", "price": 1, "stock_quantity": 2147483648}'),
    ("products", '{"product_name": "Axe", "price": null}'),
    (
        "products",
        json.dumps({"product_name": "Axe", "price": 1, "category": "c" * 101}),
    ),
    (
        "order_items",
        '{"order_id": 77, "product_id": 88, "quantity": -1, "unit_price": 1}',
    ),
    (
        "order_items",
        '{"order_id": 77, "product_id": 88, "quantity": -1, "unit_price": 1}',
    ),
    (
        "order_items",
        '{"order_id": 1, "product_id": 1, "quantity": 1, "unit_price": 1, "discount": null}',
    ),
    (
        "order_items",
        '{"order_id": 1, "product_id": 1, "quantity": 1, "unit_price": 1, "discount": 33.335}',
    ),
    (
        "order_items",
        '{"order_id": 1, "product_id": 1, "quantity": 1, "unit_price": 1, "discount": 999.995}',
    ),
    (
        "order_items",
        '{"order_id": "draft", "product_id": 1, "quantity": "two", "unit_price": 1}',
    ),
    ("order_items", '{"order_id": 1, "quantity": 3000000000}'),
]
INSERT_FEED = [
    (3 * n, "2025-06-12 07:00:00.250", *record)
    for n, record in enumerate(FEED_PAYLOADS)
]
INSERT_FEED += INSERT_FEED[::4]

ROW_CHANGES = [
    (9, "2025-06-01", "public", "orders", 1, "DELETE"),
    (2, "2025-06-03", "public", "orders", 2, "UPDATE"),
    (3, "2025-06-02", "public", "orders", 2, "DELETE"),
    (4, "2025-06-02", "public", "orders", 2, "DELETE"),
    (5, "2025-06-01", "public", "orders", 2, "INSERT"),
    (6, "2025-06-01", "public", "orders", 2, "SELECT"),
    (7, "2025-06-01", "public", "orders", None, "INSERT"),
    (8, "2025-06-01", "public", "orders", 3, "update"),
    (10, "2025-06-01", "outlet", "orders", 1, "INSERT"),
    (11, "2025-06-04", "outlet", "orders", 1, "DELETE"),
    (12, "2025-06-01", "outlet", "only read", 1, "LOCK"),
    (13, "2025-06-01", "outlet", "only read", 1, None),
    *(
        (
            100 + n,
            f"2025-06-0{1 + n // 15}",
            "public",
            "orders",
            LARGE_ID,
            "UPDATE" if n % 5 else "DELETE",
        )
        for n in range(93)
    ),
    (1, "2025-06-05", "public", "orders", 1, "INSERT"),
    (14, "2025-06-05", "public", "orders", 4, "INSERT"),
]
ROW_CHANGES += ROW_CHANGES[::3]

COMMON_QUERY_PREFIX = "SELECT " + "🎒" * 60
QUERY_LOG = [
    (
        1,
        "2025-03-09 02:59:59",
        "app",
        "SELECT * FROM t1 WHERE a = 'o''clock' AND b IN (1, 2.5 ,$3)",
        "2000",
        1,
        10,
    ),
    (
        2,
        "2025-03-09 03:00:00",
        "app",
        "  select *\nfrom T1 where a = '' and b in (7)",
        "1000",
        1,
        5,
        1,
    ),
    (
        3,
        "2025-03-09 03:00:01",
        "app",
        "SELECT 'unclosed 12, _3, É, x.4",
        "1000.001",
        0,
        0,
        2,
    ),
    (
        4,
        "2025-03-09 03:00:01",
        None,
        "SELECT * FROM pg\nstat_activity",
        "90000",
        1,
        1,
        3,
    ),
    (5, "2025-06-01", "app", "SELECT * FROM PG_STAT_activity", "5000.005", -1, 1, 4),
    (6, "2025-06-01", "app", None, "99999", 1, 1, 404),
    (7, "2025-06-01", "app", "SELECT 1", None, None, None, 6),
    (8, "2025-06-01", "app", COMMON_QUERY_PREFIX + " b", "3000", 1, 1, 8),
    (9, "2025-06-01", "app", COMMON_QUERY_PREFIX + " a", "3000", 1, 1, 10),
    (
        10,
        "2025-06-12",
        "app",
        f"SELECT {', '.join(map(str, range(20_000)))}",
        "0",
        1,
        1,
        11,
    ),
    (11, "2025-06-12", "app", "SELECT '" + "''" * 20_000 + "'", "0.004", 1, 1, 12),
    (12, "2025-06-12", "app", "", "0.005", 1, 1, 10),
    *(
        (100 + n, "2025-06-10 23:59:59", "app", "SELECT $1", 1 + n // 2, n, n, 5)
        for n in range(6)
    ),
    *(
        (200 + n, "2025-06-11", "app", "SELECT $1", f"4.00{n}", n, n, 5)
        for n in range(10)
    ),
    *(
        (
            300 + n,
            f"2025-06-{6 + n:02}",
            "app",
            "SELECT exactly_double",
            1 + n // 5,
            1,
            1,
        )
        for n in range(10)
    ),
]
QUERY_LOG += QUERY_LOG[::5]

INDEX_CATALOG = [
    (1, "public", "orders", "orders_pkey", 10239),
    (2, "public", "orders", "pkey", 10240),
    (3, "public", "orders", "orders_pkey2", 10485247),
    (4, "public", "orders", "ordersxpkey", 10485248),
    (5, "public", "orders", "by_date", None),
    (6, "outlet", "orders", "by_date", 0),
    *((20 - n, "public", "products", f"unused_{n}", 1024**n * 11) for n in range(6)),
]

INDEX_ACCESS = [
    (1, "2025-06-15 00:10:00", "public", "by_date", 309),
    (2, "2025-06-15 00:10:00.000001", "public", "by_date", 309),
    (3, "2025-06-01", "public", "by_date", None),
    (4, "2025-06-01", "public", None, 5),
    (5, "2025-05-31 23:59:59", "outlet", "by_date", 6),
    (6, "2025-06-01", "public", "uncatalogued", 404),
    *((10 + n, f"2025-06-11 00:0{n}", "public", "pkey", 200) for n in range(10)),
    (7, "2025-03-09 03:00:00", "public", "orders_pkey", 1),
]
INDEX_ACCESS += INDEX_ACCESS[::3]

STORAGE_FILES = [
    ("a", "public", "orders", 10485247),
    ("b", "public", "orders", 1),
    ("c", "public", "Old Orders", None),
    ("d", None, "orders", 2**40),
    ("e", "public", None, 0),
]

TABLES = {
    schemas.CUSTOMERS: CUSTOMERS,
    schemas.PRODUCTS: PRODUCTS,
    schemas.ORDERS: ORDERS,
    schemas.ORDER_ITEMS: ORDER_ITEMS,
    schemas.AUDIT_LOG: AUDIT_LOG,
    schemas.CUSTOMER_INTAKE: CUSTOMER_INTAKE,
    schemas.INSERT_FEED: INSERT_FEED,
    schemas.ROW_CHANGES: ROW_CHANGES,
    schemas.QUERY_LOG: QUERY_LOG,
    schemas.INDEX_CATALOG: INDEX_CATALOG,
    schemas.INDEX_ACCESS: INDEX_ACCESS,
    schemas.STORAGE_FILES: STORAGE_FILES,
}
