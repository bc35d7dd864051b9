"""Test reconciliation of stored rows against their latest state in the audit log."""

from tests.support import assert_same_rows, create_df, collect_rows
from tillworks.audit.reconciliation import reconcile
from tillworks.sources.schemas import AUDIT_LOG, ORDERS


def test_reconcile_reports_expected_mismatches(spark):
    entries = [
        ("UPDATE", '{"id": 1, "status": "outdated"}'),
        (
            "UPDATE",
            '{"id": 1, "customer_id": 1e2, "total_amount": 1.500, "notes": null, "Status": 1, "status": "5"}',
        ),
        (
            "INSERT",
            '{"id": 2, "order_date": "2025-03-09 02:30:00", "status": "wrong", "status": "5"}',
        ),
        (
            "UPDATE",
            '{"id": 3, "customer_id": "100", "status": 5, "notes": "null", "total_amount": null}',
        ),
        (
            "UPDATE",
            '{"id": 4, "order_date": "2025-03-09 02:30:00.5", "total_amount": 1.501}',
        ),
        ("DELETE", '{"id": 5}'),
        ("DELETE", '{"id": 8}'),
        ("INSERT", '{"id": 9, "status": "new"}'),
        ("update", '{"id": 6, "status": "ignored"}'),
    ]
    audit_log = [
        (audit_id, "orders", operation, None, None, row_image, row_image)
        for audit_id, (operation, row_image) in enumerate(entries)
    ]
    orders = [
        (order_id, 100, "2025-03-09 02:30:00.5", "5", "1.50")
        for order_id in range(1, 8)
    ]
    mismatches_df = reconcile(
        create_df(spark, AUDIT_LOG, audit_log),
        {ORDERS: create_df(spark, ORDERS, orders)},
    )
    expected = [
        (3, column, 3, "differs")
        for column in ("customer_id", "status", "notes", "total_amount")
    ]
    expected += [(4, column, 4, "differs") for column in ("order_date", "total_amount")]
    expected += [(5, None, 5, "not_deleted"), (9, None, 7, "missing")]
    assert_same_rows(collect_rows(mismatches_df.drop("table_name")), expected)
