"""Check that separate jobs on the same versioned shop store never reuse an ID."""

import pytest

from tests.support import create_df, collect_rows, count_rows_read
from tillworks.functions.dates import day_start
from tillworks.plans.shop_versions import (
    VersionedShopStore,
    copy_customers,
    copy_orders,
    purge_customer_copies,
    purge_noted_orders,
)
from tillworks.sources.counters import read_counters
from tillworks.sources.schemas import CUSTOMERS, ORDERS
from tillworks.sources.tables import read_table


def test_ids_are_not_reused_across_purges_failures_and_reruns(spark, tmp_path):
    def open_store() -> VersionedShopStore:
        return VersionedShopStore(spark, str(tmp_path))

    def copy_then_fail(*args):
        copy_orders(day_start())(*args)
        raise RuntimeError("stopped")

    copy_steps = {
        "customers": copy_customers(day_start()),
        "orders": copy_orders(day_start()),
    }
    customers = create_df(spark, CUSTOMERS, [(4, "Ada", "ada@example.org")])
    open_store().create(customers, create_df(spark, ORDERS, [(9, 4, None, "deleted")]))
    open_store().run(1, **copy_steps)
    open_store().run(2, customers=purge_customer_copies, orders=purge_noted_orders)
    with pytest.raises(RuntimeError, match="stopped"):
        open_store().run(5, **copy_steps | {"orders": copy_then_fail})
    for job_id in (5, 5, 1):
        open_store().run(job_id, **copy_steps)
    with pytest.raises(ValueError, match="cannot follow"):
        open_store().run(3, **copy_steps)

    assert sorted(collect_rows(open_store().issued_ids())) == [
        ("customers", 5, 1, 4, False),
        ("customers", 6, 5, 4, True),
        ("orders", 10, 1, 9, False),
        ("orders", 11, 5, 9, True),
    ]
    assert sorted(
        collect_rows(read_table(spark, open_store().data_dir(5), ORDERS), "order_id")
    ) == [(9,), (11,)]


def test_issued_ids_are_counted_without_extra_scan(spark, tmp_path):
    store = VersionedShopStore(spark, str(tmp_path / "shop"))
    store.create(
        create_df(spark, CUSTOMERS, []),
        create_df(spark, ORDERS, [(order_id, 1) for order_id in range(60)]),
    )
    copy_step = copy_orders(day_start())
    orders = read_table(spark, store.data_dir(0), ORDERS)

    step_rows_read = count_rows_read(
        spark, lambda: copy_step(orders, 60, str(tmp_path / "alone"))
    )
    job_rows_read = count_rows_read(
        spark, lambda: store.run(1, customers=purge_customer_copies, orders=copy_step)
    )
    assert job_rows_read - step_rows_read < 1.5 * 60


def test_counters_advance_by_rows_added_with_duplicate_ids_nulls_and_rejected_copies(
    spark, tmp_path
):
    store = VersionedShopStore(spark, str(tmp_path))
    store.create(
        create_df(spark, CUSTOMERS, [(4, None, None)]),
        create_df(spark, ORDERS, [(None,), (-3,), (-3,)]),
    )
    store.run(1, customers=copy_customers(day_start()), orders=copy_orders(day_start()))

    assert read_counters(spark, store.data_dir(1)) == {CUSTOMERS: 5, ORDERS: 1}
    issued_ids = collect_rows(store.issued_ids(), "new_id", "source_id", "still_stored")
    assert sorted(issued_ids) == [(-2, None, True)] + 4 * [(-1, -3, True)]
