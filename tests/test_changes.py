"""Tests for table mutations: written output, rejected records, preserved data, and idempotency."""

import logging
import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    parse_datetime,
    create_df,
    collect_rows,
    write_data_dir,
)
from tillworks.changes import edits, queries
from tillworks.changes.archiving import archive_orders
from tillworks.changes.loading import load
from tillworks.operators.constraints import ConstraintError, validate_and_write
from tillworks.operators.mutations import delete_where, update_where, with_defaults
from tillworks.quality.queries import check_domain, check_not_null, check_unique
from tillworks.sources.offers import stage_feed_records
from tillworks.sources.schemas import (
    AUDIT_LOG,
    CUSTOMER_INTAKE,
    CUSTOMERS,
    INSERT_FEED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from tillworks.sources.tables import read_table

VALID_PRODUCT_JSON = '{"product_name": "Rope", "price": 1, "sku": "A"}'


def write_product_feed(data_dir, *product_payloads):
    feed_rows = [
        (feed_id, "2025-06-12", "products", payload)
        for feed_id, payload in enumerate(product_payloads)
    ]
    return write_data_dir(
        data_dir,
        {
            CUSTOMER_INTAKE: [(1, "2025-06-12", "Ada", "ada@shop.example")],
            INSERT_FEED: feed_rows,
        },
    )


def stored(spark, data_dir, table):
    return collect_rows(read_table(spark, str(data_dir), table))


def test_update_evaluates_assignments_against_original_values(spark):
    df = create_df(spark, "a int, b int", [(1, 2), (5, 3), (None, 4)])
    swapped_df = update_where(df, col("a") < col("b"), {"a": col("b"), "b": col("a")})
    assert collect_rows(swapped_df) == [(2, 1), (5, 3), (None, 4)]


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = create_df(spark, "a int", [(1,), (2,), (None,)])
    assert collect_rows(delete_where(df, col("a") == 1)) == [(2,), (None,)]


def test_defaults_fill_missing_columns_and_preserve_explicit_nulls(spark):
    df = create_df(spark, "order_id bigint, order_date timestamp_ntz", [(1, None)])
    filled_df = with_defaults(df, ORDERS, lit("2025-01-02"))
    assert collect_rows(filled_df, "order_date", "status", "notes", "created_at") == [
        (None, "pending", None, parse_datetime("2025-01-02"))
    ]


def test_totals_are_rounded_once_after_summing(spark):
    item_rows = [
        (1, 1, 1, 1, "0.05", 50),
        (2, 1, 1, 1, "0.05", 50),
        (3, 2, 1, -1, "0.05", 50),
        (4, 3, 1, 1, 9, None),
    ]
    orders_df = create_df(
        spark,
        ORDERS,
        [{"order_id": order_id, "total_amount": 7} for order_id in range(1, 6)],
    )
    totals_df = edits.compute_order_totals(create_df(spark, ORDER_ITEMS, item_rows))
    updated_df = edits.update_order_totals(orders_df, totals_df, col("order_id") < 5)
    expected = {1: Decimal("0.05"), 2: Decimal("-0.03"), 3: 0, 4: 0, 5: 7}
    assert dict(collect_rows(updated_df, "order_id", "total_amount")) == expected


def test_load_appends_rows_quarantines_rejected_payloads_and_is_rerunnable(
    spark, awkward_dir, tmp_path
):
    queries.load_orders(spark, awkward_dir, str(tmp_path))
    (Path(ORDERS.path(str(tmp_path))) / "_SUCCESS").unlink()
    outcomes = queries.load_orders(spark, awkward_dir, str(tmp_path)).collect()

    before = stored(spark, awkward_dir, ORDERS)
    after = stored(spark, tmp_path, ORDERS)
    new_ids = sorted(row[0] for row in after if row not in before)
    assert set(before) <= set(after)
    assert new_ids == sorted(
        row.order_id for row in outcomes if row.outcome == "loaded"
    )

    payloads = dict(
        collect_rows(read_table(spark, awkward_dir, INSERT_FEED), "feed_id", "payload")
    )
    assert_same_rows(
        collect_rows(
            spark.read.parquet(str(tmp_path / "rejected_orders")),
            "source_id",
            "reason",
            "payload",
        ),
        [
            (row.feed_id, row.outcome, payloads[row.feed_id])
            for row in outcomes
            if row.outcome != "loaded"
        ],
    )


def test_load_can_skip_ids_of_deleted_rows(spark, tmp_path):
    feed_df = create_df(
        spark,
        INSERT_FEED,
        [(1, "2025-06-12", "orders", '{"customer_id": 2, "billing_address": "Ely"}')],
    )
    result = load(
        stage_feed_records(feed_df, ORDERS),
        create_df(spark, ORDERS, [(1, 2)]),
        ORDERS,
        str(tmp_path),
        first_id=50,
    )
    assert collect_rows(result.loaded, "order_id", "billing_address", "updated_at") == [
        (50, "Ely", parse_datetime("2025-06-12"))
    ]


@pytest.mark.parametrize(
    ("job", "table", "other_input"),
    [
        (queries.upsert_customers, CUSTOMERS, CUSTOMER_INTAKE),
        (queries.merge_audit_into_orders, ORDERS, AUDIT_LOG),
        (queries.recompute_order_totals, ORDERS, ORDER_ITEMS),
        (queries.update_order_addresses, ORDERS, None),
        (queries.purge_marked_orders, ORDERS, None),
        (queries.purge_duplicate_customers, CUSTOMERS, None),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_mutation_is_idempotent(spark, awkward_dir, tmp_path, job, table, other_input):
    first_run_dir = str(tmp_path / "once")
    second_run_dir = str(tmp_path / "twice")
    original_rows = stored(spark, awkward_dir, table)
    job(spark, awkward_dir, first_run_dir)
    if other_input:
        shutil.copy(other_input.path(awkward_dir), first_run_dir)
    job(spark, first_run_dir, second_run_dir)
    assert set(stored(spark, first_run_dir, table)) != set(original_rows)
    assert_same_rows(
        stored(spark, second_run_dir, table), stored(spark, first_run_dir, table)
    )
    assert stored(spark, awkward_dir, table) == original_rows


def test_audit_merge_preserves_other_columns_and_quarantines_invalid_entries(
    spark, awkward_dir, tmp_path
):
    queries.merge_audit_into_orders(spark, awkward_dir, str(tmp_path))
    updated_df = read_table(spark, str(tmp_path), ORDERS).filter("order_id = 2")
    assert collect_rows(updated_df, "status", "total_amount", "notes") == [
        ("pending", None, "line\nbreak 🎒")
    ]
    invalid_df = spark.read.parquet(str(tmp_path / "unusable_audit_entries"))
    assert sorted(row.audit_id for row in invalid_df.collect()) == [4, 11, 14]


def test_upsert_quarantines_invalid_records_with_reason(spark, awkward_dir, tmp_path):
    queries.upsert_customers(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_customers"))
    assert dict(collect_rows(rejected_df, "source_id", "reason")) == {
        5: "not_null",
        6: "not_null",
        7: "too_long",
    }


def test_clone_customers_quarantines_invalid_records_with_reason(
    spark, awkward_dir, tmp_path
):
    queries.clone_customers(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_customers"))
    reasons = dict(collect_rows(rejected_df, "source_id", "reason"))
    assert reasons == {2: "duplicate", 12: "too_long", 13: "too_long", 14: "too_long"}


def test_purge_removes_exactly_the_cloned_orders(spark, awkward_dir, tmp_path, caplog):
    clean_dir = str(tmp_path / "clean")
    cloned_dir = str(tmp_path / "cloned")
    original_rows = collect_rows(
        queries.purge_marked_orders(spark, awkward_dir, clean_dir)
    )
    queries.clone_orders(spark, clean_dir, cloned_dir)
    with caplog.at_level(logging.INFO, "tillworks"):
        assert_same_rows(
            collect_rows(queries.purge_marked_orders(spark, cloned_dir, clean_dir)),
            original_rows,
        )
    assert f"Deleted {len(original_rows)} orders" in caplog.messages
    assert collect_rows(spark.read.parquet(f"{clean_dir}/orders_change_report")) == [
        ("deleted", len(original_rows))
    ]


def test_archive_orders_respects_replace_flag(spark, tmp_path):
    undated_df = create_df(
        spark, ORDERS, [{"notes": "é🎒"}, {"notes": ""}, {"total_amount": 5}]
    )
    dated_df = create_df(spark, ORDERS, [(4, 1, "2025-03-09 02:30")])
    assert collect_rows(archive_orders(undated_df, str(tmp_path), replace=False)) == [
        (None, 3, 5, 1, 2)
    ]
    assert collect_rows(archive_orders(dated_df, str(tmp_path), replace=False)) == [
        (None, 3, 5, 1, 2)
    ]
    assert collect_rows(archive_orders(dated_df, str(tmp_path))) == [
        (parse_datetime("2025-03-01"), 1, None, 1, 0)
    ]


def test_address_updates_accept_custom_condition_and_suffix(spark, awkward_dir, caplog):
    updated_df = queries.update_customer_addresses(
        spark, awkward_dir, condition="state = 'CO'", suffix="!"
    )
    assert dict(
        collect_rows(updated_df.dropna(subset="address"), "customer_id", "address")
    ) == {2: "1 Elm Row!", 3: ""}
    with caplog.at_level(logging.INFO, "tillworks"):
        queries.update_order_addresses(spark, awkward_dir, condition="customer_id = 99")
    assert "Updated 2 orders" in caplog.messages


@pytest.mark.parametrize(
    ("bad_row", "violation"),
    [
        ((1, "Axe", None, "1", "C"), "product_id duplicate"),
        ((4, "Axe", None, "1", "A"), "sku duplicate"),
        ((4, None, None, "1", "C"), "product_name not_null"),
        ((4, "Axe", "c" * 101, "1", "C"), "category too_long"),
        ((4, "Axe", None, "99999999.995", "C"), "price bad_value"),
    ],
)
def test_validate_and_write_raises_on_violation_and_writes_nothing(
    spark, tmp_path, bad_row, violation
):
    def create_products_df(rows):
        schema = "product_id bigint, product_name string, category string, price string, sku string"
        return with_defaults(
            create_df(spark, schema, rows).coalesce(1), PRODUCTS, lit(None)
        )

    valid_rows = [
        (1, "Axe", "🎒" * 100, "1.005", "A"),
        (2, "", None, "2", None),
        (3, "Axe", None, "3", None),
    ]
    with pytest.raises(ConstraintError) as exc_info:
        validate_and_write(
            {
                ORDERS: create_df(spark, ORDERS, []),
                PRODUCTS: create_products_df([*valid_rows, bad_row]),
            },
            str(tmp_path),
        )
    assert list(exc_info.value.violations) == [violation]
    assert not any(tmp_path.iterdir())
    assert (
        validate_and_write({PRODUCTS: create_products_df(valid_rows)}, str(tmp_path))[
            PRODUCTS
        ].count()
        == 3
    )


@pytest.mark.parametrize(
    ("check", "payload", "reason"),
    [
        (check_unique, '{"product_name": "Axe", "price": 1, "sku": "A"}', "duplicate"),
        (check_not_null, '{"product_name": "Axe"}', "not_null"),
        (check_domain, '{"product_name": "Axe", "price": 1e9}', "bad_value"),
    ],
)
def test_validated_load_aborts_all_tables_on_one_invalid_record(
    spark, tmp_path, check, payload, reason
):
    with pytest.raises(ConstraintError, match=f"products: {reason} in 1 rows"):
        check(
            spark,
            write_product_feed(tmp_path / "in", VALID_PRODUCT_JSON, payload),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_validated_load_writes_all_valid_records(spark, tmp_path):
    assert check_unique(
        spark,
        write_product_feed(tmp_path / "in", VALID_PRODUCT_JSON),
        str(tmp_path / "out"),
    ).isEmpty()
    assert [
        len(stored(spark, tmp_path / "out", table))
        for table in (CUSTOMERS, PRODUCTS, ORDERS)
    ] == [1, 1, 0]
