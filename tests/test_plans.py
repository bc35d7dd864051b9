"""Test the outputs, failure recovery and idempotency of the multi-step jobs."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from tests import awkward_shop
from tests.support import SAMPLE_DATE, assert_same_rows, collect_rows, write_data_dir
from tillworks.changes import edits
from tillworks.operators.constraints import ConstraintError
from tillworks.operators.mutations import update_where
from tillworks.plans import reporting_layer, summaries
from tillworks.plans.database import build_database, seed_database
from tillworks.plans.report_sets import run_health_reports, run_shop_reports
from tillworks.quality.integrity import find_order_total_mismatches
from tillworks.reports import customers as customer_reports
from tillworks.reports.orders import order_analysis
from tillworks.reports.sales import sales_summary
from tillworks.sources.schemas import (
    AUDIT_LOG,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SHOP_TABLES,
)
from tillworks.sources.tables import read_table, read_tables, write_table
from tillworks.synthetic import generators
from tillworks.synthetic.sizes import TableSizes


def collect_shop_rows(spark, data_dir):
    return [
        sorted(collect_rows(df))
        for df in read_tables(spark, str(data_dir), *SHOP_TABLES)
    ]


def test_seeding_applies_each_step_to_expected_rows_and_is_deterministic(
    spark, tmp_path, settings
):
    data_dir = str(tmp_path)
    sizes = TableSizes(customers=11, products=3, orders=23, order_items=60)
    seed_database(spark, data_dir, sizes, seed=5, run_date=SAMPLE_DATE)
    customers, _, orders, order_items = read_tables(spark, data_dir, *SHOP_TABLES)

    def collect_ids(df):
        return sorted(row[0] for row in df.collect())

    assert collect_ids(find_order_total_mismatches(orders, order_items)) == list(
        range(12, 24)
    )
    assert collect_ids(
        orders.filter(col("billing_address") == edits.BILLING_PADDING)
    ) == [1, 2, 3, 4, 5]
    assert collect_ids(
        customers.filter(col("address").endswith(edits.ADDRESS_SUFFIX))
    ) == [1, 2]
    assert spark.read.parquet(f"{data_dir}/column_statistics").count() == 38

    first_run_rows = collect_shop_rows(spark, data_dir)
    with settings(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        seed_database(spark, data_dir, sizes, seed=5, run_date=SAMPLE_DATE)
    assert collect_shop_rows(spark, data_dir) == first_run_rows


def test_build_database_is_idempotent(spark, awkward_dir, tmp_path):
    first_dir = str(tmp_path / "once")
    second_dir = str(tmp_path / "twice")
    build_database(spark, awkward_dir, first_dir)
    assert {
        row.rows_deleted
        for row in build_database(spark, first_dir, second_dir).collect()
    } == {0}
    assert collect_shop_rows(spark, second_dir) == collect_shop_rows(spark, first_dir)
    assert collect_rows(
        spark.read.parquet(f"{first_dir}/overflowed_orders"), "order_id"
    ) == [(14,)]


def test_build_database_validates_all_tables_before_writing(spark, tmp_path):
    tables_with_duplicate_key = awkward_shop.TABLES | {
        ORDER_ITEMS: awkward_shop.ORDER_ITEMS[:1] * 2
    }
    with pytest.raises(ConstraintError, match="order_item_id duplicate in 2 rows"):
        build_database(
            spark,
            write_data_dir(tmp_path / "in", tables_with_duplicate_key),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_restarted_workload_reruns_only_failed_report(spark, awkward_dir, tmp_path):
    data_dir = write_data_dir(tmp_path / "in", awkward_shop.TABLES)
    run_dir = tmp_path / "out" / str(SAMPLE_DATE)
    # Deliberately corrupt a test input file that only the product ranking reads.
    Path(ORDER_ITEMS.path(data_dir)).write_text("not a Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_shop_reports(spark, data_dir, str(tmp_path / "out"), SAMPLE_DATE)
    completed_files = set(run_dir.glob("*/part-*"))

    shutil.copy(ORDER_ITEMS.path(awkward_dir), data_dir)
    reports = run_shop_reports(spark, data_dir, str(tmp_path / "out"), SAMPLE_DATE)
    assert {
        file.parent.name for file in set(run_dir.glob("*/part-*")) ^ completed_files
    } == {"top_products"}
    run_log = spark.read.parquet(str(run_dir / "run_log")).filter("seconds > 0")
    expected = [(name, "succeeded") for name in reports] + [("top_products", "failed")]
    assert_same_rows(collect_rows(run_log, "report", "outcome"), expected)


def test_workload_recomputes_reports_when_inputs_change(spark, tmp_path):
    for dir_name, num_customers in [("a", 1), ("b", 3), ("b", 2)]:
        data_dir = write_data_dir(
            tmp_path / dir_name,
            {CUSTOMERS: awkward_shop.TABLES[CUSTOMERS][:num_customers]},
        )
        counts_df = run_shop_reports(
            spark, data_dir, str(tmp_path / "out"), SAMPLE_DATE
        )["table_counts"]
        assert dict(collect_rows(counts_df))["customers"] == num_customers


def test_health_check_overwrites_previous_reports(
    spark, awkward_dir, empty_dir, tmp_path
):
    run_health_reports(spark, awkward_dir, str(tmp_path))
    reports = run_health_reports(spark, empty_dir, str(tmp_path))
    assert (
        collect_rows(reports["dataset_size"]) == [(0, "0 bytes")]
        and reports["table_bloat"].isEmpty()
    )


def test_incremental_summary_tracks_applied_batches_across_restarts(
    spark, awkward_dir, tmp_path
):
    orders = read_table(spark, awkward_dir, ORDERS)
    in_first_batch = col("order_id") < 104
    assert summaries.IncrementalSummary(spark, str(tmp_path)).apply(
        4, orders.filter(in_first_batch)
    )

    restarted = summaries.IncrementalSummary(spark, str(tmp_path))
    assert not restarted.apply(4, orders.filter(in_first_batch))
    assert restarted.apply(9, orders.filter(~in_first_batch))
    with pytest.raises(ValueError, match="cannot follow"):
        restarted.apply(7, orders)
    assert restarted.applied_batches() == [4, 9]
    assert_same_rows(
        collect_rows(restarted.read().drop("last_batch")),
        collect_rows(sales_summary(orders)),
    )


def test_failed_refresh_preserves_previous_summary_and_can_be_retried(
    spark, awkward_dir, tmp_path
):
    orders = read_table(spark, awkward_dir, ORDERS)
    previous_summary = summaries.create_summary(orders.limit(1), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        summaries.refresh_summary(
            orders.filter(raise_error("stopped").isNull()), str(tmp_path)
        )
    assert previous_summary.count() == 1
    assert_same_rows(
        collect_rows(summaries.refresh_summary(orders, str(tmp_path))),
        collect_rows(sales_summary(orders)),
    )


def test_refresh_interrupted_in_final_write_leaves_complete_summary(
    spark, awkward_dir, tmp_path
):
    orders = read_table(spark, awkward_dir, ORDERS)
    output_dir = str(tmp_path)
    summaries.refresh_summary(orders, output_dir)
    with pytest.raises(Exception, match="stopped"):
        orders.filter(raise_error("stopped").isNull()).write.mode("overwrite").parquet(
            summaries.summary_path(output_dir)
        )
    for summary in (
        summaries.read_summary(spark, output_dir),
        summaries.create_summary(orders.limit(0), output_dir),
    ):
        assert_same_rows(collect_rows(summary), collect_rows(sales_summary(orders)))


def test_order_view_splits_hot_customer_with_tied_timestamps_across_partitions(
    spark, tmp_path, settings
):
    data_dir = str(tmp_path)
    is_hot = col("order_id") % 2 == 0
    hot_values = {"customer_id": lit(1), "order_date": lit("2025-01-01")}
    orders = write_table(
        update_where(generators.generate_orders(spark, 40_000), is_hot, hot_values),
        data_dir,
        ORDERS,
    )
    customers = write_table(generators.generate_customers(spark), data_dir, CUSTOMERS)
    order_items = write_table(
        generators.generate_order_items(spark, 100), data_dir, ORDER_ITEMS
    )
    reporting_layer.register_tables(spark, data_dir, CUSTOMERS, ORDERS, ORDER_ITEMS)
    reporting_layer.create_sql_objects(spark, ["order_analysis"])
    with settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    ):
        for column in ("previous_orders", "customer_name"):
            partition_sizes = Counter(
                partition_id
                for partition_id, _ in collect_rows(
                    spark.table("order_analysis"), spark_partition_id(), column
                )
            )
            assert max(partition_sizes.values()) < partition_sizes.total() / 4
    assert_same_rows(
        collect_rows(spark.table("order_analysis")),
        collect_rows(order_analysis(orders, order_items, customers)),
    )


def test_sql_layer_matches_python_reports(spark, awkward_dir, tmp_path):
    run_date = date(2025, 6, 20)
    reporting_layer.install_sql_layer(spark, awkward_dir, str(tmp_path), run_date)
    customers, orders, order_items = read_tables(
        spark, awkward_dir, CUSTOMERS, ORDERS, ORDER_ITEMS
    )
    lifetime_value_subquery = "(SELECT customer_id, customer_lifetime_value(customer_id) AS lifetime_value FROM shop_customers)"
    expected_by_source = {
        "order_analysis": order_analysis(orders, order_items, customers),
        "customer_summary": customer_reports.customer_summary(customers, orders),
        "customer_order_patterns": customer_reports.customer_order_patterns(
            customers, orders
        ),
        "customer_report(45)": customer_reports.customer_report(
            customers, orders, 45, run_date
        ),
        "recent_repeat_customers()": customer_reports.recent_repeat_customers(
            customers, orders, run_date=run_date
        ),
        lifetime_value_subquery: customer_reports.customer_lifetime_value(
            customers, orders
        ),
    }
    for source, expected_df in expected_by_source.items():
        sql_df = spark.sql(f"SELECT * FROM {source}")
        assert sql_df.dtypes == expected_df.dtypes
        assert_same_rows(collect_rows(sql_df), collect_rows(expected_df))
    assert collect_rows(
        spark.sql("SELECT customer_lifetime_value(99), customer_lifetime_value(-1)")
    ) == [(120, 0)]


def test_views_reflect_source_changes_but_materialized_objects_do_not(
    spark, empty_dir, tmp_path
):
    def get_row_counts():
        return [
            spark.table(name).count()
            for name in ("order_analysis", "sales_summary", "audit_log")
        ]

    data_dir = write_data_dir(tmp_path / "in", awkward_shop.TABLES)
    reporting_layer.install_sql_layer(spark, data_dir, str(tmp_path / "out"))
    analysis_count, summary_count, audit_count = get_row_counts()
    for table in (ORDERS, AUDIT_LOG):
        shutil.copy(table.path(empty_dir), data_dir)
    assert analysis_count > 0 and get_row_counts() == [0, summary_count, audit_count]
    reporting_layer.install_sql_layer(spark, data_dir, str(tmp_path / "out"))
    assert get_row_counts() == [0, summary_count, audit_count]
