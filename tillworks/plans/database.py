"""Jobs that create the shop database from synthetic or existing data.

Both jobs run all validation before overwriting anything, and their output depends only on their
arguments and input, so an interrupted run can safely be rerun.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillworks.changes import edits
from tillworks.changes.copies import (
    build_customer_copies,
    build_order_copies,
    drop_customer_copies,
    drop_order_copies,
)
from tillworks.functions.dates import day_start, resolve_run_date
from tillworks.operators.concurrency import run_concurrently
from tillworks.operators.constraints import validate_constraints, validate_and_write
from tillworks.operators.frames import union_all
from tillworks.operators.mutations import append, prepare_inserts
from tillworks.quality.profiles import approx_profile_columns
from tillworks.sources.counters import write_counters
from tillworks.sources.schemas import (
    CUSTOMERS,
    MONEY_TYPE,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    Table,
)
from tillworks.sources.tables import materialize, read_table, write_parquet, write_table
from tillworks.synthetic import generators
from tillworks.synthetic.sizes import TableSizes

AMOUNT_COLUMNS = {PRODUCTS: "price", ORDERS: "total_amount", ORDER_ITEMS: "unit_price"}


@dataclass(frozen=True)
class _Tracked:
    """A generated table with its cumulative insert and update counts. IDs range from 1 to ``inserted``."""

    table: Table
    rows: DataFrame
    inserted: int
    updated: int = 0

    def with_copies(self, copies: DataFrame, now: Column) -> "_Tracked":
        new_rows = prepare_inserts(
            copies, self.table, "source_id", self.inserted + 1, now
        )
        return replace(
            self,
            rows=append(self.rows, new_rows, self.table),
            inserted=self.inserted + copies.count(),
        )

    def after_update(self, condition: Column, updated_df: DataFrame) -> "_Tracked":
        return replace(
            self,
            rows=updated_df,
            updated=self.updated + self.rows.filter(condition).count(),
        )


def seed_database(
    spark: SparkSession,
    output_dir: str,
    sizes: TableSizes = TableSizes(),
    seed: int = 0,
    run_date: date | None = None,
) -> DataFrame:
    """Generate and write a test database with simulated updates, copies and deletes.

    Returns each table's inserted, updated, deleted and final row counts, and its next available ID.
    """
    run_date = resolve_run_date(run_date)
    products = generators.generate_products(spark, sizes.products, seed, run_date)
    order_items = generators.generate_order_items(
        spark, sizes.order_items, sizes.orders, sizes.products, seed
    )
    customers = generators.generate_customers(spark, sizes.customers, seed, run_date)
    orders = generators.generate_orders(
        spark, sizes.orders, sizes.customers, seed, run_date
    )
    tracked_tables = {
        CUSTOMERS: _simulate_customer_changes(
            _Tracked(CUSTOMERS, customers, sizes.customers), day_start(run_date)
        ),
        PRODUCTS: _Tracked(PRODUCTS, products, sizes.products),
        ORDERS: _simulate_order_changes(
            _Tracked(ORDERS, orders, sizes.orders), order_items, day_start(run_date)
        ),
        ORDER_ITEMS: _Tracked(ORDER_ITEMS, order_items, sizes.order_items),
    }

    output_dfs = validate_and_write(
        {table: state.rows for table, state in tracked_tables.items()}, output_dir
    )
    write_counters(
        spark,
        output_dir,
        {table: state.inserted + 1 for table, state in tracked_tables.items()},
    )
    _write_column_statistics(output_dfs, output_dir)
    return union_all(
        output_dfs[table].agg(
            lit(table.name).alias("table_name"),
            lit(state.inserted).cast("bigint").alias("rows_inserted"),
            lit(state.updated).cast("bigint").alias("rows_updated"),
            (state.inserted - count("*")).alias("rows_deleted"),
            count("*").alias("row_count"),
            lit(state.inserted + 1).cast("bigint").alias("next_id"),
        )
        for table, state in tracked_tables.items()
    )


def build_database(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the shop tables with order totals recomputed from the order items and leftover copies removed.

    Orders whose new total overflows keep their existing total and are written to ``overflowed_orders``.
    Returns each table's row count, deleted row count and a control total of its amount column.
    """
    input_dfs = {table: read_table(spark, input_dir, table) for table in SHOP_TABLES}
    validate_constraints(
        {table.strict_only_on(table.key): df for table, df in input_dfs.items()}
    )

    orders = drop_order_copies(input_dfs[ORDERS])
    totals = edits.compute_order_totals(input_dfs[ORDER_ITEMS])
    write_parquet(
        edits.find_overflowing_orders(orders, totals), f"{output_dir}/overflowed_orders"
    )
    cleaned_dfs = input_dfs | {
        ORDERS: edits.update_order_totals(orders, totals),
        CUSTOMERS: drop_customer_copies(input_dfs[CUSTOMERS]),
    }
    output_dfs = run_concurrently(
        cleaned_dfs, lambda table: write_table(cleaned_dfs[table], output_dir, table)
    )
    _write_column_statistics(output_dfs, output_dir)
    return union_all(
        df.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (input_dfs[table].count() - count("*")).alias("rows_deleted"),
            F.sum(AMOUNT_COLUMNS.get(table, lit(None).cast(MONEY_TYPE))).alias(
                "amount_sum"
            ),
        )
        for table, df in output_dfs.items()
    )


def _simulate_order_changes(
    orders: _Tracked, order_items: DataFrame, now: Column
) -> _Tracked:
    first_half = col("order_id") <= orders.inserted // 2
    first_quarter = col("order_id") <= orders.inserted // 4
    updated_df = edits.update_order_totals(
        orders.rows,
        edits.compute_order_totals(order_items.filter(first_half)),
        first_half,
    )
    orders = orders.after_update(first_half, materialize(updated_df, "orders"))
    orders = orders.with_copies(build_order_copies(orders.rows.filter(first_half)), now)
    orders = replace(orders, rows=drop_order_copies(orders.rows))
    return orders.after_update(
        first_quarter, edits.overwrite_addresses(orders.rows, first_quarter)
    )


def _simulate_customer_changes(customers: _Tracked, now: Column) -> _Tracked:
    first_half = col("customer_id") <= customers.inserted // 2
    first_fifth = col("customer_id") <= customers.inserted // 5
    customers = customers.with_copies(
        build_customer_copies(customers.rows.filter(first_half)), now
    )
    customers = replace(customers, rows=drop_customer_copies(customers.rows))
    return customers.after_update(
        first_fifth, edits.append_address_suffix(customers.rows, first_fifth)
    )


def _write_column_statistics(
    tables: Mapping[Table, DataFrame], output_dir: str
) -> None:
    statistics = approx_profile_columns(
        {table.name: df for table, df in tables.items()}
    )
    write_parquet(statistics, f"{output_dir}/column_statistics")
