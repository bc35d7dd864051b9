"""Views and functions that expose the reports to SQL users by name.

They are defined as SQL text in the ``definitions`` directory because Spark re-resolves SQL definitions
for every statement, whereas a view created from a DataFrame would keep its original file listing.
All of them are session-scoped.
"""

from collections.abc import Iterable
from datetime import date
from importlib.resources import files

from pyspark.sql import SparkSession

from tillworks.functions.dates import get_configured_run_date
from tillworks.plans.summaries import create_summary, summary_path
from tillworks.sources.schemas import AUDIT_LOG, CUSTOMERS, ORDER_ITEMS, ORDERS, Table
from tillworks.sources.tables import read_table, write_table

VIEWS = ("order_analysis", "customer_summary", "customer_order_patterns")
FUNCTIONS = ("customer_report", "recent_repeat_customers", "customer_lifetime_value")


def register_tables(spark: SparkSession, data_dir: str, *tables: Table) -> None:
    """Register tables in ``data_dir`` as temporary views under their storage names, such as ``shop_orders``."""
    for table in tables:
        select_list = ", ".join(
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        )
        _register_parquet_view(
            spark, table.stored_as, table.path(data_dir), select_list
        )


def create_sql_objects(
    spark: SparkSession, names: Iterable[str], run_date: date | None = None
) -> None:
    """Create or replace views and functions. Without a fixed run date, they use the current date at query time."""
    run_date_sql = (
        f"DATE '{fixed_date.isoformat()}'"
        if (fixed_date := get_configured_run_date(run_date))
        else "current_date()"
    )
    for name in names:
        definition = (files(__package__) / "definitions" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        spark.sql(definition.format(run_date=run_date_sql))


def install_sql_layer(
    spark: SparkSession, data_dir: str, output_dir: str, run_date: date | None = None
) -> None:
    """Install all views and functions, and create the ``audit_log`` and ``sales_summary`` tables if missing."""
    register_tables(spark, data_dir, CUSTOMERS, ORDERS, ORDER_ITEMS)
    create_sql_objects(spark, VIEWS + FUNCTIONS, run_date)
    write_table(
        read_table(spark, data_dir, AUDIT_LOG), output_dir, AUDIT_LOG, replace=False
    )
    register_tables(spark, output_dir, AUDIT_LOG)
    create_summary(read_table(spark, data_dir, ORDERS), output_dir)
    _register_parquet_view(spark, "sales_summary", summary_path(output_dir))


def _register_parquet_view(
    spark: SparkSession, name: str, path: str, select_list: str = "*"
) -> None:
    escaped_path = path.replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {select_list} FROM parquet.`{escaped_path}`"
    )
