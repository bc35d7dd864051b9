"""Reconcile stored tables against the latest state recorded in the audit trail."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    parse_json,
    struct,
    substring_index,
    when,
)

from tillworks.audit.trail import get_write_entries
from tillworks.functions.json_objects import members, json_equals, parse_json_objects
from tillworks.operators.frames import get_latest_per_key, union_all
from tillworks.sources.schemas import TIMESTAMP_TYPE, Field, Table


def reconcile(
    audit_log: DataFrame, stored_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one row per mismatch between an audited row and its latest write (highest ``audit_id``).

    ``problem`` is ``not_deleted`` or ``missing`` for a row-level mismatch, or ``differs`` for a ``column_name`` present
    in the entry's after image. Values are compared as JSON, so a numeric string does not equal a number.
    """
    return union_all(
        _find_mismatches(audit_log, df, table) for table, df in stored_tables.items()
    )


def _find_mismatches(audit_log: DataFrame, df: DataFrame, table: Table) -> DataFrame:
    writes = get_write_entries(
        audit_log.filter(col("table_name") == table.name)
    ).dropna(subset="row_id")
    latest = get_latest_per_key(
        writes.select("row_id", "audit_id", "operation", "new_data"),
        ["row_id"],
        "audit_id",
    )
    is_stored = col(table.key).isNotNull()
    is_delete = col("operation") == "DELETE"
    joined = parse_json_objects(
        latest.join(df, col("row_id") == col(table.key), "left"),
        image=when(is_stored & ~is_delete, col("new_data")),
    )

    def build_check(column_name: str | None, problem: Column) -> Column:
        return struct(
            lit(column_name).cast("string").alias("column_name"),
            problem.alias("problem"),
        )

    def check_field(field: Field) -> Column:
        value = col("audited")[field.name]
        return build_check(
            field.name,
            when(
                value.isNotNull() & ~json_equals(value, _to_variant(field)), "differs"
            ),
        )

    row_check = build_check(
        None,
        when(is_delete & is_stored, "not_deleted").when(
            ~is_delete & ~is_stored, "missing"
        ),
    )
    checks = inline(array(row_check, *map(check_field, table.fields)))
    results = joined.withColumn("audited", members("image")).select(
        "row_id", "audit_id", checks
    )
    table_name = lit(table.name).alias("table_name")
    return results.dropna(subset="problem").select(
        table_name, "row_id", "column_name", "audit_id", "problem"
    )


def _to_variant(field: Field) -> Column:
    value = col(field.name)
    if field.type == TIMESTAMP_TYPE:
        value = substring_index(value.cast("string"), ".", 1)
    return coalesce(value.cast("variant"), parse_json(lit("null")))
