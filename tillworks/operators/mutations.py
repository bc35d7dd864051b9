"""Insert, update, delete and merge as DataFrame transformations.

Parquet tables cannot be modified in place, so each function returns the updated table for the caller
to write to a new location.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from tillworks.operators.windows import with_serial_ids
from tillworks.sources.schemas import Table
from tillworks.sources.tables import conform_to_schema


def next_id(df: DataFrame, table: Table) -> int:
    """Return the maximum id in ``df`` plus one, or 1 for an empty table."""
    return df.agg(zeroifnull(F.max(table.key))).first()[0] + 1


def with_defaults(df: DataFrame, table: Table, now: Column) -> DataFrame:
    """Add the table columns missing from ``df`` with their default values. Existing nulls are preserved."""
    missing_fields = (field for field in table.fields if field.name not in df.columns)
    return df.withColumns(
        {field.name: field.default_at(now) for field in missing_fields}
    )


def prepare_inserts(
    df: DataFrame, table: Table, order_by: str, first_id: int, now: Column
) -> DataFrame:
    """Assign serial ids in the order of the unique column ``order_by`` and add missing columns with their defaults."""
    return with_defaults(with_serial_ids(df, table.key, order_by, first_id), table, now)


def append(target_df: DataFrame, inserts_df: DataFrame, table: Table) -> DataFrame:
    """Append ``inserts_df`` to ``target_df``, dropping columns that are not in the table schema."""
    return conform_to_schema(target_df, table).unionByName(
        conform_to_schema(inserts_df, table)
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where ``condition`` is true. The condition and all assignments use the pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def merge(
    target_df: DataFrame,
    changes_df: DataFrame,
    table: Table,
    updated_columns: Sequence[str],
) -> DataFrame:
    """Merge ``changes_df`` (one row per key, with the table's columns and an ``action``) into ``target_df``.

    An ``inserted`` row is appended in full, an ``updated`` row overwrites only ``updated_columns``,
    and a ``deleted`` row is removed.
    """
    action = col("action")
    non_inserts_df = changes_df.filter(action != "inserted").select(
        table.key, action, struct(*updated_columns).alias("new")
    )
    remaining_df = delete_where(
        target_df.join(non_inserts_df, table.key, "left"), action == "deleted"
    )
    updated_df = update_where(
        remaining_df,
        action == "updated",
        {name: col("new")[name] for name in updated_columns},
    )
    return append(updated_df, changes_df.filter(action == "inserted"), table)
