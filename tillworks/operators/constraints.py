"""Validation of not-null, unique, length and type constraints, which Parquet tables do not enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count_if

from tillworks.operators.concurrency import run_concurrently
from tillworks.operators.frames import union_all
from tillworks.sources.schemas import Field, Table
from tillworks.sources.tables import write_table


class ConstraintError(ValueError):
    """Raised when rows violate table constraints. ``violations`` maps each violated constraint to its row count."""

    def __init__(self, table: Table, violations: Mapping[str, int]):
        summary = ", ".join(
            f"{constraint} in {count} rows"
            for constraint, count in sorted(violations.items())
        )
        super().__init__(f"{table.name}: {summary}")
        self.violations = violations


def exceeds_max_length(field: Field) -> Column:
    """Return whether the value exceeds the field's maximum length in code points, including trailing spaces."""
    return char_length(field.name) > field.max_length


def violations(df: DataFrame, table: Table) -> dict[str, int]:
    """Return the row count for each violated constraint, such as ``{"email duplicate": 2}``."""
    dtypes = dict(df.dtypes)
    conditions = {}
    for field in table.fields:
        value = col(field.name)
        if field.required:
            conditions[f"{field.name} not_null"] = value.isNull()
        if field.max_length:
            conditions[f"{field.name} too_long"] = exceeds_max_length(field)
        if dtypes[field.name] != field.type:
            conditions[f"{field.name} bad_value"] = (
                value.isNotNull() & value.try_cast(field.type).isNull()
            )
    count_dfs = [
        df.agg(
            *(
                count_if(condition).alias(constraint)
                for constraint, condition in conditions.items()
            )
        )
    ]

    for name in (field.name for field in table.fields if field.unique):
        duplicates_df = (
            df.filter(col(name).isNotNull())
            .groupBy(name)
            .count()
            .filter(col("count") > 1)
        )
        count_dfs.append(duplicates_df.agg(F.sum("count").alias(f"{name} duplicate")))
    violations_df = union_all(
        count_df.unpivot([], None, "rule", "rows") for count_df in count_dfs
    )
    return {constraint: count for constraint, count in violations_df.collect() if count}


def validate_and_write(
    tables: Mapping[Table, DataFrame], output_dir: str
) -> dict[Table, DataFrame]:
    """Write the tables if all of them pass validation. Otherwise raise ``ConstraintError`` and write nothing."""
    validate_constraints(tables)
    return run_concurrently(
        tables, lambda table: write_table(tables[table], output_dir, table)
    )


def validate_constraints(tables: Mapping[Table, DataFrame]) -> None:
    """Raise ``ConstraintError`` for the first table that has ``violations``."""
    for table, violation_counts in run_concurrently(
        tables, lambda table: violations(tables[table], table)
    ).items():
        if violation_counts:
            raise ConstraintError(table, violation_counts)
