"""Validate staged rows and append the valid ones to a table."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillworks.operators.constraints import ConstraintError, exceeds_max_length
from tillworks.operators.mutations import append, prepare_inserts, next_id
from tillworks.sources.offers import (
    is_type_mismatch,
    get_insertable_fields,
    cast_staged_value,
)
from tillworks.sources.schemas import Table
from tillworks.sources.tables import materialize, write_parquet, write_table


@dataclass(frozen=True)
class LoadResult:
    """Output of a load: the updated table, the inserted rows with their ``source_id``, and the rejected rows."""

    table: DataFrame
    loaded: DataFrame
    rejected: DataFrame

    def outcomes(self, offered: Iterable[str] = ()) -> DataFrame:
        """Return each staged row's ``outcome``: ``loaded``, with the inserted values, or the rejection reason.

        Rejected rows include only the raw string columns listed in ``offered``.
        """
        rejected_df = self.rejected.select(
            "source_id", col("reason").alias("outcome"), *offered
        )
        return self.loaded.withColumn("outcome", lit("loaded")).unionByName(
            rejected_df, allowMissingColumns=True
        )


def rejection_reason(table: Table) -> Column:
    """Return the first row-level validation rule that a staged row violates, or null if it passes."""
    fields = get_insertable_fields(table)
    null_violations = (col(field.name).isNull() for field in fields if field.required)
    type_violations = (
        is_type_mismatch(field) for field in fields if field.type != "string"
    )
    length_violations = (
        exceeds_max_length(field) for field in fields if field.max_length
    )
    return (
        when(col("malformed"), "malformed")
        .when(_any_of(null_violations), "not_null")
        .when(_any_of(type_violations), "bad_value")
        .when(_any_of(length_violations), "too_long")
    )


def with_rejection_reasons(
    staged_df: DataFrame, target_df: DataFrame, table: Table
) -> DataFrame:
    """Add a rejection ``reason`` column to the staged rows, null for valid rows.

    For unique columns, only the first valid row with each value is accepted, and only if the value is not already
    in the target. That row is found by aggregation and joined back on ``source_id``, so hot keys cause no skew.
    """
    validated_df = staged_df.withColumn("reason", rejection_reason(table))
    for column in (
        field.name for field in get_insertable_fields(table) if field.unique
    ):
        is_candidate = col("reason").isNull() & col(column).isNotNull()
        first_rows_df = (
            validated_df.filter(is_candidate)
            .groupBy(column)
            .agg(F.min("source_id").alias("source_id"))
        )
        accepted_ids_df = first_rows_df.join(target_df, column, "left_anti").select(
            "source_id", lit(True).alias("won")
        )
        reason = when(is_candidate & col("won").isNull(), "duplicate").otherwise(
            col("reason")
        )
        validated_df = (
            validated_df.join(accepted_ids_df, "source_id", "left")
            .withColumn("reason", reason)
            .drop("won")
        )
    return validated_df


def get_accepted_rows(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows with no rejection ``reason``, cast to the table's column types."""
    typed_columns = (
        cast_staged_value(field).alias(field.name)
        for field in get_insertable_fields(table)
    )
    return validated_df.filter(col("reason").isNull()).select(
        "source_id", "received_at", *typed_columns
    )


def write_rejected_rows(
    validated_df: DataFrame, table: Table, output_dir: str
) -> DataFrame:
    """Write the rows that have a rejection ``reason``, preserving their raw values."""
    rejected_df = validated_df.filter(col("reason").isNotNull()).drop(
        "malformed", "omitted"
    )
    return write_parquet(rejected_df, f"{output_dir}/rejected_{table.name}")


def load(
    staged_df: DataFrame,
    target_df: DataFrame,
    table: Table,
    output_dir: str,
    first_id: int | None = None,
) -> LoadResult:
    """Write ``target_df`` with the valid staged rows appended, along with the loaded and rejected rows.

    IDs are assigned in ``source_id`` order starting at ``first_id``, which defaults to the maximum existing ID
    plus one. Existing and new rows are committed in a single write, so a committed table always has its new rows.
    """
    validated_df = materialize(
        with_rejection_reasons(staged_df, target_df, table), "offers"
    )
    return load_validated(validated_df, target_df, table, output_dir, first_id)


def load_all_or_nothing(
    staged_dfs: Mapping[Table, DataFrame],
    target_dfs: Mapping[Table, DataFrame],
    output_dir: str,
) -> dict[Table, LoadResult]:
    """Load several tables if every staged row is valid. Otherwise raise ``ConstraintError`` and write nothing."""
    validated_dfs = {
        table: materialize(
            with_rejection_reasons(df, target_dfs[table], table), "offers"
        )
        for table, df in staged_dfs.items()
    }
    for table, df in validated_dfs.items():
        if reason_counts := dict(
            df.dropna(subset="reason").groupBy("reason").count().collect()
        ):
            raise ConstraintError(table, reason_counts)
    return {
        table: load_validated(df, target_dfs[table], table, output_dir)
        for table, df in validated_dfs.items()
    }


def load_validated(
    validated_df: DataFrame,
    target_df: DataFrame,
    table: Table,
    output_dir: str,
    first_id: int | None = None,
) -> LoadResult:
    """Like ``load``, for rows that already have a ``reason`` column. ``validated_df`` is read several times."""
    rejected_df = write_rejected_rows(validated_df, table, output_dir)
    first_id = next_id(target_df, table) if first_id is None else first_id
    inserts_df = prepare_inserts(
        get_accepted_rows(validated_df, table),
        table,
        "source_id",
        first_id,
        col("received_at"),
    )
    loaded_df = write_parquet(
        inserts_df.select("source_id", *table.columns),
        f"{output_dir}/loaded_{table.name}",
    )
    return LoadResult(
        write_table(append(target_df, loaded_df, table), output_dir, table),
        loaded_df,
        rejected_df,
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
