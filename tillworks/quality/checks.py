"""Dry-run checks that report constraint violations before a load. Each takes staged records keyed by table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillworks.operators.constraints import exceeds_max_length
from tillworks.operators.frames import union_all
from tillworks.sources.offers import is_type_mismatch, get_insertable_fields
from tillworks.sources.schemas import Field, Table


def find_unique_violations(
    existing_dfs: Mapping[Table, DataFrame], staged_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the values of unique columns that occur more than once across existing and staged rows."""

    def select_key_values(df: DataFrame, field: Field, is_stored: bool) -> DataFrame:
        return df.select(lit(field.name), field.name, lit(is_stored)).toDF(
            "column_name", "key_value", "stored"
        )

    key_values = union_all(
        select_key_values(df, field, True).unionByName(
            select_key_values(staged_dfs[table], field, False)
        )
        for table, df in existing_dfs.items()
        for field in get_insertable_fields(table)
        if field.unique
    )
    return (
        key_values.dropna()
        .groupBy("column_name", "key_value")
        .agg(
            count_if("stored").alias("stored_rows"),
            count_if(~col("stored")).alias("offered_rows"),
        )
        .filter(col("stored_rows") + col("offered_rows") > 1)
    )


def count_missing_values(staged_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count and null count of each required column, excluding malformed records."""

    def count_column_nulls(table: Table, field: Field) -> Column:
        return struct(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            count("*").alias("offered_rows"),
            count_if(col(field.name).isNull()).alias("missing_rows"),
        )

    def count_table_nulls(table: Table, df: DataFrame) -> DataFrame:
        null_counts = array(
            *(
                count_column_nulls(table, field)
                for field in get_insertable_fields(table)
                if field.required
            )
        )
        return df.filter(~col("malformed")).agg(null_counts.alias("tallies"))

    return union_all(
        count_table_nulls(table, df) for table, df in staged_dfs.items()
    ).select(inline("tallies"))


def find_out_of_range_values(staged_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per staged string over its length limit (``too_long``) or invalid number (``bad_number``)."""

    def classify_violation(field: Field) -> Column:
        if field.max_length:
            return when(exceeds_max_length(field), "too_long")
        return when(is_type_mismatch(field), "bad_number")

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        bounded_fields = (
            f
            for f in get_insertable_fields(table)
            if f.max_length or f.type.startswith(("int", "decimal"))
        )
        violation_columns = (
            classify_violation(field).alias(field.name) for field in bounded_fields
        )
        checked_df = df.select(
            lit(table.name).alias("table_name"), "source_id", *violation_columns
        )
        return checked_df.unpivot(
            ["table_name", "source_id"], None, "column_name", "problem"
        )

    return union_all(check_table(table, df) for table, df in staged_dfs.items()).dropna(
        subset="problem"
    )
