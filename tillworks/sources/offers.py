"""Normalize incoming records for the shop tables to a common staging schema, regardless of source.

A staged record has a unique ``source_id``, a ``received_at`` timestamp, and the insertable columns as
unvalidated strings. ``malformed`` flags records that could not be parsed. ``omitted`` lists the columns
missing from the record; these take their defaults, whereas an explicit null stays null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, lit, when

from tillworks.functions.json_objects import (
    has_key,
    get_json_string,
    parse_json_objects,
)
from tillworks.functions.text import parse_as
from tillworks.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    ROW_TIMESTAMP_FIELDS,
    Field,
    Table,
)

FEED_TARGET_TABLES = (PRODUCTS, ORDERS, ORDER_ITEMS)


def get_insertable_fields(table: Table) -> list[Field]:
    """Return the fields a staged record may set: all except the surrogate key and the row timestamps."""
    return [field for field in table.fields[1:] if field not in ROW_TIMESTAMP_FIELDS]


def cast_staged_value(field: Field) -> Column:
    """Cast a staged value to the field's type. Returns the default if omitted, or null if the cast fails."""
    default = field.default_at(col("received_at"))
    return when(array_contains("omitted", field.name), default).otherwise(
        parse_as(col(field.name), field.type)
    )


def is_type_mismatch(field: Field) -> Column:
    """Return whether a non-null staged value cannot be cast to the field's type."""
    return col(field.name).isNotNull() & parse_as(col(field.name), field.type).isNull()


def stage_rows(df: DataFrame, table: Table) -> DataFrame:
    """Convert rows with ``source_id``, ``received_at`` and a subset of the table's columns to the staging schema."""
    columns = [field.name for field in get_insertable_fields(table)]
    omitted_cols = [name for name in columns if name not in df.columns]
    return df.select(
        "source_id",
        "received_at",
        *(
            (lit(None) if name in omitted_cols else col(name))
            .cast("string")
            .alias(name)
            for name in columns
        ),
        lit(False).alias("malformed"),
        lit(omitted_cols).cast("array<string>").alias("omitted"),
    )


def stage_intake_records(intake_df: DataFrame) -> DataFrame:
    """Deduplicate and stage the customer records in the intake table."""
    return stage_rows(
        intake_df.distinct().withColumnRenamed("intake_id", "source_id"), CUSTOMERS
    )


def stage_feed_records(feed_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate and stage the JSON feed records that target ``table``, keeping the raw ``payload``."""
    deduped_df = (
        feed_df.filter(col("target_table") == table.name)
        .select("feed_id", "received_at", "payload")
        .distinct()
    )
    columns = [field.name for field in get_insertable_fields(table)]
    return parse_json_objects(deduped_df, offer=col("payload")).select(
        col("feed_id").alias("source_id"),
        "received_at",
        "payload",
        *(get_json_string("offer", name).alias(name) for name in columns),
        col("offer").isNull().alias("malformed"),
        array(*(when(~has_key("offer", name), name) for name in columns)).alias(
            "omitted"
        ),
    )


def stage_all_records(
    intake_df: DataFrame, feed_df: DataFrame
) -> dict[Table, DataFrame]:
    """Return the staged records for each of the four shop tables."""
    return {CUSTOMERS: stage_intake_records(intake_df)} | {
        table: stage_feed_records(feed_df, table) for table in FEED_TARGET_TABLES
    }
