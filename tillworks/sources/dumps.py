"""Read and write table dumps in the tab-separated format that SQL databases use for bulk loads.

Each row is one line. Null is ``\\N``, and backslashes, tabs, line feeds and carriage returns in strings are
backslash-escaped. Timestamps have six fractional digits and no time zone. Spark's CSV source cannot read or write
this exact format.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    left,
    lit,
    octet_length,
    replace,
    rpad,
    split,
    split_part,
    substring_index,
    when,
    zeroifnull,
)

from tillworks.sources.folders import list_data_files
from tillworks.sources.schemas import TIMESTAMP_TYPE, Field, Table
from tillworks.sources.tables import WRITE_OPTIONS, conform_to_schema, write_table

NULL_MARKER = r"\N"
BACKSLASH = "\\"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


class DumpError(ValueError):
    """Raised when a dump is truncated or contains lines that do not match the table schema."""


def dump_table(df: DataFrame, dump_dir: str, table: Table) -> None:
    """Write the table as text files in its own subdirectory, overwriting any existing dump."""
    writer = (
        conform_to_schema(df, table)
        .select(_encode_row(table))
        .write.mode("overwrite")
        .options(**WRITE_OPTIONS)
    )
    writer.text(_path(dump_dir, table), compression="none", lineSep="\n")


def dump_bytes(spark: SparkSession, dump_dir: str, table: Table) -> int:
    """Return the total size of a table's dump files in bytes."""
    return (
        list_data_files(spark, _path(dump_dir, table))
        .agg(zeroifnull(F.sum("length")))
        .first()[0]
    )


def read_dump(
    spark: SparkSession,
    dump_dir: str,
    table: Table,
    *,
    staging_dir: str | None = None,
    size: int | None = None,
) -> DataFrame:
    """Read and validate a dump, casting values to the table's declared types.

    Args:
        staging_dir: a data directory to write the rows to during validation, so that the text is parsed only once.
            If validation fails, the staged data must not be used.
        size: the precomputed result of ``dump_bytes`` for the table, if available.

    Raises:
        DumpError: if a line is missing a required value or does not round-trip (re-encoding its parsed values as
            ``dump_table`` would gives different text), or if a file is truncated mid-line.
    """
    lines_df = spark.read.text(_path(dump_dir, table), lineSep="\n").withColumn(
        "cells", split("value", "\t")
    )
    decoded_cols = (
        _decode_value(get("cells", index), field).alias(field.name)
        for index, field in enumerate(table.fields)
    )
    decoded_df = lines_df.select("value", *decoded_cols)

    is_valid = col("value") == _encode_row(table)
    for field in table.fields:
        is_valid = (
            is_valid & col(field.name).isNotNull() if field.required else is_valid
        )
    flagged_df = decoded_df.withColumns(
        {"fits": is_valid, "line_bytes": octet_length("value") + 1}
    ).drop("value")
    metrics = count_if(~col("fits")).alias("misfits"), zeroifnull(
        F.sum("line_bytes")
    ).alias("line_bytes")
    if staging_dir:
        observation = Observation()
        result_df = write_table(
            flagged_df.observe(observation, *metrics), staging_dir, table
        )
        invalid_count = observation.get["misfits"]
        line_bytes = observation.get["line_bytes"]
    else:
        result_df = decoded_df.drop("value")
        invalid_count, line_bytes = flagged_df.agg(*metrics).first()

    if invalid_count:
        sample_line = (
            decoded_df.filter(~is_valid).select(left("value", lit(200))).first()[0]
        )
        raise DumpError(
            f"{invalid_count} lines do not fit {table.name}, such as {sample_line!r}."
        )
    if line_bytes != (dump_bytes(spark, dump_dir, table) if size is None else size):
        raise DumpError(f"A file of {table.name} does not end with a whole line.")
    return result_df


def _path(dump_dir: str, table: Table) -> str:
    return f"{dump_dir}/{table.name}"


def _encode_row(table: Table) -> Column:
    return concat_ws(
        "\t", *(_encode_value(col(field.name), field) for field in table.fields)
    )


def _encode_value(value: Column, field: Field) -> Column:
    text = value.cast("string")
    if field.type == TIMESTAMP_TYPE:
        microseconds = rpad(split_part(text, lit("."), lit(2)), 6, "0")
        text = concat(substring_index(text, ".", 1), lit("."), microseconds)
    if field.type == "string":
        for character, escape in {BACKSLASH: 2 * BACKSLASH, **ESCAPES}.items():
            text = replace(text, lit(character), lit(escape))
    return coalesce(text, lit(NULL_MARKER))


def _decode_value(raw_value: Column, field: Field) -> Column:
    if field.type != "string":
        return when(raw_value != NULL_MARKER, raw_value.try_cast(field.type))
    # Raw values never contain a line feed, so use one to mark escaped backslashes while decoding the other escapes.
    text = replace(raw_value, lit(2 * BACKSLASH), lit(BACKSLASH + "\n"))
    for character, escape in ESCAPES.items():
        text = replace(text, lit(escape), lit(character))
    return when(
        raw_value != NULL_MARKER, replace(text, lit(BACKSLASH + "\n"), lit(BACKSLASH))
    )
