"""Test helpers for building small tables and comparing query results."""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.skew import MIN_SLICE_ROWS_CONF
from tillworks.plain_sql import get_reference_sql
from tillworks.sources import schemas
from tillworks.sources.schemas import Table

# End date of the sample and edge-case datasets.
SAMPLE_DATE = date(2025, 6, 18)

ALL_TABLES = [value for value in vars(schemas).values() if isinstance(value, Table)]

# Simulate large inputs on tiny tables by forcing hot-key splitting and disabling automatic broadcast joins.
LARGE_SCALE_CONF = {MIN_SLICE_ROWS_CONF: 2, "spark.sql.autoBroadcastJoinThreshold": -1}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(18,3)": pa.decimal128(18, 3),
}


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(
    table_or_ddl: Table | str, rows: Iterable[tuple | Mapping]
) -> pa.Table:
    """Build an Arrow table from a table definition or DDL schema string.

    Rows are dicts or tuples of the leading columns. Timestamps and decimals may be given as strings.
    """
    column_types = dict(
        field.split()
        for field in (
            table_or_ddl if isinstance(table_or_ddl, str) else table_or_ddl.schema
        ).split(", ")
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row))
        for row in rows
    ]

    def build_column(name: str) -> pa.Array:
        values = [record.get(name) for record in records]
        return pa.array(
            [None if value is None else str(value) for value in values]
        ).cast(ARROW_TYPES[column_types[name]])

    return pa.table({name: build_column(name) for name in column_types})


def create_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_or_ddl, rows),
        table_or_ddl if isinstance(table_or_ddl, str) else table_or_ddl.schema,
    )


def write_data_dir(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[tuple | Mapping]]
) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Tables without given rows are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            table.path(str(data_dir)),
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(table.path(data_dir))
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(table.stored_as)
    return connection.sql(statement)


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark tasks read from storage."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(job_tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert stage_ids
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], *, ordered: bool = False
) -> None:
    """Assert that the rows match, comparing floats with a tolerance and all other values exactly."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, type(value).__name__, value) for value in floats_last
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual, expected = (
        list(rows) if ordered else sorted(rows, key=sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: Callable, data_dir: str) -> int:
    """Assert that the result matches the query's reference SQL, and return the row count.

    Row order is checked only if the SQL has a top-level ORDER BY.
    """
    statement = get_reference_sql(query)
    expected = run_sql(data_dir, statement)
    rows = collect_rows(result_df)
    assert result_df.columns == expected.columns
    assert_same_rows(rows, expected.fetchall(), ordered="\nORDER BY" in statement)
    return len(rows)
