"""Synthetic test corpora and pure Python reference implementations of the text primitives."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, create_df, collect_rows
from tillworks.plain_sql import get_reference_sql

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "no\u00a0break\u2003space\x1c😀 É\x00",
    "x" * 50_000,
    "\n\na\n\n",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "line words host size row document shard removed kept n_words n_removed_lines original_id component_id leaf "
    "lang_pred score epoch origin length piece segment turns blocks block floor position part label a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, num_words: int) -> str:
    """Generate random words that are, in practice, unique to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(5, 11)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame from the texts, with IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_dirty_rows(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Duplicate every row, append a third copy with a null ID, and add extra columns with conflicting names."""
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return (
        df.union(df).union(df.withColumn(id_col, lit(None))).withColumns(extra_columns)
    )


def assert_matches_reference_sql(
    spark: SparkSession, query, data_dir: str, table: str
) -> None:
    """Assert that the query matches its reference SQL in DuckDB, comparing only the columns the SQL returns."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(get_reference_sql(query))
    rows = collect_rows(query(spark, data_dir), *expected.columns)
    assert rows
    assert_same_rows(rows, expected.fetchall())
