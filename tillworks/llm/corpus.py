"""Corpus table loading and the row, word and line helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop null IDs and keep one row per ID: the one whose JSON sorts last, regardless of input order.

    Only the IDs are shuffled unless there are duplicates.
    """
    non_null_df = df.filter(col(id_column).isNotNull())
    row_count, id_count = non_null_df.agg(count("*"), count_distinct(id_column)).first()
    if row_count == id_count:
        return non_null_df
    struct_df = non_null_df.select(id_column, struct("*").alias("row"))
    return (
        struct_df.groupBy(id_column)
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def explode_lines(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per non-blank line with ``doc_id``, ``columns``, zero-based ``line_number`` and ``line``."""
    lines_df = documents.select(
        "doc_id", *columns, posexplode(split("text", "\n")).alias("line_number", "line")
    )
    return lines_df.filter(col("line").rlike(WORD_PATTERN))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from ``text``. The text is unchanged if ``line_numbers`` is null."""
    lines = split(text, "\n")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    retained_lines = bound(
        lines,
        lambda all_lines: transform(
            retained_indices, lambda index: get(all_lines, index)
        ),
    )
    return when(line_numbers.isNull(), text).otherwise(array_join(retained_lines, "\n"))


def join_annotations(
    documents: DataFrame, annotations_df: DataFrame, **output_columns: Column
) -> DataFrame:
    """Left-join ``annotations_df`` on ``doc_id`` and add or replace ``output_columns`` in ``documents``.

    The expressions can reference ``text`` and the columns of ``annotations_df``. The document's own columns
    are nested in a struct during evaluation to avoid name collisions.
    """
    replaced_names = {name.lower() for name in output_columns}
    joined_df = documents.select("doc_id", struct("*").alias("document")).join(
        annotations_df, "doc_id", "left"
    )
    aliased_columns = (column.alias(name) for name, column in output_columns.items())
    annotated_df = joined_df.withColumn("text", col("document.text")).select(
        "document", *aliased_columns
    )
    passthrough_columns = (
        col("document")[name].alias(name)
        for name in documents.columns
        if name.lower() not in replaced_names
    )
    return annotated_df.select(*passthrough_columns, *output_columns)


def bound(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it in a loop."""
    return transform(array(value), func)[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the session's Arrow batches at a few megabytes, unless a byte limit is already configured.

    Spark's default of 10,000 rows per batch suits numeric data. With text, batches that large are buffered
    several times off-heap and would use hundreds of megabytes per core.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
