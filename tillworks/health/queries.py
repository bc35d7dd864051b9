"""Named queries that run the health reports on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.health import indexes, statements, storage
from tillworks.sources.folders import resolve_output_dir
from tillworks.sources.schemas import (
    INDEX_ACCESS,
    INDEX_CATALOG,
    QUERY_LOG,
    ROW_CHANGES,
    STORAGE_FILES,
)
from tillworks.sources.tables import read_table, read_tables, write_parquet


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total size of all data files in bytes."""
    return storage.dataset_size(read_table(spark, data_dir, STORAGE_FILES))


def table_bloat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's size, live rows and dead row versions, largest table first."""
    return storage.table_bloat(
        *read_tables(spark, data_dir, ROW_CHANGES, STORAGE_FILES)
    )


def vacuum_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables with enough dead row versions to warrant a vacuum, and their reclaimable space."""
    return storage.vacuum_candidates(
        *read_tables(spark, data_dir, ROW_CHANGES, STORAGE_FILES)
    )


def compact_row_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted change log containing only the latest version of each live row."""
    compacted_df = storage.compact_row_changes(read_table(spark, data_dir, ROW_CHANGES))
    return write_parquet(
        compacted_df, ROW_CHANGES.path(resolve_output_dir(spark, data_dir, output_dir))
    )


def bloat_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's cumulative live rows and dead row versions by day."""
    return storage.bloat_by_day(read_table(spark, data_dir, ROW_CHANGES))


def approx_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows that account for at least 0.2% of all updates."""
    return storage.find_hot_rows(read_table(spark, data_dir, ROW_CHANGES))


def slowest_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five statements with the highest mean execution time, excluding monitoring statements."""
    return statements.slowest_queries(read_table(spark, data_dir, QUERY_LOG))


def statement_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call count and execution time across statements that differ only in their literals."""
    return statements.statement_fingerprints(read_table(spark, data_dir, QUERY_LOG))


def approx_statement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each statement's median and tail latency."""
    return statements.statement_percentiles(read_table(spark, data_dir, QUERY_LOG))


def statement_regressions(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Find the statements whose median execution time more than doubled in the last week."""
    return statements.statement_regressions(
        read_table(spark, data_dir, QUERY_LOG), run_date=run_date
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent statements per hour."""
    return statements.peak_concurrency(read_table(spark, data_dir, QUERY_LOG))


def lock_wait_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root blocker in each blocked statement's lock wait chain."""
    return statements.lock_wait_roots(read_table(spark, data_dir, QUERY_LOG))


def blocking_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the statement fingerprints whose locks block other executions."""
    return statements.blocking_statements(read_table(spark, data_dir, QUERY_LOG))


def missing_index_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the time of slow executions with no index scan by statement fingerprint, to flag possible missing indexes."""
    return indexes.missing_index_suspects(
        *read_tables(spark, data_dir, QUERY_LOG, INDEX_ACCESS)
    )


def least_used_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten indexes with the fewest scans."""
    return indexes.least_used_indexes(
        *read_tables(spark, data_dir, INDEX_CATALOG, INDEX_ACCESS)
    )


def index_drop_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage for every non-primary-key index in the public schema."""
    return indexes.index_drop_candidates(
        *read_tables(spark, data_dir, INDEX_CATALOG, INDEX_ACCESS)
    )
