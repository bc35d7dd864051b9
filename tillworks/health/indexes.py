"""Index usage reports: find underused indexes and statements that may need an index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillworks.functions.numbers import format_bytes
from tillworks.health.statements import MONITORING_PATTERN, statement_fingerprints

INDEX_KEY_COLUMNS = ["schemaname", "indexname"]

# LIKE pattern matching primary key index names.
PRIMARY_KEY_PATTERN = "%_pkey"


def least_used_indexes(
    index_catalog: DataFrame, index_access: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the catalog indexes with the fewest scans and their sizes, unused indexes first."""
    scan_counts_df = index_access.groupBy(*INDEX_KEY_COLUMNS).agg(
        count_distinct("scan_id").alias("idx_scan")
    )
    index_size = format_bytes(col("size_bytes")).alias("index_size")
    return (
        index_catalog.join(scan_counts_df, INDEX_KEY_COLUMNS, "left")
        .fillna(0, ["idx_scan"])
        .orderBy("idx_scan", "index_id")
        .limit(limit)
        .select("schemaname", "tablename", "indexname", "idx_scan", index_size)
    )


def index_drop_candidates(
    index_catalog: DataFrame, index_access: DataFrame, schema: str = "public"
) -> DataFrame:
    """Return a schema's non-primary-key indexes with their usage counts and last scan time."""
    is_droppable = (col("schemaname") == schema) & ~col("indexname").like(
        PRIMARY_KEY_PATTERN
    )
    usage_df = (
        index_access.filter(is_droppable)
        .distinct()
        .groupBy("indexname")
        .agg(
            count("*").alias("idx_scan"),
            count_distinct("exec_id").alias("executions"),
            F.max("scanned_at").alias("last_scan"),
        )
    )
    candidates_df = index_catalog.filter(is_droppable).select(
        "indexname", "tablename", "size_bytes"
    )
    return candidates_df.join(usage_df, "indexname", "left").fillna(
        0, ["idx_scan", "executions"]
    )


def missing_index_suspects(
    query_log: DataFrame, index_access: DataFrame, slow_ms: int = 1000
) -> DataFrame:
    """Aggregate call count and execution time by statement fingerprint for slow executions with no index scan."""
    slow_df = query_log.filter(
        (col("exec_ms") > slow_ms) & ~col("query_text").like(MONITORING_PATTERN)
    )
    executions_df = slow_df.select("exec_id", "query_text", "exec_ms").distinct()
    return statement_fingerprints(
        executions_df.join(
            index_access.select("exec_id").distinct(), "exec_id", "left_anti"
        )
    )
