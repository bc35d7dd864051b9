"""Streaming jobs over the database's monitoring logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull
from pyspark.sql.types import StructType

from tillworks.functions.dates import hour_start
from tillworks.health.statements import (
    MONITORING_PATTERN,
    run_time_metrics,
    run_time_aggregates,
    get_timed_executions,
)
from tillworks.health.storage import (
    ROW_KEY_COLUMNS,
    TABLE_KEY_COLUMNS,
    bloat_metrics,
    row_states,
    get_write_events,
)
from tillworks.operators.frames import union_all
from tillworks.operators.skew import skew_join
from tillworks.sources.batched_table import BatchedTable
from tillworks.sources.tables import write_parquet
from tillworks.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    create_foreach_batch_job,
)

EXECUTIONS_SCHEMA = "exec_id bigint, started_at timestamp_ntz, exec_ms decimal(18,3), index_scans bigint"
PENDING_SCANS_SCHEMA = "exec_id bigint, scan_id bigint, scanned_at timestamp_ntz"


def live_statement_stats(query_log: DataFrame, folder: str) -> StreamJob:
    """Maintain hourly call counts and run times per statement, excluding monitoring statements."""
    group_keys = ["hour_start", "query_text"]
    executions_df = (
        get_timed_executions(query_log)
        .filter(~col("query_text").like(MONITORING_PATTERN))
        .select(
            "exec_id",
            hour_start("started_at").alias("hour_start"),
            "query_text",
            "exec_ms",
        )
    )
    totals_df = (
        deduplicate_stream(executions_df, "exec_id")
        .groupBy(*group_keys)
        .agg(*run_time_aggregates())
    )
    stats_table = BatchedTable(
        query_log.sparkSession,
        f"{folder}/statement_stats",
        totals_df.schema,
        group_keys,
    )
    output_cols = [*group_keys, "calls", *run_time_metrics()]
    return create_foreach_batch_job(
        totals_df,
        folder,
        stats_table.upsert,
        lambda: stats_table.read().select(*output_cols),
    )


def live_table_bloat(row_changes: DataFrame, folder: str) -> StreamJob:
    """Maintain counts of live rows and dead row versions per table.

    The stream tracks the state of every row. Table counts are updated incrementally with the delta between
    the new and previous state of the rows in each micro-batch, which avoids a full recount.
    """
    spark = row_changes.sparkSession
    states_df = row_states(
        deduplicate_stream(get_write_events(row_changes).drop("changed_at"), "seq")
    )
    states_table = BatchedTable(
        spark,
        f"{folder}/row_states",
        states_df.schema,
        ROW_KEY_COLUMNS,
        sorted_by="row_key",
    )
    counts_table = BatchedTable(
        spark,
        f"{folder}/table_counts",
        states_df.drop("row_key").schema,
        TABLE_KEY_COLUMNS,
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        updated_df = states_table.upsert(batch_id, batch_df)
        previous_df = states_table.read(before=batch_id, matching=updated_df)
        retractions_df = previous_df.withColumns(
            {"versions": -col("versions"), "live": -col("live")}
        )
        combined_df = union_all(
            [
                updated_df.drop("row_key"),
                retractions_df.drop("row_key"),
                counts_table.read(before=batch_id),
            ]
        )
        counts_table.upsert(
            batch_id,
            combined_df.groupBy(*TABLE_KEY_COLUMNS).agg(
                *(F.sum(name).alias(name) for name in ("versions", "live"))
            ),
        )

    return create_foreach_batch_job(
        states_df,
        folder,
        process_batch,
        lambda: counts_table.read().select(*TABLE_KEY_COLUMNS, *bloat_metrics()),
    )


def unindexed_statements(
    query_log: DataFrame,
    index_access: DataFrame,
    folder: str,
    scan_window: timedelta = timedelta(minutes=10),
    slow_ms: int = 1000,
) -> StreamJob:
    """Count the index scans within ``scan_window`` after each execution starts, and flag slow executions with none.

    A stream-stream outer join requires a watermark, which would drop late rows. Instead, the streams are unioned
    and each scan is joined to its stored execution. Scans that arrive early are buffered until the execution arrives.
    """
    spark = query_log.sparkSession
    executions_table = BatchedTable(
        spark,
        f"{folder}/executions",
        StructType.fromDDL(EXECUTIONS_SCHEMA),
        ["exec_id"],
        "exec_id",
    )
    pending_table = get_pending_scans(spark, folder)
    attributed_scans_df = index_access.select(*pending_table.schema.names).dropna(
        subset="exec_id"
    )
    combined_df = query_log.select("exec_id", "started_at", "exec_ms").unionByName(
        attributed_scans_df, allowMissingColumns=True
    )
    events_df = deduplicate_stream(combined_df, "exec_id", "scan_id")

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Materialize the batch: it is read several times below, and each read would rerun the stateful deduplication.
        write_parquet(batch_df, f"{folder}/current_batch")
        new_events_df = spark.read.schema(events_df.schema).parquet(
            f"{folder}/current_batch"
        )
        new_scans_df = new_events_df.filter(col("scan_id").isNotNull()).select(
            *pending_table.schema.names
        )
        new_executions_df = new_events_df.filter(col("scan_id").isNull()).select(
            "exec_id", "started_at", "exec_ms"
        )
        existing_df = executions_table.read(
            before=batch_id, matching=new_scans_df.select("exec_id").distinct()
        )
        executions_df = write_parquet(
            new_executions_df.unionByName(existing_df, allowMissingColumns=True),
            f"{folder}/current_executions",
        )
        pending_df = pending_table.read(
            before=batch_id, matching=new_executions_df
        ).withColumn("waited", lit(True))
        scans_df = write_parquet(
            new_scans_df.withColumn("waited", lit(False)).unionByName(pending_df),
            f"{folder}/current_scans",
        )
        joined_df = skew_join(
            scans_df, executions_df, ["exec_id"], "left", spread_by="scan_id"
        )

        in_window = col("scanned_at").between(
            col("started_at"), col("started_at") + scan_window
        )
        scan_counts_df = joined_df.filter(in_window).groupBy("exec_id").count()
        total_scans = zeroifnull("index_scans") + zeroifnull("count")
        executions_table.upsert(
            batch_id,
            executions_df.join(scan_counts_df, "exec_id", "left").withColumn(
                "index_scans", total_scans
            ),
        )
        pending_table.upsert(
            batch_id,
            joined_df.filter("waited OR started_at IS NULL"),
            deleted=col("waited"),
        )

    def read_result() -> DataFrame:
        is_slow = coalesce(col("exec_ms") > slow_ms, lit(False))
        return executions_table.read().withColumn(
            "slow_unindexed", is_slow & (col("index_scans") == 0)
        )

    return create_foreach_batch_job(events_df, folder, process_batch, read_result)


def get_pending_scans(spark: SparkSession, folder: str) -> BatchedTable:
    """Return the table of scans whose execution the ``unindexed_statements`` job in ``folder`` has not yet received."""
    schema = StructType.fromDDL(PENDING_SCANS_SCHEMA)
    return BatchedTable(
        spark,
        f"{folder}/early_scans",
        schema,
        ["exec_id", "scan_id"],
        sorted_by="exec_id",
    )
