"""Query log analysis: slow statements, performance regressions, concurrency and lock contention."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    substring,
    when,
)

from tillworks.functions.dates import hour_start, day_start
from tillworks.functions.numbers import safe_divide, rounded_ratio
from tillworks.functions.text import statement_fingerprint
from tillworks.operators.graphs import resolve_roots
from tillworks.operators.skew import skew_join
from tillworks.operators.windows import compute_exact_medians, with_window_columns

# LIKE pattern for monitoring statements, which only read the database's own statistics views.
MONITORING_PATTERN = "%pg_stat%"

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def get_timed_executions(query_log: DataFrame) -> DataFrame:
    """Return executions with a non-null query text and run time. Duplicates are not removed."""
    return query_log.filter(col("query_text").isNotNull() & col("exec_ms").isNotNull())


def run_time_aggregates() -> list[Column]:
    """Return aggregate expressions for the execution count and the total and maximum run time."""
    return [
        count("*").alias("calls"),
        F.sum("exec_ms").alias("total_ms"),
        F.max("exec_ms").alias("max_ms"),
    ]


def run_time_metrics() -> list[Column]:
    """Return total, mean and maximum run time columns, derived from the output of ``run_time_aggregates``."""
    total_ms = col("total_ms")
    return [
        total_ms.cast("decimal(28,3)"),
        safe_divide(total_ms, col("calls")).alias("mean_ms"),
        col("max_ms"),
    ]


def slowest_queries(
    query_log: DataFrame, limit: int = 5, exclude: str = MONITORING_PATTERN
) -> DataFrame:
    """Return the statements with the highest mean run time, grouped by full query text."""
    total_ms = col("total_ms")
    calls = col("calls")
    return (
        _distinct_run_times(query_log)
        .groupBy("query_text")
        .agg(*run_time_aggregates())
        .filter(~col("query_text").like(exclude))
        .orderBy((total_ms / calls).desc(), "query_text")
        .limit(limit)
        .select(
            substring("query_text", 1, 60).alias("query_preview"),
            "calls",
            rounded_ratio(total_ms, calls).alias("avg_ms"),
            total_ms.cast("decimal(28,2)"),
        )
    )


def statement_fingerprints(query_log: DataFrame) -> DataFrame:
    """Aggregate calls and run time by statement fingerprint. Each distinct query text is normalized only once."""
    return (
        _distinct_run_times(query_log)
        .groupBy("query_text")
        .agg(*run_time_aggregates())
        .groupBy(statement_fingerprint("query_text").alias("fingerprint"))
        .agg(
            F.sum("calls").alias("calls"),
            count("*").alias("variants"),
            F.sum("total_ms").alias("total_ms"),
            F.max("max_ms").alias("max_ms"),
        )
        .select("fingerprint", "calls", "variants", *run_time_metrics())
    )


def statement_percentiles(query_log: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 run time of each statement."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "exec_ms", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    stats_df = (
        _distinct_run_times(query_log)
        .groupBy("query_text")
        .agg(count("*").alias("calls"), estimates.alias("ms"))
    )
    return stats_df.select(
        "query_text",
        "calls",
        *(
            col("ms")[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
    )


def statement_regressions(
    query_log: DataFrame,
    days: int = 7,
    min_calls: int = 5,
    factor: int = 2,
    run_date: date | None = None,
) -> DataFrame:
    """Find statements whose exact median run time in the last ``days`` exceeds ``factor`` times the earlier median."""
    in_recent_period = col("started_at") >= day_start(run_date) - timedelta(days=days)
    executions_df = get_timed_executions(query_log).select(
        "exec_id", "query_text", in_recent_period.alias("recent"), "exec_ms"
    )
    medians_df = compute_exact_medians(
        executions_df.distinct(),
        ["query_text", "recent"],
        "exec_ms",
        "exec_id",
        like=executions_df,
    )

    def get_period_value(column: str, is_recent: bool) -> Column:
        return F.max(when(col("recent") == is_recent, col(column)))

    comparison_df = (
        medians_df.filter(col("value_count") >= min_calls)
        .groupBy("query_text")
        .agg(
            get_period_value("value_count", False).alias("earlier_calls"),
            get_period_value("value_count", True).alias("recent_calls"),
            get_period_value("median", False).alias("before"),
            get_period_value("median", True).alias("now"),
        )
    )
    earlier_median = col("before")
    recent_median = col("now")
    return comparison_df.filter(
        (earlier_median > 0) & (recent_median > factor * earlier_median)
    ).select(
        "query_text",
        "earlier_calls",
        "recent_calls",
        earlier_median.cast("double").alias("earlier_median_ms"),
        recent_median.cast("double").alias("recent_median_ms"),
        safe_divide(recent_median, earlier_median).alias("slowdown"),
    )


def peak_concurrency(query_log: DataFrame) -> DataFrame:
    """Return each hour's peak concurrency, measured at statement start times, and when it was first reached.

    Start events count +1 and end events -1, so the cumulative sum over time is the number of running statements.
    """
    executions_df = query_log.filter(col("exec_ms") > 0).select(
        "exec_id", "started_at", "exec_ms"
    )
    ended_at = col("started_at") + lit(timedelta(milliseconds=1)) * col("exec_ms")
    start_event = struct(col("started_at").alias("moment"), lit(1).alias("step"))
    end_event = struct(ended_at.alias("moment"), lit(-1).alias("step"))
    event_columns = ["exec_id", inline(array(start_event, end_event))]
    timeline_df = with_window_columns(
        executions_df.distinct().select(*event_columns),
        [],
        ["moment"],
        sums={"running": "step"},
        spread_ties_by="exec_id",
        like=executions_df.select(*event_columns),
    )
    peak = F.min(struct(-col("running"), "moment", "running"))
    return (
        timeline_df.filter(col("step") == 1)
        .groupBy(hour_start("moment").alias("hour_start"))
        .agg(
            count("*").alias("started"),
            peak["running"].alias("peak_running"),
            peak["moment"].alias("peak_at"),
        )
    )


def lock_wait_roots(query_log: DataFrame) -> DataFrame:
    """Trace each blocked execution to its root blocker, with outcome ``resolved``, ``unlogged`` or ``deadlock``."""
    is_blocked = col("blocked_by").isNotNull()
    chains_df = resolve_roots(
        query_log.filter(is_blocked)
        .select("exec_id", "blocked_by")
        .distinct()
        .toDF("node", "parent")
    )
    unblocked_df = (
        query_log.filter(~is_blocked).select(col("exec_id").alias("root")).distinct()
    )
    logged_roots_df = unblocked_df.join(
        chains_df.select("root").distinct(), "root", "left_semi"
    )
    joined_df = skew_join(
        chains_df,
        logged_roots_df.withColumn("logged", lit(True)),
        ["root"],
        "left",
        spread_by="node",
    )
    outcome = (
        when(col("root").isNull(), "deadlock")
        .when(col("logged"), "resolved")
        .otherwise("unlogged")
    )
    return joined_df.select(
        col("node").alias("exec_id"),
        outcome.alias("outcome"),
        col("root").alias("root_exec_id"),
        "depth",
    )


def blocking_statements(query_log: DataFrame) -> DataFrame:
    """Aggregate root blockers by fingerprint, with the number of blocked executions and the longest wait chain."""
    root_blockers_df = (
        lock_wait_roots(query_log)
        .groupBy(col("root_exec_id").alias("exec_id"))
        .agg(count("*").alias("blocked"), F.max("depth").alias("depth"))
    )
    return (
        root_blockers_df.join(
            query_log.select("exec_id", "query_text").dropna().distinct(), "exec_id"
        )
        .groupBy(statement_fingerprint("query_text").alias("fingerprint"))
        .agg(
            count("*").alias("blocking_executions"),
            F.sum("blocked").alias("blocked_executions"),
            F.max("depth").alias("longest_chain"),
        )
    )


def _distinct_run_times(query_log: DataFrame) -> DataFrame:
    return (
        get_timed_executions(query_log)
        .select("exec_id", "query_text", "exec_ms")
        .distinct()
    )
