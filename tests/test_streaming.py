"""Check that streaming jobs match the batch results regardless of arrival order or crashes."""

import os
import random
from contextlib import nullcontext
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward_shop
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_rows,
    write_data_dir,
)
from tillworks.reports.sales import sales_summary
from tillworks.sources.schemas import (
    AUDIT_LOG,
    CUSTOMERS,
    INDEX_ACCESS,
    INSERT_FEED,
    ORDERS,
    QUERY_LOG,
    ROW_CHANGES,
)
from tillworks.sources.tables import read_table, write_partitioned_by_month
from tillworks.streaming import monitoring, queries, shop
from tillworks.streaming.jobs import STATE_STORE_DEFAULTS, read_stream, replay_as_stream

# Maps each named query to its job, streaming input tables and static input tables.
JOBS = {
    queries.stream_feed_intake: (shop.feed_intake, [INSERT_FEED], []),
    queries.stream_sales_summary: (shop.live_sales_summary, [ORDERS], []),
    queries.stream_repeat_customers: (
        shop.live_repeat_customers,
        [ORDERS],
        [CUSTOMERS],
    ),
    queries.stream_customer_replica: (shop.customer_replica, [AUDIT_LOG], [CUSTOMERS]),
    queries.stream_statement_stats: (monitoring.live_statement_stats, [QUERY_LOG], []),
    queries.stream_table_bloat: (monitoring.live_table_bloat, [ROW_CHANGES], []),
    queries.stream_unindexed_statements: (
        monitoring.unindexed_statements,
        [QUERY_LOG, INDEX_ACCESS],
        [],
    ),
}


def write_landing_file(landing_dir: Path, table, rows) -> None:
    table_dir = landing_dir / table.name
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def simulate_crash_before_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_month_partitioned_table_is_streamed_without_copying(
    spark, awkward_dir, tmp_path
):
    orders = read_table(spark, awkward_dir, ORDERS)
    data_dir = str(tmp_path / "in")
    write_partitioned_by_month(orders, data_dir, ORDERS, "order_date")
    for _ in range(2):
        summary = queries.stream_sales_summary(spark, data_dir, str(tmp_path / "job"))
        assert_same_rows(
            collect_rows(summary),
            collect_rows(sales_summary(read_table(spark, data_dir, ORDERS))),
        )
        orders.write.mode("append").parquet(f"{ORDERS.path(data_dir)}/month=2030-01-01")
    assert not list(tmp_path.glob("job/replayed/*/pieces"))


def test_replay_rejects_modified_single_file_source(spark, tmp_path):
    for orders, expectation in [
        ([], nullcontext()),
        (awkward_shop.ORDERS, pytest.raises(ValueError, match="has changed")),
    ]:
        with expectation:
            replay_as_stream(
                spark,
                write_data_dir(tmp_path / "in", {ORDERS: orders}),
                ORDERS,
                str(tmp_path / "job"),
                batches=2,
            )


def test_out_of_order_update_does_not_restore_deleted_customer(spark, tmp_path):
    for audit_id, operation in [(9, "DELETE"), (8, "UPDATE")]:
        write_landing_file(
            tmp_path,
            AUDIT_LOG,
            [(audit_id, "customers", operation, None, None, '{"id": 1}', '{"id": 1}')],
        )
        audit_log = read_stream(
            spark, str(tmp_path / AUDIT_LOG.name), AUDIT_LOG, files_per_batch=1
        )
        job = shop.customer_replica(
            audit_log,
            create_df(spark, CUSTOMERS, [(1, "Ada"), (2, "Bo")]),
            str(tmp_path / "job"),
        )
        assert collect_rows(job.catch_up(), "customer_name") == [("Bo",)]


def test_index_scan_is_counted_once_regardless_of_arrival_order(spark, tmp_path):
    for batch_id, executions in enumerate([[], [(7, "2025-06-01")], []]):
        write_landing_file(tmp_path, QUERY_LOG, executions)
        write_landing_file(
            tmp_path,
            INDEX_ACCESS,
            [(scan_id, "2025-06-01", "public", None, 7) for scan_id in {0, batch_id}],
        )
        streams = [
            read_stream(spark, str(tmp_path / table.name), table, 1)
            for table in (QUERY_LOG, INDEX_ACCESS)
        ]
        result_df = monitoring.unindexed_statements(
            *streams, str(tmp_path / "job")
        ).catch_up()
        assert collect_rows(result_df, "index_scans") == (
            [(batch_id + 1,)] if batch_id else []
        )
        assert monitoring.get_pending_scans(
            spark, str(tmp_path / "job")
        ).read().count() == (0 if batch_id else 1)


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    for order_id in (0, 1):
        write_landing_file(tmp_path, ORDERS, [(order_id, 1, "2020-01-05", "completed")])
        if order_id:
            os.utime(tmp_path / ORDERS.name / "1.parquet", (86_400, 86_400))
        orders = read_stream(
            spark, str(tmp_path / ORDERS.name), ORDERS, files_per_batch=1
        )
        summary = shop.live_sales_summary(orders, str(tmp_path / "job")).catch_up()
        assert collect_rows(summary, "order_count") == [(order_id + 1,)]


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    write_landing_file(
        tmp_path, INSERT_FEED, [(i % 2, "2025-06-12", None, "") for i in range(50_000)]
    )
    job = shop.feed_intake(
        read_stream(spark, str(tmp_path / INSERT_FEED.name), INSERT_FEED, 1),
        str(tmp_path / "job"),
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 100
    )
    assert sorted(collect_rows(job.result(), "feed_id", "payload")) == [
        (0, ""),
        (1, ""),
    ]


def test_replay_runs_multiple_micro_batches_and_restores_session_conf(
    spark, awkward_dir, tmp_path
):
    orders = replay_as_stream(spark, awkward_dir, ORDERS, str(tmp_path), batches=4)
    query = shop.live_sales_summary(orders, str(tmp_path)).start(availableNow=True)
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 4 and sum(batch_sizes) <= len(awkward_shop.ORDERS)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)
