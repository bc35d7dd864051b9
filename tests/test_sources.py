"""Test table writes, scratch directories and batched upserts."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, create_df, collect_rows
from tillworks.sources.batched_table import BatchedTable
from tillworks.sources.folders import (
    CHECKPOINT_DIR_CONF,
    list_subdirs,
    resolve_output_dir,
    create_scratch_dir,
)
from tillworks.sources.schemas import ORDERS
from tillworks.sources.tables import (
    read_table,
    write_parquet,
    write_partitioned_by_month,
)


def test_write_without_replace_keeps_complete_table_but_overwrites_partial_write(
    spark, tmp_path, settings
):
    path = str(tmp_path / "table")
    with settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}):
        write_parquet(spark.range(1), path)
    assert write_parquet(spark.range(2), path, replace=False).count() == 1
    (tmp_path / "table" / "_SUCCESS").unlink()
    assert write_parquet(spark.range(3), path, replace=False).count() == 3


def test_write_rejects_overwriting_its_own_source(spark, tmp_path):
    path = str(tmp_path / "old café")
    df = write_parquet(spark.range(3), path)
    with pytest.raises(ValueError, match="read from it"):
        write_parquet(df.filter("id > 0"), path)
    assert df.count() == 3
    for _ in range(2):
        assert write_parquet(df, str(tmp_path / "old")).count() == 3


def test_orders_partitioned_by_month_round_trip(spark, awkward_dir, tmp_path):
    orders = read_table(spark, awkward_dir, ORDERS)
    write_partitioned_by_month(orders, str(tmp_path), ORDERS, "order_date")
    partition_dirs = {
        path.name for path in Path(ORDERS.path(str(tmp_path))).glob("month=*")
    }
    assert {
        "month=2020-02-01",
        "month=2025-07-01",
        "month=__HIVE_DEFAULT_PARTITION__",
    } <= partition_dirs
    assert_same_rows(
        collect_rows(read_table(spark, str(tmp_path), ORDERS)), collect_rows(orders)
    )


def test_partitioned_overwrite_removes_stale_partitions(
    spark, awkward_dir, tmp_path, settings
):
    orders = read_table(spark, awkward_dir, ORDERS)
    with settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_partitioned_by_month(orders, str(tmp_path), ORDERS, "order_date")
        assert (
            write_partitioned_by_month(
                orders.filter("order_id = 1"), str(tmp_path), ORDERS, "order_date"
            ).count()
            == 1
        )


def test_output_dir_must_differ_from_input_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="must differ"):
        resolve_output_dir(spark, str(tmp_path), f"file://{tmp_path}/")


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "trial")
    second_dir = create_scratch_dir(spark, "trial")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir.startswith(checkpoint_dir) and first_dir != second_dir


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=fake_context), "trial")


def test_batched_table_matches_dict_model_across_retries_and_compactions(
    spark, tmp_path
):
    schema = "key int, value int"
    table = BatchedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(schema),
        ["key"],
        sorted_by="key",
        merge_width=2,
    )
    snapshots = [{}]
    for batch_id in range(6):
        changes = {
            batch_id: batch_id,
            batch_id // 2: -batch_id,
            None: batch_id,
            100 + batch_id: 1,
            98 + batch_id: None,
        }
        for _ in range(2):
            table.upsert(
                batch_id,
                create_df(spark, schema, changes.items()).coalesce(1),
                deleted=col("value").isNull(),
            )
        snapshots.append(
            {
                key: value
                for key, value in (snapshots[-1] | changes).items()
                if value is not None
            }
        )

    assert table.batches() == list(range(6))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
    for batch_id, snapshot in enumerate(snapshots):
        assert_same_rows(collect_rows(table.read(before=batch_id)), snapshot.items())
    lookup_keys_df = create_df(spark, "key int", [(1,), (None,), (99,)])
    assert dict(collect_rows(table.read(matching=lookup_keys_df))) == {1: -3, None: 5}
    referenced_dirs = {
        Path(file).parent.name
        for before in (5, None)
        for file in table.read(before).inputFiles()
    }
    assert table.unused_folders() and not referenced_dirs & {
        Path(path).name for path in table.unused_folders()
    }


def test_small_batches_avoid_full_scan_and_rewrite_of_large_table(
    spark, tmp_path, settings
):
    table = BatchedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("id bigint"),
        ["id"],
        sorted_by="id",
        merge_width=2,
    )
    table.upsert(
        0,
        spark.range(1_000_000, numPartitions=1).select(
            (col("id") * 7919 % 1_000_000).alias("id")
        ),
    )
    for batch_id in range(1, 5):
        table.upsert(batch_id, spark.range(batch_id, numPartitions=1))
    compacted_dirs = [
        name
        for name in list_subdirs(spark, str(tmp_path))
        if len(set(name.split("-"))) == 2
    ]
    assert compacted_dirs and not any(
        name.startswith("0000000000") for name in compacted_dirs
    )

    with settings({"spark.sql.adaptive.enabled": False}):
        matched_df = table.read(
            matching=create_df(spark, "id bigint", [(2,), (500_000,), (999_999,)])
        )
        assert sorted(collect_rows(matched_df)) == [(2,), (500_000,), (999_999,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000


def test_batched_table_ignores_failed_batch(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), StructType.fromDDL("id bigint"), ["id"])
    table.upsert(0, spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            1,
            spark.range(9).select(
                when(col("id") < 8, 5).otherwise(raise_error("lost")).alias("id")
            ),
        )
    assert table.batches() == [0] and table.read().count() == 2


def test_unscalable_plan_is_detected_even_when_result_is_materialized(spark, tmp_path):
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        write_parquet(
            spark.range(2).crossJoin(spark.range(2).toDF("other")), str(tmp_path)
        )
