"""Helpers for running streaming jobs and replaying stored tables as streams."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.operators.frames import union_all
from tillworks.sources.folders import (
    list_data_files,
    is_committed,
    is_directory,
    is_local,
)
from tillworks.sources.schemas import Table
from tillworks.sources.tables import read_table, write_parquet

# State grows unbounded without a watermark, so keep it off-heap in RocksDB and use changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and a callable that reads its output.

    The checkpoint is stored under ``folder``, so a job recreated with the same directory resumes where it stopped.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger_kwargs) -> StreamingQuery:
        """Start the query with the given ``DataStreamWriter.trigger`` arguments, or with the default trigger.

        Configs already set on the session take precedence over ``STATE_STORE_DEFAULTS``.
        """
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        defaults = dict(STATE_STORE_DEFAULTS)
        if is_local(self.spark):
            # State partitions are never coalesced, and the default of 200 would overload one machine in every batch.
            defaults["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        unset_keys = [key for key in defaults if self.spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, defaults[key])
            return (
                writer.trigger(**trigger_kwargs) if trigger_kwargs else writer
            ).start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def create_foreach_batch_job(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[int, DataFrame], object],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Create a job that calls ``process_batch`` with each micro-batch's ID and its new or updated rows.

    After a failure, the last micro-batch is retried with the same batch ID.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_id, batch_df)
    )
    return StreamJob(stream_df.sparkSession, job_dir, writer, read_result)


def deduplicate_stream(stream_df: DataFrame, *id_columns: str) -> DataFrame:
    """Deduplicate an at-least-once stream on ``id_columns``, no matter how late the duplicates arrive.

    Streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so a producer stuck resending
    one row would overload a single task. Each Arrow batch is therefore deduplicated map-side first.
    """

    def deduplicate_arrow_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(list(id_columns))


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files under ``path``, recursively, using the table's declared schema."""
    # With the default maxFileAge, Spark ignores new files whose modification time is over a week behind the newest.
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(table.schema).options(**options).parquet(path)


def replay_as_stream(
    spark: SparkSession, data_dir: str, table: Table, job_dir: str, batches: int
) -> DataFrame:
    """Replay a stored table in about ``batches`` micro-batches. A restarted job picks up newly added files.

    A table directory is always streamed in place. Spark never splits a file across micro-batches, so if the table
    is a single file on the first run, that file is streamed from chunks under ``job_dir`` and the original is skipped.

    Raises:
        ValueError: if that file was later modified or deleted, since new rows cannot be distinguished from old ones.
    """
    path = table.path(data_dir)
    chunks_dir = f"{job_dir}/replayed/{table.name}/pieces"
    files_df = list_data_files(spark, path)
    manifest_path = f"{job_dir}/replayed/{table.name}/divided_file"
    file_count = files_df.count()
    if file_count == 1 and not is_committed(spark, manifest_path):
        df = read_table(spark, data_dir, table).filter(
            col("_metadata.file_path") == files_df.first().path
        )
        write_parquet(df, chunks_dir, max_rows_per_file=math.ceil(df.count() / batches))
    chunked_file = write_parquet(
        files_df.limit(int(file_count == 1)), manifest_path, replace=False
    ).first()
    if (
        chunked_file
        and files_df.filter(col("version") == chunked_file.version).isEmpty()
    ):
        raise ValueError(
            f"{chunked_file.path} has changed since the job in {job_dir} read it. Start it in a new folder."
        )

    streams = []
    if is_directory(spark, path):
        source_df = read_stream(
            spark, path, table, max(1, math.ceil(file_count / batches))
        )
        streams.append(
            source_df.filter(col("_metadata.file_path") != chunked_file.path)
            if chunked_file
            else source_df
        )
    if chunked_file:
        streams.append(
            read_stream(
                spark,
                chunks_dir,
                table,
                math.ceil(list_data_files(spark, chunks_dir).count() / batches),
            )
        )
    return union_all(streams)
