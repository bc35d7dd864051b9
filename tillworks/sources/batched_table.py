"""A merge-on-read Parquet table updated by numbered batches of upserts and deletes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, row_number, zeroifnull
from pyspark.sql.types import StructType

from tillworks.sources.folders import list_subdirs, is_committed, get_dir_size
from tillworks.sources.tables import write_parquet

MAX_LOOKUP_RANGES = 32


class _BatchSegment(NamedTuple):
    """A directory containing the rows of batches ``first`` through ``last``, inclusive."""

    first: int
    last: int


@dataclass(frozen=True)
class BatchedTable:
    """A log-structured table: each batch writes its own segment, and reads return the latest row per key.

    Write cost is proportional to the changed rows, and retrying a failed batch overwrites the previous attempt.
    The newest segments are compacted once at least ``merge_width`` of them have a combined size of at least twice
    the oldest among them. This keeps read and write amplification logarithmic.

    If ``sorted_by`` names an integer key column, segments are sorted by it so that lookups skip most of the data.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    sorted_by: str | None = None
    merge_width: int = 8

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches."""
        return [
            segment.last
            for segment in self._listed()
            if segment.first == segment.last and self._is_complete(segment)
        ]

    def upsert(
        self, batch_id: int, df: DataFrame, deleted: Column | bool = False
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the stored rows. Batch IDs increase from 0.

        Rows for which ``deleted`` is true are written as tombstones that delete their key.
        """
        typed_cols = (col(field.name).cast(field.dataType) for field in self.schema)
        metadata_cols = lit(batch_id).cast("bigint").alias("_batch"), lit(
            deleted
        ).alias("_deleted")
        self._write(
            _BatchSegment(batch_id, batch_id), df.select(*typed_cols, *metadata_cols)
        )
        self._merge(self._parts(before=batch_id + 1))
        return self._visible(self._scan([_BatchSegment(batch_id, batch_id)]))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        If ``matching`` is given, apply a null-safe semi join to it on the key columns it contains.
        """
        segments = self._parts(before)
        df = self._scan(segments)
        if matching is not None and segments:
            join_keys = [key for key in self.keys if key in matching.columns]
            if self.sorted_by:
                df = df.filter(_build_key_range_filter(matching, self.sorted_by))
            lookup_df = matching.select(
                *(col(key).alias(f"_{key}") for key in join_keys)
            )
            df = df.join(
                lookup_df,
                [col(key).eqNullSafe(col(f"_{key}")) for key in join_keys],
                "left_semi",
            )
        return self._visible(self._newest(df) if len(segments) > 1 else df)

    def unused_folders(self) -> list[str]:
        """List directories superseded by compaction and safe to archive, even if the last batch is retried."""
        last_batch_id = max(self.batches(), default=0)
        active_segments = self._parts(before=last_batch_id)
        return [
            self._path(segment)
            for segment in self._listed()
            if segment.last < last_batch_id and segment not in active_segments
        ]

    def _merge(self, segments: list[_BatchSegment]) -> None:
        sizes = [get_dir_size(self.spark, self._path(segment)) for segment in segments]
        for start in range(len(segments) - self.merge_width + 1):
            if sum(sizes[start:]) >= 2 * sizes[start]:
                df = self._newest(self._scan(segments[start:]))
                # Keep tombstones only while an older segment may still contain their keys.
                df = df if start else df.filter(~col("_deleted"))
                df = (
                    df.repartitionByRange(self.sorted_by, *self.keys)
                    if self.sorted_by
                    else df
                )
                self._write(_BatchSegment(segments[start].first, segments[-1].last), df)
                return

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_batch"))
        )
        return df.withColumn("_age", row_num).filter(col("_age") == 1).drop("_age")

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("_deleted")).select(*self.schema.names)

    def _scan(self, segments: list[_BatchSegment]) -> DataFrame:
        stored_schema = (
            StructType(list(self.schema))
            .add("_batch", "long")
            .add("_deleted", "boolean")
        )
        return self.spark.read.schema(stored_schema).parquet(*map(self._path, segments))

    def _write(self, segment: _BatchSegment, df: DataFrame) -> None:
        write_parquet(
            df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df,
            self._path(segment),
        )

    def _parts(self, before: int | None) -> list[_BatchSegment]:
        """Return the minimal set of committed segments covering all batches prior to ``before``, oldest first."""
        segments = []
        upper_bound = math.inf if before is None else before
        for segment in sorted(
            self._listed(), key=lambda segment: (-segment.last, segment.first)
        ):
            if segment.last < upper_bound and self._is_complete(segment):
                segments.insert(0, segment)
                upper_bound = segment.first
        return segments

    def _listed(self) -> list[_BatchSegment]:
        return [
            _BatchSegment(*map(int, name.split("-")))
            for name in list_subdirs(self.spark, self.folder)
        ]

    def _is_complete(self, segment: _BatchSegment) -> bool:
        return is_committed(self.spark, self._path(segment))

    def _path(self, segment: _BatchSegment) -> str:
        return f"{self.folder}/{segment.first:010d}-{segment.last:010d}"


def _build_key_range_filter(df: DataFrame, key: str) -> str:
    """Build a predicate for Parquet page skipping that covers all keys in ``df`` with a bounded set of tight ranges."""
    min_key, max_key = df.agg(zeroifnull(F.min(key)), zeroifnull(F.max(key))).first()
    bucket = floor(col(key) / ((max_key - min_key) / MAX_LOOKUP_RANGES + 1))
    ranges = df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return " OR ".join(
        [
            f"{key} IS NULL",
            *(f"({key} >= {low} AND {key} <= {high})" for _, low, high in ranges),
        ]
    )
