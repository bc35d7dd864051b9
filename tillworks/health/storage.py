"""How large the tables are and how many dead row versions their changes leave behind."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    max_by,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.dates import day_of
from tillworks.functions.numbers import format_bytes, rounded_ratio
from tillworks.operators.sketches import (
    count_and_estimate_distinct,
    filter_frequent_candidates,
)
from tillworks.operators.windows import with_window_columns
from tillworks.sources.schemas import WRITE_OPERATIONS

TABLE_KEY_COLUMNS = ("schemaname", "tablename")
ROW_KEY_COLUMNS = (*TABLE_KEY_COLUMNS, "row_key")


def dataset_size(files: DataFrame) -> DataFrame:
    """The total bytes of a file inventory, as a number and as readable text."""
    total = files.agg(zeroifnull(F.sum("size_bytes")).alias("size_bytes"))
    return total.withColumn("size", format_bytes(col("size_bytes")))


def get_write_events(row_changes: DataFrame) -> DataFrame:
    """The events that change a known row, copies included."""
    return row_changes.filter(_is_write())


def row_states(writes: DataFrame) -> DataFrame:
    """Per row, from writes without copies: the ``versions`` written and whether the last is ``live`` (1 or 0)."""
    return writes.groupBy(*ROW_KEY_COLUMNS).agg(
        count_if(_creates_row_version()).alias("versions"),
        max_by(_creates_row_version().cast("bigint"), "seq").alias("live"),
    )


def bloat_metrics() -> list[Column]:
    """Live rows, dead versions and dead as a percentage of live, from a table's ``versions`` and ``live``."""
    live = col("live")
    dead = col("versions") - col("live")
    percentage = zeroifnull(rounded_ratio(100 * dead, live))
    return [
        live.alias("live_tuples"),
        dead.alias("dead_tuples"),
        percentage.alias("dead_percentage"),
    ]


def table_bloat(row_changes: DataFrame, files: DataFrame) -> DataFrame:
    """Size, live rows and dead versions of every table that has files or events, largest first."""
    largest_first = _table_totals(row_changes, files).orderBy(
        desc("size_bytes"), *TABLE_KEY_COLUMNS
    )
    return largest_first.select(
        *TABLE_KEY_COLUMNS,
        format_bytes(col("size_bytes")).alias("size"),
        *bloat_metrics()
    )


def vacuum_candidates(
    row_changes: DataFrame, files: DataFrame, base: int = 50, percent: int = 20
) -> DataFrame:
    """The tables with more dead versions than ``base`` plus ``percent`` of their live rows.

    ``reclaimable_bytes`` assumes that all versions of a table take the same space.
    """
    tables = _table_totals(row_changes, files).select("*", *bloat_metrics())
    due = tables.filter(
        100 * (col("dead_tuples") - base) > percent * col("live_tuples")
    )
    reclaimable = expr("CAST(size_bytes AS DECIMAL(19, 0)) * dead_tuples div versions")
    return due.select(
        *TABLE_KEY_COLUMNS,
        "live_tuples",
        "dead_tuples",
        reclaimable.alias("reclaimable_bytes")
    )


def compact_row_changes(row_changes: DataFrame) -> DataFrame:
    """The last write of every live row, with the number of earlier versions that it replaces."""
    latest = (
        get_write_events(row_changes)
        .distinct()
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.max("seq").alias("seq"),
            max_by("changed_at", "seq").alias("changed_at"),
            # Flags instead of the operation's text keep this a hash aggregate.
            max_by(_creates_row_version(), "seq").alias("live"),
            max_by(col("operation") == "INSERT", "seq").alias("inserted"),
            (count_if(_creates_row_version()) - 1).alias("dropped_versions"),
        )
    )
    operation = when(col("inserted"), "INSERT").otherwise("UPDATE")
    return latest.filter("live").select(
        *ROW_KEY_COLUMNS,
        "seq",
        "changed_at",
        operation.alias("operation"),
        "dropped_versions"
    )


def bloat_by_day(row_changes: DataFrame) -> DataFrame:
    """Each table's writes per day, and its live rows and dead versions by the end of that day."""
    writes = get_write_events(row_changes).select(
        *ROW_KEY_COLUMNS,
        "seq",
        day_of("changed_at").alias("day"),
        _creates_row_version().cast("int").alias("live")
    )
    followed = with_window_columns(
        writes.distinct(),
        ROW_KEY_COLUMNS,
        ["seq"],
        lags={"was_live": "live"},
        like=writes,
    )
    was_live = zeroifnull("was_live")
    days_so_far = Window.partitionBy(*TABLE_KEY_COLUMNS).orderBy("day")
    return followed.groupBy(*TABLE_KEY_COLUMNS, "day").agg(
        count("*").alias("writes"),
        F.sum(F.sum(col("live") - was_live)).over(days_so_far).alias("live_tuples"),
        F.sum(F.sum(was_live)).over(days_so_far).alias("dead_tuples"),
    )


def find_hot_rows(row_changes: DataFrame, share: float = 0.002) -> DataFrame:
    """All rows that take at least ``share`` of the updates, and none that take less than half of that.

    A sketch proposes the candidates without shuffling the log. It counts copies too and so can only
    overrate a row; the updates of the few candidates are then counted without them.
    """
    updates = (
        get_write_events(row_changes)
        .filter(col("operation") == "UPDATE")
        .withColumn("row_hash", xxhash64(*ROW_KEY_COLUMNS))
    )
    delivered, distinct = count_and_estimate_distinct(updates, "seq")
    # Halfway between the two shares, which leaves ample room for the error of the estimate.
    threshold = max(0.75 * share * distinct, 1)
    updates = filter_frequent_candidates(
        updates, "row_hash", threshold / max(delivered, 1)
    )
    counted = updates.groupBy(*ROW_KEY_COLUMNS).agg(
        count_distinct("seq").alias("updates_estimate")
    )
    return counted.filter(col("updates_estimate") >= threshold)


def _table_totals(row_changes: DataFrame, files: DataFrame) -> DataFrame:
    # An event that is no write only shows that its table exists. All such events of a table collapse into one delete
    # of no row, which counts for nothing, so the log is read once.
    write = (when(_is_write(), col(name)).alias(name) for name in ("row_key", "seq"))
    operation = (
        when(_is_write(), col("operation")).otherwise("DELETE").alias("operation")
    )
    return (
        row_states(row_changes.select(*TABLE_KEY_COLUMNS, *write, operation).distinct())
        .drop("row_key")
        .unionByName(
            files.select(*TABLE_KEY_COLUMNS, "size_bytes"), allowMissingColumns=True
        )
        .dropna(subset=TABLE_KEY_COLUMNS)
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("size_bytes", "versions", "live")
            )
        )
    )


def _is_write() -> Column:
    return col("row_key").isNotNull() & col("operation").isin(*WRITE_OPERATIONS)


def _creates_row_version() -> Column:
    return col("operation") != "DELETE"
