"""Skew-resistant ranks, running sums and lags over groups of any size, or over a whole table.

A standard window sorts each group in a single task. Here a large group is split into consecutive slices that
are windowed in parallel, and each slice is then adjusted using a one-row summary of the preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tillworks.operators.skew import (
    LOSSLESS_JSON_OPTIONS,
    SplitPoint,
    find_hot_key_splits,
    repartition_by_row_count,
    skew_join,
    key_hash,
    position,
)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    rank: str | None = None,
    size: str | None = None,
    sums: Mapping[str, str] | None = None,
    lags: Mapping[str, str] | None = None,
    spread_ties_by: str | None = None,
    like: DataFrame | None = None,
    cuts: Sequence[SplitPoint] | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    Args:
        rank: output column for the rank, which is one plus the number of strictly earlier rows.
        size: output column for the group's row count.
        sums: maps output to input columns for running sums, which include the current row and its ties.
        lags: maps output to input columns for the previous row's value. The ordering must have no ties.
        spread_ties_by: a column that differs among tied rows, used as a salt to split large sets of ties.
        like: a cheap DataFrame with similar keys and ordering, sampled for split points if ``df`` is expensive.
        cuts: precomputed split points from ``find_hot_key_splits`` for the same keys and ordering.
        bounded: whether to ``repartition_by_row_count`` before sorting. ``like`` must then also be similar in size.
    """
    order_cols = [
        col(column) if isinstance(column, str) else column for column in order_by
    ]
    window = _SlicedWindow(keys, order_cols, sums or {}, lags or {})
    stats_source_df = df if like is None else like
    row_count = stats_source_df.count() if bounded else None

    def apply_window(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        partitioned_df = (
            repartition_by_row_count(input_df, [*keys, *extra_keys], row_count)
            if bounded
            else input_df
        )
        return window.within(partitioned_df, *extra_keys)

    if cuts is None:
        cuts = find_hot_key_splits(stats_source_df, keys, order_cols, row_count)
    if cuts:
        sliced_df = window.with_slices(df, cuts, spread_ties_by)
        # Spark drops a constant salt from a window's partition keys and would reshuffle rows partitioned by it.
        extra_keys = ["_slice", "_salt"] if spread_ties_by else ["_slice"]
        windowed_df = window.corrected(
            apply_window(sliced_df, *extra_keys), window.carried_over(sliced_df)
        )
    else:
        windowed_df = apply_window(df)
    count_cols = [
        col(column).alias(name)
        for column, name in (("_rank", rank), ("_size", size))
        if name
    ]
    return windowed_df.select(*df.columns, *count_cols, *window.sums, *window.lags)


def with_serial_ids(
    df: DataFrame, id_col: str, order_by: str, first_id: int
) -> DataFrame:
    """Set ``id_col`` to consecutive ids starting at ``first_id``, ordered by the unique column ``order_by``."""
    numbered_df = with_window_columns(df, [], [order_by], rank="_number")
    return numbered_df.withColumn(id_col, col("_number") + (first_id - 1)).drop(
        "_number"
    )


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_id: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's ``value_count`` and exact ``median``. The values must not be null.

    Avoids Spark's built-in ``median``, which holds all of a group's values in one task's memory.
    """
    ranked_df = with_window_columns(
        df, keys, [value_col, row_id], rank="place", size="value_count", like=like
    )
    middle_df = ranked_df.filter((2 * col("place") - col("value_count")).between(0, 2))
    return middle_df.groupBy(*keys, "value_count").agg(avg(value_col).alias("median"))


def filter_above_group_mean(
    df: DataFrame, key: str, value_col: str, row_id: str
) -> DataFrame:
    """Return the rows whose ``value_col`` exceeds the group mean, compared without division or rounding."""
    non_null_df = df.filter(col(value_col).isNotNull())
    totals_df = non_null_df.groupBy(key).agg(
        F.sum(value_col).alias("_total"), count("*").alias("_count")
    )
    joined_df = skew_join(non_null_df, totals_df, [key], spread_by=row_id)
    return joined_df.filter(col(value_col) * col("_count") > col("_total")).select(
        *df.columns
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in full.
    """
    numbered_df = df.withColumn(
        "position", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered_df.filter(col("position") <= n)


@dataclass(frozen=True)
class _SlicedWindow:
    keys: Sequence[str]
    order: Sequence[Column]
    sums: Mapping[str, str]
    lags: Mapping[str, str]

    def with_slices(
        self, df: DataFrame, cuts: Sequence[SplitPoint], spread_ties_by: str | None
    ) -> DataFrame:
        """Assign an ordered ``_slice`` number to the rows of hot groups. It is null for all other groups.

        Rows equal to a split point form their own odd-numbered slice. Because they all tie, ``_salt``
        can distribute them across tasks without affecting the result.
        """
        is_hot = key_hash(self.keys).isin(sorted({split.key_hash for split in cuts}))
        position_expr = position(self.keys, self.order)
        position_type = df.select(position_expr).dtypes[0][1]
        split_points = from_json(
            lit(f"[{','.join(split.position for split in cuts)}]"),
            f"array<{position_type}>",
            LOSSLESS_JSON_OPTIONS,
        )
        df = df.withColumns(
            {
                "_hot": is_hot,
                "_place": position_expr.cast(position_type),
                "_passed": when(is_hot, 0),
            }
        )
        row_position = col("_place")
        split_index = col("_passed")

        # Binary search for the number of split points at or before the row, unrolled to allow code generation.
        for step in (2**power for power in reversed(range(len(cuts).bit_length()))):
            increment = when(
                get(split_points, split_index + (step - 1)) <= row_position, step
            ).otherwise(0)
            df = df.withColumn("_passed", split_index + increment)

        df = df.withColumn(
            "_slice",
            2 * split_index
            - get(split_points, split_index - 1).eqNullSafe(row_position).cast("int"),
        )
        salt = pmod(F.hash(spread_ties_by), len(cuts)) if spread_ties_by else lit(0)
        return df.withColumn("_salt", when(_is_tie_slice(), salt).otherwise(0))

    def within(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute the window columns within each group, further partitioned by any ``extra_keys``."""
        ordered_window = Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *self.order
        )
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*",
            F.rank().over(ordered_window).cast("bigint").alias("_rank"),
            count("*").over(unbounded_window).alias("_size"),
            *(
                F.sum(column).over(ordered_window).alias(name)
                for name, column in self.sums.items()
            ),
            *(
                lag(column).over(ordered_window).alias(name)
                for name, column in self.lags.items()
            ),
        )

    def carried_over(self, sliced_df: DataFrame) -> DataFrame:
        """Compute the carry-over values for each slice of a hot group. A tie slice's sums include the slice itself."""
        slice_totals_df = (
            sliced_df.filter("_hot")
            .groupBy(self._group(), "_slice")
            .agg(
                count("*").alias("_rows"),
                *(F.sum(column).alias(name) for name, column in self.sums.items()),
                *(
                    max_by(column, self._sort_key()).alias(name)
                    for name, column in self.lags.items()
                ),
            )
        )
        group_window = Window.partitionBy("_group")
        running_window = group_window.orderBy("_slice")
        preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_over = struct(
            F.sum("_rows").over(preceding_window).alias("_rank"),
            F.sum("_rows").over(group_window).alias("_size"),
            *(
                when(_is_tie_slice(), F.sum(name).over(running_window))
                .otherwise(F.sum(name).over(preceding_window))
                .alias(name)
                for name in self.sums
            ),
            *(lag(name).over(running_window).alias(name) for name in self.lags),
        )
        return slice_totals_df.select("_group", "_slice", carry_over.alias("_carried"))

    def corrected(self, windowed_df: DataFrame, carry_over_df: DataFrame) -> DataFrame:
        """Apply the carry-over values to convert per-slice window results into results for the whole group."""
        carry_over = col("_carried")
        corrections = {
            "_rank": col("_rank") + zeroifnull(carry_over["_rank"]),
            "_size": coalesce(carry_over["_size"], col("_size")),
        }
        for name in self.sums:
            slice_sum = when(_is_tie_slice(), None).otherwise(col(name))
            corrections[name] = coalesce(
                slice_sum + carry_over[name], slice_sum, carry_over[name]
            ).cast(windowed_df.schema[name].dataType)
        for name in self.lags:
            corrections[name] = when(col("_rank") == 1, carry_over[name]).otherwise(
                col(name)
            )
        # Safe to broadcast: there are at most three rows per split point, and MAX_SLICES_CONF caps the split points.
        joined_df = windowed_df.select("*", self._group()).join(
            broadcast(carry_over_df), ["_group", "_slice"], "left"
        )
        return joined_df.withColumns(corrections)

    def _group(self) -> Column:
        """Pack the keys into a struct that is a non-null join key and a real column even when there are no keys."""
        return struct(*self.keys, (col("_slice") >= 0).alias("_sliced")).alias("_group")

    def _sort_key(self) -> Column:
        return struct(*self.order) if len(self.order) > 1 else self.order[0]


def _is_tie_slice() -> Column:
    return col("_slice") % 2 == 1
