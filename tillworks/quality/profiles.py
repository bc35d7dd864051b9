"""Exact and approximate column statistics. The profilers accept any flat-schema DataFrames keyed by table name."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    posexplode,
    struct,
    substring_index,
    when,
)

from tillworks.functions.numbers import HUNDREDTH
from tillworks.operators.frames import union_all
from tillworks.operators.sketches import (
    DISTINCT_SKETCH_BITS,
    QUANTILE_SKETCH_SIZE,
    group_by_task_bucket,
)
from tillworks.operators.windows import top_n_per_group
from tillworks.reports.sales import table_counts
from tillworks.sources.schemas import MONEY_TYPE, TIMESTAMP_TYPE

COLUMN_KEY = ("table_name", "column_name")

# Aggregates for a single column. Written as SQL so they need one JVM call per table instead of dozens per column.
SKETCH_SQL_TEMPLATE = f"""
    count(*) AS row_count, count({{column}}) AS value_count,
    hll_sketch_agg(if({{column}} IS NULL, NULL, xxhash64({{column}})), {DISTINCT_SKETCH_BITS}) AS sketch
"""


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, and min and max values as strings."""

    def cast_to_string(value: Column, data_type: str) -> Column:
        text = value.cast("string")
        return substring_index(text, ".", 1) if data_type == TIMESTAMP_TYPE else text

    stats_df = union_all(
        value_counts.groupBy("column").agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            cast_to_string(F.min("value"), data_type).alias("min_value"),
            cast_to_string(F.max("value"), data_type).alias("max_value"),
        )
        for data_type, value_counts in _count_values_by_type(tables).items()
    )
    all_columns = stats_df.sparkSession.range(len(_list_columns(tables))).select(
        col("id").cast("int").alias("column")
    )
    return (
        _with_column_names(all_columns, tables)
        .join(stats_df, "column", "left")
        .drop("column")
        .fillna(0)
    )


def approx_profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and approximate distinct counts, in one scan that shuffles only sketches."""
    # An empty table has no task buckets, so add a global aggregate over zero rows to still emit a row per column.
    sketches = union_all(
        _build_column_sketches(table_name, df, grouped_data)
        for table_name, df in tables.items()
        for grouped_data in (group_by_task_bucket(df), df.limit(0).groupBy())
    )
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy(*COLUMN_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum(col("row_count") - col("value_count")).alias("null_count"),
        least(distinct_estimate, F.sum("value_count")).alias("distinct_estimate"),
    )


def find_most_common_values(
    tables: Mapping[str, DataFrame], limit: int = 10
) -> DataFrame:
    """Return the most common repeated values of each string and integer column, with their relative frequency."""
    is_repeated = col("value").isNotNull() & (col("count") > 1)
    top_values = union_all(
        top_n_per_group(
            value_counts.filter(is_repeated),
            ["column"],
            [desc("count"), "value"],
            limit,
        ).withColumn("value", col("value").cast("string"))
        for data_type, value_counts in _count_values_by_type(tables).items()
        if data_type in ("string", "int", "bigint")
    )
    return (
        _with_column_names(top_values, tables)
        .join(table_counts(tables), "table_name")
        .select(
            *COLUMN_KEY,
            "position",
            col("value").alias("common_value"),
            col("count").alias("row_count"),
            (col("count") / col("row_count")).alias("frequency"),
        )
    )


def compute_amount_histogram(
    df: DataFrame, column: str, buckets: int = 100
) -> DataFrame:
    """Return approximate equi-depth histogram bounds for a money column. The first and last bounds are exact."""
    cents_df = df.select((col(column) * 100).cast("bigint").alias("cents")).dropna()
    partial_sketches = group_by_task_bucket(cents_df).agg(
        count("*").alias("values"),
        F.min("cents").alias("least"),
        F.max("cents").alias("greatest"),
        kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    ranks = lit([position / buckets for position in range(1, buckets)])
    inner_bounds = kll_sketch_get_quantile_bigint(kll_merge_agg_bigint("sketch"), ranks)
    bounds_df = partial_sketches.groupBy(lit(column).alias("column_name")).agg(
        F.sum("values").alias("value_count"),
        concat(array(F.min("least")), inner_bounds, array(F.max("greatest"))).alias(
            "bounds"
        ),
    )
    return bounds_df.select(
        "*", posexplode("bounds").alias("position", "cents")
    ).select(
        "column_name",
        "position",
        "value_count",
        (col("cents") * lit(HUNDREDTH)).cast(MONEY_TYPE).alias("bound"),
    )


def _list_columns(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, str]]:
    return [
        (table_name, name, data_type)
        for table_name, df in tables.items()
        for name, data_type in df.dtypes
    ]


def _count_values_by_type(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return one DataFrame per data type with the ``count`` per ``column`` index and ``value``, including nulls.

    Unpivoting columns of the same type preserves value types, keeps shuffled rows narrow, and needs one
    shuffle per type instead of one per column.
    """
    structs_by_type = defaultdict(lambda: defaultdict(list))
    for index, (table_name, name, data_type) in enumerate(_list_columns(tables)):
        structs_by_type[data_type][table_name].append(
            struct(lit(index).alias("column"), col(name).alias("value"))
        )
    return {
        data_type: union_all(
            tables[table_name].select(inline(array(*structs)))
            for table_name, structs in by_table.items()
        )
        .groupBy("column", "value")
        .count()
        for data_type, by_table in structs_by_type.items()
    }


def _with_column_names(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    table_names, column_names, _ = zip(*_list_columns(tables))
    index = col("column")
    return df.withColumns(
        {
            "table_name": lit(list(table_names))[index],
            "column_name": lit(list(column_names))[index],
        }
    )


def _build_column_sketches(
    table_name: str, df: DataFrame, grouped_data: GroupedData
) -> DataFrame:
    """Build HLL sketches for all columns in one pass, returning one row per group and column."""
    quoted_columns = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    structs_sql = ", ".join(
        f"struct({SKETCH_SQL_TEMPLATE.format(column=column)})"
        for column in quoted_columns
    )
    return (
        grouped_data.agg(expr(f"array({structs_sql})").alias("entries"))
        .select(posexplode("entries").alias("number", "entry"))
        .select(
            lit(table_name).alias("table_name"),
            lit(df.columns)[col("number")].alias("column_name"),
            "entry.*",
        )
    )
