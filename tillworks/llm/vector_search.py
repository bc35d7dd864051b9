"""Exact top-k vector search with one KD-tree per candidate shard.

Each task processes one shard and one query block, both of bounded size, so neither side is ever broadcast or
collected. Shards are searched in waves of increasing size. After each wave, every query's k-th best score becomes
its threshold (``floor``) for the next, and bounding boxes and matches that score below it are pruned.

Pruning is effective up to a few tens of effective dimensions. Beyond that the search stays exact but scans most leaves.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, forall, lit, sequence
from pyspark.sql.types import IntegralType

from tillworks.llm.corpus import deduplicate_by_id
from tillworks.llm.kd_tree import InnerProduct, KdTree, Metric
from tillworks.llm.shards import assign_shard
from tillworks.operators.windows import top_n_per_group
from tillworks.sources.tables import materialize

WAVE_GROWTH_FACTOR = 8
INT64_RANGE = np.iinfo(np.int64)


@dataclass(frozen=True)
class SearchSizes:
    """Row counts per candidate shard, query block and KD-tree leaf. They do not affect the results."""

    shard_rows: int = 8192
    block_rows: int = 4096
    leaf_rows: int = 128


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = InnerProduct(),
    *,
    exclude_self: bool = True,
    sizes: SearchSizes = SearchSizes(),
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if there are fewer. Inputs need ``vec_id`` and ``embedding``.

    The output has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by smaller ``vec_id``.
    With ``exclude_self``, a query never matches the candidate with the same id. Integer vectors get exact integer
    scores within the bigint range; other vectors get doubles. Vectors that are null or contain a null, infinite or
    NaN component are ignored. Shorter vectors, including empty ones, are zero-padded.
    """
    if k < 1:
        raise ValueError("A search returns at least one match per query.")
    score_type = (
        "bigint"
        if _has_integral_embeddings(queries) and _has_integral_embeddings(candidates)
        else "double"
    )
    queries = materialize(_filter_valid_vectors(queries), "queries")
    candidates = materialize(_filter_valid_vectors(candidates), "candidates")
    num_blocks = max(1, math.ceil(queries.count() / sizes.block_rows))
    num_shards = max(1, math.ceil(candidates.count() / sizes.shard_rows))
    queries = queries.withColumn("block", assign_shard("vec_id", num_blocks))
    candidates = candidates.withColumn("shard", assign_shard("vec_id", num_shards))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, metric, exclude_self, sizes.leaf_rows)

    match_schema = f"query_id bigint, vec_id bigint, score {score_type}"
    top_matches = queries.sparkSession.createDataFrame(
        [], f"{match_schema}, position int"
    )
    next_shard = 0
    while next_shard < num_shards:
        last_shard = min(num_shards, max(1, next_shard * WAVE_GROWTH_FACTOR)) - 1
        thresholds = (
            top_matches.filter(col("position") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        wave_queries = queries.join(thresholds, "vec_id", "left").withColumn(
            "shard", _explode_range(next_shard, last_shard)
        )
        wave_candidates = candidates.filter(
            col("shard").between(next_shard, last_shard)
        ).withColumn("block", _explode_range(0, num_blocks - 1))
        wave_matches = (
            wave_candidates.groupBy("shard", "block")
            .cogroup(wave_queries.groupBy("shard", "block"))
            .applyInArrow(search, match_schema)
        )
        ranked = top_n_per_group(
            top_matches.drop("position").unionByName(wave_matches),
            ["query_id"],
            [desc("score"), "vec_id"],
            k,
        )
        top_matches = materialize(ranked, "matches")
        next_shard = last_shard + 1
    return top_matches.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _has_integral_embeddings(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity and a null component makes the predicate null, so both are filtered out.
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return deduplicate_by_id(
        vectors.select(col("vec_id").cast("bigint"), "embedding"), "vec_id"
    ).filter(is_finite)


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    metric: Metric,
    exclude_self: bool,
    leaf_rows: int,
) -> pa.Table:
    result_schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": block["floor"].type}
    )
    if not len(shard) or not len(block):
        return result_schema.empty_table()
    is_integral = pa.types.is_integer(block["floor"].type)
    points, queries = _to_padded_matrices(
        [shard["embedding"], block["embedding"]], is_integral
    )
    thresholds = np.where(
        block["floor"].is_valid(),
        block["floor"].fill_null(0).to_numpy().astype(points.dtype),
        -np.inf,
    )

    tree = KdTree(shard["vec_id"].to_numpy(), points, leaf_rows)
    query_ids = block["vec_id"].to_numpy()
    ids, scores = tree.search(
        queries, query_ids if exclude_self else None, thresholds, k, metric
    )
    is_match = scores > -np.inf
    scores = (
        scores[is_match].clip(INT64_RANGE.min, INT64_RANGE.max).astype(np.int64)
        if is_integral
        else scores[is_match]
    )
    return pa.table(
        [np.repeat(query_ids, is_match.sum(axis=1)), ids[is_match], scores],
        schema=result_schema,
    )


def _to_padded_matrices(
    columns: list[pa.ChunkedArray], is_integral: bool
) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width.

    Uses float64 for speed, or longdouble when integer sums could exceed float64 precision.
    """
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    values = [pc.list_flatten(column).to_numpy() for column in columns]
    width = max(1, *map(max, lengths))
    max_abs = max(
        np.abs(components, dtype=float).max(initial=0) for components in values
    )
    dtype = (
        np.longdouble if is_integral and 4 * width * max_abs**2 >= 2**53 else np.float64
    )
    matrices = [np.zeros((len(column), width), dtype) for column in columns]
    for matrix, row_lengths, components in zip(matrices, lengths, values):
        matrix[np.arange(width) < row_lengths[:, None]] = components
    return matrices
