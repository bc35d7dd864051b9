"""Root resolution and connected components in a number of iterations logarithmic in the path length.

Every iteration is materialized to shared scratch storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from tillworks.operators.frames import union_all
from tillworks.operators.skew import skew_join
from tillworks.sources.tables import materialize


def resolve_roots(edges_df: DataFrame) -> DataFrame:
    """Resolve each node in ``edges_df`` (``node``, ``parent``; one row per node) to the ancestor with no parent.

    Returns ``node``, ``root`` and ``depth``. The last two are null if the path leads into a cycle.
    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    pending_df = materialize(
        edges_df.select(
            "node", col("parent").alias("root"), lit(1).cast("bigint").alias("depth")
        ),
        "chains",
    ).withColumn("ended", lit(False))
    resolved_dfs = []
    while True:
        next_hop_df = union_all([pending_df, *resolved_dfs]).select(
            col("node").alias("root"), struct("root", "depth", "ended").alias("onward")
        )
        updated_df = skew_join(
            pending_df, next_hop_df, ["root"], "left", spread_by="node"
        ).select(
            "node",
            coalesce("onward.root", "root").alias("root"),
            (col("depth") + zeroifnull("onward.depth")).alias("depth"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        progress = Observation()
        updated_df = materialize(
            updated_df.observe(
                progress, (F.min("ended") < F.max("ended")).alias("mixed")
            ),
            "chains",
        )
        resolved_dfs.append(updated_df.filter("ended"))
        pending_df = updated_df.filter(~col("ended"))
        # Every iteration resolves the pending node closest to a root. If none was resolved, only cycles remain.
        if not progress.get["mixed"]:
            return (
                union_all(resolved_dfs)
                .drop("ended")
                .unionByName(pending_df.select("node"), allowMissingColumns=True)
            )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node in ``edges_df`` (``a``, ``b``) with the smallest node in its connected component.

    Returns ``node`` and ``root`` for all non-root nodes. Each iteration links every node to its smallest
    neighbour, if that is smaller than the node, and contracts each resulting tree to its root. A node that
    takes part in no merge is merged in the next iteration, so every two iterations halve the graph.
    """
    roots_by_iteration = []
    edges_df = _normalize_edges(edges_df)
    while not edges_df.isEmpty():
        parents_df = edges_df.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        roots_df = resolve_roots(parents_df).select("node", "root")
        roots_by_iteration.append(roots_df)
        hashed_df = edges_df.withColumn("edge", xxhash64("a", "b"))
        contracted_df = _relabel_nodes(
            _relabel_nodes(hashed_df, "a", roots_df, "edge", edges_df),
            "b",
            roots_df,
            "edge",
            edges_df,
        )
        edges_df = _normalize_edges(contracted_df)

    labels_df = (
        roots_by_iteration.pop()
        if roots_by_iteration
        else edges_df.toDF("root", "node")
    )
    for roots_df in reversed(roots_by_iteration):
        labels_df = materialize(
            _relabel_nodes(roots_df, "root", labels_df, "node", roots_df).unionByName(
                labels_df
            ),
            "groups",
        )
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered_df.filter(col("a") != col("b")).distinct(), "edges")


def _relabel_nodes(
    df: DataFrame, node_col: str, roots_df: DataFrame, spread_by: str, like: DataFrame
) -> DataFrame:
    labels_df = roots_df.select(col("node").alias(node_col), col("root").alias("label"))
    labelled_df = skew_join(
        df, labels_df, [node_col], "left", spread_by=spread_by, like=like
    )
    return labelled_df.withColumn(node_col, coalesce("label", node_col)).drop("label")
