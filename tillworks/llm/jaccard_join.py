"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Candidate pairs share a prefix shingle under the rarest-first ordering, at a position early enough in both sets
to still reach the threshold. Only pairs that also share a prefix shingle under every other ordering are verified
against their full shingle sets (Rong et al., TKDE 2013). Exact duplicates are represented by their smallest id.

A cluster of near-duplicates has quadratically many edges (similar pairs), but only a few are needed to connect it.
``cluster_similar_documents`` therefore first compares the documents in each shingle's posting list with a single
*pivot* document, then pairs only documents that are not yet known to be connected. No edge that could merge two
clusters is skipped.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillworks.llm.corpus import deduplicate_by_id
from tillworks.llm.shards import estimate_shard_count, assign_shard
from tillworks.llm.shingles import ShingleSets, build_shingle_profiles
from tillworks.operators.frames import union_all
from tillworks.operators.graphs import find_connected_components
from tillworks.operators.skew import skew_join
from tillworks.sources.tables import materialize

# Performance tuning only: these control how the work is partitioned and do not affect results.
MAX_PIVOT_PASSES = 6
AFFORDABLE_PAIRS_PER_POSTING = 100
POSTINGS_PER_BLOCK = 256
SHINGLES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    ``orders`` is the number of prefix filters. It affects performance but not results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.orders) < 1:
            raise ValueError(
                "The threshold lies in (0, 1], and there is at least one word and one order."
            )


def cluster_similar_documents(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Matching is case-insensitive for ASCII letters, and the threshold is inclusive. A text shorter than one shingle
    is treated as a single shingle. A null, empty or blank text has no shingles and never matches, even an
    identical text.
    """
    join = _JaccardJoin(documents, config)
    roots = find_connected_components(
        join.spanning_links().select(
            col("doc_id").alias("a"), col("other_id").alias("b")
        )
    )
    originals = join.profiles.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
    )
    component_lookup = originals.withColumnRenamed("doc_id", "original_id")
    duplicates = skew_join(
        join.copies, component_lookup, ["original_id"], spread_by="doc_id"
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return originals.unionByName(
        duplicates.select("doc_id", "n_shingles", component_id.alias("component_id"))
    )


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from exact duplicates to their originals.

    The pairs have ``doc_id``, a smaller ``other_id`` and ``jaccard``. The duplicates have ``doc_id`` and
    ``original_id``, the smallest id with the same text. Prefer ``cluster_similar_documents`` if near-duplicate
    clusters can be large.
    """
    join = _JaccardJoin(documents, config)
    edges = join.all_links()
    id_cols = greatest("doc_id", "other_id").alias("doc_id"), least(
        "doc_id", "other_id"
    ).alias("other_id")
    return edges.select(*id_cols, "jaccard"), join.copies


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_similar_documents`` cluster, with all its columns."""
    documents = deduplicate_by_id(documents)
    duplicates = cluster_similar_documents(documents, config).filter(
        col("component_id") != col("doc_id")
    )
    return documents.join(
        materialize(duplicates.select("doc_id"), "near-duplicates"),
        "doc_id",
        "left_anti",
    )


class _JaccardJoin:
    """Materializes the shingle profiles of a corpus and computes similarity edges from them.

    A *posting* is an inverted index entry recording that a document has ``shingle`` in its rarest-first prefix. It
    includes the document's shingle count (``size``) and the number of shingles ``remaining`` from that position on.
    """

    def __init__(self, documents: DataFrame, config: SimilarityConfig):
        texts = deduplicate_by_id(
            documents.select(col("doc_id").cast("bigint"), "text")
        )
        self.shingle_words = config.shingle_words
        self.threshold = Fraction(config.threshold).limit_denominator(1_000_000)
        self.shards = estimate_shard_count(texts)
        self.copies = _find_exact_duplicates(texts)
        profiles = build_shingle_profiles(
            texts,
            self.copies,
            shingle_words=self.shingle_words,
            threshold=self.threshold,
            orders=config.orders,
            shards=self.shards,
        )
        self.profiles = materialize(profiles, "profiles")
        self.linkable = self.profiles.filter(col("prefix").isNotNull())
        prefix_shingles = self.linkable.select(
            "doc_id", "size", "unshared", posexplode("prefix").alias("place", "shingle")
        )
        remaining = col("size") - col("unshared") - col("place")
        self.postings = prefix_shingles.select(
            "shingle", "doc_id", "size", remaining.alias("remaining")
        )

    def all_links(self) -> DataFrame:
        postings = self.postings.withColumn("star", col("doc_id"))
        return self._links_among(
            self._pairs_across_stars(postings, _find_cross_cluster_shingles(postings))
        )

    def spanning_links(self) -> DataFrame:
        """Return a subset of edges with the same connected components as the full similarity graph."""
        postings, edge_dfs = self.postings, []
        pair_budget = AFFORDABLE_PAIRS_PER_POSTING * postings.count()
        for _ in range(MAX_PIVOT_PASSES):
            non_pivots = self._followers(postings)
            pivot_candidates = non_pivots.filter(self._may_link(col("pivot")))
            edge_dfs.append(
                self._links_among(
                    pivot_candidates.select(
                        "doc_id", col("pivot.doc_id").alias("other_id")
                    )
                )
            )
            postings = _assign_star_clusters(
                non_pivots.drop("pivot"), union_all(edge_dfs)
            )
            cross_cluster_shingles = _find_cross_cluster_shingles(postings)
            remaining_pairs = (
                cross_cluster_shingles.agg(
                    F.sum(col("members").cast("double") * col("outsiders"))
                ).first()[0]
                or 0
            )
            if remaining_pairs <= pair_budget:
                break
        if remaining_pairs:
            edge_dfs.append(
                self._links_among(
                    self._pairs_across_stars(postings, cross_cluster_shingles)
                )
            )
        return union_all(edge_dfs)

    def _followers(self, postings: DataFrame) -> DataFrame:
        """Join each posting to its shingle's ``pivot``, the document where it has the earliest relative position.

        In a cluster of near-duplicates, the pivot is the original. Drops the pivots' own postings, and postings
        positioned too late to reach the threshold even with the smallest document in their posting list.
        """
        relative_position = -col("remaining") / col("size")
        pivots = postings.groupBy("shingle").agg(
            F.min(
                struct(
                    relative_position.alias("lateness"), "doc_id", "size", "remaining"
                )
            ).alias("pivot"),
            F.min("size").alias("least_size"),
            count("*").alias("members"),
        )
        pivots = materialize(pivots.filter("members > 1"), "pivots")
        with_pivots = skew_join(postings, pivots, ["shingle"], spread_by="doc_id")
        can_reach_threshold = self._suffices(
            col("remaining"), col("size") + col("least_size")
        )
        non_pivots = with_pivots.filter(
            can_reach_threshold & (col("doc_id") != col("pivot.doc_id"))
        )
        return materialize(
            non_pivots.select(*self.postings.columns, "pivot"), "followers"
        )

    def _pairs_across_stars(
        self, postings: DataFrame, cross_cluster_shingles: DataFrame
    ) -> DataFrame:
        """Generate candidate pairs that share a shingle but belong to different star clusters.

        For each shingle, documents outside the largest cluster are joined block by block to those of all other clusters.
        """
        num_blocks = ceil(col("members") / POSTINGS_PER_BLOCK)
        members = skew_join(
            postings, cross_cluster_shingles, ["shingle"], spread_by="doc_id"
        )
        minority_members = members.filter(col("star") != col("largest_star")).select(
            "shingle",
            explode(sequence(lit(0), num_blocks - 1)).alias("block"),
            struct("doc_id", "size", "remaining", "star").alias("other"),
        )
        joined = members.withColumn("block", pmod(xxhash64("doc_id"), num_blocks)).join(
            minority_members, ["shingle", "block"]
        )
        is_canonical_order = (col("star") == col("largest_star")) | (
            col("star") > col("other.star")
        )
        pairs = joined.filter(is_canonical_order & self._may_link(col("other")))
        return pairs.select("doc_id", col("other.doc_id").alias("other_id"))

    def _links_among(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass the prefix filters of all other orderings and then exact verification."""
        # Deduplicate pairs, preserving their direction unless both directions are present.
        grouped_pairs = pairs.groupBy(
            least("doc_id", "other_id"), greatest("doc_id", "other_id")
        )
        pairs = grouped_pairs.agg(
            F.min("doc_id").alias("doc_id"), F.max("other_id").alias("other_id")
        )
        pairs = materialize(pairs.select("doc_id", "other_id"), "pairs")

        left_prefixes = self.linkable.select(
            "doc_id", col("other_prefixes").alias("own")
        )
        right_prefixes = self.linkable.select("doc_id", "other_prefixes", "size").toDF(
            "other_id", "other", "other_size"
        )
        joined = skew_join(pairs, right_prefixes, ["other_id"], spread_by="doc_id")
        joined = skew_join(
            joined, left_prefixes, ["doc_id"], spread_by="other_id", like=pairs
        )
        all_prefixes_overlap = forall(
            zip_with("own", "other", arrays_overlap), lambda has_overlap: has_overlap
        )
        candidates = materialize(
            joined.filter(all_prefixes_overlap).drop("own", "other"), "candidates"
        )
        return materialize(self._verified(candidates), "links")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Compute the exact Jaccard similarity of each candidate pair and keep those that meet the threshold.

        Each batch holds texts from one shard and a bounded amount of the text paired with them, each text only once.
        """
        shingle_words = self.shingle_words
        threshold = self.threshold

        def verify_batch(pairs: pa.Table, texts: pa.Table) -> pa.Table:
            shingle_sets = ShingleSets(texts["text"], shingle_words)
            ids = texts["doc_id"].combine_chunks()
            left_rows, right_rows = (
                pc.index_in(pairs[id_col], value_set=ids).to_numpy()
                for id_col in ("doc_id", "other_id")
            )
            overlaps = np.fromiter(
                map(shingle_sets.overlap, left_rows, right_rows), np.int64
            )
            union_sizes = (
                shingle_sets.sizes[left_rows]
                + shingle_sets.sizes[right_rows]
                - overlaps
            )
            scored = pairs.select(["doc_id", "other_id"]).append_column(
                "jaccard", [overlaps / union_sizes]
            )
            return scored.filter(
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            )

        total_shingles = candidates.agg(zeroifnull(F.sum("other_size"))).first()[0]
        batches_per_shard = max(
            1, math.ceil(total_shingles / (self.shards * SHINGLES_PER_BATCH))
        )
        batch_id = assign_shard("doc_id", self.shards).cast(
            "bigint"
        ) * batches_per_shard + assign_shard("other_id", batches_per_shard)
        batched = candidates.withColumn("batch", batch_id)
        batch_doc_ids = candidates.select(
            batch_id.alias("batch"),
            explode(array("doc_id", "other_id")).alias("doc_id"),
        )
        all_texts = self.linkable.select("doc_id", "text")
        texts = skew_join(
            batch_doc_ids.distinct(),
            all_texts,
            ["doc_id"],
            spread_by="batch",
            like=batch_doc_ids,
        )
        cogrouped = batched.groupBy("batch").cogroup(texts.groupBy("batch"))
        return cogrouped.applyInArrow(
            verify_batch, "doc_id bigint, other_id bigint, jaccard double"
        )

    def _may_link(self, other: Column) -> Column:
        """Positional filter: check that two postings can reach the threshold if this is their first shared shingle."""
        return self._suffices(
            least("remaining", other["remaining"]), col("size") + other["size"]
        )

    def _suffices(self, overlap: Column, combined_size: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (combined_size - overlap) * self.threshold.numerator
        )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    digests = materialize(
        texts.dropna().select("doc_id", unhex(sha2("text", 256)).alias("digest")),
        "digests",
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original_id"), count("*").alias("members")
    )
    originals = materialize(groups.filter("members > 1"), "originals")
    members = skew_join(digests, originals, ["digest"], spread_by="doc_id")
    return materialize(
        members.filter("doc_id != original_id").select("doc_id", "original_id"),
        "copies",
    )


def _assign_star_clusters(postings: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Set each document's ``star`` cluster to the highest-degree pivot among itself and the pivots it matches.

    Documents in the same star cluster are guaranteed to be connected.
    """
    degrees = materialize(
        pivot_edges.groupBy("other_id").agg(count("*").alias("degree")), "degrees"
    )
    edges_with_degree = skew_join(
        pivot_edges.drop("jaccard"), degrees, ["other_id"], spread_by="doc_id"
    )
    candidate_pivots = edges_with_degree.unionByName(
        degrees.withColumn("doc_id", col("other_id"))
    )
    assignments = candidate_pivots.groupBy("doc_id").agg(
        F.max(struct("degree", "other_id"))["other_id"].alias("star")
    )
    return materialize(
        postings.join(assignments, "doc_id", "left").withColumn(
            "star", coalesce("star", "doc_id")
        ),
        "stars",
    )


def _find_cross_cluster_shingles(postings: DataFrame) -> DataFrame:
    """Return the shingles whose postings span multiple star clusters.

    ``members`` counts all of a shingle's postings, and ``outsiders`` counts those outside its ``largest_star``.
    """
    shingle_stats = (
        postings.groupBy("shingle", "star")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.max(struct("count", "star"))["star"].alias("largest_star"),
        )
    )
    return materialize(shingle_stats.filter("outsiders > 0"), "divided")
