"""Mix sources to target weights and assign them to shuffled shards with a multivariate hypergeometric splitting tree.

1. Each source's documents are concatenated in a seeded random order and repeated until they reach the source's
   target. This stream is split into blocks of a fixed number of words, and the block count is the source's *quota*.
   A document belongs to the block in which it starts.
2. The root of the tree holds all quotas and all shards. Each node assigns half of its shards to each child and
   samples which of its blocks go with them. Every shard therefore gets the composition that a global block shuffle
   would give it, while the quotas are met exactly and shard sizes differ by at most one block.
3. Each source's blocks are permuted, and every shard takes its own range of the permutation.
4. Documents are shuffled within each shard.

All steps are DataFrame operations, and the plan is computed from ids and sizes only. Results do not depend on
input order or partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillworks.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    deduplicate_by_id,
    get_shuffle_partitions,
    join_annotations,
    split_words,
)
from tillworks.llm.hypergeometric import multivariate_hypergeometric
from tillworks.sources.tables import materialize

# Limits the row size: each tree node stores two numbers per source.
MAX_SOURCES = 1_000_000
LEVELS_PER_TASK = 6
# Multiplying by a prime larger than any quota permutes a source's block indices modulo its quota.
MERSENNE_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a mix.

    Attributes:
        total_share: size of the mix as a multiple of the total word count of all sources.
        max_epochs: maximum number of passes over a source. Any shortfall is redistributed to the other sources.
        whole_documents: end each source at the document boundary nearest to its target. Otherwise its last
            document is truncated to meet the target exactly.
        shard_words, min_shards: target shard size in words, and the minimum shard count, which takes precedence.
    """

    total_share: float = 1.0
    max_epochs: int = 3
    whole_documents: bool = False
    block_words: int = 2048
    shard_words: int = 2**24
    min_shards: int = 64
    seed: int = 0


class MixPlan(NamedTuple):
    """The document sizes and shard assignments of a mix.

    Attributes:
        sizes: one row per document, with ``doc_id``, ``size``, and its source's ``source_size`` and ``target``.
        placements: one row per sampled copy, with ``doc_id``, ``epoch`` (zero-based), ``words`` (number included),
            ``is_cut`` (whether it is truncated) and ``shard``.
    """

    sizes: DataFrame
    placements: DataFrame


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted sources and the null source."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(weight_map[col("source")], lit(default))


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with the null source last."""
    return lit(list(weights))[col("source_number") % len(weights)]


def mix_documents(
    documents: DataFrame,
    weight: Column,
    settings: MixSettings = MixSettings(),
    *,
    source: str = "source",
) -> DataFrame:
    """Build the mix planned by ``plan_mix``, with one row per document copy and all input columns.

    Adds ``epoch``, ``shard`` and ``shuffle_key``. The result is partitioned by ``shard`` and sorted by
    ``shuffle_key`` within each shard, ready to be written.
    """
    documents = deduplicate_by_id(documents)
    placements = plan_mix(documents, weight, settings, source=source).placements
    words_with_whitespace = regexp_extract_all(
        "text", lit(f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
    )
    truncated_text = array_join(
        F.slice(words_with_whitespace, 1, col("words").cast("int")), ""
    )
    text = when(col("is_cut"), truncated_text).otherwise(col("text"))
    shuffle_key = xxhash64(lit(settings.seed), "doc_id", "epoch")
    placement_columns = {
        "epoch": col("epoch"),
        "shard": col("shard"),
        "shuffle_key": shuffle_key,
    }
    copies = join_annotations(documents, placements, text=text, **placement_columns)
    return (
        copies.filter(col("shard").isNotNull())
        .repartition("shard")
        .sortWithinPartitions("shard", "shuffle_key")
    )


def plan_mix(
    documents: DataFrame,
    weight: Column,
    settings: MixSettings = MixSettings(),
    *,
    source: str = "source",
) -> MixPlan:
    """Compute how many copies of each document to sample, and assign each copy to a shard.

    ``weight`` is an expression over the ``source`` (name), ``source_number`` and ``source_size`` columns, such as
    ``fixed_weights(...)`` or ``F.pow("source_size", 0.7)``. A null or negative weight is treated as 0.

    Sizes are in words. Documents with a null source form one source. Documents without words are never sampled.

    Raises:
        ValueError: if there are more than ``MAX_SOURCES`` sources.
    """
    size = F.size(split_words("text")).cast("bigint")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col(source).alias("source")).alias("origin")
    sizes = materialize(
        deduplicate_by_id(documents).select("doc_id", source_key, size.alias("size")),
        "sizes",
    )
    source_sizes = materialize(
        sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), "source-sizes"
    )
    source_count, total_words = source_sizes.agg(
        F.count("*"), zeroifnull(F.sum("source_size"))
    ).first()
    if source_count > MAX_SOURCES:
        raise ValueError(
            f"A mix can have {MAX_SOURCES} sources, not {source_count}. Group them first."
        )

    mix_words = settings.total_share * total_words
    sources = materialize(
        _with_source_targets(source_sizes, weight, mix_words, settings), "targets"
    )
    stream_offsets = materialize(
        _assign_stream_offsets(sizes, sources, settings.seed), "streams"
    )
    shards = max(settings.min_shards, math.ceil(mix_words / settings.shard_words))
    slots = _assign_slots_to_shards(
        sources, max(source_count, 1), shards, settings.seed
    )
    # Force a sort-merge join: slots is exploded from a single row, so Spark underestimates its size and would
    # broadcast one row per block of the mix.
    placements = _replicate_documents(stream_offsets, settings).join(
        slots.hint("merge"), ["source_number", "slot"]
    )
    return MixPlan(
        stream_offsets.select("doc_id", "size", "source_size", "target"),
        placements.select(
            "doc_id",
            "epoch",
            "words",
            (col("words") < col("size")).alias("is_cut"),
            "shard",
        ),
    )


def _with_source_targets(
    source_sizes: DataFrame, weight: Column, mix_words: float, settings: MixSettings
) -> DataFrame:
    """Compute source targets by water-filling: ``level`` words per unit of weight, capped at the source's capacity.

    Sources are sorted by the level at which they are exhausted. Each yields a candidate level that would distribute
    the remaining words if only the preceding sources were exhausted. The final level is the maximum candidate.
    """
    name_window = Window.orderBy(col("source").asc_nulls_last())
    numbered = source_sizes.select("*", "origin.source").withColumn(
        "source_number", row_number().over(name_window) - 1
    )
    weighted = numbered.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))

    capacity = when(
        col("weight") > 0, col("source_size") * settings.max_epochs
    ).otherwise(0)
    exhaustion_window = Window.orderBy(
        try_divide(capacity, col("weight")), "source_number"
    )
    exhausted_words = zeroifnull(
        F.sum(capacity).over(
            exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    reverse_window = Window.orderBy(
        try_divide(capacity, col("weight")).desc(), desc("source_number")
    )
    candidates = weighted.withColumn(
        "level",
        try_divide(mix_words - exhausted_words, F.sum("weight").over(reverse_window)),
    )

    level = zeroifnull(F.max("level").over(Window.partitionBy()))
    targets = candidates.withColumn(
        "target", least(capacity.cast("double"), level * col("weight"))
    )
    quota_words = F.round("target").cast("bigint")
    quota = ceil(quota_words / settings.block_words)
    return targets.select(
        "origin",
        "source_number",
        "source_size",
        "target",
        quota_words.alias("quota_words"),
        quota.alias("quota"),
    )


def _assign_stream_offsets(
    sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Join each document to its source's targets and add ``start``, its word offset in the source's stream.

    Documents are ordered by a hash, whose leading bits partition even the largest source into evenly sized slices.
    """
    slice_bits = get_shuffle_partitions(sizes).bit_length()
    hashed = sizes.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    sliced = hashed.withColumn("slice", shiftright("draw", 64 - slice_bits))
    cumulative_slice_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("slice")
    )
    slice_offsets = (
        sliced.groupBy("origin", "slice")
        .agg(F.sum("size").alias("words"))
        .select(
            "origin", "slice", (cumulative_slice_words - col("words")).alias("before")
        )
        .join(sources, "origin")
    )
    cumulative_doc_words = F.sum("size").over(
        Window.partitionBy("origin", "slice").orderBy("draw", "doc_id")
    )
    start = col("before") + cumulative_doc_words - col("size")
    return (
        sliced.join(slice_offsets, ["origin", "slice"])
        .withColumn("start", start)
        .drop("origin", "slice", "draw", "before")
    )


def _replicate_documents(stream_offsets: DataFrame, settings: MixSettings) -> DataFrame:
    """Replicate documents per epoch up to their source's quota, and add ``slot``, the permuted block index."""
    copies = stream_offsets.filter("size > 0").withColumn(
        "epoch", explode(lit(list(range(settings.max_epochs))))
    )
    copies = copies.withColumn(
        "start", col("epoch") * col("source_size") + col("start")
    )
    remaining_words = col("quota_words") - col("start")
    if settings.whole_documents:
        selected = copies.filter(2 * remaining_words >= col("size")).withColumn(
            "words", col("size")
        )
    else:
        selected = copies.filter(remaining_words > 0).withColumn(
            "words", least("size", remaining_words)
        )
    block_index = expr(f"start DIV {settings.block_words}").cast("decimal(19,0)")
    permuted_index = block_index * MERSENNE_PRIME + xxhash64(
        lit(settings.seed), "source_number"
    )
    return selected.withColumn(
        "slot", pmod(permuted_index, greatest("quota", lit(1))).cast("bigint")
    )


def _assign_slots_to_shards(
    sources: DataFrame, source_count: int, shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every (``source_number``, ``slot``) pair.

    Each tree node covers ``shards`` shards starting at ``shard`` and, per source, ``counts`` slots starting at
    ``firsts``.
    """
    quotas = sort_array(collect_list(struct("source_number", "quota")))["quota"]
    nodes = sources.agg(
        quotas.alias("counts"), zeroifnull(F.sum("quota")).alias("blocks")
    ).withColumns(
        {
            "firsts": transform("counts", lambda count: count * 0),
            "shard": lit(0),
            "shards": lit(shards),
        }
    )

    def build_node(**fields: Column) -> Column:
        return struct(*(value.alias(name) for name, value in fields.items()))

    left_shards = shiftright("shards", 1)
    left_blocks = expr("blocks * shiftright(shards, 1) DIV shards")
    left_counts = multivariate_hypergeometric(
        col("counts"), source_count, left_blocks, xxhash64(lit(seed), "shard", "shards")
    )
    left_child = build_node(
        counts=col("left"),
        blocks=left_blocks,
        firsts=col("firsts"),
        shard=col("shard"),
        shards=left_shards,
    )
    right_child = build_node(
        counts=zip_with("counts", "left", lambda count, left_count: count - left_count),
        blocks=col("blocks") - left_blocks,
        firsts=zip_with(
            "firsts", "left", lambda first_slot, left_count: first_slot + left_count
        ),
        shard=col("shard") + left_shards,
        shards=col("shards") - left_shards,
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = (
            nodes.filter("blocks > 0")
            .withColumn("left", left_counts)
            .select(inline(array(left_child, right_child)))
        )
        if level % LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(min(2**level, get_shuffle_partitions(nodes)))

    ranges = nodes.select(
        "shard",
        posexplode(arrays_zip("firsts", "counts")).alias("source_number", "range"),
    )
    slots = sequence("range.firsts", col("range.firsts") + col("range.counts") - 1)
    return ranges.filter("range.counts > 0").select(
        "source_number", explode(slots).alias("slot"), "shard"
    )
