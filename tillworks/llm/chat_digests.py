"""Round-trip checksums for validating formatted conversations against their source data."""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.llm.chat_format import ChatTemplate
from tillworks.llm.corpus import limit_arrow_batch_size

COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
DIGEST_SOURCE_COLUMNS = {"turns_sha256": "listing", "loss_sha256": "masked"}


def compute_conversation_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests for each ``conv_id`` in the output of ``format_conversations``.

    Returns ``n_turns``, ``turns_sha256`` (over role, newline, text and newline for each turn), ``loss_chars`` and
    ``loss_sha256`` (over the concatenated loss spans, or the empty string if there are none) and ``formatted_chars``.

    Unsplit conversations are hashed without a shuffle. Partial SHA-256 digests cannot be merged, so the segments of
    a split conversation are parsed in parallel and then hashed incrementally, in order and in small batches.
    """
    segments_df = _parse_conversations(conversations, template)
    digest_columns = (
        sha2(source_column, 256).alias(name)
        for name, source_column in DIGEST_SOURCE_COLUMNS.items()
    )
    unsplit_df = segments_df.filter(~col("divided")).select(
        "conv_id", *COUNT_COLUMNS, *digest_columns
    )
    schema = to_arrow_schema(unsplit_df.schema)

    limit_arrow_batch_size(conversations)
    sorted_segments_df = (
        segments_df.filter("divided")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    digests_df = unsplit_df.unionByName(
        sorted_segments_df.mapInArrow(
            lambda batches: _stream_digests(batches, schema), unsplit_df.schema
        )
    )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _parse_conversations(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    formatted = col("formatted")
    loss_text = array_join(template.read_masked(formatted, col("loss_spans")), "")
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.withColumns(
        {"turns": template.read_turns(formatted), "masked": loss_text}
    ).select(
        "conv_id",
        "segment",
        "divided",
        "masked",
        array_join(serialized_turns, "").alias("listing"),
        size("turns").cast("bigint").alias("n_turns"),
        length("masked").cast("bigint").alias("loss_chars"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )


def _stream_digests(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        counts, hashers = Counter(), {
            name: hashlib.sha256() for name in DIGEST_SOURCE_COLUMNS
        }
        for segment in segments:
            counts.update({name: segment[name] for name in COUNT_COLUMNS})
            for name, source_column in DIGEST_SOURCE_COLUMNS.items():
                hashers[name].update(segment[source_column].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **digests}], schema
        )
