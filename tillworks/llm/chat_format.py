"""Format conversations as training text with a loss mask, and parse them back, using only native Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tillworks.llm.corpus import bound
from tillworks.operators.skew import skew_join
from tillworks.operators.windows import with_window_columns
from tillworks.sources.tables import materialize

TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings: ``<turn>user<text>Hello<next>Anyone there?</turn>`` holds two turns of one role.

    Inside roles and texts, a backslash is doubled and a control string gets a backslash after its first
    character. That character may occur nowhere else in the control strings, so no text can ever fake one.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    next_text: str = "<next>"
    turn_end: str = "</turn>"

    def __post_init__(self):
        delimiters = astuple(self)
        first_chars = {delimiter[:1] for delimiter in delimiters}
        remaining_chars = {char for delimiter in delimiters for char in delimiter[1:]}
        prefix_count = sum(
            other.startswith(delimiter)
            for delimiter in delimiters
            for other in delimiters
        )
        if (
            min(map(len, delimiters)) < 2
            or first_chars & remaining_chars
            or "\\" in first_chars | remaining_chars
            or prefix_count > len(delimiters)
        ):
            raise ValueError(
                f"The control strings {delimiters} could not be told apart from escaped text."
            )

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(delimiter[0])}(?={re.escape(delimiter[1:])})"
            for delimiter in astuple(self)
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

        def parse_turn_group(role_and_texts: Column) -> Column:
            role = self.unescape(
                substr(role_and_texts[0], lit(len(self.turn_start) + 1))
            )
            texts = split(role_and_texts[1], re.escape(self.next_text))
            return transform(
                texts,
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        turn_groups = array_remove(split(formatted, re.escape(self.turn_end)), "")
        return flatten(
            transform(
                turn_groups,
                lambda group: bound(
                    split(group, re.escape(self.text_start)), parse_turn_group
                ),
            )
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text of each loss span."""
        escaped = transform(
            loss_spans,
            lambda span: substr(formatted, span["start"] + 1, span["length"]),
        )
        return transform(escaped, self.unescape)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 1000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one ``formatted`` text per ``conv_id``.

    Consecutive turns with the same role share one header. ``loss_spans`` lists the zero-based ``start`` and the
    ``length``, in code points, of each text from ``trained_roles``. ``segment`` is 0 unless a conversation has more
    than ``max_turns`` rows, in which case it is split into segments to bound task memory and flagged as ``divided``.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` and all extra columns are dropped.
    """
    normalized_df = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    rendered_df = _build_segments(normalized_df, max_turns).withColumn(
        "pieces",
        _render_pieces(_merge_adjacent_turns(col("turns")), template, trained_roles),
    )
    formatted = array_join("pieces.text", "").alias("formatted")
    return rendered_df.select(
        "conv_id",
        "segment",
        formatted,
        _loss_spans(col("pieces")).alias("loss_spans"),
        "divided",
    )


def _build_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Collect a sorted ``turns`` array for each ``conv_id`` and ``segment``."""
    sorted_turns = sort_array(collect_list(struct(*TURN_SORT_COLUMNS))).alias("turns")
    unsplit_columns = lit(0).alias("segment"), lit(False).alias("divided"), sorted_turns
    turn_counts_df = df.groupBy("conv_id").count()
    oversized_ids_df = materialize(
        turn_counts_df.filter(col("count") > max_turns).select("conv_id"), "overlong"
    )
    if oversized_ids_df.isEmpty():
        return df.groupBy("conv_id").agg(*unsplit_columns)

    salted_df = df.withColumn("tag", xxhash64("turn", "text"))
    regular_df = skew_join(
        salted_df, oversized_ids_df, ["conv_id"], "left_anti", spread_by="tag"
    )
    oversized_df = skew_join(
        salted_df, oversized_ids_df, ["conv_id"], "left_semi", spread_by="tag"
    )
    segments_df = (
        _split_into_segments(oversized_df.select(*df.columns), max_turns)
        .groupBy("conv_id", "segment")
        .agg(sorted_turns)
    )
    return (
        regular_df.groupBy("conv_id")
        .agg(*unsplit_columns)
        .unionByName(segments_df.withColumn("divided", lit(True)))
    )


def _split_into_segments(df: DataFrame, max_turns: int) -> DataFrame:
    # Duplicate rows tie under any sort order, so collapse them to counts and re-expand them after assigning positions.
    counts_df = materialize(
        df.groupBy(*df.columns).agg(count("*").alias("copies")), "turns"
    )
    cumulative_df = with_window_columns(
        counts_df, ["conv_id"], TURN_SORT_COLUMNS, sums={"through": "copies"}
    )
    first_position = col("through") - col("copies")
    last_position = col("through") - 1
    segment_ids = sequence(
        floor(first_position / max_turns), floor(last_position / max_turns)
    )
    segment_start = col("segment") * max_turns
    positions = sequence(
        greatest(first_position, segment_start),
        least(last_position, segment_start + max_turns - 1),
    )
    repartitioned_df = cumulative_df.withColumn(
        "segment", explode(segment_ids)
    ).repartition("conv_id", "segment")
    return repartitioned_df.withColumn("place", explode(positions)).select(
        *df.columns, col("segment").cast("int")
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Group consecutive turns with the same role into structs of ``role`` and ``texts``."""

    def merge_turn(acc: Column, turn: Column) -> Column:
        last_group = try_element_at(acc, lit(-1))
        extended_group = last_group.withField(
            "texts", array_append(last_group["texts"], turn["text"])
        )
        new_group = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        merged_groups = array_append(F.slice(acc, 1, size(acc) - 1), extended_group)
        return when(last_group["role"] == turn["role"], merged_groups).otherwise(
            array_append(acc, new_group)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        merge_turn,
    )


def _render_pieces(
    turn_groups: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Render turn groups as text pieces, each with a ``trained`` flag for whether it counts toward the loss."""

    def make_piece(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("trained"))

    def render_group(group: Column) -> Column:
        def render_text(text: Column, index: Column) -> Column:
            delimiter = when(index == 0, template.text_start).otherwise(
                template.next_text
            )
            return array(
                make_piece(delimiter),
                make_piece(template.escape(text), group["role"].isin(*trained_roles)),
            )

        header = make_piece(
            concat(lit(template.turn_start), template.escape(group["role"]))
        )
        body = flatten(transform(group["texts"], render_text))
        return concat(array(header), body, array(make_piece(lit(template.turn_end))))

    return flatten(transform(turn_groups, render_group))


def _loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        span = struct(acc["end"].alias("start"), length(piece["text"]).alias("length"))
        spans = when(piece["trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((acc["end"] + span["length"]).alias("end"), spans.alias("spans"))

    initial_value = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start:int,length:int>>").alias("spans"),
    )
    return aggregate(pieces, initial_value, accumulate_spans, lambda acc: acc["spans"])
