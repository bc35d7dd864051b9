"""Tests that turns and loss-masked text round-trip for arbitrary content. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, size

from tests.llm.support import with_dirty_rows
from tests.support import create_df, collect_rows
from tillworks.llm.chat_digests import compute_conversation_digests
from tillworks.llm.chat_format import ChatTemplate, format_conversations

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parsed_turns(template: ChatTemplate):
    return template.read_turns(col("formatted"))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 10, "assistant", "b</turn>"),
        (1, 2, "user", "😀 a<b\\"),
        (1, 11, "assistant", "c"),
    ]
    [(formatted, spans)] = collect_rows(
        format_conversations(create_df(spark, TURNS_SCHEMA, rows)),
        "formatted",
        "loss_spans",
    )
    assert (
        formatted
        == r"<turn>user<text>😀 a<b\\</turn><turn>assistant<text>b<\/turn><next>c</turn>"
    )
    assert [formatted[start : start + length] for start, length in spans] == [
        r"b<\/turn>",
        "c",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[|start|]", "[.]", "[+]", "$end\n")]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *vars(template).values(),
        "\\",
        "\n",
        "<",
        "/turn>",
        "[",
        "$",
        "é😀",
        "assistant",
        "\x00",
    ]
    adversarial_texts = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(12)]
        for _ in range(60)
    ]
    chats = [
        [(rng.choice(["user", "assistant", texts[0]]), text) for text in texts]
        for texts in adversarial_texts
    ]
    rows = [
        (conv_id, turn_idx, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_idx, turn in enumerate(chat)
    ]
    formatted_df = format_conversations(
        create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), template
    ).orderBy("conv_id")
    parsed_df = formatted_df.select(
        parsed_turns(template),
        template.read_masked(col("formatted"), col("loss_spans")),
    )
    assert collect_rows(parsed_df) == [
        (chat, [text for role, text in chat if role == "assistant"]) for chat in chats
    ]


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    long_text = "x" * 300_000
    rows = [
        (1, None, "user", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", None),
        (1, 1, None, "c"),
    ]
    formatted_df = format_conversations(
        with_dirty_rows(create_df(spark, TURNS_SCHEMA, rows), "conv_id")
    )
    expected_turns = [("user", ""), ("user", "b"), ("", "c"), ("user", long_text)]
    assert collect_rows(formatted_df.select(parsed_turns(ChatTemplate()))) == [
        ([t for t in expected_turns for _ in range(2)],)
    ]
    assert (
        compute_conversation_digests(
            format_conversations(create_df(spark, TURNS_SCHEMA, []))
        ).count()
        == 0
    )


def test_splits_long_conversation_into_segments(spark, split_hot_keys):
    chat = [
        (turn_idx, "assistant" if turn_idx % 3 else "user", f"text {turn_idx}")
        for turn_idx in range(25)
    ]
    chat += [(99, "assistant", "again")] * 20
    rows = [(2, 0, "user", "hi"), *((1, *turn) for turn in chat)]
    formatted_df = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), max_turns=10
    )
    sizes_df = formatted_df.select(
        "conv_id", "segment", size(parsed_turns(ChatTemplate()))
    )
    assert sorted(collect_rows(sizes_df)) == [
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 10),
        (1, 3, 10),
        (1, 4, 5),
        (2, 0, 1),
    ]

    transcript = "".join(f"{role}\n{text}\n" for _, role, text in chat)
    masked_text = "".join(text for _, role, text in chat if role == "assistant")
    expected = (1, 45, sha256(transcript), len(masked_text), sha256(masked_text))
    assert collect_rows(
        compute_conversation_digests(formatted_df)
        .filter("conv_id = 1")
        .drop("formatted_chars")
    ) == [expected]


def test_digests_do_not_depend_on_segments_or_batches(spark, settings):
    roles = {1: "user", 2: "assistant", 3: None}
    rows = [
        (conv_id, turn_idx, role, "é😀<text>" * turn_idx)
        for conv_id, role in roles.items()
        for turn_idx in range(7)
    ]
    turns_df = create_df(spark, TURNS_SCHEMA, rows)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        unsegmented, segmented = (
            collect_rows(
                compute_conversation_digests(
                    format_conversations(turns_df, max_turns=n)
                )
            )
            for n in (7, 2)
        )
    # Each of the three additional segments repeats the turn header.
    header_chars = {
        conv_id: 3 * len(f"<turn>{role or ''}</turn>")
        for conv_id, role in roles.items()
    }
    assert len(unsegmented) == 3 and sorted(segmented) == sorted(
        (*row[:-1], row[-1] + header_chars[row[0]]) for row in unsegmented
    )


@pytest.mark.parametrize(
    "marks", [("##",), ("<a", "<ab"), ("<\\>",), ("x",), ("<text>",)]
)
def test_rejects_templates_with_unescapable_control_strings(marks):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(*marks)
