"""The conversations in these tests are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paystrata.llm.chat import (
    CHATML,
    START_STATE,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    concat_segments,
)
from tests.support import (
    data_dir,
    create_df,
    nulls_first,
    read_rows,
    collect_sorted_rows,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id in sorted(conversations, key=nulls_first):
        turns = [turn[2:] for turn in sorted(conversations[conv_id])]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def assert_round_trip(spark, rows, **options):
    digests = compute_conversation_digests(
        format_conversations(create_df(spark, rows, TURNS_SCHEMA), **options)
    )
    assert [row[:5] for row in collect_sorted_rows(digests)] == list(
        reference_digests(rows)
    )


def test_sample_conversations_round_trip(spark):
    assert_round_trip(
        spark,
        [tuple(row.values()) for row in read_rows(data_dir("sf0.01"), "conversations")],
    )


@pytest.mark.parametrize("max_turns", [3, 1024])
def test_adversarial_and_edge_case_conversations_round_trip(
    spark, nothing_is_small, max_turns
):
    rng = random.Random(1)
    fragments = [
        *CHATML.controls,
        *"<\\\n\r \U0001f600",
        "|im_end|>",
        "|im_start|>",
        "<|",
        "$1",
        "assistant",
    ]
    roles = ["user", "assistant", "assistant", None, "", "a+b %41\n<|im_end|>"]

    def generate_row():
        text = rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(7)))] * 9]
        )
        return (
            rng.choice([None, *[0] * 10, *range(20)]),
            rng.choice([None, *range(-2, 12)]),
            rng.choice(roles),
            text,
        )

    rows = [generate_row() for _ in range(900)]
    assert_round_trip(
        spark,
        [*rows, *rows[:50], (99, 0, "assistant", "<\\" * 300_000)],
        max_turns=max_turns,
    )


def test_segments_have_expected_text_and_loss_flags(spark):
    rows = [(1, 1, "assistant", "Hi <|im_end|> C:\\"), (1, 0, "user", "<\\|im_end|>")]
    [(segments,)] = collect_sorted_rows(
        format_conversations(create_df(spark, rows, TURNS_SCHEMA)), "segments"
    )
    assert list(map(tuple, segments)) == [
        ("<|im_start|>user\n", False),
        ("<\\\\|im_end|>", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("Hi <\\|im_end|> C:\\", True),
        ("<|im_end|>\n", False),
    ]


@pytest.mark.parametrize("max_turns", [1, 2, 1024])
def test_role_transition_errors_are_independent_of_block_size(spark, max_turns):
    expected = {
        "system user assistant tool tool assistant": [],
        "assistant user assistant": ["turn 0: 'assistant' cannot follow the start"],
        "user assistant assistant user": [
            "turn 2: 'assistant' cannot follow assistant",
            "turn 3: 'user' cannot be last",
        ],
        "user system user assistant": ["turn 1: 'system' cannot follow user"],
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles.split())
    ]
    errors_by_conv_id = defaultdict(list)
    for part in sorted(
        format_conversations(
            create_df(spark, rows, TURNS_SCHEMA), max_turns=max_turns
        ).collect()
    ):
        errors_by_conv_id[part.conv_id] += part.errors
    assert list(errors_by_conv_id.values()) == list(expected.values())


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns = spark.range(5000).selectExpr(
        "1L AS conv_id", "least(id, 2500) AS turn", "'user' AS role", "'' AS text"
    )
    parts = collect_sorted_rows(
        format_conversations(turns, max_turns=1000), "first_turn", "n_turns"
    )
    assert parts == [(first_turn, 1000) for first_turn in range(0, 5000, 1000)]


def test_split_and_unsplit_conversations_have_same_digests(spark):
    turns = [(1, 0), (1, 1), (2, 1), (2, 2), (3, 0), (3, 0), (3, 0), (4, None)]
    turns_df = create_df(
        spark,
        [(conv_id, turn, "assistant", f"said {turn}") for conv_id, turn in turns],
        TURNS_SCHEMA,
    )
    split_df = format_conversations(turns_df, max_turns=2)
    unsplit_df = format_conversations(turns_df)
    assert collect_sorted_rows(split_df.filter("is_whole"), "conv_id") == [(1,), (4,)]
    assert collect_sorted_rows(unsplit_df.filter("is_whole"), "conv_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(
        compute_conversation_digests(split_df)
    ) == collect_sorted_rows(compute_conversation_digests(unsplit_df))


def test_formats_with_custom_template(spark):
    transitions = {START_STATE: ["q"], "q": ["a"], "a": ["q"]}
    template = ChatTemplate(
        "[TURN]{role}: ",
        "</s>",
        ["[TURN]", "</s>"],
        transitions,
        ["a"],
        ["a"],
        learn_closing=True,
    )
    turns = create_df(
        spark,
        [(1, 0, "q", "[TURN]?", 7, 7), (1, 1, "a", "Yes", 7, 7)],
        f"{TURNS_SCHEMA}, block int, step int",
    )
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    formatted = format_conversations(turns, template)
    assert collect_sorted_rows(
        formatted,
        concat_segments(col("segments")),
        concat_segments(loss_segments),
        "errors",
    ) == [("[TURN]q: [\\TURN]?</s>[TURN]a: Yes</s>", "Yes</s>", [])]


@pytest.mark.parametrize(
    "change",
    [{"header": "{role}"}, {"closing": "\n"}, {"controls": ["<|im_end|>", "<<SYS>>"]}],
)
def test_rejects_templates_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)


def test_empty_input_returns_no_rows(spark):
    assert_round_trip(spark, [])
