"""Test chat formatting and lossless round trips against a reference implementation. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from deskledger.llm.chat import ChatTemplate, format_conversations
from deskledger.llm.queries import chat_digests
from tests.helpers import to_multiset, make_df, read_parquet_records
from tests.llm.corpus import (
    collect_dicts,
    find_python_plan_nodes,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<break>",
    "<",
    "\\",
    "<\\",
    "turn>",
    "/turn>",
    "\n",
    "😀",
    "$1",
    "a ",
]


def make_adversarial_turns():
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None, "<text>assistant"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 6))),
        )
        for conv_id in [*range(60), None]
        for turn in range(rng.randint(1, 9))
    ]
    rows += [
        (1, None, "user", "unnumbered"),
        (2, 0, "assistant", None),
        (3, -9, "assistant", "long " * 200_000),
    ]
    return rows + [(4, 2, "assistant", "repeated")] * 10


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_merges_adjacent_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [(1, 3, "assistant", "!"), (1, 2, "assistant", "Yes </turn>")]
    rows += [(1, 0, "user", "Hé"), (1, 1, "user", "1 < 2?")]
    [row] = collect_dicts(
        format_conversations(
            with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows))
        )
    )
    user_message = "<turn>user<text>Hé<break>1 < 2?</turn>\n"
    assistant_message = "<turn>assistant<text>Yes <\\/turn><break>!</turn>\n"
    assert (row["formatted"], row["n_turns"], row["n_messages"]) == (
        user_message + assistant_message,
        4,
        2,
    )
    assert [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ] == ["Yes <\\/turn>", "!"]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|say|>", "<|.|>", "</turn>")],
)
def test_adversarial_texts_round_trip(spark, template):
    digests_df = chat_digests(
        make_df(spark, TURN_SCHEMA, make_adversarial_turns()).repartition(3), template
    )
    assert to_multiset(digests_df.drop("formatted_chars", "n_messages")) == to_multiset(
        reference_digests(make_adversarial_turns())
    )
    assert not find_python_plan_nodes(digests_df)


def test_splits_oversized_conversation_into_bounded_segments(spark):
    rows = [(1, turn, "assistant", f"turn {turn}") for turn in range(-600, 1500)] + [
        (1, 7, "user", "again")
    ] * 1200
    segments_df = format_conversations(make_df(spark, TURN_SCHEMA, rows))
    assert tuple(segments_df.agg(F.max("n_turns"), F.sum("n_turns")).first()) == (
        512,
        len(rows),
    )
    digests_df = chat_digests(make_df(spark, TURN_SCHEMA, rows)).drop(
        "formatted_chars", "n_messages"
    )
    assert to_multiset(digests_df) == to_multiset(reference_digests(rows))


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_parquet_records(sample_dir, "conversations")
    ]
    digests_df = chat_digests(make_df(spark, TURN_SCHEMA, rows)).drop(
        "formatted_chars", "n_messages"
    )
    assert to_multiset(digests_df) == to_multiset(reference_digests(rows))


def test_empty_table(spark):
    assert chat_digests(make_df(spark, TURN_SCHEMA, [])).isEmpty()


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(opening="### ")
