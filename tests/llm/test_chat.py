"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailflow.llm import chat, queries
from retailflow.llm.chat import ChatFormat, SegmentBuilder
from tests.support.compare import collect_rows, collect_sorted_tuples

TURN_SCHEMA = "conv_id long, turn long, role string"
PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"
MARKUP_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<image:1>",
    "<",
    "/turn>",
    "\\",
    "\\[",
    "\\n",
    "\n",
    "### ",
    "😀",
]
TEXT_STRATEGY = st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=6).map("".join)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | TEXT_STRATEGY, st.lists(TEXT_STRATEGY, max_size=3)
        ),
        max_size=4,
    )
)
def test_escaping_prevents_markup_injection_and_round_trips(turns):
    builder = SegmentBuilder(ChatFormat())
    for role, texts in turns:
        builder.add_turn(role, [{"type": "text", "text": text} for text in texts])
    row = builder.row()
    expected_turns = [(role, "".join(texts)) for role, texts in turns]
    assert chat.parse_turns(row["text"]) == expected_turns
    assert row["text"].count("<turn>") == row["text"].count("</turn>") == len(turns)
    assert "<image" not in row["text"]
    loss_texts = [
        chat.unescape(row["text"][span["start"] : span["end"]])
        for span in row["loss_spans"]
    ]
    assert loss_texts == [
        text for role, text in expected_turns if role == "assistant" and text
    ]


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "See 😀"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 56},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
        {"type": "audio", "seconds": float("nan")},
    ]
    answer = [
        {"text": "Here"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "."},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, None, None)]
    turns = spark.createDataFrame(
        rows, f"{TURN_SCHEMA}, parts array<struct<{PART_SCHEMA}>>"
    )
    (row,) = collect_rows(
        chat.format_conversations(turns.withColumn("section", F.lit("clashes")))
    )
    assert row["text"] == (
        "<turn>user\nSee 😀<image:1><audio:2><audio:3></turn>\n"
        "<turn>assistant\nHere<document:4>.</turn>\n"
        "<turn>\n</turn>\n"
    )
    assert [tuple(attachment.values()) for attachment in row["attachments"]] == [
        ("image", "a.png", 16, 6),
        ("audio", "b.wav", 25, 26),
        ("audio", None, 34, 1),
        ("document", "c.pdf", 71, 512),
    ]
    assert row["attachment_tokens"] == 545
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "Here",
        ".",
    ]


def test_splits_long_conversation_into_bounded_segments(spark):
    turns = spark.range(1_000).selectExpr(
        "7 AS conv_id", "id AS turn", "'user' AS role"
    )
    chat_format = ChatFormat(section_turns=100, segment_chars=500)
    segments = chat.format_conversations(
        turns.withColumn("parts", chat.text_parts("turn")), chat_format
    )
    rows = collect_sorted_tuples(segments, "section", "segment", "text")
    assert len({section for section, *_ in rows}) == 10
    assert all(len(text) < 530 for *_, text in rows)
    turn_texts = [text for *_, segment in rows for _, text in chat.parse_turns(segment)]
    assert turn_texts == list(map(str, range(1_000)))


def test_transcript_digests_match_input_turns(spark):
    conversations = {
        None: [(0, "user", None)],
        1: [
            (-3, "assistant", "<turn>\\"),
            *[(2, "assistant", "é")] * 2,
            (2, "user", "a"),
        ],
        2: [
            (0, "assistant", "long " * 500_000),
            (1, None, "x"),
            (None, "assistant", "last"),
        ],
        3: [(turn, "assistant", str(turn)) for turn in range(3_000)],
        4: [(turn, "assistant", f"{turn} " * 400_000) for turn in range(5)],
    }
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    df = spark.createDataFrame(rows[::-1], f"{TURN_SCHEMA}, text string")
    assert (
        collect_sorted_tuples(queries.transcript_digests(df).drop("formatted_chars"))
        == expected
    )
    assert queries.transcript_digests(df.limit(0)).isEmpty()
