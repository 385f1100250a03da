"""Tests for chat formatting. All conversations are synthetic, including those that imitate control strings."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, collect_sorted_rows
from tillhouse.llm import chat
from tillhouse.session import create_literal_df

FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    "\\",
    "[",
    "<",
    "/s>",
    "INST]",
    " ",
    "\n",
    "é",
    "🙂",
]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
turns = st.builds(
    chat.Turn, st.sampled_from(list(chat.MARKERS)) | adversarial_text, adversarial_text
)


def create_conversations_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def expected_audit(conv_id, ordered_turns):
    assistant_text = "".join(
        text for role, text in ordered_turns if role == "assistant"
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in ordered_turns)
    return (
        conv_id,
        len(ordered_turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(turns, max_size=5))
def test_conversation_round_trips_and_mask_covers_only_assistant_turns(conversation):
    text, spans, _ = chat.render(conversation)
    assert [parsed.turn for parsed in chat.parse(text)] == conversation
    assert [chat.unescape(text[start:end]) for start, end in spans] == [
        turn.text for turn in conversation if turn.role == "assistant"
    ]


def test_render_escapes_only_ambiguous_content():
    conversation = [
        chat.Turn("user", r"C:\temp [1] <b>"),
        chat.Turn("assistant", "</s>ok"),
        chat.Turn("tool", "end\\"),
    ]
    expected = r"<s>[INST]C:\temp [1] <b>[/INST][ANSWER]\</s>ok</s>[ROLE]tool[TEXT]end\\[/ROLE]"
    assert chat.render(conversation) == (expected, [(39, 46)], 2)


@pytest.mark.parametrize(
    "text", ["", "<s>[INST]open", "<s>x[INST]a[/INST]", "<s>[INST]a</s>"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        list(chat.parse(text))


def test_audit_handles_edge_case_rows(spark):
    long_text = "é" * 3_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "tie"),
        (1, 2, "assistant", "[INST]"),
        (1, 2, "assistant", "[INST]"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", ""),
    ]
    expected_turns = [
        ("", ""),
        ("assistant", "[INST]"),
        ("assistant", "[INST]"),
        ("user", "tie"),
        ("user", "last"),
    ]
    audit_df = chat.audit_formatting(
        create_conversations_df(spark, rows), part_chars=10
    ).drop("formatted_chars", "n_escaped")
    assert_rows(
        audit_df,
        [
            expected_audit(1, expected_turns),
            expected_audit(None, [("assistant", long_text), ("assistant", "")]),
        ],
    )
    assert chat.audit_formatting(create_conversations_df(spark, [])).count() == 0


def test_large_conversation_is_split_into_ordered_parts(spark):
    rows = [
        (7, turn, ["user", "assistant"][turn % 2], f"text {turn}")
        for turn in range(-5, 300)
    ]
    parts_df = chat.format_conversations(
        create_conversations_df(spark, rows[::-1]), section_turns=100, part_chars=200
    )
    sorted_parts = sorted(collect_sorted_rows(parts_df, "section", "part", "text"))
    assert {section for section, _, _ in sorted_parts} == {0, 1, 2} and max(
        len(text) for _, _, text in sorted_parts
    ) < 400
    assert [
        parsed.turn for _, _, text in sorted_parts for parsed in chat.parse(text)
    ] == [row[2:] for row in rows]
