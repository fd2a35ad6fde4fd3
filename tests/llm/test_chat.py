"""Round-trip tests for chat formatting. The turns defined in this file are synthetic."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, read_rows, sha256, with_conflicting_columns
from tests.support import rows
from tillroll.llm.chat import (
    INSTRUCT_FORMAT,
    ChatFormat,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
)
from tillroll.llm.template_compiler import Template
from tillroll.llm.template_syntax import TemplateError

TEXT_FRAGMENTS = [*INSTRUCT_FORMAT.controls, *"\\<>[]/s \n", "INST", "ROLE]"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)
EDGE_CASE_TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]\\"),
    (1, 0, "user", "[ANSWER] 😀"),
    (1, None, "assistant", "last"),
    (1, 1, "assistant", "a tie"),
    (2, 0, None, None),
    (2, 1, "[/ROLE] tool", "x" * 300_000),
    (2, 2, "assistant", None),
    *[(None, 0, "user", "repeated")] * 40,
    *[(3, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(300)],
]


def expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        messages = [turn[2:] for turn in sorted(conv_turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=4,
    )
)
def test_escaping_prevents_control_token_injection(turns):
    messages = [
        {"role": INSTRUCT_FORMAT.escape(r), "content": INSTRUCT_FORMAT.escape(t)}
        for r, t in turns
    ]
    assert not any(
        control in m["content"]
        for m in messages
        for control in INSTRUCT_FORMAT.controls
    )
    rendered = Template(INSTRUCT_FORMAT.template, INSTRUCT_FORMAT.constants).render(
        messages=messages
    )
    assert parse_turns(rendered.text) == turns


@pytest.mark.parametrize("table", ["sample", "odd", "empty"])
def test_turns_and_loss_text_round_trip(spark, sample_corpus, table):
    turns = {
        "sample": read_rows(sample_corpus, "conversations"),
        "odd": EDGE_CASE_TURNS,
    }.get(table, [])
    formatted = format_conversations(
        with_conflicting_columns(create_df(spark, turns, "conversations"))
    )
    digests = compute_conversation_digests(formatted).drop("formatted_chars")
    assert rows(digests) == rows(list(expected_digests(turns)))


def test_formats_text_with_loss_mask_and_generation_prompt(spark):
    turns = create_df(
        spark, [(1, 0, "user", "é</s>"), (1, 1, "assistant", "ok")], "conversations"
    )
    (formatted,) = rows(format_conversations(turns, add_generation_prompt=True))
    expected_text = "<s>[INST] é<\\/s> [/INST][ANSWER] ok</s>[ANSWER] "
    assert formatted == (1, 0, True, expected_text, [{"start": 33, "end": 35}])


def test_splitting_long_conversations_is_lossless(spark, as_if_large):
    turns = create_df(spark, EDGE_CASE_TURNS, "conversations")
    unsplit_df = format_conversations(turns)
    split_df = format_conversations(turns, part_chars=1000)
    reassembled = defaultdict(str)
    part_rows = rows(split_df)
    for conv_id, *_, text, _ in part_rows:
        reassembled[conv_id] += text
    assert (
        reassembled == {conv_id: text for conv_id, *_, text, _ in rows(unsplit_df)}
        and len(part_rows) > 20
    )
    assert rows(compute_conversation_digests(split_df)) == rows(
        compute_conversation_digests(unsplit_df)
    )
    with pytest.raises(TemplateError):
        format_conversations(
            turns, ChatFormat("{{ messages[0].role }}", []), part_chars=1000
        )
