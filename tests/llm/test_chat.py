"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import chat, chat_template, jobs
from reelwise.llm.chat_template import CONTROL_STRINGS
from reelwise.llm.tables import SCHEMAS
from reelwise.sources.reports import create_literal_table
from tests.llm.corpus import generate_text, with_clashing_columns

FRAGMENTS = st.sampled_from([*CONTROL_STRINGS, *"<[\\/ \n😀", "s>", "INST]", "ok"])
TEXTS = st.lists(FRAGMENTS, max_size=8).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["system", "user", "assistant"]) | TEXTS, TEXTS),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, database=None, max_examples=500)
@given(TURNS)
def test_conversation_round_trips_through_text_and_spans(turns):
    text, rewrites_history, spans = chat.locate_turns(chat_template.render, turns)
    assert not rewrites_history and chat_template.parse(text) == turns
    assert [chat_template.unescape(text[start:end]) for _, _, start, end in spans] == [
        content for _, content in turns
    ]
    assert "".join(text[start:end] for start, end, _, _ in spans) == text
    assert not any(
        control in text[start:end]
        for control in CONTROL_STRINGS
        for _, _, start, end in spans
    )


def test_locates_spans_when_custom_template_transforms_content():
    def render_numbered(turns):
        return "".join(
            f"{i}. {role}: {text.strip().upper()}\n"
            for i, (role, text) in enumerate(turns, 9)
        )

    text, rewrites_history, spans = chat.locate_turns(
        render_numbered, [("user", " user "), ("assistant", "ß")]
    )
    assert not rewrites_history
    assert [text[start:end] for start, end, _, _ in spans] == [
        "9. user: USER\n",
        "10. assistant: SS\n",
    ]
    assert [text[start:end] for _, _, start, end in spans] == ["USER", "SS"]


def test_flags_history_rewrite_and_locates_spans_in_final_output(spark):
    def render_stripping_history(turns):
        *history, last = [(role, text) for role, text in turns if role != "system"] or [
            ("", "")
        ]
        return "".join(
            f"<{role}>{text.rpartition('|')[2]}" for role, text in history
        ) + "<{}>{}".format(*last)

    messages = [
        ("system", "unseen"),
        ("user", "q"),
        ("assistant", "think|a"),
        ("user", "r"),
        ("assistant", "more|b"),
    ]
    turns = create_literal_table(
        spark,
        [(1, i, *turn) for i, turn in enumerate(messages)],
        SCHEMAS["conversations"],
    )
    (example,) = chat.format_conversations(turns, render_stripping_history).collect()
    assert example.rewrites_history and example.turns[0].text_start is None
    assert [
        example.text[turn.text_start : turn.text_end]
        for turn in example.turns
        if turn.loss
    ] == ["a", "more|b"]


def test_long_conversation_examples_concatenate_to_full_rendering(spark):
    messages = [
        (("user", "assistant")[i % 2], generate_text(i, 3)) for i in range(150)
    ] + [("user", "again")] * 70
    rows = [(None, i if i < 150 else None, *turn) for i, turn in enumerate(messages)]
    turns = create_literal_table(spark, rows, SCHEMAS["conversations"])
    examples = sorted(
        chat.format_conversations(turns).collect(),
        key=lambda row: (row.section, row.part),
    )
    assert len(examples) > 1 and "".join(
        row.text for row in examples
    ) == chat_template.render(messages)
    assert [
        (turn.role, row.text[turn.text_start : turn.text_end])
        for row in examples
        for turn in row.turns
    ] == messages


def test_flags_history_rewrite_visible_only_across_split_boundary(spark):
    def render_last_two(turns):
        return "".join(f"<{role}>{text}" for role, text in turns[-2:])

    turns = create_literal_table(
        spark,
        [(1, i, "assistant", text) for i, text in enumerate("abc")],
        SCHEMAS["conversations"],
    )
    (example,) = chat.format_conversations(
        turns, render_last_two, max_turns=2
    ).collect()
    assert example.rewrites_history and example.text == "<assistant>b<assistant>c"
    assert [
        example.text[turn.text_start : turn.text_end]
        for turn in example.turns
        if turn.loss
    ] == ["b", "c"]


def test_report_digests_for_edge_case_and_long_conversations(spark):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 5, None, None),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
    ]
    rows += [(2, -1, "tool", ""), (3, 10**15, "user", "é")] + [
        (None, 0, "assistant", generate_text(1, 50_000))
    ] * 2
    rows += [
        (4, 1000 * i, ("user", "assistant")[i % 2], generate_text(i, 3))
        for i in range(3000)
    ] + [(4, None, "user", "end")]
    rows += [(5, 0, "assistant", "again")] * 200
    turns = with_clashing_columns(
        create_literal_table(spark, rows, SCHEMAS["conversations"]),
        "section",
        "part",
        "n",
    )

    messages_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        messages_by_conv[conv_id].append((role or "", text or ""))
    report = {
        row.conv_id: row for row in jobs.chat_report(turns.repartition(5)).collect()
    }
    assert report.keys() == messages_by_conv.keys()
    for conv_id, messages in messages_by_conv.items():
        full_text, loss_text = "".join(f"{r}\n{t}\n" for r, t in messages), "".join(
            t for r, t in messages if r == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        assert report[conv_id][1:5] == (
            len(messages),
            digests[0],
            len(loss_text),
            digests[1],
        )
        assert (report[conv_id].n_examples > 1) == (len(messages) > 64)
    assert (
        chat.format_conversations(turns)
        .where("conv_id = 4")
        .select("section")
        .distinct()
        .count()
        > 40
    )


def test_empty_table(spark):
    assert not jobs.chat_report(
        create_literal_table(spark, [], SCHEMAS["conversations"])
    ).collect()
