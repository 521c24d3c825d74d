"""Tests for chat record layouts and the chat template. All conversations are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickweir.llm.chat_audit import conversation_digests
from clickweir.llm.chat_layouts import (
    CHAT_LAYOUTS,
    ChatLayout,
    FixedRoleTurn,
    normalize_turns,
    field_paths,
    fingerprint,
)
from clickweir.llm.chat_template import (
    ChatTemplate,
    format_conversations,
    parse_conversations,
)
from tests.compare import assert_same_rows, collect_rows

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
RECORDS = {
    "messages": {
        "messages": [{"role": role, "content": text} for role, text in EXCHANGE]
    },
    "authored_messages": {
        "messages": [
            {"author": {"role": r}, "content": {"parts": [t]}} for r, t in EXCHANGE
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ],
        "id": 3,
    },
    "contents": {
        "contents": [
            {"role": "user", "parts": ["H", "i"]},
            {"role": "model", "parts": [{"text": "Hello"}]},
        ]
    },
    "instruction": {
        "instruction": "Hi",
        "input": "",
        "output": "Hello",
        "system": None,
    },
    "instruction_response": {"instruction": "Hi", "response": "Hello"},
    "prompt_completion": {"prompt": "Hi", "completion": "Hello"},
    "prompt_response": {"prompt": "Hi", "response": "Hello"},
    "question_answer": {"question": "Hi", "answer": "Hello"},
    "ticket": {"ticket": {"asked": "Hi", "reply": {"body": "Hello"}}},
}
TURNS = "conv_id long, turn long, role string, text string"
FRAGMENTS = ["###", "#", "</turn>", "</", "\\", "\\o", "c", ": ", "\n", " ", "\xe9"]
tricky_text = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def test_fingerprint_depends_only_on_field_paths():
    paths = field_paths({"a": [{"b": 1}, {"c": {"d": None}}], "a.b": 2})
    assert paths == {"a", "a[].b", "a[].c", "a[].c.d", '"a.b"'}
    same_path_records = [{"x": 1, "y": [{"z": 2}]}, {"y": [{"z": ""}] * 3, "x": []}]
    assert len({fingerprint(field_paths(record)) for record in same_path_records}) == 1
    assert fingerprint(field_paths({"x": {"y": 1}})) != fingerprint(
        field_paths({"x": [{"y": 1}]})
    )


def test_normalizes_all_layouts_without_data_loss(spark):
    ticket_layout = ChatLayout(
        "ticket",
        (
            FixedRoleTurn("user", ("ticket.asked",)),
            FixedRoleTurn("assistant", ("ticket.reply.body",)),
        ),
    )
    unrecognized = [None, "", "[1]", '{"messages": "none"}', '{"cut', "[" * 100_000]
    all_fields_record = json.dumps(
        {"system": "Be brief", "instruction": "Add", "input": 12, "output": None}
    )
    rows = [(1, json.dumps(record)) for record in RECORDS.values()]
    rows += [(None, text) for text in unrecognized] + [(2, all_fields_record)] * 2
    records_df = spark.createDataFrame(rows, "conv_id long, record string").withColumn(
        "start", F.lit("extra")
    )

    expected = [
        (1, n, *turn, name) for name in RECORDS for n, turn in enumerate(EXCHANGE)
    ]
    expected += [(None, 0, None, text, None) for text in unrecognized]
    turns = [("system", "Be brief"), ("user", "Add\n\n12"), ("assistant", "")]
    expected += [(2, n, *turn, "instruction") for n, turn in enumerate(turns)] * 2
    assert_same_rows(
        normalize_turns(records_df, (*CHAT_LAYOUTS, ticket_layout)).drop("fingerprint"),
        expected,
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.tuples(tricky_text, tricky_text)))
def test_escaping_prevents_turn_injection(turns):
    template = ChatTemplate()
    formatted = "".join(part for turn in turns for part in template.render(*turn))
    assert list(template.parse(formatted)) == turns
    assert formatted.count("###") == formatted.count("</turn>") == len(turns)


def test_loss_mask_covers_assistant_text(spark):
    rows = [
        (1, 1, "assistant", "\U0001f6d2 ###"),
        (1, 0, "user", "Hi"),
        (1, None, None, None),
        (None, 0, "user", ""),
    ]
    text = "### : </turn>\n### user: Hi</turn>\n### assistant: \U0001f6d2 \\o</turn>\n"
    formatted_df = format_conversations(spark.createDataFrame(rows, TURNS))
    masks = [
        (row.conv_id, row.text, [tuple(span) for span in row.loss_mask])
        for row in formatted_df.collect()
    ]
    assert_same_rows(masks, [(1, text, [(49, 53)]), (None, "### user: </turn>\n", [])])
    assert_same_rows(
        parse_conversations(formatted_df).select("is_whole", "loss_text"),
        [(True, rows[0][3]), (True, "")],
    )
    assert_same_rows(
        conversation_digests(formatted_df).select("n_turns", "loss_chars"),
        [(3, 5), (1, 0)],
    )


def test_large_conversation_with_ties_and_duplicates_round_trips_in_order(spark):
    turns = [
        (n // 2, ("assistant", "user")[n % 3 == 0], f"\\### {n % 7}</turn>")
        for n in range(-1500, 5000)
    ]
    turns += [turns[7], (9000, "assistant", "long " * 100_000)]
    turns_df = spark.createDataFrame([(1, *turn) for turn in turns], TURNS).withColumn(
        "section", F.lit("extra")
    )
    formatted_df = format_conversations(turns_df, piece_chars=10_000)
    assert formatted_df.count() > 20

    transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
    loss_text = "".join(text for _, role, text in sorted(turns) if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    digests_df = conversation_digests(formatted_df).drop("formatted_chars")
    assert collect_rows(digests_df) == [
        (1, len(turns), transcript_digest, len(loss_text), loss_digest)
    ]


@pytest.mark.parametrize(
    "markers", [("", "</t>"), ("<t>", "##"), ("<t>", "\\end"), ("<t>", "<t>")]
)
def test_rejects_unparseable_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
