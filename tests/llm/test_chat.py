"""Example-based tests for chat layouts and round-trip tests for the chat template. All conversations are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from supplyplan.llm.chat_layouts import (
    LAYOUTS,
    normalise_chat_records,
    build_qa_layout,
    collect_turns,
)
from supplyplan.llm.chat_template import ChatTemplate, format_chats
from supplyplan.llm.queries import chat_report, conversation_report
from tests.llm.corpus import keeps_extras, with_conflicting_columns
from tests.support.compare import connect_duckdb

TURNS_SCHEMA = "turns array<struct<role string, text string>>"
EXCHANGE = [("user", "q"), ("assistant", "a")]


def test_normalises_each_layout_to_canonical_turns(spark):
    content_parts = [{"type": "text", "text": "q"}, {"type": "image"}, {"text": "r"}]
    cases = [
        (
            {"completion": "a", "id": 3, "prompt": "q", "meta": {"tags": ["x"]}},
            EXCHANGE,
        ),
        (
            {"prompt": "q", "response": '{"text": "a"}'},
            [("user", "q"), ("assistant", '{"text": "a"}')],
        ),
        ({"request": {"prompt": "q"}, "response": {"text": "a"}}, EXCHANGE),
        ({"instruction": "q", "input": None, "output": "a", "system": ""}, EXCHANGE),
        (
            {"instruction": "q", "input": "i", "output": 42},
            [("user", "q\n\ni"), ("assistant", "42")],
        ),
        ({"question": "q", "answer": "a", "system": "s"}, [("system", "s"), *EXCHANGE]),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            EXCHANGE,
        ),
        (
            {"messages": [{"content": "q"}, {"role": "tool"}, None]},
            [("", "q"), ("tool", ""), ("", "")],
        ),
        ({"messages": [{"role": "user", "content": content_parts}]}, [("user", "qr")]),
        (
            {"dialog": {"utterances": [{"speaker": {"role": "bot"}, "text": "a"}]}},
            [("assistant", "a")],
        ),
        ({"prompt": "q"}, None),
        ({"prompt": "q", "completion": "a", "answer": "b"}, None),
        ({"messages": []}, None),
        (["q", "a"], None),
    ]
    expected = {json.dumps(record): turns for record, turns in cases} | {
        "{broken": None,
        "": None,
        None: None,
    }
    records = with_conflicting_columns(
        spark.createDataFrame([(record,) for record in expected] * 2, "record string"),
        "Turns",
    )
    rows = normalise_chat_records(records.coalesce(1)).collect()
    assert len(rows) == 2 * len(expected) and all(map(keeps_extras, rows))
    assert {row.record: row.turns for row in rows} == expected
    assert all((row.layout is None) == (row.turns is None) for row in rows)


def test_rejects_ambiguous_layouts(spark):
    with pytest.raises(ValueError, match="same fields"):
        normalise_chat_records(
            spark.createDataFrame([], "record string"),
            [*LAYOUTS, build_qa_layout("back", "answer", "question")],
        )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_arbitrary_text_round_trips_without_marker_injection(spark, template):
    rng = random.Random(9)
    markers = [template.begin, template.body, template.end]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "\\",
        "\n",
        "😀",
        "﻿",
        "$1",
        " ",
        "assistant",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(i % 7)
        ]
        for i in range(200)
    ]
    chats += [
        [("assistant", random_text()) for _ in range(3000)],
        [("assistant", random_text() * 50_000)],
    ]
    formatted_df = format_chats(
        spark.createDataFrame([(chat,) for chat in chats], TURNS_SCHEMA).coalesce(2),
        template,
    )
    parsed_df = formatted_df.select(
        "turns",
        "formatted",
        template.read_turns(col("formatted")),
        template.read_trained(col("formatted"), col("loss_spans")),
    )
    for turns, formatted, parsed_turns, loss_texts in parsed_df.collect():
        assert parsed_turns == turns and all(
            formatted.count(marker) == len(turns) for marker in markers
        )
        assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_handles_null_turns_and_texts(spark):
    chats = with_conflicting_columns(
        spark.createDataFrame(
            [(None,), ([("assistant", None), (None, "x")],)], TURNS_SCHEMA
        ),
        "formatted",
    )
    assert [
        (row.formatted, row.loss_spans) for row in format_chats(chats).collect()
    ] == [
        (None, None),
        ("<turn>assistant<text></turn>\n<turn><text>x</turn>\n", [(21, 21)]),
    ]


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "z"),
        *[(1, 1, "user", "b")] * 2,
        (1, 1, "user", None),
        (None, 0, None, "a"),
    ]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    assert dict(collect_turns(with_conflicting_columns(turns, "turns")).collect()) == {
        1: [("user", ""), ("user", "b"), ("user", "b"), ("user", "z")],
        None: [("", "a")],
    }


def test_report_hashes_round_tripped_text(spark):
    records = spark.createDataFrame(
        [(1, '{"prompt": "q", "completion": "é</turn>"}')],
        "conv_id long, record string",
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("user\nq\nassistant\né</turn>\n", "é</turn>")
    ]
    assert chat_report(records).collect() == [
        (1, 2, digests[0], 8, digests[1], 63, "prompt and completion")
    ]
    assert chat_report(records.limit(0)).isEmpty()


def reference_report(conv_id: int, turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_report_matches_reference_for_all_sample_conversations(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    chats = defaultdict(list)
    query = "SELECT conv_id, coalesce(role, ''), coalesce(text, '') FROM conversations ORDER BY turn, 2, 3"
    for conv_id, *turn in connect_duckdb(data_dir).sql(query).fetchall():
        chats[conv_id].append(turn)
    actual = sorted(row[:5] for row in conversation_report(spark, data_dir).collect())
    assert actual == [reference_report(*chat) for chat in sorted(chats.items())]


def test_very_long_record_round_trips_or_raises_with_id_if_malformed(spark):
    def run_report(suffix: str) -> list:
        record = concat(
            lit('{"prompt": "q", "completion": "'),
            repeat("letter", 21_000_000),
            lit(suffix),
        )
        chat = spark.range(7, 8, 1, 1).selectExpr(
            "id AS conv_id", "char(id + 90) AS letter"
        )
        return chat_report(chat.select("conv_id", record.alias("record"))).collect()

    assert run_report('"}')[0][:5] == reference_report(
        7, [("user", "q"), ("assistant", "a" * 21_000_000)]
    )
    with pytest.raises(
        Exception, match='cannot parse the long record of {"conv_id":7}'
    ):
        run_report("")
