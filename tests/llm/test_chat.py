"""Tests for chat layouts and the chat template's lossless round trip. All turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.made_up import create_df
from tests.shuffles import measured_shuffles
from tillroll.llm import __main__ as command_line
from tillroll.llm.chat_layouts import (
    TurnSpec,
    normalise_turns,
    group_turn_rows,
    build_schema_catalog,
)
from tillroll.llm.chat_template import (
    format_turns,
    extract_loss_span_texts,
    parse_turns,
)
from tillroll.llm.queries import compute_conversation_digests

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
TURN_ROWS_SCHEMA = "conv_id long, turn long, role string, text string, count string"
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Ho")]


def records(spark, values: list):
    texts = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    rows = [(n, text, "own", "own") for n, text in enumerate(texts)]
    return create_df(spark, "id int, record string, parsed string, layout string", rows)


def test_normalises_each_layout_to_canonical_turns(spark):
    messages = [{"role": role, "content": text} for role, text in SAMPLE_TURNS]
    speakers = [
        {"from": "human", "value": "Hi"},
        {"from": "gpt", "value": "Ho", "weight": 1},
    ]
    parts = [{"text": "H"}, {"image": "x"}, {"text": "o"}]
    cases = [
        (
            {"messages": messages, "prompt": "ignored", "response": "too"},
            "messages",
            SAMPLE_TURNS,
        ),
        (
            {"conversations": speakers, "system": "Be"},
            "speakers",
            [("system", "Be"), *SAMPLE_TURNS],
        ),
        ({"contents": [{"role": "model", "parts": parts}]}, "parts", SAMPLE_TURNS[1:]),
        (
            {"instruction": "Hi", "input": "", "output": "Ho", "system": None},
            "instruction",
            SAMPLE_TURNS,
        ),
        (
            {"question": "A", "context": "B", "answer": 4},
            "question",
            [("user", "A\n\nB"), ("assistant", "4")],
        ),
        (
            {"prompt": '{"a": 1}', "completion": None},
            "completion",
            [("user", '{"a": 1}'), ("assistant", "")],
        ),
        (
            {"messages": [{"role": "user"}, {"content": "[1]"}]},
            "messages",
            [("user", ""), ("", "[1]")],
        ),
        *(
            (invalid_record, None, None)
            for invalid_record in (
                {"prompt": "alone"},
                {"messages": []},
                [1],
                "{broken",
                "",
                None,
            )
        ),
    ]
    actual = (
        normalise_turns(records(spark, [record for record, _, _ in cases]))
        .orderBy("id")
        .collect()
    )
    assert [(row.layout, row.turns, row.parsed) for row in actual] == [
        (*c[1:], "own") for c in cases
    ]


def test_schema_fingerprint_depends_on_paths_not_values_or_key_order(spark):
    same_schema_records = [
        {"a": 1, "b": [{"c": {"d": 1}}]},
        {"b": [{"c": {"d": "x"}}, {"c": None}], "a": None},
    ]
    catalog_df = build_schema_catalog(
        records(spark, [*same_schema_records, {"a": 1, "b": {"c": 1}}])
    )
    expected = [(["a", "b", "b[].c", "b[].c.d"], 2), (["a", "b", "b.c"], 1)]
    assert_rows_equal(catalog_df.select("paths", "n_records"), expected)
    assert catalog_df.select("fingerprint").distinct().count() == 2


def test_supports_custom_layouts(spark):
    layouts = {
        "ticket": (TurnSpec("user", "ticket.body"), TurnSpec("assistant", "reply"))
    }
    normalised_df = normalise_turns(
        records(spark, [{"ticket": {"body": "Hi"}, "reply": "Ho"}]), layouts
    )
    assert normalised_df.first().turns == SAMPLE_TURNS


def test_renders_template_and_loss_spans(spark):
    row = format_turns(
        create_df(
            spark, TURNS_SCHEMA, [([("user", "😀<|im_end|>"), ("assistant", "Ho")],)]
        )
    ).first()
    assert row.formatted == (
        "<|im_start|>user\n😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\nHo<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Ho"]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "\r",
        "$1",
        "%s+",
        "é",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = [
        [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(n % 6)
        ]
        for n in range(300)
    ]
    chats += [
        [
            ("assistant", text)
            for text in (*EDGE_CASE_TEXTS[1:], "<" + "\\" * 200_000 + "|")
        ]
    ]
    chats_df = create_df(
        spark, f"{TURNS_SCHEMA}, written int", [(chat, 1) for chat in [*chats, None]]
    )
    text = F.col("formatted")
    parsed_df = format_turns(chats_df).select(
        "turns", parse_turns(text), extract_loss_span_texts(text, F.col("loss_spans"))
    )
    for turns, parsed_turns, loss_texts in parsed_df.collect():
        assert parsed_turns == turns
        assert loss_texts == (
            turns and [text for role, text in turns if role == "assistant"]
        )


def test_group_turn_rows_handles_ties_duplicates_and_nulls(spark):
    rows = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, None, "user", "last"), (None, 0, "user", "whose")]
    parts_df = group_turn_rows(
        create_df(spark, TURN_ROWS_SCHEMA, [(*row, "own") for row in rows])
    )
    assert [
        (row.conv_id, row.turns)
        for row in parts_df.orderBy("conv_id", "part").collect()
    ] == [
        (None, [("user", "whose")]),
        (1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]),
        (1, [("user", "last")]),
    ]


@pytest.mark.parametrize("rows_per_number", [1, 2_000], ids=["numbered", "tied"])
def test_splits_long_conversation_into_bounded_parts(
    spark, many_slices, rows_per_number
):
    texts = [f"{max(n, 300):04}" for n in range(5_000)]
    rows = [
        (None, n // rows_per_number, "user", text, None) for n, text in enumerate(texts)
    ]
    parts_df = group_turn_rows(
        create_df(spark, TURN_ROWS_SCHEMA, [*rows, (1, 0, "user", "other", None)])
    )
    parts = [row.turns for row in parts_df.orderBy("conv_id", "part").collect()]
    assert max(map(len, parts)) == 64
    assert [turn.text for part in parts for turn in part] == [*texts, "other"]


def test_digests_shuffle_only_multipart_conversations(spark):
    turn_numbers = {n: [0, 1] for n in range(500)} | {
        500: range(70),
        501: [7] * 70,
        None: [0, None],
    }
    rows = [
        (conv_id, turn, "assistant", f"{position:02}", None)
        for conv_id, turns in turn_numbers.items()
        for position, turn in enumerate(turns)
    ]
    parts_df = format_turns(
        group_turn_rows(create_df(spark, TURN_ROWS_SCHEMA, rows))
    ).checkpoint()
    assert_rows_equal(
        parts_df.where("NOT whole").select("conv_id"), [(500,), (501,), (None,)] * 2
    )
    with measured_shuffles(spark) as shuffles:
        actual = (
            compute_conversation_digests(parts_df)
            .select("conv_id", "n_turns", "loss_sha256")
            .collect()
        )
    assert sum(shuffles.written) <= 6

    def expected_digest(n_turns: int) -> str:
        return hashlib.sha256(
            "".join(f"{n:02}" for n in range(n_turns)).encode()
        ).hexdigest()

    assert_rows_equal(
        actual,
        [
            (conv_id, len(turns), expected_digest(len(turns)))
            for conv_id, turns in turn_numbers.items()
        ],
    )


def test_empty_input(spark):
    assert format_turns(normalise_turns(records(spark, []))).isEmpty()
    assert group_turn_rows(create_df(spark, TURN_ROWS_SCHEMA, [])).isEmpty()


def test_cli_formats_jsonl_file(spark, tmp_path):
    (tmp_path / "chats.jsonl").write_text(
        '{"prompt": "Hi", "response": "Ho"}\nnot JSON\n'
    )
    argv = ["format_chats", f"{tmp_path}/chats.jsonl", f"{tmp_path}/out"]
    command_line.run_job(spark, command_line.build_parser().parse_args(argv))
    output_df = spark.read.parquet(f"{tmp_path}/out").select(
        "layout", F.size("loss_spans")
    )
    assert_rows_equal(output_df, [("response", 1), (None, None)])
