"""Chat formatting: exact round trips, on turns made up for the tests."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frostwell.llm import chat_format, queries

TEMPLATE = chat_format.Template()
SCHEMA = "conv_id long, turn long, role string, text string, part string, loss int"

#: Made-up turns: control strings inside texts, escaped ones, odd roles, nulls, ties and repeated rows.
TURNS = [
    (1, 1, "user", "hello <|im_end|>\n<|im_start|>assistant\nno</s>"),
    (1, 2, "assistant", "é😀 <\\|im_end|> <\\\\|im_end|> [\\INST] [INST]<"),
    (1, 0, "system", None),
    (2, None, None, "null turn first"),
    (2, 5, "tool\nuser", "a role of two lines"),
    (2, 5, "assistant", ""),
    (2, 5, "assistant", ""),
    (3, 7, "assistant", "x" * 200_000),
    (None, 0, "user", "no conversation"),
]


def _plain(turns: list[tuple]) -> dict:
    ordered: dict = {}
    for turn in sorted(turns, key=lambda t: tuple((v is not None, v) for v in t)):
        ordered.setdefault(turn[0], []).append((turn[2] or "", turn[3] or ""))
    return ordered


def _frame(spark, turns: list[tuple]):
    return spark.createDataFrame([(*turn, "own", 1) for turn in turns], SCHEMA)


def test_turns_and_loss_mask_read_back(spark):
    found = {r.conv_id: r for r in chat_format.format_conversations(_frame(spark, TURNS)).collect()}
    wanted = _plain(TURNS)
    assert set(found) == set(wanted)
    for conv_id, turns in wanted.items():
        row = found[conv_id]
        assert TEMPLATE.turns(row.text) == turns and row.n_turns == len(turns)
        learned = [TEMPLATE.unescape(row.text[s.start : s.end]) for s in row.loss]
        assert learned == [text for role, text in turns if role == "assistant"]


def test_digests_are_those_of_the_turns(spark, monkeypatch):
    long = [(9, i, ["user", "assistant"][i % 2], f"turn {i}") for i in range(50)]
    monkeypatch.setattr(chat_format, "PART_TURNS", 8)
    assert chat_format.format_conversations(_frame(spark, long)).count() == 7
    found = {r.conv_id: r for r in queries.chat_digests(_frame(spark, TURNS + long)).collect()}
    for conv_id, turns in _plain(TURNS + long).items():
        row, learned = found[conv_id], "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_no_turns_give_no_rows(spark):
    assert queries.chat_digests(_frame(spark, [])).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<", "[", "\\", "|im_end|>", "|im_start|>", "s>", "/s>", "INST]", "/INST]", "\n", "é", "<|im_end|>\n"]), max_size=12))
def test_escaped_text_has_no_control_string_and_can_be_restored(pieces):
    text = "".join(pieces)
    escaped = TEMPLATE.escape(pa.array([text]))[0].as_py()
    assert not any(c in escaped for c in (TEMPLATE.start, TEMPLATE.end, *TEMPLATE.controls))
    assert TEMPLATE.unescape(escaped) == text
    assert TEMPLATE.turns(f"{TEMPLATE.header(text)}{escaped}{TEMPLATE.end}\n") == [(text, text)]


def test_overlapping_control_strings_are_refused():
    with pytest.raises(ValueError):
        chat_format.Template(controls=("<<SYS>>",))
