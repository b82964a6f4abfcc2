"""Chat conversations as training text, assembled a batch at a time.

Each turn becomes a header with its role, its text and an end marker. For a whole Arrow
batch the lengths of all these segments are computed first; their running sums say where each
segment goes, and headers, texts and markers are copied into one buffer that is the output
column's data. Strings that a tokenizer would read as control tokens are escaped inside roles and texts,
so that a text can't end its own turn, and the loss mask names the stretches that
hold what the assistant said.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostwell.llm import text_arrays as ta

#: A conversation is a row of its own up to this turn number, and goes on in another row beyond each multiple of it.
PART_TURNS = 4096

COLUMNS = "conv_id {id}, part long, n_turns long, text string, loss array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Template:
    """Turns are ``start``, role, line feed, text, ``end``, line feed.

    ``controls`` are further strings to escape in texts. Escaping puts a backslash behind the
    first character and one more where some stand already, so it can be taken back. No control
    string may hold another one's first character after its own.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned: str = "assistant"

    def __post_init__(self) -> None:
        firsts = {c[0] for c in self._all()}
        if any(firsts & set(c[1:]) or c[1] == "\\" for c in self._all()):
            raise ValueError("a control string holds the start of another one")

    def _all(self) -> tuple[str, ...]:
        return self.start, self.end, *self.controls

    def pattern(self, escapes: str) -> str:
        """Control strings with as many backslashes behind the first character as ``escapes`` allows."""
        firsts = "".join(sorted({re.escape(c[0]) for c in self._all()}))
        return f"([{firsts}])({escapes})({'|'.join(re.escape(c[1:]) for c in self._all())})"

    def escape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, self.pattern(r"\\*"), r"\1\\\2\3")

    def unescape(self, text: str) -> str:
        return re.sub(self.pattern(r"\\+"), lambda m: m[1] + m[2][1:] + m[3], text)

    def header(self, role: str) -> str:
        """The start of a turn; line feeds and backslashes in a role are escaped, too."""
        role = role.replace("\\", "\\\\").replace("\n", "\\n")
        return self.start + self.escape(pa.array([role]))[0].as_py() + "\n"

    def turns(self, text: str) -> list[tuple[str, str]]:
        """Role and text of every turn, read back from formatted text."""
        found = re.findall(f"{re.escape(self.start)}([^\n]*)\n(.*?){re.escape(self.end)}\n", text, re.DOTALL)
        signs = {"\\\\": "\\", "\\n": "\n"}
        return [(re.sub(r"\\[\\n]", lambda m: signs[m[0]], self.unescape(role)), self.unescape(said)) for role, said in found]


def _scatter(out: np.ndarray, column: pa.Array, places: np.ndarray) -> None:
    """Copies the rows of ``column`` to the given places of the buffer, some megabytes of indices at a time."""
    for first, last, data, offsets in ta.blocks(column):
        shift = places[first:last] - offsets[:-1]
        out[np.arange(len(data)) + np.repeat(shift, np.diff(offsets))] = data


def assemble(roles: pa.Array, texts: pa.Array, firsts: np.ndarray, template: Template) -> tuple[pa.Array, pa.Array]:
    """Formatted text and loss mask of every conversation, from the turns in order and each conversation's first turn."""
    texts = template.escape(texts.fill_null("").cast(pa.large_string()))
    roles = roles.fill_null("").dictionary_encode()
    headers = pa.array([template.header(role) for role in roles.dictionary.to_pylist()], pa.large_string()).take(roles.indices)
    markers = pa.array([template.end + "\n"], pa.large_string()).take(pa.array(np.zeros(len(texts), np.int64)))
    segments = headers, texts, markers
    lengths = np.stack([pc.binary_length(s).to_numpy() for s in segments], axis=1)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    buffer = np.empty(int(ends[-1, -1]), np.uint8)
    for column, places in zip(segments, (ends - lengths).T, strict=True):
        _scatter(buffer, column, places)
    starts = ends[firsts, 0] - lengths[firsts, 0]
    offsets = np.append(starts, len(buffer)).astype(np.int64)
    joined = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets), pa.py_buffer(buffer))

    # The mask counts characters, as tokenizers do: lengths once more, this time in code points.
    chars = np.stack([pc.utf8_length(s).to_numpy() for s in segments], axis=1)
    at = np.cumsum(chars).reshape(chars.shape)
    owner = np.searchsorted(firsts, np.arange(len(texts)), "right") - 1
    begin = at[:, 0] - (at[firsts, 0] - chars[firsts, 0])[owner]
    learned = np.flatnonzero(pc.equal(roles.cast(pa.string()), template.learned).to_numpy(zero_copy_only=False))
    spans = [pa.array(x[learned].astype(np.int32)) for x in (begin, begin + chars[:, 1])]
    heads = np.searchsorted(owner[learned], np.arange(len(firsts) + 1)).astype(np.int32)
    return joined, pa.ListArray.from_arrays(pa.array(heads), pa.StructArray.from_arrays(spans, ["start", "end"]))


def _first_turns(batch: pa.RecordBatch) -> np.ndarray:
    """Rows at which another conversation or part begins, nulls being equal."""
    new = np.zeros(batch.num_rows, bool)
    new[0] = True
    for column in batch.columns[:2]:
        codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns``, formatted ``text`` and ``loss`` spans (code points) for every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not used. Turns
    stand in ascending order, null turns first, and rows of one turn by role and text. A null
    text or role is empty; repeated rows stay. Conversations of over ``PART_TURNS`` turns continue in further
    parts, so that no task holds a conversation without end.
    """
    part = F.floor(F.coalesce(F.col("turn"), F.lit(0)) / PART_TURNS).alias("part")
    rows = turns.select("conv_id", part, F.col("turn"), F.col("role").cast("string"), F.col("text").cast("string"))
    rows = rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")

    def build(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks().to_batches(max_chunksize=None)[0]
        firsts = _first_turns(table)
        text, loss = assemble(table.column(3), table.column(4), firsts, template)
        counts = np.diff(firsts, append=table.num_rows)
        own = [table.column(k).take(pa.array(firsts)) for k in range(2)]
        return pa.RecordBatch.from_arrays([*own, pa.array(counts), text.cast(pa.string()), loss], ["conv_id", "part", "n_turns", "text", "loss"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = int(_first_turns(batch)[-1])
            if last:  # all before the batch's last conversation is complete
                yield build([*held, batch.slice(0, last)])
                held = [batch.slice(last)]
            elif held and any(held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in range(2)):
                yield build(held)
                held = [batch]
            else:
                held.append(batch)
        if held:
            yield build(held)

    return rows.mapInArrow(run, COLUMNS.format(id=turns.schema["conv_id"].dataType.simpleString()))
