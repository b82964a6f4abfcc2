"""Secret scan: fixed patterns, and literals assigned to sensitive names.

The lexer reads source and configuration syntax as name and literal pairs: ``name = "..."``,
``name: ...``, ``"name": "..."``, ``name := '...'``, ``name => "..."``, ``<name>...</name>``. A name bound to
a literal is remembered, so that a literal is also found where it reaches a sensitive name
through another one. A literal's score is the weight of the words in its target's name times
how much its characters look drawn at random.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

#: How much a word in a target's name says that its value is secret; at least ``LEAST_SCORE``, or the word would never count.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
    "token": 0.9, "apikey": 1.0, "key": 0.6, "auth": 0.6, "private": 0.7, "signature": 0.5, "cookie": 0.5, "session": 0.5,
}
LEAST_SCORE = 0.5

_BOUND = re.compile(
    r"""(?::=|=>|(?<![=!<>])=(?!=)|(?<!:):(?!:))\s*+
        (?:(?P<quote>["'`])(?P<text>(?:\\.|(?!(?P=quote))[^\\\n])*)(?P=quote)|(?P<bare>[A-Za-z0-9_+/.=\-]+))""",
    re.ASCII | re.VERBOSE,
)
_BLANKS = " \t\n\r\f\v"
_NAME_SIGNS = "0123456789.-"
_NAME_CHARS = string.ascii_letters + "_" + _NAME_SIGNS
_ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.\-]*)>(?P<text>[^<>\s]+)</(?P=name)>", re.ASCII)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
_IDENTIFIER = re.compile(r"[A-Za-z_][\w.]*", re.ASCII)


def name_weight(name: str) -> float:
    """The largest weight of the words in a name such as ``dbPassword`` or ``AUTH_TOKEN``; neighbours count joined too."""
    parts = [w.lower() for w in _NAME_WORD.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:], strict=False)]
    return max((NAME_WEIGHTS.get(w, 0.0) for w in parts + joined), default=0.0)


def randomness(text: str) -> float:
    """Bits of a literal's characters against 4 bits each for 16 characters; 1 at most, 0 for short or wordlike text."""
    if len(text) < 8 or any(c.isspace() for c in text) or text.isalpha() and (text.islower() or text.istitle()):
        return 0.0
    counts = Counter(text)
    bits = -sum(n * math.log2(n / len(text)) for n in counts.values())
    return min(1.0, bits / 40)


def _last_name(text: str) -> str:
    """The name at the end of ``text``, before closing quotes or brackets and blanks; empty if there is none."""
    text = text.rstrip(_BLANKS).rstrip("\"']")
    return text[len(text.rstrip(_NAME_CHARS)) :].lstrip(_NAME_SIGNS)


def literal_spans(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names of the same text."""
    if "=" not in text and ":" not in text and "</" not in text:
        return []
    bound: dict[str, tuple[str, int, int]] = {}
    found = set()
    operator = 0  # a name never reaches back over the operator before it, so all text is looked at once
    for match in sorted([*_BOUND.finditer(text), *_ELEMENT.finditer(text)], key=lambda m: m.start()):
        if match.re is _ELEMENT:
            name = match["name"]
        else:
            name, operator = _last_name(text[operator : match.start()]), match.start()
        if not name:
            continue
        part = "text" if match["text"] is not None else "bare"
        value = (match[part], match.start(part), match.end(part))
        if part == "bare" and _IDENTIFIER.fullmatch(value[0]) and value[0] in bound:
            value = bound[value[0]]
        bound[name] = value
        if name_weight(name) * randomness(value[0]) >= LEAST_SCORE:
            found.add(value[1:])
    return sorted(found)


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in code points, ascending; ``kind`` is a place in ``KINDS``.

    A null text has none. Literals already inside a span of a fixed pattern are not repeated.
    """
    if not text:
        return []
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    starts = [start for start, _, _ in spans]
    reach = [0, *accumulate((end for _, _, end in spans), max)]  # how far the spans up to a start go
    spans += [(a, 3, b) for a, b in literal_spans(text) if reach[bisect_right(starts, a)] < b]
    return sorted(spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end) in code points, for every row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(x.as_py())] for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "secrets"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, secrets array<struct<kind:string,start:int,end:int>>")
