"""Find credentials in text.

One pass of an Aho-Corasick automaton over a text finds where a secret could
start; the regular expression of that kind is tried only there, anchored.
Kinds that carry a checksum are then validated, so a random string with the
right prefix is not reported.

The automaton reads an ASCII shadow of the text: one character per code point,
letters in lower case. Hexadecimal runs have no keyword of their own, so a
second automaton reads a shadow in which every hexadecimal digit is the same
letter and looks for the shortest run that counts.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.llm.text import texts

SPANS = "array<struct<kind:string,start:int,end:int>>"
# In the order that breaks ties between spans that start together.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

ASSIGN_KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
GITHUB_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")
NPM_PREFIX = "npm_"
ACCESS_PREFIX = "akia"
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_FOLD_HEX = bytes(ord("h") if chr(i) in "0123456789abcdef" else ord(".") for i in range(256))


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_KEYWORDS), ("access", (ACCESS_PREFIX,)),
                        ("github", GITHUB_PREFIXES), ("npm", (NPM_PREFIX,))):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


@functools.cache
def _hex_runs() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    automaton.add_word("h" * LEAST_HEX, LEAST_HEX)
    automaton.make_automaton()
    return automaton


def has_valid_checksum(body: str, check: str) -> bool:
    """Whether ``check`` is the base-62 CRC-32 of ``body``, as GitHub and npm tokens carry it."""
    value = 0
    for letter in check:
        value = value * 62 + _BASE62.index(letter)
    return value == zlib.crc32(body.encode("ascii"))


def _match(kind: str, text: str, start: int) -> tuple[int, bool] | None:
    """End of the match that starts here and whether it counts; None without a match."""
    if kind == "assign":
        found = _ASSIGN.match(text, start)
        return found and (found.end(), len(found[2]) >= LEAST_ASSIGNED)
    if kind == "access":
        found = _ACCESS.match(text, start)
        return found and (found.end(), found.end() - start >= LEAST_ACCESS)
    found = _CHECKED.match(text, start)
    return found and (found.end(), has_valid_checksum(found[1], found[2]))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, ordered by start, then by kind.

    Matches of one kind do not overlap: each is the leftmost after the one
    before, also after one that was too short to count.
    """
    shadow = text.encode("ascii", "replace")
    spans, done = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _keywords().iter(shadow.lower().decode("ascii")):
        start = last - length + 1
        if start < done[kind] or not (found := _match(kind, text, start)):
            continue
        done[kind] = found[0]
        if found[1]:
            spans.append((kind, start, found[0]))
    for last, length in _hex_runs().iter(shadow.translate(_FOLD_HEX).decode("ascii")):
        if last >= done["hex"]:
            start = last - length + 1
            done["hex"] = _HEX.match(text, start).end()
            spans.append(("hex", start, done["hex"]))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan(column: pa.Array) -> pa.Array:
    found = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text)] for text in texts(column)]
    return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def secret_spans(text: Column) -> Column:
    """Secrets of a text as an array of (kind, start, end), end exclusive.

    NULL and empty texts give an empty array. The scan works on single rows:
    it needs no shuffle, and other columns of the table play no part.
    """
    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _scan(batch)

    return scan.asNondeterministic()(text)  # keeps the optimiser from scanning twice


def format_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
