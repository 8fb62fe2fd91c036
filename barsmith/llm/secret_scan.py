"""Find credentials in texts: keyword automaton, anchored patterns, checksums.

One Aho-Corasick pass over a text finds the few places where a credential can
begin. Patterns are then tried at exactly those places, never over the whole
text. Formats that embed a checksum must also pass it.

Kinds, in the order used for ties:

* ``assign`` - a password, secret, token or API key given a value of 6 or more characters
* ``access`` - a cloud access key: ``AKIA`` and capitals or digits, 20 or more characters
* ``hex`` - 24 or more lower-case hexadecimal digits in a row
* ``checked`` - a platform token (``ghp_``, ``npm_`` and the like) whose last six
  characters are the base-62 CRC-32 of the rest

Matches of one kind never overlap and are taken from the left; a match that is
too short is dropped after it has used up its text. Null and empty texts have
no spans. Positions count code points; the end is exclusive.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.runtime import ship_package

KINDS = ("assign", "access", "hex", "checked")
SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_START = 4


def _checksum(body: str) -> str:
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


_RULES = {
    "assign": (_ASSIGN, lambda m: len(m[1]) >= 6),
    "access": (_ACCESS, lambda m: len(m[0]) >= 20),
    "hex": (_HEX, lambda m: len(m[0]) >= 24),
    "checked": (_CHECKED, lambda m: _checksum(m[1]) == m[2]),
}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """Lower-case strings with which a credential of each kind must begin."""
    found = ahocorasick.Automaton()
    for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        found.add_word(word, ("assign", len(word)))
    found.add_word("akia", ("access", 4))
    for word in ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"):
        found.add_word(word, ("checked", 4))
    for digits in product("0123456789abcdef", repeat=_HEX_START):
        found.add_word("".join(digits), ("hex", _HEX_START))
    found.make_automaton()
    return found


_CAPITALS = {c: c + 32 for c in range(65, 91)}


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """Every credential of one text as (kind, start, end), by start, then kind."""
    low = text.lower()
    if len(low) != len(text):
        low = text.translate(_CAPITALS)
    used = dict.fromkeys(KINDS, 0)
    found = []
    for last, (kind, size) in _automaton().iter(low):
        start = last + 1 - size
        if start < used[kind]:
            continue
        pattern, valid = _RULES[kind]
        if match := pattern.match(text, start):
            used[kind] = match.end()
            if valid(match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(SPANS)
def _find(texts: pa.Array) -> pa.Array:
    return pa.array(
        [[dict(zip(("kind", "start", "end"), s)) for s in spans_of(t.as_py() or "")] for t in texts], _SPAN_TYPE
    )


def redacted(text: str, mask: str) -> str:
    """The text with each credential, or run of overlapping ones, replaced by the mask."""
    kept, at = [], 0
    for _, start, end in spans_of(text):
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join(kept) + text[at:] if kept else text


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add a column with the credentials of each text; every other column stays.

    An existing column named `into` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(into, _find(F.col(f"`{text}`")))


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace each credential in the text column by the mask; null texts stay null."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(T.StringType())
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redacted(t, mask) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text, clean(F.col(f"`{text}`")))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
