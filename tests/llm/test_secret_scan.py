"""Credentials in texts against plain pattern searches. All credentials here are made up for the test."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm import secret_scan as scan

PLAIN = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
PARTS = ["password", "Token", "API_KEY", "apikey", "secret", "=", ":", " ", '"', "'", "abc", "deadbeef" * 3, "0a1b", "AKIA", "AKIA" + "Z9" * 9, "é", "İ", "\n", "x.y-z", "9" * 23]


def plain(text):
    found = [
        (kind, m.start(), m.end())
        for kind, (pattern, group, least) in PLAIN.items()
        for m in re.finditer(pattern, text, re.ASCII)
        if len(m[group]) >= least
    ]
    return sorted(found, key=lambda s: (s[1], list(PLAIN).index(s[0])))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_spans_equal_a_search_of_the_whole_text(text):
    assert [s for s in scan.spans_of(text) if s[0] != "checked"] == plain(text)


def test_checksum_decides_on_platform_tokens():
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    good = f"ghp_{body}{scan._checksum(body)}"
    wrong = good[:-1] + ("0" if good[-1] != "0" else "1")
    assert scan.spans_of(f"use {good} now") == [("checked", 4, 44)]
    assert scan.spans_of(f"use {wrong} now") == []


def test_table_with_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "token=abcdef token: xyz", "c"), (4, "w " * 200_000 + "secret=abcdefg", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = {(r.doc_id, len(r.text or "")): [tuple(s) for s in r.secrets] for r in scan.find_secrets(docs).collect()}
    assert found == {(1, 0): [], (2, 0): [], (None, 23): [("assign", 0, 12)], (4, 400_014): [("assign", 400_000, 400_014)]}
    clean = scan.redact_secrets(docs)
    assert clean.columns == docs.columns
    texts = [r.text for r in clean.orderBy("secrets").collect()]
    assert texts[:4] == [None, "", "", "[secret] token: xyz"] and texts[4].endswith("w [secret]")
    assert scan.find_secrets(docs.limit(0)).count() == 0
