"""Response classification and bar parsing against a brute-force decoder on random bodies."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith import schemas
from barsmith.sources import responses as rest
from test_message_properties import BAR, _drop, _number, _text

# Made-up vendor bodies: an envelope with or without results, other JSON, or cut text.
RESULTS = st.lists(st.tuples(BAR, st.sets(st.sampled_from("ohlct"), max_size=1)), max_size=3).map(
    lambda items: "[" + ",".join(_text(_drop(b, m)) for b, m in items) + "]"
)
ENVELOPE = st.tuples(
    st.one_of(RESULTS, st.just('"none"'), st.just("null"), st.none()),
    st.sampled_from(["0", "2", None]),
).map(
    lambda p: "{"
    + ",".join(
        part
        for part in [
            '"ticker":"AAAA"',
            None if p[0] is None else f'"results":{p[0]}',
            None if p[1] is None else f'"resultsCount":{p[1]}',
        ]
        if part
    )
    + "}"
)
BODY = st.one_of(ENVELOPE, st.just("[1, 2]"), st.just('"text"'))


@st.composite
def responses(draw):
    rows = []
    for rid in range(draw(st.integers(1, 8))):
        body = draw(BODY)
        if draw(st.booleans()) and draw(st.booleans()) and len(body) > 2:
            body = body[: draw(st.integers(1, len(body) - 1))]
        status = draw(st.sampled_from([200, 200, 200, 429, 503, None]))
        if draw(st.integers(0, 9)) == 0:
            body = None
        rows.append((rid, status, body))
    return rows


def brute_force(rows):
    reasons, n_bars = {}, 0
    for rid, status, body in rows:
        if status is None:
            reasons[rid] = "no_response"
            continue
        if status != 200:
            reasons[rid] = "http_error"
            continue
        try:
            parsed = json.loads(body) if body is not None else None
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            reasons[rid] = "bad_json"
            continue
        results = parsed.get("results")
        if results is None:
            if parsed.get("resultsCount") != 0:
                reasons[rid] = "bad_bars"
            continue
        ok = isinstance(results, list) and all(
            isinstance(b, dict)
            and all(f in b and _number(b[f]) for f in "ohlc")
            and isinstance(b.get("t"), int)
            and not isinstance(b.get("t"), bool)
            for b in results
        )
        if not ok:
            reasons[rid] = "bad_bars"
            continue
        n_bars += len(results)
    return reasons, n_bars


@settings(max_examples=15, deadline=None)
@given(responses())
def test_response_classification_matches_brute_force(spark, rows):
    fetched = dt.datetime(2026, 6, 30, 12, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(rid, "AAAA", dt.date(2026, 1, 1), dt.date(2026, 6, 30), fetched, st_, body) for rid, st_, body in rows],
        schemas.BAR_RESPONSES,
    )
    reasons, n_bars = brute_force(rows)
    assert {r["response_id"]: r["reason"] for r in rest.response_quarantine(df).collect()} == reasons
    assert rest.response_bars(df).count() == n_bars
