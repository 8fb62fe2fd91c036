"""Message classification and last-bar picking against a brute-force decoder on random payloads."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith import schemas
from barsmith.sources import topic

T0 = 1_704_067_200_000  # 2024-01-01 UTC in epoch milliseconds
NUMBER = st.one_of(st.integers(-5, 50), st.floats(-5, 50, allow_nan=False, allow_infinity=False), st.just("NaN"))
ODD = st.sampled_from(['"1.5"', "true", "null", "{}", "[1]"])

# Made-up bars: each field is a number, a NaN token or an odd value, or missing.
FIELD = st.one_of(NUMBER.map(lambda v: v if v == "NaN" else json.dumps(v)), ODD)
T_FIELD = st.one_of(
    st.integers(0, 3).map(lambda d: str(T0 + d * 86_400_000)), st.just(str(T0) + ".0"), ODD
)
BAR = st.fixed_dictionaries(
    {"o": FIELD, "h": FIELD, "l": FIELD, "c": FIELD, "t": T_FIELD},
    optional={"n": FIELD, "v": FIELD, "extra": st.just("1")},
)


def _text(bar: dict) -> str:
    return "{" + ",".join(f'"{k}":{v}' for k, v in bar.items()) + "}"


def _drop(bar: dict, missing: set) -> dict:
    return {k: v for k, v in bar.items() if k not in missing}


PAYLOAD = st.one_of(
    st.lists(st.tuples(BAR, st.sets(st.sampled_from("ohlct"), max_size=1)), max_size=4).map(
        lambda items: "[" + ",".join(_text(_drop(b, m)) for b, m in items) + "]"
    ),
    BAR.map(_text),  # a bare object, not an array
)


@st.composite
def messages(draw):
    rows = []
    for offset in range(draw(st.integers(1, 8))):
        text = draw(PAYLOAD)
        mode = draw(st.sampled_from(["ok", "ok", "ok", "cut", "bytes", "nokey", "novalue"]))
        value = text.encode()
        if mode == "cut" and len(value) > 2:
            value = value[: draw(st.integers(1, len(value) - 1))]
        if mode == "bytes":
            value = b"\xff" + value
        key = None if mode == "nokey" else draw(st.sampled_from([b"X:AUSD", b"x:ausd"]))
        rows.append((key, None if mode == "novalue" else value, offset))
    return rows


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def brute_force(rows):
    reasons, bars = {}, []
    for key, value, offset in rows:
        if key is None:
            reasons[offset] = "no_key"
            continue
        if value is None:
            reasons[offset] = "no_value"
            continue
        try:
            parsed = json.loads(value.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            reasons[offset] = "bad_json"
            continue
        if not isinstance(parsed, list):
            reasons[offset] = "bad_json"
            continue
        ok = all(
            isinstance(b, dict)
            and all(f in b and _number(b[f]) for f in "ohlc")
            and isinstance(b.get("t"), int)
            and not isinstance(b.get("t"), bool)
            for b in parsed
        )
        if not ok:
            reasons[offset] = "bad_bars"
            continue
        for pos, b in enumerate(parsed):
            c = float(b["c"])
            bars.append((key.decode(), b["t"], offset, pos, None if math.isnan(c) else c))
    last = {}
    for ticker, t, offset, pos, c in sorted(bars, key=lambda x: (x[2], x[3])):
        last[(ticker, t // 86_400_000)] = (offset, c)
    return reasons, len(bars), last


@settings(max_examples=15, deadline=None)
@given(messages())
def test_classification_and_last_bar_match_brute_force(spark, rows):
    ts = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(k, v, "bars", 0, off, ts, 0) for k, v, off in rows], schemas.BAR_MESSAGES
    )
    reasons, n_bars, last = brute_force(rows)
    assert {r["offset"]: r["reason"] for r in topic.message_quarantine(df).collect()} == reasons
    decoded = topic.decode_messages(df)
    assert decoded.count() == n_bars
    got = {
        (r["ticker"], (r["day"] - dt.date(1970, 1, 1)).days): (r["offset"], r["c"])
        for r in topic.last_bar_per_day(decoded).collect()
    }
    assert got == last
