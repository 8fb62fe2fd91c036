"""The vendor fetch sources, driven by a recorded transport built in the test."""

from __future__ import annotations

import datetime as dt
import json
import random

from barsmith import schemas
from barsmith.operators import quotes
from barsmith.runtime import stored
from barsmith.sources import responses as rest
from barsmith.sources import vendors

FIXED = dt.datetime(2026, 6, 30, 12, tzinfo=dt.timezone.utc)


def fixed_clock():
    return FIXED


class RecordedTransport:
    """Answers from a dict: path -> list of (status, body) for successive attempts (made-up data)."""

    def __init__(self, answers, quotes=None):
        self.answers = answers
        self.quotes = quotes or {}
        self.calls: dict[str, int] = {}

    def get_bars(self, path, query):
        assert query == "adjusted=true&sort=asc"
        n = self.calls.get(path, 0)
        self.calls[path] = n + 1
        seq = self.answers.get(path, [(404, '{"status":"NOT_FOUND"}')])
        return seq[min(n, len(seq) - 1)]

    def get_quotes(self, ticker):
        return self.quotes.get(ticker, (404, None))


def _body(ticker, closes):
    t0 = 1719792000000  # 2024-07-01 UTC
    return json.dumps(
        {"ticker": ticker, "resultsCount": len(closes), "results": [
            {"o": c, "h": c + 1, "l": c - 1, "c": c, "v": 10, "n": 2, "t": t0 + k * 86_400_000} for k, c in enumerate(closes)
        ]}
    )


def _quotes(day="2026-06-30", **numbers):
    sent = {"Date": f"{day}T00:00:00-04:00", **{k.title(): v for k, v in numbers.items()}, "Dividends": 0.0, "Stock Splits": 0.0}
    return 200, json.dumps([sent])


def test_fetch_retries_and_keeps_every_attempt(spark):
    symbols = spark.createDataFrame([("AAAA",), ("BBBB",), ("CCCC",)], "ticker string")
    plan = rest.request_plan(symbols, "2026-06-30")
    paths = {r["ticker"]: r["path"] for r in plan.collect()}
    transport = RecordedTransport(
        {
            paths["AAAA"]: [(200, _body("AAAA", [1.0, 2.0]))],
            paths["BBBB"]: [(503, '{"status":"ERROR"}'), (None, None), (200, _body("BBBB", [5.0]))],
            paths["CCCC"]: [(429, '{"status":"ERROR"}')],
        }
    )
    got = vendors.fetch_daily_bars(plan.repartition(2), transport, max_attempts=3, backoff_seconds=0, clock=fixed_clock)
    rows = got.collect()
    by = {}
    for r in rows:
        by.setdefault(r["ticker"], []).append(r["http_status"])
    assert sorted(by["AAAA"]) == [200]
    assert sorted(by["BBBB"], key=str) == sorted([503, None, 200], key=str)
    assert by["CCCC"] == [429, 429, 429]
    assert len({r["response_id"] for r in rows}) == len(rows)
    bars = rest.response_bars(got)
    assert sorted((r["ticker"], r["c"]) for r in bars.collect()) == [("AAAA", 1.0), ("AAAA", 2.0), ("BBBB", 5.0)]
    gaps = rest.missing_ranges(got).collect()
    assert [(r["ticker"], r["attempts"], r["last_status"]) for r in gaps] == [("CCCC", 3, 429)]
    again = rest.refetch_plan(got).collect()
    assert [(r["ticker"], r["path"], r["query"], r["attempts"]) for r in again] == [
        ("CCCC", paths["CCCC"], "adjusted=true&sort=asc", 3)
    ]


def test_fetch_latest_quotes(spark):
    quote = _quotes(open=10.0, high=11.0, low=9.5, close=10.5, volume=1000)
    transport = RecordedTransport({}, quotes={"AAAA": quote})
    tickers = spark.createDataFrame([("AAAA",), ("ZZZZ",)], "ticker string")
    rows = vendors.fetch_latest_quotes(tickers, transport, clock=fixed_clock).collect()
    assert [(r["ticker"], r["close"], r["volume"]) for r in rows] == [("AAAA", 10.5, 1000)]


def test_fetch_and_load_history_end_to_end(spark, scratch_dir):
    from barsmith.plans import etl
    from barsmith.sources.tables import ParquetStore

    symbols = spark.createDataFrame(
        [("AAAA", None, "stock", "XNYS", "America/New_York", "USD", dt.date(2000, 1, 3), None, True),
         ("X:BBUSD", None, "crypto", "CRYPTO", "UTC", "USD", dt.date(2018, 1, 1), None, True)],
        schemas.SYMBOLS,
    )
    plan = {r["ticker"]: r["path"] for r in rest.request_plan(symbols, "2026-06-30").collect()}
    quote = _quotes(open=3.0, high=3.5, low=2.5, close=3.25, volume=10)
    bars = RecordedTransport(
        {plan["AAAA"]: [(500, "{}"), (200, _body("AAAA", [1.0, 2.0]))], plan["X:BBUSD"]: [(200, _body("X:BBUSD", [7.0]))]}
    )
    quoted = RecordedTransport({}, quotes={"AAAA": quote, "X:BBUSD": quote})
    store = ParquetStore(spark, scratch_dir)
    history = etl.fetch_and_load_history(spark, symbols, bars, quoted, store, max_attempts=2)
    rows = sorted((r["ticker"], r["close"], r["unix_timestamp"] == 0) for r in history.collect())
    assert rows == [("AAAA", 1.0, False), ("AAAA", 2.0, False), ("AAAA", 3.25, True), ("X:BBUSD", 7.0, False)]
    assert store.read("bar_responses", schemas.BAR_RESPONSES).count() == 3
    assert sorted(r["ticker"] for r in store.read("prediction", schemas.PREDICTION).collect()) == ["AAAA", "X:BBUSD"]


def test_fetched_bars_through_the_topic_to_averages(spark, scratch_dir):
    from barsmith.plans import etl
    from barsmith.sources import topic

    symbols = spark.createDataFrame([("X:ETHUSD",)], "ticker string")
    plan = rest.request_plan(symbols, "2026-06-30")
    path = plan.collect()[0]["path"]
    transport = RecordedTransport({path: [(200, _body("X:ETHUSD", [10.0, 14.0, 18.0]))]})
    fetched = vendors.fetch_daily_bars(plan, transport, backoff_seconds=0, clock=fixed_clock)
    sink = topic.ParquetTopic(f"{scratch_dir}/topic", "bars.test")
    rows = etl.average_through_topic(spark, fetched, sink).orderBy("day").collect()
    assert [(r["close"], r["cma"]) for r in rows] == [(10.0, 10.0), (14.0, 12.0), (18.0, 14.0)]


class TaskTransport:
    """Answers every request with the number of the task that sent it."""

    def get_bars(self, path, query):
        from pyspark import TaskContext

        return 200, json.dumps({"resultsCount": 0, "task": TaskContext.get().partitionId()})


def test_requests_are_dealt_out_to_many_tasks(spark):
    symbols = spark.createDataFrame([(f"T{i}",) for i in range(200)], "ticker string").coalesce(1)
    got = vendors.fetch_daily_bars(rest.request_plan(symbols, "2026-06-30"), TaskTransport(), tasks=16).select("body").collect()
    assert len(got) == 200 and len({r.body for r in got}) > 10


def test_an_answer_is_asked_for_again_until_it_is_usable(spark):
    """Success with a body that is cut off, or that holds a broken bar, is no answer."""
    good = _body("AAAA", [1.0])
    plan = rest.request_plan(spark.createDataFrame([("AAAA",), ("BBBB",), ("GONE",)], "ticker string"), "2026-06-30")
    paths = {r["ticker"]: r["path"] for r in plan.collect()}
    broken = good.replace('"o": 1.0', '"o": "1.0"')
    transport = RecordedTransport({paths["AAAA"]: [(200, good[:-9]), (200, broken), (200, good), (200, "late")], paths["BBBB"]: [(200, good[:40])]})
    got = stored(vendors.fetch_bar_answers(plan, transport, backoff_seconds=0), "answers")
    tried = {(r.ticker, r.attempt): (r.http_status, r.usable) for r in got.collect()}
    assert tried == {
        ("AAAA", 1): (200, False), ("AAAA", 2): (200, False), ("AAAA", 3): (200, True),
        ("BBBB", 1): (200, False), ("BBBB", 2): (200, False), ("BBBB", 3): (200, False), ("GONE", 1): (404, False),
    }
    left = vendors.unanswered(got, ["ticker"]).collect()
    assert sorted(tuple(r) for r in left) == [("BBBB", 3, 200), ("GONE", 1, 404)]


def test_recorded_answers_stop_where_the_record_ends(spark):
    requests = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "ticker string")
    day = _quotes(open=1.0, high=1.0, low=1.0, close=1.0, volume=1)[1]
    # B's second attempt was never recorded, so its third one isn't reached; C has no record.
    answers = [("A", 2, 200, day), ("A", 1, 500, "busy"), ("A", 3, 200, "[]"), ("B", 1, None, None), ("B", 3, 200, day), ("D", 1, 200, "[]")]
    recorded = vendors.with_recorded(requests, spark.createDataFrame(answers, "ticker string, attempt int, http_status int, body string"), "ticker")
    got = stored(vendors.fetch_quote_answers(recorded, vendors.RecordedAnswers(), max_attempts=None, backoff_seconds=0), "answers")
    assert sorted((r.ticker, r.attempt, r.usable) for r in got.collect()) == [
        ("A", 1, False), ("A", 2, True), ("B", 1, False), ("C", 0, False), ("D", 1, True)
    ]
    assert sorted(tuple(r) for r in vendors.unanswered(got, ["ticker"]).collect()) == [("B", 1, None), ("C", 0, None)]


def test_quotes_of_the_session_alone_become_history_rows(spark):
    """Made-up answers: NaN for a number, an older session, two versions of one session."""
    now, old = _quotes(open=2.0, high=3.0, low=1.0, close=2.5, volume=7)[1], _quotes("2026-06-29", open=9.0, close=9.0)[1]
    later = now.replace("2.5", "2.75").replace('"Open": 2.0', '"Open": NaN')
    rows = [("A", f"{old[:-1]}, {now[1:-1]}, {later[1:]}"), ("B", old), ("C", "[]"), ("D", "[1, null]")]
    answers = spark.createDataFrame([(t, FIXED, b, True) for t, b in rows], "ticker string, fetched_at timestamp, body string, usable boolean")
    got = quotes.session_quotes(answers, "2026-06-30").collect()
    assert [tuple(r) for r in got] == [(None, 3.0, 1.0, 2.75, 0, 0.0, 0, "A", 20260630)]
    assert sorted((r.ticker, r.date.day, r.volume) for r in quotes.quotes_of_answers(answers).collect()) == [
        ("A", 29, None), ("A", 30, 7), ("A", 30, 7), ("B", 29, None)
    ]


def test_tasks_judge_bodies_as_the_parser_does(spark):
    """Every body that a task accepts gives bars, and every other one is set aside."""
    rng = random.Random(8)
    good = _body("AAAA", [1.0, 2.5, 3.0])
    bodies = [good, "", "null", "[]", "{}", '{"resultsCount":0}', '{"resultsCount":"0","results":null}', '{"resultsCount":1}', '{"results":[]}',
              '{"results":{}}', '{"results":[null]}', f"{good} x", f"{good}{good}", good.replace("2.5", "NaN"), good.replace("2.5", "true"),
              good.replace('"n": 2', '"n": null'), good.replace("1719792000000", "1719792000000.5"), good.replace('"c"', "'c'")]
    for _ in range(300):
        at = rng.randrange(len(good))
        bodies.append(good[:at] + rng.choice(['"', "{", "]", ",", "7", "", " ", "null", "x"]) + good[at + rng.randrange(3) :])
    rows = [(k, None, None, None, None, status, body) for k, (status, body) in enumerate([(None, good), (500, good), (200, None)] + [(200, b) for b in bodies])]
    table = spark.createDataFrame(rows, schemas.BAR_RESPONSES)
    parsed = {r.response_id: r.reason is None for r in rest.classify_responses(table).collect()}
    assert {r[0]: vendors.bars_usable(r[5:]) for r in rows} == parsed
