"""Fetching from the two vendors, as distributed transformations of a request table.

Each executor task sends the requests of its partition through a *transport* and looks at
the answer itself: a request is sent again after a timeout, an error status, or a body that
is cut off or holds no usable data, until an answer is usable or the attempts are used up.
Every attempt becomes a row, so parsing, quarantine and gap detection downstream see exactly
what the vendor answered, and ``unanswered`` lists the requests left without a usable answer.

A transport is any picklable object with

* ``get_bars(path, query) -> (http_status | None, body | None)`` and/or
* ``get_quotes(ticker) -> (http_status | None, body | None)``.

It holds the credentials itself, so no key ever lands in a column; ``None`` as the status
means a timeout. Nothing here talks to the network unless the transport does. A method may
return ``None`` when it has no further answer. ``RecordedAnswers`` is a transport that plays
recorded answers back; they travel with the requests (``with_recorded``).
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.quotes import quotes_of_answers
from barsmith.runtime import ship_package

Answer = tuple[int | None, str | None]

#: Statuses that asking again cannot change: a bad request, no access, an unknown path.
FINAL_STATUSES = frozenset({400, 401, 403, 404})
#: Tasks that the requests of one fetch are dealt out to; they run at once as far as there are cores.
FETCH_TASKS = 64

BAR_REQUEST = ["ticker", "range_start", "range_end"]
QUOTE_REQUEST = ["ticker"]


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# --- judging answers -------------------------------------------------------------------------


def _json_value(answer: Answer) -> object:
    """The body of a successful answer as a value; None when it isn't one JSON value."""
    status, body = answer
    if status != 200 or body is None:
        return None
    try:
        return json.loads(body)
    except (ValueError, RecursionError):
        return None


def _is_number(value: object) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def bars_usable(answer: Answer) -> bool:
    """Whether an answer holds bars, or says that the range has none.

    The rule of ``responses.classify_responses``, so a task asks again exactly when the
    answer would be set aside later.
    """
    envelope = _json_value(answer)
    if not isinstance(envelope, dict):
        return False
    bars = envelope.get("results")
    if bars is None:
        return str(envelope.get("resultsCount")) == "0"
    return isinstance(bars, list) and all(
        isinstance(bar, dict)
        and all(_is_number(bar.get(name)) for name in "ohlc")
        and isinstance(bar.get("t"), int)
        and _is_number(bar["t"])
        and abs(bar["t"]) < 2**63
        for bar in bars
    )


def quotes_usable(answer: Answer) -> bool:
    """Whether an answer is an array of quotes, if only an empty one."""
    return isinstance(_json_value(answer), list)


# --- recorded answers -----------------------------------------------------------------------------


class _Replay:
    def __init__(self, answers: Iterable[dict] | None):
        self.answers = {a["attempt"]: (a["http_status"], a["body"]) for a in answers or ()}
        self.attempts = count(1)

    def get_bars(self, path: str, query: str) -> Answer | None:
        return self.answers.get(next(self.attempts))

    def get_quotes(self, ticker: str) -> Answer | None:
        return self.answers.get(next(self.attempts))


class RecordedAnswers:
    """A transport that answers the n-th attempt of a request with its n-th recorded answer."""

    columns = ("recorded",)

    def for_request(self, request: dict) -> _Replay:
        return _Replay(request["recorded"])


def with_recorded(requests: DataFrame, answers: DataFrame, key: str) -> DataFrame:
    """Requests with their recorded answers (attempt, http_status, body), which share the column ``key``."""
    recorded = answers.groupBy(key).agg(F.collect_list(F.struct("attempt", "http_status", "body")).alias("recorded"))
    return requests.join(recorded, key, "left")


# --- fetching --------------------------------------------------------------------------------------


def _fetch(
    requests: DataFrame,
    keys: list[str],
    transport,
    send: Callable[[object, dict], Answer | None],
    usable: Callable[[Answer], bool],
    max_attempts: int | None,
    backoff_seconds: float,
    clock: Callable[[], dt.datetime],
    tasks: int,
    final_statuses: frozenset[int],
) -> DataFrame:
    """One row per attempt: the request's keys, attempt, fetched_at, http_status, body and usable.

    A request that got no answer at all has one row, with attempt 0.
    """
    ship_package(requests.sparkSession)

    def attempts(request: dict) -> Iterator[tuple]:
        line = transport.for_request(request) if hasattr(transport, "for_request") else transport
        for attempt in count(1):
            answer = send(line, request)
            if answer is None:
                if attempt == 1:
                    yield 0, clock(), None, None, False
                return
            good = usable(answer)
            yield attempt, clock(), *answer, good
            if good or answer[0] in final_statuses or attempt == max_attempts:
                return
            if backoff_seconds:
                time.sleep(backoff_seconds * 2 ** (attempt - 1))

    kinds = [pa.int32(), pa.timestamp("us", "UTC"), pa.int32(), pa.string(), pa.bool_()]
    names = ["attempt", "fetched_at", "http_status", "body", "usable"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                # One request's answers at a time: bodies are large.
                row = batch.slice(i, 1)
                got = list(zip(*attempts(row.to_pylist()[0])))
                same = pa.array([0] * len(got[0]))
                yield pa.RecordBatch.from_arrays(
                    [*(row.column(k).take(same) for k in keys), *(pa.array(c, kind) for c, kind in zip(got, kinds))], [*keys, *names]
                )

    given = {f.name: f.dataType.simpleString() for f in requests.schema.fields}
    schema = ", ".join(f"{k} {given[k]}" for k in keys) + (
        ", attempt int, fetched_at timestamp, http_status int, body string, usable boolean"
    )
    return requests.repartition(tasks).mapInArrow(fetch, schema)


def fetch_bar_answers(
    plan: DataFrame,
    transport,
    max_attempts: int | None = 3,
    backoff_seconds: float = 1.0,
    clock: Callable[[], dt.datetime] = _utc_now,
    tasks: int = FETCH_TASKS,
    final_statuses: frozenset[int] = FINAL_STATUSES,
) -> DataFrame:
    """Send every request of ``responses.request_plan``; one row per attempt, with the answer and whether it is usable.

    ``max_attempts`` of None asks until the transport has no further answer. Waiting times
    double from ``backoff_seconds``. The result is lazy and every evaluation fetches again:
    write it out before using it more than once.
    """
    requests = plan.select(*BAR_REQUEST, "path", "query", *getattr(transport, "columns", ()))

    def send(line, request: dict) -> Answer | None:
        return line.get_bars(request["path"], request["query"])

    return _fetch(
        requests, BAR_REQUEST, transport, send, bars_usable, max_attempts, backoff_seconds, clock, tasks, final_statuses
    )


def fetch_daily_bars(plan: DataFrame, transport, **options) -> DataFrame:
    """``fetch_bar_answers`` in the bar_responses layout.

    ``response_id`` is a hash of the request, the attempt number and the fetch time, so a
    later refetch of the same range gets new ids.
    """
    answers = fetch_bar_answers(plan, transport, **options).where("attempt > 0")
    identity = F.xxhash64(*BAR_REQUEST, "attempt", "fetched_at").alias("response_id")
    return answers.select(identity, *BAR_REQUEST, "fetched_at", "http_status", "body")


def fetch_quote_answers(
    tickers: DataFrame,
    transport,
    max_attempts: int | None = 3,
    backoff_seconds: float = 1.0,
    clock: Callable[[], dt.datetime] = _utc_now,
    tasks: int = FETCH_TASKS,
    final_statuses: frozenset[int] = FINAL_STATUSES,
) -> DataFrame:
    """Ask the quote vendor for every ticker; rows and options as in ``fetch_bar_answers``."""
    requests = tickers.select("ticker", *getattr(transport, "columns", ()))

    def send(line, request: dict) -> Answer | None:
        return line.get_quotes(request["ticker"])

    return _fetch(
        requests, QUOTE_REQUEST, transport, send, quotes_usable, max_attempts, backoff_seconds, clock, tasks, final_statuses
    )


def fetch_latest_quotes(tickers: DataFrame, transport, **options) -> DataFrame:
    """``fetch_quote_answers`` decoded into the quotes layout. Tickers without a quote give no row."""
    return quotes_of_answers(fetch_quote_answers(tickers, transport, **options))


def unanswered(answers: DataFrame, keys: list[str]) -> DataFrame:
    """Requests left without a usable answer, with their attempts and the last status."""
    return (
        answers.groupBy(*keys)
        .agg(F.max("attempt").alias("attempts"), F.max_by("http_status", "attempt").alias("last_status"), F.max("usable").alias("_usable"))
        .where("NOT _usable")
        .drop("_usable")
    )
