"""Averages kept by a stream against full recomputation, on random batches of revisions."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from barsmith import schemas
from barsmith.streaming import bars as streams
from compare import _close

DAY_MS = 86_400_000


def recompute(bars):
    last = {}
    for day, close in bars:
        last[day] = close
    out, total, seen = {}, 0.0, 0
    for day in sorted(last):
        c = last[day]
        if not math.isnan(c):
            total += c
            seen += 1
        out[day] = (None if math.isnan(c) else c, total / seen if seen else None)
    return out


def source(spark, folder):
    return streams.read_stream_files(spark, schemas.BAR_MESSAGES, f"{folder}/*", max_files=1)


def send(spark, folder, n, bars):
    """One message as one file: made-up bars (day, close), a close of NaN as the bare token."""
    value = json.dumps([{"o": 1, "h": 1, "l": 1, "c": c, "t": d * DAY_MS} for d, c in bars])
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=n)
    row = (bytearray(b"X:AUSD"), bytearray(value.encode()), "t", 0, n, when, 0)
    spark.createDataFrame([row], schemas.BAR_MESSAGES).coalesce(1).write.parquet(f"{folder}/{n:03d}")


@pytest.mark.parametrize("seed", [1, 2])
def test_averages_after_revisions_equal_full_recomputation(spark, scratch_dir, seed):
    rng = random.Random(seed)
    run, arrived = streams.StreamRun(f"{scratch_dir}/run"), []
    for n in range(7):
        bars = [(rng.randrange(7), rng.choice([rng.uniform(1, 100), math.nan])) for _ in range(rng.randint(1, 5))]
        send(spark, f"{scratch_dir}/in", n, bars)
        arrived += bars
        if n % 3:
            continue
        table = streams.run_moving_average(source(spark, f"{scratch_dir}/in"), run)
        got = {(r.day - dt.date(1970, 1, 1)).days: (r.close, r.cma) for r in table.read(spark).collect()}
        want = recompute(arrived)
        assert got.keys() == want.keys()
        assert all(_close(got[day], values, rel=1e-12) for day, values in want.items())


def test_a_revised_day_writes_one_state_entry(spark, scratch_dir):
    run = streams.StreamRun(f"{scratch_dir}/run", trigger={"availableNow": True})
    send(spark, f"{scratch_dir}/in", 0, [(d, 5.0 + d) for d in range(300)])
    streams.run_moving_average(source(spark, f"{scratch_dir}/in"), run)
    run.query.awaitTermination()
    send(spark, f"{scratch_dir}/in", 1, [(3, 900.0)])
    table = streams.run_moving_average(source(spark, f"{scratch_dir}/in"), run)
    run.query.awaitTermination()
    batch = [p for p in run.query.recentProgress if p.numInputRows]
    assert [sum(op.numRowsUpdated for op in p.stateOperators) for p in batch] == [1]
    assert table.read(spark).where("date_numeric = 19701027").first().cma == pytest.approx((sum(range(5, 305)) + 892) / 300)
