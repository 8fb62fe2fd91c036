"""Run one job from the command line and write its result as Parquet.

    python -m barsmith <job> <input folder> <output path> [key=value ...]

``<job>`` is a job name from ``barsmith.plans`` (for example ``daily_bars``
or ``crypto_moving_average``); extra ``key=value`` pairs are passed to the job
as keyword arguments (``as_of=2026-06-30``, ``horizon=3``, ``scaling=train``).
The Spark session comes from the environment (``spark-submit`` settings or a
local session); ``spark.checkpoint.dir`` must name a shared folder on a
cluster.
"""

from __future__ import annotations

import sys

from barsmith.plans import etl, forecast, history, market, streams

MODULES = (market, history, etl, forecast, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str]) -> None:
    if len(argv) < 3:
        raise SystemExit(__doc__)
    name, data_dir, output, *extra = argv
    kwargs = dict(item.split("=", 1) for item in extra)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"barsmith-{name}").getOrCreate()
    result = find_job(name)(spark, data_dir, **{k: _value(v) for k, v in kwargs.items()})
    result.write.mode("overwrite").parquet(output)


if __name__ == "__main__":
    main(sys.argv[1:])
