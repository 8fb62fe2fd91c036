"""Where jobs write, and the command-line runner."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from barsmith import runtime
from barsmith.__main__ import _value, find_job, main


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert runtime.shared_dir(spark) == configured.rstrip("/")
    a, b = runtime.run_dir(spark, "job"), runtime.run_dir(spark, "job")
    assert a != b and a.startswith(configured) and os.path.isdir(a)


def test_package_is_shipped_once(spark):
    runtime.ship_package(spark)
    runtime.ship_package(spark)
    assert getattr(spark.sparkContext, "_barsmith_shipped", False)


def test_command_line_runs_a_job(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/scaffold"
    main(["forecast_scaffold", sf0001, out, "horizon=2", "as_of=2026-06-30"])
    symbols = pq.read_table(f"{sf0001}/symbols.parquet").num_rows
    assert pq.read_table(out).num_rows == 2 * symbols
    assert _value("3") == 3 and _value("0.5") == 0.5 and _value("2026-06-30") == "2026-06-30"
    with pytest.raises(SystemExit):
        find_job("no_such_job")
