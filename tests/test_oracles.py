"""Every job with a stated result equals its DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from barsmith.plans import etl, forecast, history, market, oracles, streams, vendor
from compare import diff, duckdb_connection

JOB_MODULES = (market, history, etl, streams, forecast, vendor)


def _job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


CASES = sorted(n for n in oracles.oracle_queries() if _job(n) is not None)


def test_every_oracle_has_a_job():
    missing = [n for n in oracles.oracle_queries() if _job(n) is None]
    # Jobs that rewrite a stored table they read are tested beside their seeding step.
    assert missing == ["write_back_predictions", "refresh_history"]


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_connection(sf001)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_oracle(spark, sf001, duck, name):
    result = diff(_job(name)(spark, sf001), duck, oracles.oracle_queries()[name])
    assert result is None, result


@pytest.mark.parametrize("name", ["daily_bars", "crypto_moving_average", "latest_quote", "stock_history_etl"])
def test_job_is_independent_of_session_zone(spark, data_root, name):
    d = f"{data_root}/sf0.001"
    con = duckdb_connection(d)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        result = diff(_job(name)(spark, d), con, oracles.oracle_queries()[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert result is None, result


def test_published_topic_holds_each_tickers_bars(spark, sf001, duck):
    # The value text's number formatting is open, so only the derived columns are compared.
    out = etl.publish_bar_messages(spark, sf001).select("ticker", "n_bars", "first_t", "last_t")
    assert diff(out, duck, oracles.PUBLISH_BAR_MESSAGES_SHAPE) is None
