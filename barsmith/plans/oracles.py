"""DuckDB SQL that states what each job returns, used to test the Spark jobs.

The SQL runs over the same input tables registered as views under their
names. It is written independently of the Spark plans, from the rules the
jobs implement, and never simplified to match them. Jobs whose results are
learned (the LSTM fits) or whose point is a side effect have no entry, except
where the side effect's readback is fully determined.
"""

from __future__ import annotations

# --- shared fragments ---------------------------------------------------------------

# UTC calendar day of a TIMESTAMPTZ column.
UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"

# A JSON bar element holding numbers o, h, l, c and an integer t.
# NaN (rewritten to the string "NaN" before parsing) counts as a number.
_NUM = "(json_type({e}, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_extract_string({e}, '$.{f}') = 'NaN' AND json_type({e}, '$.{f}') = 'VARCHAR')"
BAR_OK = "(json_type({e}) = 'OBJECT' AND " + " AND ".join(_NUM.replace("{f}", f) for f in "ohlc") + " AND json_type({e}, '$.t') IN ('BIGINT', 'UBIGINT'))"


def _bar_ok(e: str) -> str:
    return BAR_OK.replace("{e}", e)


def _num(e: str, f: str) -> str:
    return f"CASE WHEN json_extract_string({e}, '$.{f}') = 'NaN' THEN NULL ELSE CAST(json_extract_string({e}, '$.{f}') AS DOUBLE) END"


def _bar_columns(e: str) -> str:
    n = f"CAST(json_extract_string({e}, '$.n') AS DOUBLE)"
    return (
        f"{_num(e, 'o')} AS o, {_num(e, 'h')} AS h, {_num(e, 'l')} AS l, {_num(e, 'c')} AS c, "
        f"CASE WHEN {n} = floor({n}) THEN CAST({n} AS BIGINT) END AS n, {_num(e, 'v')} AS v, "
        f"CAST(json_extract_string({e}, '$.t') AS BIGINT) AS t, "
        f"CAST(to_timestamp(floor(CAST(json_extract_string({e}, '$.t') AS BIGINT) / 1000)) AT TIME ZONE 'UTC' AS DATE) AS day"
    )


# Every response with its parsed elements and the first reason it is unusable.
RESPONSE_CLASSES = f"""
response_text AS (
  SELECT *, regexp_replace(body, '([:,\\[]\\s*)NaN', '\\1"NaN"', 'g') AS js FROM bar_responses
),
response_parts AS (
  SELECT *,
    CASE WHEN body IS NOT NULL AND json_valid(js) AND json_type(js) = 'OBJECT' THEN TRUE ELSE FALSE END AS is_object
  FROM response_text
),
response_elems AS (
  SELECT *,
    CASE WHEN is_object THEN json_extract(js, '$.results') END AS res,
    CASE WHEN is_object AND json_type(js, '$.results') = 'ARRAY' THEN CAST(json_extract(js, '$.results[*]') AS JSON[]) END AS elems
  FROM response_parts
),
response_classes AS (
  SELECT *,
    CASE
      WHEN http_status IS NULL THEN 'no_response'
      WHEN http_status <> 200 THEN 'http_error'
      WHEN NOT is_object THEN 'bad_json'
      WHEN (res IS NULL OR json_type(res) = 'NULL') AND coalesce(json_extract_string(js, '$.resultsCount') = '0', FALSE) THEN NULL
      WHEN json_type(res) = 'ARRAY' AND len(list_filter(elems, lambda e: NOT coalesce({_bar_ok('e')}, FALSE))) = 0 THEN NULL
      ELSE 'bad_bars'
    END AS reason
  FROM response_elems
)"""

RESPONSE_BARS = f"""
response_bars AS (
  SELECT response_id, ticker, fetched_at, CAST(pos - 1 AS INTEGER) AS pos, {_bar_columns('e')}
  FROM (
    SELECT response_id, ticker, fetched_at, unnest(elems) AS e, unnest(generate_series(1, len(elems))) AS pos
    FROM response_classes WHERE reason IS NULL AND elems IS NOT NULL
  )
),
latest_response_bars AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, day ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rk
    FROM response_bars
  ) WHERE rk = 1
)"""

# Every message with its ticker, parsed elements and the first reason it is unusable.
MESSAGE_CLASSES = f"""
message_text AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
    CAST(key AS VARCHAR) AS ticker,
    CASE WHEN value IS NOT NULL THEN regexp_replace(decode(value), '([:,\\[]\\s*)NaN', '\\1"NaN"', 'g') END AS js
  FROM bar_messages
),
message_elems AS (
  SELECT *,
    CASE WHEN js IS NOT NULL AND json_valid(js) AND json_type(js) = 'ARRAY' THEN CAST(json_extract(js, '$[*]') AS JSON[]) END AS elems
  FROM message_text
),
message_classes AS (
  SELECT *,
    CASE
      WHEN key IS NULL THEN 'no_key'
      WHEN value IS NULL THEN 'no_value'
      WHEN elems IS NULL THEN 'bad_json'
      WHEN len(list_filter(elems, lambda e: NOT coalesce({_bar_ok('e')}, FALSE))) > 0 THEN 'bad_bars'
    END AS reason
  FROM message_elems
),
message_bars AS (
  SELECT topic, "partition", "offset", "timestamp", ticker, CAST(pos - 1 AS INTEGER) AS pos, {_bar_columns('e')}
  FROM (
    SELECT *, unnest(elems) AS e, unnest(generate_series(1, len(elems))) AS pos
    FROM message_classes WHERE reason IS NULL AND len(elems) > 0
  )
),
last_bars AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, day ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, pos DESC) AS rk
    FROM message_bars
  ) WHERE rk = 1
)"""

DATE_NUMERIC = "CAST(strftime({c}, '%Y%m%d') AS BIGINT)"

VALID_TRADES = f"""
valid_trades AS (
  SELECT *, {UTC_DAY.format(c='ts')} AS day FROM (
    SELECT DISTINCT trade_id, ticker, ts, price, size, venue, conditions, received_at FROM trades WHERE price > 0
  )
),
trade_bars AS (
  SELECT ticker, day, {DATE_NUMERIC.format(c='day')} AS date_numeric,
    max(CASE WHEN first_rank = 1 THEN price END) AS open,
    max(price) AS high, min(price) AS low,
    max(CASE WHEN last_rank = 1 THEN price END) AS close,
    count(*) AS trades, sum(size) AS volume
  FROM (
    SELECT *,
      row_number() OVER (PARTITION BY ticker, day ORDER BY ts, trade_id, price) AS first_rank,
      row_number() OVER (PARTITION BY ticker, day ORDER BY ts DESC, trade_id DESC, price DESC) AS last_rank
    FROM valid_trades
  ) GROUP BY ticker, day
)"""

# History rows in their ticker's time order with seq and the split.
HISTORY_ORDER = (
    "date_numeric NULLS FIRST, (unix_timestamp = 0) NULLS FIRST, unix_timestamp NULLS FIRST, close NULLS FIRST, "
    "open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, num_of_trans NULLS FIRST, trading_volume NULLS FIRST"
)
HISTORY_SPLIT = f"""
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY {HISTORY_ORDER}) AS seq,
    count(*) OVER (PARTITION BY ticker) AS n
  FROM daily_history
),
split AS (
  SELECT *, CASE WHEN seq > n - (3 * n + 9) // 10 THEN 'test' ELSE 'train' END AS split FROM numbered
)"""

LATEST_BAR = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date_numeric DESC, (unix_timestamp = 0) DESC,
      unix_timestamp DESC, close DESC, open DESC) AS rk
    FROM daily_history
  ) WHERE rk = 1
)"""

QUOTE_DAY = "CAST(timezone('America/New_York', date) AS DATE)"
LATEST_QUOTES = f"""
latest_quotes AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, {QUOTE_DAY} AS quote_day,
      row_number() OVER (PARTITION BY ticker, {QUOTE_DAY} ORDER BY fetched_at DESC) AS rk
    FROM quotes
  ) WHERE rk = 1
)"""


def running_mean(x: str, partition: str, order: str) -> str:
    """Mean of the non-null values of ``x`` over the row and all earlier rows.

    The values are summed one by one in row order and the sum divided by
    their count, the order in which a running mean accumulates.
    """
    frame = f"OVER (PARTITION BY {partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    seen = f"list_filter(list({x}) {frame}, lambda v: v IS NOT NULL)"
    return f"CASE WHEN len({seen}) = 0 THEN NULL ELSE list_reduce({seen}, lambda a, b: a + b) / len({seen}) END"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# --- queries --------------------------------------------------------------------------------

DAILY_BARS = f"WITH {VALID_TRADES} SELECT * FROM trade_bars"

TRADE_BARS_MOVING_AVERAGE = f"""WITH {VALID_TRADES}
SELECT ticker, day, close, {running_mean('close', 'ticker', 'day')} AS cma
FROM trade_bars"""

QUARANTINE_BAD_TRADES = f"""
WITH copies AS (
  SELECT ticker, ts, price, count(*) AS copies FROM trades
  GROUP BY trade_id, ticker, ts, price, size, venue, conditions, received_at
),
reasons AS (
  SELECT ticker, {UTC_DAY.format(c='ts')} AS day,
    CASE WHEN price IS NULL THEN 'no_price' WHEN price <= 0 THEN 'bad_price' END AS reason, copies AS n
  FROM copies
  UNION ALL
  SELECT ticker, {UTC_DAY.format(c='ts')} AS day, 'repeat' AS reason, copies - 1 AS n FROM copies
)
SELECT ticker, day, reason, CAST(sum(n) AS BIGINT) AS rows FROM reasons
WHERE reason IS NOT NULL GROUP BY ticker, day, reason HAVING sum(n) > 0"""

PARSE_BAR_RESPONSES = f"WITH {RESPONSE_CLASSES}, {RESPONSE_BARS} SELECT * FROM response_bars"

QUARANTINE_BAD_RESPONSES = f"""WITH {RESPONSE_CLASSES}
SELECT response_id, ticker, fetched_at, http_status, reason FROM response_classes WHERE reason IS NOT NULL"""

NORMALIZE_RESPONSE_BARS = f"""WITH {RESPONSE_CLASSES}, {RESPONSE_BARS}
SELECT o AS open, h AS high, l AS low, c AS close, n AS num_of_trans, v AS trading_volume,
  t AS unix_timestamp, ticker, {DATE_NUMERIC.format(c='day')} AS date_numeric
FROM latest_response_bars"""

MISSING_RANGES = f"""WITH {RESPONSE_CLASSES}
SELECT ticker, range_start, range_end, count(*) AS attempts, max(fetched_at) AS last_fetched_at,
  arg_max(http_status, fetched_at) AS last_status
FROM response_classes GROUP BY ticker, range_start, range_end
HAVING count(*) FILTER (WHERE reason IS NULL) = 0"""

REFETCH_PLAN = f"""WITH {RESPONSE_CLASSES}
SELECT ticker, range_start, range_end,
  '/v2/aggs/ticker/' || ticker || '/range/1/day/' || strftime(range_start, '%Y-%m-%d') || '/' || strftime(range_end, '%Y-%m-%d') AS path,
  'adjusted=true&sort=asc' AS query, count(*) AS attempts, arg_max(http_status, fetched_at) AS last_status
FROM response_classes GROUP BY ticker, range_start, range_end
HAVING count(*) FILTER (WHERE reason IS NULL) = 0"""

REQUEST_PLAN = """
SELECT ticker, CAST(DATE '2026-06-30' - INTERVAL 24 MONTH AS DATE) AS range_start, DATE '2026-06-30' AS range_end,
  '/v2/aggs/ticker/' || ticker || '/range/1/day/' || strftime(CAST(DATE '2026-06-30' - INTERVAL 24 MONTH AS DATE), '%Y-%m-%d')
    || '/' || '2026-06-30' AS path,
  'adjusted=true&sort=asc' AS query
FROM symbols"""

MOVING_AVERAGE_FROM_RESPONSES = f"""WITH {RESPONSE_CLASSES}, {RESPONSE_BARS}
SELECT ticker, day, c AS close, {running_mean('c', 'ticker', 'day')} AS cma
FROM latest_response_bars"""

DECODE_BAR_MESSAGES = f"WITH {MESSAGE_CLASSES} SELECT * FROM message_bars"

QUARANTINE_BAD_MESSAGES = f"""WITH {MESSAGE_CLASSES}
SELECT topic, "partition", "offset", "timestamp", reason FROM message_classes WHERE reason IS NOT NULL"""

FIRST_MESSAGE = f"""WITH {MESSAGE_CLASSES},
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY "timestamp", "partition", "offset") AS rk
    FROM message_classes WHERE reason IS NULL
  ) WHERE rk = 1
)
SELECT b.ticker, b."partition", b."offset", b.pos, b.day, b.c AS close
FROM message_bars b JOIN firsts f ON b.topic = f.topic AND b."partition" = f."partition" AND b."offset" = f."offset" """

LAST_BAR_PER_DAY = f"""WITH {MESSAGE_CLASSES}
SELECT ticker, day, {DATE_NUMERIC.format(c='day')} AS date_numeric, o, h, l, c, n, v, t, "offset" FROM last_bars"""

CRYPTO_MOVING_AVERAGE = f"""WITH {MESSAGE_CLASSES}
SELECT ticker, day, {DATE_NUMERIC.format(c='day')} AS date_numeric, c AS close,
  {running_mean('c', 'ticker', 'day')} AS cma
FROM last_bars"""

PRICE_VS_AVERAGE = f"""WITH {MESSAGE_CLASSES},
series AS (
  SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY day) - 1 AS INTEGER) AS step, c AS close,
    {running_mean('c', 'ticker', 'day')} AS cma
  FROM last_bars
)
SELECT ticker, step, 'price' AS series, close AS value FROM series
UNION ALL
SELECT ticker, step, 'average' AS series, cma AS value FROM series"""

LOAD_HISTORY_TABLE = """
SELECT *, CAST(CASE WHEN unix_timestamp = 0 THEN 1 ELSE 0 END AS INTEGER) AS source_rank,
  CASE WHEN date_numeric BETWEEN 10101 AND 99991231
    THEN try_strptime(lpad(CAST(date_numeric AS VARCHAR), 8, '0'), '%Y%m%d')::DATE END AS day
FROM daily_history"""

LOAD_PREDICTION_TABLE = """
SELECT date, date_numeric,
  CASE WHEN regexp_full_match(regexp_replace(prediction, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    THEN TRY_CAST(regexp_replace(prediction, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS prediction,
  ticker, try_strptime(date, '%Y-%m-%d')::DATE AS day
FROM prediction_slots"""

FILTER_BARS = """
SELECT * FROM daily_history
WHERE date_numeric BETWEEN 20250101 AND 20251231
  AND ticker IN (SELECT ticker FROM symbols WHERE exchange = 'XNYS')"""

ORDER_BARS = """
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date_numeric NULLS FIRST, (unix_timestamp = 0) NULLS FIRST,
  unix_timestamp NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
  num_of_trans NULLS FIRST, trading_volume NULLS FIRST) AS seq
FROM daily_history"""

LATEST_BAR_SQL = f"WITH {LATEST_BAR} SELECT * EXCLUDE (rk) FROM latest"

DEDUPE_HISTORY_DAYS = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date_numeric ORDER BY (unix_timestamp = 0) DESC,
    unix_timestamp DESC, close DESC, open DESC) AS rk
  FROM daily_history
) WHERE rk = 1"""

HISTORY_DAY_CONFLICTS = """
SELECT ticker, date_numeric, count(*) AS row_count, CAST(count(*) FILTER (WHERE unix_timestamp = 0) AS BIGINT) AS quote_rows,
  list_sort(list_distinct(list(close))) AS closes
FROM daily_history GROUP BY ticker, date_numeric HAVING count(*) >= 2"""

CUMULATIVE_MOVING_AVERAGE = f"""
SELECT ticker, date_numeric, unix_timestamp, close, {running_mean('close', 'ticker', HISTORY_ORDER)} AS cma
FROM daily_history"""

LATEST_QUOTE = f"""WITH {LATEST_QUOTES}
SELECT ticker, date, {_nan_null('open')} AS open, {_nan_null('high')} AS high, {_nan_null('low')} AS low,
  {_nan_null('close')} AS close, volume, {_nan_null('dividends')} AS dividends,
  {_nan_null('stock_splits')} AS stock_splits, fetched_at
FROM latest_quotes WHERE quote_day = DATE '2026-06-30'"""

CONFORM_QUOTES = f"""WITH {LATEST_QUOTES}
SELECT {_nan_null('open')} AS open, {_nan_null('high')} AS high, {_nan_null('low')} AS low, {_nan_null('close')} AS close,
  CAST(0 AS BIGINT) AS num_of_trans, CAST(0 AS DOUBLE) AS trading_volume, CAST(0 AS BIGINT) AS unix_timestamp,
  ticker, {DATE_NUMERIC.format(c='quote_day')} AS date_numeric
FROM latest_quotes"""

ATTACH_LATEST_OPEN = f"""WITH {LATEST_BAR}
SELECT s.date, s.date_numeric, s.ticker, l.open FROM prediction_slots s LEFT JOIN latest l ON s.ticker = l.ticker"""

CHRONOLOGICAL_SPLIT = f"""WITH {HISTORY_SPLIT}
SELECT ticker, seq, date_numeric, unix_timestamp, open, close, split FROM split"""

SPLIT_SHAPES = """
WITH counts AS (SELECT ticker, count(*) AS n FROM daily_history GROUP BY ticker)
SELECT ticker, 'train' AS split, n - (3 * n + 9) // 10 AS row_count, 2 AS cols FROM counts
UNION ALL
SELECT ticker, 'test' AS split, (3 * n + 9) // 10 AS row_count, 2 AS cols FROM counts"""

TARGET_RANGE = f"""WITH {HISTORY_SPLIT}
SELECT ticker, split, min(close) AS min_close, max(close) AS max_close FROM split GROUP BY ticker, split"""

FEATURE_MOMENTS = f"""WITH {HISTORY_SPLIT}
SELECT ticker, split, avg(CAST(date_numeric AS DOUBLE)) AS mean_date, stddev_pop(CAST(date_numeric AS DOUBLE)) AS std_date,
  avg(open) AS mean_open, stddev_pop(open) AS std_open
FROM split GROUP BY ticker, split"""


def _z(x: str, part: str) -> str:
    w = f"OVER (PARTITION BY {part})"
    return (
        f"CASE WHEN min({x}) {w} = max({x}) {w} THEN 0.0 "
        f"ELSE ({x} - avg({x}) {w}) / stddev_pop({x}) {w} END"
    )


STANDARDIZE = f"""WITH {HISTORY_SPLIT}
SELECT ticker, seq, split, {_z('CAST(date_numeric AS DOUBLE)', 'ticker, split')} AS z_date,
  {_z('open', 'ticker, split')} AS z_open
FROM split"""

MINMAX_NORMALIZE = f"""WITH {HISTORY_SPLIT}
SELECT ticker, seq, split,
  CASE WHEN min(close) OVER w = max(close) OVER w THEN 0.0
       ELSE (close - min(close) OVER w) / (max(close) OVER w - min(close) OVER w) END AS y
FROM split WINDOW w AS (PARTITION BY ticker, split)"""

REGRESSION_ERROR = f"""WITH {HISTORY_SPLIT}
SELECT ticker, split, count(*) AS n, avg(pow(open - close, 2)) AS mse, sqrt(avg(pow(open - close, 2))) AS rmse
FROM split GROUP BY ticker, split"""

PREPARE_TRAINING_DATA = f"""WITH {HISTORY_SPLIT}
SELECT ticker, seq, split, {_z('CAST(date_numeric AS DOUBLE)', 'ticker, split')} AS z_date,
  {_z('open', 'ticker, split')} AS z_open,
  CASE WHEN min(close) OVER w = max(close) OVER w THEN 0.0
       ELSE (close - min(close) OVER w) / (max(close) OVER w - min(close) OVER w) END AS y,
  close,
  min(CASE WHEN split = 'test' THEN close END) OVER (PARTITION BY ticker) AS test_min,
  max(CASE WHEN split = 'test' THEN close END) OVER (PARTITION BY ticker) AS test_max
FROM split WINDOW w AS (PARTITION BY ticker, split)"""

FORECAST_INPUTS = f"""WITH {HISTORY_SPLIT}, {LATEST_BAR},
stats AS (
  SELECT ticker, avg(CAST(date_numeric AS DOUBLE)) AS md, stddev_pop(CAST(date_numeric AS DOUBLE)) AS sd,
    min(date_numeric) AS lo_d, max(date_numeric) AS hi_d,
    avg(open) AS mo, stddev_pop(open) AS so, min(open) AS lo_o, max(open) AS hi_o
  FROM split WHERE split = 'train' GROUP BY ticker
)
SELECT s.ticker, s.date_numeric, l.open,
  CASE WHEN st.lo_d = st.hi_d THEN 0.0 ELSE (s.date_numeric - st.md) / st.sd END AS z_date,
  CASE WHEN st.lo_o = st.hi_o THEN 0.0 ELSE (l.open - st.mo) / st.so END AS z_open
FROM prediction_slots s LEFT JOIN latest l ON s.ticker = l.ticker LEFT JOIN stats st ON s.ticker = st.ticker"""

STOCK_HISTORY_ETL = f"""WITH {RESPONSE_CLASSES}, {RESPONSE_BARS}, {LATEST_QUOTES}
SELECT o AS open, h AS high, l AS low, c AS close, n AS num_of_trans, v AS trading_volume, t AS unix_timestamp,
  ticker, {DATE_NUMERIC.format(c='day')} AS date_numeric
FROM latest_response_bars
WHERE day BETWEEN CAST(DATE '2026-06-30' - INTERVAL 24 MONTH AS DATE) AND DATE '2026-06-30'
UNION ALL
SELECT {_nan_null('open')}, {_nan_null('high')}, {_nan_null('low')}, {_nan_null('close')}, CAST(0 AS BIGINT), CAST(0 AS DOUBLE),
  CAST(0 AS BIGINT), ticker, {DATE_NUMERIC.format(c='quote_day')}
FROM latest_quotes
WHERE quote_day = DATE '2026-06-30' AND ticker IN (SELECT ticker FROM bar_responses)"""

FORECAST_SCAFFOLD = """
SELECT strftime(d, '%Y-%m-%d') AS date, CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_numeric,
  CAST(NULL AS DOUBLE) AS prediction, ticker
FROM symbols, (SELECT CAST(unnest(generate_series(DATE '2026-06-30', DATE '2026-07-02', INTERVAL 1 DAY)) AS DATE) AS d)"""

OVERWRITE_HISTORY_TABLE = "SELECT * FROM daily_history"

WRITE_BACK_PREDICTIONS = f"""WITH {LATEST_BAR}
SELECT s.date, s.date_numeric, l.close AS prediction, s.ticker
FROM prediction_slots s LEFT JOIN latest l ON s.ticker = l.ticker"""

# The stand-in LSTM of lstm_score, as the scalar recurrence its 16 equal units
# follow: a = 0.1 (x1 + x2) - 0.8 h; i = f = o = sigmoid(a); g = tanh(a);
# c' = f c + i g; h' = o tanh(c'); the score is h'.
LSTM_SCORE = f"""WITH RECURSIVE numbered AS (
  SELECT ticker, date_numeric, open, row_number() OVER (PARTITION BY ticker ORDER BY {HISTORY_ORDER}) AS seq
  FROM daily_history
),
feats AS (
  SELECT ticker, seq, date_numeric,
    {_z('CAST(date_numeric AS DOUBLE)', 'ticker')} AS x1,
    {_z('open', 'ticker')} AS x2
  FROM numbered
),
steps(ticker, seq, date_numeric, h, c) AS (
  SELECT ticker, seq, date_numeric, sg * tanh(sg * g), sg * g FROM (
    SELECT ticker, seq, date_numeric, 1 / (1 + exp(-(0.1 * (x1 + x2)))) AS sg, tanh(0.1 * (x1 + x2)) AS g
    FROM feats WHERE seq = 1
  )
  UNION ALL
  SELECT ticker, seq, date_numeric, sg * tanh(sg * c + sg * g), sg * c + sg * g FROM (
    SELECT f.ticker, f.seq, f.date_numeric, s.c,
      1 / (1 + exp(-(0.1 * (f.x1 + f.x2) - 0.8 * s.h))) AS sg,
      tanh(0.1 * (f.x1 + f.x2) - 0.8 * s.h) AS g
    FROM steps s JOIN feats f ON f.ticker = s.ticker AND f.seq = s.seq + 1
  )
)
SELECT ticker, seq, date_numeric, h AS score FROM steps"""

# The fixed parts of the backtest: the test rows of every ticker with a train
# row, their actual closes, and the naive open-as-close error.
BACKTEST_ROWS = f"""WITH {HISTORY_SPLIT}
SELECT ticker, seq, date_numeric, close AS actual FROM split
WHERE split = 'test' AND ticker IN (SELECT ticker FROM split WHERE split = 'train')"""

BACKTEST_NAIVE_ERROR = f"""WITH {HISTORY_SPLIT}
SELECT ticker, count(*) AS n_test, sqrt(avg(pow(open - close, 2))) AS naive_rmse FROM split
WHERE split = 'test' AND ticker IN (SELECT ticker FROM split WHERE split = 'train')
GROUP BY ticker"""

PUBLISH_BAR_MESSAGES_SHAPE = f"""WITH {RESPONSE_CLASSES}, {RESPONSE_BARS}
SELECT ticker, CAST(count(*) AS INTEGER) AS n_bars, min(t) AS first_t, max(t) AS last_t
FROM latest_response_bars GROUP BY ticker"""


HISTORY_GAPS = """
WITH held AS (
  SELECT DISTINCT ticker, strptime(CAST(date_numeric AS VARCHAR), '%Y%m%d')::DATE AS day FROM nightly_history
)
SELECT DISTINCT y.ticker, s.day, s.exchange, CAST(strftime(s.day, '%Y%m%d') AS BIGINT) AS date_numeric
FROM symbols y JOIN sessions s USING (exchange)
WHERE s.day > (SELECT min(day) FROM held h WHERE h.ticker = y.ticker)
  AND s.day < (SELECT max(day) FROM held h WHERE h.ticker = y.ticker)
  AND NOT EXISTS (SELECT 1 FROM held h WHERE h.ticker = y.ticker AND h.day = s.day)
"""

SCORE_STORED_FORECASTS = r"""
WITH closes AS (
  SELECT ticker, date_numeric, close AS actual FROM daily_history
  QUALIFY row_number() OVER (PARTITION BY ticker, date_numeric ORDER BY unix_timestamp = 0 DESC, unix_timestamp DESC) = 1
), slots AS (
  SELECT ticker, date_numeric,
    CASE WHEN regexp_full_match(prediction, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(prediction) AS DOUBLE) END AS predicted
  FROM prediction_slots
)
SELECT ticker, date_numeric, predicted, actual, predicted - actual AS error FROM slots JOIN closes USING (ticker, date_numeric)
"""


# --- recorded answers of the vendors ---------------------------------------------------------

# Every recorded answer with the first reason it is unusable, and the bars of the usable ones.
ANSWER_CLASSES = RESPONSE_CLASSES.replace("bar_responses", "vendor_answers")
ANSWER_BARS = f"""
answer_bars AS (
  SELECT path, attempt, ticker, CAST(pos - 1 AS INTEGER) AS pos, {_bar_columns('e')}
  FROM (
    SELECT path, attempt, ticker, unnest(elems) AS e, unnest(generate_series(1, len(elems))) AS pos
    FROM response_classes WHERE reason IS NULL AND elems IS NOT NULL
  )
),
latest_answer_bars AS (
  SELECT * FROM answer_bars QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY attempt DESC, path DESC, pos DESC) = 1
)"""

# The first usable answer of a path counts if every attempt before it was answered.
FETCH_DAILY_BARS = f"""WITH {ANSWER_CLASSES}, {ANSWER_BARS},
ranges(range_start, range_end) AS (VALUES (DATE '2024-06-30', DATE '2025-06-30'), (DATE '2025-07-01', DATE '2026-06-30')),
read AS (
  SELECT path, min(attempt) AS attempt FROM response_classes c
  WHERE reason IS NULL AND attempt = (SELECT count(DISTINCT b.attempt) FROM response_classes b WHERE b.path = c.path AND b.attempt BETWEEN 1 AND c.attempt)
  GROUP BY path
)
SELECT y.ticker, r.range_start, r.range_end, b.attempt, b.pos, b.o, b.h, b.l, b.c, b.n, b.v, b.t, b.day
FROM symbols y CROSS JOIN ranges r
JOIN read a ON a.path = '/v2/aggs/ticker/' || y.ticker || '/range/1/day/' || r.range_start || '/' || r.range_end
JOIN answer_bars b ON b.path = a.path AND b.attempt = a.attempt"""

FETCH_LATEST_QUOTE = """
WITH texts AS (SELECT *, regexp_replace(body, '([:,\\[]\\s*)NaN', '\\1null', 'g') AS js FROM quote_answers),
usable AS (
  SELECT * FROM texts t
  WHERE http_status = 200 AND json_valid(js) AND json_type(js) = 'ARRAY'
    AND attempt = (SELECT count(DISTINCT b.attempt) FROM texts b WHERE b.ticker = t.ticker AND b.attempt BETWEEN 1 AND t.attempt)
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY attempt) = 1
),
sessions AS (
  SELECT ticker, unnest(CAST(json_extract(js, '$[*]') AS JSON[])) AS q, unnest(generate_series(1, CAST(json_array_length(js) AS BIGINT))) AS pos FROM usable
)
SELECT CAST(json_extract_string(q, '$.Open') AS DOUBLE) AS open, CAST(json_extract_string(q, '$.High') AS DOUBLE) AS high,
  CAST(json_extract_string(q, '$.Low') AS DOUBLE) AS low, CAST(json_extract_string(q, '$.Close') AS DOUBLE) AS close,
  CAST(0 AS BIGINT) AS num_of_trans, CAST(0 AS DOUBLE) AS trading_volume, CAST(0 AS BIGINT) AS unix_timestamp, ticker, CAST(20260630 AS BIGINT) AS date_numeric
FROM sessions
WHERE json_extract_string(q, '$.Date') LIKE '2026-06-30%' AND ticker IN (SELECT ticker FROM symbols WHERE asset_class = 'stock')
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY pos DESC) = 1"""

REFRESH_HISTORY = f"""WITH {ANSWER_CLASSES}, {ANSWER_BARS},
bars AS (
  SELECT o, h, l, c, n, v, t, ticker, CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_numeric FROM latest_answer_bars
  WHERE ticker IN (SELECT ticker FROM nightly_history)
)
SELECT o AS open, h AS high, l AS low, c AS close, n AS num_of_trans, v AS trading_volume, t AS unix_timestamp, ticker, date_numeric FROM bars
UNION ALL
SELECT * FROM (
  SELECT open, high, low, close, num_of_trans, trading_volume, unix_timestamp, ticker, date_numeric FROM nightly_history
  QUALIFY row_number() OVER (PARTITION BY ticker, date_numeric
    ORDER BY unix_timestamp DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, num_of_trans DESC NULLS LAST) = 1
) h WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = h.ticker AND b.date_numeric = h.date_numeric)"""

TRADE_VS_VENDOR_BARS = f"""WITH {ANSWER_CLASSES}, {ANSWER_BARS},
valid AS (SELECT DISTINCT trade_id, ticker, ts, price, size, venue, conditions, received_at FROM trades WHERE price > 0),
traded AS (
  SELECT v.ticker, CAST(timezone(coalesce(y.quote_zone, 'UTC'), ts) AS DATE) AS day, arg_min(price, row(ts, trade_id, price)) AS o,
    arg_max(price, row(ts, trade_id, price)) AS c, sum(size) AS v
  FROM valid v LEFT JOIN symbols y ON y.ticker = v.ticker GROUP BY ALL
)
SELECT coalesce(t.ticker, b.ticker) AS ticker, coalesce(t.day, b.day) AS day,
  t.o AS trade_open, b.o AS vendor_open, round(t.o - b.o, 6) AS open_diff,
  t.c AS trade_close, b.c AS vendor_close, round(t.c - b.c, 6) AS close_diff,
  t.v AS trade_volume, b.v AS vendor_volume, round(t.v - b.v, 6) AS volume_diff
FROM traded t FULL JOIN latest_answer_bars b ON t.ticker = b.ticker AND t.day = b.day"""

# Each version is made anew from all trades that had arrived by its date.
DAILY_BAR_VERSIONS = f"""
WITH valid AS (
  SELECT DISTINCT trade_id, ticker, ts, price, size, venue, conditions, received_at,
    {UTC_DAY.format(c='ts')} AS day, {UTC_DAY.format(c='received_at')} AS arrived
  FROM trades WHERE price > 0
), versions AS (SELECT DISTINCT ticker, day, arrived AS known_on FROM valid)
SELECT k.ticker, k.day, k.known_on, lead(k.known_on) OVER (PARTITION BY k.ticker, k.day ORDER BY k.known_on) AS replaced_on,
  arg_min(v.price, row(v.ts, v.trade_id, v.price)) AS open, max(v.price) AS high, min(v.price) AS low,
  arg_max(v.price, row(v.ts, v.trade_id, v.price)) AS close, count(*) AS trades, sum(v.size) AS volume
FROM versions k JOIN valid v ON v.ticker = k.ticker AND v.day = k.day AND v.arrived <= k.known_on
GROUP BY k.ticker, k.day, k.known_on"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL of its expected result."""
    return {
        "daily_bars": DAILY_BARS,
        "trade_bars_moving_average": TRADE_BARS_MOVING_AVERAGE,
        "quarantine_bad_trades": QUARANTINE_BAD_TRADES,
        "parse_bar_responses": PARSE_BAR_RESPONSES,
        "quarantine_bad_responses": QUARANTINE_BAD_RESPONSES,
        "normalize_response_bars": NORMALIZE_RESPONSE_BARS,
        "missing_ranges": MISSING_RANGES,
        "request_plan": REQUEST_PLAN,
        "refetch_plan": REFETCH_PLAN,
        "moving_average_from_responses": MOVING_AVERAGE_FROM_RESPONSES,
        "moving_average_pipeline": MOVING_AVERAGE_FROM_RESPONSES,
        "lstm_score": LSTM_SCORE,
        "decode_bar_messages": DECODE_BAR_MESSAGES,
        "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES,
        "first_message": FIRST_MESSAGE,
        "last_bar_per_day": LAST_BAR_PER_DAY,
        "crypto_moving_average": CRYPTO_MOVING_AVERAGE,
        "price_vs_average": PRICE_VS_AVERAGE,
        "load_history_table": LOAD_HISTORY_TABLE,
        "load_prediction_table": LOAD_PREDICTION_TABLE,
        "filter_bars": FILTER_BARS,
        "order_bars": ORDER_BARS,
        "latest_bar": LATEST_BAR_SQL,
        "dedupe_history_days": DEDUPE_HISTORY_DAYS,
        "history_day_conflicts": HISTORY_DAY_CONFLICTS,
        "cumulative_moving_average": CUMULATIVE_MOVING_AVERAGE,
        "latest_quote": LATEST_QUOTE,
        "conform_quotes": CONFORM_QUOTES,
        "attach_latest_open": ATTACH_LATEST_OPEN,
        "chronological_split": CHRONOLOGICAL_SPLIT,
        "split_shapes": SPLIT_SHAPES,
        "target_range": TARGET_RANGE,
        "feature_moments": FEATURE_MOMENTS,
        "standardize": STANDARDIZE,
        "minmax_normalize": MINMAX_NORMALIZE,
        "regression_error": REGRESSION_ERROR,
        "prepare_training_data": PREPARE_TRAINING_DATA,
        "forecast_inputs": FORECAST_INPUTS,
        "stock_history_etl": STOCK_HISTORY_ETL,
        "forecast_scaffold": FORECAST_SCAFFOLD,
        "overwrite_history_table": OVERWRITE_HISTORY_TABLE,
        "write_back_predictions": WRITE_BACK_PREDICTIONS,
        "history_gaps": HISTORY_GAPS,
        "score_stored_forecasts": SCORE_STORED_FORECASTS,
        "fetch_daily_bars": FETCH_DAILY_BARS,
        "fetch_latest_quote": FETCH_LATEST_QUOTE,
        "refresh_history": REFRESH_HISTORY,
        "trade_vs_vendor_bars": TRADE_VS_VENDOR_BARS,
        "daily_bar_versions": DAILY_BAR_VERSIONS,
        "stream_replay_bars": DECODE_BAR_MESSAGES,
        "stream_quarantine_messages": QUARANTINE_BAD_MESSAGES,
        "stream_last_bar_per_day": LAST_BAR_PER_DAY,
        "stream_moving_average": CRYPTO_MOVING_AVERAGE,
        "stream_trade_bars": DAILY_BARS,
    }
