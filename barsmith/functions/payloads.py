"""JSON payloads of the bar vendor and the bar topic, as column expressions.

A bar is usable when it is a JSON object holding numbers ``o, h, l, c`` and an
integer ``t``; ``n`` and ``v`` may be missing. ``NaN`` counts as a number and
is read as null. Unknown fields are ignored. Parsing always uses the declared
schema in ``barsmith.schemas`` and never fails the job: the classifiers in
``barsmith.sources.responses`` and ``barsmith.sources.topic`` build on these
expressions to say why a payload cannot be used instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from barsmith.functions.time import epoch_ms_to_day
from barsmith.schemas import RAW_BARS, RESPONSE_ENVELOPE

#: A number field given as text, which the parser would take for the number it names.
_QUOTED_NUMBER = r'("[ohlcnv]"\s*:\s*)"[+-]?(NaN|INF|Infinity)"'


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def parse_one(text: Column, kind: DataType, empty: str) -> Column:
    """The text as a value of this type; null unless it is one JSON value and nothing else.

    The parser ignores what follows the first value, and takes a bare object for an
    array. So the text is parsed as the first element of an array that ends in a
    second, ``empty`` one: text after the value breaks the array or lengthens it.
    """
    listed = F.concat(F.lit("["), text, F.lit(f",{empty}]"))
    parsed = F.from_json(listed, ArrayType(kind), {"allowSingleQuotes": "false"})
    # The lambda names the parsed array, so that it is made once and used twice.
    return F.transform(F.array(parsed), lambda both: F.when(F.size(both) == 2, both[0]))[0]


def _unquoted(text: Column) -> Column:
    return F.regexp_replace(text, _QUOTED_NUMBER, '$1"?"')


def parse_bars(text: Column) -> Column:
    """Parse a JSON array of bars with the declared bar schema."""
    return parse_one(_unquoted(text), RAW_BARS, "[]")


def is_json_array(text: Column) -> Column:
    return parse_one(text, ArrayType(StringType()), "[]").isNotNull()


def is_json_object(text: Column) -> Column:
    return parse_one(text, MapType(StringType(), StringType()), "{}").isNotNull()


def bars_complete(bars: Column, null_prices: bool = False) -> Column:
    """True when every element carries an integer t and, unless null_prices, o, h, l and c."""
    needed = ["t"] if null_prices else ["o", "h", "l", "c", "t"]

    def complete(bar: Column) -> Column:
        found = bar.isNotNull()
        for name in needed:
            found &= bar[name].isNotNull()
        return found

    return bars.isNotNull() & F.forall(bars, complete)


def whole_count(x: Column) -> Column:
    """A double that holds a whole number, as a long; otherwise null."""
    return F.when(~F.isnan(x) & (x == F.floor(x)), x.cast("long"))


def bar_fields(bar: Column) -> list[Column]:
    """The typed columns of one parsed bar: o, h, l, c, n, v, t, day."""
    return [
        nan_to_null(bar["o"]).alias("o"),
        nan_to_null(bar["h"]).alias("h"),
        nan_to_null(bar["l"]).alias("l"),
        nan_to_null(bar["c"]).alias("c"),
        whole_count(bar["n"]).alias("n"),
        nan_to_null(bar["v"]).alias("v"),
        bar["t"].alias("t"),
        epoch_ms_to_day(bar["t"]).alias("day"),
    ]


def usable_bars(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per bar of the rows whose ``reason`` is null: the keys, pos and the bar's columns.

    The reason decides what is exploded, not which rows are read: a filter on it would be
    moved below the parse and parse every payload again.
    """
    bars = F.when(F.col("reason").isNull(), F.col("_bars"))
    exploded = classified.select(*keys, F.posexplode_outer(bars).alias("pos", "_bar")).where("pos IS NOT NULL")
    return exploded.select(*keys, F.col("pos").cast("int").alias("pos"), *bar_fields(F.col("_bar")))


# --- REST responses -------------------------------------------------------


def response_envelope(body: Column) -> Column:
    """The body as an object with its bars; null when it isn't one JSON object."""
    return parse_one(_unquoted(body), RESPONSE_ENVELOPE, "{}")


# --- topic messages --------------------------------------------------------


def message_text(value: Column) -> Column:
    """The message value as UTF-8 text, null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


# --- encoding --------------------------------------------------------------


def encode_bars(bars: Column) -> Column:
    """A JSON array of bars {o, h, l, c, n, v, t}, nulls written as null."""
    return F.to_json(bars, {"ignoreNullFields": "false"})
