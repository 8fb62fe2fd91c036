"""Remove passages that documents repeat from each other, by recompression.

A text starts as a sequence of symbols, one for each word. Each round first replaces
every run of equal symbols by one symbol, then every pair whose left symbol has a set
bit and whose right one has not. Names are hashes of what they stand for, and the bit
is taken from the name, so equal passages are compressed alike in every document, but
for a margin at both ends where the words around them matter.

Each symbol keeps track of the words that it depends on. If they all lie in a window of
50 words, the symbol arises wherever that window occurs. The window's landmark is such
a symbol of the highest round, the one with the smallest name. In a window inside one
long run no symbol is certain; it is its own landmark. Two documents that share a
window therefore share its landmark, and only landmarks are compared across the corpus.
Windows around a shared landmark are then verified by 128 bits of their own words.

A window counts as repeated if its word sequence also starts in a document with a
smaller id. All windows are judged on the input, not on what is left. Documents
with equal texts are reduced to the one with the smallest id first, so a large
group of copies costs no more than one of them.

Null texts have no words. Rows with a null id rank after all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.words import Words, join_kept, mix, range_keys, slices, split_words
from barsmith.runtime import ship_package, stored

WINDOW = 50
#: Rounds of compression. Symbols of later rounds depend on more words, so fewer of them fit
#: into a window, neighbouring windows share a landmark less often, and more are compared.
ROUNDS = 3
_LAST = (1 << 63) - 1


def run_names(names: np.ndarray, size: int) -> np.ndarray:
    """Name of the run of `size` words that starts at each word, from the words' own names."""
    of, length = names, 1
    while 2 * length <= size:
        of = mix(of[:-length] * np.uint64(3) + of[length:]) if len(of) > length else of[:0]
        length *= 2
    if length < size:
        rest = size - length
        of = mix(of[:-rest] * np.uint64(5) + of[rest:]) if len(of) > rest else of[:0]
    return of


@dataclass
class Symbols:
    """Compressed texts; symbol i depends on the words since[i] up to, not including, upto[i]."""

    name: np.ndarray
    row: np.ndarray
    since: np.ndarray
    upto: np.ndarray
    #: Index of each text's first word, and the number of words at the end.
    first: np.ndarray

    def merged(self, head: np.ndarray, name: np.ndarray, left: np.ndarray, right: np.ndarray) -> Symbols:
        """New symbols that begin at `head` and depend on the symbols left to right.

        Beyond either end of a text lies one word that no window holds.
        """
        row = self.row[head]
        before, after = np.maximum(left, 0), np.minimum(right, len(self.row) - 1)
        since = np.where((left >= 0) & (self.row[before] == row), self.since[before], self.first[row] - 1)
        upto = np.where((right == after) & (self.row[after] == row), self.upto[after], self.first[row + 1] + 1)
        return Symbols(name, row, since, upto, self.first)


def _join_runs(symbols: Symbols) -> Symbols:
    name, row = symbols.name, symbols.row
    head = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (row[1:] != row[:-1])))
    size = np.diff(np.append(head, len(name)))
    names = np.where(size > 1, mix(name[head] * np.uint64(3) + size.astype(np.uint64)), name[head])
    return symbols.merged(head, names, head - 1, head + size)


def _join_pairs(symbols: Symbols, bit: int) -> Symbols:
    name, row = symbols.name, symbols.row
    left = (name >> np.uint64(bit)) & np.uint64(1) == 1
    joined = np.append(left[:-1] & ~left[1:] & (row[:-1] == row[1:]), False)
    head = np.flatnonzero(~np.append(False, joined[:-1]))
    pair = joined[head]
    tail = head + pair
    names = np.where(pair, mix(name[head] * np.uint64(5) + name[tail]), name[head])
    # A symbol that stays alone does so because of its neighbour on the side where it could have joined.
    return symbols.merged(head, names, head - (~pair & ~left[head]), tail + (~pair & left[head]))


def recompress(keys: np.ndarray, first: np.ndarray, size: int, limit: int = ROUNDS) -> list[Symbols]:
    """Texts of `size` words or more after each round, while some symbol depends on no more words than that."""
    count = np.diff(first)
    row = np.repeat(np.arange(len(count)), count)
    at = np.flatnonzero(count[row] >= size)
    symbols, rounds = Symbols(keys[at], row[at], at, at + 1, first), []
    while len(at) and len(rounds) < limit:
        symbols = _join_pairs(_join_runs(symbols), len(rounds))
        if (symbols.upto - symbols.since).min() > size:
            break
        rounds.append(symbols)
    return rounds


def _least(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Index of the first smallest value in each range; no range is empty."""
    width, size = end - start, 1
    best, found = np.arange(len(values)), np.empty(len(start), np.int64)
    while True:
        now = (width >= size) & (width < 2 * size)
        a, b = best[start[now]], best[end[now] - size]
        found[now] = np.where(values[b] < values[a], b, a)
        if 2 * size > width.max(initial=0):
            return found
        a, b = best[:-size], best[size:]
        best = np.where(values[b] < values[a], b, a)
        size *= 2


def _window_starts(words: Words, size: int) -> np.ndarray:
    """Whether a window of one text starts at each word, as far as windows can start."""
    n = len(words.row) - size + 1
    return words.row[:n] == words.row[size - 1 :] if n > 0 else np.zeros(0, bool)


def landmarks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and name of the passage that each landmark depends on."""
    open_windows = np.flatnonzero(_window_starts(words, size))
    if not len(open_windows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    keys, found = words.keys(), []
    for symbols in reversed(recompress(keys, words.first, size)):
        start = np.searchsorted(symbols.since, open_windows)
        end = np.searchsorted(symbols.upto, open_windows + size, "right")
        certain = end > start
        mark = np.unique(_least(symbols.name, start[certain], end[certain]))
        found.append((symbols.since[mark], symbols.upto[mark]))
        open_windows = open_windows[~certain]
    found.append((open_windows, open_windows + size))
    names = np.concatenate([range_keys(keys, since, upto) for since, upto in found])
    since, upto = (np.concatenate(ends) for ends in zip(*found))
    order = np.argsort(since, kind="stable")
    return since[order], (upto - since)[order], names[order]


def _listed(at: np.ndarray, row: np.ndarray, rows: int, values: np.ndarray) -> pa.Array:
    """Values as one list for each text; `at` are word indices in rising order."""
    offsets = np.searchsorted(row[at], np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _struct(**fields: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _marks(size: int):
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                at, span, names = landmarks(words, size)
                inside = pa.array(at - words.first[words.row[at]], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(k) for k in ("rank", "text_key", "text_check")),
                        _listed(at, words.row, part.num_rows, inside),
                        _listed(at, words.row, part.num_rows, pa.array(span, pa.int32())),
                        _listed(at, words.row, part.num_rows, pa.array(names.view(np.int64))),
                    ],
                    ["rank", "text_key", "text_check", "at", "span", "name"],
                )

    return marks


def _windows(size: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                valid = _window_starts(words, size)
                marks = part.column("marks")
                at, span = (a.to_numpy() for a in marks.flatten().flatten())
                at = at + np.repeat(words.first[:-1], marks.value_lengths().to_numpy())
                near = np.zeros(len(words.row) + 1, np.int64)
                np.add.at(near, np.maximum(at + span - size, 0), 1)
                np.add.at(near, at + 1, -1)
                at = np.flatnonzero(valid & (np.cumsum(near)[: len(valid)] > 0))
                row = words.row[at]
                # Two independent keys of every word give two of every window.
                names = [run_names(range_keys(data, words.start, words.end), size) for data in (words.data, ~words.data)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(k).take(pa.array(row)) for k in ("rank", "text_key")),
                        pa.array(at - words.first[row], pa.int32()),
                        *(pa.array(n[at].view(np.int64)) for n in names),
                    ],
                    ["rank", "text_key", "at", "name", "check"],
                )

    return windows


def _shared(rows: DataFrame, *name: str) -> DataFrame:
    """Names found in at least two documents, with the smallest rank."""
    found = rows.groupBy(*name).agg(F.min("rank").alias("least"), F.max("rank").alias("most"))
    return found.where("least < most").select(*name, "least")


def repeated_windows(docs: DataFrame, marked: DataFrame, size: int = WINDOW) -> DataFrame:
    """Rows (rank, text_key, starts): word indices where repeated windows of a document start.

    `docs` has the columns rank, text_key, text; `marked` one row (rank, text_key,
    at, span, name) for each landmark of the documents to compare.
    """
    candidates = (
        marked.join(_shared(marked, "name"), "name").groupBy("rank", "text_key").agg(F.collect_list(F.struct("at", "span")).alias("marks"))
    )
    rows = docs.join(candidates, ["rank", "text_key"])
    found = stored(rows.mapInArrow(_windows(size), "rank long, text_key long, at int, name long, check long"), "windows")
    return (
        found.join(_shared(found, "name", "check"), ["name", "check"])
        .where("least < rank")
        .groupBy("rank", "text_key")
        .agg(F.collect_list("at").alias("starts"))
    )


_RESULT = T.StructType().add("n_words", "long").add("n_removed", "long").add("text", "string")


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "repeats", size: int = WINDOW
) -> DataFrame:
    """Add a struct column: n_words, n_removed and text, the words that stay, joined by one space.

    Words covered by a repeated window are removed. An existing column named
    `into` is replaced; all others stay.
    """
    ship_package(docs.sparkSession)
    body = F.col(f"`{text}`")
    keys = {
        "rank": F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(_LAST)),
        "text_key": F.xxhash64(body),
        "text_check": F.xxhash64(F.lit(size), body),
    }
    listed = docs.select(*(c.alias(k) for k, c in keys.items()), body.alias("text"))
    sketch = stored(
        listed.mapInArrow(
            _marks(size), "rank long, text_key long, text_check long, at array<int>, span array<int>, name array<long>"
        ),
        "landmarks",
    )
    owners = sketch.groupBy("text_key", "text_check").agg(F.min("rank").alias("rank"))
    marked = (
        sketch.where(F.size("at") > 0)
        .join(owners, ["text_key", "text_check", "rank"], "left_semi")
        .select("rank", "text_key", F.explode(F.arrays_zip("at", "span", "name")).alias("mark"))
        .select("rank", "text_key", "mark.*")
    )
    starts = repeated_windows(listed.select("rank", "text_key", "text"), marked, size)
    fates = stored(
        owners.join(starts, ["rank", "text_key"], "left").select(
            "text_key", "text_check", F.col("rank").alias("owner"), "starts"
        ),
        "fates",
    )

    @F.arrow_udf(_RESULT)
    def kept(texts: pa.Array, copies: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        batch = pa.RecordBatch.from_arrays([texts, copies, starts], ["text", "copy", "starts"])
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            count = np.diff(words.first)
            lists = part.column("starts")
            begin = lists.flatten().to_numpy() + np.repeat(words.first[:-1], lists.value_lengths().fill_null(0).to_numpy())
            cover = np.zeros(len(words.row) + 1, np.int64)
            np.add.at(cover, begin, 1)
            np.add.at(cover, begin + size, -1)
            whole = part.column("copy").to_numpy(zero_copy_only=False) & (count >= size)
            keep = (np.cumsum(cover[:-1]) == 0) & ~whole[words.row]
            left = np.bincount(words.row[keep], minlength=len(count))
            out.append(_struct(n_words=pa.array(count), n_removed=pa.array(count - left), text=join_kept(words, keep)))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))

    names = {k: f"_{k}" for k in ("text_key", "text_check", "owner", "starts")}
    while set(names.values()) & set(docs.columns):
        names = {k: f"_{v}" for k, v in names.items()}
    fates = fates.toDF(*names.values())
    keyed = docs.withColumns({names[k]: keys[k] for k in ("text_key", "text_check")})
    copy = F.coalesce(F.col(names["owner"]) < keys["rank"], F.lit(False))
    return (
        keyed.join(fates, [names["text_key"], names["text_check"]], "left")
        .withColumn(into, kept(body, copy, F.coalesce(F.when(~copy, F.col(names["starts"])), F.array().cast("array<int>"))))
        .drop(*names.values())
    )


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with repeated passages removed, in the same columns.

    Texts that lose nothing keep their white space. A text that loses all of its
    words becomes empty; no row is dropped.
    """
    into = "_repeats"
    while into in docs.columns:
        into += "_"
    return (
        remove_repeats(docs, doc_id, text, into)
        .withColumn(text, F.when(F.col(into).n_removed > 0, F.col(into).text).otherwise(F.col(f"`{text}`")))
        .select(*docs.columns)
    )
