"""Encode and decode texts through a minimal automaton of the corpus's frequent words.

Spark counts the words of all texts. The most frequent ones, of any script and of any
number of tokens, are compiled into the smallest acyclic automaton: words share their
beginnings and, once equal states are merged, their endings too. Each edge carries the
number of words that sort before it, so a walk yields the word's number, and with it the
word's ids. The automaton is one flat array of integers in a file that every executor
maps into memory; looking up many words is one walk for all of them.

Words outside the automaton are merged exactly by the tokenizer itself, so its size
changes the time that a job takes and never the result.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from barsmith.llm.tokens import pieces, remembered, share_file, take_runs, tokenizer
from barsmith.llm.words import SPACE, range_keys, slices
from barsmith.runtime import ship_package, stored

#: Words in the automaton at most, and UTF-8 bytes of one of them.
LEXICON_WORDS = 100_000
WORD_BYTES = 64
#: Counts are grouped by powers of two, this many groups to each, to find how frequent a word must be.
_STEPS = 8
#: Slices of text counted together; a task then takes a few dozen megabytes beside its rows.
_COUNTED = 2


def word_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As `pieces`, without the white space in front of each word; a piece of white space alone is empty."""
    data, start, end, first = pieces(texts)
    opens = ~SPACE[data]
    opens[1:] &= ~opens[:-1]
    opens[start] = ~SPACE[data[start]]
    word = np.append(np.flatnonzero(opens), len(data))
    return data, np.minimum(word[np.searchsorted(word, start)], end), end, first


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _COUNTED):
            data, start, end, _ = word_pieces(part.column("text"))
            short = (end > start) & (end - start <= WORD_BYTES)
            start, end = start[short], end[short]
            _, at, n = np.unique(range_keys(data, start, end), return_index=True, return_counts=True)
            size = end[at] - start[at]
            offsets = np.concatenate([[0], np.cumsum(size)])
            letters = data[np.arange(offsets[-1]) + np.repeat(start[at] - offsets[:-1], size)]
            words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])


def frequent_words(docs: DataFrame, text: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The words that occur most often in all texts, twice at least.

    Words of about equal counts are taken together or not at all, so there may be
    fewer than `limit`, never more.
    """
    counts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(_counted, "word string, n long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    counts = stored(counts.select("word", F.floor(F.log2("n") * _STEPS).cast("int").alias("step")), "word-counts")
    room, least = limit, None
    for step, size in sorted(map(tuple, counts.groupBy("step").count().collect()), reverse=True):
        room -= size
        if room < 0:
            break
        least = step
    return [] if least is None else [r.word for r in counts.where(F.col("step") >= least).select("word").collect()]


def minimal_automaton(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Edges and states of the smallest automaton of sorted, distinct words; state 0 is the start.

    Returns each edge's key (state * 256 + byte, rising), its target and the number
    of words before it among those of its state, and whether each state ends a word.
    """
    states: dict[tuple, int] = {}
    size: list[int] = []

    def finished(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in states:
            states[key] = len(states)
            size.append(node[0] + sum(size[to] for _, to in node[1]))
        return states[key]

    def close(path: list, depth: int, last: bytes) -> None:
        while len(path) > depth + 1:
            done = finished(path.pop())
            path[-1][1].append((last[len(path) - 1], done))

    path, last = [[False, []]], b""
    for word in words:
        shared = len(os.path.commonprefix([word, last]))
        close(path, shared, last)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    close(path, 0, last)
    start = finished(path[0])
    order = {start: 0} | {s: s + 1 for s in range(start)}
    edges, final = [], np.zeros(len(states), np.int32)
    for (ends, out), state in states.items():
        before = int(ends)
        final[order[state]] = ends
        for byte, to in out:
            edges.append((order[state] * 256 + byte, order[to], before))
            before += size[to]
    table = np.array(sorted(edges), np.int32).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2], final


def compile_lexicon(words: list[str], tokenizer_file: str, target: str) -> None:
    """Write the automaton and the ids of its words as one array of 32-bit integers.

    Words whose ids depend on white space before them are left out.
    """
    model = Tokenizer.from_file(tokenizer_file)
    model.no_padding()
    model.no_truncation()
    words = sorted(set(words), key=str.encode)
    plain, spaced = (model.encode_batch_fast([before + w for w in words], add_special_tokens=False) for before in ("", " "))
    listed = [(w.encode(), a.ids) for w, a, b in zip(words, plain, spaced) if a.ids == b.ids]
    offsets = np.concatenate([[0], np.cumsum([len(ids) for _, ids in listed])])
    parts = [*minimal_automaton([w for w, _ in listed]), offsets, np.array([i for _, ids in listed for i in ids])]
    np.save(target, np.concatenate([[len(p) for p in parts], *parts]).astype(np.int32))


class Lexicon:
    """Word lookup in a compiled file that is mapped into memory, not read."""

    def __init__(self, path: str):
        flat = np.load(path, mmap_mode="r")
        at = np.concatenate([[6], 6 + np.cumsum(flat[:6])])
        self.keys, self.to, self.before, self.final, self.offsets, self.ids = (flat[a:b] for a, b in zip(at[:-1], at[1:]))

    def numbers(self, data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Number of each word, or -1; a word is the `length` bytes of data from `first` on."""
        state, number = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        live = np.flatnonzero(length > 0) if len(self.keys) else np.zeros(0, np.int64)
        number[length == 0] = -1
        for step in range(int(length.max(initial=0))):
            live = live[length[live] > step]
            if not len(live):
                break
            key = state[live] * 256 + data[first[live] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[edge] == key
            number[live[~found]] = -1
            live, edge = live[found], edge[found]
            number[live] += self.before[edge]
            state[live] = self.to[edge]
        number[(number >= 0) & (self.final[state] == 0)] = -1
        return number


@lru_cache(maxsize=2)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


@lru_cache(maxsize=2)
def _spelled(name: str) -> tuple[np.ndarray, np.ndarray]:
    """Every token's bytes followed by a space, joined, and each id's position in them."""
    model = tokenizer(name)
    tokens = [f"{model.id_to_token(i) or ''} ".encode() for i in range(model.get_vocab_size())]
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])


def encode(texts: pa.Array, name: str, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and each text's position in them."""
    data, start, end, first = word_pieces(texts)
    keys, at, index = np.unique(range_keys(data, start, end), return_index=True, return_inverse=True)
    start, end = start[at], end[at]
    number = lexicon.numbers(data, start, end - start)
    other = number < 0
    merged, ends = remembered(name, keys[other], data, start[other], end[other])
    number[other] = len(lexicon.offsets) - 1 + np.arange(other.sum())
    offsets = np.concatenate([lexicon.offsets, len(lexicon.ids) + ends[1:]])
    ids, ends = take_runs(np.concatenate([lexicon.ids, merged]), offsets, number[index])
    return ids, ends[first]


def decode(ids: np.ndarray, offsets: np.ndarray, name: str) -> pa.Array:
    """Each text's tokens, joined by one space, as the tokenizer decodes without a decoder of its own."""
    spelled, at = _spelled(name)
    data, ends = take_runs(spelled, at, ids)
    where = ends[offsets]
    keep = np.ones(len(data), bool)
    keep[where[1:][np.diff(where) > 0] - 1] = False
    lengths = np.diff(where) - (np.diff(where) > 0)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.py_buffer(data[keep])
    )


_RESULT = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("decoded", "string")


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add a struct column with the ids of each text and the text decoded from them.

    A null text counts as empty: no ids and an empty text. An existing column named
    `into` is replaced; all others stay. Repeated rows are each encoded. Texts are read
    twice: to count words, then to encode. The tokenizer must lower-case, drop white
    space and mark word ends, and have no decoder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    target = f"{tempfile.mkdtemp(prefix='barsmith-lexicon-')}/lexicon-{uuid.uuid4().hex[:12]}.npy"
    compile_lexicon(frequent_words(docs, text), tokenizer_file, target)
    name, lexicon = share_file(spark, tokenizer_file), share_file(spark, target)

    @F.arrow_udf(_RESULT)
    def tokens(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            ids, offsets = encode(part.column("text"), name, _lexicon(lexicon))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            out.append(pa.StructArray.from_arrays([lists, decode(ids, offsets, name)], ["ids", "decoded"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))

    return docs.withColumn(into, tokens(F.col(f"`{text}`")))
