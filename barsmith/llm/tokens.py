"""Token ids of whole text columns with a tokenizer file of the `tokenizers` library.

A byte-level file whose ids follow the order of its merges is run by `tiktoken`,
which gives the same ids several times faster. For other files, texts are cut where a
word ends and white space begins. Neither kind of tokenizer here ever joins text across
such a cut, so ids of the pieces are the ids of the text. Equal pieces are encoded once
and remembered, which saves most of the work.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barsmith.llm.words import SPACE, range_keys, slices, utf8

#: Pieces remembered in one Python worker; beyond that it starts afresh.
REMEMBERED = 600_000

#: How byte-level files split a text; possessive, so that long runs need no stack.
BYTE_LEVEL_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def share_file(spark: SparkSession, path: str) -> str:
    """Copy a file of the driver to every executor; returns the name to read it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=2)
def tokenizer(name: str) -> Tokenizer:
    """The tokenizer in a shared file."""
    loaded = Tokenizer.from_file(SparkFiles.get(name))
    loaded.no_padding()
    loaded.no_truncation()
    return loaded


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for 256 and up.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoding(file: str) -> tiktoken.Encoding | None:
    """The file's tokenizer as a `tiktoken` encoding, or None if that could give other ids."""
    with open(file, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not spec["normalizer"]
        and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    if not plain:
        return None
    added = {t["content"]: t for t in spec["added_tokens"]}
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added.values()):
        return None
    vocab = model["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != list(range(256, 256 + len(merged))):
        return None
    alphabet = _byte_alphabet()
    ranks = {bytes(alphabet[c] for c in word): i for word, i in vocab.items() if word not in added}
    return tiktoken.Encoding(
        os.path.basename(file),
        pat_str=BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={word: t["id"] for word, t in added.items()},
    )


@lru_cache(maxsize=2)
def _shared_encoding(name: str) -> tiktoken.Encoding | None:
    return byte_level_encoding(SparkFiles.get(name))


def encode_whole(texts: pa.Array, name: str, encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and each text's position in them, by a byte-level encoding."""
    found = []
    for text in texts.to_pylist():
        try:
            found.append(encoding.encode_to_numpy(text or "", allowed_special="all"))
        except ValueError:  # white space too long for the pattern's stack
            found.extend(encode_pieces(name, [text]))
    offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found], dtype=np.int64)])
    return np.concatenate(found).astype(np.int32), offsets


def encode_pieces(name: str, pieces: list[str]) -> list[np.ndarray]:
    found = tokenizer(name).encode_batch_fast(pieces, add_special_tokens=False)
    return [np.array(e.ids, np.int32) for e in found]


def take_runs(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """values[offsets[i]:offsets[i + 1]] for each i of index, joined, and where each run ends up."""
    sizes = np.diff(offsets)[index]
    at = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(at[-1]) + np.repeat(offsets[:-1][index] - at[:-1], sizes)], at


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, first and last position of each piece, and each text's first piece.

    No cut follows a character that some pattern may count as white space although
    it isn't ASCII; such a piece is only longer.
    """
    data, offsets = utf8(texts)
    space = SPACE[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~space[:-1] & ~((data[:-1] >= 0x1C) & (data[:-1] <= 0x1F))
    cut[2:] &= ~np.isin(data[:-2], (0xC2, 0x80, 0x81, 0x9A))
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(cut)
    return data, start, np.append(start[1:], len(data)), np.searchsorted(start, offsets)


_memory: dict[str, dict[int, bytes]] = {}


def remembered(name: str, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pieces data[start:end] with distinct keys, joined, and each piece's position in them."""
    known = _memory.setdefault(name, {})
    if len(known) > REMEMBERED:
        known.clear()
    wanted = keys.tolist()
    new = [i for i, key in enumerate(wanted) if key not in known]
    if new:
        words = [data[start[i] : end[i]].tobytes().decode("utf-8", "replace") for i in new]
        for i, ids in zip(new, encode_pieces(name, words)):
            known[wanted[i]] = ids.tobytes()
    runs = [known[key] for key in wanted]
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, runs), np.int64, len(runs)) // 4)])
    return np.frombuffer(b"".join(runs), np.int32), offsets


def encode(texts: pa.Array, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and each text's position in them."""
    data, start, end, first = pieces(texts)
    keys, at, index = np.unique(range_keys(data, start, end), return_index=True, return_inverse=True)
    ids, ends = take_runs(*remembered(name, keys, data, start[at], end[at]), index)
    return ids, ends[first]


def encoded_slices(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with a column `text`, a few at a time, with their ids and each row's position in them."""
    encoding = _shared_encoding(name)
    for batch in batches:
        for part in slices(batch, "text"):
            texts = part.column("text")
            yield part, *(encode_whole(texts, name, encoding) if encoding else encode(texts, name))
