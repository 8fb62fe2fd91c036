"""Encoding and decoding against the tokenizer on whole texts."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barsmith.llm.lexicon import Lexicon, _counted, compile_lexicon, encode_and_decode, frequent_words, minimal_automaton

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_endings_are_shared():
    words = sorted(a + b for a in (b"walk", b"talk", b"jump") for b in (b"", b"ed", b"ing"))
    keys, _, _, final = minimal_automaton(words)
    # j-u-m-p, t and w before one a-l-k, then e-d and i-n-g once for all stems.
    assert len(keys) == 4 + 2 + 3 + 2 + 3 and final.sum() == 2


def looked_up(lexicon, words):
    """Ids of each word by the automaton alone, or None."""
    length = np.array([len(w.encode()) for w in words])
    numbers = lexicon.numbers(np.frombuffer("".join(words).encode(), np.uint8), np.cumsum(length) - length, length)
    return [lexicon.ids[lexicon.offsets[n] : lexicon.offsets[n + 1]].tolist() if n >= 0 else None for n in numbers]


def test_numbers(tmp_path):
    listed = ["the", "house", "water", "unwaterhousely", "Straßenbahn", "日本語", "it's", "3.14"]
    compile_lexicon(listed, FILE, str(tmp_path / "words.npy"))
    model = Tokenizer.from_file(FILE)
    found = looked_up(Lexicon(str(tmp_path / "words.npy")), [*listed, "qqqqzzz", "", "hous", "t", "houses"])
    assert found == [model.encode(w).ids for w in listed] + [None] * 5
    assert len(found[3]) > 1 and len(found[5]) > 1
    compile_lexicon([], FILE, str(tmp_path / "none.npy"))
    assert looked_up(Lexicon(str(tmp_path / "none.npy")), ["the", ""]) == [None, None]


def test_frequent_words_are_counted_over_all_texts(spark):
    texts = ["ünï " * 9 + "rare", "\n The the", None, "", "the  ünï\tThe", "x" * 65 + " " + "x" * 65]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    assert sorted(frequent_words(docs)) == ["The", "the", "ünï"]
    assert frequent_words(docs, limit=2) == ["ünï"]
    assert frequent_words(docs.limit(0)) == []


def test_counting_takes_little_memory_beside_the_texts():
    batch = pa.record_batch({"text": ["several ordinary words  " * 4000] * 160})
    tracemalloc.start()
    counts = [n for part in _counted(iter([batch])) for n in part.column("n").to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(counts) == 3 * 4000 * 160 and peak < 5 * batch.nbytes, peak / batch.nbytes


def test_very_long_and_repeated_texts(spark):
    rng = random.Random(5)
    long = " ".join("".join(rng.choices("aeiouß日", k=rng.randrange(1, 9))) for _ in range(150_000))
    docs = spark.createDataFrame([(None, long), (1, long), (1, "a" * 3000), (1, "a" * 3000)], "doc_id long, text string")
    model = Tokenizer.from_file(FILE)
    rows = encode_and_decode(docs, FILE).collect()
    assert len(rows) == 4 and all(r.tokens.ids == model.encode(r.text, add_special_tokens=False).ids for r in rows)


def test_texts_encode_and_decode_as_whole_texts_do(spark):
    rng = random.Random(9)
    parts = [" ", " ", "  \n", "The", "house", "it's", "Ünseen", "é", "qzxv", "12", "a.b", "<|endoftext|>", "  ", " ", "İ", "日本"]
    texts = [None, "", "  "] + ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    model = Tokenizer.from_file(FILE)
    for r in encode_and_decode(docs, FILE).collect():
        ids = model.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.tokens.ids == ids, repr(texts[r.doc_id])
        assert r.tokens.decoded == model.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(docs.limit(0), FILE).count() == 0
