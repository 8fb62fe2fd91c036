"""Clean documents line by line, then reject those that lose too much text.

Every line is judged on its own by three rules:

* punctuation - symbols such as ``#*$|<>`` or repeated end marks ("!!", "...") follow
  more than a third of its words
* navigation - links of a menu: words set apart by ``|``, ``>``, ``»`` or ``•``, or a
  line of at most four words with a menu label such as "Home" or "Log in"
* boilerplate - a copyright, cookie, script or sign-up notice, or a copy of an
  earlier line of the document

Failing lines are removed. A document is rejected if its failing lines hold more
than half of the characters in words, or if the whole text fails the basic limits:
fewer than 10 words, or over 20 percent of the words inside five-word windows that
occur twice or more in the text.

Everything is built from Spark's own functions. Words are runs of characters other
than ASCII white space. Null and empty texts have no words and are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LOST_PERCENT = 50
WINDOW = 5

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
#: A word that ends in symbols or in repeated end marks.
_MARKED = r"(?:[#*$%&<>=_~]{2,}|!{2,}|\?{2,}|\.{3,})(?=[\x20\x09-\x0D]|$)"
_LINK_BREAKS = r"[\x20\x09-\x0D](?:[|»•·]|>{1,2})(?=[\x20\x09-\x0D]|$)"
_MENU = r"(?i)\b(?:home|log ?in|sign ?(?:in|up)|menu|next|previous|read more|contact us|about us|share|search)\b"
_NOTICE = (
    r"(?i)all rights reserved|copyright\s+(?:©|\(c\)|\d{4})|©\s*\d{4}|(?:accept|use[sd]?)\s+(?:of\s+)?cookies"
    r"|enable\s+javascript|privacy policy|terms of (?:use|service)|subscribe to our|lorem ipsum"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once and use it many times inside a per-row expression."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def repeated_words(tokens: Column, size: int = WINDOW) -> Column:
    """Number of words inside windows of `size` words that occur at least twice."""

    def covered(windows: Column) -> Column:
        # Sorted by key, copies of a window are neighbours; sorted again by
        # position, each copy adds the words up to the next one.
        ordered = F.sort_array(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        copies = _let(
            ordered,
            lambda s: F.filter(
                F.transform(
                    s,
                    lambda x, i: F.when((x.key == F.get(s, i - 1).key) | (x.key == F.get(s, i + 1).key), x["at"]),
                ),
                lambda at: at.isNotNull(),
            ),
        )
        return _let(
            F.sort_array(copies),
            lambda p: F.aggregate(
                F.transform(p, lambda at, i: F.coalesce(F.least(F.get(p, i + 1) - at, F.lit(size)), F.lit(size))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))
        return F.when(F.size(w) < size, 0).otherwise(
            _let(windows, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(covered(k)))
        )

    return _let(tokens, count)


def failing_line(line: Column) -> Column:
    """Whether a line with words fails one of the rules that look at it alone."""
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    marked = F.regexp_count(line, F.lit(_MARKED)) + F.regexp_count(line, F.lit(_LINK_BREAKS))
    suspect = line.rlike(r"[#*$%&<>=_~|»•·]|!!|\?\?|\.\.\.")
    menu = line.rlike(_MENU) & (n_words <= 4) & ~line.rlike(r"[.!?。！？]\s*$")
    return (suspect & (marked * 3 > n_words)) | menu | line.rlike(_NOTICE)


def judge_lines(docs: DataFrame, text: str = "text", into: str = "lines") -> DataFrame:
    """Add a struct column with the counts, the verdict and the cleaned text of each document.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    lost_chars (word characters in failing lines), kept, text (without failing
    lines). An existing column named `into` is replaced; all others stay.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    def chars(s: Column) -> Column:
        return F.length(F.regexp_replace(s, _SPACE, ""))

    # Each step is a struct of its own, so no later field repeats an earlier one's work.
    def report(t: Column) -> Column:
        return _let(
            F.struct(words(t).alias("words"), F.filter(F.split(t, "\n"), _has_word).alias("lines")), counts_of(t)
        )

    def counts_of(t: Column) -> Callable[[Column], Column]:
        def counts(x: Column) -> Column:
            once = F.array_distinct(x.lines)
            good = F.filter(once, lambda line: ~failing_line(line))
            return F.struct(
                F.size(x.words).cast("long").alias("n_words"),
                F.length(F.array_join(x.words, "")).cast("long").alias("word_chars"),
                F.regexp_count(t, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
                (F.size(x.lines) - F.size(once)).cast("long").alias("n_dup_lines"),
                repeated_words(x.words).cast("long").alias("n_repeat_words"),
                F.array_join(good, "\n").alias("text"),
            )

        return counts

    def verdict(c: Column) -> Column:
        base = (c.n_words < MIN_WORDS) | (100 * c.n_repeat_words > MAX_REPEAT_PERCENT * c.n_words)
        lost = c.word_chars - chars(c.text)
        return F.struct(
            *(c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            base.alias("base_failed"),
            lost.alias("lost_chars"),
            (~base & (100 * lost <= MAX_LOST_PERCENT * c.word_chars)).alias("kept"),
            c.text.alias("text"),
        )

    return docs.withColumn(into, _let(_let(body, report), verdict))


def keep_clean(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents that pass, with the same columns and without failing lines.

    A text without failing lines stays as it is; one that loses lines loses its blank ones too.
    """
    name = "_line_verdict"
    while name in docs.columns:
        name += "_"
    verdict = F.col(name)
    cleaned = F.when(verdict.lost_chars > 0, verdict.text).otherwise(F.col(f"`{text}`"))
    judged = judge_lines(docs, text, into=name)
    # The verdict gives a text or none. A filter on it would be moved below the analysis and repeat it.
    texts = judged.select("*", F.explode_outer(F.when(verdict.kept, F.array(cleaned))).alias(f"{name}text"))
    return texts.where(F.col(f"{name}text").isNotNull()).withColumn(text, F.col(f"{name}text")).select(*(f"`{c}`" for c in docs.columns))
