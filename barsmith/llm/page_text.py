"""Main text of raw web pages.

A page is cut into blocks: runs of text that no block-level tag interrupts. Scripts,
styles, forms, navigation, side content, footers and elements whose class or id names
them as an advert, a notice, a menu or reader comments are left out.

What is left may still belong to the site's template. Every page is therefore compared
with its neighbours in the order of URL paths on the same host: their lines are aligned
by longest common subsequence, and what they share is the template. A neighbour with which
a page shares more than half of both texts is a copy and says nothing about it.

Where the markup declares no article, menus and notices look like any other block, and
every shared line goes. Where it does, an article stays or goes as a whole: teasers that a
site puts on all its pages are articles too, and go if the page has an article of its own.
An article with a line of its own keeps the lines that others have too.

Only line keys travel between machines for this comparison. A null page, or one without
text, gives an empty text. Rows may repeat; each gets its text. Pages without a host
have no neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.words import mix, range_keys, slices, utf8
from barsmith.runtime import ship_package, stored

#: Comments, elements whose content is no markup, declarations, and tags with their attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|iframe|noscript|xmp)\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*?)(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")

#: Elements that don't end a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that the start of another one ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Elements and roles that never hold the article.
ASIDE = frozenset("aside button datalist dialog footer form head menu nav object select svg template".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words that mark such an element when a class or id is, or ends or begins with, one of them.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr menu modal "
    "nav navbar navigation newsletter notice notices pager pagination popup promo promoted related respond share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: First words that say something about the layout, such as has-sidebar.
LAYOUT_WORDS = frozenset("has is no not with without".split())

BODY, MAIN, ARTICLE = 1, 2, 3


def _region(tag: str, attributes: str, around: int) -> int:
    """How surely an element's text is the article's, given the region around it; 0 if it isn't."""
    if not around or tag in ASIDE or tag == "header" and around < MAIN:
        return 0
    given = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    if given and tag not in ("html", "body"):
        if "hidden" in given or given.get("role", "").lower() in ASIDE_ROLES:
            return 0
        for name in f"{given.get('class', '')} {given.get('id', '')}".split():
            words = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()
            words = re.split(r"[^a-z]+", words.strip("-_0123456789"))
            if words[0] not in LAYOUT_WORDS and ASIDE_NAMES & {words[0], words[-1]}:
                return 0
            if words[-1] == "header" and around < MAIN:
                return 0
    if tag == "article" or given.get("itemprop", "").lower() == "articlebody":
        return ARTICLE
    if tag == "main" or given.get("role", "").lower() == "main":
        return max(around, MAIN)
    return around


def page_lines(html: str) -> list[tuple[int, str, int]]:
    """Every line of text outside menus and the like, with its region and the number of articles begun so far."""
    lines: list[tuple[int, str, int]] = []
    pieces: list[str] = []
    opened: list[tuple[str, int]] = []
    counts: Counter[str] = Counter()
    region, at, articles = BODY, 0, 0

    def end_line() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                lines.append((region, text, articles))
            pieces.clear()

    def close(tags: set[str] | frozenset[str]) -> None:
        nonlocal region
        while opened:
            tag, before = opened.pop()
            counts[tag] -= 1
            if before != region:
                end_line()
                region = before
            if tag in tags:
                return

    for found in _MARKUP.finditer(html):
        if region and found.start() > at:
            pieces.append(html[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            end_line()
        if found["end"]:
            # The end of an inline element ends no block that was opened within it.
            depth = len(opened) - 1
            while tag in INLINE and depth >= 0 and opened[depth][0] in INLINE - {tag}:
                depth -= 1
            if counts[tag] > 0 and (tag not in INLINE or opened[depth][0] == tag):
                close({tag})
            continue
        if counts["p"] > 0 and (tag in ENDS_PARAGRAPH or tag in ENDED_BY and opened[-1][0] == "p"):
            close({"p"})
        if tag in ENDED_BY and opened and opened[-1][0] in ENDED_BY[tag]:
            close(ENDED_BY[tag])
        if tag in VOID or found["attributes"].endswith("/") and tag not in ENDS_PARAGRAPH:
            continue
        inner = _region(tag, found["attributes"], region)
        opened.append((tag, region))
        counts[tag] += 1
        if inner != region:
            end_line()
            articles += inner == ARTICLE
            region = inner
    if region:
        pieces.append(html[at:])
    end_line()
    return lines


def common_lines(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a longest common subsequence in both sequences of line keys."""
    at_a, at_b = np.flatnonzero(np.isin(a, b)), np.flatnonzero(np.isin(b, a))
    x, y = a[at_a], b[at_b]
    short = min(len(x), len(y))
    differs = np.flatnonzero(x[:short] != y[:short])
    head = int(differs[0]) if len(differs) else short
    differs = np.flatnonzero(x[head:][::-1][: short - head] != y[head:][::-1][: short - head])
    tail = int(differs[0]) if len(differs) else short - head
    ends_a, ends_b = len(x) - tail, len(y) - tail
    # One bit per line of the second page; a zero bit marks a line where the common part grew.
    width = ends_b - head
    full = (1 << width) - 1
    where: dict[int, int] = {}
    for j, key in enumerate(y[head:ends_b].tolist()):
        where[key] = where.get(key, 0) | 1 << j
    rows, row = [full], full
    for key in x[head:ends_a].tolist():
        hits = row & where.get(key, 0)
        row = ((row + hits) | (row - hits)) & full
        rows.append(row)
    picked = []
    i, j = ends_a - head, width
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            picked.append((head + i, head + j))
    middle = np.array(picked[::-1], np.int64).reshape(-1, 2)
    ramp = np.arange(head), np.arange(tail)
    return (
        at_a[np.concatenate([ramp[0], middle[:, 0], ends_a + ramp[1]])],
        at_b[np.concatenate([ramp[0], middle[:, 1], ends_b + ramp[1]])],
    )


def template_lines(a: np.ndarray, sizes_a: np.ndarray, b: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the lines that two pages share, unless these are most of both."""
    in_a, in_b = common_lines(a, b)
    shared = int(sizes_a[in_a].sum())
    if 2 * shared > sizes_a.sum() and 2 * shared > sizes_b.sum():
        return in_a[:0], in_b[:0]
    return in_a, in_b


def _line_keys(lines: list[str]) -> np.ndarray:
    """A 64-bit key for each line, equal for equal lines on every machine."""
    data, offsets = utf8(pa.array(lines, pa.string()))
    return mix(range_keys(data, offsets[:-1], offsets[1:])).view(np.int64)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keep = ["page_id", "url"]
    for whole in batches:
        for batch in slices(whole, "html", times=8):
            texts, declared, articles, keys, sizes = [], [], [], [], []
            for html in batch.column("html").to_pylist():
                lines = page_lines(html or "")
                best = max((region for region, *_ in lines), default=ARTICLE)
                texts.append("\n".join(text for region, text, _ in lines if region == best))
                declared.append(best == ARTICLE)
                articles.append([article for region, _, article in lines if region == best == ARTICLE])
                # All lines count for neighbours; those of the best region are told apart by their size.
                keys.append(_line_keys([text for _, text, _ in lines]))
                sizes.append([len(text) if region == best else -len(text) for region, text, _ in lines])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), pa.array(texts, pa.string()), pa.array(declared, pa.bool_()),
                 pa.array(articles, pa.list_(pa.int32())), pa.array(keys, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32()))],
                [*keep, "text", "declared", "articles", "keys", "sizes"],
            )


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        columns = (batch.column(c).to_pylist() for c in ("row", "keys", "sizes", "next_row", "next_keys", "next_sizes"))
        for row, keys, sizes, next_row, next_keys, next_sizes in zip(*columns):
            sizes, next_sizes = np.array(sizes, np.int64), np.array(next_sizes, np.int64)
            pair = template_lines(np.array(keys, np.int64), abs(sizes), np.array(next_keys, np.int64), abs(next_sizes))
            for at, lines, size in ((row, pair[0], sizes), (next_row, pair[1], next_sizes)):
                # Positions among the lines that make up the page's text.
                own = np.cumsum(size > 0) - 1
                rows.append(at)
                found.append(own[lines[size[lines] > 0]])
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["row", "shared"])


def _in_order(pages: DataFrame) -> DataFrame:
    """Pages numbered from 0 without gaps by host, path and row, however many a host has."""
    order = ["host", "path", "row"]
    placed = stored(
        pages.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "page-order"
    )
    # The upper bits of a place name the part that was sorted on its own; the lower ones count its rows.
    placed = placed.withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    return placed.join(shift, "part").withColumn("place", F.col("place") - F.shiftleft("part", 33) + F.col("shift")).drop("part", "shift")


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: its id, url and main text, blocks in page order joined by line feeds."""
    ship_package(pages.sparkSession)
    given = pages.select(
        F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").cast("string").alias("html")
    )
    kinds = {f.name: f.dataType.simpleString() for f in given.schema.fields}
    parsed = given.mapInArrow(
        _parse, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, declared boolean, articles array<int>, keys array<bigint>, sizes array<int>"
    )
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)"
    lines = stored(
        parsed.withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "host": F.lower(F.regexp_extract("url", parts, 1)),
                "path": F.regexp_extract("url", parts, 2),
            }
        ),
        "page-lines",
    )
    ordered = _in_order(lines.select("row", "host", "path", "keys", "sizes").where("host <> ''"))
    following = ordered.select(
        (F.col("place") - 1).alias("place"), "host", *(F.col(c).alias(f"next_{c}") for c in ("row", "keys", "sizes"))
    )
    shared = ordered.join(following, ["place", "host"]).mapInArrow(_shared, "row bigint, shared array<bigint>")
    template = shared.where(F.size("shared") > 0).groupBy("row").agg(F.flatten(F.collect_list("shared")).alias("shared"))

    def of_its_own(_: Column, at: Column) -> Column:
        return ~F.array_contains("shared", at.cast("bigint"))

    own = F.when(F.col("declared"), F.array_distinct(F.filter("articles", of_its_own)))
    loses = ~F.col("declared") | F.size("own").between(1, F.size(F.array_distinct("articles")) - 1)
    # Written first, so that texts stay where they are if few pages lose anything.
    losing = stored(
        template.join(lines.select("row", "declared", "articles"), "row").withColumn("own", own).where(loses).select("row", "shared", "own"),
        "page-template",
    )
    texts = F.split("text", "\n")
    in_own_article = F.filter(texts, lambda _, at: F.array_contains("own", F.get("articles", at)))
    text = (
        F.when(F.col("shared").isNull(), F.col("text"))
        .when(F.col("declared"), F.array_join(in_own_article, "\n"))
        .otherwise(F.array_join(F.filter(texts, of_its_own), "\n"))
    )
    out = lines.select("row", "page_id", "url", "text", "declared", "articles").join(losing, "row", "left")
    out = out.select("page_id", "url", text.alias("text"))
    return out.select(F.col("page_id").alias(page_id), F.col("url").alias(url), "text")
