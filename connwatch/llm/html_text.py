"""Main text of web pages, by comparison with the nearest page of the site and a check by markup.

A page is cut into blocks of visible text.  Page differencing then finds the site's
frame: the page is compared with the nearest one by URL path on its host, their
blocks are aligned by longest common subsequence, and those that both share are
deleted.  Markup corrects this where it is plain: menus, headers, footers, sidebars,
notices, adverts, forms and comments go even if they are new on a page, and where a
page marks an article, that is the text, with any passage that the nearest page has too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connwatch.llm.rows import map_rows, written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)(?:[\s/](?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)?(?<=/)>"
    r"|<(script|style|title|template|noscript|iframe|textarea|select|svg|math|object)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rp rt "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that may be left open and hold no other part of the page.
LEAVES = frozenset("p li dt dd tr td th thead tbody tfoot caption h1 h2 h3 h4 h5 h6 option".split())
ARTICLE = frozenset(["article", "main"])
FRAME = frozenset("nav footer aside form menu dialog button head".split())
#: Words in the class, id or role of an element that is not part of the article.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related "
    "replies respond search share sharing sidebar social sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in such a name, as in "ad-box"; any other word is the article's own.
PLACE_WORDS = frozenset(
    "area bar block bottom box button buttons col column container content group header inner item items left link "
    "links list module outer panel post posts right section signup slot sticky text title top unit wrap wrapper".split()
)
#: Blocks that, left open, go on until a block of such a kind begins beside them.
CELLS = frozenset("li dt dd tr td th thead tbody tfoot".split())
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
WORD = re.compile(r"[a-z]+")

OUTLINE = "host string, path string, content binary, keys array<long>"
PARSED = "page_id long, url string, host string, content binary, keys array<long>, marked boolean, texts array<string>"
SCHEMA = "page_id long, url string, text string, n_chars long, n_shared long"


def framed(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element belongs to the page's frame rather than to an article."""
    if name in FRAME or (name == "header" and not in_article):
        return True
    if name in ARTICLE and not in_article or name in ("body", "html") or "=" not in attributes:
        return False
    names = (set(WORD.findall(x)) for value in NAMED.findall(attributes) for x in value.lower().split())
    return any(words & FRAME_WORDS and words <= FRAME_WORDS | PLACE_WORDS for words in names)


def blocks(html: str) -> Iterator[tuple[str, bool | None]]:
    """The blocks of visible text, and whether each lies in an article; None for those that markup puts in the frame."""
    opened: list[tuple[str, bool, bool]] = []  # name, in the frame, in an article
    text: list[str] = []
    frame = article = False
    aside, depth = "", 0  # a cell or line in the frame, and how many elements were open around it
    at = 0
    for token in chain(TOKEN.finditer(html), [None]):
        text.append(html[at : token.start() if token else len(html)])
        at = token.end() if token else at
        name = token and (token[3] or "").lower()
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        if token and not name:
            continue
        if block := " ".join(unescape("".join(text)).split()):
            yield block, None if frame or aside else article
        text.clear()
        if aside not in CELLS or (len(opened) == depth and name in CELLS):
            aside = ""
        if not aside and name in LEAVES and not token[2] and framed(name, token[4], True):
            aside, depth = name, len(opened)
        if not name or name in VOID or name in LEAVES:
            continue
        if not token[2]:
            frame = frame or framed(name, token[4], article)
            article = article or name in ARTICLE
            opened.append((name, frame, article))
        elif any(x[0] == name for x in opened):
            while opened.pop()[0] != name:
                pass
            _, frame, article = opened[-1] if opened else ("", False, False)
            if len(opened) < depth:
                aside = ""


def shared(ours: list, theirs: list) -> set[int]:
    """The places in ``ours`` of a longest common subsequence with ``theirs``.

    The n-th repeat of a text is aligned with the n-th one, which leaves a
    longest rising sequence of places to find.
    """
    def numbered(texts):
        seen = Counter()
        for text in texts:
            seen[text] += 1
            yield text, seen[text]

    places = {x: i for i, x in enumerate(numbered(theirs))}
    ends: list[int] = []  # the lowest place that ends a common subsequence of each length
    last: list[int] = []
    before: dict[int, int | None] = {}
    for i, x in enumerate(numbered(ours)):
        if (place := places.get(x)) is not None:
            k = bisect_left(ends, place)
            before[i] = last[k - 1] if k else None
            ends[k : k + 1], last[k : k + 1] = [place], [i]
    found, i = set(), last[-1] if last else None
    while i is not None:
        found.add(i)
        i = before[i]
    return found


def parse(html: str | None) -> tuple[bytes, list[int], bool, list[str]]:
    """A digest of the text that may be an article's, a key for each block, whether an article is marked, and the
    blocks' texts, empty for those that markup rules out."""
    found = list(blocks(html or ""))
    marked = any(article for _, article in found)
    texts = [text if article or (article is False and not marked) else "" for text, article in found]
    keys = [int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True) for text, _ in found]
    return blake2b("\n".join(filter(None, texts)).encode(), digest_size=16).digest(), keys, marked, texts


def agreeing(path: str, other: str | None) -> int:
    """How many characters two paths have in common from the start; -1 without another."""
    if other is None:
        return -1
    return next((i for i, (a, b) in enumerate(zip(path, other)) if a != b), min(len(path), len(other)))


def nearest_pages(pages: DataFrame) -> DataFrame:
    """``host``, ``content`` and ``other``: for each different page, the nearest different one of its host.

    In order of path, the nearest page is a neighbour.  The pages are put in order
    over all tasks, and those at the edge of a task meet the last or first page of
    the next task that has any.  So the result doesn't depend on how many there are.
    """
    different = pages.groupBy("host", "content").agg(F.min("path").alias("path"))
    order = ["host", "path", "content"]
    placed = written(
        different.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "page-order")
    page = F.struct(*order)
    within, edges = Window.partitionBy("part").orderBy("at"), Window.orderBy("part")
    ends = placed.groupBy("part").agg(F.min_by(page, "at").alias("first"), F.max_by(page, "at").alias("last"))
    # One row for each task.
    ends = ends.select("part", F.lag("last").over(edges).alias("last"), F.lead("first").over(edges).alias("first"))
    beside = placed.select("*", F.lag(page).over(within).alias("before"), F.lead(page).over(within).alias("after")).join(
        F.broadcast(ends), "part")
    neighbours = [F.coalesce("before", "last").alias("before"), F.coalesce("after", "first").alias("after")]
    own = beside.select(*order, *neighbours).select(*order, *(
        F.when(F.col(x).host == F.col("host"), F.col(x)[y]).alias(f"{x}_{y}") for x in ("before", "after") for y in ("path", "content")))

    def nearest(host, path, content, before_path, before, after_path, after):
        return host, content, before if agreeing(path, before_path) >= agreeing(path, after_path) else after

    return map_rows(own, lambda: nearest, "host string, content binary, other binary")


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, its length, and how many blocks the nearest page shares.

    Reads ``page_id``, ``url`` and ``html``; further columns are ignored.  Every page is
    compared with the nearest one of its host that has another text, wherever that lies,
    and loses the blocks that both share, except for those of an article that it marks;
    without such a page it keeps them.  A null or empty page gives an empty text; a null
    address is a host of its own; repeated rows each give a row, and copies of a page the
    same text; an empty table gives an empty result.
    """
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host, path = F.lower(F.regexp_extract(url, address, 1)).alias("host"), F.regexp_extract(url, address, 2).alias("path")

    def outline(html, host, path):
        return host, path, *parse(html)[:2]

    def parsed(page_id, url, html, host):
        return page_id, url, host, *parse(html)

    # Pages are compared by their blocks' keys.  Parsing twice costs less than keeping all texts in between.
    outlines = written(map_rows(pages.select("html", host, path), lambda: outline, OUTLINE), "page-outlines")
    theirs = outlines.groupBy("host", F.col("content").alias("other")).agg(F.min("keys").alias("theirs"))
    nearest = nearest_pages(outlines).join(theirs, ["host", "other"]).select("host", "content", "theirs")
    compared = (
        map_rows(pages.select("page_id", "url", "html", host), lambda: parsed, PARSED)
        .join(nearest, ["host", "content"], "left").select("page_id", "url", "keys", "marked", "texts", "theirs")
    )

    def differing(page_id, url, keys, marked, texts, theirs):
        frame = shared(keys, theirs or [])
        text = "\n\n".join(x for i, x in enumerate(texts) if x and (marked or i not in frame))
        return page_id, url, text, len(text), len(frame)

    return map_rows(compared, lambda: differing, SCHEMA)
