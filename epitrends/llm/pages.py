"""Main text of web pages, by markup and by comparison with the nearest page of the host.

A page is read as blocks of text.  Blocks inside menus, footers, sidebars,
forms, adverts, notices and comments are left out, and where a page marks its
article only that is taken.  A class or id counts as template inside an article
only if one of its words is nothing but a template name ("comments"); one that
merely contains such a name ("share-price", "share-buttons") leaves the matter
open.  What markup leaves open is settled by page differencing: pages of a host are sorted by URL path, each is aligned with its
neighbours by their longest common subsequence of lines, and lines that both
have are template text.  Copies of a page can't tell its template from its
text: equal pages count as one, and where one page holds all lines of its
neighbour, the neighbour on the other side decides.  Other lines inside a marked
article are never dropped for being shared: two pages may quote or repeat one text.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrends.llm.batches import map_rows, same_document, stored

# A head is skipped up to its end tag; where that is left out, its elements are skipped one by one.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)"
                   r"|<head\b(?:[^<]|<(?!/head\b|body\b))*+</head\s*>"
                   r"|<(script|style|noscript|template|iframe|svg|select|textarea|title)\b.*?(?:</\1\s*>|\Z)"
                   r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S | re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
          "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
TEMPLATE = {"aside", "button", "dialog", "footer", "form", "menu", "nav"}
ARTICLE = {"article", "main"}
# These hold the article; their classes name the layout of the page ("has-sidebar").
LAYOUT = {"html", "head", "body", "main", "article"}
# Words in class, id and role that mark everything but the article, unless they say what a wrapper has or lacks.
NAMES = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disclaimer|footer"
         r"|masthead|menu|modal|nav(?:bar|igation)?|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing"
         r"|sidebar|social|sponsor\w*|subscribe|toolbar|widget)")
TEMPLATE_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?<!\bhas-)(?<!\bno-)(?<!\bwith-)"""
                            + NAMES + "(?![a-z])", re.I)
ONLY_A_NAME = re.compile(r"""(?:class|id|role)\s*=\s*(?:["'](?:[^"'>]*\s)?)?""" + NAMES + r"""(?=["'\s>]|\Z)""", re.I)
BROADCAST_PAGES = 50_000
OPEN, MARKED_ARTICLE, MARKED_TEMPLATE, DOUBTFUL = 0, 1, 2, 3


@dataclass(frozen=True)
class Block:
    text: str
    mark: int


def blocks(page: str | None) -> list[Block]:
    """The non-empty text blocks of a page in order, white space folded and character references decoded."""
    found: list[Block] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int]] = []
    page, at = page or "", 0

    def close_block() -> None:
        text = "".join(parts)
        parts.clear()
        text = " ".join((entities.unescape(text) if "&" in text else text).split())
        if text:
            found.append(Block(text, open_tags[-1][1] if open_tags else OPEN))

    for token in TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close_block()
        elif name == "br":
            parts.append(" ")
        if name in VOID:
            continue
        if token[2]:
            names = [n for n, _ in open_tags]
            if name in names:
                at_tag = len(names) - 1 - names[::-1].index(name)
                if name not in BLOCKS and open_tags[at_tag][1] != (open_tags[at_tag - 1][1] if at_tag else OPEN):
                    close_block()
                del open_tags[at_tag:]
            continue
        if name in BLOCKS and open_tags and open_tags[-1][0] == "p" or name == "li" and open_tags[-1:] == [("li", 0)]:
            open_tags.pop()
        around = open_tags[-1][1] if open_tags else OPEN
        mark = around
        if around != MARKED_TEMPLATE:
            named = name not in LAYOUT and TEMPLATE_NAMES.search(token[4])
            if name in TEMPLATE or around == OPEN and (name == "header" or named) or named and ONLY_A_NAME.search(token[4]):
                mark = MARKED_TEMPLATE
            elif named:
                mark = DOUBTFUL
            elif name in ARTICLE and around == OPEN:
                mark = MARKED_ARTICLE
        if mark != around and name not in BLOCKS:
            close_block()
        open_tags.append((name, mark))
    parts.append(page[at:])
    close_block()
    return found


def text_blocks(found: list[Block]) -> tuple[list[int], list[int]]:
    """Numbers of the blocks that may be the page's text, and of those among them that markup leaves open."""
    marked = any(b.mark == MARKED_ARTICLE for b in found)
    wanted, doubtful = ((MARKED_ARTICLE, DOUBTFUL), DOUBTFUL) if marked else ((OPEN, DOUBTFUL), None)
    chosen = [i for i, b in enumerate(found) if b.mark in wanted]
    return chosen, [i for i in chosen if doubtful is None or found[i].mark == doubtful]


def main_text(page: str | None, shared: list[int] | None = None) -> str:
    """The blocks of the article joined by line breaks.

    ``shared`` numbers those of the blocks that markup leaves open which neighbours have too.
    """
    found = blocks(page)
    chosen, doubtful = text_blocks(found)
    drop = {doubtful[n] for n in shared or ()}
    return "\n".join(found[i].text for i in chosen if i not in drop)


def common_lines(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Index pairs of a longest common subsequence, by bit-parallel rows of the alignment table."""
    places: dict[int, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows, row = [], full  # a zero bit at j: the best length grows at line j of b
    for line in a:
        rows.append(row)
        match = row & places.get(line, 0)
        row = (row + match | row - match) & full
    pairs, i, j = [], len(a), len(b)
    rows.append(row)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif not rows[i - 1] >> j - 1 & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def extract(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text``.

    A missing or empty page has an empty text.  Pages without a readable URL
    share an unnamed host.  Repeated rows are pages of their own.
    """
    keyed = pages.select("page_id", "url", "html", F.xxhash64("html", "url").alias("version"))
    shared = _sent(_shared_blocks(keyed))
    joined = keyed.join(shared, same_document(keyed, shared, ("page_id", "version")), "left")

    @F.arrow_udf("string")
    def text(html: pa.Array, drop: pa.Array) -> pa.Array:
        return pa.array((main_text(h.as_py(), d.as_py()) for h, d in zip(html, drop)), pa.string())

    return joined.select(keyed["page_id"], "url", text("html", "blocks").alias("text"))


def _sent(shared: DataFrame) -> DataFrame:
    """``shared`` computed once; few rows go to the pages, many meet them by a shuffle."""
    shared = stored(shared)
    return F.broadcast(shared) if shared.count() <= BROADCAST_PAGES else shared


def _shared_blocks(pages: DataFrame) -> DataFrame:
    """``page_id, version, blocks``: blocks left open by markup that a page shares with a neighbour on its host.

    Pages of a host with equal texts have one ``content`` and are compared as one page.
    Pages whose markup settles everything take part too: they show what their neighbours' template is.
    """
    url = r"^\s*[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)([^?#]*)"

    def lines(ids: list, versions: list, hosts: list, paths: list, html: list) -> Iterator[tuple]:
        for *key, page in zip(ids, versions, hosts, paths, html):
            found = blocks(page)
            hashes = [xxhash.xxh3_64_intdigest(b.text) >> 1 for b in found]
            chosen, opened = text_blocks(found)
            if found:
                content = xxhash.xxh3_64_intdigest(repr((key[2], [(hashes[i], i in opened) for i in chosen]))) >> 1
                yield *key, content, hashes, chosen, opened

    parsed = stored(map_rows(
        pages.select("page_id", "version", F.lower(F.regexp_extract("url", url, 1)).alias("host"),
                     F.regexp_extract("url", url, 2).alias("path"), "html"),
        lines, "page_id long, version long, host string, path string, content long, "
        "lines array<long>, chosen array<int>, open array<int>"))
    sorted_pages = parsed.groupBy("host", "content") \
        .agg(F.min(F.struct("path", "page_id", "version", "lines", "chosen", "open")).alias("first")) \
        .select("host", "content", "first.path", "first.lines", "first.chosen", "first.open") \
        .repartitionByRange("host", "path", "content").sortWithinPartitions("host", "path", "content")
    # Row numbers rise by one inside a partition; the table of partition ends leads on to the next one.
    placed = stored(sorted_pages.withColumn("at", F.monotonically_increasing_id()))
    ends = placed.groupBy(F.shiftright("at", 33).alias("part")).agg(F.min("at").alias("lo"), F.max("at").alias("hi")) \
        .orderBy("part").collect()
    jumps = {a["hi"]: b["lo"] for a, b in zip(ends, ends[1:])}

    @F.arrow_udf("long")
    def following(at: pa.Array) -> pa.Array:
        return pa.array((jumps.get(i, i + 1) for i in at.to_pylist()), pa.int64())

    before = placed.select(following("at").alias("at"), *(F.col(c).alias(f"{c}_0") for c in placed.columns if c != "at"))
    pairs = placed.join(before, "at").where("host = host_0") \
        .select(*(f"{c}{side}" for side in ("", "_0") for c in ("content", "lines", "chosen", "open")))

    def align(*columns: list) -> Iterator[tuple]:
        for content, a, text_a, open_a, content_0, b, text_b, open_b in zip(*columns):
            common = common_lines(a, b)
            same_a, same_b = {x for x, _ in common}, {y for _, y in common}
            copy = any(text and same.issuperset(text) for same, text in ((same_a, text_a), (same_b, text_b)))
            yield content, copy, [n for n, i in enumerate(open_a) if i in same_a]
            yield content_0, copy, [n for n, i in enumerate(open_b) if i in same_b]

    # Between two neighbours that both look like copies, only what all three have is template text.
    of_others, of_copies = (F.collect_list(F.when(F.col("copy") == c, F.col("blocks"))) for c in (False, True))
    in_both = F.array_intersect(F.get("copies", F.lit(0)), F.get("copies", F.lit(1)))
    shared = map_rows(pairs, align, "content long, copy boolean, blocks array<int>").groupBy("content") \
        .agg(of_others.alias("others"), of_copies.alias("copies")) \
        .select("content", F.when(F.size("others") > 0, F.flatten("others")).otherwise(in_both).alias("blocks")) \
        .where(F.size("blocks") > 0)
    return parsed.select("page_id", "version", "content").join(_sent(shared), "content") \
        .groupBy("page_id", "version").agg(F.min("blocks").alias("blocks"))  # repeated rows have the same blocks
