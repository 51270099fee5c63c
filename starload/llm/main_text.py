"""Main text of web pages, found by composite text density.

The density of a block is its characters per tag, lowered by the share of characters and
tags that belong to links.  The block whose children have the largest densities in sum
holds the main text.  It may be one section of the article only, so the element around the whole
article is looked for above it, and all blocks of that belong to the main text.  The smallest
density on the way from there up to the page's body is the threshold at which blocks beside that
way (a headline, say) belong to it, too.  Inline markup is
part of its block, and blocks that say what they are (menus, adverts, comments) are left
out before anything is measured.  A form, or a name like "has-sidebar", may also belong to a
wrapper of the whole page, so such a block stays if it holds most of the text outside links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
APART = frozenset("aside button datalist dialog footer map menu nav object select audio video canvas svg".split())
# Words in an element's class, id or role that say the same.
APART_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies discussion disqus footer form login masthead menu
    menubar modal nav navbar navigation newsletter notice notification notifications pager pagination popup promo
    promotion related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe
    toolbar widget widgets""".split())
# Comments can be longer than the article; they stay only around a page's heading or main part.
TALK_WORDS = frozenset("comment comments discussion disqus replies reply respond".split())
WHOLE = frozenset({"html", "body", "main", "article"})
# Elements that are part of an article, never all of it.
PARTS = frozenset("section blockquote p pre ul ol li dl dt dd table tbody thead tr td th figure figcaption details".split())
# Elements that hold menus which do not say so.
GROUPS = frozenset("div section ul ol dl table".split())
# An element that opens ends an open one of these kinds, unless a container lies between them.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
CONTAINERS = frozenset({"ul", "ol", "dl", "table", "menu"})
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe|noscript|template)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")
BATCH_PAGES = 200


class _Page:
    """Blocks of a page in document order, with their text."""

    def __init__(self, html: str):
        if wrappers := self._read(html, frozenset()):
            self._read(html, wrappers)

    def _read(self, html: str, wrappers: frozenset[int]) -> frozenset[int]:
        """Read the blocks; return where elements start that were left out by name but hold most of the text."""
        self.parent, self.tag = [-1], ["body"]
        self.tags, self.links = [1], [0]
        self.texts: list[tuple[int, str, int]] = []
        # An open element is its name, its block (-1 for inline markup), and whether it starts a part left out.
        stack: list[tuple[str, int, bool]] = [("", 0, False)]
        # Of parts left out by name: depth, start, text and headings before, and whether they are comments.
        named: list[tuple[int, int, int, int, bool]] = []
        held: list[tuple[int, int]] = []
        plain = headings = 0
        opened: Counter = Counter()
        block, apart, linked, at = 0, 0, 0, 0
        parts: list[str] = []
        link_chars = 0

        def close() -> None:
            nonlocal parts, link_chars
            if parts and (text := SPACE.sub(" ", unescape("".join(parts))).strip()):
                self.texts.append((block, text, min(link_chars, len(text))))
            parts, link_chars = [], 0

        def pop(depth: int) -> None:
            nonlocal block, apart, linked
            while len(stack) > depth:
                name, own, starts = stack.pop()
                opened[name] -= 1
                apart -= starts
                if named and named[-1][0] == len(stack):
                    _, start, before, headed, talk = named.pop()
                    if not talk or headings > headed:
                        held.append((start, plain - before))
                linked -= name == "a"
                if own >= 0:
                    close()
                    block = self.parent[own]

        def find(names: tuple[str, ...], stops: frozenset) -> int:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in names:
                    return depth
                if stack[depth][0] in stops:
                    break
            return 0

        for found in TOKENS.finditer(html):
            if found.start() > at and apart <= len(named):
                text = html[at:found.start()]
                plain += 0 if linked else len(text.strip())
                if not apart:
                    parts.append(text)
                    link_chars += len(text) if linked else 0
            at = found.end()
            if not found[3]:
                continue
            name = found[3].lower()
            if found[2]:
                if opened[name] and (depth := find((name,), frozenset() if name in BLOCKS else BLOCKS)):
                    pop(depth)
                continue
            if name in BLOCKS:
                close()
                if opened["p"] and (depth := find(("p",), BLOCKS - {"p"})):
                    pop(depth)
                if (ends := ENDS.get(name)) and any(opened[n] for n in ends):
                    while depth := find(ends, CONTAINERS):
                        pop(depth)
            elif name == "br" and not apart:
                parts.append(" ")
            if not apart:
                self.tags[block] += 1
                self.links[block] += name == "a"
            if name in VOID:
                continue
            headings += name in ("h1", "main")
            starts = name in APART or name == "header" and not opened["article"]
            if not starts and name not in WHOLE and found.start() not in wrappers:
                words = {w.lower() for names in NAMES.findall(found[4]) for w in WORDS.findall(names)} if found[4] else set()
                if starts := name == "form" or not words.isdisjoint(APART_WORDS):
                    named.append((len(stack), found.start(), plain, headings, not words.isdisjoint(TALK_WORDS)))
            own = -1
            if name in BLOCKS:
                self.parent.append(block)
                self.tag.append(name)
                self.tags.append(0)
                self.links.append(0)
                own = block = len(self.parent) - 1
            elif starts and not apart:
                parts.append(" ")
            apart += starts
            linked += name == "a"
            opened[name] += 1
            stack.append((name, own, starts))
        if not apart:
            parts.append(html[at:])
        if apart <= len(named) and not linked:
            plain += len(html[at:].strip())
        pop(1)
        close()
        return frozenset(start for start, size in held if 2 * size > plain)

    def whole(self, best: int) -> int:
        """The element around the article that the given block belongs to."""
        way = [best]
        while way[-1]:
            way.append(self.parent[way[-1]])
        for kind in ("article", "main"):
            if found := [k for k in way if self.tag[k] == kind]:
                return found[-1]
        titled = set()
        for k in (k for k, tag in enumerate(self.tag) if tag == "h1"):
            while k >= 0 and k not in titled:
                titled.add(k)
                k = self.parent[k]
        return next((k for k in way[:-1] if k in titled), next((k for k in way if self.tag[k] not in PARTS), 0))

    def densities(self) -> tuple[list[float], list[float], list[bool]]:
        """Density of each block, the sum of its children's (its own for a block without children), and whether it is mostly links."""
        size = len(self.parent)
        chars, link_chars = [0] * size, [0] * size
        for block, text, linked in self.texts:
            chars[block] += len(text)
            link_chars[block] += linked
        tags, links = self.tags[:], self.links[:]
        for k in range(size - 1, 0, -1):
            up = self.parent[k]
            for counts in (chars, link_chars, tags, links):
                counts[up] += counts[k]
        ratio = link_chars[0] / max(1, chars[0])
        density, sums = [0.0] * size, [0.0] * size
        for k in range(size - 1, -1, -1):
            c, t, lc, lt = chars[k], max(1, tags[k]), max(1, link_chars[k]), max(1, links[k])
            if c:
                base = log(c / max(1, c - link_chars[k]) * link_chars[k] + ratio * c + e)
                density[k] = c / t * max(0.0, log(c / lc * t / lt)) / max(1e-9, log(base)) if base > 1.0001 else c / t * log(
                    c / lc * t / lt + 1)
            sums[k] = sums[k] or density[k]
            if k:
                sums[self.parent[k]] += density[k]
        return density, sums, [2 * lc > c for lc, c in zip(link_chars, chars)]


def extract(html: str) -> str:
    """Main text of one page: its blocks in page order, an empty line between them."""
    page = _Page(html)
    if not page.texts:
        return ""
    density, sums, linked = page.densities()
    best = max(range(len(sums)), key=lambda k: (sums[k], -k))
    whole = page.whole(best)
    marked = page.tag[whole] in ("article", "main")
    way = [whole]
    while way[-1] and not marked:
        way.append(page.parent[way[-1]])
    threshold = min(density[k] for k in way)
    inner, k = {best}, best
    while k > whole:
        k = page.parent[k]
        inner.add(k)
    kept, on_way = [False] * len(sums), set(way[1:])
    for k in range(way[-1], len(sums)):
        up = page.parent[k]
        if k in inner:
            kept[k] = True
        elif up in inner:
            # Groups of links beside the text are menus, unless the page marks the article itself.
            kept[k] = marked or not linked[k] or page.tag[k] not in GROUPS
        elif k not in on_way and up >= 0:
            kept[k] = kept[up] or up in on_way and density[k] >= threshold
    return "\n\n".join(text for block, text, _ in page.texts if kept[block] or block in on_way and len(text) >= threshold)


def main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page, and ``n_chars``, its length.

    White space within a block becomes one space, character references are decoded, and
    blocks are joined by an empty line.  Null and empty pages, and pages without main text, get
    an empty text.  All rows and columns are kept; columns called ``text`` or ``n_chars``
    are replaced.
    """
    kept = pages.drop(*({"text", "n_chars"} - {html_col}))
    place = kept.columns.index(html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_PAGES):
                batch = whole.slice(start, BATCH_PAGES)
                texts = [extract(h.as_py() or "") for h in batch.column(place)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())],
                                                 names=[*others, "text"])

    others = [c for c in kept.columns if c != "text"]
    schema = kept.select(*others, F.lit(None).cast("string").alias("text")).schema
    return kept.mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("bigint"))
