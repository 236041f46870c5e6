"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root of the page down to it.  Blocks of the
article share few paths and hold long, punctuated text; menus and teasers sit on other
paths with short text and many links.  Per path the text length and punctuation of all its
blocks are summed and related to the number of blocks, smoothed with the paths that hang on
the same parent, fused into one ratio and compared with the page's best path.  The best path
tells which element holds the main text, and all blocks in it count: lists, tables and
headings too, however short.

Some parts are never content however long they are: what the page itself marks as
navigation, header, footer, sidebar, form, advert, notice or reader comment.  They are
left out first.  Class names also say such things of the page around them ("has-sidebar",
"comments-open"), so a part marked by name alone stays when it holds the article.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text and don't end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that never hold main text.
SKIPPED = frozenset("""aside audio button canvas datalist dialog embed fieldset footer form head header iframe
    input map menu nav noscript object option select script style svg template textarea title video""".split())
#: Words in class, id or role that mark a part as not belonging to the main text.
SKIPPED_NAMES = frozenset("""ad ads adv advert advertisement advertising adbox banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus dialog footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice notices notification pagination popup promo promoted related replies reply
    respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: A start tag ends an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Start tags of these end an open paragraph.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote center details div dl fieldset figure footer form
    h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
LANDMARKS = frozenset(("article", "main"))
#: Parts that an article or main element can have of its own, as the whole page has.
ENDS_OF_PAGE = frozenset(("header", "footer"))
#: A part marked by name stays when it holds more than this share of the text.  A name that is
#: one of the words itself, not joined to others, is a surer sign and needs the larger share.
MOST, NEARLY_ALL = 0.5, 0.9
#: Outside the element with the main text, paths under this share of the best ratio are dropped.
THRESHOLD = 0.15

_PUNCTUATION = re.compile(r"[.,;:!?、。，]")
_NAME = re.compile(r"[a-z]+")


class _Open(NamedTuple):
    """An element whose end tag is still to come."""

    tag: str
    path: int  # number of its path
    block: int  # place of the innermost open element that isn't inline, itself included
    skipped: bool
    start: int  # pieces of text before it
    needs: float  # share of the text it must hold to stay; 0 if no name marks it


class _Page(HTMLParser):
    """Pieces of text in page order, and which of them each block and marked part holds.

    Paths are numbered, so that a page with very many open elements takes no longer than others.
    A path's number is greater than its parent's.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # of each tag in ``open``
        self.parent = [0]
        self.landmark = [0]  # path of the outermost article or main element around, or 0
        self.numbers: dict[tuple[int, str], int] = {}
        self.pieces: list[str] = []
        self.linked: list[bool] = []
        self.block_start = 0
        self.blocks: list[tuple[int, int, int]] = []
        self.marked: list[tuple[int, int, float]] = []
        self.landmarks: list[tuple[str, int, int]] = []

    def updatepos(self, i, j):  # line numbers aren't needed
        return j

    def path_of(self, tag: str, names: str) -> int:
        """Number of the path of a new element."""
        above = self.open[-1].path if self.open else 0
        if tag in INLINE:
            return above
        step = above, f"{tag}.{names}"
        if step not in self.numbers:
            number = self.numbers[step] = len(self.parent)
            self.parent.append(above)
            self.landmark.append(self.landmark[above] or (number if tag in LANDMARKS else 0))
        return self.numbers[step]

    def end_block(self) -> None:
        if len(self.pieces) > self.block_start:
            self.blocks.append((self.open[-1].path if self.open else 0, self.block_start, len(self.pieces)))
            self.block_start = len(self.pieces)

    def close_from(self, at: int) -> None:
        if any(e.tag not in INLINE for e in self.open[at:]):
            self.end_block()
        end = len(self.pieces)
        for e in reversed(self.open[at:]):
            self.places[e.tag].pop()
            if e.start == end:
                continue
            if e.tag not in LANDMARKS:
                if e.needs:
                    self.marked.append((e.start, end, e.needs))
            elif e.tag == "main" or not e.needs:
                self.landmarks.append((e.tag, e.start, end))
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        ending = {"p"} if tag in ENDS_PARAGRAPH else CLOSES.get(tag)
        if ending and self.open and self.open[-1].block >= 0 and self.open[self.open[-1].block].tag in ending:
            self.close_from(self.open[-1].block)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower() if attrs else ""
        above = self.open[-1] if self.open else None
        # An article has a header and a footer of its own.
        own = ENDS_OF_PAGE if above and self.landmark[above.path] else frozenset()
        skipped = tag in SKIPPED - own or bool(above and above.skipped)
        needs = 0.0
        if names and not skipped and tag not in ("html", "body"):
            odd = SKIPPED_NAMES - own
            if not odd.isdisjoint(_NAME.findall(names)):
                needs = MOST if odd.isdisjoint(names.split()) else NEARLY_ALL
        block = len(self.open) if tag not in INLINE else above.block if above else -1
        self.places[tag].append(len(self.open))
        self.open.append(_Open(tag, self.path_of(tag, names), block, skipped, len(self.pieces), needs))

    def handle_endtag(self, tag):
        if self.places[tag]:
            self.close_from(self.places[tag][-1])

    def handle_data(self, data):
        if self.open and self.open[-1].skipped:
            return
        self.pieces.append(data)
        self.linked.append(bool(self.places["a"]))

    def drop_marked(self) -> None:
        """Empty the pieces of parts that a name marks, but not of those around the article."""
        if not self.marked:
            return
        sizes = np.array([len(p.strip()) for p in self.pieces])
        left = int(sizes.sum())
        gone = np.zeros(len(sizes) + 1, np.int64)  # parts that start less parts that end at a piece
        for start, end, _ in self.marked:
            gone[start] += 1
            gone[end] -= 1
        unmarked = int(sizes[np.cumsum(gone)[:-1] == 0].sum())
        mains = sorted((a, b) for tag, a, b in self.landmarks if tag == "main")
        # The first end among the main elements from each one on.
        first_ends = list(accumulate((b for _, b in reversed(mains)), min))[::-1]
        # The page's own article is the longest; comments and teasers can be articles too.
        before = np.concatenate([[0], np.cumsum(sizes)])
        articles = [(int(before[b] - before[a]), a, b) for tag, a, b in self.landmarks if tag == "article"]
        length, first, last = max(articles, default=(0, -1, -1))
        gone[:] = 0
        # Small parts go first, so that many comments don't outweigh the text they belong to.
        for start, end, needs in sorted(self.marked, key=lambda m: m[1] - m[0]):
            held = int(sizes[start:end].sum())
            inside = bisect_left(mains, (start, -1))
            around = inside < len(mains) and first_ends[inside] <= end
            around |= start <= first and last <= end and (needs == MOST or length > unmarked)
            if not around and held <= needs * left:
                left -= held
                sizes[start:end] = 0
                gone[start] += 1
                gone[end] -= 1
        for k in np.flatnonzero(np.cumsum(gone)[:-1]):
            self.pieces[k] = ""

    def found(self) -> list[tuple[int, str, int]]:
        """Blocks that have text: path, text and characters inside links."""
        blocks = []
        for path, start, end in self.blocks:
            text = " ".join("".join(self.pieces[start:end]).split())
            if text:
                blocks.append((path, text, sum(len(self.pieces[k].strip()) for k in range(start, end) if self.linked[k])))
        return blocks


def _ratios(blocks: list[tuple[int, str, int]], parent: list[int]) -> dict[int, float]:
    """Fused and smoothed ratio of each path."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text, linked in blocks:
        length[path] += max(0, len(text) - 2 * linked)
        marks[path] += len(_PUNCTUATION.findall(text))
        count[path] += 1
    own = {p: math.log1p(length[p] / count[p]) * (1 + math.log1p(marks[p] / count[p])) for p in count}
    best: dict[int, float] = defaultdict(float)
    for path, ratio in own.items():
        if length[path]:
            best[parent[path]] = max(best[parent[path]], ratio)
    return {p: (r + best[parent[p]]) / 2 for p, r in own.items()}


def _container(blocks: list[tuple[int, str, int]], best: int, parent: list[int]) -> list[bool]:
    """Which paths lie in the widest element around the blocks at ``best`` that isn't widened by
    links.

    Starts at their parent and goes up as long as the text that a step adds is not mostly links.
    """
    line = {best}
    while best:
        best = parent[best]
        line.add(best)
    ancestors = sorted(line)
    shared = [0] * len(parent)  # the last of the ancestors on each path
    for path in range(1, len(parent)):
        shared[path] = path if path in line else shared[parent[path]]
    added, linked = defaultdict(int), defaultdict(int)
    for path, text, in_links in blocks:
        added[shared[path]] += len(text)
        linked[shared[path]] += in_links
    depth = max(len(ancestors) - 2, 0)
    while depth and 2 * linked[ancestors[depth - 1]] <= added[ancestors[depth - 1]]:
        depth -= 1
    return [last >= ancestors[depth] for last in shared]


def main_text(html: str | None) -> str:
    """Blocks of the main text joined by an empty line; empty if there are none.

    In a block, runs of white space become one space.  An article or main element with text
    like the page's best counts whole.  Text outside is left out when these elements hold the
    best path and at least half of the text, so teasers in articles don't replace a story in
    a plain element.
    """
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    page.close_from(0)
    page.drop_marked()
    blocks = page.found()
    if not blocks:
        return ""
    ratios = _ratios(blocks, page.parent)
    landmarks = page.landmark
    best = max(ratios, key=ratios.get)
    least = THRESHOLD * ratios[best]
    whole = {landmarks[path] for path, ratio in ratios.items() if ratio >= least} - {0}
    inside = outside = 0
    for path, text, linked in blocks:
        unlinked = max(0, len(text) - linked)
        if landmarks[path]:
            inside += unlinked
        else:
            outside += unlinked
    if landmarks[best] and inside >= outside:
        return "\n\n".join(text for path, text, _ in blocks if landmarks[path] in whole)
    plain = [b for b in blocks if not landmarks[b[0]]]
    within = _container(plain, max((b[0] for b in plain), key=ratios.get), page.parent)
    return "\n\n".join(text for path, text, _ in blocks if landmarks[path] in whole or not landmarks[path] and (
        within[path] or ratios[path] >= least))


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Replace ``html_col`` by ``out_col``, the page's main text.  A null page has none.  Another
    column of that name is replaced too."""
    if out_col.lower() != html_col.lower():
        pages = pages.drop(out_col)
    at = pages.columns.index(html_col)
    names = [out_col if c == html_col else c for c in pages.columns]
    schema = T.StructType([T.StructField(out_col, T.StringType()) if k == at else f for k, f in enumerate(pages.schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array([main_text(h.as_py()) for h in columns[at]], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return pages.mapInArrow(run, schema)
