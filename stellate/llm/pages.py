"""Main text of web pages, separated from boilerplate by a minimum cut.

A page is read into blocks of text.  A fixed linear classifier gives each block a cost for either
label from its place in the page, the names of the elements around it and the share of the page's text
that they hold, its length and its links; these costs are capacities to the
two terminals.  Blocks next to each other in the page or in the element tree are tied by
smoothness edges, except between text and the page's frame or its lists of links.  The minimum cut
labels all blocks at the least total cost.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stellate.sources import read_table

#: Elements whose text is never shown as text.
UNSEEN = frozenset("head script style noscript template svg iframe object select option textarea button canvas audio video".split())
#: Elements that may stand in a page's head; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements without content, which never close.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run along in a line; all others start a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
#: Elements that end an open paragraph or item of their own kind.
SELF_CLOSING = frozenset("p li dt dd tr td th".split())
#: Elements of a page's frame.
FRAME = frozenset("nav footer aside menu dialog".split())
#: Words in classes, ids and roles that name adverts, notices or comments, wherever they stand.
FOREIGN_WORDS = frozenset("ad ads advert adverts advertisement comment comments consent cookie cookies disqus newsletter popup promo respond "
                          "sponsor sponsored subscribe".split())
#: Words that name a page's frame.
FRAME_WORDS = frozenset("breadcrumb breadcrumbs complementary contentinfo footer modal nav navbar navigation sidebar".split())
#: Words that name part of the frame if they stand alone, but are also common in the names of other elements.
LOOSE_WORDS = frozenset("banner form menu notice related search share sharing social toolbar widget".split())
#: Words for what is put into a line of text without belonging to it.
INSERTED_WORDS = frozenset("ad ads advert advertisement promo share sharing sponsored".split())
#: Words that make a class tell what an element has or lacks, not what it is: ``has-sidebar``, ``ad-free``.
ABOUT_CONTENT = frozenset("free has hide no with without".split())
#: Elements that hold the page or its article, whatever their classes say.
HOLDERS = frozenset("html body main".split())
#: Costs in hundredths: for a block in the frame, in an element with a loose name, in the article, per word up to a bound,
#: per share of linked text.  A block too short to tell by its words gets the least gain, so that it follows its neighbours.
IN_FRAME, IN_LOOSE, IN_ARTICLE, PER_WORD, MOST_WORDS, LINKED, SHORT, LEAST = 2_000, 220, 600, 12, 40, 400, 120, 1
BESIDE, SIBLING = 60, 60
#: An element that holds more than this percentage of the page's text is no part of the frame, whatever it is called.
MOST_IN_FRAME, MOST_FOREIGN = 50, 90


def _names(attrs: list[tuple[str, str | None]]) -> list[set[str]]:
    """The words of each class, id and role, without names that only tell what an element has."""
    names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower().split()
    return [words for words in (set(re.split(r"[^a-z]+", name)) - {""} for name in names) if not words & ABOUT_CONTENT]


def _suspicion(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, int]:
    """What an element's name costs the text inside, and up to which share of the page's text."""
    names = _names(attrs) if tag not in HOLDERS else []
    if any(words & FOREIGN_WORDS for words in names):
        return IN_FRAME, MOST_FOREIGN
    if tag == "form" or any(words & FRAME_WORDS or words and words <= LOOSE_WORDS for words in names):
        return IN_FRAME, MOST_IN_FRAME
    return (IN_LOOSE if any(words & LOOSE_WORDS for words in names) else 0), MOST_IN_FRAME


class _Blocks(HTMLParser):
    """Collects ``[text parts, linked characters, cost, parent, suspicious elements around it]`` of each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.open: list[tuple[str, int, int, tuple[int, ...]]] = [("", 0, 0, ())]
        self.suspects: list[tuple[int, int]] = []
        self.inserted: list[str] = []
        self.unseen = self.links = self.count = 0
        self.fresh = True

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close("head", ())
        if tag in INLINE:
            self.links += tag == "a"
            if tag not in VOID and (self.inserted or any(words & INSERTED_WORDS for words in _names(attrs))):
                self.inserted.append(tag)
            if tag == "br" and not self.fresh:
                self.blocks[-1][0].append(" ")
            return
        self.fresh = True
        self.inserted.clear()
        if tag in VOID:
            return
        if tag in SELF_CLOSING:
            self._close(tag, ("ul", "ol", "dl", "table") if tag != "p" else ("div", "article", "section", "li", "td"))
        elif any(t[0] == "p" for t in self.open[-2:]):
            self._close("p", ())
        self.count += 1
        _, bias, _, around = self.open[-1]
        if tag in FRAME or tag == "header" and bias <= 0:
            bias = -IN_FRAME
        elif tag in ("article", "main") and bias >= 0:
            bias = IN_ARTICLE
        suspicion = _suspicion(tag, attrs)
        if suspicion[0]:
            around = (*around, len(self.suspects))
            self.suspects.append(suspicion)
        self.open.append((tag, bias, self.count, around))
        self.unseen += tag in UNSEEN

    def _close(self, tag, within):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.unseen -= sum(t[0] in UNSEEN for t in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            if tag in self.inserted:
                del self.inserted[len(self.inserted) - 1 - self.inserted[::-1].index(tag):]
        elif tag not in VOID:
            self.fresh, self.links = True, 0
            self.inserted.clear()
            self._close(tag, ())

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self._close("head", ())
        if self.unseen or self.inserted:
            return
        if self.fresh:
            if not data.strip():
                return
            self.blocks.append([[], 0, self.open[-1][1], self.open[-2][2] if len(self.open) > 1 else 0, self.open[-1][3]])
            self.fresh = False
        self.blocks[-1][0].append(data)
        self.blocks[-1][1] += len(data) if self.links else 0


def minimum_cut(gain: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source when ``gain`` (positive: towards the source) is cut from ``ties`` at least cost.

    Flow is pushed from one source node at a time.  A search that meets no node with room
    towards the sink has found a set that no later flow can leave; it belongs to the source.
    """
    room: list[dict[int, int]] = [{} for _ in gain]
    for a, b, width in ties:
        room[a][b] = room[a].get(b, 0) + width
        room[b][a] = room[b].get(a, 0) + width
    left, inside = list(gain), [False] * len(gain)
    for source in range(len(gain)):
        while left[source] > 0 and not inside[source]:
            before, queue, sink = {source: source}, deque([source]), -1
            while queue and sink < 0:
                node = queue.popleft()
                for other, width in room[node].items():
                    if width > 0 and other not in before and not inside[other]:
                        before[other] = node
                        if left[other] < 0:
                            sink = other
                            break
                        queue.append(other)
            if sink < 0:
                for node in before:
                    inside[node] = True
                break
            path, node = [], sink
            while node != source:
                path.append((before[node], node))
                node = before[node]
            flow = min(left[source], -left[sink], *(room[a][b] for a, b in path))
            left[source] -= flow
            left[sink] += flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return inside


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty for null, empty and text-free pages."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    # How much of the page's text, links aside, each suspicious element holds.
    inside, total = [0] * len(parser.suspects), 0
    for parts, linked, bias, _, around in parser.blocks:
        size = (sum(map(len, parts)) - linked) * (bias >= 0)
        total += size
        for suspect in around:
            inside[suspect] += size
    costs = [cost if 100 * held <= most * total else 0 for held, (cost, most) in zip(inside, parser.suspects)]
    texts, gains, ties, latest, framed = [], [], [], {}, []
    for parts, linked, bias, parent, around in parser.blocks:
        cost = max((costs[suspect] for suspect in around), default=0)
        bias = -IN_FRAME if cost == IN_FRAME else bias - cost
        text = " ".join("".join(parts).split())
        words = text.count(" ") + 1
        at = len(texts)
        texts.append(text)
        framed.append(bias <= -IN_FRAME or bias < IN_ARTICLE and 2 * linked > sum(map(len, parts)))
        gains.append(bias + max(PER_WORD * min(words, MOST_WORDS) - SHORT, LEAST) - LINKED * linked // max(1, sum(map(len, parts))))
        if at and framed[at - 1] == framed[at]:
            ties.append((at - 1, at, BESIDE))
        if parent in latest and framed[latest[parent]] == framed[at]:
            ties.append((latest[parent], at, SIBLING))
        latest[parent] = at
    return "\n".join(t for t, keep in zip(texts, minimum_cut(gains, ties)) if keep)


@F.pandas_udf(StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text).astype(object)


def extract_main_text(html: Column) -> Column:
    """A column with the main text of a column of web pages."""
    return _main_text(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", extract_main_text(F.coalesce("html", F.lit(""))).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
