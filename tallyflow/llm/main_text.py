"""Main text of web pages, told from boilerplate by a minimum cut.

A page is split into blocks of text. What a block looks like and where it stands gives
its cost as content and as boilerplate. Neighbouring blocks, and blocks in the same
element, tend to belong together: giving them different labels costs something too. The
cheapest labelling of the whole page is a minimum cut, found by maximum flow. So a short
line between long paragraphs stays, and a long advert between links goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyflow.llm.words import runs

BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
td tfoot th thead tr ul""".split())
#: Elements whose text is never part of what a page tells its readers.
HIDDEN = set("audio button canvas datalist iframe noscript object script select style svg template textarea title video".split())
#: An open element that a start tag ends, and the elements that keep it open from outside.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements and roles that hold boilerplate, and those that hold content.
ASIDE = set("aside dialog footer form menu nav".split()) | set(
    "alertdialog banner complementary contentinfo dialog form navigation search".split())
MAIN = {"article", "main"}
#: Words in the class or id of elements of either kind.
ASIDE_NAMES = set("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs consent cookie cookies
copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice outbrain pager pagination
popup promo promoted promotion recommended related share sharing sidebar signup social sponsor sponsored subscribe taboola
toolbar topbar widget widgets""".split())
COMMENT_NAMES = set("comment commentlist comments discussion disqus replies reply respond".split())
MAIN_NAMES = set("article body content entry main post prose story text".split())
#: Words that turn a name into its opposite: such a class only tells what stands elsewhere on the page.
DENIED = set("has no with without".split())

#: Evidence for content (above 0) or boilerplate, as log-odds.
SURE, IN_MAIN, NAMED_MAIN, LINKED, LONG, SHORT = 50.0, 3.0, 1.5, 3.0, 2.0, 0.7
#: Cost of different labels for neighbours, and for an element and what stands in it.
NEIGHBOURS, TOGETHER = 0.5, 1.0
#: Characters of a block that is as likely content as not.
EVEN_LENGTH = 60


class _Page(HTMLParser):
    """Blocks of text and the elements that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.kind = [-1], ["main text"]
        self.names: list[set[str]] = [set()]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.hidden = self.linked = self.link_chars = 0
        self.parts: list[str] = []
        #: Text, element and characters in links of each block.
        self.blocks: list[tuple[str, int, int]] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.open[-1][1], min(self.link_chars, len(text))))
        self.parts, self.link_chars = [], 0

    def _pop(self, place: int) -> None:
        self.hidden -= sum(tag in HIDDEN for tag, _ in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.linked = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self._end_block()
            if self.open[-1][0] == "p":
                self._pop(-1)
            ended, kept = ENDED_BY.get(tag, (set(), set()))
            for place in range(len(self.open) - 1, 0, -1) if ended else ():
                if self.open[place][0] in kept:
                    break
                if self.open[place][0] in ended:
                    self._pop(place)
                    break
            self.linked = 0
            if tag != "hr":
                self._add(tag, dict(attrs))
        elif tag in HIDDEN:
            self.hidden += 1
            self.open.append((tag, self.open[-1][1]))

    def _add(self, tag: str, attrs: dict[str, str | None]) -> None:
        names = set()
        if tag not in ("html", "body"):
            for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
                words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
                # Longer names of an article mostly tell its topics.
                told = tag not in MAIN or len(words) < 2 or words[0] in COMMENT_NAMES
                names |= set(words) if told and not DENIED & set(words) else set()
        self.parent.append(self.open[-1][1])
        self.kind.append(attrs.get("role") or tag)
        self.names.append(names)
        self.open.append((tag, len(self.parent) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML has no self-closing elements but in drawings; there the text is hidden anyway.
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.linked = 0
        if tag not in BLOCKS and tag not in HIDDEN:
            return
        if tag in BLOCKS:
            self._end_block()
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                self._pop(place)
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.linked:
                self.link_chars += len(data)

    def finish(self, html: str) -> "_Page":
        self.feed(html)
        self.close()
        self._end_block()
        return self


def _evidence(page: _Page) -> list[float]:
    """Log-odds of each block that it is content."""
    n, sizes = len(page.parent), [0] * len(page.parent)
    for text, element, _ in page.blocks:
        sizes[element] += len(text)
    for e in range(n - 1, 0, -1):
        sizes[page.parent[e]] += sizes[e]
    main = [kind in MAIN and not names & (ASIDE_NAMES | COMMENT_NAMES) for kind, names in zip(page.kind, page.names)]
    never = [kind in ASIDE and kind != "form" or bool(names & COMMENT_NAMES) for kind, names in zip(page.kind, page.names)]
    inside, under = [False] * n, [False] * n
    for e in range(1, n):
        under[e] = never[e] or under[page.parent[e]]
    # What holds the longest article is a frame of the page, whatever it is called.
    longest = max((e for e in range(n) if main[e] and not under[e]), key=sizes.__getitem__, default=0)
    frames, e = set(), longest
    while e:
        e = page.parent[e]
        frames.add(e)
    score = [0.0] * n
    for e in range(1, n):
        above, kind, names = page.parent[e], page.kind[e], page.names[e]
        inside[e] = inside[above] or main[e]
        score[e] = score[above]
        if never[e] or e not in frames and (kind == "form" or names & ASIDE_NAMES or kind == "header" and not inside[e]):
            score[e] = -SURE
        elif score[e] > -SURE:
            score[e] = max(score[e], IN_MAIN if inside[e] else NAMED_MAIN if names & MAIN_NAMES else 0.0)
    found = []
    for text, element, links in page.blocks:
        odds = score[element]
        if -SURE < odds < IN_MAIN:
            if longest:
                odds -= IN_MAIN
            prose = min(len(text) / EVEN_LENGTH - 1, 1) * (LONG if len(text) > EVEN_LENGTH else SHORT)
            odds += prose - LINKED * links / len(text) - (LONG if "©" in text else 0)
            odds += SHORT if page.kind[element] in HEADINGS else 0
        found.append(odds)
    return found


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut (as few as possible).

    A node with ``odds`` above 0 is tied to the source by that capacity, one below 0 to the
    sink. ``edges`` tie two nodes both ways. Shortest augmenting paths are saturated level
    by level until no path is left.
    """
    n = len(odds)
    ties: list[list[int]] = [[] for _ in range(n + 2)]
    ends: list[int] = []
    room: list[float] = []

    def tie(a: int, b: int, there: float, back: float) -> None:
        ties[a].append(len(ends))
        ties[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((there, back))

    for node, x in enumerate(odds):
        if x > 0:
            tie(n, node, x, 0.0)
        elif x < 0:
            tie(node, n + 1, -x, 0.0)
    for a, b, weight in edges:
        tie(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[n], queue = 0, [n]
        for a in queue:
            for t in ties[a]:
                if room[t] > 1e-9 and level[ends[t]] < 0:
                    level[ends[t]] = level[a] + 1
                    queue.append(ends[t])
        if level[n + 1] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, a = [0] * (n + 2), [], n
        while True:
            if a == n + 1:
                flow = min(room[t] for t in path)
                for t in path:
                    room[t] -= flow
                    room[t ^ 1] += flow
                full = next(i for i, t in enumerate(path) if room[t] <= 1e-9)
                a = ends[path[full] ^ 1]
                del path[full:]
            elif tried[a] < len(ties[a]):
                t = ties[a][tried[a]]
                if room[t] > 1e-9 and level[ends[t]] == level[a] + 1:
                    path.append(t)
                    a = ends[t]
                else:
                    tried[a] += 1
            elif path:
                a = ends[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(html: str) -> str:
    """The blocks of a page's main text, one a line."""
    page = _Page().finish(html)
    if not page.blocks:
        return ""
    n = len(page.blocks)
    edges = [(i, i + 1, NEIGHBOURS) for i in range(n - 1)]
    edges += [(i, n + element, TOGETHER) for i, (_, element, _) in enumerate(page.blocks)]
    edges += [(n + e, n + page.parent[e], TOGETHER) for e in range(1, len(page.parent))]
    content = minimum_cut(_evidence(page) + [0.0] * len(page.parent), edges)
    return "\n".join(text for (text, _, _), kept in zip(page.blocks, content) if kept)


def extracted_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each row of ``pages`` (page_id, url, html).

    Each block of text (paragraph, heading, item, cell) is a line, its white space single
    spaces. A page that is null or empty, or has no main text, gives an empty text.
    Repeated rows are handled each; further columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, htmls in runs(batch["html"]):
                rows = slice(row, row + len(htmls))
                yield pa.RecordBatch.from_arrays(
                    [batch["page_id"][rows], batch["url"][rows], pa.array([main_text(h.as_py()) for h in htmls], pa.string())],
                    ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages, and its length."""
    found = extracted_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
