"""Main text of web pages by text and punctuation per tag path."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.corpus import read

#: Elements whose text never belongs to an article.
SKIPPED = set(
    "head script style noscript template nav footer aside button select textarea iframe svg menu dialog".split()
)
_MARK = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|"
    r"breadcrumbs?|sidebar|footer|masthead|comments?|replies|respond|share|social|related|newsletter|subscribe)"
)
_PLACE = (
    r"(?:site|page|main|top|bottom|left|right|post|entry|article|list|box|slot|bar|area|section|wrapper|container|"
    r"content|inner|links?|posts?|articles?|stories|buttons?|icons?|media|form|signup|widget|unit|block|\d+)"
)
#: Classes, ids and roles of menus, notices, adverts and reader comments. The whole name
#: must say so: 'site-footer' does, but 'no-sidebar' and 'social-science' do not.
MARKED = re.compile(rf"(?:{_PLACE}[_-])*{_MARK}(?:[_-](?:{_MARK}|{_PLACE}))*", re.I)
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose classes, ids and roles are looked at.
CONTAINERS = set("div section ul ol dl table tr td header figure details fieldset center".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Block starts that end an open paragraph.
ENDS_P = set("p div article section main header h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre hr figure address form".split()) | SKIPPED
SAME_ENDS = {"li", "tr", "td", "th", "dt", "dd", "option"}
PUNCTUATION = re.compile(r"[.,;:!?。、，！？]")
#: A path is content when its fused score reaches this share of the best one.
THRESHOLD = 0.15


class _Blocks(HTMLParser):
    """Collects the elements of a page, and its blocks in page order.

    An element is a number above that of its parent; 0 is the page. Its tag path
    is a number too, given to each pair of parent path and tag, so that deeply
    nested pages cost no more than flat ones.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, skipped with all inside, element
        self.counts: Counter[str] = Counter()  # open elements per tag
        self.tags, self.parents, self.marked = [""], [0], [False]
        self.paths: dict[tuple[int, str], int] = {(-1, ""): 0}
        self.path, self.block = [0], [0]  # of each element: its tag path, and itself or the block around it
        self.parts: list[tuple[str, int]] = []  # text and its element
        self.found: list[tuple[int, int, list[tuple[str, int]]]] = []

    def end_block(self) -> None:
        if any(not t.isspace() for t, _ in self.parts):
            e = self.block[self.open[-1][2]] if self.open else 0
            self.found.append((self.path[e], e, self.parts))
        self.parts = []

    def _set_apart(self) -> list[bool]:
        """Whether each element lies in a marked one that may be skipped.

        A marked element stays if it contains the page's article or, on a page
        without one, most of the text.
        """
        size = [0] * len(self.tags)
        for _, _, parts in self.found:
            for text, e in parts:
                size[e] += len(text.strip())
        apart = self.marked[:]
        for e in range(1, len(apart)):
            apart[e] = apart[e] or apart[self.parents[e]]
        plain = sum(n for n, a in zip(size, apart) if not a)
        for e in range(len(size) - 1, 0, -1):
            size[self.parents[e]] += size[e]
        # An article inside a marked element is a reader's comment if there is more text elsewhere.
        articles = [e for e, t in enumerate(self.tags) if t in ("article", "main") and size[e] > (plain if apart[e] else 0)]
        if articles:
            e = max(articles, key=lambda e: (not apart[e], size[e]))
            stay = {e}
            while e:
                e = self.parents[e]
                stay.add(e)
        else:
            stay = {e for e, n in enumerate(size) if 2 * n > size[0]}
        apart = [m and e not in stay for e, m in enumerate(self.marked)]
        for e in range(1, len(apart)):
            apart[e] = apart[e] or apart[self.parents[e]]
        return apart

    def blocks(self) -> list[tuple[int, int, str]]:
        """``path, element, text`` of each block, without skipped parts."""
        apart = self._set_apart()
        joined = [(path, e, " ".join("".join(t for t, at in parts if not apart[at]).split())) for path, e, parts in self.found]
        return [b for b in joined if b[2]]

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
        if not any(self.counts[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.counts.subtract(t for t, *_ in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append((" ", self.open[-1][2] if self.open else 0))
        if tag not in INLINE and tag != "br":
            self.end_block()
            if tag in ENDS_P:
                self._close({"p"}, {"div", "article", "section", "td", "li", "body"})
            if tag in SAME_ENDS:
                self._close({tag}, {"ul", "ol", "table", "dl"})
        if tag in VOID:
            return
        inside = bool(self.open) and self.open[-1][1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).split()
        outer_header = tag == "header" and not (self.counts["article"] or self.counts["main"])
        # Headings often have ids made from their text, so a name says something of containers only.
        marked = tag in CONTAINERS and any(map(MARKED.fullmatch, names))
        parent = self.open[-1][2] if self.open else 0
        self.parents.append(parent)
        inline = tag in INLINE
        self.path.append(self.path[parent] if inline else self.paths.setdefault((self.path[parent], tag), len(self.paths)))
        self.block.append(self.block[parent] if inline else len(self.tags))
        self.counts[tag] += 1
        self.open.append((tag, inside or tag in SKIPPED, len(self.tags)))
        self.tags.append(tag)
        self.marked.append(marked or outer_header or tag == "form")

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
        self._close({tag}, set() if tag not in INLINE else {"p", "div", "article", "li", "td"})

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.parts.append((data, self.open[-1][2] if self.open else 0))


def _around(a: int, b: int, parents: list[int]) -> int:
    """The nearest element that contains both."""
    while a != b:
        a, b = (parents[a], b) if a > b else (a, parents[b])
    return a


def _widened(chosen: list[int], best: list[int], heads: list[int], tags: list[str], parents: list[int]) -> list[bool]:
    """Whether each element lies in the content around the chosen blocks.

    That is the article around each of them, else the main element. On a page
    with neither it is what contains the best blocks, and the headline too
    unless only the whole page does.
    """
    outer = {"article": [0] * len(tags), "main": [0] * len(tags)}
    for tag, of in outer.items():
        for e in range(1, len(tags)):
            of[e] = of[parents[e]] or (e if tags[e] == tag else 0)
    roots = {outer["article"][e] or outer["main"][e] for e in chosen} - {0}
    if not roots:
        homes = [e if tags[e] in ("div", "section", "td", "body") else parents[e] for e in best]
        root = homes[0]
        for e in homes:
            root = _around(root, e, parents)
        for e in heads[:1]:
            both = _around(root, e, parents)
            root = root if tags[both] in ("", "html", "body") else both
        roots = {root}
    within = [e in roots for e in range(len(tags))]
    for e in range(1, len(tags)):
        within[e] = within[e] or within[parents[e]]
    return within


def _scores(keys: list[int], texts: list[str]) -> dict[int, np.ndarray]:
    """Text length and punctuation summed per key, in order of appearance."""
    sums: dict[int, np.ndarray] = {}
    for key, text in zip(keys, texts):
        sums[key] = sums.get(key, 0) + np.array([len(text), len(PUNCTUATION.findall(text))], float)
    return sums


def _weight(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] * np.sqrt(1 + sums[..., 1])


def content_blocks(
    blocks: list[tuple[int, int, str]], above: list[int], tags: list[str], parents: list[int], threshold: float = THRESHOLD
) -> list[str]:
    """The blocks that carry the text of the page, from ``path, element, text`` of all.

    ``above`` is the parent of each path. Text length and punctuation are summed
    per path and smoothed over the neighbouring paths in page order. Paths of one
    container (a heading and its paragraphs) are fused, and containers far below
    the best one are not chosen. Of the elements on a chosen path, those far below
    the best one are left out again, such as a second article with a teaser.
    Whatever else lies in the content around the chosen ones stays too.
    """
    if not blocks:
        return []
    texts = [text for *_, text in blocks]
    by_path = _scores([p for p, *_ in blocks], texts)
    padded = np.pad(np.array(list(by_path.values())), ((1, 1), (0, 0)))
    score = _weight(0.8 * padded[1:-1] + 0.1 * (padded[:-2] + padded[2:]))
    fused: dict[int, float] = {}
    for path, s in zip(by_path, score.tolist()):
        fused[above[path]] = fused.get(above[path], 0.0) + s
    floor = threshold * max(fused.values())
    # Lists, quotes and sections inside a chosen container belong to it, unless that is the body.
    good, deep = [False] * len(above), [False] * len(above)
    for path in range(len(above)):
        up = above[path]
        chosen = fused.get(path, 0.0) >= floor > 0
        inner = up > 0 and above[up] > 0
        deep[path] = (chosen and inner) or (up >= 0 and deep[up])
        good[path] = chosen or deep[path]

    outer = [0] * len(tags)  # the article around each element, else the main element
    for e in range(1, len(tags)):
        up = outer[parents[e]]
        outer[e] = e if tags[e] == "article" and tags[up] != "article" else up or (e if tags[e] == "main" else 0)
    homes = [outer[e] or (e if tags[e] in ("div", "section", "td", "body") else parents[e]) for _, e, _ in blocks]
    by_home = {home: _weight(s) for home, s in _scores(homes, texts).items()}
    least = threshold * max(w for (p, *_), home in zip(blocks, homes) if good[above[p]] for w in [by_home[home]])
    kept = [good[above[p]] and by_home[home] >= least for (p, *_), home in zip(blocks, homes)]
    top = max(fused, key=fused.__getitem__)
    within = _widened(
        [e for (_, e, _), k in zip(blocks, kept) if k],
        [e for (p, e, _), k in zip(blocks, kept) if k and above[p] == top] or [e for (_, e, _), k in zip(blocks, kept) if k],
        [e for _, e, _ in blocks if tags[e] == "h1"],
        tags,
        parents,
    )
    return [text for (_, e, text), k in zip(blocks, kept) if k or within[e]]


def main_text(html: str) -> str:
    """The article of one page, one line per block; empty if there is none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    above = [up for up, _ in parser.paths]
    return "\n".join(content_blocks(parser.blocks(), above, parser.tags, parser.parents))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        b["text"] = [main_text(h) for h in b.pop("html")]
        b["n_chars"] = b["text"].str.len().astype("int64")
        yield b


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    A missing or empty page has an empty text; repeated rows repeat, and other
    columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("string"), "url", F.coalesce("html", F.lit("")).alias("html"))
    out = rows.mapInPandas(_extract, "page_id string, url string, text string, n_chars long")
    return out.withColumn("page_id", F.col("page_id").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of all pages of a data folder."""
    return extract_text(read(spark, data_dir, "pages"))
