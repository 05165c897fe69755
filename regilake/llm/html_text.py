"""Main text of web pages by belief propagation over the page's element tree.

Each element is content or not.  Its tag, names and text speak for one or the
other, and so do its parent and children.  Sum-product messages up and down the
tree combine all of this into a probability for every element.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.llm.labelled_pages import labelled_pages

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(script|style|noscript|template|textarea|select|iframe|svg|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MARKS = re.compile(r"\bdata-(article|other)\b")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names are told apart by this many letters, so that comment, comments and commentlist are one.
_STEM = 6

_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Lengths of an element's own text are told apart by these borders.
_LENGTHS = (0, 30, 90, 250)
_SENTENCE_ENDS = frozenset(".!?:;…。！？\"'”’»)")
#: Elements that only pages with more than an article have.
_OTHERS = frozenset("aside footer form header nav".split())
_SECTIONS = _OTHERS | {"article", "main"}
#: Elements that do not break a line of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike"
    " strong sub sup time tt u var".split()
)
#: Elements that end an open paragraph where they start.
_BLOCKS = frozenset(
    "address article aside blockquote center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hr li main menu nav ol p pre section summary table ul".split()
)
#: An element that starts here ends an open one of the first kinds, unless one of the second lies between.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
}
_PARAGRAPH = (("p",), ("td", "th", "table", "button"))


class Open:
    """Elements that have not ended yet, outermost first, and where each tag stands among them."""

    def __init__(self):
        self.stack: list[tuple[int, str]] = [(0, "page")]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def start(self, element: int, tag: str) -> None:
        self.places[tag].append(len(self.stack))
        self.stack.append((element, tag))

    def end(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """End the innermost element of ``tags`` and all in it, unless one of ``within`` lies between."""
        last = max((self.places[t][-1] for t in tags if self.places[t]), default=0)
        if last and all(not self.places[t] or self.places[t][-1] < last for t in within):
            while len(self.stack) > last:
                self.places[self.stack.pop()[1]].pop()


class Element:
    """An element with the text directly in it, and the text of all elements in it, links apart."""

    __slots__ = ("tag", "names", "parent", "size", "linked", "last", "below", "linked_below", "holds", "mark")

    def __init__(self, tag: str, names: list[str], parent: int, mark: str = ""):
        self.tag, self.names, self.parent, self.mark = tag, names, parent, mark
        self.size = self.linked = self.below = self.linked_below = 0
        self.last, self.holds = "", ()

    @property
    def is_part(self) -> bool:
        return bool(self.names) or self.tag in _SECTIONS

    def features(self) -> list[str]:
        length = sum(self.size > n for n in _LENGTHS)
        found = [f"tag {self.tag}", f"length {length}", *(f"name {n}" for n in self.names)]
        if self.last:
            found.append("sentence" if self.last in _SENTENCE_ENDS else "no sentence")
        if self.linked * 2 > self.size:
            found.append("linked")
        if self.linked_below * 2 > self.below:
            found.append("linked below")
        found += (f"page has {t}" for t in self.holds)
        return found


def parse(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Elements, parents first, and the page's text as (element, text); -1 is a line break."""
    elements, runs, open_ = [Element("page", [], -1)], [], Open()
    at = links = 0

    def text(part: str) -> None:
        if part:
            part = unescape(part)
            runs.append((open_.stack[-1][0], part))
            if bare := part.strip():
                element = elements[open_.stack[-1][0]]
                element.size += len(bare)
                element.linked += len(bare) if links else 0
                element.last = bare[-1]

    for m in _MARKUP.finditer(html):
        text(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = int(not m[2])
        if tag not in _INLINE:
            runs.append((-1, " "))
        if m[2]:
            open_.end((tag,))
        elif tag not in _EMPTY:
            names = [w.lower()[:_STEM] for x in _NAMES.findall(m[4]) for w in _WORD.findall("".join(x))] if m[4] else []
            if tag in _INLINE and (tag == "a" or not names):
                continue
            if tag in _BLOCKS:
                open_.end(*_PARAGRAPH)
            if tag in _ENDS:
                open_.end(*_ENDS[tag])
            mark = _MARKS.search(m[4]) if m[4] else None
            elements.append(Element(tag, names, open_.stack[-1][0], mark[1] if mark else ""))
            open_.start(len(elements) - 1, tag)
    text(html[at:])
    tags = {e.tag for e in elements}
    elements[0].holds = tuple(sorted(tags & _OTHERS)) + (("names",) if any(e.names for e in elements) else ())
    for element in reversed(elements):  # children follow their parents
        element.below += element.size
        element.linked_below += element.linked
        if element.parent >= 0:
            elements[element.parent].below += element.below
            elements[element.parent].linked_below += element.linked_below
    return elements, runs


class Model(NamedTuple):
    """Log potentials: of features for being content, and of states (parent's, child's).

    Children that start a part of their own, by tag or name, have other pair
    potentials than those that go on with what their parent is.
    """

    features: dict[str, float]
    pairs: dict[tuple[bool, int, int], float]


def train(pages: list[str], steps: int = 50, rate: float = 0.5, shrink: float = 0.03) -> Model:
    """Potentials learnt from pages whose articles are marked with data-article and data-other.

    A page without data-article is an article but for its other parts.  Potentials climb the likelihood,
    by what was observed less what the messages expect, in steps that shorten with
    the slopes seen so far.
    """
    trees = []
    for page in pages:
        elements, _ = parse(page)
        states = [int(all(e.mark != "article" for e in elements))]
        for e in elements[1:]:
            states.append({"article": 1, "other": 0}.get(e.mark, states[e.parent]))
        trees.append((elements, states))
    pairs = {(part, a, b): 0.0 if a == b else -2.0 for part in (False, True) for a in (0, 1) for b in (0, 1)}
    model, slopes = Model({}, pairs), Counter()

    def climb(key: object, old: float, slope: float) -> float:
        slope -= shrink * old
        slopes[key] += slope * slope
        return old + rate * slope / math.sqrt(slopes[key] + 1e-9)

    for _ in range(steps):
        slope: Counter[str] = Counter()
        pairs = dict.fromkeys(model.pairs, 0.0)
        for elements, states in trees:
            for e, state, (odds, above) in zip(elements, states, beliefs(elements, model)):
                missing = state - _share(odds)
                for f in e.features():
                    slope[f] += missing
                if e.parent >= 0:
                    pairs[e.is_part, states[e.parent], state] += 1
                    for k, expected in enumerate(above):
                        pairs[e.is_part, k // 2, k % 2] -= expected
        for f, x in slope.items():
            model.features[f] = climb(f, model.features.get(f, 0.0), x)
        for pair, x in pairs.items():
            model.pairs[pair] = climb(pair, model.pairs[pair], x)
    return model


def _share(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def _sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def beliefs(elements: list[Element], model: Model) -> Iterator[tuple[float, tuple[float, ...]]]:
    """Of each element, given all others: log odds of being content, and the
    probabilities of its parent's and its own state (neither, own, parent's, both)."""
    own = [[0.0, sum(model.features.get(f, 0.0) for f in e.features())] for e in elements]
    pairs = [[model.pairs[part, a, b] for a in (0, 1) for b in (0, 1)] for part in (False, True)]
    up: list[tuple[float, float]] = [(0.0, 0.0)] * len(elements)
    for k in range(len(elements) - 1, 0, -1):  # children follow their parents
        (o, c), (oo, oc, co, cc) = own[k], pairs[elements[k].is_part]
        up[k] = (_sum(oo + o, oc + c), _sum(co + o, cc + c))
        above = own[elements[k].parent]
        above[0] += up[k][0]
        above[1] += up[k][1]
    belief = [(0.0, 0.0)] * len(elements)
    belief[0] = (own[0][0], own[0][1])
    yield own[0][1] - own[0][0], ()
    for k in range(1, len(elements)):
        # What the parent believes without this element's own message.
        o, c = belief[elements[k].parent]
        o, c = o - up[k][0], c - up[k][1]
        top = max(o, c)
        o, c = o - top, c - top
        oo, oc, co, cc = pairs[elements[k].is_part]
        belief[k] = (own[k][0] + _sum(o + oo, c + co), own[k][1] + _sum(o + oc, c + cc))
        both = (o + oo + own[k][0], o + oc + own[k][1], c + co + own[k][0], c + cc + own[k][1])
        total = _sum(*belief[k])
        yield belief[k][1] - belief[k][0], tuple(math.exp(x - total) for x in both)


@lru_cache(maxsize=1)
def page_model() -> Model:
    """The model trained on the labelled pages of this package."""
    return train(labelled_pages())


def main_text(html: str, model: Model) -> str:
    """Text of a page's content elements, in page order, with single spaces."""
    elements, runs = parse(html)
    odds = [x for x, _ in beliefs(elements, model)]
    kept = (text for k, text in runs if k < 0 or odds[k] > 0)
    return " ".join("".join(kept).split())


def page_texts(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url and text.

    A null html or a page without content gives an empty text.  Ids may be null or
    repeated: every row is read for itself.
    """

    model = pages.sparkSession.sparkContext.broadcast(page_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), model.value) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    rows = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce("html", F.lit(""))
    )
    return rows.mapInArrow(extract, "page_id bigint, url string, text string")


def extracted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    texts = page_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
