"""Main text of web pages, by a graphical model over the page's elements.

Every block element is main text or not.  Its tag, names, links and length speak
for one or the other, and so does its parent: text blocks gather inside one
element, menus inside another.  These parent-child potentials make the page a
tree-structured model.  Messages passed up to the root and down again give each
element its exact probability of being main text.
"""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.batches import map_batches, read_table
from tableferry.llm.page_samples import labelled_pages

# Elements whose content is never text to read.
SKIPPED = frozenset("script style template noscript head title svg math iframe object select option textarea button canvas audio video datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What may stand in a head, or start while it is open; all else ends it, as </head> can be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# What an element's start tag ends, if it is still open, and where the search stops.
CLOSES = {
    "li": ("li", ("ul", "ol")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "option": ("option", ("select",)),
    "tr": ("tr td th", ("table",)), "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table")),
}
NAME = re.compile(r"[a-z]+")
EPOCHS = 250
RATE = 0.3
DECAY = 0.0003


class Element:
    __slots__ = ("features", "linked", "main", "names", "parent", "size", "tag")

    def __init__(self, tag: str, parent: int, names: list[str], main: bool | None):
        self.tag, self.parent, self.names, self.main = tag, parent, names, main
        self.size = self.linked = 0


class PageReader(HTMLParser):
    """Reads a page into block elements, parents first, and blocks of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1, [], None)]
        self.blocks: list[tuple[int, list[str]]] = []  # element and text parts
        self.open: list[tuple[str, int]] = [("html", 0)]  # tags, and the block element they are or lie in
        self.skipped = self.links = 0
        self.new_block = True

    def _close(self, place: int) -> None:
        for tag, _ in reversed(self.open[place:]):
            # skipped elements stand in a line, like a picture
            self.new_block |= tag == "head" or not self.skipped and tag not in INLINE
            self.skipped -= tag in SKIPPED
            self.links -= tag == "a"
        del self.open[place:]

    def _close_open(self, tags: str, limits: tuple[str, ...]) -> None:
        wanted, first = tags.split(), None
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] in limits:
                break
            if self.open[place][0] in wanted:
                first = place
        if first is not None:
            self._close(first)

    def _end_head(self) -> None:
        if self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self._close_open("head", ("template",))
        elif tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            self.new_block |= tag == "hr"
            return
        if tag in CLOSES:
            self._close_open(*CLOSES[tag])
        elif tag not in INLINE and tag not in SKIPPED and not self.skipped:
            self._close_open("p", ("td", "th", "table", "button"))
        inside = self.open[-1][1]
        if tag not in INLINE and tag not in SKIPPED and not self.skipped:
            given = dict(attrs)
            names = list(dict.fromkeys(NAME.findall(" ".join(given.get(k) or "" for k in ("class", "id", "role")).lower())))
            main = given.get("data-main")
            self.elements.append(Element(tag, inside, names, self.elements[inside].main if main is None else main == "1"))
            inside = len(self.elements) - 1
            self.new_block = True
        self.skipped += tag in SKIPPED
        self.links += tag == "a"
        self.open.append((tag, inside))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            # in HTML only these end with their own start tag
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                self._close(place)
                return

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if self.skipped:
            return
        element = self.open[-1][1]
        if self.new_block or not self.blocks or self.blocks[-1][0] != element:
            if not data.strip():
                return
            self.blocks.append((element, []))
            self.new_block = False
        self.blocks[-1][1].append(data)
        words = data.count(" ") + bool(data.strip())
        self.elements[element].size += words
        self.elements[element].linked += words if self.links else 0


def read_page(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """A page's elements, with their features, and its text blocks in order."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    for element in reader.elements:
        length = "none" if not element.size else "short" if element.size < 6 else "medium" if element.size < 20 else "long"
        linked = "links" if element.linked * 2 > element.size else "plain"
        element.features = ["any", f"<{element.tag}>", f"{length} {linked}", *{f".{name}" for name in element.names}]
    blocks = [(element, " ".join("".join(parts).split())) for element, parts in reader.blocks]
    return reader.elements, [(element, text) for element, text in blocks if text]


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class TreeModel:
    """Weights of features for main text, and potentials of parent-child states."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.pair = [[0.0, 0.0], [0.0, 0.0]]  # [parent is main][child is main]

    def beliefs(self, elements: list[Element]) -> tuple[list[float], list[float], list[float]]:
        """By sum-product: each element's log-odds of being main text, and the
        parts of it from its own subtree and, at its parent, from elsewhere."""
        (p00, p01), (p10, p11) = self.pair
        below = [sum(self.weights.get(f, 0.0) for f in e.features) for e in elements]
        upward = [0.0] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            upward[i] = _log_sum(p10, p11 + below[i]) - _log_sum(p00, p01 + below[i])
            below[elements[i].parent] += upward[i]
        total, elsewhere = below[:], [0.0] * len(elements)
        for i in range(1, len(elements)):
            elsewhere[i] = total[elements[i].parent] - upward[i]
            total[i] += _log_sum(p01, p11 + elsewhere[i]) - _log_sum(p00, p10 + elsewhere[i])
        return total, below, elsewhere

    def main_text(self, html: str | None) -> str:
        """The blocks likelier main text than not, one a line."""
        elements, blocks = read_page(html or "")
        total, _, _ = self.beliefs(elements)
        return "\n".join(text for element, text in blocks if total[element] > 0)


def train(pages: list[str]) -> TreeModel:
    """Fit by gradient ascent on the likelihood of marked pages (``data-main``)."""
    model, trees = TreeModel(), [read_page(page)[0] for page in pages]
    count = sum(map(len, trees))
    for _ in range(EPOCHS):
        slopes, pair = defaultdict(float), [[0.0, 0.0], [0.0, 0.0]]
        for elements in trees:
            total, below, elsewhere = model.beliefs(elements)
            for i, element in enumerate(elements):
                missing = bool(element.main) - 1 / (1 + math.exp(-total[i]))
                for feature in element.features:
                    slopes[feature] += missing
                if i:
                    joint = [[model.pair[s][t] + s * elsewhere[i] + t * below[i] for t in (0, 1)] for s in (0, 1)]
                    top = max(map(max, joint))
                    mass = sum(math.exp(x - top) for row in joint for x in row)
                    for s in (0, 1):
                        for t in (0, 1):
                            pair[s][t] -= math.exp(joint[s][t] - top) / mass
                    pair[bool(elements[element.parent].main)][bool(element.main)] += 1
        for feature, slope in slopes.items():
            model.weights[feature] += RATE * (slope / math.sqrt(count) - DECAY * model.weights[feature])
        for s in (0, 1):
            for t in (0, 1):
                model.pair[s][t] += RATE * (pair[s][t] / math.sqrt(count) - DECAY * model.pair[s][t])
    return model


@functools.lru_cache(maxsize=1)
def default_model() -> TreeModel:
    """The model trained on the package's own labelled pages."""
    return train(labelled_pages())


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``text`` is the article without what surrounds it, a block a line; empty for
    a null or empty page and where nothing reads like main text.  Each row is
    read alone, so null or repeated ids do no harm.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def extract(page_id, url, html):
        text = [shared.value.main_text(page) for page in html]
        return {"page_id": page_id, "url": url, "text": text, "n_chars": list(map(len, text))}

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_batches(rows, extract, "page_id long, url string, text string, n_chars long")


def extract_corpus(spark: SparkSession, source_root: str) -> DataFrame:
    """Extract the main text of the pages table."""
    return extract_main_text(read_table(spark, source_root, "pages"))
