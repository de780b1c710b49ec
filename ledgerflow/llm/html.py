"""Main text of web pages: boosted trees judge DOM nodes, a hierarchical decoding picks them.

Each element is described by its tag, the words in its class, id and role, its depth, how much
text and how many links its subtree holds, and how it compares with its siblings. Gradient-boosted
trees give the odds that it belongs to the article. The choice of elements then goes down the tree:
an element is kept only inside kept ones, and only if it and the best choice below it speak for it
on balance, so no part of a rejected menu, and no rejected advert in an article, gets into the text.

The trees are fitted on at most ``TRAINING_PAGES`` pages, in the order of a hash of their id. Pages
that mark their parts teach them: what lies in an article or main element belongs to the text; what
lies in a menu, header, footer, sidebar, form, advert, notice or comment section doesn't.

Odd rows: a null or empty page has an empty text. Very long pages are read whole, in time that grows with
their length. Cut-off and badly nested markup is read as far as
it goes. Repeated rows are read one by one. If no page marks its parts, only their names decide.
"""

from __future__ import annotations

import re
from ast import literal_eval
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read

TRAINING_PAGES = 1000
TREES, DEPTH, RATE = 30, 3, 0.3

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never running text.
SILENT = frozenset("script style noscript template head title svg iframe object select button textarea".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
#: Which open elements a new one ends.
ENDS = dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(), ("p",))
ENDS |= {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
TAGS = ("p", "h1", "h2", "h3", "div", "section", "ul", "li", "a", "table", "blockquote", "article", "main", "nav", "header", "footer", "aside")
ARTICLE = frozenset(("article", "main"))
OTHER = frozenset(("nav", "header", "footer", "aside"))
#: Words in class, id or role that name what an element is for.
GOOD_NAMES = frozenset("article articlebody body content entry main post story text".split())
BAD_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header "
    "login menu nav navbar navigation newsletter notice pagination popup promo related reply replies respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
NAMES = re.compile(r"[A-Z]?[a-z]+")
#: A name such as "with-sidebar" says what else the page has, not what the element is.
LAYOUT = re.compile(r"(?:^|\s)(?:with|without|has|no)-\S*")


class Node:
    __slots__ = ("above", "bad", "chars", "content", "depth", "elements", "good", "links", "number", "own", "tag")

    def __init__(self, tag: str, above: Node | None, number: int, names: set[str]):
        self.tag, self.above, self.number = tag, above, number
        self.depth = above.depth + 1 if above else 0
        self.good, self.bad = bool(names & GOOD_NAMES), bool(names & BAD_NAMES)
        #: Texts and elements in order; characters of text in it alone, in all, in links; elements in all.
        self.content: list = []
        self.own = self.chars = self.links = 0
        self.elements = 1


class Page(HTMLParser):
    """The elements of a page in order, without silent ones."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", None, 0, set())]
        self.open, self.silent = [self.nodes[0]], []
        #: Open elements by tag, so that ends without a beginning aren't looked for.
        self.by_tag: Counter[str] = Counter()
        self.feed(html)
        self.close()
        for node in reversed(self.nodes):
            node.chars += node.own
            if node.tag == "a":
                node.links = node.chars
            if node.above:
                node.above.chars += node.chars
                node.above.links += node.links
                node.above.elements += node.elements

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
        elif tag in SILENT:
            self.silent.append(tag)
        elif tag in VOID:
            self.open[-1].content.append(" " if tag in ("br", "hr") else "")
        elif tag not in ("html", "body"):
            ended = ENDS.get(tag, ())
            for i in range(len(self.open) - 1, 0, -1) if ended else ():
                if self.open[i].tag in ended:
                    self._end(i)
                    break
                if self.open[i].tag not in INLINE:
                    break
            names = {x.lower() for key, value in attrs if key in ("class", "id", "role", "itemprop") for x in NAMES.findall(LAYOUT.sub(" ", value or ""))}
            node = Node(tag, self.open[-1], len(self.nodes), names)
            self.open[-1].content.append(node)
            self.open.append(node)
            self.by_tag[tag] += 1
            self.nodes.append(node)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent[-1] or tag == "body":
                self.silent.pop()
            return
        for i in range(len(self.open) - 1, 0, -1) if self.by_tag[tag] else ():
            if self.open[i].tag == tag:
                self._end(i)
                return

    def _end(self, first: int) -> None:
        self.by_tag.subtract(node.tag for node in self.open[first:])
        del self.open[first:]

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.open[-1].content.append(data)
            self.open[-1].own += len(data.strip())

    def other(self, node: Node) -> bool:
        """Whether an element is a part beside the article. A form that holds most of the text wraps the page."""
        if node.tag == "form":
            return 2 * node.chars < self.nodes[0].chars
        return node.bad or node.tag in OTHER

    def features(self) -> np.ndarray:
        rows, total = [], max(1, self.nodes[0].chars)
        #: What the nearest name above or at an element says it's for.
        named: list[int] = []
        for node in self.nodes:
            up = node.above or node
            good, bad = node.good or node.tag in ARTICLE, self.other(node)
            named.append(-1 if bad else 1 if good else named[up.number] if named else 0)
            rows.append((
                named[-1], node.depth, np.log1p(node.chars), node.chars / node.elements,
                node.links / max(1, node.chars), node.chars / total, node.chars / max(1, up.chars), len(up.content),
                *(node.tag == tag for tag in TAGS),
            ))
        return np.array(rows, np.float32)

    def marked(self) -> np.ndarray:
        """1 for elements in an article, 0 for those in another part, -1 if the page doesn't say."""
        marks: list[int] = []
        for node in self.nodes:
            mark = marks[node.above.number] if node.above else -1
            if self.other(node):
                mark = 0
            elif mark != 0 and node.tag in ARTICLE:
                mark = 1
            marks.append(mark)
        return np.array(marks)

    def text(self, odds: np.ndarray) -> str:
        """The text of the elements that the decoding keeps."""
        weight = np.array([node.own + 0.2 * node.chars for node in self.nodes]) * odds
        for node in reversed(self.nodes[1:]):
            weight[node.above.number] += max(0.0, weight[node.number])
        parts: list[str] = []
        todo: list = [self.nodes[0]] if weight[0] > 0 else []
        while todo:
            item = todo.pop()
            if isinstance(item, str):
                parts.append(item)
            elif weight[item.number] > 0:
                gap = "" if item.tag in INLINE else " "
                todo += [gap, *reversed(item.content), gap]
        return " ".join("".join(parts).split())


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> tuple:
    """A regression tree: (value,) or (feature, threshold, tree below, tree above)."""
    best, split = (slope.sum() ** 2) / (curve.sum() + 1) + 1e-3, None
    if depth:
        for feature in range(x.shape[1]):
            for threshold in np.unique(np.quantile(x[:, feature], np.linspace(0, 0.95, 12), method="lower")):
                low = x[:, feature] <= threshold
                a, b = slope[low].sum(), curve[low].sum()
                gain = a**2 / (b + 1) + (slope.sum() - a) ** 2 / (curve.sum() - b + 1)
                if gain > best and not low.all():
                    best, split = gain, (feature, float(threshold), low)
    if not split:
        return (float(RATE * slope.sum() / (curve.sum() + 1)),)
    feature, threshold, low = split
    return feature, threshold, *(_grow(x[side], slope[side], curve[side], depth - 1) for side in (low, ~low))


def _value(tree: tuple, x: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(x), tree[0])
    return np.where(x[:, tree[0]] <= tree[1], _value(tree[2], x), _value(tree[3], x))


def fit(pages: list[str]) -> tuple[list[tuple], list[tuple]]:
    """Boosted trees that tell article elements from others, taught by the pages' own marks.

    The first are for pages that name nothing and have seen no names, the second for all others.
    """
    read_pages = [Page(page) for page in pages]
    #: Two elements by name alone, so that there is always something of either kind.
    names = [Page('<div class="content">text</div><div class="menu">text</div>')]
    x = np.concatenate([page.features() for page in read_pages + names])
    y = np.concatenate([page.marked() for page in read_pages] + [np.array([-1, 1, 0])])
    x, y = x[y >= 0], y[y >= 0]
    plain = x.copy()
    plain[:, 0] = 0
    return boosted(plain, y), boosted(x, y)


def boosted(x: np.ndarray, y: np.ndarray) -> list[tuple]:
    """Trees whose values add up to the odds that an element belongs to the article."""
    odds, trees = np.zeros(len(y)), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-odds))
        trees.append(_grow(x, y - p, p * (1 - p), DEPTH))
        odds += _value(trees[-1], x)
    return trees


def main_text(html: str | None, trees: tuple[list[tuple], list[tuple]]) -> str:
    if not html:
        return ""
    page = Page(html)
    x = page.features()
    return page.text(sum(_value(tree, x) for tree in trees[bool(x[:, 0].any())]))


def extract(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, ``text`` of the article and its length."""

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = sorted(html for batch in batches for html in batch["html"] if html)
        yield pd.DataFrame({"trees": [repr(fit(texts))]})

    # The ids are chosen first, so that no task gathers more whole pages than are learnt from.
    ids = pages.where("html is not null").select(F.col("page_id").alias("_id")).distinct()
    chosen = F.broadcast(ids.orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_PAGES))
    known = pages.where("html is not null").join(chosen, F.col("page_id").eqNullSafe(F.col("_id")), "left_semi")
    sample = known.groupBy("page_id").agg(F.min("html").alias("html")).select("html")
    row = sample.repartition(1).mapInPandas(fitted, "trees string").first()
    trees = pages.sparkSession.sparkContext.broadcast(row["trees"] if row else repr(fit([])))

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = literal_eval(trees.value)
        for batch in batches:
            yield batch.map(lambda html: main_text(html, model))

    return pages.select("page_id", "url", extracted(F.coalesce("html", F.lit(""))).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    return extract(read(spark, base, "pages", "page_id", "url", "html"))
