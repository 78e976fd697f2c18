"""Main text of web pages by boosted trees over DOM nodes.

Every block element of a page is a node with features: depth, place among its siblings, how much
text, how many links and tags its subtree has, and what the names, classes, ids and roles on the
way to it say. Gradient-boosted trees estimate whether a node lies in the page's article. They
learn from pages that mark their article by an ``article`` or ``main`` element. Each node is seen a
second time without names, so that pages with unhelpful markup are judged by their text, and the
article's nodes again as if they stood in a comment or notice, whose text can look like an article's.

A decision for each node alone could keep a paragraph of a dropped section. So all nodes of a page
are decided together: on the way down a page is first outside the article, then inside, and may
leave it once. Of all such choices the most probable one holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path
from .staging import stored

#: Pages to learn from, drawn by a hash of their id.
MAX_PAGES = 2000
TREES, DEPTH = 15, 4

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr "
                   "math maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
                   "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text a page does not show as text. A head holds no others, and may lack its end tag, so it needs no entry.
UNSEEN = frozenset("script style noscript template title textarea select button svg annotation annotation-xml iframe object audio video canvas".split())
#: Elements that a new one of the same group ends.
SIBLINGS = {t: frozenset(g.split()) for g in ("li", "dt dd", "tr", "td th", "option") for t in g.split()}
FURNITURE = frozenset("ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
                      "dialog disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices pager "
                      "pagination popup promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored "
                      "subscribe toolbar widget".split())
ARTICLE = frozenset("article content entry main post story".split())
#: Elements whose id can speak of furniture. Ids of headings, sections and other blocks are mostly made from a title, as in "related-work".
BOXES = frozenset("div ul ol table td".split())
NAMES = slice(8, 12)  # the features that names give


class Page(HTMLParser):
    """The block elements of a page, parents first, and its runs of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.own = [-1], ["html"], [(0, 0)]
        self.furniture = [False]  # by a whole tag, class or role name
        self.runs: list[tuple[int, str]] = []
        self.links, self.tags = [0], [0]
        self.open, self.text, self.link, self.unseen = [0], [], False, []
        self.feed(html)
        self.close()
        self._end_run()

    def _end_run(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.runs.append((self.open[-1], text))
        self.text = []

    def handle_starttag(self, tag, attrs):
        if self.unseen or tag in UNSEEN:
            if tag in UNSEEN:
                self.unseen.append(tag)
            return
        self.tags[self.open[-1]] += 1
        if tag in INLINE:
            self.link = self.link or tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self._end_run()
        self.link = False
        if tag in VOID or tag in ("html", "head", "body"):
            return
        if self.tag[self.open[-1]] == "p" or self.tag[self.open[-1]] in SIBLINGS.get(tag, ()):
            self.open.pop()
        whole = {tag, *(w for k, v in attrs if k in ("class", "role") for w in (v or "").lower().split())}
        names = {tag, *(w for name in whole - {tag} for w in re.findall("[a-z]+", name))}
        ids = {w for k, v in attrs if k == "id" for w in re.findall("[a-z]+", (v or "").lower())}
        telling = names | ids if tag in BOXES and "section" not in whole else names
        self.parent.append(self.open[-1])
        self.open.append(len(self.tag))
        self.tag.append(tag)
        self.own.append((len(telling & FURNITURE), len((names | ids) & ARTICLE)))
        self.furniture.append(bool(whole & FURNITURE))
        self.links.append(0)
        self.tags.append(0)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag):]
            return
        if tag in INLINE:
            self.link = self.link and tag != "a"
            return
        place = next((i for i in range(len(self.open) - 1, 0, -1) if self.tag[self.open[i]] == tag), 0)
        if place:
            self._end_run()
            self.link = False
            del self.open[place:]

    def handle_data(self, data):
        if not self.unseen:
            self.text.append(data)
            if self.link:
                self.links[self.open[-1]] += len(data)

    def features(self) -> np.ndarray:
        """One row per node."""
        n = len(self.tag)
        chars, runs, stops = np.zeros(n), np.zeros(n), np.zeros(n)
        for node, text in self.runs:
            chars[node] += len(text)
            runs[node] += 1
            stops[node] += text.count(".") + text.count(",")
        links, tags = np.array(self.links, float), np.array(self.tags, float)
        place, children, depth = np.zeros(n), np.zeros(n), np.zeros(n)
        furniture, article = np.array(self.own, float).T
        above = np.stack([furniture, article])
        for i in range(1, n):
            p = self.parent[i]
            place[i], depth[i] = children[p], depth[p] + 1
            children[p] += 1
            above[:, i] += above[:, p]
        sums = np.stack([chars, runs, stops, links, tags])
        for i in range(n - 1, 0, -1):
            sums[:, self.parent[i]] += sums[:, i]
        chars, runs, stops, links, tags = sums
        siblings = children[np.maximum(self.parent, 0)]
        per = 1 / np.maximum(chars, 1)
        return np.stack([depth, place / np.maximum(siblings, 1), siblings, np.log1p(chars), links * per, tags * per, 100 * stops * per,
                         np.log1p(chars / np.maximum(runs, 1)), above[0], above[1], furniture, article, chars / max(chars[0], 1)], 1)


def chosen_text(page: Page, probability: np.ndarray) -> str:
    """The runs of text of the nodes in the most probable choice of an article."""
    p = np.clip(probability, 1e-4, 1 - 1e-4)
    inside, outside = np.log(p).tolist(), np.log(1 - p).tolist()
    left = list(outside)  # below a node that left the article, nothing comes back
    for i in range(len(inside) - 1, 0, -1):
        parent = page.parent[i]
        inside[parent] += max(inside[i], left[i])
        outside[parent] += max(outside[i], inside[i])
        left[parent] += left[i]
    state = ["in" if inside[0] > outside[0] else "out"]
    for i in range(1, len(inside)):
        above = state[page.parent[i]]
        state.append("left" if above == "left" else ("in" if inside[i] > left[i] else "left") if above == "in"
                     else "in" if inside[i] > outside[i] else "out")
    return "\n\n".join(text for node, text in page.runs if state[node] == "in")


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and labels of the nodes of pages that mark their article."""
    for batch in batches:
        rows, labels = [np.zeros((0, 13))], [np.zeros(0)]
        for html in batch.column("html").to_pylist():
            page = Page(html or "")
            if not {"article", "main"} & set(page.tag):
                continue
            inside = [False] * len(page.tag)
            for i in range(1, len(inside)):
                inside[i] = (inside[page.parent[i]] or page.tag[i] in ("article", "main")) and not page.furniture[i]
            found = page.features()
            nameless = found.copy()
            nameless[:, NAMES] = 0
            within, below = found[inside], nameless[inside]
            within[:, [8, 10]] = below[:, 8] = 1
            rows += [found, nameless, within, below]
            labels += [inside, inside, np.zeros(len(within)), np.zeros(len(below))]
        rows = np.concatenate(rows)
        yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), pa.array(np.concatenate(labels).astype(float))],
                                         ["features", "label"])


def fit_trees(pages: DataFrame) -> list[tuple[np.ndarray, ...]]:
    """Trees as arrays (feature or -1, threshold, left, right, weighted value) from up to ``MAX_PAGES`` of ``pages`` (``page_id``, ``html``).

    Without pages that mark an article there are no trees.
    """
    ids = pages.where("page_id is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id")).limit(MAX_PAGES)
    sample = pages.select("page_id", "html").join(F.broadcast(ids), "page_id").select("html")  # at most MAX_PAGES ids
    nodes = stored(sample.mapInArrow(_examples, "features array<double>, label double"), "nodes")
    if nodes.agg(F.count_distinct("label")).first()[0] < 2:
        return []
    data = nodes.select(array_to_vector("features").alias("features"), "label")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(data)
    path = fresh_path(pages.sparkSession, "trees")
    model.save(path)  # the saved tables are how Spark shows a tree's nodes
    saved = pages.sparkSession.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    trees = []
    for tree, weight in enumerate(model.treeWeights):
        own = [r for r in saved if r["treeID"] == tree]
        trees.append((np.array([r["split"]["featureIndex"] if r["leftChild"] >= 0 else -1 for r in own]),
                      np.array([r["split"]["leftCategoriesOrThreshold"][0] if r["leftChild"] >= 0 else 0.0 for r in own]),
                      np.array([r["leftChild"] for r in own]), np.array([r["rightChild"] for r in own]),
                      np.array([r["prediction"] * weight for r in own])))
    return trees


def article_probability(trees: list[tuple[np.ndarray, ...]], features: np.ndarray) -> np.ndarray:
    """What the trees say of each row; without trees, whether its names speak for an article."""
    if not trees:
        return np.where(features[:, 8] > 0, 0.1, np.where(features[:, 9] > 0, 0.9, 0.6))
    total = np.zeros(len(features))
    rows = np.arange(len(features))
    for feature, threshold, left, right, value in trees:
        at = np.zeros(len(features), np.int64)
        for _ in range(DEPTH):
            split = feature[at]
            at = np.where(split < 0, at, np.where(features[rows, split] <= threshold[at], left[at], right[at]))
        total += value[at]
    return 1 / (1 + np.exp(-2 * total))


def extract_text(pages: DataFrame, trees: list[tuple[np.ndarray, ...]]) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks of the article are joined by an empty line, with single spaces inside. Pages without an
    article, empty or null ones too, have an empty text. Repeated rows each get a row; other columns
    are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                found = [Page(html or "") for html in part.column("html").to_pylist()]
                features = [p.features() for p in found]
                probability = np.split(article_probability(trees, np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
                texts = [chosen_text(*x) for x in zip(found, probability)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
