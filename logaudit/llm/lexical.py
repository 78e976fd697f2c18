"""Ranked lexical search: the best documents for each query text, exactly, by a ball tree.

A document is a sparse vector with one impact per term, a query one with its term weights, and
the score is their inner product. Documents are handled in blocks, each within one task. A block's
vectors are arranged in a binary tree, in which a node knows the centre and radius of all vectors
below it. No document there can score more than the product of query and centre plus that of the
query's length and the radius. Nodes are visited from the highest bound down, until none is left
that can reach the scores already found; leaves are scored in whole numbers.

Queries are taken in groups of bounded size, and only terms of a group's queries enter the vectors.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import stored
from .words import parts, word_hashes

#: Bytes of query text in a group, term entries and documents in a tree, and documents in a leaf.
GROUP_BYTES = 100_000
TREE_ENTRIES = 2_000_000
TREE_DOCS = 30_000
LEAF_DOCS = 64
#: Share by which a bound is raised, far above the rounding error of its sums.
SLACK = 1e-9

#: Bytes of terms: digits, letters and every byte of a non-ASCII character.
TERM_BYTES = np.zeros(256, dtype=bool)
TERM_BYTES[48:58] = TERM_BYTES[97:123] = TERM_BYTES[128:] = True

# The same ranking in SQL (DuckDB dialect), for checking the Spark job.
RANKED_DOCUMENTS_SQL = r"""
WITH terms AS (
  SELECT row_number() OVER () AS d, doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents),
size AS (SELECT count(*)::BIGINT AS n_docs, sum(len(words))::BIGINT AS n_words FROM terms WHERE len(words) > 0),
tf AS (
  SELECT d, doc_id, len(words) AS n, word, count(*) AS tf
  FROM (SELECT d, doc_id, words, unnest(words) AS word FROM terms) GROUP BY d, doc_id, len(words), word),
weight AS (
  SELECT word, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM tf, size GROUP BY word, n_docs),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word
  FROM benchmark),
scored AS (
  SELECT item_id, d, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * n_docs) // n_words))))::BIGINT AS score
  FROM asked JOIN tf USING (word) JOIN weight USING (word), size GROUP BY item_id, d, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


class Queries:
    """A group of queries: their ids, their distinct terms in ascending order, and how often each query has each of its terms."""

    def __init__(self, rows):
        bags: dict = {}
        words, first = word_hashes(pa.array([r["text"] for r in rows], pa.string()), TERM_BYTES)
        for i, row in enumerate(rows):
            bags.setdefault(row["item_id"], Counter()).update(words[first[i]:first[i + 1]].tolist())
        self.ids = list(bags)
        self.terms = np.unique(words)
        self.bags = [(np.searchsorted(self.terms, np.fromiter(b, np.uint64, len(b))), np.fromiter(b.values(), np.int64, len(b)))
                     for b in bags.values()]


def _vectors(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                words, first = word_hashes(part.column("text"), TERM_BYTES)
                n = np.diff(first)
                place = np.searchsorted(terms, words)
                known = np.flatnonzero(terms[np.minimum(place, len(terms) - 1)] == words) if len(terms) else np.zeros(0, np.int64)
                owner = np.repeat(np.arange(len(n)), n)[known]
                entry, tf = np.unique(owner << 32 | place[known], return_counts=True)
                owner = entry >> 32
                some = np.flatnonzero(n)
                begins = np.append(np.searchsorted(owner, some), len(owner)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(some)), pa.array(n[some], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(begins), pa.array((entry & 0xFFFFFFFF).astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(begins), pa.array(tf.astype(np.int32)))], ["doc_id", "n", "terms", "tf"])
    return run


def _document_counts(n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_terms, np.int64)
        for batch in batches:
            found += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(found[some])], ["term", "df"])
    return run


class BallTree:
    """A binary tree over sparse vectors (``begins``, ``terms``, ``values``) with the centre and radius of each node.

    Node 0 is the root and the children of node i are 2i + 1 and 2i + 2. ``order`` lists the vectors so that
    each node has those from ``low[node]`` up to ``high[node]``.
    """

    def __init__(self, begins: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int, leaf: int = LEAF_DOCS):
        self.n_terms, n = n_terms, len(begins) - 1
        depth = max(0, math.ceil(math.log2(max(n, 1) / leaf)))
        self.leaves_from = 2 ** depth - 1
        nodes = 2 * self.leaves_from + 1
        self.low, self.high = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        self.centre, self.radius = np.zeros((nodes, n_terms)), np.zeros(nodes)
        self.high[0] = n
        self.order = np.arange(n)
        self.begins, self.terms, self.values = begins, terms, values
        norms = np.add.reduceat(values * values, begins[:-1]) if n else np.zeros(0)
        for node in range(nodes):
            low, high = self.low[node], self.high[node]
            if low == high:
                continue
            rows = self.order[low:high]
            entries, starts = self.entries(rows)
            columns, cells = terms[entries], values[entries]
            centre = np.bincount(columns, cells, n_terms) / len(rows)
            self.centre[node] = centre
            apart = self._distances(centre, columns, cells, starts, norms[rows])
            self.radius[node] = math.sqrt(apart.max())
            if node >= self.leaves_from:
                continue
            # Halves by which of two far vectors is nearer.
            one = self._dense(rows[apart.argmax()])
            from_one = self._distances(one, columns, cells, starts, norms[rows])
            other = self._dense(rows[from_one.argmax()])
            side = from_one - self._distances(other, columns, cells, starts, norms[rows])
            half = len(rows) // 2
            self.order[low:high] = rows[np.argpartition(side, half)]
            left, right = 2 * node + 1, 2 * node + 2
            self.low[left], self.high[left] = low, low + half
            self.low[right], self.high[right] = low + half, high

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all entries of the vectors ``rows``, and where each vector begins among them."""
        sizes = self.begins[rows + 1] - self.begins[rows]
        starts = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.begins[rows] - starts, sizes), starts

    def _dense(self, row: int) -> np.ndarray:
        out = np.zeros(self.n_terms)
        out[self.terms[self.begins[row]:self.begins[row + 1]]] = self.values[self.begins[row]:self.begins[row + 1]]
        return out

    @staticmethod
    def _distances(point, columns, cells, starts, norms) -> np.ndarray:
        """Squared distances from a point, never too small by more than the slack."""
        square = float(point @ point)
        return np.maximum(norms + square - 2 * np.add.reduceat(point[columns] * cells, starts), 0) + SLACK * (norms + square)


def best_documents(ids: np.ndarray, begins: np.ndarray, terms: np.ndarray, impacts: np.ndarray, bags: list, weights: np.ndarray,
                   k: int, leaf: int = LEAF_DOCS) -> Iterator[tuple[int, int, int]]:
    """Query number, document and score of the ``k`` best documents of a block for every query. Each document has a term at least."""
    # Bounds hold under any scaling of the axes that queries undo; the root of the weight keeps them close.
    scale = np.sqrt(weights.astype(float))
    tree = BallTree(begins, terms, impacts * scale[terms], len(weights), leaf)
    starts = {}
    for number, (own, times) in enumerate(bags):
        asked = scale[own] * times
        bounds = (tree.centre[:, own] @ asked + math.sqrt(float(asked @ asked)) * tree.radius) * (1 + SLACK) + 1
        whole = np.zeros(len(weights), np.int64)
        whole[own] = weights[own] * times
        best: list[tuple[int, int]] = []  # score and negated id, the worst first
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(best) == k and -bound < best[0][0]:
                break
            if node < tree.leaves_from:
                for child in (2 * node + 1, 2 * node + 2):
                    if tree.low[child] < tree.high[child]:
                        heapq.heappush(waiting, (-bounds[child], child))
                continue
            if node not in starts:
                rows = tree.order[tree.low[node]:tree.high[node]]
                entries, first = tree.entries(rows)
                starts[node] = ids[rows], terms[entries], impacts[entries], first
            docs, columns, cells, first = starts[node]
            scores = np.add.reduceat(whole[columns] * cells, first)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                found = (int(scores[i]), -int(docs[i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        for score, doc in best:
            yield number, -doc, score


def _search(queries: Queries, weights: np.ndarray, n_docs: int, n_words: int, k: int):
    def answers(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(batches).combine_chunks()
        ids, n = block.column("doc_id").to_numpy(), block.column("n").to_numpy()
        lists = block.column("terms").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        terms, tf = lists.flatten().to_numpy(), block.column("tf").combine_chunks().flatten().to_numpy().astype(np.int64)
        impacts = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(25 + 75 * n * n_docs // n_words, sizes))
        found = list(best_documents(ids, np.concatenate(([0], np.cumsum(sizes))), terms, impacts, queries.bags, weights, k))
        number, doc, score = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array([queries.ids[i] for i in number], pa.int64()), pa.array(doc, pa.int64()),
                                           pa.array(score, pa.int64())], ["item_id", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, entries, docs = [], 0, 0
        for batch in batches:
            block.append(batch)
            entries, docs = entries + len(batch.column("terms").flatten()), docs + len(batch)
            if entries >= TREE_ENTRIES or docs >= TREE_DOCS:
                yield answers(block)
                block, entries, docs = [], 0, 0
        if docs:
            yield answers(block)
    return run


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of ``docs`` (``doc_id``, ``text``) for every row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Terms are runs of digits, letters and
    non-ASCII characters, with A-Z as a-z; rare ones weigh more, repeats in a document count less and less, and long
    documents need more of them. Equal scores rank by smaller ``doc_id``; documents without a term of the query
    aren't returned. Null and empty texts have no terms. Rows of ``queries`` with the same ``item_id`` are one query with
    the terms of each distinct text. Repeated rows of ``docs`` are documents of their own. A row without ``doc_id`` counts in
    the statistics and is never returned. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = stored(queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text <> ''").distinct(), "queries")
    groups = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for group in range(groups):
        asked = Queries(queries.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect())
        if not len(asked.terms):
            continue
        vectors = stored(docs.mapInArrow(_vectors(asked.terms), "doc_id long, n long, terms array<int>, tf array<int>"), "term-vectors")
        n_docs, n_words = vectors.agg(F.count("*"), F.sum("n")).first()
        counts = vectors.select("terms").mapInArrow(_document_counts(len(asked.terms)), "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
        df = np.zeros(len(asked.terms), np.int64)
        for row in counts.collect():  # one row for each term of the group at most
            df[row["term"]] = row["df"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        found = found.union(vectors.where("size(terms) > 0 and doc_id is not null").mapInArrow(
            _search(asked, weights, n_docs, n_words or 1, k), found.schema))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
