"""Nearest vectors by a block matrix join on quantized products.

Vectors are scaled to length 1 and rounded to 8-bit numbers. Blocks of queries meet blocks of
candidates, and one matrix product gives all cosines of such a tile up to a known error: what
rounding took from a vector has a length, and no cosine can be off by more than those lengths
allow. Candidates that could still be among a query's nearest are computed again from the
original vectors in double precision, so the result is exact. Each tile hands on a query's best
few, which are merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stored

#: Vectors in a block of candidates and of queries. A tile's product has as many entries as both multiplied.
CANDIDATES = 16_384
QUERIES = 1024
#: Pairs computed in double precision at a time.
PAIRS = 100_000


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    return table.column("id").to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1).astype(np.float64)


def _quantized(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127 (as floats, whose sums stay exact here), their scale, norm and the length that rounding took."""
    norm = np.sqrt((vectors * vectors).sum(1))
    unit = vectors / norm[:, None]
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None])
    lost = np.sqrt(((unit - whole * scale[:, None]) ** 2).sum(1))
    return whole.astype(np.float32), scale, norm, lost


def _best(query: np.ndarray, candidate: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` largest scores, ties to the smaller candidate."""
    order = np.lexsort((candidate, -score, query))
    starts = np.flatnonzero(np.concatenate(([True], np.diff(query[order]) != 0)))
    turn = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[turn < k]


def tile(queries: tuple[np.ndarray, np.ndarray], candidates: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and cosines of each query's ``k`` nearest candidates other than itself."""
    (query_ids, q), (ids, c) = queries, candidates
    q_whole, q_scale, q_norm, q_lost = _quantized(q)
    c_whole, c_scale, c_norm, c_lost = _quantized(c)
    cosine = (q_whole @ c_whole.T) * q_scale[:, None].astype(np.float32) * c_scale.astype(np.float32)
    error = (q_lost[:, None] * (1 + c_lost) + c_lost + 1e-5).astype(np.float32)
    low = np.where(query_ids[:, None] == ids, -np.inf, cosine - error)
    reach = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
    row, column = np.nonzero((cosine + error >= reach[:, None]) & (low > -np.inf))
    found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for at in range(0, len(row), PAIRS):
        i, j = row[at:at + PAIRS], column[at:at + PAIRS]
        exact = (q[i] * c[j]).sum(1) / (q_norm[i] * c_norm[j])
        found = [np.concatenate(x) for x in zip(found, (query_ids[i], ids[j], exact))]
        keep = _best(*found, k)
        found = [x[keep] for x in found]
    return tuple(found)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows by cosine to each query among ``vectors`` (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. ``is_query`` marks the queries; every row but the query itself is a candidate, so a
    query has fewer results only where fewer candidates exist. Vectors that are null, empty or
    zero, or hold a null or non-finite number, take no part. Vectors of different length don't
    meet. Of rows that share a ``vec_id`` the smallest vector counts. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = stored(vectors.where(usable & F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                  .agg(F.min("embedding").alias("embedding")), "vectors")
    queries = rows.where(is_query)
    blocks, query_blocks = math.ceil(rows.count() / CANDIDATES), math.ceil(queries.count() / QUERIES)

    def dealt(df, own, n_own, other, n_other):
        key = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_own, 1))).cast("int")
        return df.select(F.col("vec_id").alias("id"), F.size("embedding").alias("length"), F.col("embedding").alias("vector"),
                         key.alias(own), F.explode(F.sequence(F.lit(0), F.lit(max(n_other, 1) - 1))).alias(other))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = tile(_matrix(left), _matrix(right), k) if len(left) and len(right) else ([], [], [])
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())],
                        ["query_id", "vec_id", "score"])

    key = ["length", "query_block", "block"]
    tiles = (dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*key)
             .cogroup(dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*key))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
