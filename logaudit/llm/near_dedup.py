"""Near-duplicate documents by MinHash with tensored bands.

Banded MinHash needs a table key of several minhashes for each of many tables. Here the
keys come from two small collections of half-keys instead: table (i, j) combines half-key
i of the first collection with half-key j of the second. Sixteen half-keys of two
minhashes give 64 tables of four, from 32 minhashes instead of 256. With similarity s,
a pair meets in some table with probability (1 - (1 - s^2)^8)^2: 0.9994 at 0.8.

Documents that meet, directly or over others, form a candidate cluster. Each cluster's
full shingle sets are compared exactly, so what the tables bring together by chance is
never linked, and no pairs leave a task. A cluster too large for one task is compared in
blocks, then one document of each group found stands for it in the next pass. What is still
apart meets again only where enough of its shingles occur in another group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import connected_components, stored
from .words import SHINGLE_BASE, mix, parts, powers, shingle_sets

#: Half-keys in each of the two collections, and minhashes in a half-key.
HALF_KEYS = 8
HALF_KEY_HASHES = 2
#: Shingles (of 8 bytes) in a block; one task compares one or two blocks at a time.
BLOCK_SHINGLES = 200_000


def half_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per non-empty set: the half-keys of both collections."""
    rng = np.random.default_rng(7)
    n = 2 * HALF_KEYS * HALF_KEY_HASHES
    a = rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**63, n, dtype=np.uint64)
    factors = powers(SHINGLE_BASE, HALF_KEY_HASHES + 1)[1:]
    keys = np.zeros((len(starts), 2 * HALF_KEYS), np.uint64)
    for i in range(n):
        keys[:, i // HALF_KEY_HASHES] += np.minimum.reduceat(shingles * a[i] + b[i], starts) * factors[i % HALF_KEY_HASHES]
    return mix(keys)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                shingles, offsets = shingle_sets(part.column("text"), size)
                counts = np.diff(offsets)
                some = np.flatnonzero(counts)
                keys = np.zeros((len(part), 2 * HALF_KEYS), np.uint64)
                name = np.zeros((len(part), 2), np.uint64)
                if len(some):
                    starts = offsets[:-1][some]
                    keys[some] = half_keys(shingles, starts)
                    for i, salt in enumerate((1, 2)):
                        name[some, i] = np.add.reduceat(mix(shingles ^ np.uint64(salt)), starts)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(name[:, 0].view(np.int64)),
                    pa.array(name[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * (2 * HALF_KEYS)), pa.array(keys.view(np.int64).ravel())),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "half_keys"])
    return run


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                shingles, offsets = shingle_sets(part.column("text"), size)
                sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("cluster"), part.column("blocks"), sets],
                    ["doc_id", "cluster", "blocks", "shingles"])
    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component, where sets with ``100 * |a & b| >= percent * |a | b|`` are linked.

    Exact, without trying all pairs. Components grow from their most typical set: every
    set that it links leaves the open ones. A later set looks only at open sets that
    share one of the rarest shingles of both: two similar sets must, since each can
    miss only so many of the other's.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, token, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((token, df[token], owner))
    token = token[order]  # each set's shingles, rarest first
    start = np.concatenate(([0], np.cumsum(sizes)))
    prefix = sizes - -(-sizes * percent // 100) + 1
    in_prefix = np.arange(len(token)) - np.repeat(start[:-1], sizes) < np.repeat(prefix, sizes)
    by_token = np.argsort(token[in_prefix], kind="stable")
    posting = owner[in_prefix][by_token]
    posting_start = np.concatenate(([0], np.cumsum(np.bincount(token[in_prefix], minlength=len(df)))))

    typical = np.argsort(-np.add.reduceat(df[token], start[:-1]) / sizes, kind="stable")
    component = np.full(n, -1)
    is_open = np.ones(n, bool)
    marked = np.zeros(len(df), bool)
    for seed in typical:
        if component[seed] >= 0:
            continue
        component[seed], is_open[seed], queue = seed, False, [seed]
        while queue:
            x = queue.pop()
            own = token[start[x]:start[x + 1]]
            near = [posting[posting_start[t]:posting_start[t + 1]] for t in own[:prefix[x]]]
            near = np.concatenate(near)
            near = np.unique(near[is_open[near]])
            near = near[(100 * sizes[near] >= percent * sizes[x]) & (100 * sizes[x] >= percent * sizes[near])]
            if not len(near):
                continue
            marked[own] = True
            lengths = sizes[near]
            at = np.concatenate(([0], np.cumsum(lengths)))
            places = np.arange(at[-1]) + np.repeat(start[near] - at[:-1], lengths)
            common = np.add.reduceat(marked[token[places]].astype(np.int64), at[:-1])
            marked[own] = False
            near = near[100 * common >= percent * (sizes[x] + lengths - common)]
            component[near], is_open[near] = seed, False
            queue.extend(near.tolist())
    return component


def _links(percent: int):
    def run(block: pa.Table) -> pa.Table:
        """Each document of a block that has links, with the smallest id that they reach there."""
        ids = block.column("doc_id").to_numpy()
        shingles = block.column("shingles").combine_chunks()
        sets = np.split(shingles.flatten().to_numpy().view(np.uint64), np.cumsum(shingles.value_lengths().to_numpy())[:-1])
        component = linked_sets(sets, percent)
        first = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(first, component, ids)
        first = first[component]
        return pa.table([pa.array(ids[ids != first]), pa.array(first[ids != first])], ["a", "b"])
    return run


def _blocks(shingles: Column) -> Column:
    return F.ceil(F.sum(shingles) / BLOCK_SHINGLES)


def cluster_links(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``-``b`` that join all similar documents of each cluster.

    ``members`` has ``doc_id``, ``cluster`` and ``blocks``, the number of blocks that the cluster fills.
    """
    # Texts move once to meet their clusters; what comes later reads the sets.
    sets = stored(docs.join(members, "doc_id").mapInArrow(
        _shingles(shingle_words), "doc_id long, cluster long, blocks long, shingles array<long>").where("size(shingles) > 0"), "cluster-sets")

    def within_blocks(of: DataFrame) -> DataFrame:
        dealt = of.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.greatest("blocks", F.lit(1))))
        return stored(dealt.groupBy("cluster", "block").applyInArrow(_links(percent), "a long, b long"), "block-links")

    links = within_blocks(sets)
    large = sets.where("blocks > 1").drop("blocks")
    if large.isEmpty():
        return links

    size = F.size("shingles")
    # The first document of each group found stands for it in the next pass, as long as that joins many groups.
    heads, before, found = large, large.count(), links
    while True:
        heads = stored(heads.join(found.select(F.col("a").alias("doc_id")), "doc_id", "left_anti"), "heads")
        left = heads.count()
        if 2 * left > before:
            break
        before = left
        found = within_blocks(heads.join(heads.groupBy("cluster").agg(_blocks(size).alias("blocks")), "cluster"))
        links = links.union(found)

    # A document can only be linked to another group if so much of its set occurs outside its own.
    groups = connected_components(links, "groups")
    large = stored(large.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "cluster", "shingles", F.coalesce("component", "doc_id").alias("group")), "grouped")
    each = large.select("doc_id", "cluster", "group", F.explode("shingles").alias("shingle"))
    across = (each.groupBy("cluster", "shingle").agg(F.min("group").alias("first"), F.max("group").alias("last"))
              .where("first < last").select("cluster", "shingle"))
    outside = each.join(across, ["cluster", "shingle"]).groupBy("doc_id").agg(F.count("*").alias("outside"))
    apart = stored(large.join(outside, "doc_id").where(100 * F.col("outside") >= percent * size).drop("outside"), "apart")

    # The other groups' blocks meet each other and those of the cluster's main group, which needn't meet among themselves.
    totals = apart.groupBy("cluster", "group").agg(F.sum(size).alias("n"), _blocks(size).alias("blocks"))
    main = totals.groupBy("cluster").agg(F.max(F.struct("n", "group", "blocks")).alias("main"), F.sum("n").alias("n"))
    main = main.select("cluster", F.col("main.group").alias("main"), F.col("main.blocks").alias("main_blocks"),
                       F.ceil((F.col("n") - F.col("main.n")) / BLOCK_SHINGLES).alias("blocks")).where("blocks > 0")
    name, in_main = F.xxhash64("doc_id"), F.col("group") == F.col("main")
    block = F.when(in_main, F.col("blocks") + F.pmod(name, "main_blocks")).otherwise(F.pmod(name, "blocks"))
    met = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1 + F.when(in_main, 0).otherwise(F.col("main_blocks")))
    tile = F.transform(met, lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))
    tiles = apart.join(main, "cluster").select("doc_id", "cluster", "shingles", F.explode(tile).alias("tile"))
    return links.union(tiles.groupBy("cluster", "tile").applyInArrow(_links(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked whose sets of word shingles have a Jaccard similarity of
    ``percent`` hundredths or more; A-Z count as a-z and words end at white space. A
    component holds what links reach, and its smallest id stays. Texts without words
    (null and empty ones too) have no shingles and no links. Rows that share a
    ``doc_id`` are one document and fall into one component. A null ``doc_id`` takes no
    part: its ``component_id`` is null and the row is kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = stored(docs.mapInArrow(
        _signatures(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, half_keys array<long>"), "signatures")
    known = signatures.where("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "set_a", "set_b"]
    distinct = known.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.first("half_keys").alias("half_keys"))
    tables = F.flatten(F.transform(F.slice("half_keys", 1, HALF_KEYS), lambda x, i: F.transform(
        F.slice("half_keys", HALF_KEYS + 1, HALF_KEYS), lambda y, j: F.xxhash64(x, y, i * HALF_KEYS + j))))
    keys = distinct.select(F.explode(tables).alias("key"), F.col("first_id").alias("doc"))
    buckets = keys.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    met = keys.join(buckets, "key").where("doc > first").select(F.col("doc").alias("a"), F.col("first").alias("b"))
    clusters = stored(connected_components(met, "candidate-clusters"), "clusters")

    sizes = (clusters.join(distinct.select(F.col("first_id").alias("node"), "n_shingles"), "node")
             .groupBy("component").agg(_blocks(F.col("n_shingles")).alias("blocks")))
    members = clusters.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks")
    links = cluster_links(docs, members, shingle_words, percent)
    # The copies of a set are one node, named by their smallest id. An id that has several texts links their nodes.
    nodes = known.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    same_id = known.join(nodes, same_set).select(
        F.col("first_id").alias("a"), F.min("first_id").over(Window.partitionBy("doc_id")).alias("b")).where("a <> b")
    components = connected_components(links.union(same_id), "links")
    found = nodes.join(components, F.col("first_id") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signatures.drop("half_keys").join(found, same_set, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the document of smallest id from each group of near duplicates, and all its columns."""
    kept = near_duplicates(docs, shingle_words, percent).where("kept").select(F.col("doc_id").alias("_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]), "left_semi")
