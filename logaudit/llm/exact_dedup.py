"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of fixed size. All blocks are sorted, and a block's name is
its place among the distinct ones, an integer. Then neighbouring names of a document are
named as pairs in the same way, and so on, until one name stands for the whole text.
Blocks are sorted by digest, which keeps the sampled splitters short, and compared in full,
so blocks that differ never share a name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import partition_of, stored

BLOCK_CHARS = 4096


def _number_runs(keys: list[str]):
    """Number the runs of equal keys within a sorted partition, and keep the keys at its edges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, name = None, -1
        for batch in batches:
            if not len(batch):
                continue
            new = np.zeros(len(batch), bool)
            edge = np.zeros(len(batch), bool)
            edge[-1] = True
            now = [batch.column(k) for k in keys]
            for column in now:
                new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            ends = [column[-1].as_py() for column in now]
            new[0] = last is None or last != [column[0].as_py() for column in now]
            edge[0] = last is None
            names = name + np.cumsum(new)
            last, name = ends, int(names[-1])
            at_edge = [pc.if_else(pa.array(edge), column, pa.scalar(None, column.type)) for column in now]
            rest = [c for c in batch.schema.names if c not in keys]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(names, pa.int64()), *at_edge],
                                             [*rest, "name", *keys])
    return run


def sorted_names(rows: DataFrame, keys: list[str], split_by: list[str], unique: list[str], name: str) -> DataFrame:
    """Replace the columns ``keys`` (never null) by ``name``: the place of their values among all distinct ones.

    Rows are sorted over all partitions, by ``unique`` where keys are equal, so a key that
    very many rows share spreads over several tasks. A run of equal keys that crosses a
    partition's edge keeps its name: each partition's numbers are shifted by what the
    partitions before it have used, one row for each partition. Rows are dealt out by the keys
    ``split_by``, which settle the others; the driver gets a sample of them for the splitters.
    """
    rest = [f for f in rows.schema if f.name not in keys]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rest), "_at long", "name long",
                        *(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)])
    in_order = rows.repartitionByRange(*split_by, *unique).sortWithinPartitions(*keys, *unique)
    numbered = stored(in_order.select(*[f.name for f in rest], F.monotonically_increasing_id().alias("_at"), *keys)
                      .mapInArrow(_number_runs(keys), schema), name)
    part = partition_of(F.col("_at"))
    key = F.struct(*keys)
    edges = numbered.where(F.col(keys[0]).isNotNull()).groupBy(part.alias("_part")).agg(
        F.min_by(key, "_at").alias("first"), F.max_by(key, "_at").alias("last"), (F.max("name") + 1).alias("n"))
    before = Window.orderBy("_part")
    shift = (edges.withColumn("goes_on", F.coalesce((F.lag("last").over(before) == F.col("first")).cast("long"), F.lit(0)))
             .select("_part", (F.sum(F.col("n") - F.col("goes_on")).over(before) - F.col("n")).alias("_shift")))
    return (numbered.join(F.broadcast(shift), part == F.col("_part"))
            .select(*[f.name for f in rest], (F.col("name") + F.col("_shift")).alias("name")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row of ``docs`` (``doc_id``, ``text``).

    Of the rows with equal texts the one with the largest ``doc_id`` is kept; a null text
    equals an empty one. Texts are compared as they are. Every row counts, repeated rows
    too: where several rows of a group have the largest id, one of them is kept. A null
    id is smaller than any other. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.sha2(text.cast("binary"), 256).alias("text_sha256"),
                       F.when(text == "", F.array(F.lit(""))).otherwise(blocks).alias("blocks"))
    rows = rows.select("row", "doc_id", "text_sha256", F.size("blocks").alias("n"), F.posexplode("blocks").alias("place", "block"))
    first = F.col("place") == 0
    named = stored(sorted_names(rows.select("row", "place", "n", F.when(first, F.col("doc_id")).alias("doc_id"),
                                            F.when(first, F.col("text_sha256")).alias("text_sha256"),
                                            F.unhex(F.sha2(F.col("block").cast("binary"), 256)).alias("digest"), "block"),
                                ["digest", "block"], ["digest"], ["row", "place"], "blocks"), "block-names")

    names = named.select("row", "place", "n", "name")
    identities = names.where("n = 1").select("row", F.lit(0).alias("level"), "name")
    level, most = 0, named.agg(F.max("n")).first()[0] or 0
    while most > 1:
        level, most = level + 1, (most + 1) // 2
        odd = F.col("place") % 2 == 1
        pairs = (names.where("n > 1").groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place"))
                 .agg(F.ceil(F.first("n") / 2).cast("int").alias("n"), F.max(F.when(~odd, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right")))
        names = sorted_names(pairs, ["left", "right"], ["left", "right"], ["row", "place"], f"pair-names-{level}")
        identities = identities.union(names.where("n = 1").select("row", F.lit(level), "name"))

    rows = named.where("place = 0").select("row", "doc_id", "text_sha256").join(identities, "row")
    rows = stored(rows, "identities")
    best = F.struct(F.col("doc_id"), F.col("row"))
    # From a written table, Spark can split the join where very many documents are equal.
    groups = stored(rows.groupBy("level", "name").agg(F.count("*").alias("group_size"), F.max(best).alias("best")), "equal-texts")
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that ``exact_duplicates`` keeps, and all its columns.

    A repeated row is equal to the row it repeats, so it stays once.
    """
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), "text_sha256").distinct()
    named = docs.withColumn("_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    one = named.join(kept, named["doc_id"].eqNullSafe(kept["_id"]) & (named["_sha256"] == kept["text_sha256"]), "left_semi")
    return one.dropDuplicates(["doc_id", "_sha256"]).select(*docs.columns)
