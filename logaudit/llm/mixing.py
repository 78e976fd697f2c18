"""Mix sources to target weights by systematic sampling.

A source's rate is its target over its size, and each of its documents is expected that
many times. The expected copies are summed up along the source, one random offset is added,
and a document is taken once for each whole number that the running sum passes on it. The
documents stand in an order drawn by hashing, so every part of a source gives its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import ranked, stored

WORDS = r"[^\x20\x09-\x0D]+"
#: Draws tried for each source; the one whose words come nearest to the target is used.
DRAWS = 64
#: Steps through a source's documents. A prime that doesn't divide their number visits each once, in another order.
STEPS = (10007, 10009, 10037, 10039, 10061, 10067, 10069, 10079)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``source``, ``documents``, ``source_size`` and ``target`` from ``source`` and ``size``: one row per source.

    The sources, by code point with null last, take the weights in turn and share the total
    size. A target stops at ``most`` times the source's size; the others share the excess.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    full = F.col("source_size") * F.lit(float(most))
    shares = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
              .withColumn("full", full))
    # Sources fill up in this order. If those before one are full, the rest is shared at `level` for each unit of
    # weight; the level rises as long as sources overflow and falls afterwards, so the largest one holds.
    order = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    target = F.least("full", F.max("level").over(Window.partitionBy()) * F.col("weight"))
    return shares.withColumn("level", level).select("source", "documents", "source_size", target.alias("target"))


def _copies(rate: Column, rank: Column, offset: Column) -> Column:
    passed = F.floor(rate * (rank + 1) + offset) - F.floor(rate * rank + offset)
    return F.least(passed, F.ceil(rate))  # rounding can't add a copy


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words that the
    source should give), ``copies`` and ``taken`` (words that the mix takes, repeats counted).
    The same rows and seed give the same mix. A null text has size 0, and a null source is a
    source of its own. A source without words has target 0 and gives nothing. Repeated rows
    count one by one; other columns are ignored.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                               F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, most), "targets")
    rows = ranked(sizes.withColumn("_drawn", F.xxhash64("doc_id", F.lit(seed))), "source", ["_drawn", "doc_id", "size"], "by-source").withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(F.lit(0.0))
    rows = rows.join(targets, F.col("_source").eqNullSafe(F.col("source"))).withColumn("rate", rate)
    first = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(1 << 30)
    offset = (first + F.col("draw") / DRAWS) % 1
    step = F.element_at(F.array(*[F.lit(s) for s in STEPS]), (F.col("draw") % len(STEPS) + 1).cast("int"))
    place = F.when(F.col("documents") % step == 0, F.col("rank")).otherwise(F.col("rank") * step % F.col("documents"))
    copies = _copies(F.col("rate"), place, offset).cast("long")
    given = (rows.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(DRAWS - 1))))
             .groupBy("source", "draw").agg(F.abs(F.sum(copies * F.col("size")) - F.first("target")).alias("miss")))
    chosen = given.groupBy(F.col("source").alias("_of")).agg(F.min(F.struct("miss", "draw"))["draw"].alias("draw"))
    return (rows.join(chosen, F.col("source").eqNullSafe(F.col("_of")))
            .withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it, with all its columns.

    ``doc_id`` should be unique: rows that share one are all taken as often as the most taken of them.
    """
    copies = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
