"""Intermediate tables in shared storage, order positions and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared work folder and read it back.

    Later steps restart from the written table when an executor is lost, and values
    that depend on a run's partitioning are fixed once.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_of(position: Column) -> Column:
    """The partition in a value of ``monotonically_increasing_id``."""
    return F.shiftright(position, 33)


def ranked(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``rank``: each row's place (from 0) within its ``group`` in the order of ``order``.

    The rows are sorted over all partitions by sampled range splitters, so a group that
    holds most rows spreads over many tasks. Only counts of a partition's groups are
    added up: one row for each partition and group that meet.
    """
    in_order = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(group, *order)
    placed = stored(in_order.withColumn("_at", F.monotonically_increasing_id()), name)
    part = partition_of(F.col("_at"))
    blocks = placed.groupBy(part.alias("_part"), F.col(group).alias("_group")).agg(
        F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_part", "_group", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (placed.join(blocks, (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_group", "_shift"))


def connected_components(edges: DataFrame, name: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, from edges ``a``-``b``.

    Alternates the large-star and small-star steps, which hang every node's neighbours
    on the smallest of them, until the edges no longer change. A node's minimum is an
    aggregate with partial sums and its neighbours are found again by a join, so a hub
    with very many edges needs no task that holds them all. Self-edges and edges with a
    null end are ignored; the result has every node of the other edges.
    """
    def checked(df):
        total = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return df, tuple(total)

    larger_first = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = checked(stored(larger_first.where("a is not null and b is not null and a <> b").distinct(), name))
    while before[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        pulled = hung.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        now, after = checked(stored(pulled.where("a <> b").distinct(), name))
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
