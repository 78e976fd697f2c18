"""Proofs that a record belongs to a sealed ledger, without handing over the other records.

The ledger's lines are the leaves of a hash tree. Its root seals them all: a changed, dropped or repeated line
changes it. A record is proven by the hashes that meet its own on the way up to the root, about 40 for a trillion lines.

The tree is built in steps of ``LEVELS`` levels. Each groups the hashes of neighbouring nodes and folds every group by
itself, so a group holds ``2 ** LEVELS`` hashes however long the ledger is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

#: Levels of the tree that one step folds.
LEVELS = 10


def _sha256(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _parent(left: Column, right: Column) -> Column:
    return _sha256(F.unhex(F.lit("01")), left, right)


def _hex(data: Column) -> Column:
    return F.lower(F.hex(data))


def ledger_leaves(lines: DataFrame) -> DataFrame:
    """``entry_id``, ``hash`` and ``place`` (from 0, by segment, ``line_no`` and ``entry_id``) of every ledger line.

    Only hashes are sorted over the cluster. A line's place is its place in its task plus the lines of the tasks before.
    """
    order = ["segment", "line_no", "entry_id"]
    text = F.concat(F.col("segment"), F.lit("\t"), F.col("line_no").cast("string"), F.lit("\t"), F.col("line")).cast("binary")
    hashed = lines.select(*order, _sha256(F.unhex(F.lit("00")), text).alias("hash"))
    ordered = hashed.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(ordered.select("entry_id", "hash", F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("task")), "ledger-leaves")
    tasks = rows.groupBy("task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(tasks, "task").select("entry_id", "hash", (F.col("at") + F.col("shift")).alias("place"))


def _next_level(nodes: Column) -> Column:
    """The parents of neighbouring nodes. A last node without partner moves up as it is."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: F.coalesce(_parent(F.get(nodes, 2 * i), F.get(nodes, 2 * i + 1)), F.get(nodes, 2 * i)))


def _levels(nodes: Column) -> Column:
    """The nodes of a group and of the levels above it, up to the one node that stands for the group."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(nodes),
                       lambda levels, _: F.concat(levels, F.array(_next_level(F.element_at(levels, -1)))))


def _partners(nodes: Column, at: Column) -> Column:
    """The partners that the node ``at`` a place of a group meets, each after the side it stands on."""
    def partner(level: Column, height: Column) -> Column:
        place = F.call_function("shiftright", at, height).bitwiseXOR(F.lit(1))
        return F.concat(F.when(place % 2 == 1, "R").otherwise("L"), _hex(F.get(level, place)))
    return F.array_compact(F.transform(_levels(nodes), partner))


def prove_records(lines: DataFrame, picked: DataFrame) -> DataFrame:
    """``picked`` (by ``entry_id``) with ``leaf``, ``proof``, ``leaves`` and ``root``, hashes in lowercase hex.

    ``lines`` is the whole ledger: ``entry_id`` (unique), ``segment``, ``line_no`` and ``line``, none of them null. Blank and corrupt lines are leaves too.
    """
    nodes = stored(ledger_leaves(lines), "tree-nodes")
    leaves = size = nodes.count()
    proofs = picked.join(nodes, "entry_id").withColumn("leaf", _hex(F.col("hash"))).withColumn("proof", F.array().cast("array<string>")).drop("hash")
    group = F.call_function("shiftright", F.col("place"), F.lit(LEVELS))
    while size > 1:
        in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda node: node["hash"])
        groups = stored(nodes.groupBy(group.alias("group")).agg(in_order.alias("nodes")), "tree-groups")
        at = (F.col("place") % 2 ** LEVELS).cast("int")
        proofs = (proofs.withColumn("group", group).join(groups, "group")
                  .withColumn("proof", F.concat("proof", _partners(F.col("nodes"), at))).withColumn("place", F.col("group")).drop("group", "nodes"))
        nodes = stored(groups.select(F.col("group").alias("place"), F.element_at(_levels(F.col("nodes")), -1)[0].alias("hash")), "tree-nodes")
        size = -(-size // 2 ** LEVELS)
    root = nodes.select(_hex(F.col("hash"))).first()
    return proofs.drop("place").withColumn("leaves", F.lit(leaves).cast("long")).withColumn("root", F.lit(root[0] if root else None).cast("string"))


def proven_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to. It must be the sealed one."""
    def up(node: Column, met: Column) -> Column:
        partner = F.unhex(F.substring(met, 2, 64))
        return F.when(F.startswith(met, F.lit("L")), _parent(partner, node)).otherwise(_parent(node, partner))
    return _hex(F.aggregate(proof, F.unhex(leaf), up))
