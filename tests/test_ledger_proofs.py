"""Proofs of sealed records, cleaned ledgers and the quarter's evidence against plain Python."""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from logaudit.operators import proofs as PF
from logaudit.plans import base as B
from logaudit.plans import ledger as J

from .test_ledger import _digests, blank, valid_line


def tree(rows):
    """Root, and leaf and proof by entry_id."""
    order = sorted(rows, key=lambda r: (r.segment.encode(), r.line_no, r.entry_id))
    level = [hashlib.sha256(b"\0" + f"{r.segment}\t{r.line_no}\t{r.line}".encode()).digest() for r in order]
    leaves, proofs = [h.hex() for h in level], [[] for _ in order]
    height = 0
    while len(level) > 1:
        for i, proof in enumerate(proofs):
            at = (i >> height) ^ 1
            if at < len(level):
                proof.append("LR"[at % 2] + level[at].hex())
        level = [hashlib.sha256(b"\1" + level[i] + level[i + 1]).digest() if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        height += 1
    return level[0].hex(), {r.entry_id: (leaf, proof) for r, leaf, proof in zip(order, leaves, proofs)}


@pytest.mark.parametrize("size", [1, 2, 3, 1024, 1025, 2500])
def test_proofs_equal_a_plain_tree(spark, size):
    lines = spark.range(size).select(F.col("id").alias("entry_id"), F.concat(F.lit("ü"), F.col("id") % 7).alias("segment"),
                                     (F.col("id") % 5).alias("line_no"), F.when(F.col("id") % 3 == 0, "").otherwise("same").alias("line"))
    root, proofs = tree(lines.collect())
    got = PF.prove_records(lines.repartition(3), lines.select("entry_id")).withColumn("back", PF.proven_root(F.col("leaf"), F.col("proof"))).collect()
    assert {r.entry_id: (r.leaf, r.proof) for r in got} == proofs
    assert {(r.leaves, r.root, r.back) for r in got} == {(size, root, root)}


def test_no_lines_give_no_proofs(spark):
    lines = spark.createDataFrame([], "entry_id long, segment string, line_no long, line string")
    assert PF.prove_records(lines, lines.select("entry_id")).collect() == []


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_sampled_records_are_proven(spark, data_root, table):
    folder = f"{data_root}/{table}"
    root, proofs = tree(spark.read.parquet(f"{folder}/ledger_lines.parquet").collect())
    got = J.sealed_record_proofs(spark, folder).collect()
    assert got and all((r.leaf, r.proof) == proofs[r.entry_id] and r.root == root for r in got)
    sample = J.proof_sample(spark, folder).collect()
    assert Counter((r.control_id, r.segment, r.line_no) for r in got) == Counter((r.control_id, r.segment, r.line_no) for r in sample)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_remasked_ledger(spark, data_root, table):
    folder = f"{data_root}/{table}"
    lines = spark.read.parquet(f"{folder}/ledger_lines.parquet").select("segment", "line_no", "line")
    rows = lines.collect()
    steps = B.tables(spark, folder).policy("strict").steps()
    old = _digests(rows)
    texts = []
    for r in rows:
        valid = not blank(r.line) and valid_line(r.line)
        o = json.loads(r.line) if valid else {}
        texts += [(r.segment, r.line_no, r.line, valid, t) for t in ([o["message"], o["raw"], *o["metadata"].values()] if valid else [r.line])]
    df = spark.createDataFrame(texts, "segment string, line_no long, line string, valid boolean, text string").withColumn("n", F.lit(0))
    for s in steps:
        df = df.withColumn("n", F.col("n") + F.regexp_count("text", F.lit(s.pattern))).withColumn("text", F.regexp_replace("text", s.pattern, s.replacement))
    want = defaultdict(lambda: [set(), set(), 0])
    for r in df.where("n > 0").collect():
        want[r.segment][0 if r.valid else 1].add((r.line_no, r.line))
        want[r.segment][2] += r.n
    got = J.remask_ledger(spark, folder).collect()
    assert {r.segment: (r.replacements, r.old_sha256) for r in got} == {s: (w[2], old[s][2]) for s, w in want.items()}
    assert all(r.old_sha256 != r.new_sha256 for r in got)
    if table != "odd":  # positions repeat there
        assert {r.segment: (r.records, r.corrupt_lines) for r in got} == {s: (len(w[0]), len(w[1])) for s, w in want.items()}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_quarter_evidence(spark, data_root, table):
    folder = f"{data_root}/{table}"
    rows = {r.control_id: r for r in J.quarter_evidence_file(spark, folder).collect()}
    signals = J.audit_export(spark, folder).where("control_id is not null").collect()
    seal = J.quarter_export_seal(spark, folder).first()
    assert seal.verified and {r.seal for r in rows.values()} == {seal.root}
    controls = {r.control_id for r in B.tables(spark, folder).rules()}
    assert set(rows) == controls | {s.control_id for s in signals}
    lines = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/ledger_lines.parquet").collect():
        lines[r.segment, r.line_no].add(hashlib.sha256(r.line.encode()).hexdigest())
    for control, row in rows.items():
        own = [s for s in signals if s.control_id == control]
        end, live = 0, 0
        q0, q1 = 1711929600, 1719792000
        for t in sorted(s.timestamp.timestamp() for s in own):
            live += max(0, min(t + 900, q1) - max(t, end, q0))
            end = max(end, t + 900)
        assert row.signals == len(own) and row.live_pct == pytest.approx(100 * live / (q1 - q0), abs=1e-6)
        drawn = sorted((hashlib.sha256(f"42|{s.segment}|{s.line_no}".encode()).hexdigest(), s.segment, s.line_no) for s in own)[:3]
        assert [(p.segment, p.line_no) for p in row.proof] == [d[1:] for d in drawn]
        assert all(p.record_sha256 in lines[p.segment, p.line_no] for p in row.proof)
