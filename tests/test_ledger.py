"""Ledger validation, receipts and seals against plain Python over whole tables."""

from __future__ import annotations

import hashlib
import json

import pytest

from logaudit.operators import ledger as L

from . import brute

QUALITIES = {"Success", "PartialTimestamp", "Malformed"}


def valid_line(line: str) -> bool:
    obj = brute.parse_object(line.strip(" \t\r\n"))
    if obj is None:
        return False
    ts = obj.get("timestamp")
    if not isinstance(ts, str) or brute.parse_rfc3339(ts) is None:
        return False
    if any(not isinstance(obj.get(k), str) for k in ("message", "raw", "original_format")):
        return False
    if obj.get("quality") not in QUALITIES or not isinstance(obj.get("quality"), str):
        return False
    meta = obj.get("metadata")
    if not isinstance(meta, dict) or any(not isinstance(v, str) for v in meta.values()):
        return False
    reds = obj.get("redactions")
    if not isinstance(reds, list):
        return False
    for r in reds:
        if not isinstance(r, dict) or not isinstance(r.get("reason"), str):
            return False
        c = r.get("count")
        if isinstance(c, bool) or not isinstance(c, int) or c < 0:
            return False
    return all(obj.get(k) is None or isinstance(obj.get(k), str)
               for k in ("severity", "source", "subject_id", "outcome"))


def blank(line: str) -> bool:
    return line.strip(brute.WHITE) == ""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ledger_lines(request, spark, data_root):
    return spark.read.parquet(f"{data_root}/{request.param}/ledger_lines.parquet").select("segment", "line_no", "line")


def test_valid_lines_match_python(ledger_lines):
    rows = ledger_lines.collect()
    exp = {(r.segment, r.line_no) for r in rows if not blank(r.line) and valid_line(r.line)}
    got = {(r.segment, r.line_no) for r in L.read_ledger_lines(ledger_lines).select("segment", "line_no").collect()}
    assert got == exp
    v = L.verify_ledger(ledger_lines).collect()[0]
    corrupt = sum(1 for r in rows if not blank(r.line) and not valid_line(r.line))
    assert (v.valid_count, v.corrupt_count, v.healthy) == (len(exp), corrupt, corrupt == 0)


def test_segment_integrity(ledger_lines):
    rows = ledger_lines.collect()
    exp = {}
    for r in rows:
        e = exp.setdefault(r.segment, [0, 0, 0, None])
        if blank(r.line):
            e[2] += 1
        elif valid_line(r.line):
            e[0] += 1
        else:
            e[1] += 1
            e[3] = r.line_no if e[3] is None else min(e[3], r.line_no)
    got = {r.segment: [r.valid_count, r.corrupt_count, r.blank_count, r.first_corrupt_line]
           for r in L.segment_integrity(ledger_lines).collect()}
    assert got == exp


def _digests(rows):
    segs = {}
    for r in rows:
        segs.setdefault(r.segment, []).append((r.line_no, r.line))
    out = {}
    for seg, lines in segs.items():
        body = "".join(line + "\n" for _, line in sorted(lines)).encode("utf-8")
        out[seg] = (len(lines), len(body), hashlib.sha256(body).hexdigest())
    return out


def test_digests_and_root(ledger_lines):
    exp = _digests(ledger_lines.collect())
    got = {r.segment: (r.line_count, r.byte_count, r.sha256) for r in L.segment_digests(ledger_lines).collect()}
    assert got == exp
    text = "".join(f"{seg}\t{exp[seg][2]}\n" for seg in sorted(exp, key=lambda s: s.encode("utf-8")))
    root = L.root_digest(L.segment_digests(ledger_lines)).collect()[0]
    assert (root.segments, root.root) == (len(exp), hashlib.sha256(text.encode("utf-8")).hexdigest())


def test_digest_ignores_partitioning_and_sees_edits(ledger_lines):
    base = {r.segment: r.sha256 for r in L.segment_digests(ledger_lines).collect()}
    shuffled = {r.segment: r.sha256 for r in L.segment_digests(ledger_lines.repartition(7)).collect()}
    assert base == shuffled
    first = ledger_lines.orderBy("segment", "line_no").first()
    from pyspark.sql import functions as F
    edited = ledger_lines.withColumn(
        "line", F.when((F.col("segment") == first.segment) & (F.col("line_no") == first.line_no),
                       F.concat("line", F.lit(" "))).otherwise(F.col("line")))
    after = {r.segment: r.sha256 for r in L.segment_digests(edited).collect()}
    assert [s for s in base if base[s] != after[s]] == [first.segment]
    repeated = ledger_lines.unionByName(ledger_lines.filter(
        (F.col("segment") == first.segment) & (F.col("line_no") == first.line_no)).withColumn("line_no", F.lit(10**9)))
    assert {r.segment: r.sha256 for r in L.segment_digests(repeated).collect()}[first.segment] != base[first.segment]


def test_compare_receipts(spark):
    stored = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3")], "segment string, sha256 string")
    actual = spark.createDataFrame([("a", "1"), ("b", "9"), ("d", "4")], "segment string, sha256 string")
    got = {r.segment: r.status for r in L.compare_receipts(stored, actual).collect()}
    assert got == {"a": "match", "b": "changed", "c": "missing", "d": "added"}


def test_read_ledger_types(spark):
    # made-up ledger lines for the test
    lines = [
        json.dumps({"timestamp": "2024-05-01T10:00:00.5+02:00", "message": "m", "severity": None,
                    "source": "s", "subject_id": "u", "outcome": None, "metadata": {"k": "v"}, "raw": "r",
                    "original_format": "plaintext_fallback", "quality": "Success",
                    "redactions": [{"reason": "IP Masking", "count": 2}], "extra": 1}),
        "",
        "{}",
        json.dumps({"timestamp": 5, "message": "m", "metadata": {}, "raw": "r", "original_format": "x",
                    "quality": "Success", "redactions": []}),
        json.dumps({"timestamp": "2024-05-01T10:00:00Z", "message": "m", "metadata": {"n": 1}, "raw": "r",
                    "original_format": "x", "quality": "Success", "redactions": []}),
        json.dumps({"timestamp": "2024-05-01T10:00:00Z", "message": "m", "metadata": {}, "raw": "r",
                    "original_format": "x", "quality": "Fine", "redactions": []}),
    ]
    df = spark.createDataFrame([("s1", i + 1, v) for i, v in enumerate(lines)], "segment string, line_no long, line string")
    recs = L.read_ledger_lines(df).collect()
    assert [r.line_no for r in recs] == [1]
    r = recs[0]
    assert str(r.timestamp) == "2024-05-01 08:00:00.500000"
    assert r.metadata == {"k": "v"} and r.redactions[0]["count"] == 2 and r.severity is None
    v = L.verify_ledger(df).collect()[0]
    assert (v.valid_count, v.corrupt_count, v.healthy) == (1, 4, False)
    empty = L.verify_ledger(df.limit(0)).collect()[0]
    assert (empty.valid_count, empty.corrupt_count, empty.healthy) == (0, 0, True)
