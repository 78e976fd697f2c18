"""Requests across hosts and overlapping rules, against plain Python over the stored records."""

from __future__ import annotations

import collections
import json

import pytest
from pyspark.sql import functions as F

from logaudit.operators import classify as C
from logaudit.operators import normalize as N
from logaudit.operators import redact as R
from logaudit.plans import base as B
from logaudit.plans import monitoring


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_follow_requests(spark, data_root, size):
    folder = f"{data_root}/{size}"
    t = B.tables(spark, folder)
    first = {}
    for r in t.read("request_lines").collect():
        key = (r.host, r.seq_no, r.value)
        first[key] = min(first.get(key, (r.received_at, r.line_id)), (r.received_at, r.line_id))
    ids = {line_id for _, line_id in first.values()}
    records = C.classify_records(R.redact_records(N.ingest_lines(t.read("request_lines"), t.profile(), B.AS_OF), t.policy("default")), t.rules())
    names = {r.line_id: r.value for r in t.read("request_lines").collect()}
    traces = collections.defaultdict(list)
    for r in B.fence(records, ["line_id", "host", "received_at", "timestamp", "quality", "control_id"]).collect():
        try:
            trace = json.loads(names[r.line_id]).get("trace")
        except (ValueError, AttributeError):
            continue
        if r.line_id in ids and isinstance(trace, str) and trace:
            traces[trace].append((r.received_at if r.quality == "PartialTimestamp" else r.timestamp, r.line_id, r.host, r.control_id))
    want = {}
    for trace, rows in traces.items():
        rows.sort(key=lambda r: r[:2])
        signals = [r for r in rows if r[3]]
        want[trace] = (rows[0][0], rows[-1][0], len(rows), list(dict.fromkeys(r[2] for r in rows)), len(signals),
                       signals[0][2] if signals else None, len({r[2] for r in signals}), sorted({r[3] for r in signals}))
    got = {r.trace: tuple(r)[1:] for r in monitoring.follow_requests(spark, folder).collect()}
    assert got == want


def test_rule_overlap(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = monitoring.rule_overlap(spark, folder).collect()
    t = B.tables(spark, folder)
    winners = B.classified(t, cols=["rule_no"]).where(F.col("rule_no").isNotNull()).groupBy("rule_no").count().collect()
    assert {r.rule_no: r.records for r in rows if r.rule_no == r.winner_no} == {r["rule_no"]: r["count"] for r in winners}
    assert {r.rule_no for r in rows} == {r.rule_no for r in t.rules()}
    assert all((r.records == 0) == (r.winner_no is None) for r in rows)
    masked = B.redacted(t, cols=["message", "severity", "metadata", "raw", "redactions"])
    for rule in t.rules():
        alone = C.rule_overlap(masked, [rule]).collect()
        assert sum(r.records for r in alone) == sum(r.records for r in rows if r.rule_no == rule.rule_no)
