"""Ready-made reports against plain Python over the collected records and signals."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import pytest

from logaudit.plans import base as B
from logaudit.plans import ledger as L
from logaudit.plans import monitoring as M
from logaudit.session import fresh_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def stored_signals(spark, folder):
    return L.ledger_signals(B.tables(spark, folder)).collect()


def _score(r):
    return 20 * sum([r.timestamp.timestamp() > 0, bool(r.message), r.source is not None, r.subject_id is not None, r.outcome is not None])


def test_manifest(spark, folder, stored_signals):
    got = L.audit_manifest(spark, folder).first()
    health = L.verify_ledger(spark, folder).first()
    assert (got.valid_count, got.corrupt_count) == (health.valid_count, health.corrupt_count)
    assert got.root == L.ledger_root_digest(spark, folder).first().root
    times = [r.timestamp for r in stored_signals]
    assert (got.signal_count, got.window_start, got.window_end) == (len(times), min(times), max(times))
    seconds = max(1, (max(times) - min(times)) // dt.timedelta(seconds=1))
    assert got.signals_per_second == pytest.approx(len(times) / seconds)
    assert got.mean_fidelity == pytest.approx(sum(map(_score, stored_signals)) / len(times))
    counts = Counter(r.category for r in stored_signals)
    assert [(m.category, m.signal_count) for m in got.matrix] == sorted(counts.items(), key=lambda c: (-c[1], c[0]))


def test_fidelity_by_category(spark, folder, stored_signals):
    scores = defaultdict(list)
    for r in stored_signals:
        scores[r.category].append(_score(r))
    got = {r.category: (r.signal_count, r.mean_fidelity, r.full_count) for r in L.fidelity_by_category(spark, folder).collect()}
    assert got == {c: (len(s), pytest.approx(sum(s) / len(s)), s.count(100)) for c, s in scores.items()}


def test_trace_and_export(spark, folder, stored_signals):
    order = sorted((r.timestamp, r.control_id is None, r.control_id or "", r.message if r.raw == "streamed_json" else r.raw) for r in stored_signals)
    got = [(r.control_id, r.time, r.raw_log) for r in L.audit_trace(spark, folder).collect()]
    assert got == [(control or None, f"{time:%H:%M:%S}", text) for time, _, control, text in order[:50]]
    quarter = Counter((r.segment, r.line_no, r.control_id) for r in stored_signals if (r.timestamp.year, (r.timestamp.month + 2) // 3) == (2024, 2))
    assert Counter((r.segment, r.line_no, r.control_id) for r in L.audit_export(spark, folder).collect()) == quarter


def test_signals_by_host_day_and_subjects(spark, folder):
    groups = defaultdict(list)
    for r in B.signals(B.tables(spark, folder)).collect():
        groups[r.host, r.timestamp.date(), r.control_id].append(r.subject_id)
    got = {(r.host, r.day, r.control_id): (r.signal_count, r.subjects) for r in M.signals_by_host_day(spark, folder).collect()}
    assert got == {k: (len(s), len(set(s) - {None})) for k, s in groups.items()}


def test_redaction_summary(spark, folder):
    masked, records = Counter(), Counter()
    for r in B.redacted(B.tables(spark, folder), cols=["host", "redactions"]).collect():
        for x in r.redactions:
            masked[r.host, x["reason"]] += x["count"]
            records[r.host, x["reason"]] += 1
    got = {(r.host, r.reason): (r.masked, r.records) for r in M.redaction_summary(spark, folder).collect()}
    assert got == {k: (masked[k], records[k]) for k in masked}


def test_brute_force_sources(spark, folder):
    windows = defaultdict(list)
    fields = ["rule_no", "src_ip", "user", "host", "timestamp"]
    for r in B.signals(B.tables(spark, folder), policy="default", with_fields=True, cols=fields).collect():
        if r.rule_no == 1 and r.src_ip:
            windows[r.src_ip, int(r.timestamp.timestamp()) // 300].append(r)
    want = {(ip, w * 300): (len(f), len({r.user for r in f} - {None}), len({r.host for r in f})) for (ip, w), f in windows.items() if len(f) >= 10}
    got = {(r.src_ip, r.window_start.timestamp()): (r.failures, r.users, r.hosts) for r in M.brute_force_sources(spark, folder).collect()}
    assert got == want


def test_exported_files_are_bounded(spark, monkeypatch):
    """Nine records from one task: three files of at most four, each with its receipt."""
    monkeypatch.setattr(L, "EXPORT_FILE_RECORDS", 4, raising=False)
    record = ('{"timestamp":"2024-05-01T00:00:00Z","message":"m%d","metadata":{"nist_control_id":"AU-3","nist_category":"Audit"},"raw":"m",'
              '"original_format":"plaintext_fallback","quality":"Success","redactions":[]}')
    lines = spark.createDataFrame([("s", i, record % i) for i in range(9)], "segment string, line_no long, line string").coalesce(1)
    tables, out = B.tables(spark, "unused"), fresh_path(spark, "export-test")
    tables._options["rules", False] = []
    assert L.export_quarter(tables, out, lines=lines).count() == 9
    files = spark.read.text(f"{out}/records", wholetext=True).collect()
    assert sorted(f.value.count("\n") for f in files) == [1, 4, 4]
    assert {r.sha256 for r in spark.read.json(f"{out}/receipts").collect()} == {hashlib.sha256(f.value.encode()).hexdigest() for f in files}


@pytest.mark.parametrize("more", [[], ["entry_id", "record_sha256"]])
def test_receipts_are_computed_in_many_tasks(spark, monkeypatch, more):
    """Nine exported files, written by one task: their receipts come from several, and further columns of the lines are exported."""
    monkeypatch.setattr(L, "EXPORT_FILE_RECORDS", 1)
    record = ('{"timestamp":"2024-05-01T00:00:00Z","message":"m%d","metadata":{"nist_control_id":"AU-3","nist_category":"Audit"},"raw":"m",'
              '"original_format":"plaintext_fallback","quality":"Success","redactions":[]}')
    lines = spark.createDataFrame([("s", i, record % i) for i in range(9)], "segment string, line_no long, line string").coalesce(1)
    lines = lines.selectExpr("*", *[f"concat('{c}', line_no) as {c}" for c in more])
    tables, out, context = B.tables(spark, "unused"), fresh_path(spark, "export-test"), spark.sparkContext
    tables._options["rules", False] = []
    context.setJobGroup(out, "export")
    try:
        rows = L.export_quarter(tables, out, lines=lines)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup(out) for s in status.getJobInfo(job).stageIds}
    assert max(status.getStageInfo(s).numTasks for s in stages if status.getStageInfo(s)) > 1
    assert spark.read.json(f"{out}/receipts").count() == 9
    assert [sorted(r[c] for r in rows.collect()) for c in more] == [[f"{c}{i}" for i in range(9)] for c in more]
