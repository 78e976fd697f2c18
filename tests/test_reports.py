"""Reports, alerts and monitoring jobs: hand-derived boundaries and brute-force checks."""

from __future__ import annotations

import datetime as dt


from logaudit.operators import monitoring as M
from logaudit.operators import reports as RP
from logaudit.plans import base as B

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def _signals(spark, rows):
    """rows: (timestamp, category, severity, control_id)"""
    return spark.createDataFrame(rows, "timestamp timestamp, category string, severity string, control_id string")


def test_matrix_priority_boundaries(spark):
    rows = [(T0, "A", "INFO", "X")] * 5000 + [(T0, "B", "info", "X")] * 5001 + [(T0, "C", None, "X")] \
        + [(T0, "D", "Error", "X"), (T0, "D", "WARNING", "X")] + [(T0, "E", "EMERGENCY", "X"), (T0, "E", "warning", "X")]
    m = RP.compliance_matrix(RP.category_rollup(_signals(spark, rows))).collect()
    got = [(r.category, r.signal_count, r.max_severity, r.priority, r.action) for r in m]
    assert got == [
        ("B", 5001, "INFO", "HIGH", "audit_review"),
        ("A", 5000, "INFO", "NORMAL", "routine_retention"),
        ("D", 2, "ERROR", "CRITICAL", "incident_response"),
        ("E", 2, "WARNING", "HIGH", "audit_review"),
        ("C", 1, "INFO", "NORMAL", "routine_retention"),
    ]
    only = RP.compliance_matrix(RP.category_rollup(_signals(spark, rows)), count_only=True).collect()
    assert [(r.category, r.priority) for r in only] == [("B", "HIGH"), ("A", "NORMAL"), ("D", "NORMAL"),
                                                        ("E", "NORMAL"), ("C", "NORMAL")]


def test_velocity_boundaries(spark):
    at_once = RP.signal_velocity(_signals(spark, [(T0, "A", "INFO", "X")] * 83)).collect()[0]
    assert at_once.secs == 1 and at_once.signals_per_minute == 4980.0 and not at_once.anomaly
    burst = RP.signal_velocity(_signals(spark, [(T0, "A", "INFO", "X")] * 84)).collect()[0]
    assert burst.signals_per_minute == 5040.0 and burst.anomaly
    span = RP.signal_velocity(_signals(spark, [(T0 + dt.timedelta(seconds=0.9), "A", "I", "X"),
                                               (T0 + dt.timedelta(seconds=3.1), "A", "I", "X")])).collect()[0]
    assert span.secs == 2
    empty = RP.signal_velocity(_signals(spark, []).limit(0)).collect()[0]
    assert (empty.n, empty.window_start, empty.signals_per_minute, empty.anomaly) == (0, None, 0.0, False)


def test_posture_bands(spark):
    def post(processed, skipped):
        rows = [("Success", 1, "f")] * processed + [("Malformed", None, "g")] * skipped
        df = spark.createDataFrame(rows, "quality string, rule_no int, file_path string")
        return RP.posture_snapshot(df, 600).collect()[0]
    assert post(0, 0).band == "green" and post(0, 0).success_rate == 100.0
    assert post(99, 1).band == "yellow"
    assert post(90, 10).band == "red"
    p = post(1200, 0)
    assert (p.eps, p.sources, p.signals) == (2, 1, 1200)


def _walk(secs, cooldown=5):
    out, last = [], None
    for s in sorted(secs):
        if last is None or s >= last + cooldown:
            out.append(s)
            last = s
    return out


def test_throttle_hand_case(spark):
    base = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [(base + dt.timedelta(seconds=s), "C", "d") for s in (3, 6, 8, 12, 13)]
    df = spark.createDataFrame(rows, "timestamp timestamp, control_id string, description string")
    got = [(r.alert_second, r.kind) for r in M.throttle_alerts(df).orderBy("alert_second").collect()]
    assert got == [(base + dt.timedelta(seconds=s), "single") for s in (3, 8, 13)]


def test_throttle_matches_sequential_walk(spark, data_root):
    t = B.tables(spark, f"{data_root}/sf0.01")
    sig = B.signals(t, cols=["timestamp", "control_id", "description"]).persist()
    # a small chunk forces the walk across many chunk boundaries
    got = M.throttle_alerts(sig, chunk_secs=3600).collect()
    secs = {}
    for r in sig.collect():
        s = int(r.timestamp.replace(tzinfo=UTC).timestamp() // 1)
        secs.setdefault(s, []).append(r)
    exp = _walk(secs)
    assert sorted(int(r.alert_second.replace(tzinfo=UTC).timestamp()) for r in got) == exp
    by_sec = {int(r.alert_second.replace(tzinfo=UTC).timestamp()): r for r in got}
    for s in exp:
        r = by_sec[s]
        assert r.signal_count == len(secs[s])
        assert r.kind == ("single" if len(secs[s]) == 1 else "summary")
        if r.kind == "single":
            assert (r.control_id, r.description) == (secs[s][0].control_id, secs[s][0].description)


def test_liveness_matches_interval_union(spark, data_root):
    t = B.tables(spark, f"{data_root}/sf0.01")
    sig = B.signals(t, cols=["control_id", "timestamp"]).persist()
    start, end = dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1)
    got = {r.control_id: r.live_seconds for r in
           M.control_liveness(sig, ["ZZ-1"], "2024-04-01T00:00:00Z", "2024-07-01T00:00:00Z", 900).collect()}
    per = {}
    for r in sig.collect():
        s = max(r.timestamp, start)
        e = min(r.timestamp + dt.timedelta(seconds=900), end)
        per.setdefault(r.control_id, [])
        if e > s:
            per[r.control_id].append((s, e))
    exp = {"ZZ-1": 0.0}
    for c, iv in per.items():
        total, cur_s, cur_e = 0.0, None, None
        for s, e in sorted(iv):
            if cur_e is None or s > cur_e:
                if cur_e is not None:
                    total += (cur_e - cur_s).total_seconds()
                cur_s, cur_e = s, e
            else:
                cur_e = max(cur_e, e)
        if cur_e is not None:
            total += (cur_e - cur_s).total_seconds()
        exp[c] = total
    assert set(got) == set(exp)
    for c in exp:
        assert abs(got[c] - exp[c]) < 1e-6, c


def test_pulse_has_sixty_ticks_ending_at_latest(spark):
    base = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [(base, "Success"), (base, "Malformed"), (base - dt.timedelta(milliseconds=300), "PartialTimestamp"),
            (base - dt.timedelta(seconds=60), "Success")]
    df = spark.createDataFrame(rows, "received_at timestamp, quality string")
    out = M.ingest_pulse(df).collect()
    assert len(out) == 60
    assert out[-1].tick_start == base and out[-1].record_count == 1
    assert out[-2].record_count == 0 and out[-3].record_count == 1 and sum(r.record_count for r in out) == 2


def test_heartbeat_status(spark):
    t = dt.datetime(2024, 7, 1)
    hosts = spark.createDataFrame([
        ("h1", ["A", "B", "A", None], dt.datetime(2023, 1, 1), None),
        ("h2", ["A"], dt.datetime(2023, 1, 1), None),
        ("h3", ["A"], dt.datetime(2024, 8, 1), None),
        ("h4", None, dt.datetime(2023, 1, 1), None),
        ("h5", ["A"], dt.datetime(2023, 1, 1), dt.datetime(2024, 6, 1)),
    ], "host string, required_controls array<string>, onboarded_at timestamp, retired_at timestamp")
    recs = spark.createDataFrame([
        ("h1", "A", "Success", t - dt.timedelta(hours=2), t),
        ("h1", "B", "Success", t - dt.timedelta(days=3), t),
        ("h1", "A", "Success", t + dt.timedelta(hours=2), t),
        ("h2", "A", "Success", t - dt.timedelta(hours=1), t),
        ("h2", None, "Malformed", t, t - dt.timedelta(hours=5)),
    ], "host string, control_id string, quality string, timestamp timestamp, received_at timestamp")
    got = {(r.host, r.control_id): (r.last_seen, r.status) for r in
           M.control_heartbeat(recs, hosts, "2024-07-01T00:00:00Z").collect()}
    assert got == {
        ("h1", "A"): (t - dt.timedelta(hours=2), "green"),
        ("h1", "B"): (t - dt.timedelta(days=3), "yellow"),
        ("h2", "A"): (t - dt.timedelta(hours=1), "red"),
    }


def test_fidelity_points(spark):
    rows = [(dt.datetime(1970, 1, 1), "", None, None, None), (T0, "m", "s", "u", "o"), (T0, "m", "", None, "")]
    df = spark.createDataFrame(rows, "timestamp timestamp, message string, source string, subject_id string, outcome string")
    assert [r.fidelity for r in RP.fidelity_score(df).collect()] == [0, 100, 80]


def test_proof_sample_is_seeded_and_anonymous(spark):
    import hashlib
    rows = [(f"seg{i % 4}", i, "C1" if i % 3 else None, "cat", T0, "INFO", f"m{i}") for i in range(40)]
    df = spark.createDataFrame(rows, "segment string, line_no long, control_id string, category string, "
                                     "timestamp timestamp, severity string, message string")
    got = RP.proof_sample(df, 3, 42)
    assert "subject_id" not in got.columns and "raw" not in got.columns
    exp = sorted((hashlib.sha256(f"42|{s}|{n}".encode()).hexdigest(), s, n) for s, n, c, *_ in rows if c)[:3]
    assert sorted((r.segment, r.line_no) for r in got.collect()) == sorted((s, n) for _, s, n in exp)


def test_top_sources_exact(spark):
    rows = [("1.1.1.1",)] * 98 + [("2.2.2.2",)] + [("3.3.3.3",)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "src_ip string")
    assert sorted((r.src_ip, r.lines) for r in M.top_sources(df, 0.01).collect()) == [
        ("1.1.1.1", 98), ("2.2.2.2", 1), ("3.3.3.3", 1)]
    assert [r.src_ip for r in M.top_sources(df, 0.02).collect()] == ["1.1.1.1"]


def test_top_subjects_ranked(spark):
    rows = [("b", "h1")] * 3 + [("a", "h1"), ("a", "h2"), ("a", "h2")] + [("c", "h1")] + [(None, "h1")]
    df = spark.createDataFrame(rows, "user string, host string")
    got = [(r.rank, r.user, r.failures, r.hosts) for r in M.failed_auth_top_subjects(df, 2).collect()]
    assert got == [(1, "a", 3, 2), (2, "b", 3, 1)]


def test_control_gaps_match_sorted_walk(spark, data_root):
    t = B.tables(spark, f"{data_root}/sf0.01")
    sig = B.signals(t, cols=["host", "control_id", "timestamp"]).persist()
    hosts = t.read("monitored_hosts")
    start, end = dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1)
    got = {(r.host, r.control_id): (r.signals, r.longest_gap_secs) for r in
           M.control_gaps(sig, hosts, "2024-04-01T00:00:00Z", "2024-07-01T00:00:00Z").collect()}
    times = {}
    for r in sig.collect():
        if r.control_id is not None and start <= r.timestamp < end:
            times.setdefault((r.host, r.control_id), []).append(r.timestamp)
    exp = {}
    for h in hosts.collect():
        if h.onboarded_at > start or (h.retired_at is not None and h.retired_at <= start):
            continue
        for c in set(x for x in (h.required_controls or []) if x is not None):
            ts = sorted(times.get((h.host, c), []))
            points = [start] + ts + [end]
            gap = max((b - a).total_seconds() for a, b in zip(points, points[1:]))
            exp[(h.host, c)] = (len(ts), gap)
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0] and abs(got[k][1] - exp[k][1]) < 1e-6, k


def test_host_posture_matches_python(spark, data_root):
    t = B.tables(spark, f"{data_root}/sf0.01")
    cl = B.classified(t, cols=["host", "quality", "rule_no", "file_path"]).persist()
    import pyspark.sql.functions as F
    got = {r.host: (r.processed, r.skipped, r.timestamp_fallbacks, r.signals, r.sources, r.band)
           for r in RP.posture_counts(cl, F.col("rule_no").isNotNull(), ["host"]).collect()}
    acc = {}
    for r in cl.collect():
        a = acc.setdefault(r.host, [0, 0, 0, 0, set()])
        a[0] += r.quality in ("Success", "PartialTimestamp")
        a[1] += r.quality == "Malformed"
        a[2] += r.quality == "PartialTimestamp"
        a[3] += r.rule_no is not None
        a[4].add(r.file_path)
    exp = {}
    for h, (p, s, fb, sig, src) in acc.items():
        rate = 100.0 if p + s == 0 else 100.0 * p / (p + s)
        exp[h] = (p, s, fb, sig, len(src), "green" if rate > 99 else "yellow" if rate > 90 else "red")
    assert got == exp
