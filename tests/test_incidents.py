"""Attackers' footprints, exposed credentials and silent controls against plain Python."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logaudit.operators import classify as C
from logaudit.plans import base as B
from logaudit.plans import monitoring as J

ADDRESS = re.compile(r"(?<![A-Za-z0-9_])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![A-Za-z0-9_])")
CREDENTIAL = re.compile(r"""(?ia)(?:bearer[\s:=]+|(?:token|api[_-]?key|secret|password)[\\"']*\s*[:=]\s*[\\"']*)(?!bearer\b)([A-Za-z0-9._~+/-]{6,})""")


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_attacker_footprint(spark, data_root, table):
    folder = f"{data_root}/{table}"
    t = B.tables(spark, folder)
    start = {}
    for r in J.brute_force_sources(spark, folder).collect():
        start[r.src_ip] = min(start.get(r.src_ip, r.window_start), r.window_start)
    control = {r.line_id: r.control_id for r in B.signals(t, policy="default", cols=["line_id", "control_id"]).collect()}
    want = defaultdict(lambda: [0, [], set(), set()])
    for r in C.extract_log_fields(B.records(t)).collect():
        time = r.received_at if r.quality == "PartialTimestamp" else r.timestamp
        named = {a for text in [r.message, *r.metadata.values()] for a in ADDRESS.findall(text or "")}
        for ip in named & set(start):
            row = want[ip, r.host]
            row[0] += 1
            row[1].append(time)
            row[2] |= {control.get(r.line_id)} - {None}
            if r.src_ip == ip and r.user and "accepted " in r.message.lower() and time >= start[ip]:
                row[3].add(r.user)
    got = {(r.src_ip, r.host): tuple(r)[2:] for r in J.attacker_footprint(spark, folder).collect()}
    assert got == {k: (n, min(times), max(times), sorted(controls), sorted(users)) for k, (n, times, controls, users) in want.items()}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_exposed_credentials(spark, data_root, table):
    folder = f"{data_root}/{table}"
    want = defaultdict(list)
    for name, text, time in (("log_lines", "value", "received_at"), ("request_lines", "value", "received_at"), ("log_files", "content", "modified_at"),
                             ("file_snapshots", "content", "observed_at"), ("ledger_lines", "line", None)):
        for r in spark.read.parquet(f"{folder}/{name}.parquet").collect():
            body = r[text]
            if not isinstance(body, str):
                body = bytes(body)
                body = (gzip.decompress(body) if r.path.endswith(".gz") else body).decode("utf-8", "replace")
            for found in {c for line in body.split("\n") for c in CREDENTIAL.findall(line)}:
                want[hashlib.sha256(found.encode()).hexdigest()].append((name, r.host if time else None, r[time] if time else None))
    rows = {}
    for credential, seen in want.items():
        timed = sorted((time, host) for _, host, time in seen if host is not None)
        rows[credential] = (len(seen), sorted({s[0] for s in seen}), len({host for _, host in timed}),
                            *((timed[0][0], timed[-1][0], timed[0][1]) if timed else (None, None, None)))
    assert {r.credential_sha256: tuple(r)[1:] for r in J.exposed_credentials(spark, folder).collect()} == rows


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_silent_controls(spark, data_root, table):
    folder = f"{data_root}/{table}"
    t = B.tables(spark, folder)
    rules = t.rules()
    met = F.array_compact(F.array(*[F.when(C.matches(r), r.control_id) for r in rules])).alias("met")
    days = defaultdict(list)
    for r in B.classified(t).select("host", F.to_date("received_at").alias("day"), "quality", "control_id", met).collect():
        days[r.host, r.day].append(r)
    want = {}
    for h in spark.read.parquet(f"{folder}/monitored_hosts.parquet").collect():
        for control in set(h.required_controls or []) - {None}:
            counts, last = [0] * 5, None
            for n in range(91):
                day = dt.date(2024, 4, 1) + dt.timedelta(n)
                if day < h.onboarded_at.date() or (h.retired_at and day >= h.retired_at.date()):
                    continue
                records = days.get((h.host, day), [])
                live = any(r.control_id == control for r in records)
                counts[0 if live else 1 if not records else 2 if all(r.quality == "Malformed" for r in records)
                       else 3 if any(control in r.met for r in records) else 4] += 1
                last = day if live else last
            if sum(counts):
                want[h.host, control] = (*counts, last)
    assert {(r.host, r.control_id): tuple(r)[2:] for r in J.triage_silent_controls(spark, folder).collect()} == want
