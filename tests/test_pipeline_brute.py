"""The Spark pipeline against the plain-Python model, line by line, on whole tables."""

from __future__ import annotations

import datetime as dt

import pytest

from logaudit.operators import classify as C
from logaudit.operators import normalize as N
from logaudit.operators import redact as R
from logaudit.plans import base as B

from . import brute

AS_OF = dt.datetime(2024, 7, 31, tzinfo=dt.timezone.utc)
FIELDS = ["timestamp", "message", "severity", "source", "subject_id", "outcome", "metadata", "raw",
          "original_format", "quality", "redactions"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return [tuple(x) for x in v]
    return v


def _profile_dict(p):
    return {"message_field": p.message_field, "severity_field": p.severity_field, "source_field": p.source_field,
            "timestamp_field": p.timestamp_field, "metadata_paths": list(p.metadata_paths)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_masks_and_rules_match_model(spark, data_root, folder):
    t = B.tables(spark, f"{data_root}/{folder}")
    lines = t.read("log_lines").select("line_id", "value")
    prof, pol, rules = t.profile(), t.policy(), t.rules()
    cl = C.classify_records(R.redact_records(N.ingest_lines(lines, prof, AS_OF), pol), rules)
    got = {r["line_id"]: r for r in cl.collect()}
    steps = brute.mask_steps(pol.mask_ips, pol.patterns)
    rule_rows = [(r.rule_no, r.target_field, r.pattern) for r in rules]
    pdict = _profile_dict(prof)
    mismatches = []
    for row in lines.collect():
        exp = brute.redact(brute.record(row["value"], pdict, AS_OF), steps)
        exp_rule = brute.classify(exp, rule_rows)
        g = got[row["line_id"]]
        for f in FIELDS:
            gv, ev = _norm(g[f]), _norm(exp[f])
            if f == "metadata":
                gv = dict(gv or {})
            if gv != ev:
                mismatches.append((row["line_id"], f, row["value"][:120], gv, ev))
        if g["rule_no"] != exp_rule:
            mismatches.append((row["line_id"], "rule_no", row["value"][:120], g["rule_no"], exp_rule))
    assert not mismatches, "\n".join(map(str, mismatches[:20])) + f"\n... {len(mismatches)} mismatches"
    assert len(got) == lines.count()
