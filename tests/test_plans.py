"""Plan shape: the parse and each mask run once, even under filters on computed columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from logaudit.operators import classify as C
from logaudit.operators import normalize as N
from logaudit.operators import redact as R
from logaudit.options import Profile, RedactionPolicy, Rule

PROFILE = Profile("gcp", "timestamp", "textPayload", "severity", "resource.type", (("status", "httpRequest.status"),))
POLICY = RedactionPolicy("p", True, (r"(?i)password[:=]\s*\S+",))
RULES = [Rule(1, "AU-2", "Audit", "d", "message", r"(?i)failed password"),
         Rule(8, "AU-6", "Audit", "d", "severity", r"(?i)error"),
         Rule(11, "AU-3", "Audit", "d", "redactions", None)]


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _lines(spark):
    return spark.createDataFrame([(1, "h", '{"textPayload":"Failed password from 10.0.0.1"}'), (2, "h", "x")],
                                 "line_id long, host string, value string")


def test_filters_on_computed_columns_do_not_repeat_the_chain(spark):
    sig = C.extract_signals(C.classify_records(R.redact_records(N.ingest_lines(_lines(spark), PROFILE, "2024-07-31T00:00:00Z"), POLICY), RULES))
    fenced = N.fence(sig, ["line_id", "control_id", "message", "quality"])
    query = fenced.filter((F.col("control_id") == "AU-3") & (F.col("quality") != "Malformed"))
    plan, base = _plan(query), _plan(fenced)
    assert plan.count("parseJson") == 1
    for pattern in ("(?i)password", "(?i)failed password", "[REDACTED_IP]"):
        assert plan.count(pattern) == base.count(pattern) > 0, pattern
    assert query.count() == 1
    # without the fence the predicate is pushed below the chain and repeats it
    unfenced = sig.filter(F.col("control_id") == "AU-3")
    assert _plan(unfenced).count("(?i)failed password") > base.count("(?i)failed password")


def test_normalize_json_filter_keeps_one_parse(spark):
    plan = _plan(N.normalize_json(_lines(spark), PROFILE, "2024-07-31T00:00:00Z"))
    assert plan.count("parseJson") == 1


def test_rules_are_literals_not_joins(spark):
    cl = C.classify_records(R.redact_records(N.ingest_lines(_lines(spark), PROFILE, "2024-07-31T00:00:00Z"), POLICY), RULES)
    plan = cl._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
