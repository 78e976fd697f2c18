"""Named options of the line pipeline, both settings each."""

from __future__ import annotations

import datetime as dt

from logaudit.operators import classify as C
from logaudit.operators import normalize as N
from logaudit.operators import redact as R
from logaudit.options import Profile, RedactionPolicy, Rule

GCP = Profile("gcp", "timestamp", "textPayload", "severity", "resource.type", (("status", "httpRequest.status"),))
AS_OF = "2024-07-31T00:00:00Z"


def _rec(spark, values, **kw):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    return {r.line_id: r for r in N.ingest_lines(df, GCP, AS_OF, **kw).collect()}


def test_accept_numbers(spark):
    line = '{"timestamp":1700000000,"uid":7,"status":403,"textPayload":"x"}'
    off = _rec(spark, [line])[0]
    assert (off.quality, off.subject_id, off.outcome) == ("PartialTimestamp", None, None)
    on = _rec(spark, [line], accept_numbers=True)[0]
    assert (on.quality, on.subject_id, on.outcome) == ("Success", "7", "403")
    assert on.timestamp == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_keep_raw_and_text_timestamps(spark):
    line = '{"textPayload":"a"}'
    assert _rec(spark, [line])[0].raw == "streamed_json"
    assert _rec(spark, [line], keep_raw=True)[0].raw == line
    text = "Jul  5 15:10:26 host sshd: hello"
    assert _rec(spark, [text])[0].timestamp == dt.datetime(2024, 7, 5, 15, 10, 26)
    off = _rec(spark, [text], text_timestamps=False)[0]
    assert (off.timestamp, off.quality) == (dt.datetime(2024, 7, 31), "PartialTimestamp")


def test_syslog_year_rolls_back(spark):
    r = _rec(spark, ["Aug  2 10:00:00 h x", "Aug  1 00:00:00 h y", "Aug  1 00:00:01 h z"])
    assert r[0].timestamp == dt.datetime(2023, 8, 2, 10, 0)
    assert r[1].timestamp == dt.datetime(2024, 8, 1, 0, 0)
    assert r[2].timestamp == dt.datetime(2023, 8, 1, 0, 0, 1)


def test_redaction_first_option(spark):
    rules = [Rule(1, "AU-2", "Audit", "failed", "message", r"(?i)failed password"),
             Rule(11, "AU-3", "Audit", "masked", "redactions", None)]
    df = spark.createDataFrame([(0, "sshd: Failed password for x from 10.0.0.1")], "line_id long, value string")
    red = R.redact_records(N.ingest_lines(df, GCP, AS_OF), RedactionPolicy("p", True))
    assert C.classify_records(red, rules).first().control_id == "AU-3"
    assert C.classify_records(red, rules, redaction_first=False).first().control_id == "AU-2"
    plain = R.redact_records(N.ingest_lines(df, GCP, AS_OF), RedactionPolicy("p", False))
    assert C.classify_records(plain, rules).first().control_id == "AU-2"


def test_masking_table(spark):
    policy = RedactionPolicy("shipped", True, (r"(?i)bearer\s+[a-zA-Z0-9\-_./]{8,}",
                                               r"(?i)apikey[:=]\s*[a-zA-Z0-9\-_./]{8,}",
                                               r"(?i)password[:=]\s*[^\s]+"))
    # made-up secrets for the test
    cases = [
        ("from 10.0.0.5 to 999.1.1.1", "from [REDACTED_IP] to [REDACTED_IP]", 2, 0),
        ("v1.2.3.4.5", "v1.[REDACTED_IP]", 1, 0),
        ("Token=abcdefgh1234", "Token: [REDACTED]", 0, 1),
        ("token=short", "token=short", 0, 0),
        ("apikey: abcdefgh1234", "apikey: [REDACTED]", 0, 1),
        ("Authorization: Bearer abcdefgh1234", "Authorization: [REDACTED_SENSITIVE]", 0, 1),
        ("password=hunter2 ok", "[REDACTED_SENSITIVE] ok", 0, 1),
        ("token=10.20.30.40", "token=[REDACTED_IP]", 1, 0),
        ("password=token=abcdefgh", "[REDACTED_SENSITIVE] [REDACTED]", 0, 2),
        ('{"token":"abcdefgh1234"}', '{"token":"abcdefgh1234"}', 0, 0),
    ]
    df = spark.createDataFrame([(i, "x " + c[0]) for i, c in enumerate(cases)], "line_id long, value string")
    out = {r.line_id: r for r in R.redact_records(N.ingest_lines(df, GCP, AS_OF), policy).collect()}
    for i, (_, masked, ips, secrets) in enumerate(cases):
        r = out[i]
        assert r.message == "x " + masked, r.message
        reds = dict((x["reason"], x["count"]) for x in r.redactions)
        assert (reds.get("IP Masking", 0), reds.get("Security Token Masking", 0)) == (ips, secrets)
        assert r.raw == "x " + masked


def test_invalid_pattern_fails(spark):
    import pytest
    with pytest.raises(ValueError):
        RedactionPolicy("bad", False, ("(unclosed",)).steps()


def test_strict_gate(spark):
    import pytest
    good = spark.createDataFrame([(0, "a"), (1, '{"a":1}')], "line_id long, value string")
    assert N.strict_gate(N.ingest_lines(good, GCP, AS_OF)).count() == 2
    bad = spark.createDataFrame([(0, "a"), (1, "  "), (2, '{"a":1} junk')], "line_id long, value string")
    with pytest.raises(ValueError, match="2 malformed"):
        N.strict_gate(N.ingest_lines(bad, GCP, AS_OF))
