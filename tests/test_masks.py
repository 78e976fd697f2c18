"""Single masking passes and free-text masking against Python's re with ASCII classes."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from logaudit.functions import jsonpath as J
from logaudit.functions import patterns as P
from logaudit.operators import redact as R
from logaudit.plans import ingest

# made-up text for the test: addresses, tokens and passwords in odd places
TEXTS = [
    "from 10.0.0.5 to 999.1.1.1", "v1.2.3.4.5", "é1.2.3.4", "1.2.3.4é", "Token=abcdefgh1234 token: zzzzzzzzz",
    "bearer:abc", "Authorization: Bearer abcdefgh1234", "api_key=ABCDEFGH12 apikey:ABCDEFGH12",
    "password=hunter2 ok PASSWORD: x", None, "", "nothing here",
]


def _py(text, steps):
    if text is None:
        return None, 0, 0
    ips = secrets = 0
    for rx, rep, reason in steps:
        text, n = rx.subn(rep, text)
        if reason == P.REASON_IP:
            ips += n
        else:
            secrets += n
    return text, ips, secrets


def test_document_masking_matches_python(spark):
    steps = [P.ip_step(), P.token_step(), *[P.custom_step(p) for p in ingest.DOCUMENT_PATTERNS]]
    py_steps = [(re.compile(s.pattern, re.ASCII), s.replacement.replace("$1", r"\1"), s.reason) for s in steps]
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.ip_count, r.secret_count) for r in R.redact_text(df, steps).collect()}
    for i, t in enumerate(TEXTS):
        assert got[i] == _py(t, py_steps), t


def test_single_passes(spark):
    df = spark.createDataFrame([(i, t or "") for i, t in enumerate(TEXTS)], "line_id long, message string")
    ips = {r.line_id: (r.message, r.ip_count) for r in R.mask_ips(df).collect()}
    assert ips[0] == ("from [REDACTED_IP] to [REDACTED_IP]", 2)
    assert ips[1] == ("v1.[REDACTED_IP]", 1)
    assert ips[2] == ("é[REDACTED_IP]", 1)
    toks = {r.line_id: (r.message, r.token_count) for r in R.mask_tokens(df).collect()}
    assert toks[4] == ("Token: [REDACTED] token: [REDACTED]", 2)
    assert toks[5] == ("bearer:abc", 0)
    pats = {r.line_id: (r.message, r.pattern_count) for r in R.mask_patterns(df, [r"(?i)password[:=]\s*\S+"]).collect()}
    assert pats[8] == ("[REDACTED_SENSITIVE] ok [REDACTED_SENSITIVE]", 2)
    again = R.mask_ips(R.mask_ips(df).drop("ip_count")).collect()
    assert all(r.ip_count == 0 for r in again)


def test_a_mask_searches_for_exactly_the_texts_that_it_changes(spark):
    # addresses and secrets are made up for the test
    texts = ["1.2.3.4", "v1.2.3.4", "at 1.2.3.4.5", "1.2.3.4x", "é10.20.30.40é", "1234.1.1.1", "1.2.3", "...", "9.1.22.333.4444",
             "token=abcdefgh", "TOKEN:  abcdefgh", "mytoken:\tabcdefgh", "token =abcdefgh", "token=abcdefg", "bearer secret:a/b-c_d.", "key:abcdefgh", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for step, changed in ((P.ip_step(), 4), (P.token_step(), 4)):
        assert step.search != step.pattern
        got = rows.select(step.occurs_in(F.col("t")), F.coalesce(F.col("t").rlike(step.pattern), F.lit(False))).collect()
        assert all(found == matches for found, matches in got)
        assert sum(found for found, _ in got) == changed


def test_fields_of_an_object_are_found_as_in_the_object_itself(spark):
    lines = ['{"a":"x","b":{"c":"y","d":{"e":1}},"n":null,"a":"last"}', '{"b":"no object"}', '{"b.c":"dotted"}', "{}"]
    v = spark.createDataFrame([(x,) for x in lines], "t string").select(F.parse_json("t").alias("v")).withColumn("f", J.fields_of(F.col("v")))
    for path in ("a", "b", "b.c", "b.d.e", "n", "missing"):
        for find in (J.string_at, J.json_text_at):
            got = v.select(find(F.col("v"), path), find(J.Fields(F.col("f")), path)).collect()
            assert all(in_object == in_fields for in_object, in_fields in got)
