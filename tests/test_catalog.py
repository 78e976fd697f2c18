"""Corrections after a catalog change, and templates of unmatched messages."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from logaudit.operators import catalog as K
from logaudit.operators import classify as C
from logaudit.plans import base as B
from logaudit.plans import catalog as P


def test_corrections_lead_to_the_new_catalog(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r.line_id: r for r in P.rule_change_backfill(spark, folder).collect()}
    t = B.tables(spark, folder)
    every = t.rules(include_disabled=True)
    records = B.redacted(t, cols=["line_id", "message", "severity", "metadata", "raw", "redactions"])
    rows = records.select("line_id", C.rule_number(t.rules()).alias("old"), K.rule_number_redactions_last(every).alias("new")).collect()
    control = {r.rule_no: r.control_id for r in every} | {None: None}
    want = {r.line_id: (r.old, control[r.old], r.new, control[r.new], "added" if r.old is None else "changed") for r in rows if r.old != r.new}
    assert want and {i: tuple(r)[1:] for i, r in got.items()} == want


def test_second_backfill_appends_nothing(spark, data_root, tmp_path):
    t = B.tables(spark, f"{data_root}/sf0.001")
    rules = t.rules(include_disabled=True)
    records = B.materialize(B.redacted(t), "redacted")
    path = str(tmp_path / "ledger")
    spark.createDataFrame([], "line_id long, revision int, rule_no int, control_id string").write.parquet(path)
    K.append_corrections(records, rules, K.rule_number_redactions_last(rules), path)
    first = spark.read.parquet(path).count()
    K.append_corrections(records, rules, K.rule_number_redactions_last(rules), path)
    assert spark.read.parquet(path).count() == first > 0


def test_templates_match_a_plain_count(spark, data_root):
    folder = f"{data_root}/sf0.001"
    t = B.tables(spark, folder)
    rows = B.classified(t, cols=["host", "rule_no", "quality", "original_format", "message"]).collect()
    texts = []
    for r in rows:
        if r.rule_no is None and r.quality != "Malformed":
            text = r.message
            if r.original_format == "plaintext_fallback" and r.quality == "Success":
                stamp = re.match(r"[A-Za-z]{3} +[0-9]{1,2} +[0-9]{2}:[0-9]{2}:[0-9]{2}", text)
                rest = text[stamp.end():] if stamp else text.partition(" ")[2]
                text = " ".join(rest.split()[1:])
            texts.append((re.sub("[0-9]+", "#", text).split(), r.host))
    seen = Counter((i, w) for words, _ in texts for i, w in enumerate(words))
    want, hosts = Counter(), defaultdict(set)
    for words, host in texts:
        template = " ".join(w if seen[i, w] >= max(10, len(texts) / 1000) else "*" for i, w in enumerate(words))
        want[template] += 1
        hosts[template].add(host)
    got = P.unmatched_templates(spark, folder).collect()
    assert {r.template: (r.records, r.hosts) for r in got} == {k: (n, len(hosts[k])) for k, n in want.items()}
