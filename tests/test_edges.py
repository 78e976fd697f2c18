"""Rare inputs: each must have its defined result and must not stop a job."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from logaudit.functions import patterns, text, timestamps
from logaudit.operators import ledger as L
from logaudit.operators import normalize as N
from logaudit.options import Profile
from logaudit.plans import base, monitoring
from logaudit.session import fresh_path


def test_epoch_digits_of_any_length(spark):
    values = ["00000000001700000000", "1700000000", "1" * 40, "253402300800001", "2024-05-01T00:00:00Z\n", "1700000000\n", ""]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(timestamps.parse_timestamp(F.col("v")).cast("string")).collect()
    assert [r[0] for r in rows] == ["2023-11-14 22:13:20"] * 2 + [None] * 5


def test_java_patterns(spark):
    assert patterns.capture_groups(r"\Qa(b\E") == 0
    assert patterns.capture_groups(r"(a)(?:b)") == 1
    with pytest.raises(ValueError):
        patterns.capture_groups("(a")


def test_profile_of_unreadable_json(spark):
    lines = spark.createDataFrame([(1, '{"message": '), (2, '{"message": "x"}'), (3, "text"), (4, " ")], "line_id int, value string")
    got = N.ingest_lines_by_profile(lines.withColumn("p", F.lit("own")), {"own": Profile("own", message_field="message")}, "p", base.AS_OF, default="own")
    assert [r.profile for r in got.orderBy("line_id").collect()] == ["own", "own", None, None]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_keeps_one_row_per_key_over_dates(spark, order):
    def batch(day, line_id):
        time = dt.datetime(2024, 5, day, 12)
        return spark.createDataFrame([("h", "f", 1, time, time, line_id)], "host string, file_path string, line_no long, timestamp timestamp, received_at timestamp, line_id long")

    batches = [batch(1, 10), batch(2, 20)]
    path = fresh_path(spark, "merge-test")
    for i in (*order, order[1]):
        L.upsert_ledger(spark, batches[i], path, fresh_path(spark, "merge-staging"))
    rows = spark.read.parquet(path).collect()
    assert [(r.line_id, str(r.event_date)) for r in rows] == [(10, "2024-05-01")]



def test_a_merge_without_news_writes_nothing(spark):
    time = dt.datetime(2024, 5, 1, 12)
    schema = "host string, file_path string, line_no long, timestamp timestamp, received_at timestamp, line_id long"
    rows = [("h" if i % 3 else None, "f", i % 20, time, time if i % 4 else None, i) for i in range(40)]
    path = fresh_path(spark, "merge-test")

    def merge(batch):
        L.upsert_ledger(spark, spark.createDataFrame(batch, schema), path, fresh_path(spark, "merge-staging"))
        stored = spark.read.parquet(path)
        return set(stored.inputFiles()), sorted(r.line_id for r in stored.collect())

    files, ids = merge(rows)
    assert merge(rows) == merge(rows[5:]) == (files, ids) and len(ids) == len({r[:3] for r in rows})
    news = ("new", "f", 1, time, time, 99)
    more, now = merge([*rows, news])
    assert now == [*ids, 99] and len(files - more) <= 1

def test_ledger_lines_are_parsed_once(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/ledger_lines.parquet")
    plan = L.read_ledger_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") <= 2  # in the projection, and in its own name


def test_pulse_reads_recent_lines_only(spark, data_root):
    pulse = monitoring.ingest_pulse(spark, f"{data_root}/sf0.01")
    assert "GreaterThanOrEqual(received_at" in pulse._jdf.queryExecution().executedPlan().toString()
    assert pulse.count() == 60
