"""New lines of repeated uploads against a plain-Python walk over the uploads."""

from __future__ import annotations

import datetime as dt

from logaudit.plans import pipelines as PL


def _run(df):
    return sorted((r.snapshot_id, r.path, r.generation, r.line_no, r.value) for r in PL.incremental_lines(df).collect())


def test_growth_truncation_rotation_and_repeats(spark):
    t = dt.datetime(2024, 5, 1)
    c1, c2 = t, t + dt.timedelta(hours=5)

    def up(i, minutes, created, data):
        return (i, "p", "h", t + dt.timedelta(minutes=minutes), created, len(data), bytearray(data))

    rows = [
        up(1, 0, c1, b"a\n"),
        up(2, 1, c1, b"a\nb\n"),            # growth: b
        up(3, 1, c1, b"a\nb\n"),            # repeat of 2: nothing
        up(4, 2, c1, b"a\nb\n"),            # unchanged: nothing
        up(5, 3, c1, b"x\n"),               # truncation: whole file, new generation
        up(6, 4, c2, b""),                  # rotation to an empty file: new generation, no lines
        up(7, 5, c2, b"sudo: auth failure\n"),  # growth after rotation
    ]
    df = spark.createDataFrame(rows, "snapshot_id long, path string, host string, observed_at timestamp, "
                                     "created_at timestamp, size long, content binary")
    got = _run(df)
    assert [(s, g, n, v) for s, _, g, n, v in got] == [
        (1, 0, 1, "a"), (2, 0, 1, "b"), (5, 1, 1, "x"), (7, 2, 1, "sudo: auth failure")]
