"""Streams into a ledger of commits: raw files, the live manifest, and what happens when a job stops half way."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from logaudit.operators.digest import table_digest
from logaudit.streaming import files as SF


def _fresh():
    return tempfile.mkdtemp(prefix="la-") + "/x"


def _land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "wb") as out:
        out.write(text if isinstance(text, bytes) else text.encode())


def test_small_files_share_a_batch(spark, monkeypatch):
    """Five files of eight bytes: one batch, or three where a batch takes sixteen bytes."""
    monkeypatch.setattr(SF, "BATCH_FILES", 1, raising=False)
    landing = _fresh()
    for i in range(5):
        _land(landing, f"{i}.log", f"sudo: {i}\n")
    for size, batches in ((1 << 30, 1), (16, 3)):
        monkeypatch.setattr(SF, "BATCH_BYTES", size, raising=False)
        arrivals = _fresh()
        SF.note_arrivals(spark, landing, arrivals)
        assert len(spark.read.parquet(arrivals).inputFiles()) == batches


def test_digest_depends_on_content_alone(spark, monkeypatch):
    from logaudit.operators import digest

    def of(rows, parts=1):
        return table_digest(spark.createDataFrame(rows, "a long, b string, m map<string,string>").repartition(parts))

    rows = [(i % 50, "x" * (i % 7), {"k": str(i), "a": "1"}) for i in range(300)] + [(None, None, None), (None, "", {})]
    for bucket in (4096, 3):
        monkeypatch.setattr(digest, "BUCKET_ROWS", bucket)
        whole = of(rows)
        assert whole == of(rows[::-1], 7) and whole[0] == 302
        others = [of(rows[1:]), of(rows + rows[:1]), of([(99, *rows[0][1:])] + rows[1:]), of([(None, "", None)] + rows[1:]), of([])]
        assert len({whole[1], *(o[1] for o in others)}) == 6
