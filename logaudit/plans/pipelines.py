"""End-to-end jobs: one-shot reports, ledger appends and merges, growing files.

These jobs store what they compute: dead letters, ledger rows, manifests.
Each expensive intermediate (the classified records) is written once to
shared storage and read back, so the later outputs reuse it instead of
recomputing the parse and masks, and a lost executor only re-runs the
stage it was on.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import text as X
from ..operators import classify as C
from ..operators import ledger as L
from ..operators import normalize as N
from ..operators import redact as R
from ..operators import reports as RP
from ..session import fresh_path
from . import base as B

RECORD = list(S.RECORD_FIELDS)
# Run length assumed by the one-shot posture counters.
POSTURE_ELAPSED_SECS = 600


def file_receipts(spark: SparkSession, path: str) -> DataFrame:
    """SHA-256 of every data file written under ``path`` (``segment`` = path relative to it)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path))
    marker = path.rstrip("/").split(":", 1)[-1] + "/"
    rel = F.substr("path", F.instr("path", F.lit(marker)) + F.lit(len(marker)))
    return files.select(rel.alias("segment"), F.sha2("content", 256).alias("sha256"))


def write_manifest(spark: SparkSession, ledger_path: str, signals: DataFrame, posture: DataFrame,
                   as_of: str, out: str) -> dict:
    """Write a JSON manifest with the ledger's root digest, velocity, matrix and posture."""
    root = L.root_digest(file_receipts(spark, ledger_path)).first()
    vel = RP.signal_velocity(signals).withColumns({c: F.col(c).cast("string") for c in ("window_start", "window_end")}).first()
    matrix = [r.asDict() for r in RP.compliance_matrix(RP.category_rollup(signals)).collect()]
    post = posture.first().asDict()
    doc = {
        "as_of": as_of, "ledger": ledger_path, "ledger_files": int(root["segments"]), "root": root["root"],
        "signals": int(vel["n"]), "window_start_utc": vel["window_start"], "window_end_utc": vel["window_end"],
        "signals_per_minute": float(vel["signals_per_minute"]), "verdict": "burst" if vel["anomaly"] else "steady",
        "posture": post, "matrix": matrix,
        "note": "Summary of recorded evidence; not a certification.",
    }
    spark.createDataFrame([(json.dumps(doc, default=str),)], "value string").coalesce(1).write.text(out)
    return doc


def compliance_report(spark: SparkSession, recs: DataFrame, t: B.Tables, name: str,
                      as_of: str = B.AS_OF) -> DataFrame:
    """Mask, classify, store dead letters, append signals to a new ledger, write a manifest.

    ``recs`` are normalized records with a ``file_path`` column (the source
    counted by the posture counters). Returns the compliance matrix over the
    appended signals.
    """
    classified = C.classify_records(R.redact_records(recs, t.policy()), t.rules())
    stored = B.materialize(classified, f"{name}_records")
    dead = stored.filter(F.col("quality") == S.MALFORMED)
    dead.write.parquet(fresh_path(spark, f"{name}_dead_letters"))
    signals = C.extract_signals(stored)
    ledger = fresh_path(spark, f"{name}_ledger")
    L.append_ledger(signals, ledger)
    ledger_rows = spark.read.parquet(ledger)
    posture = RP.posture_snapshot(stored, POSTURE_ELAPSED_SECS)
    write_manifest(spark, ledger, ledger_rows, posture, as_of, fresh_path(spark, f"{name}_manifest"))
    return RP.compliance_matrix(RP.category_rollup(ledger_rows))


def report_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One-shot report over all delivered lines: ingest to ranked categories, with a stored ledger."""
    t = B.tables(spark, folder)
    recs = B.records(t)
    return compliance_report(spark, recs, t, "report")


def append_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Signals appended to a new date-partitioned ledger, read back."""
    t = B.tables(spark, folder)
    sig = B.signals(t, cols=["line_id", "control_id", *RECORD])
    ledger = fresh_path(spark, "ledger")
    L.append_ledger(sig, ledger)
    back = spark.read.parquet(ledger)
    return back.select("event_date", "line_id", "control_id", *RECORD)


def ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Signals merged into a ledger keyed by source position, twice, to show the merge is idempotent."""
    t = B.tables(spark, folder)
    sig = B.materialize(B.signals(t, cols=["host", "file_path", "line_no", "received_at", "line_id",
                                           "control_id", *RECORD]), "upsert_batch")
    ledger = fresh_path(spark, "ledger")
    L.upsert_ledger(spark, sig, ledger, fresh_path(spark, "ledger_staging"))
    L.upsert_ledger(spark, sig, ledger, fresh_path(spark, "ledger_staging"))
    back = spark.read.parquet(ledger)
    return back.select("host", "file_path", "line_no", "line_id", "control_id", *RECORD)


# ---------------------------------------------------------------- snapshots

def incremental_lines(snapshots: DataFrame) -> DataFrame:
    """The lines new in each upload of a growing file.

    Uploads are ordered per path by ``observed_at`` then ``snapshot_id``;
    exact repeats (same path, times and content) count once. A first
    upload, a new ``created_at`` (rotation) or a smaller size (truncation)
    is read whole and starts a new generation; a larger size reads the
    bytes after the previous size; anything else reads nothing. The window
    runs over upload metadata only, and the content joins back by id.
    """
    meta = snapshots.select("snapshot_id", "path", "observed_at", "created_at", "size",
                            F.sha2("content", 256).alias("_la_h"))
    ordered = meta.groupBy("path", "observed_at", "created_at", "_la_h").agg(
        F.min("snapshot_id").alias("snapshot_id"), F.min_by("size", "snapshot_id").alias("size"))
    w = Window.partitionBy("path").orderBy("observed_at", "snapshot_id")
    ordered = (ordered.withColumn("_la_prev_created", F.lag("created_at").over(w))
               .withColumn("_la_prev_size", F.lag("size").over(w))
               .withColumn("_la_first", F.row_number().over(w) == 1))
    restart = (F.col("_la_first") | (F.col("created_at") != F.col("_la_prev_created"))
               | (F.col("size") < F.col("_la_prev_size")))
    grow = ~restart & (F.col("size") > F.col("_la_prev_size"))
    ordered = ordered.withColumn("_la_restart", restart).withColumn("_la_grow", grow)
    ordered = ordered.withColumn(
        "generation",
        (F.sum(F.col("_la_restart").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1).cast("long"))
    ordered = ordered.withColumn(
        "_la_from", F.when(F.col("_la_restart"), F.lit(1)).when(F.col("_la_grow"), F.col("_la_prev_size") + 1))
    reads = ordered.filter(F.col("_la_from").isNotNull()).select("snapshot_id", "generation", "_la_from")
    body = snapshots.select("snapshot_id", "path", "observed_at", "content").join(reads, "snapshot_id")
    chunk = F.substring(F.col("content"), F.col("_la_from").cast("int"), F.lit((1 << 31) - 1))
    text = F.regexp_replace(X.utf8_text(chunk), "^\ufeff", "")
    ex = body.select("snapshot_id", "path", "observed_at", "generation",
                     F.posexplode(X.split_file_lines(text)).alias("_la_pos", "value"))
    return ex.select("snapshot_id", "path", "observed_at", "generation",
                     (F.col("_la_pos") + 1).cast("long").alias("line_no"), "value")


def incremental_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """New lines of every upload in ``file_snapshots``."""
    t = B.tables(spark, folder)
    return incremental_lines(t.read("file_snapshots"))


def snapshot_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Signals from the new lines of repeated uploads, appended to a ledger; each line counted once."""
    t = B.tables(spark, folder)
    lines = B.materialize(incremental_lines(t.read("file_snapshots")), "snapshot_lines")
    recs = N.ingest_lines(lines, t.profile(), B.AS_OF)
    sig = C.extract_signals(C.classify_records(R.redact_records(recs, t.policy()), t.rules()))
    ledger = fresh_path(spark, "snapshot_ledger")
    L.append_ledger(sig.select("snapshot_id", "path", "observed_at", "line_no", "control_id", "category", *RECORD),
                    ledger)
    back = spark.read.parquet(ledger)
    return back.select("snapshot_id", "path", "observed_at", "line_no", "control_id", "category", "message")
