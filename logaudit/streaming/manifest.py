"""The audit manifest of a ledger, renewed with every batch that a stream appends.

Each micro-batch is one commit of the ledger. Its record holds the manifest of the ledger up to there, so a
manifest and the rows that it counts appear together, and a stop between them leaves neither. The counts come from the
rows as written, added to those of the record before: a batch costs the same however large the ledger is.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import commits as CM
from ..operators import reports as RP
from ..operators.digest import table_digest
from ..options import Profile, RedactionPolicy, Rule
from .jobs import _trigger, signal_stream

NOTHING = {"signal_count": 0, "first_micros": None, "last_micros": None, "fidelity_sum": 0, "categories": {}, "root": ""}

MANIFEST = ("window_start timestamp, window_end timestamp, signal_count long, signals_per_minute double, signals_per_second double, "
            "verdict string, mean_fidelity double, root string, "
            "matrix array<struct<category:string,signal_count:bigint,max_severity:string,priority:string,action:string>>")


def extended(before: dict, rows: DataFrame) -> dict:
    """The totals of a ledger after ``rows`` (``timestamp``, ``severity``, ``category`` and the record's other columns) were added.

    ``root`` chains the digest of the rows to the root before, so it covers the whole content up to there.
    """
    micros = F.unix_micros("timestamp")
    parts = RP.fidelity_score(rows).groupBy("category").agg(
        F.count("*").alias("n"), F.max(RP.severity_rank(F.col("severity"))).alias("rank"), F.sum("fidelity").alias("fidelity"),
        F.min(micros).alias("first"), F.max(micros).alias("last")).collect()  # one row for each category
    categories = {k: list(v) for k, v in before["categories"].items()}
    for r in parts:
        n, rank = categories.get(r["category"], (0, 0))
        categories[r["category"]] = [n + r["n"], max(rank, r["rank"])]
    times = [t for t in (before["first_micros"], before["last_micros"], *(r["first"] for r in parts), *(r["last"] for r in parts)) if t is not None]
    count, digest = table_digest(rows)
    root = hashlib.sha256(f"{before['root']}\n{count} {digest}\n".encode()).hexdigest()
    return {"signal_count": before["signal_count"] + count, "first_micros": min(times, default=None), "last_micros": max(times, default=None),
            "fidelity_sum": before["fidelity_sum"] + sum(r["fidelity"] for r in parts), "categories": categories, "root": root}


def start_ledger_manifest(lines: DataFrame, profile: Profile, policy: RedactionPolicy, rules: list[Rule], as_of, ledger: str,
                          checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append every signal of a line stream to ``ledger`` once, and renew its manifest with each batch.

    A ledger belongs to one checkpoint: start over with both new. :func:`read_manifest` gives the latest manifest.
    """
    spark = lines.sparkSession
    first = CM.committed(spark, ledger, 0)
    if first and first["checkpoint"] != checkpoint:
        raise ValueError(f"the ledger at {ledger} is written from the checkpoint {first['checkpoint']}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if CM.committed(spark, ledger, batch_id):
            return  # stopped after the commit and before the stream noted it
        before = CM.committed(spark, ledger, batch_id - 1) if batch_id else NOTHING
        attempt = CM.Attempt(spark, ledger, batch_id)
        rows = attempt.write(batch)
        attempt.commit(checkpoint=checkpoint, **extended(before, rows))

    signals = signal_stream(lines, profile, policy, rules, as_of)
    return _trigger(signals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now, interval).start()


def ledger_totals(spark: SparkSession, ledger: str) -> dict:
    """The totals in the latest record of a ledger."""
    last = CM.commits(spark, ledger).agg(F.max(F.col("commit").cast("long"))).first()[0]
    return NOTHING if last is None else CM.committed(spark, ledger, last)


def read_manifest(spark: SparkSession, ledger: str) -> DataFrame:
    """The latest manifest: window, volume, rates and verdict, mean fidelity, root digest and compliance matrix, in one row."""
    now = ledger_totals(spark, ledger)
    rollup = spark.createDataFrame([(k, n, rank) for k, (n, rank) in now["categories"].items()], "category string, signal_count long, rank int")
    rollup = rollup.select("category", "signal_count", RP.rank_name(F.col("rank")).alias("max_severity"))
    matrix = [tuple(r) for r in RP.compliance_matrix(rollup).collect()]
    mean = now["fidelity_sum"] / now["signal_count"] if now["signal_count"] else 0.0
    window = spark.createDataFrame([(now["signal_count"], now["first_micros"], now["last_micros"], mean, now["root"], matrix)],
                                   "n long, a long, b long, mean_fidelity double, root string, " + MANIFEST[MANIFEST.index("matrix"):])
    window = window.withColumns({"window_start": F.timestamp_micros("a"), "window_end": F.timestamp_micros("b")})
    return RP.with_rates(window).crossJoin(window.select("mean_fidelity", "root", "matrix")).select(
        "window_start", "window_end", F.col("n").alias("signal_count"), "signals_per_minute", "signals_per_second",
        F.when(F.col("anomaly"), "burst").otherwise("steady").alias("verdict"), "mean_fidelity", "root", "matrix")
