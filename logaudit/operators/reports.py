"""Audit reports over signals: completeness, priority, velocity and parse health.

Every report is a short aggregation. Per-category and per-host reports
group by a low-cardinality key, so Spark's partial (map-side) aggregation
reduces each task's rows to a handful before the shuffle; one-row reports
are global aggregates whose partial states are a few numbers per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S

HIGH_VOLUME = 5000
PRIORITY_ACTIONS = {"CRITICAL": "incident_response", "HIGH": "audit_review", "NORMAL": "routine_retention"}

# Severity rank for the matrix: CRITICAL > ERROR > WARNING > anything else (shown as INFO).
SEVERITY_RANKS = {"CRITICAL": 3, "ERROR": 2, "WARNING": 1}
RANK_NAMES = {3: "CRITICAL", 2: "ERROR", 1: "WARNING", 0: "INFO"}


def fidelity(df: DataFrame) -> Column:
    """20 points each: positive epoch seconds, non-empty message, source, subject, outcome."""
    def pts(cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(20)).otherwise(F.lit(0))

    return (
        pts(F.unix_seconds(F.col("timestamp")) > 0)
        + pts(F.length(F.col("message")) > 0)
        + pts(F.col("source").isNotNull())
        + pts(F.col("subject_id").isNotNull())
        + pts(F.col("outcome").isNotNull())
    ).cast("int")


def fidelity_score(signals: DataFrame) -> DataFrame:
    return signals.withColumn("fidelity", fidelity(signals))


def severity_rank(sev: Column) -> Column:
    up = F.upper(F.coalesce(sev, F.lit("INFO")))
    expr = F.lit(0)
    for name, rank in SEVERITY_RANKS.items():
        expr = F.when(up == name, F.lit(rank)).otherwise(expr)
    return expr


def rank_name(rank: Column) -> Column:
    expr = F.lit("INFO")
    for r, name in RANK_NAMES.items():
        expr = F.when(rank == r, F.lit(name)).otherwise(expr)
    return expr


def category_rollup(signals: DataFrame) -> DataFrame:
    """Per category: signal count and highest ranked severity."""
    agg = signals.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("signal_count"),
        F.max(severity_rank(F.col("severity"))).alias("_la_rank"),
    )
    return agg.select("category", "signal_count", rank_name(F.col("_la_rank")).alias("max_severity"))


def priority(max_severity: Column, signal_count: Column, count_only: bool = False,
             threshold: int = HIGH_VOLUME) -> Column:
    """CRITICAL for CRITICAL or ERROR, HIGH for WARNING or volume above ``threshold``, else NORMAL.

    With ``count_only`` severity plays no part: HIGH above the threshold, else NORMAL.
    """
    high = signal_count > threshold
    if count_only:
        return F.when(high, F.lit("HIGH")).otherwise(F.lit("NORMAL"))
    return (
        F.when(max_severity.isin("CRITICAL", "ERROR"), F.lit("CRITICAL"))
        .when((max_severity == "WARNING") | high, F.lit("HIGH"))
        .otherwise(F.lit("NORMAL"))
    )


def action(prio: Column) -> Column:
    expr = F.lit(None).cast("string")
    for p, a in PRIORITY_ACTIONS.items():
        expr = F.when(prio == p, F.lit(a)).otherwise(expr)
    return expr


def compliance_matrix(rollup: DataFrame, count_only: bool = False, threshold: int = HIGH_VOLUME) -> DataFrame:
    """Rollup rows with priority and action, by signal count descending, then category."""
    prio = priority(F.col("max_severity"), F.col("signal_count"), count_only, threshold)
    out = rollup.withColumn("priority", prio).withColumn("action", action(F.col("priority")))
    cols = ["category", "signal_count"] + ([] if count_only else ["max_severity"]) + ["priority", "action"]
    return out.select(*cols).orderBy(F.desc("signal_count"), F.asc("category"))


def signal_velocity(signals: DataFrame, threshold: int = HIGH_VOLUME) -> DataFrame:
    """One row: count, window, whole-second span (at least 1), rates and the burst flag."""
    agg = signals.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.min("timestamp").alias("window_start"),
        F.max("timestamp").alias("window_end"),
    )
    return with_rates(agg, threshold)


def with_rates(windows: DataFrame, threshold: int = HIGH_VOLUME) -> DataFrame:
    """Rates over whole windows (``n``, ``window_start``, ``window_end``), and whether there is a burst."""
    span = F.floor((F.unix_micros("window_end") - F.unix_micros("window_start")) / F.lit(1_000_000)).cast("long")
    secs = F.greatest(F.lit(1).cast("long"), F.coalesce(span, F.lit(1).cast("long")))
    out = windows.withColumn("secs", secs)
    spm = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("n") / (F.col("secs") / F.lit(60.0)))
    sps = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("n") / F.col("secs"))
    out = out.withColumn("signals_per_minute", spm.cast("double")).withColumn("signals_per_second", sps.cast("double"))
    return out.withColumn("anomaly", F.col("signals_per_minute") > threshold).select(
        "n", "window_start", "window_end", "secs", "signals_per_minute", "signals_per_second", "anomaly")


def band(rate: Column) -> Column:
    return F.when(rate > 99, F.lit("green")).when(rate > 90, F.lit("yellow")).otherwise(F.lit("red"))


def posture_counts(records: DataFrame, signal_flag: Column, group_by: list[str] | None = None) -> DataFrame:
    """Processed, skipped, fallback, signal and source counts, with success rate and band.

    ``signal_flag`` marks the records that became signals, so one pass over
    the classified records gives every counter.
    """
    q = F.col("quality")
    keys = list(group_by or [])
    # counters per source first (partial aggregation keeps this map-side), then fold the
    # sources: distinct sources are the rows of the first level, with no distinct aggregate
    per_source = records.groupBy(*keys, "file_path").agg(
        F.count_if(q.isin(S.SUCCESS, S.PARTIAL)).cast("long").alias("processed"),
        F.count_if(q == S.MALFORMED).cast("long").alias("skipped"),
        F.count_if(q == S.PARTIAL).cast("long").alias("timestamp_fallbacks"),
        F.count_if(signal_flag).cast("long").alias("signals"),
    )
    aggs = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
            for c in ("processed", "skipped", "timestamp_fallbacks", "signals")]
    aggs.append(F.count(F.col("file_path")).cast("long").alias("sources"))
    agg = per_source.groupBy(*keys).agg(*aggs) if keys else per_source.agg(*aggs)
    total = F.col("processed") + F.col("skipped")
    rate = F.when(total == 0, F.lit(100.0)).otherwise(F.lit(100.0) * F.col("processed") / total)
    return agg.withColumn("success_rate", rate.cast("double")).withColumn("band", band(F.col("success_rate")))


def posture_snapshot(classified: DataFrame, elapsed_secs: int) -> DataFrame:
    """One row of ingest health; ``eps`` is processed records per elapsed second (integer)."""
    out = posture_counts(classified, F.col("rule_no").isNotNull())
    eps = F.when(F.lit(elapsed_secs) > 0, F.floor(F.col("processed") / F.lit(elapsed_secs))).otherwise(F.lit(0))
    return out.withColumn("eps", eps.cast("long")).select(
        "processed", "skipped", "timestamp_fallbacks", "signals", "sources", "success_rate", "eps", "band")


def audit_trace(signals: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` signals in event order, time as HH:MM:SS (UTC)."""
    raw_log = F.when(F.col("raw") == S.RAW_JSON_PLACEHOLDER, F.col("message")).otherwise(F.col("raw"))
    rows = signals.select(
        "control_id",
        F.date_format("timestamp", "HH:mm:ss").alias("time"),
        raw_log.alias("raw_log"),
        "timestamp",
    )
    return rows.orderBy(F.asc("timestamp"), F.asc_nulls_last("control_id"), F.asc("raw_log")).limit(n)


def draw_proofs(signals: DataFrame, k: int = 3, seed: int = 42, ties: tuple[str, ...] = ()) -> DataFrame:
    """``k`` signals per control chosen by a seeded SHA-256 rank, with their ``draw`` from 1.

    The rank key is ``sha256('<seed>|<segment>|<line_no>')``; ``ties`` order repeated positions. The filter on
    ``row_number() <= k`` lets Spark keep only each task's best ``k`` per
    control before the shuffle, so a control holding most of the signals
    sends only ``k`` rows per task to its reducer.
    """
    key = F.sha2(F.concat_ws("|", F.lit(str(seed)), F.col("segment"), F.col("line_no").cast("string")), 256)
    cand = signals.filter(F.col("control_id").isNotNull()).withColumn("_la_key", key)
    w = Window.partitionBy("control_id").orderBy("_la_key", "segment", "line_no", *ties)
    return cand.withColumn("draw", F.row_number().over(w)).filter(F.col("draw") <= k).drop("_la_key")


def proof_sample(signals: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """The signals of :func:`draw_proofs`, anonymous: subject and raw are never output."""
    return draw_proofs(signals, k, seed).select("control_id", "category", "timestamp", "severity", "message", "segment", "line_no")
