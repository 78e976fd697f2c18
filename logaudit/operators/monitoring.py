"""Monitoring jobs over signals and records: liveness, heartbeats, spikes, pulse and alerts.

All of them are aggregations keyed by host, control or a time bucket. Where
a computation is sequential in time (interval unions, an alert cooldown),
the timeline is cut into fixed buckets so each bucket is worked on
independently and a busy host or control never lands in one task whole.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.timestamps import as_of_literal
from ..options import Rule
from ..session import fresh_path
from .classify import matches

MICROS = 1_000_000


def _written(df: DataFrame, name: str) -> DataFrame:
    """A small aggregate that is read more than once, kept in the shared folder."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ts(value) -> F.Column:
    return as_of_literal(value)


# ------------------------------------------------------------------ liveness

def control_liveness(signals: DataFrame, controls: list[str], start, end,
                     window_secs: int = 900, bucket_secs: int = 3600) -> DataFrame:
    """Share of ``[start, end)`` during which each control was live.

    Each signal covers ``[t, t + window)``, clipped to the period; a
    control's live time is the length of the union of its covers. Signals in
    one slot of a window's length always overlap, so each slot keeps only its
    first and last one, however many a busy control has. Covers are cut at ``bucket_secs`` boundaries (the window must not exceed the
    bucket), the union is measured inside each (control, bucket) with a
    running maximum of cover ends, and the buckets are summed. Every control
    in ``controls`` appears, with 0 when it never signalled.
    """
    if window_secs > bucket_secs:
        raise ValueError("window_secs must not exceed bucket_secs")
    p0, p1 = F.unix_micros(_ts(start)), F.unix_micros(_ts(end))
    t = F.unix_micros(F.col("timestamp"))
    window = F.lit(window_secs * MICROS)
    # signals outside the period share a null slot with an empty cover, so every signalled control keeps a row
    slot = F.when((t < p1) & (t + window > p0), F.floor(t / window))
    slots = (signals.filter(F.col("control_id").isNotNull()).groupBy("control_id", slot.alias("_la_slot"))
             .agg(F.min(t).alias("_la_first"), F.max(t).alias("_la_last")))
    inside = F.col("_la_slot").isNotNull()
    covers = slots.select("control_id", F.when(inside, F.greatest("_la_first", p0)).otherwise(p0).alias("s"),
                          F.when(inside, F.least(F.col("_la_last") + window, p1)).otherwise(p0).alias("e"))
    b = F.lit(bucket_secs * MICROS)
    first_b = F.floor(F.col("s") / b)
    last_b = F.floor((F.col("e") - 1) / b)
    buckets = F.when(F.col("e") > F.col("s"), F.sequence(first_b, last_b)).otherwise(F.array(first_b))
    pieces = covers.withColumn("_la_b", F.explode(buckets))
    pieces = pieces.select(
        "control_id", "_la_b",
        F.greatest(F.col("s"), F.col("_la_b") * b).alias("s"),
        F.least(F.col("e"), (F.col("_la_b") + 1) * b).alias("e"),
    )
    w = Window.partitionBy("control_id", "_la_b").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("e").over(w)
    gain = F.greatest(F.lit(0), F.col("e") - F.greatest(F.col("s"), F.coalesce(prev_end, F.col("s"))))
    live = pieces.withColumn("_la_gain", gain).groupBy("control_id").agg(F.sum("_la_gain").alias("_la_us"))
    spark = signals.sparkSession
    listed = spark.createDataFrame([(c,) for c in sorted(set(controls))], "control_id string")
    every = listed.join(live.select("control_id"), "control_id", "full_outer")
    period = (p1 - p0) / F.lit(MICROS)
    out = every.join(live, "control_id", "left").select(
        "control_id", (F.coalesce(F.col("_la_us"), F.lit(0)) / F.lit(float(MICROS))).cast("double").alias("live_seconds"))
    out = out.withColumn("live_pct", (F.lit(100.0) * F.col("live_seconds") / period).cast("double"))
    return out.withColumn("meets_target", F.col("live_pct") >= 99.9)


# ----------------------------------------------------------------- heartbeat

def control_heartbeat(classified: DataFrame, hosts: DataFrame, check_time, window_secs: int = 86_400) -> DataFrame:
    """Per active monitored host and required control: last signal and a status.

    ``classified`` holds records with ``host``, ``control_id`` (NULL when
    not a signal), ``quality``, ``timestamp`` and ``received_at``. One pass
    over it gives both the latest signal per host and control and whether a
    host had a malformed record arriving within the window before the check
    time. ``red`` for such a host; else ``green`` when the control signalled
    within the window; else ``yellow``. Hosts are active when onboarded by
    the check time and not retired before it.
    """
    t0 = _ts(check_time)
    lo = t0 - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(window_secs))
    seen = F.when(F.col("control_id").isNotNull() & (F.col("timestamp") <= t0), F.col("timestamp"))
    bad = (F.col("quality") == S.MALFORMED) & F.col("received_at").between(lo, t0)
    per = classified.groupBy("host", "control_id").agg(
        F.max(seen).alias("last_seen"), F.max(bad.cast("int")).alias("_la_bad"))
    bad_hosts = per.groupBy("host").agg((F.max("_la_bad") == 1).alias("_la_bad"))
    last = per.filter(F.col("control_id").isNotNull()).select("host", "control_id", "last_seen")
    active = hosts.filter((F.col("onboarded_at") <= t0) & (F.col("retired_at").isNull() | (F.col("retired_at") > t0)))
    pairs = active.select("host", F.explode(F.array_distinct(F.filter("required_controls", lambda c: c.isNotNull())))
                          .alias("control_id"))
    j = pairs.join(last, ["host", "control_id"], "left").join(bad_hosts, "host", "left")
    status = (F.when(F.coalesce(F.col("_la_bad"), F.lit(False)), F.lit("red"))
              .when(F.col("last_seen").between(lo, t0), F.lit("green"))
              .otherwise(F.lit("yellow")))
    return j.select("host", "control_id", "last_seen", status.alias("status"))


def control_gaps(signals: DataFrame, hosts: DataFrame, start, end) -> DataFrame:
    """Per monitored host and required control: signals in ``[start, end)`` and the longest silence.

    The longest silence is the largest stretch without a signal inside the
    period, counting from the period start to the first signal and from the
    last signal to the period end (the whole period when there is none).
    Gaps inside a day are found with a window per host, control and day;
    gaps across days with a second window over one summary row per day, so
    a busy host or control never puts all its signals into one task.
    """
    p0, p1 = _ts(start), _ts(end)
    us = F.unix_micros
    sig = (signals.filter(F.col("control_id").isNotNull() & (F.col("timestamp") >= p0) & (F.col("timestamp") < p1))
           .select("host", "control_id", us("timestamp").alias("t"), F.to_date("timestamp").alias("day")))
    w_day = Window.partitionBy("host", "control_id", "day").orderBy("t")
    inner = sig.withColumn("_la_gap", F.col("t") - F.lag("t").over(w_day))
    days = inner.groupBy("host", "control_id", "day").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n"),
        F.max("_la_gap").alias("inner_gap"))
    w_hc = Window.partitionBy("host", "control_id").orderBy("day")
    across = days.withColumn("_la_cross", F.col("first_t") - F.lag("last_t").over(w_hc))
    per = across.groupBy("host", "control_id").agg(
        F.sum("n").cast("long").alias("signals"),
        F.greatest(F.max("inner_gap"), F.max("_la_cross")).alias("_la_mid"),
        F.min("first_t").alias("_la_first"), F.max("last_t").alias("_la_last"))
    t0 = _ts(start)
    active = hosts.filter((F.col("onboarded_at") <= t0) & (F.col("retired_at").isNull() | (F.col("retired_at") > t0)))
    pairs = active.select("host", F.explode(F.array_distinct(F.filter("required_controls", lambda c: c.isNotNull())))
                          .alias("control_id"))
    j = pairs.join(per, ["host", "control_id"], "left")
    whole = us(p1) - us(p0)
    gap = F.when(F.col("_la_first").isNull(), whole).otherwise(F.greatest(
        F.col("_la_first") - us(p0), us(p1) - F.col("_la_last"), F.coalesce(F.col("_la_mid"), F.lit(0))))
    return j.select("host", "control_id", F.coalesce("signals", F.lit(0)).cast("long").alias("signals"),
                    (gap / F.lit(float(MICROS))).cast("double").alias("longest_gap_secs"))


def triage_silent_controls(records: DataFrame, hosts: DataFrame, rules: list[Rule], start, end) -> DataFrame:
    """Why a host's required controls were quiet: its days from ``start`` to ``end`` (dates, both included) by cause.

    A day is live when a record of the host got the control; else silent without records, unreadable when all are malformed, hidden
    when a record matches a rule of the control but went to another one, and unmatched otherwise. Days before a host is
    onboarded and from its retirement on don't count. ``records`` are masked and classified, with ``received_at``.
    """
    named = [F.bool_or(F.col("rule_no") == r.rule_no).alias(f"got_{r.rule_no}") for r in rules]
    named += [F.bool_or(matches(r)).alias(f"met_{r.rule_no}") for r in rules]
    days = records.groupBy("host", F.to_date("received_at").alias("day")).agg(F.bool_and(F.col("quality") == S.MALFORMED).alias("unreadable"), *named)

    def controls(kind: str) -> F.Column:
        return F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(F.col(f"{kind}_{r.rule_no}"), r.control_id) for r in rules])).alias(kind)

    days = days.select("host", "day", "unreadable", controls("got"), controls("met"))
    first = F.greatest(F.lit(start).cast("date"), F.to_date("onboarded_at"))
    last = F.least(F.lit(end).cast("date"), F.date_sub(F.to_date("retired_at"), 1))
    own = hosts.select("host", "required_controls", first.alias("first"), last.alias("last")).where("first <= last")
    own = own.select("host", F.array_distinct(F.array_compact("required_controls")).alias("required"), F.explode(F.sequence("first", "last")).alias("day"))
    each = own.join(days, ["host", "day"], "left").withColumn("control_id", F.explode("required"))
    cause = (F.when(F.array_contains("got", F.col("control_id")), "live").when(F.col("unreadable").isNull(), "silent").when(F.col("unreadable"), "unreadable")
             .when(F.array_contains("met", F.col("control_id")), "hidden").otherwise("unmatched"))
    causes = ["live", "silent", "unreadable", "hidden", "unmatched"]
    return each.withColumn("cause", cause).groupBy("host", "control_id").agg(
        *[F.count_if(F.col("cause") == c).alias(f"{c}_days") for c in causes], F.max(F.when(F.col("cause") == "live", F.col("day"))).alias("last_live"))


# -------------------------------------------------------------------- spikes

def volume_spikes(signals: DataFrame, width: str = "1 minute", threshold: int = 20) -> DataFrame:
    """Host and window pairs with more than ``threshold`` signals; fallback times excluded."""
    timed = signals.filter(F.col("quality") != S.PARTIAL)
    agg = timed.groupBy("host", F.window("timestamp", width).alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("signal_count"))
    return agg.filter(F.col("signal_count") > threshold).select(
        "host", F.col("w.start").alias("window_start"), "signal_count")


# --------------------------------------------------------------------- pulse

def ingest_pulse(records: DataFrame, time_col: str = "received_at", tick_ms: int = 250, n: int = 60) -> DataFrame:
    """Counts of parsed (not malformed) records in the last ``n`` ticks, oldest first.

    Ticks are aligned to the epoch. The last tick holds the latest arrival;
    empty ticks give 0, so there are always ``n`` rows.
    """
    tick_us = tick_ms * 1000
    tick = F.floor(F.unix_micros(F.col(time_col)) / F.lit(tick_us)).cast("long")
    last = records.agg(F.max(tick).alias("t")).first()["t"]
    spark = records.sparkSession
    if last is None:
        return spark.createDataFrame([], "tick_start timestamp, record_count bigint")
    first = last - (n - 1)
    ticks = spark.range(first, last + 1).select(F.col("id").alias("_la_t"))
    counts = (records.filter((F.col("quality") != S.MALFORMED) & (tick >= first))
              .groupBy(tick.alias("_la_t")).agg(F.count(F.lit(1)).cast("long").alias("record_count")))
    out = ticks.join(counts, "_la_t", "left")
    return out.select(
        F.timestamp_micros(F.col("_la_t") * F.lit(tick_us)).alias("tick_start"),
        F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"),
    ).orderBy("tick_start")


# -------------------------------------------------------------------- alerts

def signals_per_second(signals: DataFrame) -> DataFrame:
    """Signals grouped by whole epoch second: count, and control/description when single."""
    sec = F.floor(F.unix_micros("timestamp") / F.lit(MICROS)).cast("long")
    return signals.groupBy(sec.alias("sec")).agg(
        F.count(F.lit(1)).cast("long").alias("signal_count"),
        F.min("control_id").alias("control_id"),
        F.min("description").alias("description"),
    )


def throttle_alerts(signals: DataFrame, cooldown: int = 5, chunk_secs: int = 86_400) -> DataFrame:
    """Alerts under one global cooldown: a second alerts when ``cooldown`` seconds past the last alert.

    Suppressed seconds do not restart the cooldown, so the walk is
    sequential. It is split into time chunks: each chunk is walked once per
    possible entry state (how many of its first seconds are still cooling
    down: 0 .. cooldown-1), in parallel, producing that state's alerts and
    exit state. The chain of entry states is then resolved over the chunk
    summaries (a few rows per chunk of time, independent of the signal
    volume) and each chunk keeps the alerts of its actual entry state.
    """
    per_sec = signals_per_second(signals)
    # one row per second that has signals: kept for the walk and for the final join
    per_sec = _written(per_sec.withColumn("chunk", F.floor(F.col("sec") / F.lit(chunk_secs)).cast("long")), "alert_seconds")

    out_schema = "chunk long, entry int, sec long, exit int"

    def walk_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        chunk = int(pdf["chunk"].iloc[0])
        start, nxt = chunk * chunk_secs, (chunk + 1) * chunk_secs
        secs = sorted(int(s) for s in pdf["sec"])
        rows = []
        for entry in range(cooldown):
            emitted, allowed = [], start + entry
            for s in secs:
                if s >= allowed:
                    emitted.append(s)
                    allowed = s + cooldown
            exit_state = max(0, allowed - nxt)
            rows.extend((chunk, entry, s, None) for s in emitted)
            rows.append((chunk, entry, None, exit_state))
        return pd.DataFrame(rows, columns=["chunk", "entry", "sec", "exit"]).astype(
            {"chunk": "int64", "entry": "int32", "sec": "Int64", "exit": "Int32"})

    walked = per_sec.select("chunk", "sec").groupBy("chunk").applyInPandas(walk_chunk, out_schema)
    walked = _written(walked, "alert_walks")
    spark = signals.sparkSession
    transitions = walked.filter(F.col("sec").isNull()).select("chunk", "entry", "exit")
    chosen = _resolve_entries(spark, transitions, chunk_secs)
    alerts = walked.filter(F.col("sec").isNotNull()).join(F.broadcast(chosen), ["chunk", "entry"], "left_semi")
    j = alerts.join(per_sec, ["chunk", "sec"])
    kind = F.when(F.col("signal_count") == 1, F.lit("single")).otherwise(F.lit("summary"))
    single = F.col("signal_count") == 1
    return j.select(
        F.timestamp_seconds("sec").alias("alert_second"), kind.alias("kind"),
        F.when(single, F.col("control_id")).alias("control_id"),
        F.when(single, F.col("description")).alias("description"),
        "signal_count",
    )


def _resolve_entries(spark: SparkSession, transitions: DataFrame, chunk_secs: int) -> DataFrame:
    """The entry state of every chunk, following exit states in time order.

    The transition table has ``cooldown`` rows per non-empty chunk of time,
    so it is bounded by the time span covered, not by the number of signals.
    Chunks with no signals reset the state to 0.
    """
    rows = sorted(transitions.collect(), key=lambda r: (r["chunk"], r["entry"]))
    table: dict[int, dict[int, int]] = {}
    for r in rows:
        table.setdefault(int(r["chunk"]), {})[int(r["entry"])] = int(r["exit"])
    state, prev, chosen = 0, None, []
    for chunk in sorted(table):
        if prev is not None and chunk != prev + 1:
            state = 0
        chosen.append((chunk, state))
        state = table[chunk][state]
        prev = chunk
    return spark.createDataFrame(chosen, "chunk long, entry int")


# -------------------------------------------------------------- trend tables

def signals_by_host_day(signals: DataFrame) -> DataFrame:
    return signals.groupBy("host", F.to_date("timestamp").alias("day"), "control_id").agg(
        F.count(F.lit(1)).cast("long").alias("signal_count"),
        F.count_distinct("subject_id").cast("long").alias("subjects"),
    )


def failed_auth_top_subjects(failures: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with most failed sign-ins; ties by user (byte order)."""
    per_user = failures.filter(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).cast("long").alias("failures"),
        F.count_distinct("host").cast("long").alias("hosts"),
    )
    top = per_user.orderBy(F.desc("failures"), F.asc("user")).limit(n)
    w = Window.orderBy(F.desc("failures"), F.asc("user"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user", "failures", "hosts")


def brute_force_sources(failures: DataFrame, width: str = "5 minutes", min_failures: int = 10) -> DataFrame:
    agg = failures.filter(F.col("src_ip").isNotNull()).groupBy("src_ip", F.window("timestamp", width).alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("failures"),
        F.count_distinct("user").cast("long").alias("users"),
        F.count_distinct("host").cast("long").alias("hosts"),
    )
    return agg.filter(F.col("failures") >= min_failures).select(
        "src_ip", F.col("w.start").alias("window_start"), "failures", "users", "hosts")


def redaction_summary(redacted: DataFrame) -> DataFrame:
    exploded = redacted.select("host", F.explode("redactions").alias("r"))
    return exploded.groupBy("host", F.col("r.reason").alias("reason")).agg(
        F.sum("r.count").cast("long").alias("masked"),
        F.count(F.lit(1)).cast("long").alias("records"),
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy("host", "file_path", "line_no").agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        (F.min("value") == F.max("value")).alias("same_value"),
    )
    return agg.filter(F.col("deliveries") > 1)


def ingest_lag_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per host: exact count and approximate p50, p95, p99 of arrival lag in seconds."""
    lag = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(float(MICROS))
    ok = records.filter(F.col("quality") == S.SUCCESS).withColumn("_la_lag", lag)
    agg = ok.groupBy("host").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("_la_lag", [0.5, 0.95, 0.99], accuracy).alias("_la_q"),
    )
    return agg.select("host", "n", *[F.col("_la_q")[i].cast("double").alias(c) for i, c in
                                     enumerate(["p50", "p95", "p99"])])


def approx_distinct_subjects(signals: DataFrame, rsd: float = 0.01) -> DataFrame:
    return signals.groupBy("control_id").agg(
        F.count(F.lit(1)).cast("long").alias("signals"),
        F.approx_count_distinct("subject_id", rsd).cast("long").alias("subjects"),
    )


def top_sources(addresses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Source addresses holding at least ``min_share`` of all address-bearing lines.

    Counts are exact: one aggregation by address with map-side combining,
    then a filter against the total. The heavy hitters are exactly the
    addresses at or above the share.
    """
    per_ip = _written(addresses.filter(F.col("src_ip").isNotNull()).groupBy("src_ip").agg(
        F.count(F.lit(1)).cast("long").alias("lines")), "address_counts")
    total = per_ip.agg(F.sum("lines").alias("n")).first()["n"] or 0
    return per_ip.filter(F.col("lines") >= F.lit(total * min_share)).select("src_ip", "lines")


def host_onboarding_coverage(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    sending = lines.groupBy("host").agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.max("received_at").alias("_la_last"),
    )
    inv = hosts.select("host", "retired_at", F.lit(True).alias("_la_listed"))
    j = sending.join(inv, "host", "full_outer")
    n = F.coalesce(F.col("line_count"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_la_listed").isNull(), F.lit("unlisted"))
        .when(F.col("retired_at").isNull() & (n == 0), F.lit("silent"))
        .when(F.col("retired_at").isNotNull() & (F.col("_la_last") > F.col("retired_at")), F.lit("retired_sending"))
        .otherwise(F.lit("ok"))
    )
    return j.select("host", n.alias("line_count"), status.alias("status"))


__all__ = [
    "control_liveness", "control_heartbeat", "control_gaps", "triage_silent_controls", "volume_spikes", "ingest_pulse", "throttle_alerts",
    "signals_by_host_day", "failed_auth_top_subjects", "brute_force_sources", "redaction_summary",
    "redelivered_lines", "ingest_lag_quantiles", "approx_distinct_subjects", "top_sources",
    "host_onboarding_coverage",
]


# ------------------------------------------------------------------ requests

def follow_requests(records: DataFrame) -> DataFrame:
    """One row per ``trace``: its time span, its hosts in order, and the origin and spread of its signals.

    ``records`` are classified records with ``trace``, ``host``, ``line_id`` and
    ``received_at``, which stands in where a record's own time is unknown. Records
    are first folded per host, so a request of very many lines stays small.
    """
    time = F.when(F.col("quality") == S.PARTIAL, F.col("received_at")).otherwise(F.col("timestamp"))
    at = F.struct(time.alias("time"), F.col("line_id"), F.col("host"))
    is_signal = F.col("control_id").isNotNull()
    per_host = records.groupBy("trace", "host").agg(
        F.min(at).alias("first"), F.max(time).alias("last"), F.count("*").alias("records"), F.count("control_id").alias("signals"),
        F.min(F.when(is_signal, at)).alias("first_signal"), F.collect_set("control_id").alias("controls"))
    return per_host.groupBy("trace").agg(
        F.min("first.time").alias("started_at"), F.max("last").alias("ended_at"), F.sum("records").alias("records"),
        F.transform(F.array_sort(F.collect_list("first")), lambda x: x["host"]).alias("hosts"), F.sum("signals").alias("signals"),
        F.min("first_signal")["host"].alias("origin_host"), F.count_if(F.col("signals") > 0).alias("signal_hosts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("controls")))).alias("controls"))
