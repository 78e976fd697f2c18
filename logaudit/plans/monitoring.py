"""Ready-made monitoring and analysis jobs over the delivered log lines.

Signals here come from the full pipeline over ``log_lines`` (normalize,
mask, classify) and keep the delivery columns (host, file path, arrival
time) so they can be grouped by host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import jsonpath as J
from ..functions import text as X
from ..operators import classify as C
from ..operators import incidents as I
from ..operators import monitoring as M
from ..operators import normalize as N
from ..operators import redact as R
from ..operators import reports as RP
from ..sources import files as FS
from . import base as B

# Check time and window of the heartbeat report.
HEARTBEAT_AT = "2024-07-01T00:00:00Z"
HEARTBEAT_WINDOW_SECS = 24 * 3600
# Period and cover of the liveness report.
LIVENESS_START = "2024-04-01T00:00:00Z"
LIVENESS_END = "2024-07-01T00:00:00Z"
LIVENESS_WINDOW_SECS = 15 * 60
# Run length assumed by the one-shot posture report.
POSTURE_ELAPSED_SECS = 600
# The catalog rule that detects failed sign-ins.
FAILED_SIGN_IN_RULE = 1


def control_heartbeat(spark: SparkSession, folder: str) -> DataFrame:
    """Per monitored host and required control: last signal before the check and status."""
    t = B.tables(spark, folder)
    cl = B.classified(t, cols=["host", "received_at", "quality", "control_id", "timestamp"])
    return M.control_heartbeat(cl, t.read("monitored_hosts"), HEARTBEAT_AT, HEARTBEAT_WINDOW_SECS)


def control_liveness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of 2024-Q2 each control was live (a signal covers the next 15 minutes)."""
    t = B.tables(spark, folder)
    controls = [r.control_id for r in t.rules()]
    sig = B.signals(t, cols=["control_id", "timestamp"])
    return M.control_liveness(sig, controls, LIVENESS_START, LIVENESS_END, LIVENESS_WINDOW_SECS)


def control_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per monitored host and required control: 2024-Q2 signals and the longest silence in seconds."""
    t = B.tables(spark, folder)
    sig = B.signals(t, cols=["host", "control_id", "timestamp"])
    return M.control_gaps(sig, t.read("monitored_hosts"), LIVENESS_START, LIVENESS_END)


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Host and minute pairs with more than 20 signals."""
    t = B.tables(spark, folder)
    return M.volume_spikes(B.signals(t, cols=["host", "timestamp", "quality"]), "1 minute", 20)


def signals_by_host_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily signal and subject counts per host and control."""
    t = B.tables(spark, folder)
    return M.signals_by_host_day(B.signals(t, cols=["host", "timestamp", "control_id", "subject_id"]))


def posture_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row of parse health over all lines."""
    t = B.tables(spark, folder)
    cl = B.classified(t, cols=["quality", "rule_no", "file_path"])
    return RP.posture_snapshot(cl, POSTURE_ELAPSED_SECS)


def host_posture(spark: SparkSession, folder: str) -> DataFrame:
    """Parse health per sending host."""
    t = B.tables(spark, folder)
    cl = B.classified(t, cols=["host", "quality", "rule_no", "file_path"])
    out = RP.posture_counts(cl, F.col("rule_no").isNotNull(), ["host"])
    return out.select("host", "processed", "skipped", "timestamp_fallbacks", "signals", "sources",
                      "success_rate", "band")


def ingest_pulse(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records per 250 ms of arrival time over the last 60 ticks."""
    t = B.tables(spark, folder)
    tick_us, ticks = 250_000, 60
    latest = t.read("log_lines").agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    recent = F.col("received_at") >= F.timestamp_micros(F.lit((latest // tick_us - ticks + 1) * tick_us))
    return M.ingest_pulse(B.records(t, cols=["received_at", "quality"], where=recent), "received_at", tick_us // 1000, ticks)


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which control rules are hidden by rules tested before them, and which never match."""
    t = B.tables(spark, folder)
    return C.rule_overlap(B.redacted(t, cols=["message", "severity", "metadata", "raw", "redactions"]), t.rules())


def follow_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request across its hosts: where its signals began and how far they spread."""
    t = B.tables(spark, folder)
    # A redelivered line keeps its host, number and text; its first delivery counts.
    first = F.min(F.struct("received_at", "line_id"))
    lines = t.read("request_lines").groupBy("host", "seq_no", "value").agg(first.alias("first")).select("host", "value", "first.*")
    trace = J.string_at(J.first_element(J.parse_exact(X.strip_line(F.col("value")))), "trace")
    lines = lines.select("host", "line_id", "received_at", "value", F.explode(F.array(trace)).alias("trace")).where("trace <> ''")
    records = C.classify_records(R.redact_records(N.ingest_lines(lines, t.profile(), B.AS_OF), t.policy("default")), t.rules())
    return M.follow_requests(B.fence(records, ["trace", "host", "line_id", "received_at", "timestamp", "quality", "control_id"]))


def throttle_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts under one global five-second cooldown, stored as the alert table."""
    t = B.tables(spark, folder)
    sig = B.signals(t, cols=["timestamp", "control_id", "description"])
    alerts = M.throttle_alerts(sig)
    return B.materialize(alerts, "alerts")


def _failed_sign_ins(t: B.Tables) -> DataFrame:
    """Rule-1 signals under the default policy, with user and source address from the text."""
    sig = B.signals(t, policy="default", with_fields=True, cols=["rule_no", "user", "subject_id", "host"])
    return sig.filter(F.col("rule_no") == FAILED_SIGN_IN_RULE).withColumn(
        "user", F.coalesce(F.col("user"), F.col("subject_id")))


def failed_auth_top_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 users with most failed sign-ins."""
    t = B.tables(spark, folder)
    return M.failed_auth_top_subjects(_failed_sign_ins(t), 20)


def brute_force_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses with at least 10 failed sign-ins in a five-minute window."""
    t = B.tables(spark, folder)
    fails = B.signals(t, policy="default", with_fields=True, cols=["rule_no", "src_ip", "user", "host", "timestamp"])
    return M.brute_force_sources(fails.filter(F.col("rule_no") == FAILED_SIGN_IN_RULE), "5 minutes", 10)


def attacker_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """What the source addresses of brute-force attacks touched on any host, and the accounts they got into."""
    t = B.tables(spark, folder)
    records = C.extract_log_fields(N.ingest_lines(t.read("log_lines"), t.profile(), B.AS_OF)).withColumns({
        "named": I.named_addresses(F.concat(F.array("message"), F.map_values("metadata"))),
        "accepted": F.coalesce(F.col("message").rlike("(?i)accepted "), F.lit(False)),
        "time": F.when(F.col("quality") == S.PARTIAL, F.col("received_at")).otherwise(F.col("timestamp"))})
    classified = C.classify_records(R.redact_records(records, t.policy("default")), t.rules())
    cols = ["host", "timestamp", "time", "rule_no", "control_id", "user", "src_ip", "named", "accepted"]
    rows = B.materialize(B.fence(classified, cols).where(F.size("named") > 0), "address_records")
    attacks = M.brute_force_sources(rows.filter(F.col("rule_no") == FAILED_SIGN_IN_RULE), "5 minutes", 10)
    return I.attacker_footprint(rows, attacks.groupBy("src_ip").agg(F.min("window_start").alias("start")))


def exposed_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials exposed in log lines, log files, uploads or the ledger, as hashes for their owners to revoke."""
    t = B.tables(spark, folder)

    def source(name: str, text: F.Column, time: str | None) -> DataFrame:
        host, at = (F.col("host"), F.col(time)) if time else (F.lit(None).cast("string"), F.lit(None).cast("timestamp"))
        # as stored: spreading the rows would write them to shuffle files
        return t.read(name, as_stored=True).select(host.alias("host"), at.alias("time"), text.alias("text"))

    packed = F.endswith("path", F.lit(".gz"))
    content = F.when(packed, FS.gunzip(F.when(packed, F.col("content")))).otherwise(F.col("content"))
    return I.exposed_credentials({
        "log_lines": source("log_lines", F.col("value"), "received_at"),
        "request_lines": source("request_lines", F.col("value"), "received_at"),
        "log_files": source("log_files", X.utf8_text(content), "modified_at"),
        "file_snapshots": source("file_snapshots", X.utf8_text(F.col("content")), "observed_at"),
        "ledger_lines": source("ledger_lines", F.col("line"), None)})


def triage_silent_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Why required controls went quiet on a host in 2024-Q2, in days by cause."""
    t = B.tables(spark, folder)
    records = B.classified(t, cols=["host", "received_at", "quality", "rule_no", "message", "severity", "metadata", "raw", "redactions"])
    return M.triage_silent_controls(records, t.read("monitored_hosts"), t.rules(), "2024-04-01", "2024-06-30")


def redaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Masked addresses and secrets per host and reason."""
    t = B.tables(spark, folder)
    return M.redaction_summary(B.redacted(t, cols=["host", "redactions"]))


# The same reports in SQL (DuckDB dialect), for checking the Spark jobs.
REDELIVERED_LINES_SQL = """
SELECT host, file_path, line_no,
       count(*) AS deliveries,
       min(received_at) AS first_received,
       max(received_at) AS last_received,
       min(value) = max(value) AS same_value
FROM log_lines
GROUP BY host, file_path, line_no
HAVING count(*) > 1
"""

HOST_ONBOARDING_COVERAGE_SQL = """
WITH sending AS (
  SELECT host, count(*) AS line_count, max(received_at) AS last_received FROM log_lines GROUP BY host
)
SELECT coalesce(s.host, m.host) AS host,
       coalesce(s.line_count, 0) AS line_count,
       CASE WHEN m.host IS NULL THEN 'unlisted'
            WHEN m.retired_at IS NULL AND coalesce(s.line_count, 0) = 0 THEN 'silent'
            WHEN m.retired_at IS NOT NULL AND s.last_received > m.retired_at THEN 'retired_sending'
            ELSE 'ok' END AS status
FROM sending s FULL OUTER JOIN monitored_hosts m ON s.host = m.host
"""


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """File positions delivered more than once."""
    t = B.tables(spark, folder)
    return M.redelivered_lines(t.read("log_lines"))


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-host percentiles of the delay from event time to arrival."""
    t = B.tables(spark, folder)
    return M.ingest_lag_quantiles(B.records(t, cols=["host", "quality", "timestamp", "received_at"]))


def approx_distinct_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Signals and approximate distinct subjects per control."""
    t = B.tables(spark, folder)
    return M.approx_distinct_subjects(B.signals(t, cols=["control_id", "subject_id"]))


def approx_top_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Source addresses holding at least 1% of the lines that name one."""
    from ..operators import classify as C

    t = B.tables(spark, folder)
    addrs = B.fence(C.extract_log_fields(B.records(t, cols=["message"])), ["src_ip"])
    return M.top_sources(addrs, 0.01)


def host_onboarding_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts sending logs reconciled with the host inventory."""
    t = B.tables(spark, folder)
    return M.host_onboarding_coverage(t.read("log_lines"), t.read("monitored_hosts"))
