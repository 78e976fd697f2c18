"""Ready-made ingest, masking and classification jobs over a tables folder.

Each job reads ``log_lines`` (and the small option tables it needs) from
the folder and returns a DataFrame keyed by ``line_id``. The jobs whose
purpose is to store a result (records, dead letters) write it to a fresh
folder in shared storage and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import patterns as P
from ..operators import classify as C
from ..operators import normalize as N
from ..operators import redact as R
from . import base as B

RECORD = list(S.RECORD_FIELDS)


def normalize_json(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the JSON lines that parse as one object, under the gcp profile."""
    t = B.tables(spark, folder)
    out = N.normalize_json(t.read("log_lines"), t.profile(), B.AS_OF)
    return out.select("line_id", *RECORD)


def extract_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Profile-mapped JSON fields of each JSON object line as a string map."""
    t = B.tables(spark, folder)
    return N.extract_metadata(t.read("log_lines").select("line_id", "value"), t.profile())


def extract_identity_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Who acted and with what outcome, from top-level JSON strings."""
    t = B.tables(spark, folder)
    return N.extract_identity_outcome(t.read("log_lines").select("line_id", "value"))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The timestamp text of each JSON object line, its UTC instant and quality."""
    t = B.tables(spark, folder)
    return N.normalize_timestamps(t.read("log_lines").select("line_id", "value"), B.AS_OF)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the non-blank plain-text lines."""
    t = B.tables(spark, folder)
    out = N.normalize_text(t.read("log_lines").select("line_id", "value"), B.AS_OF)
    return out.select("line_id", *RECORD)


def quarantine_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter records of blank and unparsable lines, stored as a table."""
    t = B.tables(spark, folder)
    lines = t.read("log_lines").select("line_id", "host", "file_path", "line_no", "value")
    dead = N.quarantine_malformed(lines, B.AS_OF)
    return B.materialize(dead.select("line_id", "host", "file_path", "line_no", *RECORD), "dead_letters")


def ingest_logs(spark: SparkSession, folder: str) -> DataFrame:
    """One record per log line, stored as the records table."""
    t = B.tables(spark, folder)
    cols = ["line_id", "host", "file_path", "line_no", "received_at", *RECORD]
    return B.materialize(B.records(t, cols=cols), "records")


def ingest_by_host_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records where each host's JSON lines use the profile its inventory entry names.

    The inventory is a dimension table of hosts; it is joined by host with a
    broadcast only when its size is checked to be small, else a shuffle join.
    """
    t = B.tables(spark, folder)
    lines = t.read("log_lines").select("line_id", "host", "value")
    hosts = t.read("monitored_hosts").select("host", F.col("profile").alias("_la_host_profile"))
    joined = lines.join(hosts, "host", "left")
    recs = N.ingest_lines_by_profile(joined, t.profiles(), "_la_host_profile", B.AS_OF)
    return recs.select("line_id", "host", "profile", *RECORD)


def strict_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every line, or an error naming the count of malformed lines."""
    t = B.tables(spark, folder)
    return N.strict_gate(B.records(t, cols=["line_id", "quality"]))


def _messages(spark: SparkSession, folder: str) -> tuple[B.Tables, DataFrame]:
    t = B.tables(spark, folder)
    return t, B.records(t, cols=["line_id", "message"])


def mask_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with IPv4-shaped text replaced, and the number replaced."""
    _, m = _messages(spark, folder)
    return R.mask_ips(m)


def mask_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with keyword-introduced secrets masked, and the number masked."""
    _, m = _messages(spark, folder)
    return R.mask_tokens(m)


def mask_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Messages after the strict policy's own patterns, and the number replaced."""
    t, m = _messages(spark, folder)
    return R.mask_patterns(m, t.policy("strict").patterns)


def redact_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records masked under the standard policy with the list of what was masked."""
    t = B.tables(spark, folder)
    return B.redacted(t, cols=["line_id", *RECORD])


def classify_records(spark: SparkSession, folder: str) -> DataFrame:
    """Masked records with at most one control each."""
    t = B.tables(spark, folder)
    return B.classified(t, cols=["line_id", "rule_no", "control_id", "category", "description", *RECORD])


def extract_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Records that matched a control, tagged with control and category."""
    t = B.tables(spark, folder)
    return B.signals(t, cols=["line_id", "rule_no", "control_id", "category", *RECORD])


def account_events(spark: SparkSession, folder: str) -> DataFrame:
    """Account creation and deletion signals from the opt-in account rule."""
    t = B.tables(spark, folder)
    sig = B.signals(t, include_disabled=True,
                    cols=["line_id", "host", "timestamp", "message", "subject_id", "control_id"])
    return sig.filter(F.col("control_id") == ACCOUNT_CONTROL).drop("control_id")


# Control that tracks account creation and removal.
ACCOUNT_CONTROL = "AC-2"


def extract_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """User name and source address captured from messages before masking."""
    t = B.tables(spark, folder)
    out = C.extract_log_fields(B.records(t, cols=["line_id", "message"]))
    found = N.keep_where(out, F.col("user").isNotNull() | F.col("src_ip").isNotNull())
    return found.select("line_id", "user", "src_ip")


# The standard policy's passes written out for free text: IP addresses, the
# keyword token rule, then bearer values, API keys and passwords.
DOCUMENT_PATTERNS = [
    r"(?i)bearer\s+[A-Za-z0-9._~+/-]{8,}",
    r"(?i)(api[_-]?key)[:=]\s*[A-Za-z0-9._-]{8,}",
    r"(?i)password[:=]\s*\S+",
]


def redact_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents masked for addresses and secrets, with counts of each."""
    t = B.tables(spark, folder)
    steps = [P.ip_step(), P.token_step(), *[P.custom_step(p) for p in DOCUMENT_PATTERNS]]
    docs = t.read("documents").select("doc_id", "text")
    return R.redact_text(docs, steps).select("doc_id", "text", "ip_count", "secret_count")
