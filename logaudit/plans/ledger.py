"""Ready-made jobs over the JSON Lines signal ledger (``ledger_lines``).

``ledger_lines`` holds one row per stored line: ``segment`` (the file),
``line_no`` and ``line``. Reading validates each line as a record; the
reports then work on the records after re-tagging those that carry no
control tag under the current rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import patterns as P
from ..operators import classify as C
from ..operators import ledger as L
from ..operators import ledger_files as LF
from ..operators import monitoring as M
from ..operators import proofs as PF
from ..operators import remask as RM
from ..operators import reports as RP
from ..session import fresh_path
from . import base as B

RECORD = list(S.RECORD_FIELDS)
LINE_COLS = ["segment", "line_no", "line"]


def _lines(t: B.Tables, *more: str) -> DataFrame:
    return t.read("ledger_lines").select(*LINE_COLS, *more)


def ledger_records(t: B.Tables, cols: list[str] | None = None) -> DataFrame:
    return B.fence(L.read_ledger_lines(_lines(t)), cols)


def ledger_signals(t: B.Tables, cols: list[str] | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Ledger records after re-tagging, with ``control_id`` and ``category``; further columns of ``lines`` are kept."""
    return B.fence(C.retag(L.read_ledger_lines(_lines(t) if lines is None else lines), t.rules()), cols)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the valid ledger lines."""
    t = B.tables(spark, folder)
    return ledger_records(t, ["segment", "line_no", *RECORD])


def verify_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of valid and corrupt non-blank lines and overall health."""
    t = B.tables(spark, folder)
    return L.verify_ledger(_lines(t))


def segment_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, corrupt and blank line counts per segment, and its first corrupt line."""
    t = B.tables(spark, folder)
    return L.segment_integrity(_lines(t))


def retag_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Control and category of every record, classifying untagged ones now."""
    t = B.tables(spark, folder)
    return ledger_signals(t, ["segment", "line_no", "control_id", "category", "retagged", "metadata"])


def fidelity_score(spark: SparkSession, folder: str) -> DataFrame:
    """Audit-content completeness score (0 to 100) of every signal."""
    t = B.tables(spark, folder)
    return RP.fidelity_score(ledger_signals(t)).select("segment", "line_no", "fidelity")


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Signal count and highest severity per category."""
    t = B.tables(spark, folder)
    return RP.category_rollup(ledger_signals(t))


def compliance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Categories ranked by volume with audit priority and action."""
    t = B.tables(spark, folder)
    return RP.compliance_matrix(RP.category_rollup(ledger_signals(t)))


def compliance_matrix_count_only(spark: SparkSession, folder: str) -> DataFrame:
    """Compliance matrix with priority from volume alone."""
    t = B.tables(spark, folder)
    return RP.compliance_matrix(RP.category_rollup(ledger_signals(t)), count_only=True)


def signal_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Signal rate over the ledger's time window and the burst flag."""
    t = B.tables(spark, folder)
    return RP.signal_velocity(ledger_signals(t))


def fidelity_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Signal count, mean fidelity and fully complete signals per category."""
    t = B.tables(spark, folder)
    scored = RP.fidelity_score(ledger_signals(t))
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("signal_count"),
        F.avg("fidelity").cast("double").alias("mean_fidelity"),
        F.count_if(F.col("fidelity") == 100).cast("long").alias("full_count"),
    )


# The same receipts in SQL (DuckDB dialect), for checking the Spark job.
LEDGER_DIGEST_SQL = """
SELECT segment,
       count(*) AS line_count,
       octet_length(encode(string_agg(line || chr(10), '' ORDER BY line_no))) AS byte_count,
       sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS sha256
FROM ledger_lines
GROUP BY segment
"""

LEDGER_ROOT_DIGEST_SQL = """
WITH d AS (
  SELECT segment, sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS sha256
  FROM ledger_lines GROUP BY segment
)
SELECT count(*) AS segments,
       sha256(coalesce(string_agg(segment || chr(9) || sha256 || chr(10), '' ORDER BY segment), '')) AS root
FROM d
"""


def ledger_digest(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 receipt of every ledger segment."""
    t = B.tables(spark, folder)
    return L.segment_digests(_lines(t))


def ledger_root_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One root digest over all segment receipts."""
    t = B.tables(spark, folder)
    return L.root_digest(L.segment_digests(_lines(t)))


def ledger_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ledger files merged into segments of 10,000 lines, with every old receipt verified against them."""
    t = B.tables(spark, folder)
    return LF.compact_segments(t.read("ledger_lines"), fresh_path(spark, "compacted_ledger"), 10_000)


def audit_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The first 50 signals in event order."""
    t = B.tables(spark, folder)
    return RP.audit_trace(ledger_signals(t), 50)


def proof_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Three anonymized signals per control, chosen by a seeded hash."""
    t = B.tables(spark, folder)
    return RP.proof_sample(ledger_signals(t), 3, 42)


# Calendar quarter exported by the quarterly jobs: [start, end) in UTC.
QUARTER = "2024-Q2"
QUARTER_START = "2024-04-01T00:00:00Z"
QUARTER_END = "2024-07-01T00:00:00Z"


def quarter_signals(t: B.Tables, start: str = QUARTER_START, end: str = QUARTER_END, lines: DataFrame | None = None) -> DataFrame:
    sig = ledger_signals(t, lines=lines)
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    return sig.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))


EXPORT_COLS = ["segment", "line_no", "control_id", "category", *RECORD]
#: Records in an exported file, at most: a receipt is computed from a whole file in one task.
EXPORT_FILE_RECORDS = 100_000


def export_quarter(t: B.Tables, out_dir: str, start: str = QUARTER_START, end: str = QUARTER_END,
                   lines: DataFrame | None = None) -> DataFrame:
    """Write a quarter's signals as JSON Lines plus one SHA-256 receipt per exported file.

    ``lines`` may give the ledger's lines with further columns, which are exported too.

    The rows are first stored as Parquet (returned), then written as JSON
    Lines from that copy, so the export and the returned rows are the same
    data. Receipts are computed from the written files' bytes.
    """
    spark = t.spark
    more = [] if lines is None else [c for c in lines.columns if c not in LINE_COLS]
    rows = B.materialize(quarter_signals(t, start, end, lines).select(*EXPORT_COLS, *more), "export_rows")
    L.write_json_lines(rows, f"{out_dir}/records", mode="errorifexists", file_records=EXPORT_FILE_RECORDS)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(f"{out_dir}/records")
             .select(F.element_at(F.split("path", "/"), -1).alias("file"),
                     F.sha2("content", 256).alias("sha256"), F.col("length").alias("bytes")))
    # Only the receipts are brought together; coalesce(1) would have one task read every exported file.
    files.repartition(1).write.mode("errorifexists").json(f"{out_dir}/receipts")
    return rows


def audit_export(spark: SparkSession, folder: str) -> DataFrame:
    """All signals of 2024-Q2, written as JSON Lines with receipts; returns the exported rows."""
    t = B.tables(spark, folder)
    return export_quarter(t, fresh_path(spark, "audit_export"))


def _segment_date(segment) -> F.Column:
    """The ``event_date=YYYY-MM-DD`` part of a segment name as a date, else NULL."""
    text = F.regexp_extract(segment, r"event_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).cast("date")


def _seal_quarter(t: B.Tables) -> tuple[int, str, bool]:
    """Segments and root digest of the quarter's ledger segments, and whether the stored seal matches them.

    The seal is stored in a folder of its own, apart from the ledger. It is then read back and compared with a
    root recomputed from the stored ledger, which is what an auditor would do later.
    """
    spark = t.spark
    in_quarter = _segment_date(F.col("segment")).between(F.lit("2024-04-01").cast("date"),
                                                         F.lit("2024-06-30").cast("date"))
    seal = L.root_digest(L.segment_digests(_lines(t).filter(in_quarter))).first()
    receipt_dir = fresh_path(spark, "quarter_receipt")
    spark.createDataFrame([(QUARTER, int(seal["segments"]), seal["root"])],
                          "quarter string, segments long, root string").coalesce(1).write.json(receipt_dir)
    stored = spark.read.schema("quarter string, segments long, root string").json(receipt_dir).first()
    again = L.root_digest(L.segment_digests(_lines(t).filter(in_quarter))).first()
    return int(seal["segments"]), seal["root"], stored["root"] == again["root"]


def quarter_export_seal(spark: SparkSession, folder: str) -> DataFrame:
    """Export 2024-Q2 and seal its ledger segments with a receipt stored apart from the ledger."""
    t = B.tables(spark, folder)
    exported = export_quarter(t, fresh_path(spark, "quarter_export")).count()
    segments, root, verified = _seal_quarter(t)
    return spark.createDataFrame(
        [(QUARTER, int(exported), segments, root, verified)],
        "quarter string, exported long, segments long, root string, verified boolean")


def quarter_evidence_file(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence for the audit of 2024-Q2: how long each control was live, anonymous proofs, and a seal over the ledger.

    The quarter's signals are exported as JSON Lines. The rows returned, one per control, are also written as one
    Markdown file with space for sign-off.
    """
    t = B.tables(spark, folder)
    lines = _lines(t, "entry_id").withColumn("record_sha256", F.sha2(F.col("line").cast("binary"), 256))
    signals = export_quarter(t, fresh_path(spark, "quarter_export"), lines=lines)
    segments, root, verified = _seal_quarter(t)
    live = M.control_liveness(signals, [r.control_id for r in t.rules()], QUARTER_START, QUARTER_END)
    shown = F.struct("segment", F.col("line_no").cast("long").alias("line_no"), "timestamp", "record_sha256")
    drawn = F.array_sort(F.collect_list(F.struct("draw", shown.alias("proof"))))
    proofs = RP.draw_proofs(signals, 3, 42, ("entry_id",)).groupBy("control_id").agg(F.transform(drawn, lambda d: d["proof"]).alias("proof"))
    counts = signals.groupBy("control_id").agg(F.count("*").alias("signals"))
    rows = B.materialize(live.join(counts, "control_id", "left").join(proofs, "control_id", "left").select(
        "control_id", F.coalesce("signals", F.lit(0)).cast("long").alias("signals"), "live_pct", "meets_target",
        F.coalesce("proof", F.array()).alias("proof"), F.lit(root).alias("seal")), "quarter_evidence")
    report = render_evidence(rows.orderBy("control_id").collect(), segments, root, verified)
    spark.createDataFrame([(report,)], "value string").coalesce(1).write.text(fresh_path(spark, "quarter_evidence_file"))
    return rows


def render_evidence(controls: list, segments: int, root: str, verified: bool) -> str:
    """The evidence file in Markdown. It shows neither messages nor persons, and certifies nothing."""
    lines = [f"# Audit evidence for {QUARTER}", "", "This file summarizes recorded evidence; it is not a certification.", "",
             "## Time that each control was live", "", "| Control | Signals | Live, % | Target of 99.9 % |", "| --- | --- | --- | --- |"]
    lines += [f"| {c.control_id} | {c.signals} | {c.live_pct:.3f} | {'met' if c.meets_target else 'not met'} |" for c in controls]
    lines += ["", "## Proof records", "", "| Control | Segment | Line | Time (UTC) | SHA-256 of the line |", "| --- | --- | --- | --- | --- |"]
    lines += [f"| {c.control_id} | {p.segment} | {p.line_no} | {p.timestamp} | `{p.record_sha256}` |" for c in controls for p in c.proof]
    lines += ["", "## Seal", "", f"- Root digest over {segments} ledger segments: `{root}`",
              f"- The stored seal {'matches' if verified else 'does NOT match'} the ledger.", "",
              "## Sign-off", "", "Name: ____________________", "", "Date: ____________________", "", "Signature: ____________________"]
    return "\n".join(lines) + "\n"


def sealed_record_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """For the sampled signals of each control, a proof that they belong to the sealed ledger.

    The root is stored apart from the ledger, and every proof is checked against the stored root.
    """
    t = B.tables(spark, folder)
    lines = _lines(t, "entry_id")
    signals = ledger_signals(t, ["entry_id", "segment", "line_no", "control_id"], lines)
    picked = RP.draw_proofs(signals, 3, 42, ("entry_id",)).drop("draw")
    proofs = B.materialize(PF.prove_records(lines, picked), "record_proofs")
    seal = fresh_path(spark, "ledger_seal")
    proofs.select("leaves", "root").limit(1).coalesce(1).write.json(seal)
    sealed = spark.read.schema("leaves long, root string").json(seal).first()
    if sealed and (wrong := proofs.where(PF.proven_root(F.col("leaf"), F.col("proof")) != sealed["root"]).count()):
        raise ValueError(f"{wrong} proof(s) do not lead to the stored root")
    return proofs.select("entry_id", "segment", "line_no", "control_id", "leaf", "proof", "leaves", "root")


def audit_manifest(spark: SparkSession, folder: str, as_of: str = B.AS_OF) -> DataFrame:
    """The one-row audit manifest, also written as a JSON file with a Markdown rendering."""
    t = B.tables(spark, folder)
    # each line is parsed once: corrupt ones stay in the stored table and are only counted
    parsed = L.parse_ledger_lines(_lines(t).filter(~L.is_blank(F.col("line")))).select("valid", *L.typed_record(F.col("_la_obj")))
    rows = B.materialize(B.fence(C.retag(parsed, t.rules()), ["valid", "timestamp", "severity", "category", "message", "source",
                                                              "subject_id", "outcome"]), "manifest_rows")
    sig = rows.filter("valid")
    vel = RP.signal_velocity(sig).withColumns({c: F.col(c).cast("string") for c in ("window_start", "window_end")}).first()
    fid = RP.fidelity_score(sig).agg(F.avg("fidelity").alias("m")).first()["m"]
    health = rows.agg(F.count_if("valid").alias("valid_count"), F.count_if(~F.col("valid")).alias("corrupt_count")).first()
    root = L.root_digest(L.segment_digests(_lines(t))).first()["root"]
    matrix = [r.asDict() for r in RP.compliance_matrix(RP.category_rollup(sig)).collect()]
    row = {
        "as_of": as_of, "window_start": vel["window_start"], "window_end": vel["window_end"],
        "signal_count": int(vel["n"]), "signals_per_minute": float(vel["signals_per_minute"]),
        "signals_per_second": float(vel["signals_per_second"]),
        "verdict": "burst" if vel["anomaly"] else "steady",
        "mean_fidelity": float(fid) if fid is not None else 0.0,
        "valid_count": int(health["valid_count"]), "corrupt_count": int(health["corrupt_count"]),
        "root": root, "matrix": matrix,
    }
    row["report_md"] = render_manifest(row)
    out = spark.createDataFrame([(
        row["as_of"], row["window_start"], row["window_end"], row["signal_count"], row["signals_per_minute"],
        row["signals_per_second"], row["verdict"], row["mean_fidelity"], row["valid_count"],
        row["corrupt_count"], row["root"], [tuple(m[k] for k in MATRIX_KEYS) for m in matrix], row["report_md"],
    )], MANIFEST_SCHEMA).withColumns({c: F.col(c).cast("timestamp") for c in ("as_of", "window_start", "window_end")})
    path = fresh_path(spark, "manifest")
    out.coalesce(1).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    return spark.read.schema(out.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


MATRIX_KEYS = ["category", "signal_count", "max_severity", "priority", "action"]
MANIFEST_SCHEMA = (
    "as_of string, window_start string, window_end string, signal_count long, "
    "signals_per_minute double, signals_per_second double, verdict string, mean_fidelity double, "
    "valid_count long, corrupt_count long, root string, "
    "matrix array<struct<category:string,signal_count:bigint,max_severity:string,priority:string,action:string>>, "
    "report_md string"
)


def render_manifest(m: dict) -> str:
    """A Markdown rendering of the manifest. It states evidence, not certification."""
    lines = [
        "# Audit evidence manifest",
        "",
        f"Evaluated as of {m['as_of']}. This report summarizes recorded evidence; it is not a certification.",
        "",
        f"- Window (UTC): {m['window_start']} to {m['window_end']}",
        f"- Signals: {m['signal_count']} ({m['signals_per_minute']:.2f} per minute, verdict {m['verdict']})",
        f"- Mean fidelity: {m['mean_fidelity']:.2f}",
        f"- Ledger lines: {m['valid_count']} valid, {m['corrupt_count']} corrupt",
        f"- Ledger root digest: `{m['root']}`",
        "",
        "| Category | Signals | Highest severity | Priority | Action |",
        "| --- | --- | --- | --- | --- |",
    ]
    lines += [f"| {r['category']} | {r['signal_count']} | {r['max_severity']} | {r['priority']} | {r['action']} |"
              for r in m["matrix"]]
    return "\n".join(lines) + "\n"


def _strict_patterns(t: B.Tables) -> list[str]:
    return [P.IPV4, P.TOKEN, *t.policy("strict").patterns]


def residual_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger records whose message, raw line or metadata still expose addresses or secrets."""
    t = B.tables(spark, folder)
    return RM.exposed_records(ledger_records(t, ["segment", "line_no", "message", "raw", "metadata"]), _strict_patterns(t))


def remask_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write a cleaned copy of the ledger under the strict policy, and new receipts linked to the old ones.

    The ledger itself stays as it is. Receipts are written only if a scan of the copy finds nothing.
    """
    t = B.tables(spark, folder)
    lines = _lines(t, "entry_id")
    copy = B.materialize(RM.remask_lines(lines, t.policy("strict").steps()), "cleaned_ledger")
    if left := RM.exposed_records(B.fence(L.read_ledger_lines(copy.select(*LINE_COLS))), _strict_patterns(t)).count():
        raise ValueError(f"{left} record(s) of the copy still expose addresses or secrets")
    return B.materialize(RM.changed_segments(lines, copy), "cleaned_receipts")
