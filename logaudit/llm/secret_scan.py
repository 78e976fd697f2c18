"""Scan every version of a text for secrets once.

A ledger names each text that has been scanned by its SHA-256, together with the version of
the rules. Only texts that the ledger lacks under the current rules are scanned; what was
found is then joined back to every document that holds the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, and the group and length that a match needs to count.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
LEDGER = "blob string, rules string, spans array<struct<start: bigint, kind_no: int, end: bigint, kind: string>>"


def blob_id(text="text"):
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def find_secrets(blobs: DataFrame, rules=RULES) -> DataFrame:
    """``blob`` and ``spans`` of every row of ``blobs`` (``blob``, unique; ``text``).

    A pattern's matches are those from left to right that don't overlap. Between them lies what
    splitting at the pattern leaves, so a match starts where the lengths before it add up to.
    """
    kinds = F.array(*[F.struct(F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern"),
                               F.lit(group).alias("part"), F.lit(least).alias("least")) for number, (kind, pattern, group, least) in enumerate(rules)])
    parts = blobs.select("blob", "text", F.inline(kinds)).select("blob", "kind_no", "kind", "pattern", "part", "least", F.posexplode(F.arrays_zip(
        F.split("text", F.col("pattern"), -1).alias("before"), F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("found"))).alias("place", "at"))
    parts = parts.select("blob", "kind_no", "kind", "place", F.length("at.before").alias("before"), F.coalesce(F.length("at.found"), F.lit(0)).alias("length"),
                         F.expr("length(regexp_extract(at.found, pattern, part)) >= least").alias("counts"))
    end = F.sum((F.col("before") + F.col("length")).cast("long")).over(Window.partitionBy("blob", "kind_no").orderBy("place"))
    spans = parts.select("blob", "counts", F.struct((end - F.col("length")).alias("start"), "kind_no", end.alias("end"), "kind").alias("span"))
    # Each text has a part after its last match, so one without secrets keeps its row.
    return spans.groupBy("blob").agg(F.array_sort(F.collect_list(F.when(F.col("counts"), F.col("span")))).alias("spans"))


def scan_secrets(docs: DataFrame, ledger_path: str, rules=RULES, rules_version: str = "1") -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``blob`` and ``spans``.

    ``ledger_path`` is a Parquet folder that this function creates or adds to. A span has
    ``start`` and ``end`` (exclusive) in characters, and its ``kind``; spans come by start. A
    null text counts as empty. Repeated rows each get their result, from one scan. Change
    ``rules_version`` with the rules, and let one run at a time add to a ledger. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    spark.range(0).selectExpr("'' blob", "'' rules", f"from_json('[]', '{LEDGER.split('spans ')[1]}') spans").write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER).parquet(ledger_path)
    seen = ledger.where(F.col("rules") == rules_version).select("blob")
    unseen = (docs.select(blob_id().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
              .join(seen, "blob", "left_anti").dropDuplicates(["blob"]))
    found = find_secrets(unseen, rules)
    found.select("blob", F.lit(rules_version).alias("rules"), "spans").write.mode("append").parquet(ledger_path)
    known = spark.read.schema(LEDGER).parquet(ledger_path).where(F.col("rules") == rules_version)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), blob_id().alias("blob")).join(known.drop("rules"), "blob")
