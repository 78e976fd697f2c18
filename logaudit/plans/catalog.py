"""Ready-made jobs that keep the rule catalog and the ledger in step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import catalog as K
from ..operators import classify as C
from ..operators import ledger as L
from ..session import fresh_path
from . import base as B


def rule_change_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections to the ledger when all rules are enabled and masked content no longer hides other rules.

    The ledger first gets the signals of the current catalog. The corrections are appended to
    it and read back; the entries before them stay as they are.
    """
    t = B.tables(spark, folder)
    redacted = B.materialize(B.redacted(t, cols=["line_id", *S.RECORD_FIELDS]), "redacted")
    signals = C.extract_signals(C.classify_records(redacted, t.rules()))
    ledger = fresh_path(spark, "corrected-ledger")
    L.append_ledger(signals.select("line_id", "rule_no", "control_id", F.lit(0).alias("revision"), F.lit(None).cast("int").alias("old_rule_no"),
                                   F.lit(None).cast("string").alias("old_control_id"), *S.RECORD_FIELDS), ledger)
    rules = t.rules(include_disabled=True)
    K.append_corrections(redacted, rules, K.rule_number_redactions_last(rules), ledger)
    added = spark.read.parquet(ledger).where("revision > 0")
    change = F.when(F.col("old_rule_no").isNull(), "added").when(F.col("rule_no").isNull(), "removed").otherwise("changed")
    return added.select("line_id", "old_rule_no", "old_control_id", F.col("rule_no").alias("new_rule_no"),
                        F.col("control_id").alias("new_control_id"), change.alias("change"))


def unmatched_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Log messages that no control rule catches, grouped into templates."""
    t = B.tables(spark, folder)
    cols = ["host", "received_at", "rule_no", "quality", "original_format", "message"]
    return K.unmatched_templates(B.materialize(B.classified(t, cols=cols), "classified"))
