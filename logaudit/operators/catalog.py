"""Upkeep of the rule catalog: corrections after a change, and messages that no rule catches.

The ledger is append-only. A changed catalog therefore never rewrites an entry: a line whose
rule is another one now gets a further entry with the next ``revision``, and its latest entry counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import text as X
from ..functions import timestamps as TS
from ..options import Rule
from . import classify as C
from . import ledger as L
from .normalize import fence, keep_where

#: Records that need a word at a position for it to be part of a template: this many, and this share.
MIN_RECORDS = 10
MIN_SHARE = 0.001


def rule_number_redactions_last(rules: list[Rule]) -> Column:
    """The winning rule when the redaction rule is tested after all patterns."""
    return F.coalesce(C.rule_number([r for r in rules if not r.is_redaction_rule]), C.rule_number([r for r in rules if r.is_redaction_rule]))


def append_corrections(records: DataFrame, rules: list[Rule], rule_no: Column, ledger_path: str) -> None:
    """Append an entry for each of ``records`` whose rule differs from its latest entry in the ledger.

    ``records`` have a unique ``line_id``; ``rule_no`` gives each one's rule under the changed
    catalog ``rules``. Entries have ``line_id``, ``rule_no``, ``control_id``, ``revision`` (0 for
    original signals) and the record; a line that is no signal any more gets one with a null rule. A second run finds no
    difference and appends nothing.
    """
    stored = records.sparkSession.read.parquet(ledger_path).select("line_id", "revision", "rule_no", "control_id")
    latest = stored.groupBy("line_id").agg(F.max_by(F.struct("revision", "rule_no", "control_id"), "revision").alias("old"))
    named = fence(records.withColumn("rule_no", rule_no))
    changed = named.join(latest, "line_id", "left").where(~F.col("rule_no").eqNullSafe(F.col("old.rule_no")))
    control, category = (C.rule_attribute(rules, F.col("rule_no"), a) for a in ("control_id", "category"))
    metadata = F.when(F.col("rule_no").isNotNull(), C.tag_metadata(F.col("metadata"), control, category)).otherwise(F.col("metadata"))
    L.append_ledger(changed.select(
        "line_id", "rule_no", control.alias("control_id"), (F.coalesce("old.revision", F.lit(0)) + 1).alias("revision"),
        F.col("old.rule_no").alias("old_rule_no"), F.col("old.control_id").alias("old_control_id"),
        *[metadata.alias(c) if c == "metadata" else F.col(c) for c in S.RECORD_FIELDS]), ledger_path)


def message_words() -> Column:
    """The words of a message without its leading time and host, digits written as ``#``."""
    stamp = f"^(?:{TS.SYSLOG_PREFIX[1:]}|[^ ]*)[{X.WHITE_SPACE}]*[^{X.WHITE_SPACE}]*"
    stamped = (F.col("original_format") == S.FORMAT_TEXT) & (F.col("quality") == S.SUCCESS)
    body = F.when(stamped, F.regexp_replace("message", stamp, "")).otherwise(F.col("message"))
    words = F.split(F.regexp_replace(body, "[0-9]+", "#"), f"[{X.WHITE_SPACE}]+")
    return F.filter(words, lambda w: w != "")


def unmatched_templates(classified: DataFrame) -> DataFrame:
    """Templates of the messages that no rule matched, with their records, hosts and first and last arrival.

    A word stays in the template where at least ``MIN_RECORDS`` records and a share of
    ``MIN_SHARE`` of all have it at the same position; every other word becomes ``*``.
    Equal messages are counted before anything else, so frequent ones cost one row per host.
    """
    open_records = keep_where(classified, F.col("rule_no").isNull() & (F.col("quality") != S.MALFORMED))
    counted = open_records.select("host", "received_at", message_words().alias("words")).groupBy("words", "host").agg(
        F.count("*").alias("records"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    texts = counted.groupBy("words").agg(F.sum("records").alias("records"))
    total = texts.agg(F.sum("records")).first()[0] or 0
    placed = texts.select("words", "records", F.posexplode("words").alias("at", "word"))
    constant = (placed.groupBy("at", "word").agg(F.sum("records").alias("n"))
                .where(F.col("n") >= max(MIN_RECORDS, MIN_SHARE * total)).select("at", "word", F.lit(True).alias("constant")))
    shown = F.struct("at", F.when(F.col("constant"), F.col("word")).otherwise("*").alias("word"))
    templates = placed.join(constant, ["at", "word"], "left").groupBy("words").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(shown)), lambda w: w["word"]), " ").alias("template"))
    by_host = (counted.join(templates, "words", "left").groupBy(F.coalesce("template", F.lit("")).alias("template"), "host")
               .agg(F.sum("records").alias("records"), F.min("first").alias("first"), F.max("last").alias("last")))
    return by_host.groupBy("template").agg(
        F.sum("records").cast("long").alias("records"), F.count("host").alias("hosts"),
        F.min("first").alias("first_received"), F.max("last").alias("last_received"))
