"""Control classification: at most one NIST SP 800-53 control per record.

The rule catalog is small and ordered, so it is compiled on the driver into
one ``CASE`` expression of literal regular expressions: the first matching
rule wins, and a record that carried masked content takes the redaction
rule before any other. Rule attributes come from a second literal ``CASE``
on the chosen rule number, so the large record table is never joined to the
catalog and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..options import Rule

# Rule targets other than these mean the message.
TARGET_SEVERITY = "severity"
TARGET_STATUS = "status"
TARGET_RAW = "raw"
TARGET_REDACTIONS = "redactions"


def _target(rule: Rule) -> Column:
    if rule.target_field == TARGET_SEVERITY:
        return F.col("severity")
    if rule.target_field == TARGET_STATUS:
        return F.try_element_at(F.col("metadata"), F.lit("status"))
    if rule.target_field == TARGET_RAW:
        return F.col("raw")
    return F.col("message")


def matches(rule: Rule) -> Column:
    """Whether a record matches ``rule`` on its own."""
    if rule.is_redaction_rule:
        return F.coalesce(F.size(F.col("redactions")) > 0, F.lit(False))
    if rule.pattern is None:
        return F.lit(False)
    return F.coalesce(_target(rule), F.lit("")).rlike(rule.pattern)


def rule_number(rules: list[Rule], redaction_first: bool = True) -> Column:
    """The number of the winning rule, or NULL when none matches.

    ``rules`` must already be the enabled rules in precedence order. With
    ``redaction_first`` a non-empty ``redactions`` list selects the
    redaction rule before any pattern is tried; otherwise it is tried in
    its own place in the order.
    """
    ordered = sorted(rules, key=lambda r: r.rule_no)
    redaction_rules = [r for r in ordered if r.is_redaction_rule]
    pattern_rules = [r for r in ordered if not r.is_redaction_rule]
    has_redactions = F.coalesce(F.size(F.col("redactions")) > 0, F.lit(False))
    branches: list[tuple[Column, int]] = []
    if redaction_first:
        branches += [(has_redactions, r.rule_no) for r in redaction_rules[:1]]
        seq = pattern_rules
    else:
        seq = ordered
    for r in seq:
        if r.is_redaction_rule:
            branches.append((has_redactions, r.rule_no))
        elif r.pattern is not None:
            branches.append((F.coalesce(_target(r), F.lit("")).rlike(r.pattern), r.rule_no))
    expr = None
    for cond, n in branches:
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return (expr if expr is not None else F.lit(None)).cast("int")


def rule_overlap(records: DataFrame, rules: list[Rule], redaction_first: bool = True) -> DataFrame:
    """How many records match each rule, by the rule that they went to.

    One row per ``rule_no`` and ``winner_no`` that meet. A rule that matches
    nothing has one row with a null winner and 0 records. Rules whose records
    mostly go to another winner are hidden by it.
    """
    matching = F.array_compact(F.array(*[F.when(matches(r), F.lit(r.rule_no)) for r in rules])) if rules else F.array().cast("array<int>")
    met = (records.select(rule_number(rules, redaction_first).alias("winner_no"), F.explode(matching).alias("rule_no"))
           .groupBy("rule_no", "winner_no").agg(F.count("*").alias("records")))
    listed = records.sparkSession.createDataFrame([(r.rule_no,) for r in rules], "rule_no int")
    out = listed.join(met, "rule_no", "left")
    return out.select("rule_no", "winner_no", rule_attribute(rules, F.col("rule_no"), "control_id").alias("control_id"),
                      rule_attribute(rules, F.col("winner_no"), "control_id").alias("winner_control_id"),
                      F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def rule_attribute(rules: list[Rule], rule_no: Column, attr: str) -> Column:
    """A rule attribute (``control_id``, ``category``, ``description``) by rule number."""
    expr = None
    for r in rules:
        v = F.lit(getattr(r, attr))
        expr = F.when(rule_no == r.rule_no, v) if expr is None else expr.when(rule_no == r.rule_no, v)
    return (expr if expr is not None else F.lit(None)).cast("string")


def classify_records(records: DataFrame, rules: list[Rule], redaction_first: bool = True) -> DataFrame:
    """Add ``rule_no``, ``control_id``, ``category`` and ``description``; NULL when unmatched."""
    with_no = records.withColumn("rule_no", rule_number(rules, redaction_first))
    rn = F.col("rule_no")
    return with_no.select(
        "rule_no",
        rule_attribute(rules, rn, "control_id").alias("control_id"),
        rule_attribute(rules, rn, "category").alias("category"),
        rule_attribute(rules, rn, "description").alias("description"),
        *[c for c in records.columns if c not in ("rule_no", "control_id", "category", "description")],
    )


def tag_metadata(metadata: Column, control_id: Column, category: Column) -> Column:
    """Set the control and category tags in a metadata map, replacing earlier values."""
    others = F.map_filter(metadata, lambda k, v: ~k.isin(S.TAG_CONTROL, S.TAG_CATEGORY))
    tags = F.create_map(F.lit(S.TAG_CONTROL), control_id, F.lit(S.TAG_CATEGORY), category)
    return F.map_concat(others, tags)


def extract_signals(classified: DataFrame) -> DataFrame:
    """Keep matched records and tag their metadata with control and category.

    The filter is written as an ``explode`` of the optional rule number
    instead of ``rule_no IS NOT NULL``: a plain filter would be pushed below
    the projections and repeat the parsing and masking expressions inside
    the predicate, while the generator keeps them evaluated once per row.
    """
    cols = classified.columns
    kept = classified.withColumn("_la_rule", F.explode(F.when(F.col("rule_no").isNotNull(), F.array("rule_no"))))
    out = kept.withColumn("metadata", tag_metadata(F.col("metadata"), F.col("control_id"), F.col("category")))
    return out.select(*cols)


def retag(records: DataFrame, rules: list[Rule], redaction_first: bool = True) -> DataFrame:
    """Classify only records without a control tag; label the rest as stored.

    Adds ``control_id`` (tag or NULL), ``category`` (tag, else
    ``Uncategorized``) and ``retagged`` (tags added now), and updates
    ``metadata`` with the new tags.
    """
    has_tag = F.map_contains_key(F.col("metadata"), F.lit(S.TAG_CONTROL))
    rn = rule_number(rules, redaction_first)
    staged = records.withColumn("_la_rn", F.when(~has_tag, rn))
    new_control = rule_attribute(rules, F.col("_la_rn"), "control_id")
    new_category = rule_attribute(rules, F.col("_la_rn"), "category")
    staged = staged.withColumn(
        "metadata",
        F.when(F.col("_la_rn").isNotNull(), tag_metadata(F.col("metadata"), new_control, new_category))
        .otherwise(F.col("metadata")),
    )
    return (
        staged.withColumn("control_id", F.try_element_at(F.col("metadata"), F.lit(S.TAG_CONTROL)))
        .withColumn("category", F.coalesce(F.try_element_at(F.col("metadata"), F.lit(S.TAG_CATEGORY)),
                                           F.lit(S.UNCATEGORIZED)))
        .withColumn("retagged", F.col("_la_rn").isNotNull())
        .drop("_la_rn")
    )


# Markers that introduce a user name in free text, tried in this order (case-insensitive).
USER_MARKERS = ["for invalid user ", "for user ", "for ", "logname=", "user="]
# A user name ends before white space, ';', ',', a quote or '@'.
_USER_WORD = "[\"']?([^\\s;,\"'@]*)"
# Source address: the first IPv4-shaped text right after 'from ' or 'SRC='.
_SRC_IP = "(?:from |SRC=)((?:[0-9]{1,3}\\.){3}[0-9]{1,3})(?![A-Za-z0-9_])"


def _quote_regex(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def log_user(message: Column) -> Column:
    """The user name after the first marker that occurs in the text, else NULL."""
    low = F.lower(message)
    expr = None
    for m in USER_MARKERS:
        word = F.regexp_extract(message, "(?i)" + _quote_regex(m) + _USER_WORD, 1)
        cond = low.contains(m)
        expr = F.when(cond, word) if expr is None else expr.when(cond, word)
    return F.nullif(expr, F.lit(""))


def log_src_ip(message: Column) -> Column:
    """The first IPv4-shaped address written right after ``from `` or ``SRC=``, else NULL."""
    return F.nullif(F.regexp_extract(message, _SRC_IP, 1), F.lit(""))


def extract_log_fields(records: DataFrame, col: str = "message", into_metadata: bool = False) -> DataFrame:
    """Add ``user`` and ``src_ip`` captured from the text; optionally copy them into metadata.

    Run before masking, while addresses are still readable.
    """
    out = records.withColumn("user", log_user(F.col(col))).withColumn("src_ip", log_src_ip(F.col(col)))
    if into_metadata:
        extra = F.map_from_entries(F.filter(
            F.array(F.struct(F.lit("user").alias("k"), F.col("user").alias("v")),
                    F.struct(F.lit("src_ip").alias("k"), F.col("src_ip").alias("v"))),
            lambda e: e["v"].isNotNull()))
        out = out.withColumn(
            "metadata",
            F.map_concat(F.map_filter("metadata", lambda k, v: ~k.isin("user", "src_ip")), extra).cast(S.METADATA))
    return out


__all__ = [
    "rule_number", "matches", "rule_attribute", "classify_records", "extract_signals", "retag", "tag_metadata",
    "extract_log_fields", "log_user", "log_src_ip",
]
