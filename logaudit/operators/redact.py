"""Masking of IP addresses and secrets.

A redaction policy is a short ordered list of replace-all passes: IP
addresses (when the policy masks them), keyword-introduced tokens, then the
policy's own patterns. Each pass is applied to the output of the previous
one and its matches are counted on that same input, so the counts are the
number of replacements made.

The message column runs the passes as ordinary codegen expressions, one
projection per pass: a pattern is first searched for, and counted and
replaced only where it occurs, so a value that holds no secret costs one
scan per pattern. Map values (record metadata) go through one higher-order
``transform`` per pass. Nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import patterns as P
from ..options import RedactionPolicy


def mask_column(df: DataFrame, col: str, steps: list[P.MaskStep], count_col: str | None) -> DataFrame:
    """Apply ``steps`` in order to ``col``; add the total replacements as ``count_col``."""
    out = df.withColumns({"_la_total": F.lit(0).cast("long")})
    for step in steps:
        pat = F.lit(step.pattern)
        hit = step.occurs_in(F.col(col))
        out = out.withColumns({
            "_la_total": F.col("_la_total") + F.when(hit, F.regexp_count(F.col(col), pat)).otherwise(F.lit(0)),
            col: F.when(hit, F.regexp_replace(F.col(col), pat, F.lit(step.replacement))).otherwise(F.col(col)),
        })
    if count_col is not None:
        return out.withColumnRenamed("_la_total", count_col)
    return out.drop("_la_total")


def mask_ips(df: DataFrame, col: str = "message", count_col: str = "ip_count") -> DataFrame:
    """Replace IPv4-shaped text with ``[REDACTED_IP]`` and count replacements."""
    return mask_column(df, col, [P.ip_step()], count_col)


def mask_tokens(df: DataFrame, col: str = "message", count_col: str = "token_count") -> DataFrame:
    """Replace ``keyword[:=]secret`` with ``keyword: [REDACTED]``, keeping the keyword as written."""
    return mask_column(df, col, [P.token_step()], count_col)


def mask_patterns(df: DataFrame, patterns, col: str = "message", count_col: str = "pattern_count") -> DataFrame:
    """Apply custom patterns in order; a capture group keeps group 1 before ``: [REDACTED]``."""
    return mask_column(df, col, [P.custom_step(p) for p in patterns], count_col)


def _mask_text(text: Column, steps: list[P.MaskStep]) -> Column:
    for step in steps:
        text = F.regexp_replace(text, F.lit(step.pattern), F.lit(step.replacement))
    return text


def redact_records(records: DataFrame, policy: RedactionPolicy, redact_raw: bool = True) -> DataFrame:
    """Mask the message, every metadata value and the raw line of each record.

    ``redactions`` becomes the list of reasons with their summed counts over
    message and metadata: ``IP Masking`` first, then ``Security Token
    Masking`` (built-in token rule and custom patterns together); zero
    counts are left out. ``raw`` is masked with the same passes but not
    counted, except the JSON placeholder, which holds no text.

    Each pass is one projection: it counts and replaces on the previous
    pass's output, so every regular expression runs once per value.
    """
    steps = policy.steps()
    zero = F.lit(0).cast("long")
    # metadata as parallel key and value arrays, so every pass is a single transform
    out = records.withColumns({
        "_la_mk": F.map_keys("metadata"), "_la_mv": F.map_values("metadata"), "_la_msg0": F.col("message"),
        "_la_ip": zero, "_la_secret": zero,
    })
    has_meta = F.size("_la_mv") > 0
    for step in steps:
        pat, rep = F.lit(step.pattern), F.lit(step.replacement)
        # a failed search is one scan; count and replace run only where the pattern occurs
        hit = step.occurs_in(F.col("message"))
        msg_count = F.when(hit, F.regexp_count(F.col("message"), pat)).otherwise(F.lit(0)).cast("long")
        meta_count = F.when(has_meta, F.aggregate(
            F.transform("_la_mv", lambda v: F.coalesce(F.regexp_count(v, pat), F.lit(0)).cast("long")),
            F.lit(0).cast("long"), lambda a, b: a + b)).otherwise(zero)
        total = "_la_ip" if step.reason == P.REASON_IP else "_la_secret"
        out = out.withColumns({
            total: F.col(total) + msg_count + meta_count,
            "message": F.when(hit, F.regexp_replace(F.col("message"), pat, rep)).otherwise(F.col("message")),
            "_la_mv": F.when(meta_count > 0, F.transform("_la_mv", lambda v: F.regexp_replace(v, pat, rep)))
            .otherwise(F.col("_la_mv")),
        })
    ip = F.struct(F.lit(P.REASON_IP).alias("reason"), F.col("_la_ip").alias("count"))
    secret = F.struct(F.lit(P.REASON_SECRET).alias("reason"), F.col("_la_secret").alias("count"))
    has_ip, has_secret = F.col("_la_ip") > 0, F.col("_la_secret") > 0
    reasons = F.when(has_ip & has_secret, F.array(ip, secret)).when(has_ip, F.array(ip)).when(has_secret, F.array(secret)).otherwise(F.array().cast(S.REDACTIONS))
    final = {
        "redactions": reasons.cast(S.REDACTIONS),
        "metadata": F.map_from_arrays("_la_mk", "_la_mv").cast(S.METADATA),
    }
    if redact_raw:
        # a raw line equal to the message masks to the masked message; mask others in full
        final["raw"] = (F.when(F.col("raw") == S.RAW_JSON_PLACEHOLDER, F.col("raw"))
                        .when(F.col("raw") == F.col("_la_msg0"), F.col("message"))
                        .otherwise(_mask_text(F.col("raw"), steps)))
    return out.withColumns(final).select(*records.columns)


def redact_text(df: DataFrame, policy_steps: list[P.MaskStep], col: str = "text",
                ip_count_col: str = "ip_count", secret_count_col: str = "secret_count") -> DataFrame:
    """Mask a free-text column with explicit passes; count IP and secret replacements apart.

    A null text stays null with zero counts.
    """
    zero = F.lit(0).cast("long")
    out = df.withColumns({ip_count_col: zero, secret_count_col: zero})
    for step in policy_steps:
        pat = F.lit(step.pattern)
        hit = step.occurs_in(F.col(col))
        total = ip_count_col if step.reason == P.REASON_IP else secret_count_col
        out = out.withColumns({
            total: F.col(total) + F.when(hit, F.regexp_count(F.col(col), pat)).otherwise(zero),
            col: F.when(hit, F.regexp_replace(F.col(col), pat, F.lit(step.replacement))).otherwise(F.col(col)),
        })
    return out
