"""Regular expressions for masking, and replacement steps built from them.

Patterns run with Java regular-expression semantics. Word boundaries in the
IP rule are spelled as ASCII look-arounds so that a letter such as ``é``
next to an address counts as a boundary, as an ASCII ``\\b`` would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# IPv4-shaped text: four groups of 1-3 ASCII digits; no octet range check.
IPV4 = r"(?<![A-Za-z0-9_])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![A-Za-z0-9_])"
# Keyword-introduced secrets; group 1 keeps the keyword as written.
TOKEN = r"(?i)(bearer|token|apikey|secret)[:=]\s*[a-zA-Z0-9\-_./]{8,}"
# Found in exactly the texts that hold a match of the patterns above, but faster: the search stops only
# at a dot, or at a colon or equals sign, and looks back from there.
HAS_IPV4 = r"\.(?<=(?<![A-Za-z0-9_])[0-9]{1,3}\.)[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![A-Za-z0-9_])"
HAS_TOKEN = r"(?i)[:=](?<=(?:bearer|token|apikey|secret)[:=])\s*[a-zA-Z0-9\-_./]{8,}"

IP_MARKER = "[REDACTED_IP]"
SECRET_MARKER = "[REDACTED_SENSITIVE]"
KEYWORD_MARKER = ": [REDACTED]"

REASON_IP = "IP Masking"
REASON_SECRET = "Security Token Masking"


def capture_groups(pattern: str) -> int:
    """Number of capture groups in a Java pattern; raises ``ValueError`` if it is invalid."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    try:
        return spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern).matcher("").groupCount()
    except IllegalArgumentException as exc:
        raise ValueError(f"invalid redaction pattern {pattern!r}: {exc}") from exc


@dataclass(frozen=True)
class MaskStep:
    """One replace-all pass: ``pattern`` becomes ``replacement``; matches count under ``reason``.

    ``search`` is found in exactly the texts that hold a match of ``pattern``; by default it is the pattern.
    """

    pattern: str
    replacement: str
    reason: str
    search: str | None = None

    def occurs_in(self, text: Column) -> Column:
        """Whether ``text`` holds a match; false for null."""
        return F.coalesce(text.rlike(self.search or self.pattern), F.lit(False))


def ip_step() -> MaskStep:
    return MaskStep(IPV4, IP_MARKER, REASON_IP, HAS_IPV4)


def token_step() -> MaskStep:
    return MaskStep(TOKEN, "$1" + KEYWORD_MARKER, REASON_SECRET, HAS_TOKEN)


def custom_step(pattern: str) -> MaskStep:
    """A policy pattern: keep group 1 and mark it, or replace the whole match."""
    replacement = "$1" + KEYWORD_MARKER if capture_groups(pattern) > 0 else SECRET_MARKER
    return MaskStep(pattern, replacement, REASON_SECRET)
