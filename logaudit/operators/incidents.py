"""After an incident: what attackers touched, and which credentials are exposed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import patterns as P

# A credential is group 1: what follows a bearer scheme or a secret's name. No part of the pattern
# matches a line feed, so matches stay within a line.
CREDENTIAL = (r"""(?i)(?:bearer[ \t\x0B\f\r:=]+|(?:token|api[_-]?key|secret|password)[\\"']*[ \t\x0B\f\r]*[:=][ \t\x0B\f\r]*[\\"']*)"""
              r"""(?!bearer(?![A-Za-z0-9_]))([A-Za-z0-9._~+/-]{6,})""")


def named_addresses(texts: Column) -> Column:
    """The distinct IPv4-shaped addresses in an array of texts."""
    return F.array_distinct(F.flatten(F.transform(F.array_compact(texts), lambda text: F.regexp_extract_all(text, F.lit(P.IPV4), F.lit(0)))))


def attacker_footprint(records: DataFrame, attacks: DataFrame) -> DataFrame:
    """Per attacking address and host that recorded it: records, first and last time, controls, and accounts it got into.

    ``attacks`` has ``src_ip`` and the ``start`` of its first attack. ``records`` have ``host``, ``time``, ``control_id``, the
    addresses ``named`` in them, ``user`` and ``src_ip`` from the text, and whether they tell of an ``accepted`` sign-in; those
    since the start count. Records are folded before they meet the attackers, so a busy address costs a row per host and user.
    """
    touched = records.select("host", "time", "control_id", F.explode("named").alias("src_ip")).groupBy("src_ip", "host").agg(
        F.count("*").alias("records"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
        F.array_sort(F.collect_set("control_id")).alias("controls"))
    entered = records.where("accepted and user is not null").groupBy("src_ip", "host", "user").agg(F.max("time").alias("last"))
    accounts = (entered.join(attacks, "src_ip").where(F.col("last") >= F.col("start"))
                .groupBy("src_ip", "host").agg(F.array_sort(F.collect_set("user")).alias("accounts")))
    return touched.join(attacks, "src_ip").join(accounts, ["src_ip", "host"], "left").select(
        "src_ip", "host", "records", "first_seen", "last_seen", "controls", F.coalesce("accounts", F.array().cast("array<string>")).alias("accounts"))


def exposed_credentials(sources: dict[str, DataFrame]) -> DataFrame:
    """Every credential in the ``text`` of the named sources, as its SHA-256, with where and when it was seen.

    Each source has ``host``, ``time`` (both null where unknown) and ``text``. Credentials are hashed in the task that reads them, before
    anything is shuffled, so none reaches a disk in clear. A row counts once for each credential in it.
    """
    def found(name: str, rows: DataFrame) -> DataFrame:
        hashes = F.transform(F.regexp_extract_all("text", F.lit(CREDENTIAL), F.lit(1)), lambda c: F.sha2(c.cast("binary"), 256))
        return rows.select(F.lit(name).alias("source"), "host", "time", F.explode(F.array_distinct(hashes)).alias("credential_sha256"))

    seen = reduce(DataFrame.unionByName, [found(name, rows) for name, rows in sources.items()])
    by_host = seen.groupBy("credential_sha256", "host").agg(
        F.count("*").alias("n"), F.min("time").alias("first"), F.max("time").alias("last"), F.collect_set("source").alias("sources"))
    earliest = F.min(F.when(F.col("host").isNotNull(), F.struct("first", "host")))
    return by_host.groupBy("credential_sha256").agg(
        F.sum("n").alias("table_rows"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"),
        F.count("host").alias("hosts"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), earliest["host"].alias("first_host"))
