"""Shared pieces of the ready-made jobs: table access and the standard pipeline.

A *tables folder* holds one Parquet dataset per table (``log_lines.parquet``,
``control_rules.parquet`` and so on). Every job takes the folder as an
argument and reads only the tables and columns it needs; Parquet column
pruning and filter pushdown do the rest.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from .. import options as O
from ..operators import classify as C
from ..operators import normalize as N
from ..operators import redact as R
from ..session import fresh_path

# Default evaluation instant for records whose own time cannot be read.
AS_OF = "2024-07-31T00:00:00Z"
DEFAULT_PROFILE = "gcp"
DEFAULT_POLICY = "standard"


@dataclass
class Tables:
    spark: SparkSession
    folder: str

    def read(self, name: str, as_stored: bool = False) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return df if as_stored or name in OPTION_TABLES | READ_AS_STORED else spread(df)

    _options: dict = field(default_factory=dict)

    def _option(self, key, load):
        """Option tables are read once per job (they are small and fixed)."""
        if key not in self._options:
            self._options[key] = load()
        return self._options[key]

    def rules(self, include_disabled: bool = False) -> list[O.Rule]:
        return self._option(("rules", include_disabled),
                            lambda: O.load_rules(self.read("control_rules"), include_disabled))

    def policy(self, name: str = DEFAULT_POLICY) -> O.RedactionPolicy:
        return self._option(("policy", name), lambda: O.load_policy(self.read("redaction_policies"), name))

    def profiles(self) -> dict[str, O.Profile]:
        return self._option("profiles", lambda: O.load_profiles(self.read("log_profiles")))

    def profile(self, name: str = DEFAULT_PROFILE) -> O.Profile:
        profiles = self.profiles()
        if name not in profiles:
            raise KeyError(f"no log profile named {name!r}")
        return profiles[name]


# Small option tables: read once on the driver, never spread.
OPTION_TABLES = {"control_rules", "redaction_policies", "log_profiles"}
# Tables whose rows are whole files, which a shuffle would move, or too light to gain from one.
READ_AS_STORED = {"log_files", "file_snapshots", "monitored_hosts"}


def spread(df: DataFrame) -> DataFrame:
    """Give a table at least as many partitions as the cluster has task slots.

    Row-heavy work (parsing, regex masks) is CPU bound, so a table stored as
    one large row group would otherwise run as one task. Large inputs
    already have many splits and are returned unchanged; only inputs with
    fewer splits than task slots pay one round-robin shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC times, last duplicate JSON key wins, no generated method too long for the JIT."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # HotSpot only interprets methods of more than 8000 bytes; parsing a line would be one if Spark fused its steps
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def tables(spark: SparkSession, folder: str) -> Tables:
    prepare(spark)
    return Tables(spark, folder)


def fence(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """See :func:`logaudit.operators.normalize.fence`."""
    return N.fence(df, cols)


def records(t: Tables, as_of: str = AS_OF, profile: str = DEFAULT_PROFILE,
            cols: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Normalized records of the log lines (JSON, text or dead-letter).

    ``where`` is a condition on columns of the raw lines. It is applied
    before parsing and reaches the Parquet scan.
    """
    lines = t.read("log_lines")
    return fence(N.ingest_lines(lines if where is None else lines.where(where), t.profile(profile), as_of), cols)


def redacted(t: Tables, as_of: str = AS_OF, policy: str = DEFAULT_POLICY,
             cols: list[str] | None = None) -> DataFrame:
    recs = N.ingest_lines(t.read("log_lines"), t.profile(), as_of)
    return fence(R.redact_records(recs, t.policy(policy)), cols)


def _classified(t: Tables, as_of: str, policy: str, include_disabled: bool, with_fields: bool) -> DataFrame:
    recs = N.ingest_lines(t.read("log_lines"), t.profile(), as_of)
    if with_fields:
        recs = C.extract_log_fields(recs)
    return C.classify_records(R.redact_records(recs, t.policy(policy)), t.rules(include_disabled))


def classified(t: Tables, as_of: str = AS_OF, policy: str = DEFAULT_POLICY, include_disabled: bool = False,
               with_fields: bool = False, cols: list[str] | None = None) -> DataFrame:
    """Records masked under ``policy`` and classified by the catalog.

    With ``with_fields`` the user name and source address are captured from
    the message before masking (columns ``user`` and ``src_ip``).
    """
    return fence(_classified(t, as_of, policy, include_disabled, with_fields), cols)


def signals(t: Tables, as_of: str = AS_OF, policy: str = DEFAULT_POLICY, include_disabled: bool = False,
            with_fields: bool = False, cols: list[str] | None = None) -> DataFrame:
    """Classified records that matched a rule, tagged with their control."""
    sig = C.extract_signals(_classified(t, as_of, policy, include_disabled, with_fields))
    return fence(sig, cols)


def materialize(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in shared storage and read it back.

    This both stores a job's output and cuts its lineage, so later stages
    restart from the written table rather than from the raw input.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    if partition_by:
        df = df.hint("rebalance", partition_by)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


__all__ = ["Tables", "tables", "prepare", "fence", "records", "redacted", "classified", "signals",
           "materialize", "AS_OF"]
