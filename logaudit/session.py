"""Session settings and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Throughput-oriented garbage collector for the (local) driver JVM: the line path
# allocates many short-lived strings, and batch jobs do not need short pauses.
LOCAL_JAVA_OPTIONS = "-XX:+UseParallelGC"


def build_session(master: str = "local[*]", app: str = "logaudit", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with UTC time, AQE and no web UI, for local runs and tests."""
    b = (SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
         .config("spark.driver.extraJavaOptions", LOCAL_JAVA_OPTIONS))
    for k, v in {**SESSION_DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh folder under the system
    temporary directory is created and registered; on a cluster the setting
    is required, because a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if app_id in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app_id]
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledger jobs")
    root = tempfile.mkdtemp(prefix="logaudit-")
    spark.sparkContext.setCheckpointDir(root)
    _LOCAL_ROOTS[app_id] = root
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in shared storage and read it back; later steps restart from there."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
