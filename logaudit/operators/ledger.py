"""The signal ledger: reading, validation, receipts, appends and merges.

The ledger has two forms. The *table* form is Parquet partitioned by
``event_date``, written with append or merge semantics. The *lines* form is
JSON Lines segments (one JSON record per line), the interchange format,
available as a table of ``(segment, line_no, line)``.

A line is a valid record when it is one JSON object whose fields have the
record types; validation is a set of VARIANT type checks, so a line is
parsed once. Receipts are SHA-256 digests: per segment over its bytes, and a
root over the sorted list of segment digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import jsonpath as J
from ..functions import text as X
from ..functions import timestamps as TS
from .normalize import keep_where

OPTIONAL_STRINGS = ["severity", "source", "subject_id", "outcome"]
REQUIRED_STRINGS = ["message", "raw", "original_format"]

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(obj: Column, key: str) -> Column:
    return F.try_variant_get(obj, J.variant_path(key), "variant")


def parse_ledger_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_la_obj`` (the parsed line, or NULL) and ``valid`` (a well-formed record)."""
    staged = lines.withColumn("_la_w", J.wrap_exact(F.col(line_col)))
    staged = staged.withColumn("_la_obj", J.first_element(J.exact_or_null(F.col("_la_w"), F.col(line_col)))).drop("_la_w")
    obj = F.col("_la_obj")
    is_obj = F.startswith(_kind(obj), F.lit("OBJECT"))
    ts = _field(obj, "timestamp")
    checks = [
        is_obj,
        _kind(ts) == "STRING",
        TS.parse_rfc3339(F.try_variant_get(ts, "$", "string")).isNotNull(),
        F.try_variant_get(_field(obj, "quality"), "$", "string").isin(*S.QUALITIES)
        & (_kind(_field(obj, "quality")) == "STRING"),
    ]
    checks += [_kind(_field(obj, k)) == "STRING" for k in REQUIRED_STRINGS]
    checks += [F.coalesce(_kind(_field(obj, k)).isin("STRING", "VOID"), F.lit(True)) for k in OPTIONAL_STRINGS]
    meta = F.try_variant_get(obj, "$['metadata']", "map<string,variant>")
    checks.append(F.startswith(_kind(_field(obj, "metadata")), F.lit("OBJECT")))
    checks.append(F.forall(F.map_values(meta), lambda v: _kind(v) == "STRING"))
    reds = F.try_variant_get(obj, "$['redactions']", "array<variant>")
    checks.append(F.startswith(_kind(_field(obj, "redactions")), F.lit("ARRAY")))
    checks.append(F.forall(reds, lambda r: (
        F.startswith(_kind(r), F.lit("OBJECT"))
        & (_kind(F.try_variant_get(r, "$['reason']", "variant")) == "STRING")
        & _kind(F.try_variant_get(r, "$['count']", "variant")).isin(*_INTEGER_TYPES)
        & (F.try_variant_get(r, "$['count']", "bigint") >= 0)
    )))
    valid = F.lit(True)
    for c in checks:
        valid = valid & F.coalesce(c, F.lit(False))
    return staged.withColumn("valid", valid)


def is_blank(line: Column) -> Column:
    """Empty or white space only."""
    return F.coalesce(F.trim(line, F.lit(X.WHITE_SPACE)) == "", F.lit(True))


def typed_record(obj: Column) -> list[Column]:
    """The record columns of a validated ledger object."""
    def s(key):
        return F.try_variant_get(obj, J.variant_path(key), "string")

    return [
        TS.parse_rfc3339(s("timestamp")).alias("timestamp"),
        s("message").alias("message"),
        s("severity").alias("severity"),
        s("source").alias("source"),
        s("subject_id").alias("subject_id"),
        s("outcome").alias("outcome"),
        F.try_variant_get(obj, "$['metadata']", "map<string,string>").cast(S.METADATA).alias("metadata"),
        s("raw").alias("raw"),
        s("original_format").alias("original_format"),
        s("quality").alias("quality"),
        F.try_variant_get(obj, "$['redactions']", "array<struct<reason:string,count:bigint>>")
        .cast(S.REDACTIONS).alias("redactions"),
    ]


def read_ledger_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed records of the valid ledger lines; other columns (segment, line_no) pass through."""
    parsed = keep_where(parse_ledger_lines(lines, line_col), F.col("valid"))
    keep = [c for c in lines.columns if c != line_col]
    return parsed.select(*keep, *typed_record(F.col("_la_obj")))


def verify_ledger(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: valid and corrupt non-blank line counts and overall health."""
    parsed = parse_ledger_lines(lines.filter(~is_blank(F.col(line_col))), line_col)
    agg = parsed.agg(
        F.count_if(F.col("valid")).alias("valid_count"),
        F.count_if(~F.col("valid")).alias("corrupt_count"),
    )
    return agg.select(
        F.coalesce("valid_count", F.lit(0)).cast("long").alias("valid_count"),
        F.coalesce("corrupt_count", F.lit(0)).cast("long").alias("corrupt_count"),
        (F.coalesce("corrupt_count", F.lit(0)) == 0).alias("healthy"),
    )


def segment_integrity(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per segment: valid, corrupt and blank counts, health, first corrupt line."""
    blank = is_blank(F.col(line_col))
    parsed = parse_ledger_lines(lines, line_col).withColumn("_la_blank", blank)
    corrupt = ~F.col("_la_blank") & ~F.col("valid")
    return parsed.groupBy("segment").agg(
        F.count_if(~F.col("_la_blank") & F.col("valid")).cast("long").alias("valid_count"),
        F.count_if(corrupt).cast("long").alias("corrupt_count"),
        F.count_if(F.col("_la_blank")).cast("long").alias("blank_count"),
        (F.count_if(corrupt) == 0).alias("healthy"),
        F.min(F.when(corrupt, F.col("line_no"))).cast("long").alias("first_corrupt_line"),
    )


def segment_digests(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """SHA-256 of each segment's bytes: its lines in ``line_no`` order, each followed by LF.

    Each segment's lines are sorted within one task and hashed as they pass,
    so a segment may be larger than memory. Segments spread over tasks.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, count, size, sha = None, 0, 0, None
        done = []
        for batch in batches:
            for segment, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if sha is None or segment != now:
                    if sha is not None:
                        done.append((now, count, size, sha.hexdigest()))
                    now, count, size, sha = segment, 0, 0, hashlib.sha256()
                count += 1
                if line is not None:
                    data = line.encode() + b"\n"
                    size += len(data)
                    sha.update(data)
        if sha is not None:
            done.append((now, count, size, sha.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done), (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                ["segment", "line_count", "byte_count", "sha256"])

    in_order = lines.select("segment", "line_no", F.col(line_col).alias("l")).repartition("segment").sortWithinPartitions("segment", "line_no", "l")
    return in_order.select("segment", "l").mapInArrow(digest, "segment string, line_count long, byte_count long, sha256 string")


def root_digest(digests: DataFrame) -> DataFrame:
    """One row: segment count and the SHA-256 of ``name TAB sha256 LF`` for segments in name order.

    Segment names are compared as bytes (UTF-8), which is Spark's default
    string order. The input is the small per-segment receipt table.
    """
    agg = digests.agg(
        F.count(F.lit(1)).cast("long").alias("segments"),
        F.sort_array(F.collect_list(F.struct("segment", "sha256"))).alias("_la_d"),
    )
    text = F.array_join(F.transform("_la_d", lambda e: F.concat(e["segment"], F.lit("\t"), e["sha256"], F.lit("\n"))), "")
    return agg.select("segments", F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256).alias("root"))


def compare_receipts(stored: DataFrame, actual: DataFrame) -> DataFrame:
    """Per segment in either table: stored and actual digests and a status.

    ``match`` or ``changed`` when both exist, ``missing`` when only stored,
    ``added`` when only actual.
    """
    s = stored.select("segment", F.col("sha256").alias("stored_sha256"))
    a = actual.select("segment", F.col("sha256").alias("actual_sha256"))
    j = s.join(a, "segment", "full_outer")
    status = (
        F.when(F.col("stored_sha256").isNull(), F.lit("added"))
        .when(F.col("actual_sha256").isNull(), F.lit("missing"))
        .when(F.col("stored_sha256") == F.col("actual_sha256"), F.lit("match"))
        .otherwise(F.lit("changed"))
    )
    return j.select("segment", "stored_sha256", "actual_sha256", status.alias("status"))


# ---------------------------------------------------------------- table form

def with_event_date(signals: DataFrame) -> DataFrame:
    return signals.withColumn("event_date", F.to_date(F.col("timestamp")))


def append_ledger(signals: DataFrame, path: str, json_copy: str | None = None) -> None:
    """Append signals to the ledger table at ``path``, partitioned by ``event_date``.

    Appends never deduplicate: running twice stores the rows twice. With
    ``json_copy`` the same rows are also appended as JSON Lines with
    microsecond UTC timestamps and null fields kept.
    """
    # rebalance: adaptive execution sizes the write tasks per event_date, splitting a busy
    # date over several files and packing quiet dates together, instead of one file per task and date
    rows = with_event_date(signals).hint("rebalance", "event_date")
    rows.write.mode("append").partitionBy("event_date").parquet(path)
    if json_copy:
        write_json_lines(rows, json_copy, partition_by="event_date")


def write_json_lines(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "append", file_records: int = 0) -> None:
    """JSON Lines with microsecond UTC timestamps and null fields kept, at most ``file_records`` in a file (0: any number)."""
    w = (df.write.mode(mode).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .option("ignoreNullFields", "false").option("maxRecordsPerFile", file_records))
    if partition_by:
        w = w.partitionBy(partition_by)
    w.json(path)


def read_ledger_table(spark: SparkSession, path: str, start_date=None, end_date=None) -> DataFrame:
    """The ledger table at ``path``; a date range prunes ``event_date`` partitions before reading."""
    df = spark.read.parquet(path)
    if start_date is not None:
        df = df.filter(F.col("event_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        df = df.filter(F.col("event_date") < F.lit(end_date).cast("date"))
    return df


def upsert_ledger(spark: SparkSession, signals: DataFrame, path: str, staging: str,
                  key=("host", "file_path", "line_no"), buckets: int = 64) -> None:
    """Merge signals into the ledger table at ``path`` keyed by source position.

    One row per key survives: the earliest delivery (``received_at``, then
    ``line_id``), whether it was already stored or arrives now. The table is
    partitioned by a hash bucket of the key, so a key meets its stored row
    whatever dates both carry; give a large ledger more ``buckets``, the same
    in every merge. Keys and delivery times are compared first, and only the
    buckets in which a row of the batch wins are rewritten: a merge that
    brings nothing new writes nothing. The merged buckets are first written to
    ``staging`` (a fresh folder in shared storage), because a table cannot be
    overwritten while it is being read.
    """
    key = list(key)
    pool = with_event_date(signals).withColumn("key_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    w = Window.partitionBy(*key).orderBy(F.col("received_at").asc_nulls_last(), F.col("line_id").asc_nulls_last())

    def write_winners(rows: DataFrame, to: str) -> None:
        winners = rows.withColumn("_la_rank", F.row_number().over(w)).filter(F.col("_la_rank") == 1).drop("_la_rank")
        winners.hint("rebalance", "key_bucket").write.mode("errorifexists").partitionBy("key_bucket").parquet(to)

    if not _exists(spark, path):
        write_winners(pool, path)
        return
    existing = spark.read.parquet(path)
    # The earliest delivery of each key, a stored row before an equal one of the batch.
    order = F.struct(F.col("received_at").isNull(), "received_at", F.col("line_id").isNull(), "line_id", "_la_new")
    heads = [df.select("key_bucket", *key, "received_at", "line_id", F.lit(new).alias("_la_new")) for df, new in ((existing, 0), (pool, 1))]
    first = heads[0].unionByName(heads[1]).groupBy("key_bucket", *key).agg(F.min(order).alias("first"))
    changed = [r[0] for r in first.where(F.col("first._la_new") == 1).select("key_bucket").distinct().collect()]  # one number for each bucket
    if not changed:
        return
    current = existing.where(F.col("key_bucket").isin(changed))
    write_winners(current.unionByName(pool.where(F.col("key_bucket").isin(changed)).select(*current.columns)), staging)
    (spark.read.parquet(staging).hint("rebalance", "key_bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("key_bucket").parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
