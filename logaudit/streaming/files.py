"""Follow a landing area of raw log files and turn each arriving file into signals exactly once.

Spark's own file stream knows a file by its path alone and would miss one that replaces another (a rotated
log). Here a file is its path together with the time of its last change and its size. Each look at the
landing area writes the files that are new in that sense to a list, and a checkpointed stream over
that list reads them. A batch of the stream is one commit of the ledger, so a stop at any point neither loses nor
repeats a file.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..operators import classify as C
from ..operators import commits as CM
from ..operators import normalize as N
from ..operators import redact as R
from ..operators.ledger import _exists
from ..options import Profile, RedactionPolicy, Rule
from ..session import stored
from ..sources import files as FS

ARRIVALS = "path string, modified timestamp, bytes long"
#: Columns of the ledger's signals and of its quarantine, for ``commits.read_committed``.
SIGNALS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modified", T.TimestampType()), T.StructField("item_no", T.LongType()),
    T.StructField("rule_no", T.IntegerType()), T.StructField("control_id", T.StringType()), T.StructField("category", T.StringType()),
    *S.RECORD_SCHEMA.fields])
QUARANTINE = "path string, modified timestamp, item_no long, raw string"


#: Bytes of files in a batch, about, and the least number of files in one that has more to take.
BATCH_BYTES = 1 << 30
BATCH_FILES = 1000


def note_arrivals(spark: SparkSession, landing: str, arrivals: str, batch_files: int | None = None) -> None:
    """Add the files that are new in the landing area to the list at ``arrivals``, oldest first, ``batch_files`` in a batch.

    Without that number, a batch has files of about ``BATCH_BYTES`` together, so that many small files don't make many small batches.
    Files without content are not listed until they have some.
    """
    files = FS.list_files(spark, landing)
    if _exists(spark, arrivals):
        files = files.join(spark.read.schema(ARRIVALS).parquet(arrivals), ["path", "modified", "bytes"], "left_anti")
    files = stored(files.select("path", "modified", "bytes"), "new-files")
    count, size = files.agg(F.count("*"), F.sum("bytes")).first()
    if count:
        batch_files = batch_files or max(BATCH_FILES, count * BATCH_BYTES // size)
        # The list has one short row for each file. Each file that it is written to is a batch, so one task writes it.
        files.orderBy("modified", "path").coalesce(1).write.mode("append").option("maxRecordsPerFile", batch_files).parquet(arrivals)


def file_signals(lines: DataFrame, profile: Profile, policy: RedactionPolicy, rules: list[Rule], as_of) -> DataFrame:
    """Classified records of whole files in any framing, with their ``path`` and ``item_no``: the line, value or element."""
    items = FS.file_log_lines(lines).withColumnRenamed("position", "item_no")
    return C.classify_records(R.redact_records(N.ingest_lines(items, profile, as_of, json_only_col="json_framed"), policy), rules)


def take_files(spark: SparkSession, landing: str, ledger: str, profile: Profile, policy: RedactionPolicy, rules: list[Rule], as_of,
               batch_files: int | None = None) -> None:
    """Bring the signals of all files that have arrived in ``landing`` to ``ledger``, each file once, and return.

    The ledger has a row for each signal (``path``, ``modified``, ``item_no``, control, category and the masked record) and,
    under ``quarantine``, one for each malformed value. A file that changed after it was listed is left to the next look, which
    lists it anew; its former content is gone then. The list of files and the stream's checkpoint lie beside the ledger.
    """
    arrivals = f"{ledger}/arrivals"
    note_arrivals(spark, landing, arrivals, batch_files)
    if not _exists(spark, arrivals):
        return

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if CM.committed(spark, ledger, batch_id):
            return
        # Of a path that was listed several times only the last content is still there.
        files = stored(batch.groupBy("path").agg(F.max("modified").alias("modified")), "batch-files")
        found = stored(file_signals(FS.read_lines(spark, landing, among=files), profile, policy, rules, as_of).join(files, "path"), "file-records")
        attempt = CM.Attempt(spark, ledger, batch_id)
        signals = attempt.write(C.extract_signals(found).select(*SIGNALS.names))
        bad = attempt.write(found.where(F.col("quality") == S.MALFORMED).select("path", "modified", "item_no", "raw"), "quarantine")
        attempt.commit(files=files.count(), signals=signals.count(), malformed=bad.count())

    listed = spark.readStream.schema(ARRIVALS).option("maxFilesPerTrigger", 1).parquet(arrivals)
    listed.writeStream.option("checkpointLocation", f"{ledger}/checkpoint").trigger(availableNow=True).foreachBatch(take).start().awaitTermination()


def follow_files(spark: SparkSession, landing: str, ledger: str, profile: Profile, policy: RedactionPolicy, rules: list[Rule], as_of,
                 seconds: float = 10, looks: int | None = None) -> None:
    """Call :func:`take_files` every ``seconds``, for ever or for a number of ``looks``."""
    while looks is None or looks > 0:
        take_files(spark, landing, ledger, profile, policy, rules, as_of)
        looks = looks and looks - 1
        if looks != 0:
            time.sleep(seconds)
