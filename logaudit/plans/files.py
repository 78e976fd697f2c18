"""Ready-made jobs over whole log files stored in a table (``log_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import files as FS
from . import base as B


def detect_formats(spark: SparkSession, folder: str) -> DataFrame:
    """The framing of every stored log file, judged from its content."""
    t = B.tables(spark, folder)
    files = t.read("log_files").select("file_id", "path", "content")
    return FS.detect_formats(files).select("file_id", "path", "format")
