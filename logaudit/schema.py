"""The normalized audit-record schema shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

REDACTION = T.StructType([T.StructField("reason", T.StringType()), T.StructField("count", T.LongType())])
REDACTIONS = T.ArrayType(REDACTION)
METADATA = T.MapType(T.StringType(), T.StringType())

RECORD_FIELDS = [
    "timestamp", "message", "severity", "source", "subject_id", "outcome",
    "metadata", "raw", "original_format", "quality", "redactions",
]

RECORD_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("subject_id", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("metadata", METADATA),
    T.StructField("raw", T.StringType()),
    T.StructField("original_format", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("redactions", REDACTIONS),
])

# Parse-quality values.
SUCCESS = "Success"
PARTIAL = "PartialTimestamp"
MALFORMED = "Malformed"
QUALITIES = (SUCCESS, PARTIAL, MALFORMED)

# original_format values.
FORMAT_JSON = "json_configurable"
FORMAT_TEXT = "plaintext_fallback"

# raw value kept for JSON records instead of the line itself.
RAW_JSON_PLACEHOLDER = "streamed_json"

# Metadata keys that tag a signal with its control.
TAG_CONTROL = "nist_control_id"
TAG_CATEGORY = "nist_category"
UNCATEGORIZED = "Uncategorized"
