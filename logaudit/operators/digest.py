"""A digest of a table's content that does not depend on how its rows are stored.

SHA-256 of one byte stream can't be split over tasks, and a table's rows have no order. So each
row is hashed by itself, the row hashes are dealt to buckets by their first digits, and every bucket is
hashed over its sorted hashes. Buckets with the same first digits are folded sixteen at a time, level by level, up to one
root. Equal rows are counted before they are dealt, so no bucket grows with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored

#: Distinct row hashes that a bucket holds on average, at most.
BUCKET_ROWS = 4096


def canonical(df: DataFrame) -> Column:
    """The row as JSON text: nulls kept, times in microseconds of UTC, map entries by key."""
    columns = [F.array_sort(F.map_entries(f.name)).alias(f.name) if isinstance(f.dataType, T.MapType)
               else F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema]
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _folded(hashes: DataFrame, digits: int) -> DataFrame:
    """One ``name`` and ``text`` for all rows whose names begin with the same ``digits``."""
    lines = F.sort_array(F.collect_list(F.concat_ws(" ", "name", "text")))
    return hashes.groupBy(F.substring("name", 1, digits).alias("name")).agg(F.sha2(F.array_join(lines, "\n").cast("binary"), 256).alias("text"))


def table_digest(df: DataFrame) -> tuple[int, str]:
    """The number of rows and the root. Another, a missing or a repeated row changes the root; their order and the partitions don't."""
    rows = stored(df.select(F.sha2(canonical(df).cast("binary"), 256).alias("name")).groupBy("name").agg(F.count("*").alias("n")), "row-hashes")
    distinct, total = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    digits = 0
    while distinct > BUCKET_ROWS * 16 ** digits:
        digits += 1
    level = _folded(rows.select("name", F.col("n").cast("string").alias("text")), digits)
    while digits:
        digits -= 1
        level = _folded(level, digits)
    root = level.first()
    return total, root["text"] if root else ""
