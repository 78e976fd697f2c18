"""Web archives (WARC) of crawled pages, with a two-level capture index.

Pages are sorted over the cluster by their url with the host reversed (``com,example,www)/path``), so that a site's pages
lie together. Each task writes one archive, in which every record is compressed on its own, and beside it

* an index: a line for each record with its key, place and length, compressed in blocks;
* a sparse directory: the first key of each block, with the place of the block and that of its records.

A search finds the archive by its first and last key, the block in the directory and the record in the block, each by
bisection, and reads only the ranges that these name. Reading all goes through the directories block by block.

A page whose payload another page already has is stored as a revisit: its record refers to the first one and repeats nothing.
Archives get a new name in every attempt of a task, and a catalog of those that succeeded is written last; nothing else is read.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import stored
from .url_filter import host_of

#: Records, and bytes of them, from which a block of the index is full.
BLOCK_RECORDS = 1000
BLOCK_BYTES = 4_000_000
#: Bytes of the smallest payload for which another copy becomes a revisit.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CATALOG = "archive string, first_key string, last_key string, records long"
RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

# What the archives hold, in SQL (DuckDB dialect), for checking the Spark job.
CAPTURES_SQL = """
WITH p AS (SELECT page_id, encode(coalesce(html, '')) AS payload FROM pages),
d AS (SELECT page_id, octet_length(payload) AS payload_bytes, sha256(payload) AS payload_digest FROM p),
f AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first FROM d)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id > first THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id > first THEN first END AS refers_to
FROM f
"""


def url_key(url: Column) -> Column:
    """The url with its host reversed and its scheme left out; urls without ``://`` stay as they are, after ``)``."""
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.coalesce(F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", ""), F.lit("")))


def _escaped(url: str) -> str:
    """The url as a header's value: line ends and other control characters, and white space around it, as percent codes."""
    url = re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    return re.sub(r"^ +| +$", lambda c: "%20" * len(c[0]), url)


def record(kind: str, record_id: str, url: str | None, date: str, digest: str, payload: bytes, size: int, refers_to: str | None) -> bytes:
    """One WARC record. A revisit repeats the response's headers and leaves its payload out."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if url is not None:
        head.append(("WARC-Target-URI", _escaped(url)))
    head.append(("WARC-Payload-Digest", f"sha256:{digest}"))
    if refers_to is not None:
        head += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{refers_to}>")]
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(answer)))]
    return b"".join([b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in head), b"\r\n", answer, b"\r\n\r\n"])


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def _page_of(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:x-page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def parse_record(data: bytes) -> tuple:
    """The values of a record, in the order of ``RECORD``. A response's size and digest are taken from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    head = _headers(head)
    answer, _, payload = rest[:int(head["Content-Length"])].partition(b"\r\n\r\n")
    page, url = _page_of(head["WARC-Record-ID"]), head.get("WARC-Target-URI")
    if head["WARC-Type"] == "revisit":
        return (page, url, "revisit", _page_of(head["WARC-Refers-To"]), int(_headers(answer)["Content-Length"]),
                head["WARC-Payload-Digest"].removeprefix("sha256:"), None)
    return page, url, "response", None, len(payload), hashlib.sha256(payload).hexdigest(), payload


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, len(batch), 100) for row in batch.slice(at, 100).to_pylist())
        first = next(rows, None)
        if first is None:
            return
        store, root = FileSystem.from_uri(folder)
        name, n, at, index_at, block_at = uuid.uuid4().hex, 0, 0, 0, 0
        directory, lines = [], []
        with store.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as archive, \
                store.open_output_stream(f"{root}/{name}.index", compression=None) as index:
            def end_block() -> None:
                nonlocal index_at, block_at
                block = zlib.compress(json.dumps(lines).encode())
                index.write(block)
                directory.append((lines[0][0], index_at, len(block), block_at, at - block_at))
                index_at, block_at = index_at + len(block), at
                lines.clear()

            for row in chain([first], rows):
                payload, other = (row["html"] or "").encode(), row["refers_to"]
                own = f"urn:x-page:{row['page_id']}" if row["page_id"] is not None else f"urn:uuid:{uuid.uuid4()}"
                if other is None:
                    data = record("response", own, row["url"], date, row["digest"], payload, len(payload), None)
                else:
                    data = record("revisit", own, row["url"], date, row["digest"], b"", len(payload), f"urn:x-page:{other}")
                packer = zlib.compressobj(wbits=31)
                data = packer.compress(data) + packer.flush()
                archive.write(data)
                lines.append((row["key"], at, len(data)))
                n, at = n + 1, at + len(data)
                if len(lines) == BLOCK_RECORDS or at - block_at >= BLOCK_BYTES:
                    end_block()
            if lines:
                end_block()
        with store.open_output_stream(f"{root}/{name}.directory", compression=None) as out:
            out.write(zlib.compress(json.dumps(directory).encode()))
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (name, first["key"], row["key"], n)], ["archive", "first_key", "last_key", "records"])
    return run


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one of smallest ``page_id`` is a response and the others are
    revisits that refer to it; rows that repeat that one are responses too. The payload is the html in UTF-8, empty for null. A null
    url gives a record without a target, a null ``page_id`` one that can't be referred to. ``date`` is the time of capture (now, by
    default). ``folder`` must be one that all executors reach, and not hold a catalog yet. Other columns are ignored.
    """
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", url_key("url").alias("key"), F.sha2(payload, 256).alias("digest"))
    # From a written table Spark knows the size, and pages needn't be moved to meet few copies.
    copied = stored(pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1 and first is not null").drop("n"), "copied-payloads")
    refers_to = F.when(F.coalesce(F.col("page_id") > F.col("first"), F.col("first").isNotNull()), F.col("first"))
    ready = pages.join(copied, "digest", "left").select("key", "page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    in_order = ready.repartitionByRange("key", "page_id", "digest").sortWithinPartitions("key", "page_id")
    in_order.mapInArrow(_write(folder, date), CATALOG).write.parquet(f"{folder}/catalog")


def _range(file, at: int, size: int) -> bytes:
    file.seek(at)
    return file.read(size)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Records in batches of some megabytes."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += 500 + len(row[-1] or b"")
        if size > BLOCK_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), RECORD.types)], schema=RECORD)
            some, size = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), RECORD.types)], schema=RECORD)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``folder``.

    Gives ``page_id``, ``url``, ``record_type`` (response or revisit), ``refers_to`` (the ``page_id`` of a revisit's response),
    ``payload_bytes``, ``payload_digest`` (SHA-256) and ``payload``, which is null for revisits, or for all without ``payloads``.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, root = FileSystem.from_uri(folder)
        for name in (v for batch in batches for v in batch.column("archive").to_pylist()):
            with store.open_input_file(f"{root}/{name}.warc.gz") as archive, store.open_input_file(f"{root}/{name}.index") as index:
                for _, index_at, index_size, block_at, size in _directory(folder, name):
                    block = memoryview(_range(archive, block_at, size))
                    for _, at, length in json.loads(zlib.decompress(_range(index, index_at, index_size))):
                        row = parse_record(zlib.decompress(block[at - block_at:at - block_at + length], wbits=31))
                        yield row if payloads else (*row[:-1], None)

    catalog = spark.read.schema(CATALOG).parquet(f"{folder}/catalog").select("archive")
    return catalog.repartition(max(catalog.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)).mapInArrow(
        lambda batches: _batches(records(batches)), RECORDS)


@lru_cache(maxsize=16)
def _directory(folder: str, name: str) -> list[list]:
    """The blocks of an archive: first key, place and size in the index, place and size in the archive."""
    store, root = FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{name}.directory") as file:
        return json.loads(zlib.decompress(file.read()))


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """The records, as :func:`read_archives` gives them, of every distinct ``url`` of ``urls``. Schemes and the case of hosts play no part.

    What the executors are given is one line for each archive; directories and index blocks are read where a url leads to them.
    """
    spark = urls.sparkSession
    archives = sorted((r["last_key"], r["first_key"], r["archive"]) for r in spark.read.schema(CATALOG).parquet(f"{folder}/catalog").collect())

    def captures(key: str) -> Iterator[tuple]:
        store, root = FileSystem.from_uri(folder)
        for last, first, name in archives[bisect_left(archives, (key,)):]:
            if first > key:
                break
            blocks = _directory(folder, name)
            for start, index_at, index_size, _, _ in blocks[max(bisect_left(blocks, [key]) - 1, 0):]:
                if start > key:
                    break
                with store.open_input_file(f"{root}/{name}.index") as index:
                    lines = json.loads(zlib.decompress(_range(index, index_at, index_size)))
                for own, at, size in lines[bisect_left(lines, [key]):]:
                    if own != key:
                        break
                    with store.open_input_file(f"{root}/{name}.warc.gz") as archive:
                        yield parse_record(zlib.decompress(_range(archive, at, size), wbits=31))

    keys = urls.where("url is not null").select(url_key("url").alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")
    return keys.mapInArrow(lambda batches: _batches(r for batch in batches for key in batch.column(0).to_pylist() for r in captures(key)), RECORDS)
