"""Remove passages that repeat anywhere in a corpus, by sorting sampled suffixes.

A full suffix array has an entry for every byte. Here only some suffixes stand for the rest:
among the positions of each window of ``length`` bytes, the one whose next ``KEY`` bytes hash
lowest is the window's anchor. Equal windows have their anchor at the same place, so two equal
windows always meet at the suffixes of their anchors, and about one suffix in 170 is enough.

Suffixes are brought together by their leading bytes. A suffix whose leading bytes occur once
repeats nothing. Where all occurrences agree in everything around them, everything repeats.
Only at the edges of repeated passages do texts agree in part; there every window is sorted
among the others and compared with its neighbour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stored
from .words import BASE, BYTE_CODES, mix, parts, powers, text_bytes

#: Leading bytes that bring suffixes together.
KEY = 64
#: Bytes of text that are searched for anchors at a time, and bytes around anchors that one task compares at a time.
PART_BYTES = 1_000_000
TASK_BYTES = 4_000_000
#: Bytes around suffixes with the same leading bytes above which their windows are spread over tasks.
HOT_BYTES = 16_000_000
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


class Substrings:
    """Hashes of any substrings of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(BASE, len(data))[:len(data)], out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def hashes(self, starts, ends) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For every anchor: text number, first and last window start, last window start of its run, hash of the leading bytes and hash of all that its windows cover.

    Where a text repeats itself at once, as in a long run of one character, neighbouring anchors cover the same bytes one after
    the other. The first stands for such a run, all of whose windows occur in it twice at least.
    """
    long = np.flatnonzero(np.diff(offsets) >= length)
    none = np.zeros(0, np.int64)
    if not len(long):
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    text = Substrings(data)
    width = length - KEY + 1
    n = len(data) - KEY + 1
    keys = text.hashes(slice(0, n), slice(KEY, n + KEY))
    # The lowest hash of `width` positions, its place in the low bits: smallest of a block's tail and the next block's head.
    ranked = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    ranked[:n] = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    blocks = ranked.reshape(-1, width)
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = offsets[1:][long] - length + 1 - offsets[:-1][long]
    owner = np.repeat(long, windows)
    start = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(offsets[:-1][long], windows)
    at = (np.minimum(tail[start], head[start + width - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.append(first[1:], len(at)) - 1
    low, high, at = start[first], start[last], at[first]
    around = text.hashes(low, high + length) ^ mix((at - low).astype(np.uint64) << np.uint64(32) | (high - low).astype(np.uint64))
    owner, key = owner[first], keys[at]
    head = np.flatnonzero(np.concatenate(([True], (around[1:] != around[:-1]) | (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))))
    run_high = high[np.append(head[1:], len(high)) - 1]
    owner, start = owner[head], offsets[owner[head]]
    return owner, low[head] - start, high[head] - start, run_high - start, key[head], around[head]


def anchors_in_pieces(data: np.ndarray, offsets: np.ndarray, length: int, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The anchors of some texts. A long text comes in pieces of its windows; those of an anchor that lies at a cut are then told in two rows."""
    if len(offsets) != 2 or len(data) <= size:
        yield anchors(data, offsets, length)
        return
    for at in range(0, len(data) - length + 1, size):
        piece = data[at:at + size + length - 1]
        text, low, high, run_high, key, around = anchors(piece, np.array([0, len(piece)]), length)
        yield text, low + at, high + at, run_high + at, key, around


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, size=PART_BYTES):
                for text, low, high, run_high, key, around in anchors_in_pieces(*text_bytes(part.column("text")), length, PART_BYTES):
                    yield pa.RecordBatch.from_arrays([
                        part.column("doc_id").take(pa.array(text)), part.column("version").take(pa.array(text)), pa.array(low), pa.array(high),
                        pa.array(run_high), pa.array(key.view(np.int64)), pa.array(around.view(np.int64))],
                        ["doc_id", "version", "low", "high", "run_high", "key", "around"])
    return run


def window_names(data: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and hash of every window of ``length`` bytes in an array of binary values that are at least so long."""
    data = data.cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    text = np.frombuffer(data.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    windows = np.diff(offsets) - length + 1
    ends = np.cumsum(windows)
    row = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(ends[-1]) - np.repeat(ends - windows, windows)
    start = offsets[row] + place
    return row, place, Substrings(text).hashes(start, start + length)


def _named_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                row, place, name = window_names(part.column("bytes"), length)
                of = pa.array(row)
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(of) for c in ("key", "around", "copies")), pa.array(place),
                                                  pa.array(name.view(np.int64))], ["key", "around", "copies", "place", "name"])
    return run


def _repeated_windows(length: int):
    def run(table: pa.Table) -> pa.Table:
        """The runs of window starts in each row's ``bytes`` that another row has too."""
        row, place, name = window_names(table.column("bytes").combine_chunks(), length)
        order = np.argsort(name, kind="stable")
        same = name[order[1:]] == name[order[:-1]]
        repeated = table.column("copies").to_numpy()[row] > 1
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        begins = repeated & np.concatenate(([True], ~repeated[:-1] | (row[1:] != row[:-1])))
        stops = repeated & np.concatenate((~repeated[1:] | (row[1:] != row[:-1]), [True]))
        begins, stops = np.flatnonzero(begins), np.flatnonzero(stops)
        of = pa.array(row[begins])
        return pa.table([table.column("key").take(of), table.column("around").take(of), pa.array(place[begins]), pa.array(place[stops])],
                        ["key", "around", "from", "to"])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            text = (text or "").encode()
            kept, merged, at = hashlib.sha256(), [], 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            for start, end in merged:
                kept.update(text[at:start])
                at = end
            kept.update(text[at:])
            out.append((doc_id, len(text), sum(b - a for a, b in merged), merged, kept.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
            pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string()))], ["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256"])


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """What repeats in each row of ``docs`` (``doc_id``, ``text``): every string of ``length`` bytes that also starts elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (start and end of each maximal run of
    repeated bytes, in the text's UTF-8) and ``kept_sha256`` of the other bytes. Strings don't cross
    documents and may overlap. A null text counts as empty. Repeated rows repeat each other's
    text. Other columns are ignored.
    """
    if length < 2 * KEY:
        raise ValueError(f"length must be at least {2 * KEY}")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    row = ["doc_id", "version"]
    found = stored(docs.mapInArrow(_anchors(length), "doc_id long, version long, low long, high long, run_high long, key long, around long"), "anchors")
    keys = found.groupBy("key").agg(F.count("*").alias("n"), (F.min("around") == F.max("around")).alias("whole")).where("n > 1")
    # From a written table, Spark can split the join where a key has very many suffixes.
    shared = stored(found.join(stored(keys.drop("n"), "shared-keys"), "key"), "shared-anchors")

    place = F.struct(*row, "low", "high")
    partly = stored(shared.where("not whole").groupBy("key", "around").agg(F.count("*").alias("copies"), F.min(place).alias("at"))
                    .select("key", "around", "copies", "at.*"), "partly-shared")
    size = F.sum(F.col("high") - F.col("low") + length)
    text_size = partly.agg(size).first()[0] or 0
    hot = stored(partly.groupBy("key").agg(size.alias("bytes")).where(F.col("bytes") > HOT_BYTES).select("key"), "hot-keys")
    # Suffixes with the same leading bytes go to one task; tasks get about TASK_BYTES each.
    task = F.pmod(F.xxhash64("key"), F.lit(text_size // TASK_BYTES + 1))

    def around(suffixes: DataFrame) -> DataFrame:
        same_row = [docs["doc_id"].eqNullSafe(suffixes["doc_id"]), docs["version"] == suffixes["version"]]
        return docs.join(suffixes, same_row).select("key", "around", "copies", task.alias("task"), F.substring(
            F.col("text").cast("binary"), (F.col("low") + 1).cast("int"), (F.col("high") - F.col("low") + length).cast("int")).alias("bytes"))

    windows = around(partly.join(hot, "key", "left_anti")).groupBy("task").applyInArrow(
        _repeated_windows(length), "key long, around long, from long, to long")
    if not hot.isEmpty():
        # Too much text for one task: each window is a row, and Spark counts the equal ones.
        named = around(partly.join(hot, "key", "left_semi")).drop("task").mapInArrow(
            _named_windows(length), "key long, around long, copies long, place long, name long")
        repeated = stored(named.groupBy("name").agg(F.sum("copies").alias("n")).where("n > 1").select("name"), "repeated-windows")
        windows = windows.union(named.join(repeated, "name").select("key", "around", "place", "place"))

    spans = shared.where("whole").select(*row, F.col("low").alias("start"), (F.col("high") + length).alias("end")).union(
        shared.where("not whole").join(windows, ["key", "around"]).select(*row, F.col("low") + F.col("from"), F.col("low") + F.col("to") + length))
    spans = spans.union(found.where("run_high > high").select(*row, "low", F.col("run_high") + length))
    spans = spans.groupBy(*row).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return (docs.join(spans, [docs["doc_id"].eqNullSafe(spans["doc_id"]), docs["version"] == spans["version"]], "left")
            .select(docs["doc_id"], "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, removed array<array<long>>, kept_sha256 string"))
