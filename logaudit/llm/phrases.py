"""Phrases whose words occur together more often than apart, by mergeable Misra-Gries summaries.

Most word sequences of a corpus are rare, and counting them all exactly would take a table of nearly
the corpus's size. So a first pass only finds out which may be frequent: sequences are dealt by hash to
slices, and each slice keeps a Misra-Gries summary with more counters than its occurrences divided by the
threshold. Such a summary undercounts by less than the threshold, so every frequent sequence has a counter
left. A bit for each survivor goes into a table of fixed size. The second pass counts the sequences
with a bit exactly, as text; what came through by chance falls to the threshold then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stored
from .words import SHINGLE_BASE, mix, parts, powers, span_hashes, word_spans

#: Bits of the table of survivors: 32 MB whatever the corpus.
TABLE_BITS = 2**28
#: Slices for each split of the text, which keeps a slice's summaries to some tens of megabytes.
SPLIT_SLICES = 16
#: Bytes of text that a task handles at a time, and sequences that it sorts at a time.
PART_BYTES = 1_000_000
SORTED = 3_000_000

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

#: Words end at space and tab, pieces also at punctuation and line ends.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_BYTES = ~PIECE_ENDS
WORD_BYTES[[0x20, 0x09]] = False

# The same phrases in SQL (DuckDB dialect), for checking the Spark job.
PHRASES_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
words AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
total AS (SELECT lang, sum(len(w))::BIGINT AS n FROM words GROUP BY lang),
counts AS (
  SELECT lang, p, len(p) AS size, count(*)::HUGEINT AS f
  FROM (SELECT lang, unnest(flatten([[w[i:i + k - 1] FOR i IN range(1, len(w) - k + 2)] FOR k IN [1, 2, 3]])) AS p FROM words)
  GROUP BY lang, p HAVING count(*) >= 10),
cuts AS (SELECT lang, p, size, f AS a, unnest(range(1, size)) AS k FROM counts WHERE size > 1),
scored AS (
  SELECT c.lang, c.p, c.size, a, x.f AS l, y.f AS r, 1000000 * a * a // (x.f * y.f) AS score
  FROM cuts c JOIN counts x ON x.lang = c.lang AND x.p = c.p[1:k] JOIN counts y ON y.lang = c.lang AND y.p = c.p[k + 1:c.size]
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.p ORDER BY 1000000 * a * a // (x.f * y.f), k) = 1),
longer AS (
  SELECT lang, p, max(a) AS a FROM (SELECT lang, unnest([p[1:2], p[2:3]]) AS p, a FROM scored WHERE size = 3) GROUP BY lang, p)
SELECT s.lang, row_number() OVER (
         PARTITION BY s.lang ORDER BY score DESC, s.a DESC, encode(array_to_string(s.p, ' '))) AS rank,
       array_to_string(s.p, ' ') AS phrase, s.a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n, score::BIGINT AS score
FROM scored s JOIN total USING (lang) LEFT JOIN longer g ON g.lang = s.lang AND g.p = s.p
WHERE g.a IS NULL OR 100 * g.a < 50 * s.a
QUALIFY rank <= 2000
"""


class Sequences:
    """All sequences of up to ``longest`` words within pieces of a batch: the hash, first word and number of words of each."""

    def __init__(self, part: pa.RecordBatch, longest: int):
        self.data, self.begins, self.ends, first = word_spans(part.column("text"), WORD_BYTES)
        self.text = np.repeat(np.arange(len(part)), np.diff(first))
        self.langs = part.column("lang").to_pylist()
        salts = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(self.langs)}
        salt = np.array([salts[lang] for lang in self.langs], np.uint64)[self.text]
        words = span_hashes(self.data, self.begins, self.ends, WORD_BYTES)
        piece = np.cumsum(PIECE_ENDS[self.data])[self.begins] if len(self.begins) else self.begins
        factors = powers(SHINGLE_BASE, longest + 1)[1:]
        sums, at = salt, np.arange(len(words))
        hashes, starts = [], []
        for i in range(longest):
            last = at + i
            at = at[last < len(words)]
            last = at + i
            at = at[(piece[last] == piece[at]) & (self.text[last] == self.text[at])]
            sums[at] += words[at + i] * factors[i]
            hashes.append(mix(sums[at]))
            starts.append(at)
        self.hashes, self.starts = np.concatenate(hashes), np.concatenate(starts)
        self.sizes = np.repeat(np.arange(1, longest + 1), [len(s) for s in starts])

    def phrases(self, which: np.ndarray) -> pa.Array:
        """The words of sequences, joined by single spaces."""
        lengths = self.ends - self.begins
        spaced = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8)
        spaced[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = self.data[WORD_BYTES[self.data]]
        word_at = np.cumsum(lengths + 1) - lengths - 1
        begin, last = word_at[self.starts[which]], self.starts[which] + self.sizes[which] - 1
        size = word_at[last] + lengths[last] - begin
        ends = np.cumsum(size)
        text = spaced[np.arange(size.sum()) + np.repeat(begin - ends + size, size)]
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(np.concatenate(([0], ends)).astype(np.int64)), pa.py_buffer(text)).cast(pa.string())


def _slices(hashes: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each hash in the high half, its low half unchanged."""
    return (hashes >> np.uint64(32) & np.uint64(slices - 1)) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _summaries(longest: int, slices: int):
    """Counts of each part of the text, one row for each slice: sequences as 32-bit names within their slice, which may coincide."""
    def counted(hashes: list[np.ndarray]) -> pa.RecordBatch:
        names, counts = np.unique(np.concatenate(hashes), return_counts=True)
        # A count takes one byte; a larger one is told in several entries of its name.
        entries = -(-counts // 255)
        names, last = np.repeat(names, entries), np.cumsum(entries) - 1
        rest = counts - 255 * (entries - 1)
        counts = np.full(len(names), 255, np.uint8)
        counts[last] = rest
        of = names >> np.uint64(32)
        begins = np.flatnonzero(np.concatenate((np.ones(min(len(of), 1), bool), of[1:] != of[:-1])))
        bounds = list(pairwise([*begins.tolist(), len(of)]))
        names = names.astype("<u4")
        return pa.RecordBatch.from_arrays([
            pa.array(of[begins].astype(np.int64)), pa.array([int(counts[a:b].sum(dtype=np.int64)) for a, b in bounds], pa.int64()),
            pa.array([names[a:b].tobytes() for a, b in bounds], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in bounds], pa.binary())], ["slice", "mass", "names", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = []
        for batch in batches:
            for part in parts(batch, size=PART_BYTES):
                hashes.append(_slices(Sequences(part, longest).hashes, slices))
                if sum(map(len, hashes)) > SORTED:
                    yield counted(hashes)
                    hashes = []
        if hashes:
            yield counted(hashes)
    return run


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each too low by ``missed`` at most.

    Merging adds the counters up. If too many are left, the largest count beyond the capacity is taken off all, which
    removes it more than ``capacity`` times. So ``missed`` stays below the mass divided by the capacity.
    """

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.names, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, names: np.ndarray, counts: np.ndarray) -> None:
        names, counts = np.concatenate((self.names, names)), np.concatenate((self.counts, counts))
        order = np.argsort(names, kind="stable")
        names, counts = names[order], counts[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(len(names), 1), bool), names[1:] != names[:-1])))
        self.names, self.counts = names[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(first) > self.capacity:
            cut = int(np.partition(self.counts, len(first) - self.capacity - 1)[len(first) - self.capacity - 1])
            left = self.counts > cut
            self.names, self.counts, self.missed = self.names[left], self.counts[left] - cut, self.missed + cut


def _survivors(threshold: int, mass: dict[int, int], bits: int):
    """Merge the summaries of each slice, which come one after the other, and set a bit for each name that may be frequent."""
    def table(of: int, summary: Summary) -> pa.RecordBatch:
        names = summary.names[summary.counts + summary.missed >= threshold]
        marks = np.zeros(bits, bool)
        marks[names % np.uint32(bits)] = True
        return pa.RecordBatch.from_arrays([pa.array([of], pa.int64()), pa.array([np.packbits(marks).tobytes()], pa.binary())], ["slice", "marks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("slice", "names", "counts"))))
        for of, summaries in groupby(rows, key=lambda row: row[0].as_py()):
            summary, names, counts = Summary(mass[of] // threshold + 1), [], []
            for _, some, times in summaries:
                names.append(np.frombuffer(some.as_buffer(), "<u4"))
                counts.append(np.frombuffer(times.as_buffer(), np.uint8).astype(np.int64))
                if sum(map(len, names)) > summary.capacity:
                    summary.merge(np.concatenate(names), np.concatenate(counts))
                    names, counts = [], []
            if names:
                summary.merge(np.concatenate(names), np.concatenate(counts))
            yield table(of, summary)
    return run


def _counted(longest: int, slices: int, bits: int, marks):
    """Exact counts of the marked sequences of each part of the text, and the number of its words under a null phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(marks.value, np.uint8)
        for batch in batches:
            for part in parts(batch, size=PART_BYTES):
                found = Sequences(part, longest)
                names = _slices(found.hashes, slices)
                at = (names >> np.uint64(32)) * np.uint64(bits) + (names & np.uint64(0xFFFFFFFF)) % np.uint64(bits)
                marked = np.flatnonzero(table[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1)
                _, which, counts = np.unique(found.hashes[marked], return_index=True, return_counts=True)
                which = marked[which]
                langs = pa.array(found.langs, pa.string())
                words = np.bincount(found.text, minlength=len(part))
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(found.text[found.starts[which]])), found.phrases(which), pa.array(counts, pa.int64())],
                                                 ["lang", "phrase", "n"])
                yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(part), pa.string()), pa.array(words, pa.int64())], ["lang", "phrase", "n"])
    return run


def frequent_sequences(docs: DataFrame, longest: int = 3, threshold: int = 10) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every sequence of up to ``longest`` words with ``threshold`` occurrences or more in its language.

    Under a null ``phrase``, ``n`` is the number of words of the language.
    """
    spark = docs.sparkSession
    splits = docs.rdd.getNumPartitions()
    slices = min(1 << (SPLIT_SLICES * splits - 1).bit_length(), TABLE_BITS // 8)
    bits = TABLE_BITS // slices
    summaries = stored(docs.mapInArrow(_summaries(longest, slices), "slice long, mass long, names binary, counts binary"), "summaries")
    mass = {r["slice"]: r["mass"] for r in summaries.groupBy("slice").agg(F.sum("mass").alias("mass")).collect()}
    dealt = summaries.select("slice", "names", "counts").repartition(4 * splits, "slice").sortWithinPartitions("slice")
    # These rows hold many counters each, so few of them go to Python at a time.
    rows_at_once = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "100")
    try:
        survivors = stored(dealt.mapInArrow(_survivors(threshold, mass, bits), "slice long, marks binary"), "survivors")
    finally:
        spark.conf.set(BATCH_ROWS, rows_at_once)
    table = bytearray(TABLE_BITS // 8)
    for row in survivors.collect():  # as large as the table
        table[row["slice"] * bits // 8:(row["slice"] + 1) * bits // 8] = row["marks"]
    counted = docs.mapInArrow(_counted(longest, slices, bits, spark.sparkContext.broadcast(bytes(table))), "lang string, phrase string, n long")
    return stored(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= threshold)), "frequent")


def _joined(words: Column, begin, size) -> Column:
    return F.array_join(F.slice(words, begin, size), " ")


def mine_phrases(docs: DataFrame, longest: int = 3, threshold: int = 10, cover_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``text``, ``lang``), of two to ``longest`` words that stick together.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of the two parts that it
    falls into most easily), ``n`` (words of the language) and ``score``, a million times ``a * a / (l * r)``, rounded down. A phrase
    lies within a line and between punctuation marks, and has ``threshold`` occurrences or more. One is left out if a longer
    one with ``cover_percent`` hundredths of its occurrences has it inside. Equal scores go by more occurrences, then by phrase. A
    null text counts as empty and a null language as ``und``. Repeated rows count each time; other columns are ignored.
    """
    found = frequent_sequences(docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")), longest, threshold)
    known = found.where("phrase is not null")
    words, k = F.split("phrase", " "), F.col("k")
    phrases = known.withColumn("words", words).where("size(words) > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", _joined(F.col("words"), 1, k).alias("left"),
        _joined(F.col("words"), k + 1, F.size("words") - k).alias("right"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    whole = "cast({} as decimal(13, 0))"
    score = F.expr(f"({whole} * {whole} * 1000000) div ({whole} * {whole})".format("a", "a", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda i: _joined(F.col("words"), i, m))))
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top)
            .join(found.where("phrase is null").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
