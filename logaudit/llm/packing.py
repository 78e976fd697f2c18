"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Pieces are range-sorted by length over the cluster, and each gets its rank within its
length. Sweeps go from the longest length to the shortest: the pieces of one length move,
all at once, into the gaps that succeed it most closely, smallest first; which piece gets
which gap is decided by rank; the gaps shrink, and the next length follows. Where no gap is
large enough, new sequences open.

Sequences with equal gaps are interchangeable, so a sweep handles whole runs of them. How
many runs there are depends on the capacity, not on the number of documents. What leaves
the executors is one count per length.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import ranked, stored

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids under a ``tokenizers`` JSON file, without added special tokens.

    Plain byte-level BPE, with merges in the order of their ids, runs on ``tiktoken``, which
    gives the same ids in a fifth of the time; every other model runs on ``tokenizers``, and so do
    texts with runs of white space that are too long for the fast one (over a million characters).
    """
    from tokenizers import Tokenizer

    def slow(text: str) -> np.ndarray:
        if not loaded:
            loaded.append(Tokenizer.from_file(tokenizer_file))
        return np.array(loaded[0].encode(text, add_special_tokens=False).ids, np.uint32)

    loaded: list[Tokenizer] = []
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    model, vocab = spec["model"], spec["model"].get("vocab")
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    pre = spec.get("pre_tokenizer") or {}
    if (model.get("type") == "BPE" and not spec.get("normalizer") and not model.get("dropout") and not model.get("ignore_merges")
            and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
            and all(pre.get(k) == v for k, v in byte_level.items())):
        merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if [vocab[m] for m in merges] == list(range(256, 256 + len(merges))):
            import tiktoken

            # Printable Latin-1 characters stand for their own byte; the other bytes have the characters from 256 on.
            shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
            hidden = [b for b in range(256) if b not in shown]
            byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
            added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
            ranks = {bytes(byte_of[c] for c in word): i for word, i in vocab.items() if word not in added}
            fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

            def encode(text: str) -> np.ndarray:
                try:
                    return fast.encode_to_numpy(text, allowed_special="all")
                except ValueError:
                    return slow(text)

            return encode
    return slow


def _pieces(tokenizer_file: str, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows, ids_of = [], []
                for doc_id, text in zip(*(c[at:at + 1000].to_pylist() for c in batch.columns)):
                    ids = np.append(encode(text or ""), end_id).astype("<u4")
                    start, end = 0, len(ids) % capacity or capacity
                    for piece in range(-(-len(ids) // capacity)):
                        part = ids[start:end]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
                        if with_ids:
                            ids_of.append(part.astype(np.int32))
                        start, end = end, end + capacity
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids_of, pa.list_(pa.int32()))] * with_ids, names + ["ids"] * with_ids)
    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), end each document with ``end_id`` and cut the ones over ``capacity``.

    All pieces of a cut document but the first have ``capacity`` tokens. ``ids_crc32`` is the
    checksum of a piece's ids as unsigned little-endian 32-bit integers; ``ids`` holds them on
    request. A null text counts as empty, so every row has a piece. ``tokenizer_file`` must
    exist on every executor.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_pieces(tokenizer_file, capacity, end_id, with_ids), schema))


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, as runs ``(length, first rank, first sequence, pieces in each sequence, offset)``."""
    gaps: dict[int, deque] = {}
    sizes: list[int] = []  # gaps that some sequence has, ascending
    runs, opened = [], 0

    def leave(gap, first, n):
        if gap and n:
            if gap not in gaps:
                gaps[gap] = deque()
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].popleft()
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = gap // length
            full, rest = divmod(min(left, n * each), each)
            runs.append((length, rank, first, each, capacity - gap))
            if gap in gaps:
                if n > full + (rest > 0):
                    gaps[gap].appendleft((first + full + (rest > 0), n - full - (rest > 0)))
                elif not gaps[gap]:
                    del gaps[gap], sizes[at]
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, int(rest > 0))
            rank, left = rank + full * each + rest, left - full * each - rest
    return runs


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``, ``length`` from 1 to ``capacity``).

    A sequence's pieces fill it from offset 0 without gaps. Repeated rows are packed one by
    one; other columns stay. No pieces give no sequences.
    """
    order = ranked(stored(pieces, "pieces"), "length", ["doc_id", "piece"], "pieces-by-length")
    counts = {r["length"]: r["count"] for r in order.groupBy("length").count().collect()}  # at most `capacity` rows
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    length, rank, first, each, offset = np.array(sorted(sweep(counts, capacity)), np.int64).reshape(-1, 5).T
    key = (length << 44) + rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(key, (lengths.to_numpy() << 44) + ranks.to_numpy(), side="right") - 1
        sequence, turn = np.divmod(ranks.to_numpy() - rank[run], each[run])
        return pd.DataFrame({"sequence_id": first[run] + sequence, "offset": offset[run] + turn * lengths.to_numpy()})

    return order.withColumn("_place", place("length", "rank")).select(*pieces.columns, "_place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that have ``ids``: ``sequence_id``, ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most `capacity` tokens
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def default_tokenizer_file() -> str:
    """The 50k byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
