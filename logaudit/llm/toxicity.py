"""Toxic passages as maximum-scoring segments of word log-odds.

What a word says is the log-odds of its use in toxic against clean documents, smoothed by a
Dirichlet prior that follows the word's frequency in the whole corpus. Besides the word itself,
its first bytes count as tokens, so inflected forms share what their stem has shown. All other
words score slightly below zero, so a passage only scores while toxic words are dense in it.

One linear scan finds every maximal scoring passage of a text. In a clean text of n words the
best passage exceeds a score S with an expected frequency near n * exp(-S) (the extreme-value law
of local alignment). A document's evidence is S - log n, which two fitted numbers turn into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stored
from .words import BASE, BYTE_CODES, LETTERS, mix, parts, powers, text_bytes, word_spans

#: First bytes of a word that count as tokens of their own, besides the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Labelled documents to learn from, drawn by a hash of their id; a token needs so many toxic ones of them.
MAX_LABELLED = 20_000
MIN_TOXIC = 3
#: Weight of the prior in documents, and twice the log-likelihood ratio that a token needs against being as frequent in both classes.
PRIOR = 10.0
SIGNIFICANT = 18.0
#: Expected number of passages as good as this one in a clean text of the same length, for a passage to be reported.
MAX_EXPECTED = 0.01


@dataclass
class Model:
    tokens: np.ndarray  # hashes, ascending
    scores: np.ndarray
    other: float  # the score of every other word
    bias: float = 0.0
    slope: float = 1.0


def word_tokens(texts: pa.Array) -> tuple[Iterator[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of word numbers and token hashes, one pair for each kind of token; start, end and first word as in ``word_spans``."""
    data, begins, ends, first = word_spans(texts, LETTERS)

    def tokens():
        if not len(begins):
            return
        lengths = ends - begins
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        codes = BYTE_CODES[data[LETTERS[data]]] * powers(BASE, int(lengths.max()))[place]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)))
        start = np.cumsum(lengths) - lengths
        yield np.arange(len(begins)), mix(sums[start + lengths] - sums[start] + np.uint64(1))
        for n in BEGINNINGS:
            long = np.flatnonzero(lengths >= n)
            yield long, mix(sums[start[long] + n] - sums[start[long]])
    return tokens(), begins, ends, first


class Lookup:
    """Finds tokens in a sorted array. A bit table of their last bits turns away most others at once."""

    BITS = np.uint64((1 << 20) - 1)

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.maybe = np.zeros(int(self.BITS) + 1, bool)
        self.maybe[(tokens & self.BITS).astype(np.int64)] = True

    def __call__(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the known ones among ``tokens``, and in the sorted array."""
        hit = np.flatnonzero(self.maybe[(tokens & self.BITS).view(np.int64)])
        at = np.minimum(np.searchsorted(self.tokens, tokens[hit]), len(self.tokens) - 1)
        same = self.tokens[at] == tokens[hit]
        return hit[same], at[same]


def _document_counts(wanted: np.ndarray | None):
    """How many toxic, clean and all documents of a batch have each token (only the wanted ones, if given)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if wanted is None else Lookup(wanted)
        for batch in batches:
            for part in parts(batch):
                tokens, _, _, first = word_tokens(pc.utf8_lower(part.column("text")))
                document = np.repeat(np.arange(len(part)), np.diff(first))
                found = [(document[w], t) if known is None else (document[w[hit := known(t)[0]]], t[hit]) for w, t in tokens]
                if not found:
                    continue
                document, token = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((document, token))
                document, token = document[order], token[order]
                once = np.ones(len(token), bool)
                once[1:] = (token[1:] != token[:-1]) | (document[1:] != document[:-1])
                document, token = document[once], token[once]
                if not len(token):
                    continue
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)[document]
                starts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
                yield pa.RecordBatch.from_arrays([pa.array(token[starts].view(np.int64)), *(
                    pa.array(np.add.reduceat(x.astype(np.int64), starts)) for x in (toxic == 1, toxic == 0, toxic > -2))], ["token", "toxic", "clean", "every"])
    return run


def _word_scores(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words that have a scoring token, and their scores; start, end and first word as in ``word_spans``."""
    tokens, begins, ends, first = word_tokens(texts)
    score = np.zeros(len(begins))
    whole, known = None, Lookup(model.tokens)
    for word, token in tokens:
        whole = token if whole is None else whole
        hit, at = known(token)
        np.maximum.at(score, word[hit], model.scores[at])
    hits = np.flatnonzero(score > 0)
    # A word right after itself says nothing new: junk repeats one word hundreds of times. With other words between, each use counts.
    document = np.searchsorted(first, hits, side="right")
    again = (np.diff(hits) == 1) & (whole[hits[1:]] == whole[hits[:-1]]) & (document[1:] == document[:-1])
    hits = hits[np.concatenate(([True], ~again))[:len(hits)]]
    return hits, score[hits], begins, ends, first


def maximal_segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first and last place, score), from the places that score above 0; the others score ``other``.

    Each step keeps the segments that a later one may still take in (Ruzzo and Tompa), so time is linear.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum up to the end, nearest one with a smaller sum before
    total, next_place = 0.0, 0
    for place, score in zip(places, scores):
        left = total + other * (place - next_place)
        first, total, next_place = place, left + score, place + 1
        while True:
            at = len(kept) - 1
            while at >= 0 and kept[at][2] >= left:
                at = kept[at][4]
            if at < 0 or kept[at][3] >= total:
                kept.append((first, place, left, total, at))
                break
            first, left = kept[at][0], kept[at][2]
            del kept[at:]
    return [(first, last, right - left) for first, last, left, right, _ in kept]


def _segments(model: Model, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """The evidence of each text, and its significant passages."""
    texts = pc.utf8_lower(texts)
    hits, scores, begins, ends, first = _word_scores(model, texts)
    n_words = np.diff(first)
    best = np.zeros(len(texts))
    passages: list[list[dict]] = [[] for _ in range(len(texts))]
    cut = np.searchsorted(hits, first)
    data, offsets = text_bytes(texts)
    for row in np.flatnonzero(np.diff(cut)):
        own = slice(cut[row], cut[row + 1])
        segments = maximal_segments((hits[own] - first[row]).tolist(), scores[own].tolist(), model.other)
        best[row] = max(s for _, _, s in segments)
        characters = np.cumsum((data[offsets[row]:offsets[row + 1]] & 0xC0) != 0x80)
        for a, b, s in segments:
            if n_words[row] * np.exp(-s) <= MAX_EXPECTED:
                begin, end = begins[first[row] + a] - offsets[row], ends[first[row] + b] - offsets[row]
                passages[row].append({"start": int(characters[begin]) - 1, "end": int(characters[end - 1]), "score": float(s)})
    return best - np.log(np.maximum(n_words, 1)), passages


def _probability(model: Model, evidence: np.ndarray) -> pa.Array:
    return pa.array(1 / (1 + np.exp(-(model.bias + model.slope * evidence))))


PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels`` (``doc_id``, ``toxic``: 1 or 0) over ``docs`` (``doc_id``, ``text``).

    Up to ``MAX_LABELLED`` labelled documents are used. The frequencies behind the prior come from
    all of ``docs``. Null labels are left out; without any labels no word scores.
    """
    sample = (labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(MAX_LABELLED))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labelled = stored(texts.join(F.broadcast(sample), "doc_id"), "labelled")  # at most MAX_LABELLED ids
    counts = "token long, toxic long, clean long, every long"
    n_toxic, n_clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    seen = (labelled.select("text", "toxic").mapInArrow(_document_counts(None), counts)
            .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((F.col("toxic") >= MIN_TOXIC) & (F.col("toxic") * max(n_clean, 1) > F.col("clean") * max(n_toxic, 1)))).toPandas()
    if seen.empty:
        return Model(np.zeros(1, np.uint64), np.zeros(1), -0.01)
    wanted = np.sort(seen["token"].to_numpy().view(np.uint64))
    corpus = (texts.select("text", F.lit(-1).alias("toxic")).mapInArrow(_document_counts(wanted), counts)
              .groupBy("token").agg(F.sum("every").alias("every"))).toPandas()
    seen = seen.merge(corpus, on="token").sort_values("token", key=lambda t: t.to_numpy().view(np.uint64))
    prior = PRIOR * seen["every"].to_numpy() / max(docs.count(), 1)
    toxic, clean = seen["toxic"].to_numpy() + prior, seen["clean"].to_numpy() + prior
    odds = np.log(toxic / (n_toxic + PRIOR - toxic).clip(0.5)) - np.log(clean / (n_clean + PRIOR - clean).clip(0.5))
    t, c, share = seen["toxic"].to_numpy(), seen["clean"].to_numpy(), n_toxic / (n_toxic + n_clean)
    ratio = t * np.log(t / (t + c) / share) + c * np.log(np.maximum(c, 1) / (t + c) / max(1 - share, 1e-9))
    strong = (odds > 0) & (2 * ratio > SIGNIFICANT)
    odds = np.minimum(odds, np.log(n_toxic + n_clean))
    if not strong.any():
        return Model(np.zeros(1, np.uint64), np.zeros(1), -0.01)
    model = Model(seen["token"].to_numpy().view(np.uint64)[strong], odds[strong], -0.05)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            yield pa.RecordBatch.from_arrays([pa.array(_segments(model, part.column("text"))[0]), part.column("toxic")], ["evidence", "toxic"])

    model.bias, model.slope = _calibrate(*labelled.select("text", "toxic").mapInArrow(evidence, "evidence double, toxic int").toPandas().to_numpy().T)
    return model


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic curve by Newton's method, held back slightly so that separable labels have an answer."""
    x = np.stack([np.ones(len(evidence)), evidence], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), max(float(w[1]), 0.0)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``passages`` of every row of ``docs`` (``doc_id``, ``text``).

    ``passages`` lists each significant toxic passage with its first and last character (``end`` is
    exclusive) and score. Null and empty texts have no passages and a low score. Repeated rows
    each get a row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            evidence, passages = _segments(model, part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _probability(model, evidence), pa.array(passages, PASSAGES)],
                                             ["doc_id", "score", "passages"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, score double, passages array<struct<start: int, end: int, score: double>>"))


def without_toxic(docs: DataFrame, model: Model, least: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose score is ``least`` or more; all columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            yield part.filter(pc.less(_probability(model, _segments(model, part.column("text"))[0]), least))
    return docs.mapInArrow(run, docs.schema)
