"""Packing, mixing, repeated passages and toxicity against plain Python, round trips and held-out labels."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from logaudit.llm import mixing, packing, repeated_text, toxicity

DOCS = "doc_id long, text string, source string, rank long, length long"


def documents(spark, rows):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, 0, 0) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def tokenizer_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer_file()


def some_texts():
    rng = random.Random(1)
    words = ["the", "of", "naïve", "x1", "'s", "!!", "\n\n", "日本", "🙂", " ", "<|endoftext|>"]
    return [(i, " ".join(rng.choices(words, k=rng.choice((0, 1, 5, 30, 300)))), "s") for i in range(60)] + [(60, None, None), (5, "the", "s"), (5, "the", "s")]


def test_token_ids_are_those_of_the_tokenizer(tokenizer_file):
    from tokenizers import Tokenizer

    slow, fast = Tokenizer.from_file(tokenizer_file), packing.encoder(tokenizer_file)
    rng = random.Random(2)
    texts = [t or "" for _, t, _ in some_texts()] + ["".join(chr(rng.choice((rng.randrange(32, 0x250), rng.randrange(0x2000, 0x3100)))) for _ in range(200)) for _ in range(50)]
    for text in texts:
        assert fast(text).tolist() == slow.encode(text, add_special_tokens=False).ids


def test_very_long_white_space(tokenizer_file):
    encode = packing.encoder(tokenizer_file)
    text = "a" + " " * 2_000_000 + "b"
    assert encode(text).tolist() == [*encode("a"), *[encode(" ")[0]] * 1_999_999, *encode(" b")]


def test_packed_sequences_hold_every_token_once(spark, tokenizer_file):
    rows = some_texts()
    pieces = packing.token_pieces(documents(spark, rows), tokenizer_file, capacity=64, with_ids=True)
    packed = packing.pack(pieces, capacity=64)
    sequences = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    encode = packing.encoder(tokenizer_file)
    texts = collections.defaultdict(list)
    for r in packed.collect():
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == r.ids
        texts[r.doc_id, r.start].append(r.ids)
    assert max(map(len, sequences.values())) <= 64
    assert sum(map(len, sequences.values())) == sum(len(encode(t or "")) + 1 for _, t, _ in rows)
    assert len(texts[5, 0]) == 3
    whole = sum((texts[7, s][0] for s in sorted(s for i, s in texts if i == 7)), [])
    assert whole == [*encode(rows[7][1]).tolist(), 2]


def test_sweep_packs_as_best_fit_decreasing():
    rng = random.Random(4)
    for _ in range(20):
        counts = collections.Counter(rng.randint(1, 50) for _ in range(rng.randint(1, 300)))
        gaps = []
        for length in sorted(counts.elements(), reverse=True):
            fitting = [g for g in gaps if g >= length]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append((min(fitting) if fitting else 50) - length)
        runs = packing.sweep(dict(counts), 50)
        ends = [r[1] for r in runs[1:]]
        opened = {first + i for (length, rank, first, each, offset), end in zip(runs, [*ends, 0]) if offset == 0
                  for i in range(-(-((end if end > rank else counts[length]) - rank) // each))}
        assert len(opened) == len(gaps)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", "", None])) for i in range(1500)] + [(7000, None, "a"), (7001, None, "empty")]
    got = mixing.mix_sources(documents(spark, rows)).collect()
    by = collections.defaultdict(list)
    for r in got:
        by[r.source].append(r)
        assert r.taken == r.copies * r.size <= 3 * r.size
    sizes = {s: sum(r.size for r in rs) for s, rs in by.items()}
    weight = dict(zip(["", "a", "b", "empty", None], [1, 2, 3, 1, 2]))
    target, shared = {}, sum(sizes.values())
    left = set(sizes)
    while left:  # share by weight, fill up what overflows, and share the rest again
        part = {s: shared * weight[s] / sum(weight[x] for x in left) for s in left}
        full = {s for s in left if part[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in full} if full else part
        shared -= sum(3 * sizes[s] for s in full)
        left = left - full if full else set()
    for s, rs in by.items():
        assert rs[0].source_size == sizes[s]
        assert rs[0].target == pytest.approx(target[s])
        assert sum(r.taken for r in rs) == pytest.approx(target[s], rel=0.02)
    again = mixing.mix_sources(documents(spark, rows[::-1])).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)
    mixed = mixing.mixed_documents(documents(spark, rows))
    assert mixed.count() == sum(r.copies for r in got) and mixed.columns == DOCS.replace(",", "").split()[::2]


@pytest.mark.parametrize("hot_bytes, part_bytes", [(repeated_text.HOT_BYTES, repeated_text.PART_BYTES), (500, 300)])
def test_repeated_passages(spark, monkeypatch, hot_bytes, part_bytes):
    monkeypatch.setattr(repeated_text, "HOT_BYTES", hot_bytes)
    monkeypatch.setattr(repeated_text, "PART_BYTES", part_bytes)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [text(250), text(700)]
    bodies = [text(rng.randint(0, 300)) + rng.choice([*shared, ""]) + text(rng.randint(0, 300)) for _ in range(40)]
    bodies += ["ab" * 300, "z" * 128, "z" * 200, "q" * 127, None, "", bodies[0], shared[1] + shared[1]]
    bodies += ["y" * 5000, text(9) + "y" * 128 + text(9), text(50) + "abc" * 400 + text(50), text(4000)]
    rows = [(i, b, None) for i, b in enumerate(bodies)]
    got = {r.doc_id: r for r in repeated_text.repeated_passages(documents(spark, rows), length=128).collect()}
    data = [(b or "").encode() for b in bodies]
    seen = collections.Counter(d[i:i + 128] for d in data for i in range(len(d) - 127))
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - 127):
            gone[at:at + 128] |= seen[d[at:at + 128]] > 1
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone)))).reshape(-1, 2).tolist()
        kept = bytes(x for x, g in zip(d, gone) if not g)
        assert (got[i].n_bytes, got[i].removed, got[i].kept_sha256) == (len(d), edges, hashlib.sha256(kept).hexdigest())


def test_passages_just_under_and_over_the_length(spark):
    rng = random.Random(10)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    under, over = text(399), text(401)
    rows = [(i, f"{text(500)}{i}{passage}{i}{text(500)}", None) for i, passage in enumerate([under, under, over, over, over])]
    found = repeated_text.repeated_passages(documents(spark, rows), length=400).orderBy("doc_id").collect()
    assert [r.n_removed for r in found] == [0, 0, 401, 401, 401]


def test_long_runs_of_one_character(spark):
    rows = [(1, "a" * 20_000_000, None), (2, "b" + "a" * 400 + "b", None), (3, "c" + "a" * 399 + "c", None)]
    found = repeated_text.repeated_passages(documents(spark, rows), length=400).orderBy("doc_id").collect()
    assert [r.removed for r in found] == [[[0, 20_000_000]], [[1, 401]], []]


def test_maximal_segments_by_their_definition():
    """The best segment is maximal, and so are the best ones on both sides of it."""
    def by_definition(scores, at=0):
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 1e-9:
            return []
        _, _, i, j = best
        return by_definition(scores[:i], at) + [(at + i, at + j - 1)] + by_definition(scores[j:], at + j)

    rng = random.Random(9)
    for _ in range(100):
        scores = [rng.uniform(0.1, 3) if rng.random() < 0.4 else -1.01 for _ in range(rng.randint(0, 14))]
        places = [i for i, s in enumerate(scores) if s > 0]
        got = toxicity.maximal_segments(places, [scores[i] for i in places], -1.01)
        assert [(a, b) for a, b, _ in got] == by_definition(scores)


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(10)
    clean, rude = [f"wort{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)], ["grumblefix", "GRUMBLEFEX", "snarkpot", "Éclatrude"]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(clean, k=rng.randint(5, 200))
        if i % 6 == 0:
            at = rng.randrange(len(words))
            words[at:at] = rng.sample(rude, 3)
        rows.append((i, " ".join(words), None))
        labels.append((i, int(i % 6 == 0)))
    rows += [(1000, None, None), (1001, "", None), (1002, "wortaa " * 5000, None)]
    docs = documents(spark, rows)
    learn = spark.createDataFrame([*labels[:400], (1000, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, learn)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i].score >= 0.7) == bool(t) for i, t in labels[400:])
    assert all(got[i].score < 0.7 and not got[i].passages for i in (1000, 1001, 1002))
    passage = got[402].passages[0]
    assert {w.lower() for w in rows[402][1][passage.start:passage.end].split()} <= {w.lower() for w in rude}
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 503
    nothing = toxicity.fit_toxicity(docs, learn.limit(0))
    assert toxicity.score_toxicity(docs.limit(0), nothing).count() == 0
    assert all(r.score < 0.7 for r in toxicity.score_toxicity(docs, nothing).collect())


def test_every_use_of_a_toxic_word_counts(spark):
    words, *_ = toxicity.word_tokens(pa.array(["grumblefix"]))
    model = toxicity.Model(next(words)[1], np.array([4.0]), -0.05)
    dense = "grumblefix you grumblefix old grumblefix"
    docs = documents(spark, [(1, f"{dense} {'clean ' * 400}{dense}", None), (2, "grumblefix " * 50, None), (3, "grumblefix", None)])
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert [(p.start, p.end) for p in got[1].passages] == [(0, len(dense)), (len(dense) + 2401, 2 * len(dense) + 2401)]
    assert not got[2].passages and got[2].score < got[3].score


def test_no_documents(spark, tokenizer_file):
    docs = documents(spark, [])
    assert packing.pack(packing.token_pieces(docs, tokenizer_file)).count() == 0
    assert mixing.mix_sources(docs).count() == repeated_text.repeated_passages(docs).count() == 0
