"""Exact and near duplicates against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from logaudit.llm import exact_dedup, near_dedup

DOCS = "doc_id long, text string, name string, row string, place int"


def documents(spark, rows):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "n", "r", 0) for i, t in rows], DOCS)


def sample_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (3, 60, 60, 200, 900)]
    rows = [(i, rng.choice(base)) for i in range(30)]
    for i in range(30, 90):
        text = rng.choice(base).split(" ")
        for _ in range(rng.choice((0, 1, 1, 2, 5))):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    return rows + [(90, None), (91, ""), (92, " \n"), (93, "One"), (94, "one"), (95, "é" * 50), (None, "w1 w2"), (5, rows[5][1])]


@pytest.mark.parametrize("block", [7, 4096])
def test_exact_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(exact_dedup, "BLOCK_CHARS", block)
    rows = sample_texts()
    got = exact_dedup.exact_duplicates(documents(spark, rows)).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    want = [(i, max((x for x in groups[t or ""] if x is not None), default=None), len(groups[t or ""]),
             hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=key) == sorted(want, key=key)
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_documents_without_exact_duplicates(spark):
    docs = documents(spark, sample_texts())
    kept = exact_dedup.without_exact_duplicates(docs)
    texts = [r.text or "" for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(texts) == sorted({t or "" for _, t in sample_texts()})


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def components(sets, percent):
    found = list(range(len(sets)))

    def root(x):
        while found[x] != x:
            x = found[x]
        return x
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = root(i), root(j)
                found[max(x, y)] = min(x, y)
    return [root(i) for i in range(len(sets))]


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 1500, 400])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rows = [r for r in sample_texts() if r[0] is not None]
    got = near_dedup.near_duplicates(documents(spark, rows), shingle_words=4).collect()
    sets = [shingles(t, 4) for _, t in rows]
    first = components(sets, 80)
    want = {i: (len(s), min(rows[k][0] for k, f in enumerate(first) if f == c)) for (i, _), s, c in zip(rows, sets, first)}
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_drifting_copies_in_many_blocks(spark, monkeypatch):
    """Each text differs from the one before in a word, so the ends of the chain have little in common."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 300)
    text, rows = [f"w{i}" for i in range(60)], []
    for i in range(60):
        text[i * 7 % 60] = f"x{i}"
        rows.append((i, " ".join(text)))
    rows += [(100 + i, " ".join(text[:20] + [f"y{i}.{j}" for j in range(40)])) for i in range(20)]
    got = near_dedup.near_duplicates(documents(spark, rows), shingle_words=4).collect()
    want = components([shingles(t, 4) for _, t in rows], 80)
    assert {r.doc_id: r.component_id for r in got} == {i: rows[c][0] for (i, _), c in zip(rows, want)}


def test_near_duplicates_of_odd_ids(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "u v w x y z"), (3, "u v w x y z"), (None, "a b c d e f"), (4, None)]
    got = near_dedup.near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, None, True), (1, 1, True), (2, 1, False), (2, 1, False), (3, 1, False), (4, 4, True)]


def test_no_documents(spark):
    docs = documents(spark, [])
    assert exact_dedup.exact_duplicates(docs).count() == near_dedup.near_duplicates(docs).count() == 0


def test_linked_sets_agree_with_all_pairs():
    rng = np.random.default_rng(5)
    for percent in (50, 80, 100):
        sets = [frozenset(rng.integers(0, 40, rng.integers(1, 30)).tolist()) for _ in range(60)]
        sets += [frozenset(list(s)[1:] or [1]) for s in sets[:40]]
        got = near_dedup.linked_sets([np.array(sorted(s), np.uint64) for s in sets], percent)
        want = components(sets, percent)
        assert len(set(zip(got.tolist(), want))) == len(set(got.tolist())) == len(set(want))
