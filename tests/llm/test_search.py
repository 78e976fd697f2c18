"""Phrases, ranked search and web archives against SQL and plain Python, on rows that the tests make."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from logaudit.llm import lexical, phrases, warc
from logaudit.session import fresh_path

WORDS = "the of and new york city naïve straße x1 don't 日本 A B New".split()


def some_texts(n, seed):
    rng = random.Random(seed)
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", " ", "!", "-"]
    return ["".join(w + rng.choice(marks) for w in rng.choices(WORDS, weights=range(len(WORDS), 0, -1), k=rng.choice((1, 5, 40, 200)))) for _ in range(n)]


def sql(query, **tables):
    con = duckdb.connect()
    for name, (columns, rows) in tables.items():
        con.execute(f"CREATE TABLE {name} ({columns})")
        if rows:
            con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' * len(rows[0]))})", rows)
    return sorted(con.execute(query).fetchall())


def in_order(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("parts", [1, 5])
def test_phrases_equal_sql(spark, parts, monkeypatch):
    monkeypatch.setattr(phrases, "PART_BYTES", 20_000)  # several summaries for each slice
    monkeypatch.setattr(phrases, "SORTED", 10_000)
    texts = some_texts(700, 1)
    # Columns that the operator names too; null, empty and repeated texts; one text that holds most words.
    rows = [(t, random.Random(i).choice(["en", "de", None, "und"]), "x", 1) for i, t in enumerate(texts)]
    rows += [(None, "en", "x", 1), ("", None, None, None), rows[3], rows[3], (" ".join(["again"] * 5000), "en", "x", 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string, n long").repartition(parts)
    expected = sql(phrases.PHRASES_SQL, documents=("text VARCHAR, lang VARCHAR, phrase VARCHAR, n BIGINT", rows))
    assert len(expected) > 100
    assert in_order(phrases.mine_phrases(docs)) == expected


def test_phrases_of_nothing(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def test_longer_phrases(spark):
    docs = spark.createDataFrame([("one two three four",)] * 12 + [("two three",)] * 30, "text string").selectExpr("text", "'en' lang")
    found = {r.phrase: (r.a, r.l, r.r) for r in phrases.mine_phrases(docs, longest=4).collect()}
    assert found == {"one two three four": (12, 12, 12), "two three": (42, 42, 42)}


def test_summaries_keep_what_is_frequent():
    rng = np.random.default_rng(3)
    seen = np.concatenate([np.repeat(np.arange(50), 40), rng.integers(100, 10**6, 20_000)]).astype(np.uint32)
    rng.shuffle(seen)
    summary = phrases.Summary(len(seen) // 40 + 1)
    for some in np.array_split(seen, 37):
        summary.merge(*np.unique(some, return_counts=True))
    true = Counter(seen.tolist())
    assert len(summary.names) <= summary.capacity and summary.missed < 40
    assert set(range(50)) <= set(summary.names.tolist())
    assert all(true[n] - summary.missed <= c <= true[n] for n, c in zip(summary.names.tolist(), summary.counts.tolist()))


def test_ranking_equals_sql(spark, monkeypatch):
    monkeypatch.setattr(lexical, "GROUP_BYTES", 1000)  # several groups of queries
    texts = some_texts(300, 5)
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(300, None, 0), (301, "", 0), (302, "?!", 0), (7, texts[7], 0), (303, "york " * 50_000, 0)]
    asked = [(i, t, 0) for i, t in enumerate(some_texts(12, 6))] + [(20, "nowhere else", 0), (21, None, 0), (22, "", 0), (23, texts[9], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(3)
    queries = spark.createDataFrame(asked, "item_id long, text string, score int")
    expected = sql(lexical.RANKED_DOCUMENTS_SQL, documents=("doc_id BIGINT, text VARCHAR, rank INT", rows), benchmark=("item_id BIGINT, text VARCHAR, score INT", asked))
    assert len(expected) > 100
    assert in_order(lexical.ranked_documents(docs, queries)) == expected


def test_ranking_of_nothing(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.ranked_documents(docs, queries).count() == 0
    assert lexical.ranked_documents(docs, queries.where("false")).count() == 0


def test_ball_tree_finds_the_best_without_looking_everywhere():
    rng = np.random.default_rng(4)
    topics, n = 16, 2000
    lists = [np.unique(rng.integers(0, 30, 12)) + 30 * (i % topics) for i in range(n)]
    begins = np.concatenate(([0], np.cumsum([len(t) for t in lists])))
    terms, impacts = np.concatenate(lists), rng.integers(1, 10**6, begins[-1])
    weights = rng.integers(0, 9000, 30 * topics)
    bags = [(np.arange(30 * t, 30 * t + 30, 4), rng.integers(1, 4, 8)) for t in range(topics)]
    found = sorted(lexical.best_documents(np.arange(n), begins, terms, impacts, bags, weights, 5, leaf=8))
    expected = []
    for q, (own, times) in enumerate(bags):
        whole = np.zeros(len(weights), np.int64)
        whole[own] = weights[own] * times
        scores = np.add.reduceat(whole[terms] * impacts, begins[:-1])
        expected += [(q, int(d), int(scores[d])) for d in np.lexsort((np.arange(n), -scores))[:5]]
    assert found == sorted(expected)


PAGES = "page_id long, url string, html string, key string, digest string"


def pages():
    long, same = "<p>" + "é" * 2_000_000, "<p>" + "same " * 30
    rows = [(i, f"http://www{i % 3}.example.com/a/{i}?q=1", f"<html>{'page ' * i}", None, "x") for i in range(60)]
    rows += [(100 + i, "HTTP://News.example.org/hot", same, None, None) for i in range(40)] + [(99, None, same, "k", "d")]
    return rows + [(200, "no scheme", None, None, None), (201, "http://a.example/\r\nX: 1", "", None, None), (202, "http://a.example", long, None, None),
                   (203, "http://b.example", long, None, None), (204, "", "<p>short", None, None), (205, "http://c.example", "<p>short", None, None)]


def test_archives_give_the_pages_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_RECORDS", 7)
    rows = pages()
    folder = fresh_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    found = warc.read_archives(spark, folder)
    assert in_order(found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) == sql(
        warc.CAPTURES_SQL, pages=("page_id BIGINT, url VARCHAR, html VARCHAR, key VARCHAR, digest VARCHAR", rows))
    back = {r.page_id: r for r in found.collect()}
    for page_id, url, html, _, _ in rows:
        record = back[page_id]
        assert record.url == (url and url.replace("\r\n", "%0D%0A"))
        assert (back[record.refers_to] if record.refers_to else record).payload == (html or "").encode()

    asked = spark.createDataFrame([("http://news.example.org/hot",), (rows[5][1],), ("http://nowhere.example/",), (None,), ("http://a.example",)], "url string")
    captures = warc.find_captures(asked, folder).collect()
    assert sorted(r.page_id for r in captures) == [5, *range(100, 140), 202]


def test_archives_with_repeated_and_nameless_pages(spark):
    same = "<p>" + "same " * 30
    folder = fresh_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([(1, "http://a.example", same), (1, "http://a.example", same), (None, None, same)], "page_id long, url string, html string"), folder)
    found = warc.read_archives(spark, folder).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in found) == {(1, "response", None): 2, (None, "revisit", 1): 1}


def test_archives_of_no_pages(spark):
    folder = fresh_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0
    assert warc.find_captures(spark.createDataFrame([("http://a.example",)], "url string"), folder).count() == 0


def test_archives_are_readable_by_other_tools():
    """The layout of a record, written out by hand."""
    record = warc.record("revisit", "urn:x-page:2", "http://a.example/", "2024-01-01T00:00:00Z", "ab", b"", 150, "urn:x-page:1")
    head, answer = record.split(b"\r\n\r\n", 1)
    assert head.split(b"\r\n") == [
        b"WARC/1.1", b"WARC-Type: revisit", b"WARC-Record-ID: <urn:x-page:2>", b"WARC-Date: 2024-01-01T00:00:00Z",
        b"WARC-Target-URI: http://a.example/", b"WARC-Payload-Digest: sha256:ab", b"WARC-Profile: " + warc.REVISIT_PROFILE.encode(),
        b"WARC-Refers-To: <urn:x-page:1>", b"Content-Type: application/http;msgtype=response", b"Content-Length: 80"]
    assert answer == b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 150\r\n\r\n" + b"\r\n\r\n"
