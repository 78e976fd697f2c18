"""Url filter, article extraction, secret scan and nearest vectors."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from logaudit.llm import html_extract, nearest, secret_scan, url_filter
from logaudit.session import fresh_path

PAGES = "page_id long, url string, html string, node string, rule string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "n", "r") for r in rows], PAGES)


def test_urls_and_their_aliases(spark):
    rows = [
        (1, "http://a.com/x", '<link rel="canonical" href="https://B.net/q?a=1&amp;b=2">'),
        (2, "https://b.net/q?a=1&b=2#f", None),
        (3, "http://c.com/d/e", '<META HTTP-EQUIV="refresh" content="0; url=f">'),
        (4, "http://c.com/d/f", "<link href=/de/ rel=canonical>"),
        (5, "http://x.example.com/de/", "<link rel=canonical href='//c.com/de/'>"),
        (6, None, None), (7, "http://net", ""), (8, "no scheme", ""), (8, "no scheme", ""),
        (9, "http://d.com/", "<link rel=canonical href=http://m.example.net/en/1>"),
        (10, "http://e.com/", "<link rel=canonical href=http://d.com/>"),
        (11, "http://m.example.net/en/1", "<link rel=canonical href=http://bad.net/>"),
    ]
    got = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages(spark, rows)).orderBy("page_id").collect()]
    assert got == [
        (1, "a.com", "/x", None, "block"), (2, "b.net", "/q", "net/", "block"), (3, "c.com", "/d/e", None, "block"),
        (4, "c.com", "/d/f", None, "block"), (5, "x.example.com", "/de/", "example.com/de/", "block"), (6, "", "", None, "allow"),
        (7, "net", "", None, "allow"), (8, "", "", None, "allow"), (8, "", "", None, "allow"), (9, "d.com", "/", None, "allow"),
        (10, "e.com", "/", None, "allow"), (11, "m.example.net", "/en/1", "example.net/en/", "allow")]
    assert url_filter.judge_urls(pages(spark, [])).count() == 0


def test_aliases_of_pages_with_many_unclosed_tags(spark):
    rows = [(1, "http://a.com/", "<link " * 300_000 + "<link rel=canonical href=http://b.net/>"), (2, "http://c.com/", "<meta " * 300_000)]
    assert [(r.page_id, r.verdict) for r in url_filter.judge_urls(pages(spark, rows)).orderBy("page_id").collect()] == [(1, "block"), (2, "allow")]


PARAGRAPH = "This is paragraph {} of an article, with several sentences, and commas. It says a few things, as articles do."


def page(i, article, menu="nav", notes="<div class=ad>Buy this now</div>"):
    text = "".join(f"<p>{PARAGRAPH.format(k)}" for k in range(1 + i % 4))
    return f"<html><body><{menu}><ul><li><a href=x>Home</a><li><a href=y>News {i}</a></ul></{menu.split()[0]}>{notes}<{article}><h1>Title&nbsp;{i} &amp;\n more</h1>{text}</{article.split()[0]}><footer>&copy; us</footer></body></html>"


def test_articles(spark):
    want = lambda i: "\n\n".join([f"Title {i} & more", *(PARAGRAPH.format(k) for k in range(1 + i % 4))])
    known = pages(spark, [(i, "u", page(i, "article")) for i in range(60)])
    trees = html_extract.fit_trees(known)
    rows = [(i, "u", page(i, "article")) for i in range(60, 70)]
    rows += [(i, "u", page(i, "div class='post-content'", "div id=top-menu", "<div class='cookie-notice'>We use cookies.</div><script>'<p>'</script>")) for i in range(70, 80)]
    got = {r.page_id: r.text for r in html_extract.extract_text(pages(spark, rows), trees).collect()}
    assert got == {i: want(i) for i, _, _ in rows}
    commented = page(81, "article").replace("</article>", f"<section class=comments><p>{PARAGRAPH.format(9)}</section></article>")
    odd = [(81, "u", commented), (82, None, None), (83, "u", ""), (84, "u", "<"), (84, "u", "<"), (None, "u", "<p><b></i></p></p>")]
    got = html_extract.extract_text(pages(spark, odd), trees).collect()
    assert [r.text for r in got] == [want(81), "", "", "", "", ""]
    assert html_extract.fit_trees(pages(spark, [])) == []


def test_open_heads_and_formulas(spark):
    trees = html_extract.fit_trees(pages(spark, [(i, "u", page(i, "article")) for i in range(60)]))
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation encoding='application/x-tex'>E=m</annotation></semantics></math>"
    whole = page(61, "article").replace("It says", f"So {formula} holds. It says")
    want = "\n\n".join(["Title 61 & more", *(PARAGRAPH.format(k).replace("It says", "So E=m holds. It says") for k in range(2))])
    heads = ["", "<head><title>T</title></head>", "<head><meta charset=utf-8><title>T</title><style>p {}</style>"]
    rows = [(i, "u", whole.replace("<body>", head + body)) for i, (head, body) in enumerate((h, b) for h in heads for b in ("<body>", ""))]
    assert [r.text for r in html_extract.extract_text(pages(spark, rows), trees).collect()] == [want] * 6


def test_blocks_with_ids_made_from_titles(spark):
    trees = html_extract.fit_trees(pages(spark, [(i, "u", page(i, "article")) for i in range(60)]))
    blocks = ["<h2 id='related-work'>Related work</h2>", "<h2 id=search-and-rescue>Search and rescue</h2>",
              f"<section id=social-impact><h2>Social impact</h2><p>{PARAGRAPH.format(7)}</section>",
              f"<div class='section' id=cookie-recipes><h2>Cookie recipes</h2><p>{PARAGRAPH.format(8)}</div>", f"<p id=share-prices>{PARAGRAPH.format(9)}"]
    comments = f"<div id=comments><p>{PARAGRAPH.format(6)}</div>"
    rows = [(61, "u", page(61, "article").replace("</article>", "".join(blocks) + comments + "</article>"))]
    want = ["Title 61 & more", PARAGRAPH.format(0), PARAGRAPH.format(1), "Related work", "Search and rescue", "Social impact", PARAGRAPH.format(7),
            "Cookie recipes", PARAGRAPH.format(8), PARAGRAPH.format(9)]
    assert html_extract.extract_text(pages(spark, rows), trees).first().text.split("\n\n") == want
    marked = html_extract.Page("<article><h2 id=related-work>A</h2><div id=share-prices>B</div><div class=comments>C</div><div class=cookie-recipe>D</div></article>")
    assert marked.furniture == [False, False, False, False, True, False]


def test_secrets_are_scanned_once(spark):
    # Made-up credentials for this test.
    texts = [(1, "é token: abcdefghijkl, AKIA" + "Q7" * 8), (2, "password=short secret = \"0123456789abcdef0\""), (3, None), (4, ""), (5, "API_KEY=token=abcdefghijkl"),
             (6, "token=password: abcdefghijklmnop"), (7, "f" * 16 + "g" + "f" * 15), (1, "é token: abcdefghijkl, AKIA" + "Q7" * 8)]
    docs = spark.createDataFrame([(*t, "b", "s") for t in texts], "doc_id long, text string, blob string, spans string")
    ledger = fresh_path(spark, "ledger-test")
    got = secret_scan.scan_secrets(docs, ledger).collect()
    want = []
    for i, text in texts:
        spans = [(m.start(), n, m.end(), kind) for n, (kind, pattern, group, least) in enumerate(secret_scan.RULES)
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        want.append((i, sorted(spans)))
    assert sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in got) == sorted(want)
    assert spark.read.parquet(ledger).count() == 6
    more = docs.union(spark.createDataFrame([(9, "new text", "b", "s")], docs.schema))
    assert secret_scan.scan_secrets(more, ledger).count() == 9
    assert spark.read.parquet(ledger).count() == 7
    secret_scan.scan_secrets(more, ledger, rules_version="2")
    assert spark.read.parquet(ledger).count() == 14


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATES", 50)
    monkeypatch.setattr(nearest, "QUERIES", 3)
    monkeypatch.setattr(nearest, "PAIRS", 40)
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(200, 8)).astype(np.float32)
    vectors[100:150] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(500, None, 1), (510, [0.0] * 8, 1), (520, [float("nan")] * 8, 1), (530, [1.0, None] * 4, 1), (540, [], 1), (550, [1.0, 2.0], 1), (560, [2.0, 1.0], 1), (None, [1.0] * 8, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id int")
    got = nearest.nearest(df, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    wide = vectors.astype(np.float64)
    norm = np.sqrt((wide * wide).sum(1))
    want = []
    for q in range(0, 200, 10):
        score = (wide * wide[q]).sum(1) / (norm * norm[q])
        score[q] = -np.inf
        want += [(q, k + 1, int(i)) for k, i in enumerate(np.lexsort((np.arange(200), -score))[:5])]
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == want + [(550, 1, 560), (560, 1, 550)]
    assert nearest.nearest(df.limit(0), F.lit(True)).count() == 0
