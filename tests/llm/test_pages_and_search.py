"""Main texts of pages, draws by importance and ranked search, on made-up rows and against brute force."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from flightdeck.llm import lexical_search, main_text, target_sampling
from flightdeck.llm.minimum_cut import minimum_cut
from flightdeck.llm.page_blocks import page_blocks
from tests.compare import assert_same_rows, duckdb_rows

# Made-up pages: each has the lines "Main ..." as its main text, and other text around it.
SENTENCE = "Main text goes on here, with a clause or two, and then it stops."
PAGES = {
    "marked": f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style></head><body class="has-sidebar"><header><a href="/">Site</a></header>
        <nav><ul><li><a href="/a">Menu</a><li><a href="/b">More</a></ul></nav><div class="content-with-sidebar"><article><header><h1>Main &amp; title</h1></header>
        <p>{SENTENCE}<br>{SENTENCE}<p>Main.<div class="ad">Buy this, it is good for you. Really.</div><script>if (a < b) document.write("<p>no</p>")</script>
        <section id="comments"><article><p>A reader says so, at length, with reasons.</p></article></section></article></div>
        <aside><p>Aside from that, there is this text.</p></aside><footer>&copy; Site</footer></body></html>""",
    "unmarked": f"""<body><div><a href="/">Home</a> <a href="/b">Products</a></div><div><a href="/c">Contact</a></div>
        <div><div><p>{SENTENCE}</p><p>{SENTENCE * 3}</p><p>Main</p><p>{SENTENCE * 2}</p></div></div>
        <div class="cookie-notice"><p>We use cookies, as everybody does, and we say so here.</p></div><div><a href="/d">Terms</a> <a href="/e">Privacy</a></div>""",
    "in a form": f'<form action="/"><input name=x><main><p title="a > b">{SENTENCE}</p></main><p class=footer>Other</p></form>',
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(k, page, "x") for k, page in enumerate([*PAGES.values(), PAGES["marked"], None, "", "<", "<p", "just Main text & more", "<div>" * 3000 + SENTENCE + "<p>" + SENTENCE * 3000])]
    return spark.createDataFrame(rows, "page_id long, html string, text string")


def test_main_texts(pages):
    weights = main_text.fit(pages)
    got = {r.page_id: r.main for r in pages.select("page_id", main_text.main_text(pages.html, weights).alias("main")).collect()}
    assert got[0] == got[3] == f"Main & title\n{SENTENCE} {SENTENCE}\nMain."
    assert got[1] == "\n".join([SENTENCE, SENTENCE * 3, "Main", SENTENCE * 2])
    assert got[2] == SENTENCE and got[4] == got[5] == got[7] == ""
    assert got[9].count("\n") == 1 and len(got[9]) == 3001 * len(SENTENCE) + 1
    assert main_text.fit(pages.limit(0)) == pytest.approx(2 * main_text.ASSUMED)


def test_text_beside_a_marked_article():
    beside = f'<div class="site-header"><p>{SENTENCE}</p></div><h1>Main title</h1>%s<div><p>{SENTENCE}</p></div><div class="replies"><p>{SENTENCE}</p></div>'
    article = f"<article><p>{SENTENCE}<p>Main</article>"
    assert main_text.main_blocks(beside % article, main_text.ASSUMED) == ["Main title", SENTENCE, "Main"]
    # A short teaser is no article, so prose beside it stays.
    assert main_text.main_blocks(beside % "<article><p>Teaser</article>", main_text.ASSUMED)[-1] == SENTENCE


def test_blocks_of_broken_markup():
    page = "a&amp b<b>c<p>d</i>e<li>f<li>g<!-- <p>x --><textarea><p>h</textarea>i&nbsp;j</ul><title>k"
    assert [block.text for block in page_blocks(page)] == ["a& bc", "de", "f", "gi j"]


def test_cut_is_the_cheapest():
    choose = random.Random(8)
    for _ in range(200):
        n = choose.randint(1, 8)
        leanings = [choose.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): choose.uniform(0, 2) for a in range(n) for b in range(a) if choose.random() < 0.6}

        def cost(labels):
            against = sum(abs(value) for value, label in zip(leanings, labels) if (value > 0) != label)
            return against + sum(weight for (a, b), weight in edges.items() if labels[a] != labels[b])

        assert cost(minimum_cut(leanings, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _expected_draw(docs, target):
    def features(text):
        words = _words(text)
        return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    corpus, wanted = Counter(b for d in docs for b in features(d.text)), Counter(b for t in target for b in features(t.text))
    held, sought = sum(corpus.values()), sum(wanted.values())
    rows = []
    for d in docs:
        found = features(d.text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (held + 10000) / ((corpus[b] + 1) * (sought + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if d.doc_id is None else d.doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([d.doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long_enough = [row for row, d in zip(rows, docs) if len(_words(d.text)) >= 20]
    for rank, row in enumerate(sorted(long_enough, key=lambda row: (-row[3], row[0]))[: 5 * len(long_enough) // 100], 1):
        row[4] = rank
    return [tuple(row) for row in rows]


def test_draw_equals_brute_force(spark, data_root, odd_docs):
    docs, target = (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")) for name in ("documents", "benchmark"))
    for rows in (docs, odd_docs):
        got = target_sampling.draw_like_target(rows, target).collect()
        assert_same_rows([tuple(r) for r in got], _expected_draw(rows.collect(), target.collect()))
    assert sum(r.rank is not None for r in target_sampling.draw_like_target(docs, target).collect()) > 5
    assert target_sampling.draw_like_target(docs.limit(0), target).count() == 0
    assert target_sampling.draw_like_target(odd_docs, target.limit(0)).count() == odd_docs.count()


@pytest.mark.parametrize("query_bytes", [1 << 24, 2000])
def test_search_equals_sql(spark, data_root, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)  # the smaller one needs several blocks
    monkeypatch.setattr(lexical_search, "FIRST_SCORED", 4)
    tables = os.path.join(data_root, "sf0.001")
    _, expected = duckdb_rows(tables, lexical_search.BEST_DOCUMENTS_SQL, tables=("documents", "benchmark"))
    docs, items = (spark.read.parquet(os.path.join(tables, f"{name}.parquet")) for name in ("documents", "benchmark"))
    assert_same_rows([tuple(r) for r in lexical_search.best_documents(docs.repartition(3), items).collect()], expected)


def test_search_in_odd_rows(spark, odd_docs):
    # Made-up queries: one over two rows, one with more than 64 terms, one without any.
    many = " ".join(f"w{k}" for k in range(100))
    queries = spark.createDataFrame([("a", "QUICK fox"), ("a", "Ünïcode"), ("b", many + " dog"), ("c", None), ("d", " ,"), (None, "two")], "item_id string, text string")
    got = [tuple(r)[:3] for r in lexical_search.best_documents(odd_docs, queries, k=2).orderBy("item_id", "rank").collect()]
    assert got == [(None, 1, 12), ("a", 1, 10), ("a", 2, 3), ("b", 1, 3), ("b", 2, 5)] or got[3:] == [("b", 1, 11), ("b", 2, 3)]
    assert lexical_search.best_documents(odd_docs.limit(0), queries).count() == 0
    assert lexical_search.best_documents(odd_docs, queries.limit(0)).count() == 0


def test_terms_are_compared_in_full():
    terms = ["a", "a" * 15, "a" * 16, "é", "b" * 40]
    words = [*terms, "b", "a" * 14, "a" * 17, "b" * 41]
    data, ends = np.frombuffer("".join(words).encode(), np.uint8), np.cumsum([len(word.encode()) for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    assert lexical_search.TermNumbers(terms).find(data, starts, ends).tolist() == [0, 1, 2, 3, 4, -1, -1, -1, -1]
