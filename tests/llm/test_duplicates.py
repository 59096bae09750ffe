"""Exact and near duplicates against brute force, on made-up documents."""

import hashlib
import os
import random
import re
import unicodedata
from collections import Counter

import pytest

from flightdeck.llm import exact_dedup, near_duplicates
from flightdeck.llm.components import connected_components
from tests.compare import assert_same_rows, duckdb_rows


def _normal(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


def test_exact_duplicates(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    got = exact_dedup.mark_duplicates(odd_docs).collect()
    texts = {hashlib.sha256(_normal(r.text).encode()).hexdigest(): [] for r in rows}
    for r in rows:
        texts[hashlib.sha256(_normal(r.text).encode()).hexdigest()].append(r.doc_id)
    for g in got:
        ids = texts[g.text_sha256]
        keep = min((i for i in ids if i is not None), default=None)
        assert (g.keep_id, g.group_size, g.kept) == (keep, len(ids), g.doc_id == keep)
    assert len(got) == len(rows)
    left = exact_dedup.drop_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter(_normal(r.text) for r in left.collect()) == Counter({_normal(r.text) for r in rows})
    assert exact_dedup.mark_duplicates(odd_docs.limit(0)).count() == 0
    assert exact_dedup.drop_duplicates(odd_docs.limit(0)).count() == 0


def test_only_shared_lengths_are_looked_at_further(spark):
    texts = spark.createDataFrame([("a",), ("b",), ("cc",), ("ddd",), ("eee",), ("ffff",)], "content string")
    marked = exact_dedup.mark_shared_lengths(texts, texts.content, "shared").where("shared").collect()
    assert sorted(r.content for r in marked) == ["a", "b", "ddd", "eee"]


def test_exact_duplicates_equal_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    _, expected = duckdb_rows(tables, exact_dedup.EXACT_DUPLICATES_SQL, tables=("documents",))
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    assert_same_rows([tuple(r) for r in exact_dedup.mark_duplicates(docs).collect()], expected)


def _words(text):
    """Runs of letters, marks and digits by Unicode category, and each character of Japanese and Thai by itself."""
    words, last = [], None
    for character in unicodedata.normalize("NFC", (text or "").lower()):
        inside = unicodedata.category(character)[0] in "LMN"
        alone = inside and unicodedata.name(character, "").startswith(("CJK UNIFIED", "HIRAGANA LETTER", "KATAKANA LETTER", "THAI CHARACTER"))
        if alone or inside and last != "word":
            words.append("")
        if inside:
            words[-1] += character
        last = "word" if inside and not alone else None
    return words


def _grams(text, n=5):
    words = _words(text)
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def _brute_force(texts, similarity=0.8):
    grams = [_grams(t) for t in texts]
    return {(i, j) for i in range(len(texts)) for j in range(i) if grams[i] and len(grams[i] & grams[j]) >= similarity * len(grams[i] | grams[j])}


def _near_copies(choose, copies=60):
    words = [f"w{k}" for k in range(400)]
    base = choose.choices(words, k=120)
    for _ in range(copies):
        copy = list(base)
        for _ in range(choose.randint(0, 4)):
            copy[choose.randrange(120)] = choose.choice(words)
        yield " ".join(copy)
    for _ in range(copies):
        yield " ".join(choose.choices(words, k=80))


def _languages():
    """Made-up prose that differs in quotes, accents' forms or single characters only."""
    plain = [f"mot{k}" if k % 10 else f"'été{k}'" for k in range(60)]
    yield " ".join(plain)
    yield " ".join(plain).replace(" '", " \u201c").replace("'", "\u201d")
    yield unicodedata.normalize("NFD", " ".join(plain))
    for letters in ("あいうえおかきくけこ日本語文章編集作業時間東西南北春夏秋冬山川", "กขคงจฉชซญฎฏฐฑฒณดตถทธนบปผฝพฟภมยรลวศษสหฬอฮ"):
        choose = random.Random(3)
        text = "".join(choose.choices(letters, k=120))
        yield text
        yield text[:60] + "々" + text[61:]


@pytest.mark.parametrize("block", [512, 8])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)  # with 8, the large group is compared in blocks
    texts = ["", " . ", "one two", "One, two!", *_languages(), *_near_copies(random.Random(2))]
    texts = sorted(set(texts), key=texts.index)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*texts, texts[20], None])], "doc_id long, text string, node string")
    pairs = _brute_force(texts)
    links, group = Counter(k for pair in pairs for k in pair), list(range(len(texts)))
    for _ in texts:
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    assert group[4:11] == [4, 4, 4, 7, 7, 9, 9]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(got) == len(texts) + 2 and max(links.values()) > 16
    assert [got[k].class_id for k in range(len(texts))] == group
    assert [got[k].links for k in range(len(texts))] == [links[k] for k in range(len(texts))]
    assert (got[len(texts)].class_id, got[len(texts)].copies, got[len(texts) + 1].class_id) == (group[20], 2, 0)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(group))


def test_comparisons_grow_with_the_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)

    def rows(texts, outside):
        members = spark.range(texts).selectExpr("id AS node", "7L AS bucket", "10L AS bytes", f"if(id < {outside}, id, {texts}L) AS class")
        return near_duplicates.first_comparisons(members.drop("class")).count(), near_duplicates.further_comparisons(members).count()

    first, further = rows(400, 3)
    more_first, more_further = rows(4000, 3)
    assert more_first < 10.5 * first and more_further < 10.5 * further and rows(4000, 0)[1] == 0


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    got = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.class_id for r in got if r.doc_id in (3, 5)} == {3}
    assert near_duplicates.drop_near_duplicates(odd_docs).where("doc_id = 9").count() == 1
    assert near_duplicates.near_duplicates(odd_docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    choose = random.Random(4)
    choose.shuffle(edges)
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "node long, root long")).collect()))
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}
