"""Token ids equal the libraries' own, and files, sequences and bytes give every id back."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightdeck.llm import curve_packing, piece_bpe, token_files
from flightdeck.llm.tokens import tokenizer_table

PIECES = [" ", "  ", "\n", "a", "the", "'s", ".", ",", "é", "1", "²", "<|endoftext|>", "\t", "\x1c", "\xa0", "日本", "😀", "\r\n", "\x85", "×", "ß", "à", "\x00"]


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(1)
    return ["".join(choose.choices(PIECES, k=choose.randint(0, 9))) for _ in range(20000)] + [None, *_alternating_words()] * 2


@pytest.fixture(scope="module")
def library_ids(tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _alternating_words():
    """Made-up words of the letters a and b that many sums of letter values can't tell apart, and runs of one letter."""
    word = "a"
    while len(word) < 1024:
        word += word.translate({97: 98, 98: 97})
    turned = word.translate({97: 98, 98: 97})
    return [word, turned, f"{word} {turned}", *("a" * n for n in range(1, 40)), "\x00", "\x00\x00", "a\x00", "a" * 8 + "\x00", "x" * 100_000, *("b" * n + "é" for n in range(1, 20))]


def _encoded(table, texts):
    return [ids[a:b].tolist() for _, ids, bounds in table.encode(pa.array(texts)) for a, b in zip(bounds, bounds[1:])]


def test_word_table_equals_tokenizers(tokenizer_dir, texts, library_ids):
    table = tokenizer_table(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    assert _encoded(table, texts) == [library_ids(t) for t in texts]


def test_piece_model_equals_tiktoken(tokenizer_dir, texts):
    import tiktoken

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(piece_bpe.read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=piece_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert _encoded(piece_bpe.rank_table(path), texts) == [library.encode_ordinary(t or "") for t in texts]


def test_rank_file_round_trip(spark, odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    decoded = odd_docs.select("text", piece_bpe.encode_text(F.col("text"), path).alias("ids")).select("text", piece_bpe.decode_ids(F.col("ids"), path).alias("back"))
    assert all(bytes(r.back) == (r.text or "").encode() for r in decoded.collect())


@pytest.mark.parametrize("high", [1, 2, 300, 50_000, 2**32 - 1])
def test_packed_ids_round_trip(high):
    random_ids = np.random.default_rng(high)
    for n in (1, 127, 128, 129, 5000):
        ids = np.where(random_ids.random(n) < 0.05, high, random_ids.integers(0, min(high, 1000), n)).astype("<u4")
        assert (token_files.unpack_ids(token_files.pack_ids(ids), n) == ids).all()


def test_token_pages(spark, odd_docs, tokenizer_dir, scratch, library_ids):
    path = os.path.join(scratch, "pages")
    token_files.write_token_pages(odd_docs, path, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), end_id=0)
    got = sorted(token_files.read_token_pages(spark, path).collect(), key=lambda r: r.start)
    rows = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    start = 0
    for row, page in zip(rows, got, strict=True):
        ids = library_ids(row.text) + [0]
        assert (page.doc_id, page.start, np.frombuffer(page.ids, "<u4").tolist()) == (row.doc_id, start, ids)
        start += len(ids)
    empty = os.path.join(scratch, "none")
    token_files.write_token_pages(odd_docs.limit(0), empty, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), end_id=0)
    assert token_files.read_token_pages(spark, empty).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = curve_packing.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_hold_every_token_once(spark, odd_docs, tokenizer_dir, library_ids):
    tokenizer = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    pieces = curve_packing.pack_documents(odd_docs, tokenizer, end_id=1, length=64).collect()
    expected = sum(len(library_ids(r.text)) + 1 for r in odd_docs.collect())
    assert sum(p.length for p in pieces) == expected
    sequences, long_text = defaultdict(list), b""
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sum(sequences[p.sequence_id]) and len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append(p.length)
    for p in sorted((p for p in pieces if p.doc_id == 11), key=lambda p: p.start):
        assert p.start == len(long_text) // 4
        long_text += p.ids
    text = odd_docs.where("doc_id = 11").first().text
    assert zlib.crc32(long_text) == zlib.crc32(np.array([*library_ids(text), 1], "<u4").tobytes())
    assert all(sum(s) == 64 or sum(s).bit_count() == 1 for s in sequences.values())
    assert curve_packing.pack_documents(odd_docs.limit(0), tokenizer, end_id=1).count() == 0
