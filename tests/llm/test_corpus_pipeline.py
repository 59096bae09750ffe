"""What the corpus pipeline keeps and drops, on made-up documents."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    choose = random.Random(9)
    plain, bad = [f"calm{k}" for k in range(300)], [f"vile{k}" for k in range(30)]
    texts, toxic = {}, {}
    for i in range(1200):
        toxic[i] = i % 3 == 0
        texts[i] = " ".join(choose.choice(bad) if toxic[i] and choose.random() < 0.5 else choose.choice(plain) for _ in range(60))
    texts[2000] = texts[1].replace(" ", "\n", 3)  # equal but for white space
    texts[2001] = texts[2] + " more"  # nearly equal
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(t)) for i, t in toxic.items()], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, texts, toxic


def test_pipeline_keeps_one_of_each_clean_text(spark, tables, tokenizer_dir):
    from tokenizers import Tokenizer

    folder, texts, toxic = tables
    pieces = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    kept = {p.doc_id for p in pieces}
    clean = {i for i, t in toxic.items() if not t}
    assert not kept & {2000, 2001} and len(kept & clean) > 0.97 * len(clean) and len(kept - clean) < 0.1 * (len(toxic) - len(clean))
    tokenizer, ids = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")), {}
    for p in pieces:
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert all(ids[i] == tokenizer.encode(texts[i], add_special_tokens=False).ids + [1] for i in kept)
