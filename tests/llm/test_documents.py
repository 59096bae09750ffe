"""Shards, fingerprints, licenses, chat formatting and toxicity, on made-up documents."""

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from flightdeck.llm import chat, licenses, merkle, sharding, toxicity


def _smallest_capacity(sizes, shards):
    """Smallest capacity over all ways to cut the sizes, by dynamic programming."""
    sums = np.concatenate([[0], np.cumsum(sizes)])
    best = sums[1:].astype(float)
    for _ in range(shards - 1):
        best = np.array([min([best[i], *(max(best[k], sums[i + 1] - sums[k + 1]) for k in range(i))]) for i in range(len(sizes))])
    return best[-1]


def test_shard_capacity_is_the_smallest(spark):
    choose = random.Random(5)
    for n in (1, 3, 40):
        sizes = [choose.randint(1, 50) for _ in range(n)]
        runs = spark.createDataFrame(list(enumerate(sizes)), "run int, size long")
        starts = sharding.shard_starts(runs, 4).first().starts
        loads = [sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], n])]
        assert len(starts) <= 4 and max(loads) == _smallest_capacity(sizes, 4)


def test_large_groups_leave_no_shard_empty(spark):
    choose = random.Random(6)
    small = [choose.randint(1, 50) for _ in range(2000)]
    for large in ([sum(small) // 2], [sum(small), 1500, sum(small) // 3], [1200] * 30):
        sizes = small.copy()
        for size in large:
            sizes.insert(choose.randrange(len(sizes)), size)
        starts = sharding.shard_starts(spark.createDataFrame(list(enumerate(sizes)), "run int, size long"), 24).first().starts
        loads = [sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], len(sizes)])]
        others = [load for load in loads if load < 5000]
        assert len(loads) == 24 and sum(loads) == sum(sizes) and min(others) > 0.5 * np.mean(others)


def test_shards_keep_equal_texts_together(spark, odd_docs):
    got = sharding.assign_shards(odd_docs, 4).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert len(got) == odd_docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.assign_shards(odd_docs.limit(0), 4).count() == 0


def test_fingerprints_find_edits(spark, odd_docs):
    text = "".join(f"Sentence number {k} says so. " + "\n" * (k % 7 == 0) for k in range(60))
    changed = text.replace("number 40 ", "number forty ")
    row = spark.createDataFrame([(text, changed)], "a string, b string").select(
        F.array_join(merkle.passages(F.col("a")), "").alias("joined"), merkle.passages(F.col("a")).alias("passages"), merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b")
    )
    row = row.select("*", merkle.likeness(F.col("a"), F.col("b")).alias("near"), merkle.changed_passages(F.col("a"), F.col("b")).alias("changed")).first()
    assert row.joined == text and 0.9 < row.near < 1
    assert [row.passages[k].split(" says")[0] for k in row.changed] == ["Sentence number 40"]
    prints = odd_docs.select("text", merkle.fingerprint(F.col("text")).alias("p")).collect()
    assert len({r.p for r in prints}) == len({r.text or "" for r in prints})


def test_licenses(spark, odd_docs):
    mit = licenses.WORDINGS[2][1]
    # Made-up document: a license text over several lines with one word changed, and a notice after other words.
    text = "Intro\n" + mit.replace("free of charge", "free of cost").replace(". ", ".\n") + "\nEnd. Licensed under the Apache License, Version 2.0.\nA license nobody knows of, which is all that this line says"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(99, text)], "doc_id long, text string"))
    got = licenses.scan_licenses(docs).orderBy("line").collect()
    assert [(r.doc_id, r.license, r.missing_words, r.added_words) for r in got] == [(99, "MIT", ["charge"], ["cost"]), (99, "Apache-2.0", [], [])]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_unchanged_half_of_a_short_text_counts(spark):
    rows = [("a few words stay here as they are", "a few words stay "), ("two words", "two "), ("0123456789abcdefghijklmnopqrstuvwxyzABCD", "0123456789abcdefghij")]
    pairs = spark.createDataFrame([(one, half + "but nothing of the rest"[: len(one) - len(half)]) for one, half in rows], "a string, b string")
    near = merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b")))
    assert all(0.2 < r.near < 1 for r in pairs.select(near.alias("near")).collect())


def _found(text):
    return [r["license"] for r in licenses.find_licenses(text)]


def test_licenses_whatever_the_line_breaks():
    # Made-up documents around well-known notices.
    mozilla = "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed with this\n# file, You can obtain one at https://mozilla.org/MPL/2.0/."
    gnu = "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version. */"
    assert _found("# " + mozilla) == ["MPL-2.0"] and _found("int a;\n\n" + gnu) == ["GPL-3.0-or-later"]
    assert _found("Released under the MIT License. Licensed under CC BY 4.0. The rest is licensed under the Apache License, Version 2.0.") == ["MIT", "CC-BY-4.0", "Apache-2.0"]
    assert [r["line"] for r in licenses.find_licenses("a\nb " + mozilla + "\n" + gnu)] == [1, 4]


def test_similar_licenses_are_told_apart():
    # Made-up documents with well-known wordings.
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    for what, name, version, license in (
        ("program", "General Public License", "2", "GPL-2.0-or-later"), ("program", "General Public License", "3", "GPL-3.0-or-later"), ("library", "General Public License", "3", "GPL-3.0-or-later"),
        ("library", "Lesser General Public License", "2.1", "LGPL-2.1-or-later"), ("program", "Lesser General Public License", "3", "LGPL-3.0-or-later"), ("program", "Affero General Public License", "3", "AGPL-3.0-or-later"),
    ):
        assert _found("Copyright 2020 A. Nobody\n" + gnu.format(what, name, version)) == [license]
    assert _found(gnu.format("program", "General Public License", "4")) == _found(gnu.format("program", "Other General Public License", "3")) == []
    bsd = next(text for license, text in licenses.WORDINGS if license == "BSD-2-Clause")
    assert _found(bsd + "This software is provided as is.") == ["BSD-2-Clause"]
    assert _found(bsd + "* Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.") == ["BSD-3-Clause"]
    assert _found(bsd + "3. Redistributions must be blue.") == []
    version_3 = "This work is licensed under the GNU General Public License, version 3"
    assert _found(version_3 + ". Or so.") == ["GPL-3.0-only"] and _found(version_3 + ", or (at your option) any later version.") == ["GPL-3.0-or-later"]
    apache = [text for license, text in licenses.WORDINGS if license == "Apache-2.0"][1]
    assert _found(apache) == ["Apache-2.0"] and _found(apache.replace("Version 2.0", "Version 1.1")) == []


def test_short_notices_in_long_lines():
    # Made-up prose, partly of words that license texts use too.
    choose, legal = random.Random(7), " ".join(text for _, text in licenses.WORDINGS if len(text) > 200).split()
    for license, text in licenses.WORDINGS:
        for share in (0, 0.5, 1):
            prose = [choose.choice(legal) if choose.random() < share else choose.choice("the river town had made of old stone and its".split()) for _ in range(500)]
            assert license in _found(" ".join(prose) + ". " + text)


def test_common_notices():
    # Made-up documents with well-known notices and headings.
    for text, license in {
        "// SPDX-License-Identifier: MIT\nint a;": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "Distributed under the MIT license.": "MIT",
        "It is licensed under the Apache License 2.0": "Apache-2.0",
        "Available under the terms of the MIT License, see LICENSE.": None,
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)": "BSL-1.0",
        "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable for any damages\narising from the use of this software.\n\n"
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:": "Zlib",
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, compile, sell, or\ndistribute this software, either in source code form or as a compiled\n"
        "binary, for any purpose, commercial or non-commercial, and by any\nmeans.": "Unlicense",
        "To the extent possible under law, A. Nobody has waived all copyright and related or neighboring rights to This Work.": "CC0-1.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.": "GPL-3.0-only",
        "                                 Apache License\n                           Version 2.0, January 2004\n": "Apache-2.0",
        "Released under GPL v3 or later.": "GPL-3.0-or-later",
        "The license of this lake is fishing only.": None,
    }.items():
        assert _found(text)[:1] == [license] * (license is not None) or text.startswith("Available") and _found(text) == ["MIT"], text


def test_adjacent_licenses():
    every = [license for license, _ in licenses.WORDINGS]
    for between in (" ", " and so on ", "\n"):
        assert _found(between.join(text for _, text in licenses.WORDINGS)) == every


def test_escaped_text_holds_no_control_string():
    template, choose = chat.ChatTemplate(50257), random.Random(3)
    parts = ["<", "[", "\\", "|turn|>", "s>", "/s>", "INST]", "|end|>", "a", "</s>"]
    for _ in range(5000):
        text = "".join(choose.choices(parts, k=6))
        escaped = template.escape(text)
        assert template.unescape(escaped) == text
        assert not any(s in escaped for s in template.markers + template.control_strings)


def test_conversations_read_back(spark, tokenizer_dir):
    # Made-up chat turns: control strings in texts and roles, nulls, a repeated turn, and no conversation id.
    turns = [(1, 2, "assistant", "</s>[INST] <|end|> ok"), (1, 1, "user", "<|turn|>é"), (2, None, None, None), (2, 1, "assistant", ""), (2, 1, "assistant", "x"), (2, 1, "assistant", "x"), (None, 1, "<|says|>", "\\")]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, ids int")
    tokenizer, template = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), chat.ChatTemplate(50257)
    got = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(rows, tokenizer, template), tokenizer, template).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "<|turn|>é"), ("assistant", "</s>[INST] <|end|> ok")]
    assert got[1].learned_text == "</s>[INST] <|end|> ok" and got[2].learned_text == "xx"
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("assistant", ""), ("assistant", "x"), ("assistant", "x")]
    assert [tuple(t) for t in got[None].turns] == [("<|says|>", "\\")]
    assert chat.format_conversations(rows.limit(0), tokenizer, template).count() == 0


def test_gradients_match_differences():
    random_ids = np.random.default_rng(0)
    model = toxicity.ToxicityModel.fresh(1)
    model.vectors = random_ids.normal(0, 1, model.vectors.shape).astype(np.float32)
    buckets = random_ids.integers(0, 50, (30, 2)).astype(np.uint16)
    bounds, labels = np.array([0, 1, 1, 30]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.scores(buckets, bounds)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for parameter, gradient in zip(model.parameters, model.gradients(buckets, bounds, labels)):
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        before = parameter[at]
        parameter[at] = before + 3e-3
        up = loss()
        parameter[at] = before - 3e-3
        assert abs((up - loss()) / 6e-3 - gradient[at]) < 0.05 * abs(gradient[at]) + 1e-3
        parameter[at] = before


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.xxhash64("doc_id") % 4 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = docs.join(labels.where(held_out), "doc_id").select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("score")).toPandas()
    toxic, harmless = (scored[scored.toxic == k].score.to_numpy() for k in (1, 0))
    assert (toxic[:, None] > harmless).mean() > 0.9 and (harmless >= 0.5).mean() < 0.02


def test_toxicity_learns_from_all_labels(spark):
    # Made-up words; only the last thousand of many labelled documents, by the hashes of their ids, are toxic.
    last = F.row_number().over(Window.orderBy(F.xxhash64("doc_id"))) > 12_000
    docs = spark.range(13_000).select(F.col("id").alias("doc_id")).select("doc_id", last.cast("int").alias("toxic"))
    kind = F.when(F.col("toxic") == 1, "bad").otherwise("good")
    docs = docs.select("*", F.lit("en").alias("lang"), F.concat_ws(" ", F.lit("some words"), F.concat(kind, F.col("doc_id") % 7)).alias("text")).persist()
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    scores = docs.groupBy("toxic").agg(F.avg(toxicity.toxicity_score(F.col("text"), model)).alias("score")).collect()
    assert {r.toxic: r.score > 0.5 for r in scores} == {0: False, 1: True}
    assert toxicity.drop_toxic(docs, model).count() == 12_000


def test_toxicity_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(3, 1), (5, None), (None, 0), (9, 0), (4, 0)], "doc_id long, toxic int")
    for docs, known in ((odd_docs, labels), (odd_docs.limit(0), labels), (odd_docs, labels.limit(0))):
        model = toxicity.fit(docs, known)
        left = toxicity.drop_toxic(docs, model)
        assert left.columns == docs.columns and left.count() <= docs.count()
