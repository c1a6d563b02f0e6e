"""Words, token counts, licences, quality, benchmark items and source mixes."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from made_up import made_up_words, odd_documents
from scorekit.llm import decontamination, licences, mixing, quality
from scorekit.llm.token_counts import count_tokens, load_tokenizer
from scorekit.llm.words import shingles, slices, split_words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")


def test_words_are_split_and_hashed_alike_everywhere():
    texts = ["Hello  World\n a", "", None, "x", "  ", "HELLO world a"]
    words = split_words(pa.array(texts))
    cut = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    assert cut == [w for t in texts for w in (t or "").split()]
    assert words.first.tolist() == [0, 3, 3, 3, 4, 4, 7]
    assert words.hashes[:3].tolist() == words.hashes[4:].tolist() and len(set(words.hashes.tolist())) == 4
    assert split_words(pa.array(["A"]), fold_case=False).hashes != split_words(pa.array(["a"]), fold_case=False).hashes
    parts = list(slices(pa.RecordBatch.from_arrays([pa.array(["ab"] * 10)], ["text"]), limit=5))
    assert sum(p.num_rows for p in parts) == 10 and len(parts) > 1


def test_short_texts_have_one_shingle():
    hashes, at = shingles(split_words(pa.array(["a b", "", "a b c d e f", "A B", "b a"])), 5)
    assert np.diff(at).tolist() == [1, 0, 2, 1, 1]
    assert hashes[0] == hashes[3] != hashes[4]


@needs_tokenizer
@pytest.mark.parametrize("frequent", [0, 5, 1 << 19])
def test_token_counts_equal_the_tokenizer(spark, odd_documents, frequent):
    extra = [(10, "It's <|endoftext|> 123 x<|endoftext|>Y %%% <|ENDOFTEXT|>"), (11, "don't DON'T é   wide　space")]
    docs = odd_documents.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    with open(TOKENIZER, encoding="utf-8") as file:
        tokenizer = load_tokenizer(file.read())
    want = sorted((d or -1, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t in docs.collect())
    got = count_tokens(docs, TOKENIZER, frequent_words=frequent).collect()
    assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in got) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in got)


def test_licences(spark, odd_documents):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n"
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation\n"
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to\n"
           "permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\n"
           "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.")
    texts = {1: "words.\nReleased under the MIT License.", 2: mit, 3: "no licence here, under a tree", 4: "a | b |\nLicensed under CC BY-NC 4.0.",
             5: "Licensed under the Apache License, Version 2.0 (the \"License\");", 6: "This work is licensed under the GNU General Public License, version 3."}
    got = {r["doc_id"]: r["licences"] for r in licences.scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got[5] == ["Apache-2.0"]
    assert got[1] == ["MIT"] and got[2] == ["MIT"] and got[3] == [] and got[4] == ["CC-BY-NC-4.0"] and got[6] == ["GPL-3.0"]
    assert all(r["licences"] == [] for r in licences.scan_licences(odd_documents).collect())
    assert licences.match_rules(["bsd-grant", "bsd-source", "bsd-binary", "mit-notice"]) == (["BSD-2-Clause"], ["mit-notice"])


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", ";; "])
@pytest.mark.parametrize(("header", "licence"), [
    (APACHE, "Apache-2.0"), (GPL_2, "GPL-2.0-or-later"), (GPL_3, "GPL-3.0-or-later"), (MIT, "MIT"),
    (GPL_2.replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1").replace("program", "library"), "LGPL-2.1-or-later")])
def test_full_headers_in_comments(mark, header, licence):
    for between in ("\n\n", "\n"):
        text = "\n".join((mark + line).rstrip() for line in f"Copyright (c) 2020 A. Writer{between}{header}".split("\n"))
        assert licences.match_rules(licences.licence_sentences(text)) == ([licence], [])


def test_spdx_lines():
    text = "/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR MIT) */\nint x;\n# SPDX-License-Identifier: Zlib"
    assert licences.match_rules(licences.licence_sentences(text)) == (["GPL-2.0-or-later", "MIT", "Zlib"], [])
    assert licences.licence_sentences("Write SPDX-License-Identifier: and then a name of the list") == []


def test_every_known_sentence_has_a_trigger():
    assert all(licences.TRIGGERS.search(s) and licences.normalise(s) == s for s in licences.LICENCE_SENTENCES)


def test_quality_scores_on_held_out_rows(spark, odd_documents):
    rng = random.Random(4)
    rows = []
    for k in range(400):
        words = made_up_words(rng.randint(20, 60), k)
        rows.append((k, " ".join(words) if k % 3 else " | ".join(w.upper() + "!!" for w in words), int(k % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = quality.score_quality(docs.select("doc_id", "text"), docs.where("doc_id < 250").select("doc_id", "quality"))
    held_out = scores.join(docs.select("doc_id", "quality"), "doc_id").where("doc_id >= 250").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in held_out]) > 0.97
    none = quality.score_quality(odd_documents, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert [r["score"] for r in none] == [0.5] * odd_documents.count()


def test_benchmark_items_are_found_wherever_they_stand(spark, odd_documents):
    items = [(k, " ".join(made_up_words(n, 100 + k))) for k, n in enumerate((6, 9, 15, 22, 40, 57, 90))] + [(90, None), (91, ""), (92, "too short")]
    docs, want = [], set()
    for k, text in items[:7]:
        for shift in range(12):
            before, after = made_up_words(shift, 7 * shift), made_up_words(5, shift)
            docs.append((len(docs), " ".join([*before, text.upper() if shift % 2 else text, *after])))
            want.add((docs[-1][0], k))
    docs += [(1000 + k, " ".join(made_up_words(80, 5000 + k))) for k in range(30)]
    items = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want
    assert all(r["first_word"] == r["doc_id"] % 12 and r["similarity"] == 1.0 for r in found)
    assert decontamination.find_benchmark_items(odd_documents, items).count() == 0
    assert decontamination.find_benchmark_items(odd_documents, items.where("false")).count() == 0


def test_near_copies_with_changes_side_by_side_are_found():
    rng = random.Random(8)
    items = [made_up_words(n, 300 + k) for k, n in enumerate([100, 140, 200, 290] * 10)]
    copies = []
    for k, item in enumerate(items):
        for _ in range(15):
            n = rng.randint(len(item) // 20, len(item) // 14)
            at = rng.randint(0, len(item) - n)
            changed = item[:at] + [f"new{rng.random()}"[:len(word)] + "x" for word in item[at:at + n]] + item[at + n:]
            copies.append((k, made_up_words(rng.randint(0, 40), len(copies)), changed))
    index = decontamination.index_items(list(range(len(items))), pa.array([" ".join(item) for item in items]))
    words = split_words(pa.array([" ".join([*before, *changed]) for _, before, changed in copies]))
    found = {(text, item) for text, item, *_ in decontamination.find_items(words, index, 0.8)}
    want = set()
    for text, (k, before, changed) in enumerate(copies):
        sets = [{tuple(w[i:i + 5]): sum(min(8, len(x)) for x in w[i:i + 5]) for i in range(len(w) - 4)} for w in (items[k], changed)]
        shared = sum(n for shingle, n in sets[0].items() if shingle in sets[1])
        if shared >= 0.8 * (sum(sets[0].values()) + sum(sets[1].values()) - shared):
            want.add((text, k))
    assert len(want) > 200 and want <= found


def test_index_finds_every_fingerprint_within_the_radius():
    rng = np.random.default_rng(1)
    index = decontamination.index_items([0, 1], pa.array([" ".join(made_up_words(40, 1)), " ".join(made_up_words(41, 2))])).windows[0]
    for wanted in range(len(index.prints)):
        for _ in range(50):
            flips = rng.choice(64, decontamination.RADIUS, replace=False)
            near = index.prints[wanted] ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64))
            assert wanted in index.near(np.array([near]))[1]


def test_mix_reads_every_document_and_keeps_weights(spark, odd_documents):
    rows = [(k, " ".join(["w"] * (5 + k % 7)), "big" if k % 10 else f"small{k % 30}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {r["source"]: r for r in mixing.source_weights(
        docs.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("tokens")), 0.8, 10.0).collect()}
    shares = np.array([r["weight"] for r in weights.values()])
    assert abs(shares.sum() - 1) < 1e-9 and abs(-(shares * np.log(shares)).sum() - 0.8 * np.log(len(shares))) < 1e-3
    mix = mixing.mix_sources(docs, entropy_share=0.8, max_repeats=10.0, block_tokens=2000).toPandas()
    assert set(mix.doc_id) == set(range(3000)) and not mix.duplicated(["doc_id", "pass"]).any()
    assert not mix.duplicated(["block", "position"]).any()
    for source, row in weights.items():
        share = mix[mix.source == source].groupby("block").n_tokens.sum() / mix.groupby("block").n_tokens.sum()
        assert abs(share.mean() - row["weight"]) < 0.03
    odd = mixing.mix_sources(odd_documents).toPandas()
    assert (odd["pass"] == 1).sum() == odd_documents.count()
    assert mixing.mix_sources(docs.where("false")).count() == 0
