"""Corpus operators on small made-up texts, against plain Python versions or held-out labels."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import language, licenses, mixing, near_text, packing, quality, secret_scan, token_counts, toxicity
from cardwatch.llm.word_ids import WordIds

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ID = "doc_id"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_language_of_held_out_texts(spark, odd_docs, no_docs):
    draw = random.Random(1)
    words = {"aa": ["abra", "baran", "tabra"], "bb": ["kilo", "limok", "okil"]}
    rows = [(i, " ".join(draw.choices(words[lang], k=20)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 60"), "text", "lang", "doc_id")
    found = by_id(language.predict(docs.where("doc_id >= 60"), "text", model, ID))
    assert all(found[i]["lang_pred"] == lang and found[i]["score"] > 0.9 for i, _, lang in rows[60:])
    odd = language.predict(odd_docs, "text", model, ID).collect()
    assert len(odd) == odd_docs.count()
    assert {r["lang_pred"] for r in odd if r["doc_id"] in (0, 1, 2, 9)} == {"und"}
    empty = language.train(no_docs, "text", "lang", "doc_id")
    assert {r["lang_pred"] for r in language.predict(odd_docs, "text", empty, ID).collect()} == {"und"}


def test_text_measures_equal_plain_counts(odd_docs, spark):
    extra = [(50, "a b c a b c d\nx y\nx y\n \n\n"), (51, "a a a a a"), (52, "É# é$ <|>\x0b&\r\nq")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for key, row in by_id(quality.text_measures(docs, "text", ID)).items():
        text = texts[key]
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)


def test_votes_weigh_rules_by_accuracy(odd_docs, no_docs):
    # The second rule mostly contradicts the first and third, so it ends up the least trusted.
    right = quality.fit({(1, 1, 1): 50, (-1, 1, -1): 40, (1, 0, 1): 200, (-1, 0, -1): 60}).accuracies()
    assert right[1] < min(right[0], right[2])
    judged = by_id(quality.judge(quality.votes(quality.text_measures(odd_docs, "text", ID))))
    assert judged[8]["is_good"] and not judged[9]["is_good"] and judged[0]["p_good"] == 0.5
    assert quality.judge(quality.votes(quality.text_measures(no_docs, "text", ID))).count() == 0
    named = odd_docs.withColumnsRenamed({"source": "words", "lang": "lines"})
    assert quality.text_measures(named, "text", "words", "lines").count() == odd_docs.count()


def test_a_bad_vote_counts_as_much_as_its_rule_is_trusted(spark):
    # The first rule accuses texts; the others see two signs of prose. The same votes get another verdict
    # where most accused texts lack one of those signs.
    alone, together = (-1, 1, 1), (-1, 0, 0)
    mistaken = {(0, 1, 1): 5000, alone: 30, together: 2}
    trusted = {(0, 1, 1): 5000, alone: 30, (-1, 1, 0): 300, (-1, 0, 1): 300, together: 300}
    kept = []
    for patterns in (mistaken, trusted):
        votes = spark.createDataFrame(list(patterns.items()), "votes array<int>, n int")
        judged = quality.judge(votes.selectExpr("votes", "explode(sequence(1, n)) as i")).select("votes", "is_good").distinct()
        kept.append({tuple(row["votes"]): row["is_good"] for row in judged.collect()})
    assert kept[0][alone] and not kept[1][alone] and not kept[1][together] and kept[1][0, 1, 1]


def test_toxic_severity_grows_with_telling_words(spark, odd_docs, no_docs):
    draw = random.Random(2)
    # "grumble" stands for an insult in these made-up texts.
    rows = [(i, " ".join(draw.choices("a b c d e f".split(), k=30) + ["grumble"] * (i % 5)), int(i % 5 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, severity int")
    model = toxicity.train(docs.where("doc_id < 200"), "doc_id")
    found = by_id(toxicity.score(docs, "text", model, ID))
    assert all(found[i]["is_toxic"] == bool(toxic) for i, _, toxic in rows)
    assert found[201]["severity"] < found[202]["severity"] < found[204]["severity"]
    assert not any(r["is_toxic"] for r in toxicity.score(odd_docs, "text", model, ID).collect())
    nothing = toxicity.train(no_docs.withColumn("severity", F.lit(1)), "doc_id")
    assert not any(r["is_toxic"] for r in toxicity.score(docs, "text", nothing, ID).collect())


def test_near_duplicates_equal_pairwise_comparison(spark, odd_docs, no_docs):
    draw = random.Random(3)
    base = [str(draw.randrange(10**6)) for _ in range(120)]
    rows = []
    for i in range(150):
        words = [w if draw.random() > 0.004 * (i % 12) else "changed" + str(draw.randrange(99)) for w in base]
        rows.append((100 + i, " ".join(words).upper() if i % 2 else "\n".join(words)))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = WORD.findall((row["text"] or "").lower())
        sets[row["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in range(10):
        for a, b in combinations(sorted(sets), 2):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * max(1, len(sets[a] | sets[b])):
                root = {i: min(root[a], root[b]) if r in (root[a], root[b]) else r for i, r in root.items()}
    found = {r["id"]: r for r in near_text.group_near_duplicates(docs, "doc_id", "text").collect()}
    assert len({root[100 + i] for i in range(150)}) > 1
    assert {i: found[i]["component"] for i in sets} == root
    assert {i: found[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}
    assert near_text.group_near_duplicates(no_docs, "doc_id", "text").count() == 0


def test_sketches_fill_every_coordinate_and_estimate_similarity():
    draw = np.random.default_rng(4)
    items = draw.integers(0, 2**63, 1200).astype(np.uint64)
    sketch = near_text.sketches([items[:1000], items[200:], items[:1]])
    assert abs((sketch[0] == sketch[1]).mean() - 800 / 1200) < 0.12
    assert (sketch[2] == near_text.sketches([items[:1]])[0]).all()


def test_spliced_counts_equal_one_encoding(odd_docs):
    tokenizer = token_counts.load_tokenizer(tokenizer_file("word_bpe_49k.json"))
    draw = random.Random(6)
    texts = ["".join(draw.choices("ab é'sT!9\n ́Σ<|endoftext|>", k=3000)), "x" * 2500 + " y", "it's " * 700, "ab c\t" * 500]
    for text in texts:
        whole = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_spliced(tokenizer, text, chunk=200, overlap=16) == whole
        assert token_counts.WordCounts(tokenizer).count([text]) == [whole]
    path = tokenizer_file("word_bpe_49k.json")
    counted = token_counts.count_tokens(odd_docs, "text", path, ID, F.col("text")).collect()
    for row in counted:
        assert row["n_tokens"] == len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids)
        assert row["n_bytes"] == len((row["text"] or "").encode())


def test_secrets_are_told_from_identifiers(spark, odd_docs, no_docs):
    model = secret_scan.train(secret_scan.starter_findings(spark))
    # Made-up values, none of them a real credential.
    key, commit = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    texts = [f'set token = "{key}" é and\ncommit {commit} done', "mail to first.last99@example-host12.com", None, "", key]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(secret_scan.scan(docs, "text", model, ID))
    assert [(f["value"], f["is_secret"]) for f in found[0]["findings"]] == [(key, True), (commit, False)]
    assert all(texts[0][f["start"] : f["start"] + f["length"]] == f["value"] for f in found[0]["findings"])
    assert found[0]["clean_text"] == texts[0].replace(key, secret_scan.MASK)
    assert found[1]["clean_text"] == texts[1] and found[2]["clean_text"] is None and found[2]["findings"] == []
    assert secret_scan.scan(odd_docs, "text", model, ID).count() == odd_docs.count()
    assert secret_scan.scan(no_docs, "text", model, ID).count() == 0


def test_short_passwords_are_masked(spark):
    model = secret_scan.train(secret_scan.starter_findings(spark))
    # Made-up passwords, none of them in use anywhere.
    secrets = [
        ("password: '{}'", "S3cr3t!pass"),
        ("export PASSWORD={}\n", "CorrectHorseBatteryStaple"),
        ("see postgres://app:{}@db/main", "S3cretPass"),
        ('{{"user": "bob", "password": "{}"}}', "Blue7$kettle"),
        ("MY_LONG_DATABASE_PASSWORD_2={}", "garden88!Lamp"),
    ]
    harmless = ["password: required", "The token: always keep it", "password = getpass.getpass()", "PASSWORD=${DB_PASSWORD}",
                "http://localhost:8080/a@b", 'type="password" name="login"', "Authorization: Bearer and more"]
    texts = [form.format(value) for form, value in secrets] + harmless
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(secret_scan.scan(docs, "text", model, ID))
    clean = [form.format(secret_scan.MASK) for form, _ in secrets] + harmless
    assert [found[i]["clean_text"] for i in range(len(texts))] == clean


def test_identifiers_in_forms_of_their_own_stay(spark):
    model = secret_scan.train(secret_scan.starter_findings(spark))
    # Made-up identifiers: none of them is a credential, and the forest was fitted on none of these sentences.
    commit, digest = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567", "9e107d9d372bb6826bd81d3542a419d6"
    image = "iVBORw0KGgoAAAANSUhEUgAAAAUAAAAFCAYAAACNbyblAAAAHElEQVQI12P4//8/w38GIAXDIBKE0DHxgljNBAAO9TXL0Y4OHwAAAABJRU5ErkJggg=="
    harmless = [
        f"Yesterday we merged {commit} into main", f"This reverts {commit}.", f"{digest}  backup-2024.tar.gz\nnext", f"{digest} *notes.txt",
        f'<img alt="dot" src="data:image/gif;base64,{image}">',
        "Listen at https://www.music.example/playlist?list=PLrAXtmErZgOeiKm4sgNOknGvNjby9efdf today",
    ]
    docs = spark.createDataFrame(list(enumerate(harmless)), "doc_id long, text string")
    found = by_id(secret_scan.scan(docs, "text", model, ID))
    assert [found[i]["clean_text"] for i in range(len(harmless))] == harmless


def test_mixture_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, "word " * (i % 17 + 1), source) for i, source in enumerate(["a"] * 900 + ["b"] * 60 + ["c"] * 40 + [None] * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, "text", "source", "doc_id", ID, F.col("source"))
    taken = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()}
    total = sum(r["size"] for r in taken.values())
    assert abs(sum(r["target"] for r in taken.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(r["taken"] - r["target"]) <= 1 and r["target"] <= 2 * r["size"] for r in taken.values())
    assert taken["b"]["target"] == 2 * taken["b"]["size"]
    assert mixed.where("taken > 2 * size").count() == 0
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs, "text", "source", "doc_id", ID, F.col("source")).collect())
    whole = mixing.mix(docs, "text", "source", "doc_id", F.struct("*").alias("doc")).withColumn("text", F.col("doc.text"))
    words = mixing.materialise(whole, "text").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == sum(r["taken"] for r in taken.values())
    assert mixing.mix(odd_docs, "text", "source", "doc_id", ID).count() == odd_docs.count()
    assert mixing.mix(no_docs, "text", "source", "doc_id", ID).count() == 0


def test_packed_pieces_give_back_every_document(spark, odd_docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = token_counts.load_tokenizer(path)
    blanks = ["a  b\n c \n\n d   ", "x\n ", "<|endoftext|> y\n <|endoftext|>", "  lead", "q  w", "it's  ok 's"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordIds(path).encode(pa.array(blanks))] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in blanks]
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.dropDuplicates(["doc_id"]).collect()}
    docs = odd_docs.dropDuplicates(["doc_id"]).coalesce(1)
    pieces = sorted(packing.pack(docs, "doc_id", "text", path).collect(), key=lambda r: (r["doc_id"] or -1, r["start"]))
    for key, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4"), 0
        for piece in (p for p in pieces if p["doc_id"] == key):
            part = ids[at : at + piece["length"]].tobytes()
            assert piece["start"] == at and piece["ids_crc32"] == zlib.crc32(part) and piece["doc_tokens"] == len(ids)
            at += piece["length"]
        assert at == len(ids)
    filled = Counter()
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == filled[piece["sequence_id"]]
        filled[piece["sequence_id"]] += piece["length"]
    assert sorted(filled.values())[1] == max(filled.values()) == packing.WINDOW
    assert packing.pack(no_docs, "doc_id", "text", path).count() == 0


def test_only_repeated_words_are_remembered():
    words = WordIds(tokenizer_file("byte_bpe_50k.json"))
    texts = pa.array(["one two three two", "four two"])
    first = words.encode(texts)
    assert words.words.to_pylist() == ["two"]
    assert words.encode(texts) == first


def test_least_squares_uses_up_a_solvable_histogram():
    lengths = [100, 924] * 30 + [300, 300, 424] * 20
    sequences, left = packing.plan_block(lengths)
    assert all(sum(lengths[i] for i in members) == packing.WINDOW for members in sequences)
    assert len(left) <= 0.1 * len(lengths)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Intro.\nLicensed under the Apache License,\nVersion 2.0.\nEnd", ["Apache-2.0"]),
        ("Released under the MIT License. Licensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"]),
        ("\n".join(s + "." for k, s in licenses.SENTENCES.items() if k.startswith("bsd-")), ["BSD-3-Clause"]),
        ("\n".join(licenses.SENTENCES[k] + "." for k in ("mit-condition", "mit-grant")), []),
        ("Released under the MIT License\nMore text\n\nLicensed under the Apache License,\nVersion 2.0.", ["Apache-2.0", "MIT"]),
        ("\n".join(f"{licenses.SENTENCES[f'bsd-{k}']}." for k in "grant source binary grant source binary endorse".split()),
         ["BSD-3-Clause", "BSD-2-Clause"]),
        ("This tool is not under the MIT License. It is not licensed under the Apache License, Version 2.0.", []),
        ("It is no longer released under the MIT License but under the ISC License.", ["ISC"]),
        ("The license is lost.", []),
        (None, []),
        ("", []),
    ],
)
def test_licenses_follow_sentence_order(spark, text, expected):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.find_licenses(docs, "text", ID).first()["licenses"] == expected


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
GPL = """    Foo is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, """
# The notices that the licences' publishers ask for, and everyday short forms.
NOTICES = [
    ("Apache-2.0", """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software"""),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0\n(the \"License\"); you may not"),
    ("Apache-2.0", "Distributed under the Apache-2.0 license."),
    ("Apache-2.0", "Available under the Apache License 2.0, see LICENSE"),
    ("Apache-2.0", "  Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("MIT", "This project is licensed under the MIT License - see LICENSE.md"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Distributed under the MIT license"),
    ("MIT", "You may use it under the terms of the MIT license"),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """3. Neither the name of Foo Inc. nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific
   prior written permission."""),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", GPL + "version 3."),
    ("GPL-3.0-or-later", GPL + "either version 3 of the License, or\n    (at your option) any later version."),
    ("GPL-3.0-or-later", GPL + "version 3 of the License, or\n    (at your option) any later version."),
    ("GPL-3.0-or-later", GPL + "version 3 or later."),
    ("GPL-3.0-or-later", GPL + "version 3 or any later version."),
    ("GPL-3.0-or-later", "Licensed under the GNU General Public License, version 3 or later"),
    ("GPL-3.0-or-later", "Licensed under the GNU General Public License, version 3 or any later version"),
    ("GPL-3.0-or-later", "Licensed under the GNU General Public License, version 3 or (at your option) any later version"),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0. To view a copy of this license, visit"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0"),
    ("CC0-1.0", """To the extent possible under law, the person who associated CC0 with
this work has waived all copyright and related or neighboring rights to this work."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("ISC", "Released under the ISC license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy"),
    ("GPL-2.0-only", """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation."""),
    ("GPL-2.0-or-later", """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version."""),
    ("LGPL-2.1-only", """This library is free software; you can redistribute it and/or modify it under the terms of the
GNU Lesser General Public License version 2.1 as published by the Free Software Foundation."""),
    ("LGPL-2.1-or-later", """    This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU Lesser General Public
    License as published by the Free Software Foundation; either
    version 2.1 of the License, or (at your option) any later version."""),
    ("LGPL-3.0-only", """it is free software: you can redistribute it and/or modify it under the terms of the
GNU Lesser General Public License version 3 as published by the Free Software Foundation."""),
    ("LGPL-3.0-or-later", """    it is free software: you can redistribute it and/or modify
    it under the terms of the GNU Lesser General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""),
    ("AGPL-3.0-only", """it is free software: you can redistribute it and/or modify it under the terms of the
GNU Affero General Public License version 3 as published by the Free Software Foundation."""),
    ("AGPL-3.0-or-later", """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""),
]
for _license, _title in (("GPL-2.0", "General Public License, version 2"), ("LGPL-2.1", "Lesser General Public License, version 2.1"),
                         ("LGPL-3.0", "Lesser General Public License, version 3"), ("AGPL-3.0", "Affero General Public License, version 3")):
    NOTICES += [(f"{_license}-only", f"It is licensed under the GNU {_title}."),
                (f"{_license}-or-later", f"It is licensed under the GNU {_title} or later.")]
NOTICES += [(name, f"// SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in NOTICES)]


def test_every_rule_finds_its_notice(spark):
    docs = spark.createDataFrame([(i, f"Intro\n\n{text}\nMore text") for i, (_, text) in enumerate(NOTICES)], "doc_id long, text string")
    found = by_id(licenses.find_licenses(docs, "text", ID))
    assert [found[i]["licenses"] for i in range(len(NOTICES))] == [[name] for name, _ in NOTICES]
    seen = [" ".join(row["sentence_ids"]) for row in found.values()]
    assert [rule for _, rule in licenses.RULES if not any(" ".join(rule) in ids for ids in seen)] == []
