"""The corpus operators against plain Python on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postline.llm import byte_pairs, language, licenses, neighbours, ngram_join, positions, repeats, resampling
from postline.llm import token_files, url_reputation, worker
from postline.llm.text import ALPHANUMERIC, blocks, words

SCHEMA = "doc_id long, text string, id string, n int"  # the last two clash with names used inside


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Texts with shared passages, copies, repeats, nulls, blanks and a repeated row."""
    random.seed(7)
    words = ["Über", "the", "cat", "sat", "don't", "on", "9 mats", "und", "so", "weiter,", "中文", "it's"]
    passages = [" ".join(random.choice(words) for _ in range(40)) for _ in range(5)]
    rows = []
    for i in range(50):
        parts = [random.choice(passages) for _ in range(random.randint(0, 3))]
        parts += [" ".join(random.choice(words) for _ in range(random.randint(0, 12)))]
        rows.append((i, "\n".join(parts)))
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "one"), (64, "a" * 3000), (65, "ab " * 400), (66, "...")]
    rows += [(70, passages[0] + " " + passages[1]), (71, passages[0] + " " + passages[1] + " end"), (0, rows[0][1])]
    return rows


def lowered(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_components_match_all_pairs(spark, texts):
    sets = []
    for _, text in texts:
        w = lowered(text, r"[^\x20\x09-\x0D]+")
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    lowest = {}
    for g, (i, _) in zip(group, texts, strict=True):
        lowest[g] = min(i, lowest.get(g, i))
    expected = sorted((i, len(s), lowest[g]) for (i, _), s, g in zip(texts, sets, group, strict=True))
    found = ngram_join.ngram_components(frame(spark, texts)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == expected
    assert len(set(lowest.values())) < len(texts) - 3


def test_long_sets_of_unlike_part_counts_are_linked(spark):
    """Sizes on both sides of a power of two: a text, its shorter part, an overlap just too small, and strangers."""
    words = [f"w{k}" for k in range(4200)]
    texts = [words[:2100], words[:2040], words[420:2520], words[2100:], words[2150:]]
    found = ngram_join.ngram_components(frame(spark, [(k, " ".join(t)) for k, t in enumerate(texts)]), size=1, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3}
    found = ngram_join.ngram_components(frame(spark, [(0, " ".join(words)), (1, " ".join(words[:1000]))]), size=1, percent=20)
    assert {r["component_id"] for r in found.collect()} == {0}


@pytest.mark.parametrize("length", [60, 100])
def test_repeats_match_every_string(spark, texts, length):
    places = {}
    for row, (i, text) in enumerate(texts):
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            places.setdefault(data[p : p + length], []).append((i, row, p))
    expected = []
    for row, (i, text) in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if any(j < i or (r == row and q < p) for j, r, q in places[data[p : p + length]]):
                gone[p : p + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    found = repeats.remove_repeats(frame(spark, texts), length=length).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == sorted(expected)
    whole = repeats.remove_repeats(frame(spark, texts), length=length, carry=("n",), whole_characters=True)
    assert all(bytes(r.kept).decode() is not None and r.n == 1 for r in whole.collect())


def test_strings_that_differ_in_a_zero_byte_are_no_repeats(spark):
    """Pairs of texts with the bytes 0 and 1 at one place, beside a true repeat that holds both."""
    letters = np.random.default_rng(8).integers(97, 123, (12, 150), np.uint8)
    rows = []
    for k, text in enumerate(letters):
        for byte in (0, 1):
            text[10 * k + 5] = byte
            rows.append((2 * k + byte, text.tobytes().decode()))
    rows += [(100, "\0\1" * 60), (101, "x" + "\0\1" * 60 + "y")]
    found = {r.doc_id: r.n_removed for r in repeats.remove_repeats(frame(spark, rows), length=100).collect()}
    for i, text in rows:
        strings = [text[p : p + 100] for p in range(len(text) - 99)]
        earlier = {t[p : p + 100] for j, t in rows if j < i for p in range(len(t) - 99)}
        gone = set()
        for p, string in enumerate(strings):
            if string in earlier or string in strings[:p]:
                gone.update(range(p, p + 100))
        assert found[i] == len(gone)
    assert found[101] == 120 and found[3] < 150


def test_repeats_in_a_text_of_many_megabytes(spark):
    letters = np.random.default_rng(3).integers(97, 123, 17 << 20, np.uint8).tobytes().decode()
    passage, cut = letters[:300].upper(), repeats.BLOCK_BYTES - 150  # the first copy lies across two pieces
    long = letters[:cut] + "(" + passage + ")" + letters[cut:] + passage
    rows = repeats.remove_repeats(frame(spark, [(1, passage), (2, long)])).collect()
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept).decode() == letters[:cut] + "()" + letters[cut:]) for r in rows}
    assert found == {1: (0, 0, False), 2: (600, 2, True)}


def test_bpe_matches_the_library_and_decodes(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    import base64

    path = vocabulary("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    random.seed(2)
    odd = ["".join(random.choice("'stmdrevl  \n　é1x") for _ in range(k % 40)) for k in range(400)]
    rows = texts + [(100 + k, t) for k, t in enumerate(odd)]
    found = byte_pairs.decode(byte_pairs.encode(frame(spark, rows), path), path).collect()
    expected = sorted((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)
    assert sorted((r.doc_id, r.token_ids, bytes(r.decoded)) for r in found) == expected


def test_token_files_round_trip(spark, texts, scratch):
    tokenizers = pytest.importorskip("tokenizers")
    path = vocabulary("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    token_files.write_tokens(frame(spark, texts), scratch, path)
    found = token_files.read_tokens(spark, scratch).orderBy("start").collect()
    expected = sorted((i, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in texts)
    assert sorted((r.doc_id, r.token_ids) for r in found) == expected
    assert [r.doc_id for r in found] == sorted(i for i, _ in texts)
    assert [r.start for r in found] == [0, *np.cumsum([len(r.token_ids) for r in found])[:-1]]


@pytest.mark.parametrize("at_a_time", [10, 10**6])
def test_benchmark_passages_match_every_window(spark, texts, at_a_time, monkeypatch):
    monkeypatch.setattr(positions, "WORDS_AT_A_TIME", at_a_time)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [(1, texts[70 - 13][1]), (2, "one"), (3, None), (4, "..."), (5, "nothing like it"), (6, "the cat"), (None, "cat")]
    items.append((7, next(t for _, t in texts if t and len(t) > 300)[50:200]))
    expected = []
    for i, text in texts:
        w, hit, seen = lowered(text, pattern), set(), set()
        for item, item_text in items:
            b = lowered(item_text, pattern)
            size = min(10, len(b))
            wanted = {tuple(b[k : k + size]) for k in range(len(b) - size + 1)} if b and item else set()
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in wanted:
                    hit.update(range(k, k + size))
                    seen.add(item)
        expected.append((i, len(w), len(hit), sorted(seen)))
    found = positions.contamination(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_proximity_allows_words_in_between(spark):
    docs = frame(spark, [(1, "red green blue"), (2, "red very green blue"), (3, "blue x y z green"), (4, "red green")])
    items = spark.createDataFrame([(9, "red green blue")], "item_id long, text string")
    hits = {s: {r.doc_id for r in positions.contamination(docs, items, slop=s).collect() if r.n_hit} for s in (0, 1)}
    assert hits == {0: {1}, 1: {1, 2}}


def test_nearest_finds_nine_tenths(spark):
    random_ = np.random.default_rng(1)
    made = random_.normal(size=(3000, 16)) * random_.uniform(0.5, 2, size=(3000, 1))
    rows = [(i, v) for i, v in enumerate(made.tolist())]
    odd = [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] * 16), (4060, [None] * 16), (4080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    scores = made[::20] @ made.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    best = {(q * 20, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :10]) for v in row}
    assert len(found) == 1500
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)
    assert all(abs(r.score - made[r.query_id] @ made[r.vec_id]) < 1e-9 for r in found)


def test_languages_are_told_apart(spark):
    random.seed(3)
    parts = {"a": ["the", "ing", "tion"], "b": ["sch", "keit", "ung"]}
    rows = [(k, " ".join("".join(random.choices(parts[x], k=2)) for _ in range(20)), x) for k in range(80) for x in "ab"]
    table = spark.createDataFrame([*rows, (900, None, "a"), (901, "12 ..", None)], "doc_id long, text string, lang string")
    model = language.learn(table.where("doc_id < 60"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    found = language.identify(table, model).where("doc_id >= 60").collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") for r in found)
    nothing = language.learn(table.where("false"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    assert {r.lang_pred for r in language.identify(table, nothing).collect()} == {"und"}


def test_segmentations_sum_to_the_chance_of_a_word():
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"bc", b"abc"]
    chances = np.random.default_rng(0).uniform(0.01, 0.1, size=(len(pieces), 1))
    scorer = language.Scorer(language.Languages(["x"], np.log(chances), pieces))

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(
            chances[k, 0] * total(word[len(p) :]) for k, p in enumerate(pieces) if word.startswith(p)
        )

    (block,) = blocks(pa.array(["abcb abc"]))
    assert np.isclose(scorer.score(block)[0, 0], np.log(total(b" abcb") * total(b" abc")), rtol=1e-5)


@pytest.mark.parametrize("at_once", [7, 20, 1 << 17])
def test_long_words_are_summed_whole(monkeypatch, at_once):
    """No segmentation is lost at the places where a long word is cut for reading."""
    monkeypatch.setattr(language, "SEGMENTED_AT_ONCE", at_once)
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"ba", b"abab", b"babab"]
    chances = np.random.default_rng(3).uniform(0.01, 0.5, size=(len(pieces), 2))
    scorer = language.Scorer(language.Languages(["x", "y"], np.log(chances), pieces))
    word = "ab" * 40 + "b"
    sums = [np.ones(2)]
    for end in range(1, len(word) + 2):
        text = b" " + word.encode()
        found = [(len(p), chances[k]) for k, p in enumerate(pieces) if text[:end].endswith(p)]
        sums.append(sum(sums[end - n] * chance for n, chance in found))
    (block,) = blocks(pa.array([word]))
    assert np.allclose(scorer.score(block)[0], np.log(sums[-1]), rtol=1e-5)


def test_learning_counts_expected_pieces(spark, tmp_path):
    """One step of learning on a single word, against a sum over all its segmentations."""
    import base64

    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab"]
    (tmp_path / "ranks").write_text("".join(f"{base64.b64encode(p).decode()} {k}\n" for k, p in enumerate(pieces)))
    rows = [(1, "ab", "x"), (2, "ab", "x"), (3, "c" * 300, "x"), (4, None, "x"), (5, "ab", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    chances = {p: 1 / len(pieces) for p in pieces}
    ways = [[b" ", b"a", b"b"], [b" a", b"b"], [b" ", b"ab"]]
    for _ in range(3):
        weights = [np.prod([chances[p] for p in way]) for way in ways]
        counts = {p: 0.01 + sum(2 * w / sum(weights) for way, w in zip(ways, weights, strict=True) if p in way) for p in pieces}
        chances = {p: n / sum(counts.values()) for p, n in counts.items()}
    model = language.learn(docs, str(tmp_path / "ranks"), documents=10**6)
    assert np.allclose(np.exp(model.chances[:, 0]), [chances[p] for p in pieces])


def test_sampling_prefers_trusted_text(spark):
    random.seed(4)
    rows = [(k, " ".join(random.choices(["good", "clean", "text"] if k % 2 else ["spam", "win", "now"], k=30))) for k in range(200)]
    docs = frame(spark, [*rows, (500, None)])
    found = resampling.resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 80"), share=0.4).collect()
    chosen = [r.doc_id for r in found if r.selected]
    assert len(found) == 201 and len(chosen) == 80 and all(i % 2 for i in chosen)


def test_sampling_weights_match_plain_counts(spark):
    texts = {1: "a b a", 2: "b a", 3: "c", 4: "a c c " * 50_000, 5: "a b a", 6: "", 7: None}
    grams = {i: (w := (t or "").split()) + list(zip(w, w[1:], strict=False)) for i, t in texts.items()}
    docs = frame(spark, [*texts.items(), (2, texts[2])]).withColumn("trusted", F.lit("clashing name"))
    target = Counter(grams[1] + 2 * grams[2])
    raw = Counter(g for own in [*grams.values(), grams[2]] for g in own)
    size = target.total() / raw.total()
    found = resampling.resample(docs, docs.where("doc_id <= 2")).collect()
    assert len(found) == 8
    for r in found:
        if not grams[r.doc_id]:
            assert r.log_weight is None and not r.selected
        else:
            assert np.isclose(r.log_weight, sum(np.log((target[g] + 1) / (raw[g] * size + 1)) for g in grams[r.doc_id]))


def test_documents_are_drawn_in_proportion_to_their_weights(spark):
    docs = frame(spark, [(k, "x" if k % 2 else "y") for k in range(20_000)])
    trusted = docs.where("doc_id % 2 = 1 and doc_id < 12000 or doc_id < 4000")
    found = resampling.resample(docs, trusted, share=0.02, seed=3).toPandas()
    weight = np.exp(found.log_weight.groupby(found.doc_id % 2).first())
    drawn = found.selected.groupby(found.doc_id % 2).sum()
    assert drawn.sum() == 400 and weight[1] > 2 * weight[0]
    assert abs(drawn[1] / 400 - weight[1] / weight.sum()) < 0.08  # three and a half standard deviations


def test_licenses(spark):
    mit = " ".join(s + "." for name in ("mit-grant", "notice-kept", "as-is") for s in licenses.SENTENCES[name])
    rows = [(1, "Prose.\nReleased under the MIT License.\nMore"), (2, mit), (3, "permission"), (4, None), (5, "All Rights  reserved!")]
    found = {r.doc_id: (r.licenses, r.unmatched_ids) for r in licenses.scan_licenses(frame(spark, rows)).collect()}
    assert found == {1: (["MIT"], []), 2: (["MIT"], []), 3: ([], []), 4: ([], []), 5: (["proprietary"], [])}


WRAPPED = {
    "MIT": """Copyright (c) 2020 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS BE LIABLE FOR ANY CLAIM.""",
    "BSD-3-Clause": """Copyright (c) 2020, A. Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.""",
    "GPL-2.0-only": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "EPL-2.0": """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software.""",
    "CC0-1.0": """To the extent possible under law, A. Author Inc. has waived all copyright
and related or neighboring rights to this work.""",
    "Zlib": "SPDX-License-Identifier: Zlib",
    "BSD-2-Clause": """Copyright 2020 A. Author. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1) Redistributions of source code must retain the above copyright notice.""",
}


def test_licence_wordings_that_differ_in_names(spark):
    """Holders, other subjects and a copyright line belong to the notice; names here are made up."""
    bsd, isc = WRAPPED["BSD-3-Clause"], WRAPPED["ISC"]
    endorse = bsd.index("2. Neither")
    advert = """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement: This product includes
   software developed by Example Inc.
"""
    rows = [
        (bsd.replace("the copyright holder", "Example Inc."), ["BSD-3-Clause"]),
        (bsd.replace("the copyright holder", "the Example\n   Foundation, Ltd.").replace("its\n   contributors", "any contributors"), ["BSD-3-Clause"]),
        (bsd.replace("2. Neither", "b) Neither"), ["BSD-3-Clause"]),
        (bsd[:endorse] + advert + bsd[endorse:], ["BSD-4-Clause"]),
        (bsd[:endorse], ["BSD-2-Clause"]),
        (isc.replace("and/or", "and"), ["ISC"]),
        (WRAPPED["GPL-3.0-or-later"].replace("program", "file of Example"), ["GPL-3.0-or-later"]),
        ("Copyright 2019 Example. All rights reserved.\n" + WRAPPED["Apache-2.0"], ["Apache-2.0"]),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", ["GPL-2.0-or-later"]),
        ("# SPDX-License-Identifier: MIT OR Apache-2.0\n", ["MIT OR Apache-2.0"]),
        ("SPDX-License-Identifier: MIT-0", []),
        ("Neither the name of " + "word " * 100_000, []),
        ("This " * 100_000, []),
    ]
    found = licenses.scan_licenses(frame(spark, [(i, text) for i, (text, _) in enumerate(rows)])).collect()
    assert {r.doc_id: r.licenses for r in found} == {i: names for i, (_, names) in enumerate(rows)}


def test_licenses_wrapped_over_lines(spark):
    rows = []
    for name, text in WRAPPED.items():
        lines = text.split("\n")
        for form in (text, text.replace("\n", "\r\n"), *["\n".join(f"{mark} {x}".rstrip() for x in lines) for mark in (" *", "#", "//", "dnl")]):
            rows.append((name, form))
    found = licenses.scan_licenses(frame(spark, [(i, text) for i, (_, text) in enumerate(rows)])).collect()
    assert {r.doc_id: (r.licenses, r.unmatched_ids) for r in found} == {i: ([name], []) for i, (name, _) in enumerate(rows)}
    apart = WRAPPED["ISC"].replace("any\n", "any\n\n")
    assert licenses.scan_licenses(frame(spark, [(1, apart)])).first().licenses == []


def test_urls(spark):
    urls = ["http://X.example.org/es/1?q", "https://example.org/en/12", "http://a.org", "http://a.org/b", None, "nothing",
            "http://bad.com/de/1#x", *["http://bad.com/de/2"] * 30, "http://bad.com/en/", "http://new.net/", "ftp://good.com/fr/"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(table).collect()}
    assert len(found) == len(urls)
    assert found[0] == ("x.example.org", "/es/1", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == ("a.org", "", None, "allow") and found[3] == ("a.org", "/b", "org/", "allow")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[37] == ("bad.com", "/en/", None, "block") and found[38][3] == "allow"


def test_empty_tables(spark, scratch):
    none = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    token_files.write_tokens(none, scratch, vocabulary("byte_bpe_50k.json"))
    for result in (
        ngram_join.ngram_components(none), repeats.remove_repeats(none), licenses.scan_licenses(none),
        positions.contamination(none, items), resampling.resample(none, none), neighbours.nearest(vectors, vectors),
        url_reputation.judge_urls(spark.createDataFrame([], "page_id long, url string")), token_files.read_tokens(spark, scratch),
    ):
        assert result.collect() == []


def test_texts_are_shuffled_once_to_remove_repeats(spark, capsys):
    docs = spark.createDataFrame([(1, "a" * 150, "en"), (2, "b" * 150, "en")], "doc_id long, text string, lang string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        repeats.remove_repeats(docs, carry=("lang",)).explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "ReusedExchange [id" in capsys.readouterr().out


def test_workers_drop_models_that_an_operator_does_not_ask_for():
    worker.held("a model", object)
    kept = worker.held("a model", object)
    assert list(worker.tidy(iter, asks_model=True)(iter([1]))) == [1]
    assert worker.held("a model", object) is kept
    assert list(worker.tidy(iter)(iter([1]))) == [1]
    assert worker.held("a model", object) is not kept


def test_index_reads_texts_in_parts_of_bounded_memory():
    texts = pa.array([None, "", *[f"Word {k} " * 20_000 for k in range(18)], "end"])
    (whole,) = blocks(texts, positions.INDEX_BLOCK_BYTES)
    expected = words(whole, ALPHANUMERIC)
    tracemalloc.start()
    hashes, ends = positions._words_in_parts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (hashes == expected.hashes).all() and (ends == expected.offsets[1:]).all()
    assert peak < 100e6
