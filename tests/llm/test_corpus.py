"""Corpus operators against brute force and exact round trips, on made-up texts with odd rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tributary.llm import (
    decontamination,
    exact_dedup,
    language,
    licences,
    ngram_join,
    packing,
    resampling,
    tables,
    token_counts,
    toxicity,
)
from tributary.llm.shingles import shingle_sets
from tributary.llm.vocabulary import byte_encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, n int"


def words(rng, n, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts, exact and near copies, and null, empty, one-word and very long rows."""
    rng = random.Random(3)
    base = [words(rng, rng.randint(5, 120)) for _ in range(60)]
    long = words(rng, 30_000)
    out = base + base[:10] + [base[0].upper()] * 5 + [None, None, "", "", " \n", "One", "one", long, long, long + " x", "a  b   c ", "<|endoftext|> tail"]
    for text in base[:30]:
        for _ in range(3):
            changed = text.split(" ")
            for _ in range(rng.randint(1, 4)):
                changed[rng.randrange(len(changed))] = "edit"
            out.append(" ".join(changed))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that operators use inside.
    return spark.createDataFrame([(i, t, None, "s", 0, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_classes_equal_all_pairs(spark, docs, texts, size, percent, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 10)
    monkeypatch.setattr(ngram_join, "PAIRED_TEXTS", 4)
    sets = [set(s.tolist()) for s in shingle_sets(texts, size)]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                a_root, b_root = sorted((find(i), find(j)))
                root[b_root] = a_root
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_classes(spark, docs, "doc_id", "text", size, percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in enumerate(sets)}
    assert ngram_join.similar_classes(spark, empty(docs), "doc_id", "text").count() == 0


def test_rows_are_split_by_a_bitmap_of_ids(spark):
    rows = spark.range(-3000, 3000).selectExpr("id as doc_id", "'x' as _note").union(spark.sql("select cast(null as long), 'x'"))
    ids = spark.range(-3000, 3000, 7)
    possible, others = tables.split_by_ids(rows, "doc_id", ids.union(spark.sql("select cast(null as long)")))
    found, rest = ([r["doc_id"] for r in part.collect()] for part in (possible, others))
    assert set(range(-3000, 3000, 7)) <= set(found) and len(found) < 900
    assert len(found) + len(rest) == 6001 and None in rest and possible.columns == rows.columns
    assert tables.split_by_ids(rows, "doc_id", ids.limit(0))[0].count() == 0
    assert tables.without_ids(rows, "doc_id", ids.toDF("doc_id")).count() == 6001 - ids.count()


def test_shingles_are_runs_of_words():
    one, two, three = shingle_sets(["A b c d", "a  b\tc", None], 3)
    assert len(one) == 2 and len(two) == 1 and two[0] in one and len(three) == 0


def test_exact_copies_equal_grouping(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_CHARS", 7)
    lower = [(t or "").translate({c: c + 32 for c in range(65, 91)}) for t in texts]
    last = {t: i for i, t in enumerate(lower)}
    got = {r["id"]: tuple(r)[1:] for r in exact_dedup.copy_groups(spark, docs, "doc_id", "text").collect()}
    assert got == {i: (last[t], lower.count(t), last[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(lower)}
    assert exact_dedup.copy_groups(spark, empty(docs), "doc_id", "text").count() == 0
    kept = exact_dedup.drop_exact_copies(spark, docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(last.values())


def test_a_document_loaded_twice_stays_once(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "A b"), (2, "c"), (3, "d"), (3, "e"), (None, "f")]
    kept = exact_dedup.drop_exact_copies(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept) == [(0, "f"), (1, "a b"), (2, "c"), (3, "d"), (3, "e")]


def test_packing_keeps_every_token_once(spark, docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    reference = [[*e.ids, 0] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    pieces = packing.pack(spark, docs, path).toPandas().sort_values(["doc_id", "start"])
    for doc_id, rows in pieces.groupby("doc_id"):
        assert np.frombuffer(b"".join(rows["ids"]), "<u4").tolist() == reference[doc_id]
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= packing.SEQUENCE_TOKENS
    assert (pieces.groupby("sequence_id")["length"].sum() < packing.SEQUENCE_TOKENS).sum() <= 1
    assert packing.pack(spark, empty(docs), path).count() == 0


def test_hilbert_curve_steps_to_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_token_counts_equal_the_library(spark, docs, texts):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    got = docs.select("doc_id", token_counts.token_count(docs.text, path).alias("n_tokens")).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == dict(enumerate(expected))


def test_splicing_is_exact_for_any_chunk():
    tokenizer, rng = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), random.Random(1)
    for text in (words(rng, 400), "x" * 700, "don't 12 áb " * 60, words(rng, 30) + "y" * 500 + " end"):
        for chunk, overlap in ((40, 3), (90, 20), (300, 1)):
            assert token_counts.spliced_count(tokenizer, text, chunk, overlap) == len(tokenizer.encode(text, add_special_tokens=False))


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    # Made-up languages that differ in their letters' frequencies.
    alphabets = {"aa": "aaabbcdefg", "bb": "zzzyyxwvae"}
    rows = [(i, words(rng, 40, alphabets[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    found = docs.select("doc_id", "lang", language.language_of(docs.text, language.profiles_of(docs)).alias("found")).collect()
    assert all(r["found"]["lang"] == ("und" if r["doc_id"] >= 900 else r["lang"]) and 0 <= r["found"]["score"] <= 1 for r in found)
    assert language.drop_unknown_languages(spark, docs).count() == len(rows)
    assert language.drop_unknown_languages(spark, empty(docs)).count() == 0


def test_languages_are_learned_from_all_labelled_texts(spark):
    rng = random.Random(21)
    texts = [words(rng, 4, "abcdefgh") + "  " for _ in range(9000)]
    docs = spark.createDataFrame([(i, t, "l") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    learned = [" " + t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5]
    _, grams, counts = language.ngram_counts(learned)
    totals = pd.DataFrame({"gram": grams, "n": counts}).groupby("gram", as_index=False).sum().sort_values(["n", "gram"], ascending=[False, True])
    profiles = language.profiles_of(docs)
    assert profiles["l"].tolist() == totals["gram"].tolist()[: language.PROFILE_SIZE]

    found = docs.withColumn("found", language.language_of(docs.text, profiles))
    far = language.nearest(texts, profiles)["distance"]
    (limit,) = language.distance_limits(found).collect()
    assert limit["near_lang"] == "l" and abs(limit["limit"] - far.max() - far.std(ddof=0)) < 1e-9


def test_texts_of_unlearned_languages_go(spark):
    rng = random.Random(6)
    # Made-up languages; the last three kinds of text have no labelled examples.
    rows = [(i, words(rng, 40, "aaabbcdefg"), "aa" if i < 100 else None) for i in range(120)]
    others = [(200, words(rng, 40, "абвгде"), None), (201, "天地玄黃宇宙洪荒", None), (202, words(rng, 40, "zzzyyxwvag"), None)]
    docs = spark.createDataFrame([*rows, *others], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in language.drop_unknown_languages(spark, docs).collect()} == set(range(120))


def test_without_labels_all_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "текст", None), (3, "12 !?", None), (4, None, "aa")], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in language.drop_unknown_languages(spark, docs).collect()} == {1, 2}
    found = docs.select(language.language_of(docs.text, language.profiles_of(docs)).alias("found")).collect()
    assert {tuple(r["found"]) for r in found} == {("und", 0.0, 1.0)}


def edit_distance(item, text):
    """Fewest edits between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return min(row)


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(9)
    items = [words(rng, 12) for _ in range(8)]
    rows = []
    for i in range(60):
        passage = list(items[i % 8])
        for _ in range(i // 8):
            passage[rng.randrange(len(passage))] = rng.choice(["", "q", "zz"])
        rows.append((i, f"{words(rng, 20)} {''.join(passage).upper()}\n{words(rng, 20)}"))
    docs = spark.createDataFrame([*rows, (90, None), (91, ""), (92, items[0])], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, "")], "item_id long, text string")
    expected = set()
    for doc_id, text in [*rows, (92, items[0])]:
        for item_id, item in enumerate(items):
            edits = edit_distance(item, decontamination.normalised(text))
            if edits <= len(decontamination.pieces(item)) - 1:
                expected.add((doc_id, item_id, edits))
    assert {tuple(r)[:3] for r in decontamination.find_items(docs, bench).collect()} == expected
    assert decontamination.find_items(empty(docs), bench).count() == decontamination.find_items(docs, empty(bench)).count() == 0


def test_lexicon_matches_one_edit_and_stems():
    lexicon = toxicity.Lexicon(["rotten", "vile", "grub*"])
    cases = {"rotten": 0, "roten": 1, "rottten": 1, "rotton": 1, "ottens": None, "vile": 0, "vle": None, "grubby": 0, "gruff": None, "": None}
    assert {w: lexicon.match(w) for w in cases} == cases


def test_quotation_is_told_from_abuse():
    lexicon = toxicity.Lexicon(["rotten"])
    assert toxicity.hits(lexicon, 'You rotten, roten thing') == (1, 1, 0)
    assert toxicity.hits(lexicon, 'They wrote "you rotten thing" on it') == (0, 0, 1)
    assert toxicity.hits(lexicon, None) == (0, 0, 0)


def test_toxic_terms_are_learned(spark):
    rng = random.Random(2)
    # Made-up insults stand in half of the texts.
    rows = [(f"{words(rng, 30)} {rng.choice(['rotten', 'wretch']) if i % 2 else ''}", i % 2) for i in range(200)]
    examples = spark.createDataFrame(rows, "text string, toxic int")
    terms = toxicity.learn_terms(examples)
    assert {"rotten", "wretch"} <= {t for t in terms if not t.endswith("*")} and len(terms) < 12
    scores = toxicity.learn_scores(examples, terms)
    new = spark.createDataFrame([("you roten one",), ("a b",), (None,)], "text string")
    high, low, none = [r[0] for r in new.select(toxicity.toxicity(new.text, terms, scores)).collect()]
    assert high > 0.3 > low == none
    assert toxicity.learn_terms(examples.where("false")) == []


def test_licences_follow_sentence_rules(spark):
    s = licences.SENTENCES
    rows = [
        (1, f"Text. {s['mit-short']} More."),
        (2, f"{s['apache-grant']}\n{s['apache-copy']}\n\n{s['apache-warranty']}"),
        (3, " ".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"))),
        (4, s["mit-notice"]),
        (5, None),
        (6, "No licence."),
    ]
    got = {r["doc_id"]: r["licences"] for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["BSD-3-Clause"], 4: []}


APACHE_NOTICE = """Copyright 2020 A. Writer

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
MIT_NOTICE = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_NOTICE = """Copyright (c) 2020, A. Writer
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_NAMES = """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GPL_NOTICE = """Copyright (C) 2020  A. Writer

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_wrapped_and_commented_notices_are_found(spark):
    notices = {
        "Apache-2.0": APACHE_NOTICE,
        "MIT": MIT_NOTICE,
        "BSD-2-Clause": BSD_NOTICE,
        "BSD-3-Clause": BSD_NOTICE + BSD_NAMES,
        "GPL-3.0-or-later": GPL_NOTICE,
        "GPL-2.0-or-later": GPL_NOTICE.replace("software:", "software;").replace("Foundation,", "Foundation;").replace("version 3", "version 2"),
    }
    # Every rule's sentences, broken into short lines.
    cases = [(name, "\n".join(" ".join(licences.SENTENCES[k] for k in rule).split(" "))) for name, rule in licences.RULES]
    for name, notice in notices.items():
        lines = notice.split("\n")
        cases += [(name, notice), (name, notice.replace("\n", "\r\n"))]
        cases += [(name, "\n".join(f"{mark} {line}".rstrip() for line in lines) + "\nx = 1") for mark in ("#", "//", " *", "--", "   ")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r["licences"] for r in licences.licence_notices(docs).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(cases)}


def test_parts_of_other_sentences_are_no_notice(spark):
    texts = ["It is not licensed under the MIT License.", "None of it is\nlicensed under the MIT License.", "Licensed under the MIT License or another one."]
    assert licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 0


def test_resampling_prefers_text_like_the_target(spark):
    rng = random.Random(4)
    good, other = [words(rng, 50, "abcd") for _ in range(100)], [words(rng, 50, "wxyz") for _ in range(100)]
    docs = spark.createDataFrame([*enumerate(good + other), (900, None), (901, "")], "doc_id long, text string")
    got = resampling.resample(spark, docs, docs.where("doc_id < 50"), share=0.4).collect()
    chosen = {r["doc_id"] for r in got if r["selected"]}
    assert len(got) == 202 and len(chosen) == round(202 * 0.4) and sum(i < 100 for i in chosen) > 75
    assert resampling.resample(spark, empty(docs), docs).count() == 0


def test_kth_largest(spark):
    values = [5, 5, 70_000, 1 << 40, (1 << 40) + 1, 0]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert [resampling.kth_largest(df, "v", k) for k in range(1, 7)] == sorted(values, reverse=True)
    assert resampling.kth_largest(df, "v", 7) is None and resampling.kth_largest(df, "v", 0) is None


def test_pipeline_runs_over_odd_rows(spark, odd_dir):
    import corpus_pipeline

    pieces = corpus_pipeline.run(spark, odd_dir).toPandas()
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    assert set(pieces["doc_id"]) < {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert all(zlib.crc32(i) >= 0 and len(i) == 4 * n for i, n in zip(pieces["ids"], pieces["length"]))
