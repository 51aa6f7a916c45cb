"""Operators on training text against brute force, on small invented rows with odd cases."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from coinlake.llm import language, leaks, licenses, nearest, neardup, packing, repeats, shards, tokens, toxicity
from coinlake.llm.components import components

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "za") for b in ("lo", "ne", "ri", "sa", "pu", "vi", "do")]
# Columns that share names with those that the operators make themselves.
EXTRA = ("size", "part", "copy", "key", "node", "slot", "cut", "hash")


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


TEXTS = [None, "", "  \n ", "one", prose(1, 30), prose(1, 30), prose(2, 200) + " end", prose(2, 200),
         prose(3, 3000), "Ünï  çødé\t\n x", "a<|endoftext|> b", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "one"), (None, "one two three")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({c: F.lit("other") for c in EXTRA}).repartition(3)


def test_shards_are_contiguous_and_even(docs):
    rows = shards.shard_by_bytes(docs, 4).collect()
    assert len(rows) == len(TEXTS) + 2
    order = sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text_crc32))
    assert [r["shard"] for r in order] == sorted(r["shard"] for r in rows)
    for k in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == k) == list(range(sum(r["shard"] == k for r in rows)))
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0]["size"] == 16 and by_id[9].text_crc32 == zlib.crc32(TEXTS[9].encode())


def test_shards_have_equal_bytes(spark):
    rnd = random.Random(5)
    rows = [(i, "x" * rnd.choice((0, 10, 200, 900))) for i in range(600)]
    sizes = dict.fromkeys(range(8), 0)
    for r in shards.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect():
        sizes[r["shard"]] += r["size"]
    target = sum(sizes.values()) / 8
    assert all(abs(size - target) <= 916 for size in sizes.values())


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(TOKENIZER)
    want = sorted((len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                  for (_, t) in docs.select("doc_id", "text").collect())
    for chunk, overlap in ((65_536, 1_024), (300, 60), (50, 4)):  # the last must widen its overlaps
        rows = tokens.count_tokens(docs, TOKENIZER, chunk, overlap).collect()
        assert sorted((r.n_bytes, r.n_tokens) for r in rows) == want


def test_packing_gives_every_id_back(docs):
    library = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(docs.where("doc_id != 3"), TOKENIZER, capacity=64).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum((r.ids for r in pieces), []) == library.encode(text or "", add_special_tokens=False).ids + [0] or i == 3
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r["offset"]):
            assert r["offset"] == at and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            at += r.length
        assert at <= 64


def _sets(texts, k):
    out = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set()))
    return out


def test_near_duplicates_equal_brute_force(spark):
    base, texts = prose(5, 120).split(), list(TEXTS)
    rnd = random.Random(3)
    for n in (2, 4, 6, 8, 10, 12) * 5:
        words = list(base)
        for _ in range(n):
            words[rnd.randrange(len(words))] = "w%d" % rnd.randrange(10**6)
        texts.append(" ".join(words))
    texts += [" ".join(base).upper()] * 5
    sets, group = _sets(texts, 2), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                lo, hi = sorted((group[i], group[j]))
                group = [lo if g == hi else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("node", F.lit(1))
    found = {tuple(r) for r in neardup.near_duplicates(df, shingle_words=2).collect()}
    assert found == {(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99)], "a long, b long").repartition(7)
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(61)} | {(99, 99), (100, 99)}


def test_nearest_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    v = np.round(rng.standard_normal((300, 12)) * rng.choice([1, 40], (300, 1)))
    v[7] = v[8]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, vec array<double>")
    want = set()
    for q in range(0, 300, 10):
        s = v @ v[q]
        best = [int(c) for c in np.lexsort((np.arange(300), -s)) if c != q][:5]
        want |= {(q, k + 1, c, int(s[c])) for k, c in enumerate(best)}
    for size in (8192, 32, 7):  # one block, and many of which queries skip some
        monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", size)
        monkeypatch.setattr(nearest, "QUERY_BLOCK", size)
        found = nearest.top_inner_products(df.where("vec_id % 10 = 0"), df, 5).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_queries_skip_blocks_of_short_vectors():
    reach = nearest._last_block(np.array([100.0, 50.0, 10.0, 1.0])).func
    assert reach(pd.Series([2.0, 2.0, 2.0, 2.0, 0.0]), pd.Series([150.0, 20.0, 1.0, -np.inf, 0.0])).tolist() == [0, 2, 3, 3, 3]


def test_passages_go_from_the_later_document(spark):
    shared, other = prose(8, 30) + "\n" + prose(9, 30), prose(10, 55)
    rows = [(1, f"first\n{shared}\nlast\n{other}"), (2, f"{other}\nmine\n{shared}"), (3, shared), (4, prose(8, 30)),
            (5, None), (None, shared), (6, prose(11, 80))]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(0) for c in EXTRA})
    found = {r.doc_id: (r.text, r.cut_lines) for r in repeats.remove_repeats(df).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("mine", 3), 3: ("", 2), 4: (rows[3][1], 0), 5: (None, 0),
                     None: (shared, 0), 6: (rows[6][1], 0)}


def test_passages_are_cut_word_by_word(spark):
    part = lambda k, n=30: prose(30 + k, n)
    rows = [(1, f"a {part(0)} {part(1)} b\n{part(2)}"), (2, f"  mine {part(0)}\n{part(1)} too\n\nend"),
            (3, f"{part(1)} b {part(2, 19)}"), (4, f"{part(1, 29)} c {part(2, 20)}"), (5, "la " * 70), (6, "so " + "la " * 200),
            (7, f"{part(0)} {part(1)} x {part(0)} {part(1)}\n\n\n{part(0)} {part(1)}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.cut_lines) for r in repeats.remove_repeats(df).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("  mine\ntoo\n\nend", 2), 3: ("", 1), 4: (rows[3][1], 0),
                     5: (rows[4][1], 0), 6: ("so", 1), 7: ("x\n\n", 2)}


def test_passages_equal_brute_force(spark):
    rnd = random.Random(6)
    parts = [prose(50 + k, n) for k, n in enumerate([3, 8, 8, 20, 25, 30, 45, 60, 90])]
    texts = ["".join(rnd.choice(parts) + rnd.choice(" \n") for _ in range(rnd.randrange(1, 9))) for _ in range(60)]
    seen, want = set(), []
    for text in texts:
        words = text.split()
        runs = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {k for i, r in enumerate(runs) if r in seen for k in range(i, i + 50)}
        want.append([w for k, w in enumerate(words) if k not in gone])
        seen.update(runs)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.text.split() for r in repeats.remove_repeats(df).collect()}
    assert [found[i] for i in range(len(texts))] == want


def test_passages_are_cut_beside_short_shared_lines(spark):
    header, passage = "All rights reserved", prose(70, 60)
    df = spark.createDataFrame([(1, f"{header}\n{passage}"), (2, f"{passage}\n{header}")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeats.remove_repeats(df).collect()}[2] == header


def test_copies_with_blank_lines_leave_no_document(spark):
    text = "\n\n".join(prose(k, 60) for k in (20, 21, 22))
    df = spark.createDataFrame([(1, text), (2, text), (3, " \n\n")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_repeated_passages(spark, df, "").collect()} == {1, 3}


def test_questions_are_found_with_other_values(spark):
    ask = "If {0} walks {1} km in {2} hours and then {0} rests, how many km does {0} walk each day of the week"
    items = spark.createDataFrame([(1, "Question. " + ask.format("Anna", 12, 3)), (2, None), (3, "too short")],
                                  "item_id long, text string")
    rows = [(1, "so " + ask.format("Anna", 12, 3) + " or not"), (2, "so " + ask.format("Boris", 20, 5)),
            (3, "If Anna walks 4 km in 2 hours and then Boris rests, how many km does Clara walk each day of the week"),
            (4, prose(12, 300)), (5, None)]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.changed > 0) for r in found} == {(1, 1, False), (2, 1, True)}


def test_questions_are_found_with_other_names_first(spark):
    story = "{} has {} apples in a big basket. {} eats {} of them and gives the rest to a friend"
    items = spark.createDataFrame([(2, story.format("Anna", "1,200", "Anna", "3"))], "item_id long, text string")
    rows = [(2, story.format("Boris", "950", "Boris", "4.5")), (3, story.format("Eve", 4, "Eve", 4)),
            (4, story.format("Eve", 4, "Boris", 4))]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 2), (3, 2)}


def test_questions_of_numbers_are_found(spark):
    sums = "What is 12 + 7 * 3 - 4 + 15 * 2 + 8 - 6?"
    items = spark.createDataFrame([(1, sums)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {sums} yes")], "doc_id long, text string")
    assert [(r.doc_id, r.words, r.changed) for r in leaks.find_leaks(docs, items).collect()] == [(1, 10, 0)]


def test_license_notices(spark):
    rows = [(1, "Used UNDER the MIT-license. Apache License, Version 2.0"), (2, "SPDX-License-Identifier: GPL-3.0"),
            (3, None), (4, "Licensed under CC BY-NC 4.0."), (5, "permit cc by ncx")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.f for r in df.select("doc_id", licenses.license_column("text").alias("f")).collect()}
    assert [tuple(p) for p in found[1].places] == [(1, "mit"), (5, "apache-2")] and found[1].n_words == 10
    assert [n.label for n in found[2].notices] == ["gpl-3"]
    assert found[3].n_words == 0 and not found[3].places and not found[5].places
    assert [p.label for p in found[4].places] == ["cc-by-nc"] == [n.label for n in found[4].notices]


def test_license_keywords_lose_no_match():
    names = {"AGPL-3.0": "agpl-3", "PSF-2.0": "python-2", "Boost Software License": "boost-1", "BSL-1.0": "boost-1",
             "Creative Commons Zero": "cc0-1", "Creative Commons Attribution-ShareAlike": "cc-by-sa", "GPL-3": "gpl-3",
             "Common Development and Distribution License": "cddl-1", "SIL Open Font License": "ofl-1.1",
             "Open Database License": "odbl-1", "MIT": "mit", "CC BY-SA": "cc-by-sa", "Apache-2.0": "apache-2"}
    forms = ("SPDX-License-Identifier: {}", "released under the {}", "subject to the terms of the {}", "License: {}",
             "see the {} for details", "this file is covered by the {}")
    every = licenses._rules()[0]
    for name, label in names.items():
        for form in forms:
            text = form.format(name).lower().encode()
            found = licenses.scan(text)[1]
            assert label in {n["label"] for n in found}, text
            first = next(rule[0] for rule in every if rule[-1].search(text))
            assert first in {n["label"] for n in found}, text


HEADERS = {  # usual licence texts and file headers, shortened
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-3": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met: neither the name of the holder may be used to endorse or promote products derived "
             "from this software",
    "gpl-3": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
             "Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-2,mit": "SPDX-License-Identifier: (MIT OR Apache-2.0)",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}


@pytest.mark.parametrize("between", [" ", "  ", "\n    ", "\n# ", "\n * ", "\n#\n# ", "\n-- "])
def test_usual_license_texts_over_broken_lines(between):
    for labels, header in HEADERS.items():
        text = (header if "SPDX" in header else header.replace(" ", between)).lower().encode()
        found = licenses.scan(text)
        assert {n["label"] for n in found[1]} == set(labels.split(",")), text
        assert found == licenses.scan(text, filtered=False)


def test_the_first_license_rule_wins():
    _, found = licenses.scan(b"this file is distributed under the terms of the gnu lesser general public license, version 3")
    assert [n["label"] for n in found] == ["lgpl-3"]


def test_language_on_texts_not_seen():
    rnd = random.Random(1)
    make = lambda kinds: " ".join(rnd.choice(kinds) + rnd.choice(kinds) for _ in range(40))
    kinds = {"aa": ("lo", "ne", "ri"), "bb": ("sch", "ung", "ein")}
    train = [(make(k), x) for x, k in kinds.items() for _ in range(40)]
    model = language.train([t for t, _ in train], [x for _, x in train], steps=60, batch=32)
    for x, k in kinds.items():
        p = model.probabilities([make(k).encode(), b""])
        assert model.languages[p[0].argmax()] == x and abs(p[0].sum() - 1) < 1e-3


def test_toxicity_on_texts_not_seen():
    # Invented texts; "grrk" stands for an insult.
    rnd = random.Random(2)
    texts = [(prose(100 + i, 90).split(), i % 2) for i in range(240)]
    for words, toxic in texts:
        if toxic:
            words[rnd.randrange(90)] = words[rnd.randrange(90)] = "grrk"
    texts = [(" ".join(w), t) for w, t in texts]
    model = toxicity.train([t for t, _ in texts[:200]], [x for _, x in texts[:200]])
    scores = model.scores([t.encode() for t, _ in texts[200:]] + [b""])
    assert ((scores[:-1] >= 0.5) == [x for _, x in texts[200:]]).mean() > 0.9 and 0 <= scores[-1] < 0.5


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    vectors = spark.createDataFrame([], "vec_id long, vec array<double>")
    for df in (shards.shard_by_bytes(none, 4), tokens.count_tokens(none, TOKENIZER), packing.pack_documents(none, TOKENIZER),
               neardup.near_duplicates(none), repeats.remove_repeats(none), leaks.find_leaks(none, items),
               leaks.find_leaks(docs, items), nearest.top_inner_products(vectors, vectors, 5)):
        assert df.count() == 0


def test_parities_rule_out_no_similar_pair(spark):
    rng = np.random.default_rng(3)
    sets = []
    for size in (1, 9, 90, 900, 9000):
        base = rng.integers(0, 2**63, size, np.uint64)
        for own in (0, size // 9, size // 8, size // 2):
            sets.append(np.unique(np.concatenate([base[own:], rng.integers(0, 2**63, own, np.uint64)])))
    rows = [(i, len(s), bits) for i, (s, bits) in enumerate(zip(sets, neardup.parities(sets).view(np.int64).tolist()))]
    side = lambda x: spark.createDataFrame(rows, f"{x} int, {x}_n long, {x}_bits array<long>")
    passed = {(r.a, r.b) for r in side("a").crossJoin(side("b")).where(neardup.may_link(80)).select("a", "b").collect()}
    similar = {(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets)
               if 100 * len(np.intersect1d(x, y)) >= 80 * len(np.union1d(x, y))}
    assert similar <= passed
    assert len(passed - similar) < len(similar)
