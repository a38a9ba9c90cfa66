"""Corpus operators against brute-force versions on small built rows, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.llm import (
    decontamination,
    language,
    licenses,
    line_quality,
    mixing,
    page_text,
    quality_rules,
    repeated_passages,
    sharding,
    similar_texts,
)
from parcelscope.llm.components import connected_components, merged_components
from parcelscope.llm.storage import written

DOCS = "doc_id long, text string, lang string, source string, size string"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, long = prose(1, 120), prose(2, 3000)
    words = base.split()
    return {
        0: base, 1: base, 2: " ".join([*words[:60], "new", *words[60:]]), 3: " ".join(words[:-20]),
        4: prose(3, 90) + "\n" + " ".join(words[10:80]), 5: None, 6: "", 7: "  \n\t ", 8: "Three Words only",
        9: "three words ONLY", 10: long, 11: long[200:] + " é", 12: "é" * 700, 13: prose(4, 70), 14: "a " * 400,
        15: prose(5, 64), 16: prose(5, 64) + " end",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    index = sharding.hilbert_index(cells, 3)
    path = cells[np.argsort(index)]
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark, docs):
    twice = docs.union(docs)
    rows = sharding.hilbert_shards(twice, ["source", "lang", "doc_id"], 5, [F.col("doc_id")]).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == 34 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.hilbert_shards(docs.limit(0), ["source", "doc_id"], 5, [F.col("doc_id")]).count() == 0


def test_benchmark_passages(spark, docs, texts):
    quote = texts[0].split()
    items = [(1, " ".join(quote[5:30])), (2, " ".join(quote[100:109])), (3, prose(99, 30)), (4, None), (None, "three words only")]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.contamination_report(docs, items).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        words, hit, found = (text or "").lower().split(), set(), set()
        for item in items.collect():
            item_words = (item["text"] or "").split()
            n = min(10, len(item_words))
            windows = {tuple(item_words[a : a + n]) for a in range(len(item_words) - n + 1)} if n else set()
            for a in range(len(words) - n + 1):
                if tuple(words[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found |= {item["item_id"]} - {None}
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["n_items"]) == (len(words), len(hit), len(found)), i
    none = decontamination.contamination_report(docs, items.limit(0))
    assert none.where("contaminated").count() == 0 and none.count() == len(texts)


def test_near_matches_take_any_order(spark):
    docs = spark.createDataFrame([(1, "x x gamma y alpha beta"), (2, "alpha " + "y " * 20 + "beta gamma")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "alpha beta gamma")], "item_id long, text string")
    found = decontamination.PhraseIndex(docs, items).near_matches(within=5).collect()
    assert {r["doc_id"] for r in found} == {1}


def test_quality_training_takes_the_first_short_documents(spark):
    docs = spark.createDataFrame([(i, f"Line {i}.\n" * (i % 5 + 1)) for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as label").where("doc_id < 30")
    features, marks = line_quality.training_sample(docs, labels, max_docs=8, max_lines=4)
    short = docs.join(labels, "doc_id").where("size(split(text, '\n')) <= 4")
    expected = short.orderBy(F.xxhash64("doc_id"), "doc_id").limit(8).collect()
    assert marks == [r["label"] for r in expected]
    assert [len(f) for f in features] == [len(r["text"].split("\n")) for r in expected]


def test_line_model_learns_chains():
    rng = np.random.default_rng(0)
    good = [line_quality.line_features("\n".join(prose(int(s), 12) + "." for s in rng.integers(0, 999, 6)))[0] for _ in range(40)]
    bad = [line_quality.line_features("\n".join("BUY!! NOW!! $$$" for _ in range(5)))[0] for _ in range(40)]
    model = line_quality.fit(good + bad, [1] * 40 + [0] * 40)
    assert model.good(good[0]).min() > 0.9 and model.good(bad[0]).max() < 0.1


def test_chain_marginals_match_enumeration():
    odds, stay = [0.3, -1.2, 2.0, 0.1], (0.7, 1.1)
    weight = defaultdict(float)
    for states in np.ndindex(2, 2, 2, 2):
        score = sum(o for o, s in zip(odds, states) if s) + sum(stay[a] for a, b in zip(states, states[1:]) if a == b)
        for t, s in enumerate(states):
            weight[t, s] += np.exp(score)
    expected = [weight[t, 1] / (weight[t, 0] + weight[t, 1]) for t in range(4)]
    assert np.allclose(line_quality._chain(odds, *stay), expected)
    many, _, _ = line_quality._expectations(np.array([odds]), np.ones((1, 4), dtype=bool), *stay)
    assert np.allclose(many[0], expected)


def test_mix_reaches_targets(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, 10) for i in range(6000)] + [(9999, "tiny", 5), (10000, "empty", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, n int")
    weights = spark.createDataFrame([("s0", 1), ("s1", 2), ("s2", 3), (None, 2), ("tiny", 9), ("empty", 1)], "source string, weight int")
    mix = mixing.mixed(df, F.col("source"), F.col("n"), F.col("doc_id"), weights).collect()
    target = {r["row"]["source"]: r["target"] for r in mix}
    taken = Counter()
    for r in mix:
        taken[r["row"]["source"]] += r["size"] * r["copies"]
    assert target["tiny"] == 15 and target["empty"] == 0 and abs(sum(target.values()) - 60005) < 1e-6
    assert abs(target["s2"] / target["s0"] - 3) < 1e-9
    assert all(abs(taken[s] - target[s]) < 0.08 * target[s] for s in ("s0", "s1", "s2", None))
    assert mixing.emitted(mixing.mixed(df, F.col("source"), F.col("n"), F.col("doc_id"), weights)).count() == sum(r["copies"] for r in mix)
    assert mixing.mixed(df.limit(0), F.col("source"), F.col("n"), F.col("doc_id")).count() == 0


def test_repeated_passages(docs, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    starts = Counter(b[i : i + 400] for b in raw.values() for i in range(len(b) - 399))
    got = {r["doc_id"]: r for r in repeated_passages.deduplicated(docs, "doc_id", F.col("text")).collect()}
    for i, b in raw.items():
        gone = {k for s in range(len(b) - 399) if starts[b[s : s + 400]] > 1 for k in range(s, s + 400)}
        assert bytes(got[i]["kept"]) == bytes(c for k, c in enumerate(b) if k not in gone), i
        assert got[i]["n_removed"] == len(gone)
        assert got[i]["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_licence_rules_follow_sentence_order(spark):
    grant, include = licenses.SENTENCES["mit-grant"][0], licenses.SENTENCES["mit-include"][0]
    wrapped = (grant[:80] + "\n" + grant[81:] + ".\n" + include + ".") if grant[80] == " " else grant + ".\n" + include + "."
    rows = [(1, "Text.\nReleased under the MIT License.\nMore"), (2, wrapped), (3, include + ". " + grant + "."), (4, None), (5, "")]
    got = {r["doc_id"]: r["licenses"] for r in licenses.licenses_found(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: []}


FSF = "it under the terms of the GNU {} as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version."
LICENCE_TEXTS = [
    ("This project is licensed under the MIT License", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0 (the \"License\");", ["Apache-2.0"]),
    ("Dual-licensed under the MIT license or the Apache License 2.0.", ["Apache-2.0", "MIT"]),
    ("This tool is not licensed under the MIT License.", []),
    ("The code is released under the BSD 2-Clause License.", ["BSD-2-Clause"]),
    ("Distributed under the 3-clause BSD license.", ["BSD-3-Clause"]),
    ("This library is licensed under the GNU General Public License v2.0.", ["GPL-2.0"]),
    ("Licensed under GPL-3.0-or-later", ["GPL-3.0-or-later"]),
    ("This program is free software; you can redistribute it and/or modify\n" + FSF.format("General Public License", ";", 2), ["GPL-2.0-or-later"]),
    ("This program is free software: you can redistribute it and/or modify\n" + FSF.format("General Public License", ",", 3), ["GPL-3.0-or-later"]),
    ("This library is free software; you can redistribute it and/or modify\n" + FSF.format("Lesser General Public License", ";", 2.1), ["LGPL-2.1-or-later"]),
    ("Licensed under the LGPL v3", ["LGPL-3.0"]),
    ("You can redistribute it and/or modify\n" + FSF.format("Affero General Public License", ",", 3), ["AGPL-3.0-or-later"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
    ("This program is made available under the terms of the Eclipse Public License v. 2.0 which is available at", ["EPL-2.0"]),
    ("Released under the ISC License.", ["ISC"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("This work is released under CC0 1.0.", ["CC0-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("This work is licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
    ("GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n", ["GPL-2.0"]),
    (". ".join(licenses.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary")) + ". Neither the name of Example, "
     "Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without "
     "specific prior written permission.", ["BSD-3-Clause"]),
]


def test_common_licences_and_notices(spark):
    rows = [(i, text) for i, (text, _) in enumerate(LICENCE_TEXTS)]
    found = licenses.licenses_found(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {LICENCE_TEXTS[r["doc_id"]][0]: r["licenses"] for r in found}
    assert got == dict(LICENCE_TEXTS)


def test_language_evidence(spark):
    rows = [(i, ("the cat and the dog " if i % 2 else "der hund und die katze ") * 5, "en" if i % 2 else "de", "h") for i in range(60)]
    rows += [(100, "the dog", None, None), (101, "12345 67", "en", "h"), (102, None, "en", "h"), (103, "", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = language.identified(df, "doc_id", F.col("text"), ["en", "de"], declared=F.col("lang"), host=F.col("source"))
    got = {r["doc_id"]: (r["language"], r["accepted"]) for r in found.collect()}
    assert all(got[i] == ("en" if i % 2 else "de", True) for i in range(60)) and got[100] == ("en", True)
    assert all(got[i] == ("und", False) for i in (101, 102, 103))


def test_address_suffix_decides_the_language_of_a_page(spark):
    page = "<html{}><p>{}</p></html>"
    rows = [(i, f"http://{i}.example.uk/a", page.format(" lang='en'", "the cat and the dog")) for i in range(30)]
    rows += [(i, f"http://{i}.example.de/a", page.format(" lang='de'", "der hund und der ast")) for i in range(30, 60)]
    rows += [(100, "http://x.example.uk/", page.format("", "zzz")), (101, "http://x.example.de/", page.format("", "zzz"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    host = F.regexp_extract("url", "^http://([^/]+)", 1)
    origin = {"declared": F.regexp_extract("html", "<html lang='(..)'", 1), "host": host}
    text = F.regexp_extract("html", "<p>(.*)</p>", 1)

    def languages(**evidence):
        found = language.identified(pages, "page_id", text, ["en", "de"], **evidence).where("page_id >= 100")
        return [r["language"] for r in found.orderBy("page_id").collect()]

    assert len(set(languages(**origin))) == 1
    assert languages(**origin, suffix=F.substring_index(host, ".", -1)) == ["en", "de"]


def test_binomial_bound(spark):
    from math import comb

    value = spark.range(1).select(quality_rules.binomial_cdf(F.lit(7).cast("long"), F.lit(300), 0.01)).first()[0]
    assert abs(value - sum(comb(300, j) * 0.01**j * 0.99 ** (300 - j) for j in range(8))) < 1e-12


def test_certified_cutoffs_need_enough_good_documents(spark):
    rows = [("a", 0.01, 0.0)] * 3000 + [("b", 0.01, 0.0)] * 50 + [("a", 0.4, 0.0)] * 2
    good = spark.createDataFrame(rows, "stratum string, x double, y double")
    cutoffs = {"x": [0.02, 0.5], "y": [0.1]}
    got = {r["stratum"]: r for r in quality_rules.certified_cutoffs(good, cutoffs, max_rejected=0.01).collect()}
    assert got["a"]["max_x"] == 0.02 and got["a"]["max_y"] == 0.1 and "b" not in got


def test_rules_share_one_sequence_of_tests(spark):
    """500 good documents certify cutoffs of all rules, and the order of the tests follows
    the other documents: a cutoff that good documents exceed does not stop a useful one."""
    good = [(s, 0.0, 0.3 if i % 20 == 0 else 0.0) for s in ("a", "b", None) for i in range(500)]
    good += [("c", 0.0, 0.0)] * 430 + [("d", 0.0, 0.0)] * 200
    other = [(s, 0.3, 0.0, True) for s in ("a", "b", None) for _ in range(50)]
    other += [(s, 0.0, 0.3, False) for s in ("a", "b", None) for _ in range(20)]
    signals = "stratum string, {} double, {} double"
    cutoffs = {"x": [0.1, 0.5], "y": [0.1, 0.5]}
    for x, y in (("x", "y"), ("y", "x")):
        found = quality_rules.certified_cutoffs(
            spark.createDataFrame(good, signals.format(x, y)), cutoffs,
            others=spark.createDataFrame(other, signals.format(x, y) + ", bad boolean"),
        )
        got = {r["stratum"]: (r[f"max_{x}"], r[f"max_{y}"]) for r in found.collect()}
        assert got == dict.fromkeys(("a", "b", None), (0.1, 0.5))


def test_page_text(spark):
    page = "<html><nav>Menu</nav><div>Site name</div>{}<div class='comments'>Nice!</div><div>Contact us</div></html>"
    rows = [(1, "http://h/a/1", page.format("<p>One &amp; <b>only</b>\n text<br>here</p>")), (2, "http://h/a/2", page.format("<p>Two</p>")),
            (3, "http://h/a/3", page.format("<article><h1>T</h1><p>Site name</p></article>")), (4, None, None), (5, "x", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extracted(df, "page_id", F.col("url"), F.col("html")).collect()}
    assert got == {1: "One & only text here", 2: "Two", 3: "T\nSite name", 4: "", 5: ""}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<html><body><div>Site name</div><p>{}</p></body></html>"
    rows = [(1, "http://h/a?print=1", page.format("One")), (2, "http://h/a", page.format("One")),
            (3, "http://h/b", page.format("Two")), (4, "http://k/a", page.format("One")), (5, "http://k/b", page.format("One"))]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extracted(df, "page_id", F.col("url"), F.col("html")).collect()}
    assert got == {1: "One", 2: "One", 3: "Two", 4: "Site name\nOne", 5: "Site name\nOne"}


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><body><div>Site</div><article><p>Text</p></article></body></html>",
    "<head><meta charset=utf-8><div class='has-sidebar'><div class='sidebar'>Links</div><article>Text</article></div>",
    "<body><div id='content-sidebar-wrap'><main class='has-sidebar'><div class='nav-open'><article>Text"
    "<div class='share'>Share</div></article></div></main><aside>More</aside></div></body>",
])
def test_template_marks_around_the_article_are_ignored(page):
    assert page_text.main_text(page, None) == "Text"


def test_template_marks_beside_the_article_hold():
    page = "<main>Text</main><div class='related'><article>Teaser</article></div><nav><article>Menu</article></nav>"
    assert page_text.main_text("<article>First</article>" + page, None) == "First\nText"


def linked_by_brute_force(texts):
    """Per id: size of the set of five-word shingles, smallest id reachable by links."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_texts_are_compared_once(spark, monkeypatch):
    """Texts just below the threshold share many signatures, yet none is fetched twice for the same pair."""
    pairs = []

    def kept(df, name):
        table = written(df, name)
        if name == "near_pairs":
            pairs.extend(tuple(sorted((r["a"], r["b"]))) for r in table.select("a", "b").collect())
        return table

    monkeypatch.setattr(similar_texts, "written", kept)
    # Made-up texts: each copy replaces other words of its original.
    rows = []
    for original in range(12):
        words = [f"w{original}x{i}" for i in range(300)]
        rows.append((len(rows), " ".join(words)))
        for copy in range(3):
            changed = {(i * 25 + copy * 8 + original) % 300 for i in range(7)}
            rows.append((len(rows), " ".join("other" if i in changed else w for i, w in enumerate(words))))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    similar_texts.similarity_components(df, "doc_id", F.col("text")).collect()
    assert pairs and len(pairs) == len(set(pairs))


def test_similar_texts(docs, texts):
    got = similar_texts.similarity_components(docs, "doc_id", F.col("text")).collect()
    assert {r["doc_id"]: (r["size"], r["component"]) for r in got} == linked_by_brute_force(texts)


def test_group_of_near_copies_compared_in_blocks(spark, monkeypatch):
    """Copies around the threshold of similarity, in more blocks than one and without hubs."""
    monkeypatch.setattr(similar_texts, "BLOCK", 7)
    monkeypatch.setattr(similar_texts, "ROUNDS", 0)
    draw, texts = random.Random(5), {}
    for i in range(60):
        words = [f"w{n}" for n in range(120)]
        for _ in range(i % 5):
            words[draw.randrange(120)] = f"x{draw.randrange(4)}"
        texts[i] = " ".join(words)
    expected = linked_by_brute_force(texts)
    assert 2 < len({root for _, root in expected.values()}) < 50
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = similar_texts.similarity_components(df, "doc_id", F.col("text")).collect()
    assert {r["doc_id"]: (r["size"], r["component"]) for r in got} == expected


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (201, 200)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 200: 200, 201: 200}


def test_further_links_merge_components(spark):
    found = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6)], "node long, root long")
    # One link within a component, a chain over three of them, and a repeated link.
    links = spark.createDataFrame([(2, 1), (4, 2), (5, 4), (4, 5)], "a long, b long")
    got = {r["node"]: r["root"] for r in merged_components(found, links).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6}
    same = {r["node"]: r["root"] for r in merged_components(found, links.limit(0)).collect()}
    assert same == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6}


def test_rows_are_picked_before_a_shuffle(spark):
    rows = spark.range(20_000).select(F.col("id").cast("int").alias("code"))
    wanted = spark.range(0, 20_000, 100).select(F.col("id").alias("a"))
    found = similar_texts._possible(rows, "code", F.col("a"), wanted)
    got = {r["code"] for r in found.collect()}
    assert got >= set(range(0, 20_000, 100)) and len(got) < 3000
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
