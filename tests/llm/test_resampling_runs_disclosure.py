"""Importance resampling, periodic runs and disclosure against brute-force versions.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.llm import disclosure, periodic_runs, queries, resampling

DOCS = "doc_id long, text string, rank long, spans string, row long"


def frame(spark, texts):
    """Rows with columns that clash with the operators' own names."""
    return spark.createDataFrame([(i, t, 7, "clash", 1) for i, t in texts], DOCS)


def prose(seed: int, words: int, vocabulary: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


# ------------------------------------------------------------------ resampling


def features(text: str | None) -> Counter:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def test_weights_scores_and_ranks(spark):
    texts = [(i, prose(i, 10 + i)) for i in range(130)]
    texts += [(130, None), (131, ""), (132, " .,\n"), (None, prose(5, 40)), (60, texts[60][1]), (133, "Ünder ÄÖ x_y W1-w2 " * 9)]
    targets = [(1, prose(3, 50, 9)), (2, None), (3, "w1 W2 w3"), (None, "")]
    docs = frame(spark, texts)
    scored = resampling.importance_scores(docs, "doc_id", F.col("text"), frame(spark, targets), F.col("text"))
    got = resampling.with_ranks(scored, "doc_id", F.col("n_words") >= 20, 5).collect()

    s, t = sum((features(x) for _, x in texts), Counter()), sum((features(x) for _, x in targets), Counter())
    expected = []
    for i, text in texts:
        found = features(text)
        weight = sum(
            n * math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b, n in found.items()
        )
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        words = len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        expected.append((i, found.total(), weight, score, words))
    def order(row):
        return -row[3], row[0] is None, row[0] or 0

    able = sorted((e for e in expected if e[4] >= 20), key=order)
    drawn = able[: len(able) * 5 // 100]
    assert sorted((r["doc_id"], r["n_features"], r["weight"], r["score"], r["n_words"]) for r in got if r["doc_id"] is not None) == sorted(
        e for e in expected if e[0] is not None
    )
    assert len(got) == len(texts) and len(drawn) == 5 + (len(able) >= 120)
    ranked = sorted((r for r in got if r["rank"] is not None), key=lambda r: r["rank"])
    assert [(r["rank"], r["doc_id"], r["score"]) for r in ranked] == [(n + 1, d[0], d[3]) for n, d in enumerate(drawn)]


def test_cutoff_among_many_equal_scores(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 10, 5).otherwise(1).cast("long").alias("score"))
    got = resampling.with_ranks(rows, "doc_id", F.lit(True), 20).where("rank is not null").collect()
    assert sorted((r["rank"], r["doc_id"]) for r in got) == [(i + 1, i) for i in range(1000)]


def test_bracket_is_widened_until_counts_confirm_it(spark):
    scores = spark.range(20_000).select((F.col("id") * F.col("id")).alias("score")).cache()
    low, high, above = resampling.score_bracket(scores, 20_000, 5_000, accuracy=100)
    assert low <= 15_000**2 <= high and above == scores.where(F.col("score") > high).count() <= 5_000


def test_resampling_an_empty_corpus(spark):
    docs = frame(spark, [])
    scored = resampling.importance_scores(docs, "doc_id", F.col("text"), docs, F.col("text"))
    assert resampling.with_ranks(scored, "doc_id", F.lit(True), 5).collect() == []


# ------------------------------------------------------------------ periodic runs


def runs_by_trial(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for p in range(1, n // 4 + 1):
        i = 0
        while i < n - p:
            end = i
            while end < n - p and words[end] == words[end + p]:
                end += 1
            if end - i + p >= max(6, 4 * p):
                found.setdefault((i, end - i + p), p)
            i = max(end, i + 1)
    return sorted((start, length, p) for (start, length), p in found.items())


@pytest.mark.parametrize("seed", range(60))
def test_runs_of_random_sequences(seed):
    rng = random.Random(seed)
    words = []
    while len(words) < 150:
        piece = [rng.randrange(3) for _ in range(rng.randint(1, 12))]
        words += piece * rng.choice([1, 1, 2, 4, 5, 9])
    assert [tuple(r) for r in periodic_runs.find_runs(np.array(words)).tolist()] == runs_by_trial(words)


def test_runs_and_collapsed_texts(spark):
    texts = [
        (1, "x a b a b\n\ta b  a b y"), (2, None), (3, ""), (4, " \n "), (5, "no no no no no"), (6, "é é é é é é"),
        (None, "a " * 30_000), (6, "é é é é é é"), (7, prose(1, 4000)), (8, "a b " * 6 + "A b"),
    ]
    rows = periodic_runs.periodic_runs(frame(spark, texts), "doc_id", F.col("text")).collect()
    got = Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in rows)
    assert got == Counter([
        (1, ((1, 8, 2),), "x a b y"), (2, (), ""), (3, (), ""), (4, (), ""), (5, (), "no no no no no"),
        (6, ((0, 6, 1),), "é"), (None, ((0, 30_000, 1),), "a"), (6, ((0, 6, 1),), "é"), (7, (), prose(1, 4000)),
        (8, ((0, 6, 1),), "a b A b"),
    ])
    assert periodic_runs.periodic_runs(frame(spark, []), "doc_id", F.col("text")).count() == 0


def test_run_report_names_the_longest_run(spark):
    text = "a a a a a a b c b c b c b c b c d"
    (row,) = queries.run_report(frame(spark, [(1, text)])).collect()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 6, 10, 2, 5000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,10,2\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"a b c d").hexdigest()


# ------------------------------------------------------------------ personal data


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_personal_data_matches_the_plain_patterns():
    rng = random.Random(4)
    pieces = ["a", "b.c", "@", "@x.y", "_", ".", "-", " ", "1", "255", "256", "00012", "1.2.3.4", "+", "+1 (", ")", "é",
              "4111111111111111", "4111 1111-1111 1111", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        assert disclosure.personal_data(text) == by_pattern(text), text


def test_terms_that_reveal_an_address(spark):
    about = [f"{prose(i, 12)} write to falcon at jo@mail.test or {prose(i + 100, 12)}" for i in range(6)]
    others = [prose(i + 300, 30) + " write to or at" for i in range(80)]
    copies = ["one text about heron and amy@mail.test only"] * 9
    texts = list(enumerate([*about, *others, *copies, None, "", "falcon alone"]))
    found = {r["doc_id"]: r["spans"] for r in disclosure.sensitive_spans(frame(spark, texts), "doc_id", F.col("text")).collect()}
    assert len(found) == len(texts)
    for i, text in texts[:6]:
        address, term = text.index("jo@mail.test"), text.index("falcon")
        assert ("email", address, address + 12) in map(tuple, found[i])
        assert [text[s["start"] : s["end"]] for s in found[i] if s["kind"] != "email"] == ["falcon"]
        assert "falcon" not in disclosure.sanitised(text, found[i]) and "jo@" not in disclosure.sanitised(text, found[i])
    # Copies of one text are no evidence, and texts without personal data are left alone.
    assert all(len(found[i]) == ("@" in (text or "")) for i, text in texts[6:])
    assert disclosure.sensitive_spans(frame(spark, []), "doc_id", F.col("text")).count() == 0


def test_sanitised_text():
    spans = [{"kind": "email", "start": 3, "end": 8}, {"kind": "generalised", "start": 9, "end": 12}, {"kind": "card", "start": 5, "end": 8}]
    assert disclosure.sanitised("at a@b.c Ab3 end", spans) == "at [email] Aa0 end"
    assert disclosure.sanitised(None, []) is None
