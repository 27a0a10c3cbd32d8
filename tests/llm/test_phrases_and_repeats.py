"""Collocations, repetition and hard negatives against plain readings of their definitions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from deskpulse.llm import collocations, hard_negatives, repetition


def brute_collocations(rows: list[tuple], threshold: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            for n in range(1, 6):
                own.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) >= 2 and a >= threshold}
        inner = {}
        for p, a in phrases.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inner[p[i : i + n]] = max(a, inner.get(p[i : i + n], 0))
        scored = []
        for p, a in phrases.items():
            if inner.get(p, 0) < a:
                score, k = min((1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored), 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, f[()], -score))
    return sorted(found)


def test_collocations_match_counting_all_phrases(spark, monkeypatch):
    # Few counters and early flushes, so that summaries are lowered and merged.
    monkeypatch.setattr(collocations, "COUNTED", 500)
    draw = random.Random(8)
    words = ["New", "york", "é", "THE", "of", "a#b", "x", *(f"w{i}" for i in range(300))]
    rows = []
    for _ in range(150):
        text = "".join(draw.choices(words, weights=[9] * 7 + [1] * 300)[0] + draw.choice([" ", " ", "\t ", ". ", "\n", " New York é "]) for _ in range(60))
        rows.append((text, draw.choice(["en", "en", "fr", None, "und"])))
    rows += [(None, "en"), ("", "de"), (" .\n", None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit(1)).withColumn("n", F.lit(1))
    found = collocations.collocations(docs.repartition(5), threshold=12)
    expected = brute_collocations(rows, 12)
    assert len(expected) > 30 and sorted(map(tuple, found.collect())) == expected
    best = collocations.collocations(docs, threshold=12, top=2)
    assert sorted(map(tuple, best.collect())) == [r for r in expected if r[1] <= 2]
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_summaries_keep_everything_frequent():
    draw = np.random.default_rng(2)
    for counters in (4, 300, 1500):
        keys = np.concatenate([draw.integers(0, 3000, 40_000), np.repeat(np.arange(5000, 5030), 100), np.full(30_000, 7)])
        draw.shuffle(keys)
        summary = collocations.Summary(100, counters)
        for part in np.array_split(keys, 40):
            summary.merge(part, np.ones(len(part), np.int64))
        found = set(summary.frequent().tolist())
        assert {k for k, n in Counter(keys.tolist()).items() if n >= 100} <= found
        # Twice the mass divided by the threshold is 1460.
        assert summary.lowered < 100 and (counters < 1460 or len(summary.keys) <= counters == summary.counters)


def brute_repetition(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n, longest, covered = len(words), 0, {3: set(), 5: set()}
    for i in range(n):
        for j in range(n):
            run = 0
            while i != j and max(i, j) + run < n and words[i + run] == words[j + run]:
                run += 1
            longest = max(longest, run)
            for least, hit in covered.items():
                if run >= least:
                    hit.update(range(i, i + run))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered[3]), longest, covered[5]


def test_repetition_matches_comparing_all_suffixes(spark):
    draw = random.Random(1)
    texts = [None, "", " \n ", "a", "a a", "A a é é é é é", "x\nx\n x\n\nx y\n#<é>\nx y", "a b " * 30]
    for _ in range(200):
        size = draw.choice([3, 10, 60])
        texts.append("".join(draw.choice("abcéD") + draw.choice([" ", "\n", "  ", "\t"]) for _ in range(size)))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, repeats int").coalesce(2)
    limits = repetition.RepetitionLimits(run_words=5, covered_percent=50, longest_words=9)
    found = docs.select("text", repetition.repetition(F.col("text"), limits).alias("m"))
    for r in found.select("text", "m", repetition.repeats_little(F.col("m"), limits).alias("kept")).collect():
        *counts, covered = brute_repetition(r["text"])
        assert list(r["m"])[:6] == counts
        assert {i for s in r["m"]["repeats"] for i in range(s["start"], s["end"])} == covered
        assert r["kept"] == (counts[5] <= 9 and 2 * len(covered) <= counts[0])
    assert docs.limit(0).select(repetition.repetition(F.col("text"))).count() == 0


def test_very_long_repeats_are_measured():
    # A hundred thousand words that are said twice, and a word said a hundred thousand times.
    run = np.arange(100_000)
    assert repetition.repeat_lengths(np.concatenate([run, [-1], run])).max() == 100_000
    assert repetition.repeat_lengths(np.zeros(100_000, int)).tolist() == [99_999, *range(99_999, 0, -1)]


def test_hard_negatives_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 9)
    monkeypatch.setattr(hard_negatives, "TABLE_ANCHORS", 4)
    monkeypatch.setattr(hard_negatives, "SCORED_ROWS", 50)
    draw = random.Random(6)
    for largest in (3, 10**6):
        rows = [(i, draw.choice("abc"), [draw.randint(-largest, largest + 1) for _ in range(draw.choice([11, 11, 8]))]) for i in range(300)]
        odd = [(900, "a", None), (901, None, [1] * 11), (902, "a", [1, None]), (None, "a", [9] * 11), (903, "alone", [5] * 11)]
        table = spark.createDataFrame([*rows, *odd], "vec_id long, label string, vector array<long>").withColumn("rank", F.lit(0))
        found = hard_negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 7 == 0)
        expected = []
        rows.append(odd[-1])
        for i, label, vector in rows:
            if i % 7:
                continue
            scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), j, k == label) for j, k, v in rows if j != i)
            for score, positive, _ in [x for x in scored if x[2]][:5]:
                able = [x for x in scored if not x[2] and -50 * score <= -100 * x[0] <= -95 * score][:3]
                expected += [(i, positive, rank, j, -score, -s) for rank, (s, j, _) in enumerate(able, 1)]
        assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_packed_scores_are_exact():
    draw = np.random.default_rng(4)
    a, b = draw.integers(-256, 256, (30, 64)), draw.integers(-256, 256, (7, 64))
    assert (hard_negatives.scores(hard_negatives.pack_planes(a, 9), hard_negatives.subset_sums(b, np.int32)) == a @ b.T).all()
