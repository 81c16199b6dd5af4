"""Top-k search, resampling towards a target and spelling variants, against plain versions; all input is made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from meterflow.llm import resampling, spelling, topk_search

ODD = [(9001, None), (9002, ""), (9003, " \n-- "), (None, "one two three four"), (9004, "Éa " * 30), (9004, "Éa " * 30), (9005, "word " * 9000)]


def test_best_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "GROUP", 400)
    monkeypatch.setattr(topk_search, "BLOCK", 30)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 6)) * (rng.random((900, 6)) < 0.7)
    vectors[200:300] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, [0.0] * 6), (1020, [1e-3, -1e-3])]
    out = [(1040, None), (1060, [math.nan] * 6), (1080, [None] * 6), (1100, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + out, "vec_id long, embedding array<double>").withColumn("rank", F.lit("clash"))
    got = topk_search.top_scores(table, F.col("vec_id") % 20 == 0).collect()
    weights = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(weights[a], weights[b]))
    want = {(q, rank, i, -s) for q in weights if q % 20 == 0
            for rank, (s, i) in enumerate(sorted((-score(q, i), i) for i in weights if i != q)[:20], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert topk_search.top_scores(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert topk_search.top_scores(table.where("false"), F.lit(True)).count() == 0


def test_run_checksums_equal_direct_ones():
    texts = [["ab", "c", "wörld" * 40], [], ["x"], ["to", "be", "or", "not", "to", "be"]]
    encoded = [[w.encode() for w in t] for t in texts]
    for most in (1, 2, 4):
        found, owner = resampling.run_checksums(encoded, most)
        assert sorted(zip(owner.tolist(), found.tolist())) == sorted(
            (i, zlib.crc32(b" ".join(t[k:k + n]))) for i, t in enumerate(encoded) for n in range(1, most + 1) for k in range(len(t) - n + 1))


def resampled(docs, target, most, percent, least):
    words = lambda text: re.findall("[^\x00-/:-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = lambda text: [zlib.crc32(" ".join(w[k:k + n]).encode()) % 10_000 for w in [words(text)]
                         for n in range(1, most + 1) for k in range(len(w) - n + 1)]
    s, t = Counter(b for _, text in docs for b in runs(text)), Counter(b for text in target for b in runs(text))
    size, aim, out = sum(s.values()), sum(t.values()), []
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (size + 10_000) / ((s[b] + 1) * (aim + 10_000)))) for b in runs(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([len(words(text)) < least, -score, doc_id if doc_id is not None else -1, len(gains), weight])
    out.sort()
    drawn = sum(not x[0] for x in out) * percent // 100
    return sorted((i, n, w, -s, k if k <= drawn else -1) for k, (_, s, i, n, w) in enumerate(out, 1))


def test_resampling_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_PART", 5000)  # the long text comes in parts
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choice(["alpha", "Beta", "gamma7", "déjà", "x"]) for _ in range(rng.randint(0, 60)))) for i in range(300)] + ODD
    target = ["alpha beta. Alpha", None, "", "déjà-vu"]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")),
              spark.createDataFrame([(t,) for t in target], "text string"))
    for most in (1, 3):
        got = resampling.resample(*frames, percent=25, run_words=most).drop("n_words").fillna(-1).collect()
        assert sorted(tuple(r[c] for c in ("doc_id", "n_features", "weight", "score", "rank")) for r in got) == resampled(docs, target, most, 25, 20)
    assert resampling.resample(frames[0].where("false"), frames[1]).count() == 0
    assert resampling.resample(frames[0], frames[1].where("false")).where("rank IS NOT NULL").count() > 0


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    return (sum(x != y for x, y in zip(a, b)) == 1 if len(a) == len(b)
            else len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b))))


def grouped(counts):
    near = {w: sorted((-counts[v], v) for v in counts if one_apart(w, v)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * counts[w] else None for w in counts}

    def root(word):
        return word if form[word] is None else root(form[word])
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_spellings_equal_all_pairs(spark, monkeypatch):
    for name, small in (("SAMPLE", 100), ("BOX_WORDS", 60), ("_BLOCK", 25), ("LEAF", 8)):
        monkeypatch.setattr(spelling, name, small)
    rng = random.Random(5)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 6))) for _ in range(600)}
    words |= {"letters", "leters", "letter", "lettres", "x" * 70, "x" * 71, "x" * 70 + "y", "x" * 300, "x" * 299 + "y", "日本語", "日本"}
    words |= {"aaaabbbb"[k:] + "aaaabbbb"[:k] for k in range(8)}
    counts = {w: 10 ** rng.randint(0, 4) * rng.randint(1, 3) for w in sorted(words)}
    table = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 5)], "word string, n long").withColumn("form", F.lit("clash"))
    got = spelling.group_spellings(table).collect()
    assert {tuple(r) for r in got} == grouped(counts) and len(got) == len(counts)
    assert spelling.group_spellings(table.where("false")).count() == 0


def test_word_counts_with_planted_errors(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_PART", 100)
    docs = [(i, f"Reading readings; Élévation×{i} STRASSENBAHN x1 " * 3) for i in range(200)] + ODD
    want = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            want[run if mark % 31 else run[:mark % len(run)] + run[mark % len(run) + 1:]] += 1
    got = spelling.count_words(spark.createDataFrame(docs, "doc_id long, text string"), drop_one_in=31).collect()
    assert {r["word"]: r["n"] for r in got} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2} and len(got) > 8
