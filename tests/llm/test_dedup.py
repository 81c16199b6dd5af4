"""Duplicate operators against brute force; all texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import xxhash

from meterflow.llm import exact_dedup, simhash_dedup
from meterflow.llm.components import components

SCHEMA = "doc_id long, text string, keep_id string, component_id int"
ODD = ["", None, " ", "a b", "a  b", "a\t\nb", "A b", "a b c", "x" * 50_000, "x" * 50_000 + "y", "é   é", "\x0b", "a", "ab"]


def rows():
    return [(i, ODD[i % len(ODD)], "clash", None) for i in range(3 * len(ODD))] + [(None, "a b", None, 1), (0, "", None, 2)]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_groups(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    groups = {}
    for i, text, *_ in rows():
        groups.setdefault(normal(text), []).append(i)
    want = sorted((str(i), min(x for x in ids if x is not None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)
    for held in (exact_dedup.MAX_BYTES, 100):  # with the small limit, subtrees leave the tries early
        got = exact_dedup.exact_groups(docs, held).collect()
        assert sorted((str(r["doc_id"]), r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)


def test_drop_copies_keeps_one_of_each_text(spark):
    # Ids repeat or are missing, with equal and with other texts.
    more = [(0, "new", "clash", 3), (0, "new", "clash", 3), (1, "a  b", None, None), (None, "b", None, 5), (None, "b", None, 6), (None, "c", None, 7)]
    for some in (rows()[:-2], rows() + more):
        docs = spark.createDataFrame(some, SCHEMA)
        kept = exact_dedup.drop_copies(docs)
        assert kept.columns == docs.columns
        got = kept.collect()
        assert sorted(normal(r["text"]) for r in got) == sorted({normal(r[1]) for r in some})
        assert all(tuple(r) in some for r in got)


def test_drop_near_copies_decides_rows_that_share_an_id(spark):
    words = [" ".join(random.Random(k).choices("abcdefghijklmnop", k=200)) for k in range(4)]
    near = words[0] + " end"
    some = [(3, words[0]), (None, near), (None, words[1]), (3, words[2]), (5, near), (5, words[3]), (5, words[3]), (3, near)]
    docs = spark.createDataFrame(some, "doc_id long, text string")
    groups = {(r["doc_id"], r["text_hash"]): r["component_id"] for r in simhash_dedup.near_groups(docs).collect()}
    assert len(groups) == 7 and sorted(str(c) for c in groups.values()) == ["3", "3", "3", "3", "3", "5", "None"]
    got = [tuple(r) for r in simhash_dedup.drop_near_copies(docs).collect()]
    assert len(got) == 4 and {t for _, t in got} - {near, words[0]} == set(words[1:])
    assert all(i == 3 for i, t in got if t in (near, words[0]))


def test_trie_against_a_dictionary():
    rng, want, trie = random.Random(1), {}, exact_dedup.RadixTrie()
    for i in rng.sample(range(5000), 3000):
        text = bytes(rng.choices(b"ab", k=rng.randint(0, 9)))
        trie.add(text, i)
        low, n = want.get(text, (i, 0))
        want[text] = min(low, i), n + 1
    got = {}
    while trie.top:
        got.update({t: (i, n) for t, i, n in trie.pop()})
    assert got == want and trie.held == 0


def slow_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_components(prints, ids):
    root = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return {i: min(x for x, r in zip(ids, root) if r == root[k]) for k, i in enumerate(ids)}


def test_near_groups(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choices(["Ab", "cd", "É", "the", "of", "x1"], k=300)) for _ in range(6)]
    texts = ODD + [b.replace("cd", "dc", k) for b in base for k in range(5)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in simhash_dedup.near_groups(docs).collect()}
    prints = [slow_print(t) for t in texts]
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    assert {i: r["component_id"] for i, r in got.items()} == near_components(prints, list(range(len(texts))))


def test_linked_groups_of_dense_and_scattered_prints():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 7)).tolist())) for _ in range(600)], np.uint64)
    prints = np.unique(np.concatenate([centres[rng.integers(0, 40, 600)] ^ flips, rng.integers(0, 1 << 63, 300, dtype=np.uint64)]))
    want = near_components([int(p) for p in prints], list(range(len(prints))))
    assert simhash_dedup.linked_groups(prints).tolist() == [want[i] for i in range(len(prints))]


def test_shards_hold_every_linked_pair():
    rng = random.Random(4)
    for count in (10, 10**9, 10**12):
        masks = simhash_dedup._agreeing_masks(count, 4, 4096)
        for _ in range(200):
            flips = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(flips & m & (2**64 - 1) == 0 for m in masks)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_groups(docs).count() == simhash_dedup.near_groups(docs).count() == 0
