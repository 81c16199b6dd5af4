"""Tokenizing, packing, token files and totals; all texts are made up for the tests."""

import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import packing, token_store, token_totals, tokens
from meterflow.session import work_dir

ODD = ["", None, " ", "a  b", "\n\n x", "it's a don't, e.g. x...y", "İstanbul ΣΑΣ word", "a\x1cb \x1c!", "<|endoftext|> x",
       "naïve, café*** 12,3 x.5", "tab\tx 　 y", "a\x00b", "word.\nNext ,x 'll we'll", "日本語 テキスト。", "é Å b",
       "x" * 5000, "two words", "two words", "ª µm Ω"]


@pytest.mark.parametrize("name", [tokens.BYTE_BPE, tokens.WORD_BPE])
def test_ids_equal_the_tokenizers(name):
    encoder = tokens.WordEncoder(tokens.tokenizer_json(name), max_words=40)
    whole = lambda t: encoder.tokenizer.encode(t or "", add_special_tokens=False).ids
    for texts in (ODD, [t for t in ODD if t and t.isascii() and t.split() == t.split(" ")], ODD[::-1]):
        flat, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [x.tolist() for x in np.split(flat, np.cumsum(counts)[:-1])] == [whole(t) for t in texts]


@pytest.mark.parametrize("name", [tokens.BYTE_BPE, tokens.WORD_BPE])
def test_new_words_are_encoded_together(name):
    """Not one by one, which took most of the time; words are random letters, some accented."""
    letters = np.random.default_rng(3).choice(list("aeinorstlkEÄéßøÿ"), (3000, 7))
    words = ["".join(w[:1 + i % 7]) for i, w in enumerate(letters)]
    texts = [" ".join(words[:1500]) + ".", "\n".join(words[1000:2000]), ", ".join(words[2000:])]
    encoder, calls = tokens.WordEncoder(tokens.tokenizer_json(name)), []
    sys.setprofile(lambda frame, event, call: event == "c_call" and calls.append(call.__name__))
    try:
        flat, counts = encoder.encode(pa.array(texts))
    finally:
        sys.setprofile(None)
    assert 0 < sum("tokenize" in c or "encode" in c for c in calls) < 20
    for got, text in zip(np.split(flat, np.cumsum(counts)), texts):
        assert got.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, unit string, start int")


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("texts", [ODD, ODD + ["many words " * 1300] * 40, ["one two three " * 4000] + ["a b c d " * 300] * 7, []])
def test_packing_covers_every_id_once(spark, texts):
    definition = tokens.tokenizer_json(tokens.WORD_BPE)
    tokenizer = tokens.WordEncoder(definition).tokenizer
    got = packing.pack(documents(spark, texts), definition).toPandas()
    known = {}
    for i, text in enumerate(texts):
        if text not in known:
            known[text] = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for piece in got[got.doc_id == i].sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(known[text]))
            at += piece.length
            assert piece.ids_crc32 == checksum(known[text][piece.start:at])
        assert at == len(known[text])
    got = got.sort_values(["sequence_id", "offset"])
    assert (got.groupby("sequence_id").length.cumsum() - got.length == got.offset).all()
    sizes = got.groupby("sequence_id").length.sum()
    assert (sizes <= 4096).all()
    if len(sizes) > 20:
        assert sizes.sum() / (4096 * len(sizes)) > 0.95


def lengths_of(kind):
    rng = np.random.default_rng(8)
    if kind == "mixed":
        long = np.minimum(rng.lognormal(6, 1, 3000).astype(int) + 1, 4096)
        return np.where(long > 128, -(-long // 8) * 8, long)
    return np.full(5000, int(kind))


@pytest.mark.parametrize("kind", ["mixed", "1", "9", "17", "10"])
def test_least_squares_places_most_pieces(kind):
    counts = np.bincount(lengths_of(kind), minlength=4097)
    plan = packing.plan_sequences(counts, 4096)
    slots = plan.slots
    assert np.array_equal(np.bincount(slots[:, 0], slots[:, 2], 4097) + np.bincount(plan.ribbon[:, 0], plan.ribbon[:, 2], 4097), counts)
    assert plan.solved > 0.5 * counts.sum()
    filled = (slots[:, 0] * slots[:, 2]).sum() / (4096 * max(1, plan.ribbon_sequence))
    assert filled > 0.95


def test_repeats_are_the_least_squares_ones():
    """No way in use could change, and no other could join, to bring the histogram closer."""
    counts = np.bincount(lengths_of("mixed"), minlength=4097)
    ways = packing.fill_ways(counts, 4096)
    a, m, b, n = ways.T
    assert ((a * m + b * n <= 4096) & (a * m + b * n > np.where(n, 4088, 4013))).all()
    repeats = packing.fit_repeats(ways, counts)
    off = counts - np.bincount(a, m * repeats, 4097) - np.bincount(b, n * repeats, 4097)
    slope = (m * off[a] + n * off[b]) / np.sqrt(m * m + n * n)
    assert (repeats >= 0).all() and np.abs(slope[repeats > 0]).max() < 0.01
    assert np.linalg.norm(off) < 0.2 * np.linalg.norm(counts)


def test_wavelet_matrix():
    ids = np.random.default_rng(1).zipf(1.3, 3000) % 50_000
    matrix, docs, counts = token_store.from_bytes(token_store.to_bytes(ids, np.array([5, 9]), np.array([1000, 2000])))
    assert (matrix.decode() == ids).all() and docs.tolist() == [5, 9] and counts.tolist() == [1000, 2000]
    for at in (0, 17, 511, 512, 2999):
        assert matrix.access(at) == ids[at] and matrix.rank(int(ids[at]), at) == (ids[:at] == ids[at]).sum()
    for token in (1, 2, 49_999, 70_000):
        places = np.flatnonzero(ids == token).tolist()[:20]
        assert [matrix.select(token, k) for k in range(len(places))] == places
    assert matrix.select(70_000, 0) == -1 and token_store.WaveletMatrix.build(np.zeros(0, int)).decode().size == 0


@pytest.mark.parametrize("texts", [ODD, []])
def test_token_files_hold_every_document(spark, texts):
    definition, folder = tokens.tokenizer_json(tokens.BYTE_BPE), work_dir(spark, "test-tokens")
    shards = token_store.write_tokens(documents(spark, texts), folder, definition, shard_tokens=50)
    tokenizer, at = tokens.WordEncoder(definition).tokenizer, 0
    for row, text in zip(token_store.read_documents(spark, folder, shards).orderBy("doc_id").collect(), texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(row)[1:] == (at, len(ids), checksum(ids))
        at += len(ids)


def test_totals_follow_signed_changes(spark, tmp_path):
    folder = str(tmp_path / "sums")
    schema = "change string, source string, lang string, tokenizer string, tokens long, old_tokens long"
    first = spark.createDataFrame([("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None),
                                   ("insert", None, "de", "v1", 7, None)], schema)
    second = spark.createDataFrame([("delete", "a", "en", "v1", 5, None), ("revise", "a", "en", "v1", 12, 10),
                                    ("delete", None, "de", "v1", 7, None)], schema)
    for batch, changes in (("1", first), ("2", second), ("1", first)):  # the first is committed again
        token_totals.commit(changes, folder, batch)
    assert [tuple(r) for r in token_totals.totals(spark, folder).collect()] == [("a", "en", "v1", 1, 12)]
