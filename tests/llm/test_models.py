"""Learned operators, mixing and neighbours; all texts, pages and vectors are made up for the tests."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from meterflow.llm import html_text, language_id, mixing, neighbours, quality

WORDS = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["xyxy", "zwzw", "qvqv"]}


def speech(lang, n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "m"]) for _ in range(n))


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    scores, change, sizes = rng.normal(size=(4, 2, 3)), rng.normal(size=(3, 3)), np.array([4, 2])
    found = language_id.marginals(scores, sizes, change)[2]
    for chain, size in enumerate(sizes):
        want = np.zeros((4, 3))
        for path in itertools.product(range(3), repeat=int(size)):
            weight = math.exp(sum(scores[t, chain, y] for t, y in enumerate(path)) + sum(change[a, b] for a, b in zip(path, path[1:])))
            for t, y in enumerate(path):
                want[t, y] += weight
        want[:size] /= want[:size].sum(axis=1, keepdims=True)
        assert np.allclose(found[:, chain], want)


def test_languages(spark):
    known = [(i, speech(lang, 80, i), lang) for i in range(0, 60, 2) for i, lang in ((i, "aa"), (i + 1, "bb"))]
    odd = [(100, None, "aa"), (101, "", None), (102, "123 !?", "bb"), (103, speech("aa", 20_000, 5), None),
           (104, speech("bb", 90, 6) + " " + speech("aa", 30, 7), None), (105, "—", None)]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    got = {r["doc_id"]: r for r in language_id.label_languages(docs, docs.where("doc_id < 60")).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in known)
    assert [got[i]["lang_pred"] for i in range(100, 106)] == ["und", "und", "und", "aa", "bb", "und"]
    assert 0.6 < got[104]["score"] < 0.9  # the passage in the other language is seen
    assert {r["doc_id"] for r in language_id.drop_unknown(docs).collect()} == set(range(60)) | {103, 104}
    untaught = {r["doc_id"]: r["lang_pred"] for r in language_id.label_languages(docs, docs.where("false")).collect()}
    assert all(untaught[i] == ("und" if i in (100, 101, 102, 105) else None) for i in untaught)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string")).withColumn("doc_id", F.lit(None).cast("long"))
    assert language_id.drop_unknown(unlabelled).count() == 62
    assert language_id.label_languages(docs.where("false"), docs).count() == 0


def test_long_texts_are_labelled_in_parts():
    known = [speech(lang, 80, i) for i in range(20) for lang in ("aa", "bb")]
    model = language_id.fit(pa.array(known), ["aa", "bb"] * 20)
    texts = pa.array([speech("aa", 3000, 1) + " " + speech("bb", 1000, 2), None, speech("bb", 50, 3), "x" * 9000, ""])
    parts = list(language_id.in_slices(texts, 4000))
    assert sum(len(rows) for rows, _ in parts) > len(texts) and all(sum(map(len, filter(None, t.to_pylist()))) <= 8000 for _, t in parts)
    for row in (0, 3):
        assert "".join(t[0].as_py() for rows, t in parts if len(rows) == 1 and rows[0] == row) == texts[row].as_py()
    assert np.allclose(language_id.label_texts(texts, model)[[0, 2]], [[0.75, 0.25], [0, 1]], atol=0.02)


def test_pipeline_keeps_odd_documents_whole(spark, tmp_path, monkeypatch):
    import corpus_pipeline
    texts = [speech("aa", 40, 1)] * 3 + [None, "", "12 34", speech("bb", 6000, 2)] + [speech("bb", 40, i) for i in range(30)]
    docs = spark.createDataFrame([(i, t, None if i % 5 else "aa", f"s{i % 2}") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string").withColumn("_copies", F.lit("clash"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert {0, 6} | set(range(7, 37)) >= set(got.doc_id) and len(set(got.doc_id)) > 16
    assert (got.groupby("sequence_id").length.sum() <= 4096).all()


def test_every_labelled_language_is_learned(spark):
    def text(k):
        a, b = chr(97 + k % 26), chr(97 + (k + 1 + k // 26) % 26)
        return f"{a}{b}{a}{b} {a}{b}{b} {b}{a}{a} " * 15
    docs = spark.createDataFrame([(i, text(i % 70), f"l{i % 70}") for i in range(280)], "doc_id long, text string, lang string")
    got = language_id.label_languages(docs, docs).collect()
    assert all(r["lang_pred"] == f"l{r['doc_id'] % 70}" for r in got)


def test_mix_meets_its_weights(spark):
    rows = [(i, "big" if i % 10 else None, "w " * (i % 7 + 1)) for i in range(3000)] + [(3000, "big", None), (3001, "big", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("copies", F.lit("clash"))
    got = mixing.mix(docs, target_entropy=0.99, max_repeats=10, block_words=500).toPandas()
    assert len(got) == len(rows)
    total = got.words.sum()
    for _, part in got.groupby(got.source.fillna("none")):
        assert abs((part.words * part.copies).sum() - part.weight.iloc[0] * total) <= 7
    weights = got.groupby(got.source.fillna("none")).weight.first()
    assert abs(-(weights * np.log(weights)).sum() - 0.99 * math.log(2)) < 1e-3
    limited = mixing.mix(docs, target_entropy=1.0, max_repeats=2, block_words=500).toPandas()
    assert limited.copies.max() == 2
    drawn = mixing.draw_mix(docs)
    assert drawn.columns == docs.columns and drawn.count() > 0
    assert mixing.mix(docs.where("false")).count() == 0


def test_texts_without_blanks_count_in_full(spark):
    texts = ["日本語のテキスト" * 50, "ภาษาไทย" * 50, "one two three " * 50, "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = [r[0] for r in docs.orderBy("doc_id").select(mixing.tokens_in(F.col("text"))).collect()]
    assert got == [800, 350, 200, 1, 1]


def test_documents_that_share_an_id_are_drawn_one_by_one(spark):
    rows = [(None if i % 2 else 7, "big" if i % 10 else "small", f"text {i}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    copies = mixing.mix(docs).groupBy("source", "draw").sum("copies").toPandas()
    drawn = mixing.draw_mix(docs).groupBy("text").count().toPandas()
    assert len(copies) == 1000
    assert sorted(drawn["count"]) == sorted(c for c in copies["sum(copies)"] if c)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 8))
    vectors = centres[rng.integers(0, 30, 1500)] + 0.3 * rng.normal(size=(1500, 8))
    vectors[300:600] = vectors[300]  # a group of copies larger than a result
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), (2080, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("clash"))
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, part in got.groupby("query_id"):
        part = part.sort_values("rank")
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        assert part["rank"].tolist() == list(range(1, 21)) and query not in set(part.vec_id)
        assert np.allclose(part.score, scores[part.vec_id])
        hits += len(set(order) & set(part.vec_id))
    assert got.query_id.nunique() == 75 and hits / (75 * 20) >= 0.9
    few = neighbours.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert len(few) == 2 and neighbours.nearest(table.where("false"), F.lit(True)).count() == 0


def test_every_query_gets_all_its_neighbours_from_some_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 100)
    vectors = np.random.default_rng(4).normal(size=(3000, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, recall=0.6).toPandas()
    assert got.groupby("query_id").size().tolist() == [20] * 150
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    edge = np.sort(scores, axis=1)[:, -20]
    assert 0.4 < (got.score >= edge[got.query_id // 20] - 1e-9).mean() < 0.9  # only some leaves were searched


def test_grades_follow_the_ratings(spark):
    def text(i):
        good = speech("aa", 60, i)
        return (good + " vile nasty", good.upper().replace(" ", "!! "), good)[i % 3]
    docs = spark.createDataFrame([(i, text(i), 1) for i in range(600)] + [(900, None, 1), (901, "", 1)], "doc_id long, text string, selected int")
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 0)) for i in range(300)] + [(301, None, 1)], "doc_id long, quality int, toxic int")
    got = quality.grade_documents(docs, labels).toPandas().set_index("doc_id")
    held = got.loc[300:599]
    assert len(got) == 602 and ((held.expected_grade.round() == held.index % 3).mean() > 0.97)
    assert (got.p_acceptable >= got.p_good).all()
    assert quality.grade_documents(docs, labels.where("false")).select("p_good").distinct().count() == 1


def page(i):
    body = "".join(f"<p>{speech('aa', 12, 10 * i + k)} &amp; more" for k in range(3))
    return (f"<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/x'>{speech('bb', 1, i)}</a></ul></nav>"
            f"<article><h1>Head\n {i}</h1>{body}</article><footer>&copy; {speech('bb', 3, i)}</footer></body></html>")


def test_article_text(spark):
    pages = [(i, "u", page(i)) for i in range(120)] + [(500, None, None), (501, "u", ""), (502, "u", "<<<p"), (503, "u", "<p" + "x" * 30_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = {r["page_id"]: r for r in html_text.extract_text(table).collect()}
    for i in range(120):
        want = f"Head {i} " + " ".join(speech("aa", 12, 10 * i + k) + " & more" for k in range(3))
        assert (got[i]["text"], got[i]["n_chars"]) == (want, len(want))
    assert got[500]["text"] == got[501]["text"] == "" and len(got) == len(pages)
    assert html_text.extract_text(table.where("false")).count() == 0


def test_articles_in_other_layouts():
    """Learned from one layout, the network keeps the article and drops comments in others; both use the same words."""
    model = html_text.fit([html_text.page_blocks(page(i)) for i in range(200)])
    article = [speech("aa", 30, k) for k in range(900, 905)]
    body = "".join(f"<p>{p}</p>" for p in article)
    said = "".join(f"<div><p>{speech('aa', 12, k)}</p></div>" for k in range(910, 913))
    menu, foot = "<ul><li><a href='/x'>Home</a></ul>", "<footer>&copy; us</footer>"
    for html in (f"<table><tr><td>{menu}</td><td>{body}</td></tr></table>", f"<div>{menu}</div><div><div>{body}</div></div>",
                 f"<nav>{menu}</nav><article class='comment form'>{body}</article>",
                 f"<nav>{menu}</nav><article>{body}<div id='disqus_thread'>{said}</div></article>",
                 f"<nav>{menu}</nav><main>{body}</main><div class='comments'>{said}</div>"):
        blocks = html_text.page_blocks(f"<html><body>{html}{foot}</body></html>")
        kept = html_text.article_blocks(blocks, model.score([html_text.describe(blocks, {})])[0])
        assert [b[1] for b, k in zip(blocks, kept) if k] == article, html[:60]


def test_only_hidden_elements_are_hidden():
    text = lambda page: [b[1] for b in html_text.page_blocks(page)]
    assert text("<p>one <svg class='a>b'/>two</p><p>three</p>") == ["one two", "three"]
    assert text("<p>one <svg/>two <svg a='/'><path d=''/>no</svg>three</p>") == ["one two three"]
    assert text("<title-bar>one</title-bar><select-box>two</select-box><p>three</p>") == ["one", "two", "three"]
    assert text("<title>no</title><script src='x'/>no</script><p>one</p>") == ["one"]


def test_all_words_of_a_block_count():
    ends = [" ".join(["same"] * 20)] * 2
    blocks = [(("p",), word.join(ends), 0.0) for word in (" lorem ", " ipsum ")]
    one, other = html_text.describe(blocks, {})[0]
    assert one.tolist() != other.tolist() and len(one) == len(other) == 3  # the path and two words


def test_long_texts_are_learned_from(spark):
    pages = [(i, "u", page(i) + "<!--" + "x" * 20_000 + "-->") for i in range(120)]
    got = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).toPandas()
    assert all(t.startswith(f"Head {i} ") and "xyxy" not in t and "zwzw" not in t for i, t in zip(got.page_id, got.text))
    texts = [(i, speech(("aa", "bb")[i % 2], 5000, i), ("aa", "bb")[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert {(r["doc_id"] % 2, r["lang_pred"]) for r in language_id.label_languages(docs, docs).collect()} == {(0, "aa"), (1, "bb")}
    labels = docs.selectExpr("doc_id", "1 AS quality", "int(doc_id % 2) AS toxic")
    assert all(r["selected"] == (r["doc_id"] % 2 == 0) for r in quality.grade_documents(docs, labels).collect())


def test_network_slopes_equal_differences():
    """The steepest slopes of every group of weights equal the change of the likelihood for a small step."""
    blocks = html_text.page_blocks(page(1))
    shown, gold = [html_text.describe(blocks, {})], np.array([html_text.plain_label(b[0]) for b in blocks], np.float32)
    fresh, steps = html_text.Labeller, {}
    fresh().score(shown, [gold], steps)
    for name, of in {"out": lambda m: m.out, "a": lambda m: m.gates[0], "b": lambda m: m.gates[1], "w": lambda m: m.words}.items():
        for at in np.argsort(steps[name], axis=None)[-4:]:
            likely = []
            for step in (0.02, -0.02):
                model = fresh()
                of(model).reshape(-1)[at] += step
                likely.append(np.log(np.abs(1 - gold - model.score(shown)[0])).mean())
            slope = np.sqrt(steps[name].reshape(-1)[at])
            assert abs(abs(likely[0] - likely[1]) / 0.04 - slope) < 0.03 * slope + 2e-4


def test_network_learns():
    """The labeller's learning step lowers its error."""
    blocks = html_text.page_blocks(page(1))
    shown = [html_text.describe(blocks, {})]
    gold = [np.array([html_text.plain_label(b[0]) for b in blocks], np.float32)]
    model, steps = html_text.Labeller(), {}
    error = lambda: float(-np.log(np.abs(1 - gold[0] - model.score(shown)[0])).mean())
    before = error()
    for _ in range(20):
        model.score(shown, gold, steps)
    assert error() < before / 2


def test_word_features_do_not_depend_on_the_batch():
    alone = language_id.find_words(pa.array(["Élan vital"]))
    both = language_id.find_words(pa.array(["abc", "Élan vital", None]))
    assert both.features[-len(alone.features):].tolist() == alone.features.tolist()
