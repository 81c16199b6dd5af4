"""Language of documents from a linear-chain conditional random field over their words.

Each word gets a score per language from hashed letter groups inside the word and at its
ends, and from the word itself.  Learned transitions say how likely the language changes
between neighbouring words, and the forward-backward method gives each word's
probabilities in its context, so passages in another language are labelled as such.  A
document's language is the one that holds the largest part of its words.

The weights are fitted on a bounded sample of labelled documents.  Since those are labelled
as a whole, some training chains are spliced from two documents to show changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tasks import map_batches, table

UNKNOWN = "und"
#: Bounds of the training sample: documents of each language, and letters of one, which are
#: spread over a longer text.
SAMPLE_DOCS = 400
LEAST_DOCS = 20
#: With more languages than this, each has fewer documents and the features share fewer weights.
MANY_LANGUAGES = 64
SAMPLE_CHARS = 20_000
CHAIN = 64  # words in a chain
SLICE_BYTES = 1 << 20  # of text labelled at once; its features take some sixty times as much memory
_PAIRS, _GROUPS = 1 << 16, 1 << 18  # weights of two-letter groups; of three-letter groups and of words

_FEATURES = _PAIRS + 2 * _GROUPS

# Letters in lower case; anything else in ASCII separates words.
_LETTER = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
_PLACE = np.cumprod(np.full(1 << 12, 0x01000193, np.uint32), dtype=np.uint32)


@dataclass
class Words:
    """Words of several texts: their features one after another, and where each word and text ends."""

    features: np.ndarray
    word_starts: np.ndarray
    text_words: np.ndarray  # words per text


def find_words(texts: pa.Array) -> Words:
    """Features of all words of ``texts``; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    # Joining copies the texts, which utf8_lower needs for slices, and ends each with a blank.
    texts = pc.utf8_lower(pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)))
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    signs = np.concatenate([[np.uint8(32)], _LETTER[data], [np.uint8(32)]])
    at = np.flatnonzero(signs != 32)
    if not len(at):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64))
    starts = np.flatnonzero(signs[at - 1] == 32)
    sizes = np.diff(np.append(starts, len(at)))
    own, before, after = (signs[at + k].astype(np.uint32) for k in (0, -1, 1))
    place = np.arange(len(at)) - np.repeat(starts, sizes)
    names = np.add.reduceat((own + np.uint32(1)) * _PLACE[place % len(_PLACE)], starts, dtype=np.uint32)
    spread = np.uint32(2654435761)
    groups = ((before << 16 | own << 8 | after) * spread) >> np.uint32(14)
    # Per word: its letter pairs and groups, interleaved, and in the end the word itself.
    out = np.empty(2 * len(at) + len(starts), np.int64)
    where = 2 * np.arange(len(at)) + np.repeat(np.arange(len(starts)), sizes)
    out[where] = own << 8 | after
    out[where + 1] = groups + np.uint32(_PAIRS)
    word_starts = 2 * starts + np.arange(len(starts))
    out[np.append(word_starts[1:], len(out)) - 1] = ((names * spread) >> np.uint32(14)) + np.uint32(_PAIRS + _GROUPS)
    in_text = np.searchsorted(at[starts] - 1, ends - ends[0])
    return Words(out, word_starts, np.diff(in_text))


@dataclass
class Model:
    """Weights per feature and language, and of a change from one language to another."""

    languages: list[str]
    weights: np.ndarray
    change: np.ndarray


def marginals(scores: np.ndarray, sizes: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` is (words, chains, languages); chain i uses its first ``sizes[i]`` words.  Returns
    the forward and backward values and each word's probabilities, all zero past a chain's end.
    """
    length = len(scores)
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(change - change.max()).astype(emit.dtype)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[0] = emit[0]
    for t in range(1, length):
        now = forward[t - 1] @ step
        now *= emit[t]
        now /= now.sum(axis=1, keepdims=True)
        forward[t] = now
    inside = np.arange(length)[:, None] < sizes[None, :]
    for t in range(length - 2, -1, -1):
        now = (backward[t + 1] * emit[t + 1]) @ step.T
        now /= now.sum(axis=1, keepdims=True)
        now[~inside[t + 1]] = 1
        backward[t] = now
    both = forward * backward
    both *= (inside / both.sum(axis=2))[:, :, None].astype(emit.dtype)
    return forward, backward * emit, both


def changes(forward: np.ndarray, onward: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Expected number of each change of language between neighbours in whole chains."""
    moves = np.zeros(change.shape)
    step = np.exp(change - change.max())
    for before, after in zip(forward, onward[1:]):
        weight = 1 / ((before @ step) * after).sum(axis=1)
        moves += step * ((before * weight[:, None]).T @ after)
    return moves


def fit(texts: pa.Array, labels: list[str], rounds: int = 4, chains_at_once: int = 256, seed: int = 7) -> Model:
    """Learn the field's weights from texts of one language each, by stochastic gradient steps."""
    languages = sorted(set(labels))
    words = find_words(texts)
    count, total = len(languages), len(words.word_starts)
    few = min(1.0, MANY_LANGUAGES / max(1, count))  # bounds memory
    weights = np.zeros((int(_FEATURES * few), count), np.float32)
    chains_at_once = max(1, int(chains_at_once * few))
    change = np.eye(count)
    if count < 2 or not total:
        return Model(languages, weights, change)
    words.features %= len(weights)
    gold = np.repeat([languages.index(x) for x in labels], words.text_words)
    ends = np.append(words.word_starts[1:], len(words.features))
    squares = np.full_like(weights, 1e-2)
    rng = np.random.default_rng(seed)
    first = np.arange(0, total, CHAIN)
    for _ in range(rounds):
        for some in np.array_split(rng.permutation(first), max(1, len(first) // chains_at_once)):
            at = some[:, None] + np.arange(CHAIN)
            other = rng.permutation(some)[:, None] + np.arange(CHAIN)
            cut = np.where(rng.random(len(some)) < 0.3, rng.integers(1, CHAIN, len(some)), CHAIN)
            at = np.minimum(np.where(np.arange(CHAIN) < cut[:, None], at, other), total - 1)
            flat = at.ravel()
            begin, size = words.word_starts[flat], ends[flat] - words.word_starts[flat]
            before = np.cumsum(size) - size
            used = words.features[np.repeat(begin - before, size) + np.arange(size.sum())]
            scores = np.add.reduceat(weights[used], before, axis=0) / np.sqrt(size)[:, None]
            right = gold[at]
            forward, onward, found = marginals(scores.reshape(*at.shape, count).transpose(1, 0, 2),
                                               np.full(len(some), CHAIN), change)
            moves = changes(forward, onward, change)
            off = -found.transpose(1, 0, 2).reshape(-1, count)
            off[np.arange(len(flat)), right.ravel()] += 1
            off /= np.sqrt(size)[:, None]
            each = np.repeat(np.arange(len(flat)), size)
            touched, slot = np.unique(used, return_inverse=True)
            slope = np.stack([np.bincount(slot, off[each, k], len(touched)) for k in range(count)], axis=1)
            squares[touched] += slope ** 2
            weights[touched] += 0.3 * slope / np.sqrt(squares[touched])
            seen = np.zeros((count, count))
            np.add.at(seen, (right[:, :-1].ravel(), right[:, 1:].ravel()), 1)
            change += 0.5 * (seen - moves) / (len(some) * CHAIN)
    return Model(languages, weights, change)


def in_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """``texts`` in slices of about ``most`` bytes, each with its texts' numbers.

    A longer text is cut into parts of that size, at a blank where there is one nearby.
    """
    sizes = np.maximum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), 1)
    rows = np.arange(len(texts))
    slices = np.cumsum(sizes) // most
    for part in np.split(rows, np.flatnonzero(np.diff(slices)) + 1) if len(rows) else []:
        small = part[sizes[part] <= most]
        if len(small):
            yield small, texts.take(pa.array(small))
        for row in part[sizes[part] > most].tolist():
            text, at = texts[row].as_py(), 0
            while at < len(text):
                end = at + most // 4  # of at most four bytes each
                blank = text.rfind(" ", end - 1000, end)
                end = blank if end < len(text) and blank > at else end
                yield np.array([row]), pa.array([text[at:end]])
                at = end


def label_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """For each text the expected share of its words in each language; zeros without words."""
    expected, words = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for rows, part in in_slices(texts):
        found, number = expected_words(part, model)
        expected[rows] += found
        words[rows] += number
    return expected / np.maximum(words, 1)[:, None]


def expected_words(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each text the expected number of its words in each language, and the number of its words."""
    words = find_words(texts)
    count = len(model.languages)
    shares = np.zeros((len(texts), count))
    total = len(words.word_starts)
    if not total:
        return shares, words.text_words
    words.features %= len(model.weights)
    ends = np.append(words.word_starts[1:], len(words.features))
    # Chains of a text's words; the last one of a text may be shorter.
    per_text = -(-words.text_words // CHAIN)
    text_of = np.repeat(np.arange(len(texts)), per_text)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = (np.cumsum(words.text_words) - words.text_words)[text_of] + nth * CHAIN
    sizes = np.minimum(CHAIN, words.text_words[text_of] - nth * CHAIN)
    step = max(1, min(4096, (1 << 17) // count))  # bounds the memory that the features' weights take
    for k in range(0, len(begin), step):
        first, size = begin[k:k + step], sizes[k:k + step]
        low, high = first[0], first[-1] + size[-1]  # chains follow one another
        starts, end = words.word_starts[low:high], ends[high - 1]
        lengths = np.diff(np.append(starts, end))
        scores = np.add.reduceat(model.weights[words.features[starts[0]:end]], starts - starts[0], axis=0)
        scores /= np.sqrt(lengths, dtype=np.float32)[:, None]
        at = np.minimum(first - low + np.arange(size.max())[:, None], high - low - 1)
        found = marginals(scores[at], size, model.change)[2].sum(axis=0, dtype=np.float64)
        np.add.at(shares, text_of[k:k + step], found)
    return shares, words.text_words


def predict(texts: pa.Array, model: Model) -> tuple[pa.Array, pa.Array]:
    """The language and score of each text; ``und`` without a letter, null if no language was learned."""
    names = np.array([*model.languages, None, UNKNOWN], object)
    shares = label_texts(texts, model) if model.languages else np.zeros((len(texts), 1))
    best = shares.argmax(axis=1)
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
    score = np.where(letters, np.clip(shares[np.arange(len(texts)), best], 0, 1), 0.0)
    return pa.array(names[np.where(letters, best, len(names) - 1)].tolist(), pa.string()), pa.array(score)


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """The language and score of each text, the last column, after the other columns."""
    for batch in batches:
        found, score = predict(batch.column(batch.num_columns - 1), model.value)
        yield pa.record_batch([*batch.columns[:-1], found, score], names=[*batch.schema.names[:-1], "lang_pred", "score"])


def _relabel(batches: Iterator[pa.RecordBatch], model, text: int, lang: int) -> Iterator[pa.RecordBatch]:
    """Batches with each text's language in column ``lang``, without rows in no language."""
    for batch in batches:
        found, _ = predict(batch.column(text), model.value)
        columns = batch.columns
        columns[lang] = pc.coalesce(found, columns[lang].cast(pa.string())).cast(batch.schema.field(lang).type)
        yield pa.record_batch(columns, schema=batch.schema).filter(pc.fill_null(pc.not_equal(found, UNKNOWN), True))


def part_of(text: Column, chars: int) -> Column:
    """A text, or ten parts of a longer one, spread evenly from its start to its end, of ``chars`` letters in all."""
    size = chars // 10
    begin = lambda k: (F.floor((F.length(text) - size) * k / 9) + 1).cast("int")
    return F.when(F.length(text) <= chars, text).otherwise(
        F.concat_ws(" ", *[text.substr(begin(F.lit(k)), F.lit(size)) for k in range(10)]))


def training_sample(docs: DataFrame, per_language: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> DataFrame:
    """At most ``per_language`` labelled texts of each language, chosen by hash; fewer if there are many languages."""
    labelled = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
                .select("lang", "doc_id", "text", F.xxhash64("text").alias("print")))
    languages = labelled.select("lang").distinct().count()
    if languages > MANY_LANGUAGES:
        per_language = min(per_language, max(LEAST_DOCS, per_language * MANY_LANGUAGES // languages))
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("print")]
    # Only keys are ranked; the texts of the chosen ones follow by a second read.
    chosen = (labelled.select("lang", "doc_id", "print", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).alias("nth"))
              .where(F.col("nth") <= per_language).groupBy("lang", "doc_id", "print").agg(F.min("nth").alias("nth"))
              .select(F.col("lang").alias("of"), F.col("doc_id").alias("id"), F.col("print").alias("own"), "nth"))
    same = (F.col("lang") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("own"))
    return (labelled.join(F.broadcast(chosen), same).groupBy("lang", "nth")  # languages * per_language rows
            .agg(F.min(part_of(F.col("text"), chars)).alias("text")))


def learn(labelled: DataFrame):
    """The model learned from a bounded sample of ``labelled``, shared with all tasks."""
    sample = training_sample(labelled).orderBy("lang", "nth").toPandas()  # bounded: see training_sample
    model = fit(pa.array(sample["text"], pa.string()), sample["lang"].tolist())
    return labelled.sparkSession.sparkContext.broadcast(model)


def label_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of each text in ``docs``, learned from the ``text`` and ``lang`` of ``labelled``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Returns one row per input
    row: ``doc_id``, ``lang_pred`` (a learned language; ``und`` if the text is null or has no letter;
    null for other texts if nothing could be learned), ``score``, the expected share of words in
    that language, and ``text_hash`` (xxhash64 of the text), which tells apart documents that share
    an id.
    """
    shared = learn(labelled)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return (map_batches(texts, partial(_predict, model=shared), "doc_id long, text_hash long, lang_pred string, score double")
            .select("doc_id", "lang_pred", "score", "text_hash"))


def held_out() -> Column:
    """Whether a document is kept from training, a quarter of them, to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them.  See ``label_languages``."""
    docs = table(spark, data_dir, "documents")
    found = label_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_unknown(docs: DataFrame) -> DataFrame:
    """``docs`` with the language found for each text in ``lang``, without texts in no language.

    Those are null, empty or without a letter.  Where nothing could be learned, ``lang`` stays.
    """
    step = partial(_relabel, model=learn(docs), text=docs.columns.index("text"), lang=docs.columns.index("lang"))
    return map_batches(docs, step, docs.schema)
