"""Main text of web pages from a recurrent network that reads the page block by block.

A page is cut into blocks: runs of text between block-level tags.  Each block is described by
its tag path (names and the words of classes and ids, hashed), its words (hashed), its length,
its share of link text and how much of the page's text shares its path.  A bidirectional LSTM
passes over all blocks of the page, so that each is judged in its context, and gives the
probability that it is article text.

No page comes with labels.  The network learns from a bounded sample of pages whose markup
speaks for itself, such as ``article`` or ``nav``, shown in their own layout and dressed in
other common ones with comments, notices and forms added from the pages' own words.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tasks import map_batches, spread, table

SAMPLE_PAGES = 300
#: Of a longer page, blocks and letters to learn from; both are spread over all of it.
SAMPLE_BLOCKS = 400
SAMPLE_CHARS = 50_000

# Elements whose content is never shown as text, and elements that hold no content.
_HIDDEN = "script|style|noscript|template|title|textarea|select|svg|iframe|object"
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others begin a new block.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var".split())
_INSIDE_TAG = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
# Of the hidden elements only svg may close itself; a longer name, such as title-bar, is another element.
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){_INSIDE_TAG}+(?<=/)>|<({_HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
                  rf"|<(/?)([a-z][a-z0-9:-]*)({_INSIDE_TAG})>|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

# Words in tag names, classes, ids and roles that tell article text from the rest of a page.
_AROUND = frozenset("nav navigation navbar header footer aside sidebar menu form ad ads advert advertisement banner cookie "
                    "cookies notice consent comment comments reply replies share social related promo breadcrumb "
                    "breadcrumbs login newsletter subscribe copyright pagination popup modal widget sponsored "
                    "commentlist disqus thread respond discussion responses".split())
_INSIDE = frozenset("article main content post entry story body text".split())

# Of the first kind, words that names of an article's own container may hold as well.
_LOOSE = "ad banner comment form header notice related share sidebar social widget".split()

_SLOTS = 4096
_WIDTH, _HIDDEN_UNITS = 12, 16


def page_blocks(page: str | None) -> list[tuple[tuple[str, ...], str, float]]:
    """Blocks of a page in order: path words, text with single blanks, share of link text."""
    out, open_, text, links, at = [], [], [], 0, 0
    page = page or ""

    def close() -> None:
        nonlocal links
        whole = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if whole:
            out.append((tuple(w for _, names in open_ for w in names), whole, min(1.0, links / len(whole))))
        text.clear()
        links = 0

    def add(piece: str) -> None:
        nonlocal links
        text.append(piece)
        if any(tag == "a" for tag, _ in open_[-3:]):
            links += len(piece)

    for found in _TAG.finditer(page):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        if found[2]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == tag:
                    del open_[k:]
                    break
        elif tag not in _EMPTY and not found[4].endswith("/"):
            if tag in ("p", "li", "tr", "td", "dt", "dd", "option"):  # end an open one of their kind
                for k in range(len(open_) - 1, max(-1, len(open_) - 4), -1):
                    if open_[k][0] == tag:
                        del open_[k:]
                        break
            names = [w for value in _NAMED.findall(found[4]) for w in _WORDS.findall(value.lower())] if found[4] else []
            open_.append((tag, [tag, *names]))
    if at < len(page):
        add(page[at:])
    close()
    return out


def _places(blocks: list) -> np.ndarray:
    """A number for each block that it shares with blocks of the same path, links apart from other text."""
    seen: dict = {}
    return np.array([seen.setdefault((path, links > 0.5), len(seen)) for path, _, links in blocks])


@lru_cache(1 << 16)
def _slot(word: str, kind: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace"), kind) % _SLOTS


def describe(blocks: list[tuple[tuple[str, ...], str, float]], cache: dict) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed path and words of each block, repeated words once, and its plain numbers.

    The elements around every text are left out, so that a telling name weighs more.
    """
    slots, plain = [], np.empty((len(blocks), 4), np.float32)
    letters, place = np.array([len(text) for _, text, _ in blocks]), _places(blocks)
    shares = (np.bincount(place, letters) / letters.sum())[place]
    for k, (path, text, links) in enumerate(blocks):
        if path not in cache:
            if len(cache) > 50_000:
                cache.clear()
            cache[path] = [_slot(w, 1) for w in sorted(set(path) - {"html", "body"})]
        slots.append(np.array(cache[path] + sorted({_SLOTS + _slot(w, 2) for w in set(text.lower().split(" "))})))
        plain[k] = np.log1p(len(text)) / 5, links, shares[k], 1
    return slots, plain


class Labeller:
    """Bidirectional LSTM over the blocks of a page, with its own training."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        h, d = _HIDDEN_UNITS, 2 * _WIDTH + 4
        self.words = rng.normal(scale=0.1, size=(2 * _SLOTS, _WIDTH)).astype(np.float32)
        self.gates = [make(d + h + 1, 4 * h) for _ in range(2)]
        for g in self.gates:
            g[-1] = 0
            g[-1, h:2 * h] = 1  # remembers at first
        self.out = make(2 * h + 1, 1)

    def inputs(self, slots: list[np.ndarray], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Mean vectors of each block's path and words beside its plain numbers."""
        sizes = np.array([len(s) for s in slots])
        flat, owner = np.concatenate(slots), np.repeat(np.arange(len(slots)), sizes)
        kind = (flat >= _SLOTS).astype(np.int64)
        group = 2 * owner + kind
        weight = (1 / np.maximum(1, np.bincount(group, minlength=2 * len(slots))))[group].astype(np.float32)
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        means = np.zeros((2 * len(slots), _WIDTH), np.float32)
        ends = np.append(starts[1:], len(flat))
        for k in range(0, len(starts), 4096):  # bounds the memory that the words' vectors take
            some = starts[k:k + 4096]
            own = slice(some[0], ends[k:k + 4096][-1])
            means[group[some]] = np.add.reduceat(self.words[flat[own]] * weight[own, None], some - some[0], axis=0)
        return np.hstack([means.reshape(len(slots), -1), plain]), flat, group, weight

    def _pass(self, x: np.ndarray, inside: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, list]:
        """One direction over (blocks, pages, inputs); outside a page the state stays zero."""
        h = _HIDDEN_UNITS
        state = cell = np.zeros((x.shape[1], h), np.float32)
        states, kept = np.empty((*x.shape[:2], h), np.float32), []
        ahead = x @ gates[:x.shape[2]] + gates[-1]
        for t in range(len(x)):
            z = ahead[t] + state @ gates[x.shape[2]:-1]
            i, f, o = (1 / (1 + np.exp(-z[:, k * h:(k + 1) * h])) for k in range(3))
            g = np.tanh(z[:, 3 * h:])
            before, last = cell, state
            cell = (f * cell + i * g) * inside[t][:, None]
            squashed = np.tanh(cell)
            state = o * squashed
            states[t] = state
            kept.append((i, f, o, g, before, squashed, last))
        return states, kept

    def _back(self, x: np.ndarray, inside: np.ndarray, gates: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the gates' weights and of the inputs."""
        d, out, into = x.shape[2], np.zeros_like(gates), np.empty_like(x)
        by_state = by_cell = np.zeros_like(slope[0])
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, before, squashed, last = kept[t]
            s = slope[t] + by_state
            c = (s * o * (1 - squashed ** 2) + by_cell) * inside[t][:, None]
            z = np.hstack([c * g * i * (1 - i), c * before * f * (1 - f), s * squashed * o * (1 - o), c * i * (1 - g ** 2)])
            out += np.vstack([x[t].T @ z, last.T @ z, z.sum(axis=0)])
            into[t], by_state, by_cell = z @ gates[:d].T, z @ gates[d:-1].T, c * f
        return out, into

    def score(self, pages: list[tuple[list[np.ndarray], np.ndarray]], gold: list[np.ndarray] | None = None,
              steps: dict | None = None) -> list[np.ndarray]:
        """Probability of article text for each block of each page; with ``gold``, also learn."""
        sizes = np.array([len(p[0]) for p in pages])
        rows, flat, group, weight = self.inputs([s for p in pages for s in p[0]], np.concatenate([p[1] for p in pages]))
        page = np.repeat(np.arange(len(pages)), sizes)
        at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        back = np.repeat(sizes, sizes) - 1 - at
        inside = (np.arange(sizes.max())[:, None] < sizes[None, :]).astype(np.float32)
        x = np.zeros((2, sizes.max(), len(pages), rows.shape[1]), np.float32)
        x[0, at, page], x[1, back, page] = rows, rows
        (ahead, kept_a), (behind, kept_b) = (self._pass(x[k], inside, self.gates[k]) for k in range(2))
        seen = np.hstack([ahead[at, page], behind[back, page], np.ones((len(rows), 1), np.float32)])
        chance = 1 / (1 + np.exp(-(seen @ self.out)[:, 0]))
        if gold is not None:
            off = ((np.concatenate(gold) - chance) / len(rows)).astype(np.float32)[:, None]
            h, slope = _HIDDEN_UNITS, off @ self.out.T
            by = np.zeros((2, *ahead.shape), np.float32)
            by[0, at, page], by[1, back, page] = slope[:, :h], slope[:, h:2 * h]
            (gate_a, in_a), (gate_b, in_b) = (self._back(x[k], inside, self.gates[k], kept, by[k]) for k, kept in enumerate((kept_a, kept_b)))
            into = (in_a[at, page] + in_b[back, page])[:, :2 * _WIDTH].reshape(-1, _WIDTH)
            words = np.zeros_like(self.words)
            np.add.at(words, flat, into[group] * weight[:, None])
            for name, value, change in (("out", self.out, seen.T @ off), ("a", self.gates[0], gate_a), ("b", self.gates[1], gate_b), ("w", self.words, words)):
                steps[name] = steps.get(name, 1e-8) + change ** 2
                value += 0.05 * change / np.sqrt(steps[name])
        return np.split(chance, np.cumsum(sizes)[:-1])


def plain_label(path: tuple[str, ...]) -> float | None:
    """1 if the markup says article, 0 if it says something else, None if it says neither."""
    names = set(path)
    return 0.0 if names & _AROUND else 1.0 if names & _INSIDE - {"body"} else None


def _dressed(blocks: list, other: list, rng: np.random.Generator) -> tuple[list, list[float]]:
    """The article text of a page in another common layout, with text of another page around it.

    The article stands in a named or unnamed container or a table cell, whose names may also hold words
    that mostly mean something else.  Comments may follow it or stand inside its container.
    """
    pick = lambda words: str(rng.choice(sorted(words)))
    inside = _INSIDE - {"body"}
    shell = ("html", "body", "div")[:int(rng.integers(2, 4))]
    cell = ("table", "tr", "td")
    article = shell + (("article",), ("main",), ("div", pick(inside)), ("section", pick(inside)), ("div",), cell,
                       ("table", "tbody", *cell[1:]))[rng.integers(7)]
    if rng.random() < 0.25:
        article += tuple(pick(_LOOSE) for _ in range(int(rng.integers(1, 3))))
    extra = [(text, links) for _, text, links in other] or [("...", 0.0)]
    menu = [(text, links) for path, text, links in other if plain_label(path) == 0.0] or extra
    out, gold = [], []

    def surround(within: bool) -> None:
        for _ in range(int(rng.integers(0, 3))):
            holder = ("div", "section", "ul", "ol", "form", "aside")[rng.integers(6)]
            path, texts = (article if within else shell) + (holder, pick(_AROUND)), extra
            if not within and rng.random() < 0.5:  # a menu without a telling name, perhaps beside the article
                path, texts = article if rng.random() < 0.5 else shell + ("div",), menu
            path += (("p",), ("li",), ("div", "p"), ())[rng.integers(4)]
            for k in rng.integers(len(texts), size=int(rng.integers(1, 6))):
                out.append((path, *texts[k]))
                gold.append(0.0)

    surround(False)
    bare = rng.random() < 0.2  # lines of text without paragraphs
    for path, text, links in blocks:
        if plain_label(path) == 1.0:
            out.append((article if bare else article + path[-1:], text, links))
            gold.append(1.0)
            if rng.random() < 0.05:
                surround(True)
    surround(True)
    surround(False)
    return out, gold


def shorten(blocks: list) -> list:
    """The blocks of a page, or of a long page a bounded part spread over the whole page."""
    blocks = [b for run in spread(blocks, SAMPLE_BLOCKS, 20) for b in run]
    most = SAMPLE_CHARS
    while sum(min(len(text), most) for _, text, _ in blocks) > SAMPLE_CHARS:
        most //= 2  # the longest blocks give way first
    return [(path, " ".join(spread(text, most, max(1, most // 4))), links) for path, text, links in blocks]


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("path", pa.list_(pa.string())), ("text", pa.string()), ("links", pa.float64())]))
    for batch in batches:
        blocks = [shorten(page_blocks(p)) for p in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(blocks, kind)], names=["page_id", "blocks"])


def fit(found: list[list], rounds: int = 8, at_once: int = 25, seed: int = 11) -> Labeller:
    """Train a labeller on the blocks of pages with telling markup, as they are and in other layouts."""
    rng, model, steps, cache = np.random.default_rng(seed), Labeller(), {}, {}
    found = [b for b in found if b]
    for _ in range(rounds if found else 0):
        shown = []
        for k in rng.permutation(len(found)):
            known = [(b, label) for b in found[k] if (label := plain_label(b[0])) is not None]
            for blocks, gold in (tuple(map(list, zip(*known))) if known else ([], []), _dressed(found[k], found[rng.integers(len(found))], rng)):
                if blocks:
                    shown.append((describe(blocks, cache), np.array(gold, np.float32)))
        shown.sort(key=lambda s: len(s[1]))  # pages of like length together
        for k in rng.permutation(range(0, len(shown), at_once)):
            model.score([s[0] for s in shown[k:k + at_once]], [s[1] for s in shown[k:k + at_once]], steps)
    return model


def article_blocks(blocks: list, chance: np.ndarray) -> np.ndarray:
    """Whether each block is article text, from its own log-odds and twice the mean of its like.

    The network is least sure where one container ends and the next begins; blocks with the same path,
    links apart from other text, then decide.
    """
    odds = np.log(np.clip(chance, 1e-6, 1 - 1e-6) / np.clip(1 - chance, 1e-6, 1))
    place = _places(blocks)
    return odds + 2 * (np.bincount(place, odds) / np.bincount(place))[place] >= 0


def _extract(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    cache: dict = {}
    for batch in batches:
        for k in range(0, len(batch), 500):
            part = batch.slice(k, 500)
            blocks = [page_blocks(p) for p in part.column(2).to_pylist()]
            texts = [""] * len(blocks)
            order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
            for j in range(0, len(order), 100):
                some = order[j:j + 100]
                for i, chance in zip(some, model.value.score([describe(blocks[i], cache) for i in some])):
                    texts[i] = " ".join(b[1] for b, kept in zip(blocks[i], article_blocks(blocks[i], chance)) if kept)
            yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The article text of each page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are not read.  Returns one row per
    input row: ``page_id``, ``url``, ``text`` (blocks in page order, joined by blanks; empty if the
    page is null, empty or has no article text) and ``n_chars``.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    chosen = (rows.where(F.col("html").isNotNull()).select("page_id")
              .orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES))
    sample = map_batches(rows.join(F.broadcast(chosen), "page_id", "left_semi").select("page_id", "html"), _shorten,
                         "page_id long, blocks array<struct<path:array<string>,text:string,links:double>>").collect()  # bounded
    found = [[(tuple(b["path"]), b["text"], b["links"]) for b in row["blocks"]] for row in sorted(sample)]
    model = rows.sparkSession.sparkContext.broadcast(fit(found))
    return (map_batches(rows, partial(_extract, model=model), "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page.  See ``extract_text``."""
    return extract_text(table(spark, data_dir, "pages"))
