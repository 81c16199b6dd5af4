"""Exact tokenizer ids for whole Arrow columns of text.

The words of a text are encoded once and remembered, because a tokenizer spends
nearly all of its time on merging and most words repeat.  A text may be cut at a
single space or line end between two visible characters: neither tokenizer kind
handled here forms a token across such a cut, apart from the space that leads a
word, which stays with it.  Texts with any other white space go to the tokenizer
as they are.  The result always equals encoding the text whole.
"""

from __future__ import annotations

import os
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

#: Words remembered by one Python worker; about 200 bytes each.
MAX_WORDS = 1_000_000

# White space beyond single blanks and line ends between visible characters.
_UNEVEN = ("[\\t\\r\\f\\v\\x00\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
           "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]|[ \\n][ \\n]|^[ \\n]|[ \\n]$")
# A cut between a letter and a mark that starts no contraction.
_LETTER_MARK = r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}])([.,!?;:|*$%&#])"
_LETTERS = re.compile("\x00?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes columns of text with one tokenizer, remembering the ids of words."""

    def __init__(self, definition: str, max_words: int = MAX_WORDS):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.lower = self.tokenizer.normalizer is not None  # lower-cases and drops white space
        self.max_words = max_words
        # Plain words need no normalizing or splitting: their letters go to the merge model, one word a line.
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = CharDelimiterSplit("\n")
        spell = lambda c: "".join(s for s, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c))
        self.alphabet = {c: spell(chr(c)) for c in range(0x21, 0x100) if chr(c).isalpha()}
        self.blank = "" if self.lower else spell(" ")
        vocab, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix or ""
        self.widths = np.zeros(max(vocab.values()) + 1, np.int64)  # letters in each token
        for token, i in vocab.items():
            self.widths[i] = len(token.removesuffix(suffix))
        self._reset()

    def _reset(self) -> None:
        self.size = 0
        self.index: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # ends[i]: where word i's ids end in ids

    def _plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of Latin letters, one word after another, and each word's number of ids."""
        if self.lower:
            words = [w.lower() for w in words]
        words = [w if w.isascii() else w.translate(self.alphabet) for w in words]
        words = [w[1:] if w[0] == "\x00" else self.blank + w for w in words]
        found = self.merger.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, np.uint32)
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(w) for w in words])) + 1
        return ids, np.diff(ends, prepend=0)

    def _other_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words, from the whole tokenizer."""
        if not self.lower:
            words = [w[1:] if w[0] == "\x00" else " " + w for w in words]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found])

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        plain, other = [], []
        for w in words:
            (plain if _LETTERS.fullmatch(w) else other).append(w)
        for group, encode in ((plain, self._plain_ids), (other, self._other_ids)):
            if not group:
                continue
            flat, counts = encode(group)
            n, used = self.size, int(self.ends[self.size - 1]) if self.size else 0
            self.size, end = n + len(group), used + len(flat)
            if end > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(flat)), np.uint32)])
            if self.size > len(self.ends):
                self.ends = np.concatenate([self.ends, np.zeros(max(len(self.ends), len(group)), np.int64)])
            self.ids[used:end] = flat
            self.ends[n:self.size] = used + np.cumsum(counts)
            self.index.update(zip(group, range(n, self.size)))

    def _places(self, words: list[str]) -> np.ndarray:
        """The number of each of these different words."""
        places = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(places < 0)
        if len(new):
            if self.size + len(new) > self.max_words and self.size:
                self._reset()
                return self._places(words)
            fresh = [words[k] for k in new.tolist()]
            self._learn(fresh)
            places[new] = [self.index[w] for w in fresh]
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after another, and each text's number of ids.

        Null counts as empty text, which has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if len(texts) == 0:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        uneven = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
        if not uneven.any():
            return self._encode_even(texts)
        even, counts = np.flatnonzero(~uneven), np.zeros(len(texts), np.int64)
        flat, counts[even] = self._encode_even(texts.take(pa.array(even)))
        pieces = dict(zip(even, np.split(flat, np.cumsum(counts[even])[:-1])))
        for i in np.flatnonzero(uneven):
            pieces[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            counts[i] = len(pieces[i])
        return np.concatenate([pieces[i] for i in range(len(texts))]), counts

    def _encode_even(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(texts) == 0:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if self.lower:  # the copy is for ascii_lower, which misreads slices
            texts = pc.ascii_lower(pa.concat_arrays([texts, pa.array([], texts.type)]))
            texts = pc.replace_substring(texts, "\n", " ")
            texts = pc.replace_substring_regex(texts, _LETTER_MARK, r"\1 \2")
        else:  # \x00, which no even text holds, leads a word that no blank stands before; a line end is a word
            texts = pc.replace_substring(texts, "\n", " \x00\n \x00")
            texts = pc.replace_substring_regex(texts, _LETTER_MARK, "\\1 \x00\\2")
            texts = pc.binary_join_element_wise(pa.scalar("\x00", texts.type), texts, pa.scalar("", texts.type))
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        word = self._places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        starts = np.where(word > 0, self.ends[word - 1], 0)
        sizes = self.ends[word] - starts
        before = np.cumsum(sizes) - sizes
        flat = self.ids.take(np.repeat(starts - before, sizes) + np.arange(int(sizes.sum())))
        return flat, np.diff(np.append(before, len(flat))[words.offsets.to_numpy()])


_ENCODERS: dict[int, WordEncoder] = {}


def worker_encoder(definition: str) -> WordEncoder:
    """This Python worker's encoder for a tokenizer; its words serve later tasks too."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]
