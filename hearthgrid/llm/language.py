"""Language identification by unigram models whose segmentations are summed out.

The pieces come from a fixed public vocabulary. For each language a piece has a probability,
and a word's probability is the sum over all ways of cutting it into pieces, computed by a
forward pass over its letters. A text belongs to the language that gives its words the
highest probability.

The piece probabilities are estimated from all labelled texts: each word's pieces count by
their posterior share in its segmentations (one round of expectation maximisation from a
prior that follows the vocabulary's own order). Words are handled in vectorised batches,
and each distinct word is scored once per Python worker and round of its cache.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.statistics import summed

UNKNOWN = "und"
_START = "▁"  # marks a word's start, as in the vocabulary
#: Many scripts write vowels and tones as marks on letters.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_PIECE = regex.compile(r"▁?[\p{L}\p{M}]+")
#: Letters scored at once; what comes before them is carried along, so that longer words lose no segmentation.
_AT_ONCE = 20
#: Letters whose pieces are counted at once when learning; pieces across the cuts of longer words are not counted.
_LEARNED_AT_ONCE = 32
_SLOTS = 22
_UNSEEN = 1e-9
_PRIOR_COUNT = 100.0
_BATCH = 1 << 11
#: Words whose scores a task keeps, and words that it counts before it adds up their pieces.
MAX_KEPT_WORDS, MAX_COUNTED_WORDS = 150_000, 50_000


class Pieces:
    """Finds the numbers of vocabulary pieces in many words at once; 0 means no piece."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts = dict.fromkeys(model.id_to_piece(i).lower() for i in range(len(model)))
        texts = [t for t in texts if _PIECE.fullmatch(t)]
        self.size, self.longest = len(texts) + 1, max(map(len, texts))
        self._after = np.zeros(self.size, np.int32)  # the next piece in the same slot
        self._slots, self._hashes = np.zeros(1 << _SLOTS, np.int32), np.zeros(self.size, np.uint64)
        for k, text in enumerate(texts, 1):
            h = np.zeros(1, np.uint64)
            for c in text:
                h = self._next(h, np.array([ord(c)], np.uint64))
            slot = int(h[0] >> np.uint64(64 - _SLOTS))
            self._after[k], self._slots[slot], self._hashes[k] = self._slots[slot], k, h[0]
        self.prior = np.where(self._hashes > 0, 1 / (np.arange(self.size) + 100.0), 0)
        self.prior /= self.prior.sum()

    @staticmethod
    def _next(h: np.ndarray, c: np.ndarray) -> np.ndarray:
        return (h + c + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def find(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """For each piece length n from 1 the pieces at every start (start, word), and the lengths; a mark stands where a word begins."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.zeros((len(words), int(lengths.max())), np.uint64)
        codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        codes = np.ascontiguousarray(codes.T)
        found, h = [], np.zeros_like(codes)
        for n in range(1, min(self.longest, len(codes)) + 1):
            h = self._next(h[:len(codes) - n + 1], codes[n - 1:])
            piece = self._slots[h >> np.uint64(64 - _SLOTS)]
            at = np.nonzero(piece)
            while len(at[0]):
                other = self._hashes[piece[at]] != h[at]
                at = tuple(a[other] for a in at)
                piece[at] = self._after[piece[at]]
                at = tuple(a[piece[at] > 0] for a in at)
            found.append(piece)
        return found, lengths


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    return Pieces(path)


class _Lattice:
    """The pieces found in some words. Few places hold a long piece, so only those that do are visited."""

    def __init__(self, found: list[np.ndarray], table: np.ndarray):
        self.table, self.ends = table, len(found[0]) + 1
        self.letters = np.where((found[0] == 0)[..., None], _UNSEEN, table[found[0]])  # a letter that is no piece keeps a small share
        self.longer = []
        for piece in found[1:]:
            start, word = np.nonzero(piece)
            cuts = np.searchsorted(start, np.arange(1, len(piece)))
            self.longer.append(list(zip(np.split(word, cuts), np.split(piece[start, word], cuts), strict=True)))

    def forward(self, known: np.ndarray | None = None) -> np.ndarray:
        """(end, word, language): summed probability of all segmentations of the letters before `end`; the first ends may be known."""
        sums = np.zeros((self.ends, *self.letters.shape[1:]))
        first = 1 if known is None else len(known)
        sums[:first] = 1 if known is None else known
        for end in range(first, self.ends):
            sums[end] = sums[end - 1] * self.letters[end - 1]
            for n, places in enumerate(self.longer[:end - 1], 2):
                word, piece = places[end - n]
                if len(word):
                    sums[end, word] += sums[end - n, word] * self.table[piece]
        return sums

    def backward(self, lengths: np.ndarray) -> np.ndarray:
        """(start, word, language): the same for the letters from `start` to each word's end."""
        sums = np.zeros((self.ends, *self.letters.shape[1:]))
        sums[lengths, np.arange(len(lengths))] = 1
        for start in range(self.ends - 2, -1, -1):
            sums[start] += self.letters[start] * sums[start + 1]
            for n, places in enumerate(self.longer[:self.ends - 2 - start], 2):
                word, piece = places[start]
                if len(word):
                    sums[start, word] += self.table[piece] * sums[start + n, word]
        return sums


def word_scores(words: list[str], vocabulary: Pieces, table: np.ndarray) -> np.ndarray:
    """(word, language): logarithm of each word's probability, all segmentations summed."""
    texts, out = [_START + w for w in words], np.zeros((len(words), table.shape[1]))
    todo, at, known = np.arange(len(words)), 0, None
    while len(todo):
        back = 0 if known is None else len(known) - 1
        found, lengths = vocabulary.find([texts[k][at - back:at + _AT_ONCE] for k in todo])
        sums = _Lattice(found, table).forward(known)
        last = np.maximum(sums[lengths, np.arange(len(todo))], 1e-300)
        out[todo] += np.log(last)
        at += _AT_ONCE
        longer = np.array([len(texts[k]) > at for k in todo])
        todo, known = todo[longer], sums[-vocabulary.longest:, longer] / last[longer]  # relative to the last, lest they vanish
    return out


def _expected(words: list[str], weights: np.ndarray, vocabulary: Pieces, into: np.ndarray) -> None:
    """Adds each piece's expected uses, under the prior, to the table (language, piece); weights are (word, language)."""
    found, lengths = vocabulary.find(words)
    lattice = _Lattice(found, vocabulary.prior[:, None])
    forward, backward = lattice.forward()[..., 0], lattice.backward(lengths)[..., 0]
    total = forward[lengths, np.arange(len(words))]
    for n, places in enumerate(found, 1):
        start, word = np.nonzero(places)
        piece = places[start, word]
        post = forward[start, word] * vocabulary.prior[piece] * backward[start + n, word] / total[word]
        for k in range(len(into)):
            into[k] += np.bincount(piece, post * weights[word, k], minlength=into.shape[1])


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _parts(word: str) -> Iterator[str]:
    """The word behind the mark of its start, long words in parts."""
    for k in range(0, len(word) + 1, _LEARNED_AT_ONCE):
        yield (_START + word)[k:k + _LEARNED_AT_ONCE]


def learn(labelled: DataFrame, vocabulary: str) -> tuple[list[str], np.ndarray]:
    """The languages, sorted, and piece probabilities (piece, language) from all rows (text, lang) with neither null."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", F.col("lang").cast("string").alias("lang"))
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().toLocalIterator())
    if not languages:
        return [], np.zeros((0, 0))
    number = {lang: k for k, lang in enumerate(languages)}

    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        known = pieces(vocabulary)
        table = np.zeros((len(languages), known.size))
        seen: defaultdict[int, Counter] = defaultdict(Counter)

        def flush() -> None:
            parts = {k: Counter() for k in seen}
            for k, words in seen.items():
                for word, n in words.items():
                    for part in _parts(word):
                        parts[k][part] += n
            words = sorted(set().union(*parts.values()), key=len)
            for at in range(0, len(words), _BATCH):
                some = words[at:at + _BATCH]
                weights = np.zeros((len(some), len(languages)))
                for k, uses in parts.items():
                    weights[:, k] = [uses.get(w, 0) for w in some]
                _expected(some, weights, known, table)
            seen.clear()

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                seen[number[lang]].update(_words(text))
                if sum(map(len, seen.values())) > MAX_COUNTED_WORDS:
                    flush()
        flush()
        return table.ravel()

    known = pieces(vocabulary)
    uses = summed(rows, count, len(languages) * known.size).reshape(len(languages), known.size)
    table = (uses + _PRIOR_COUNT * known.prior) / (uses.sum(1, keepdims=True) + _PRIOR_COUNT)
    return languages, np.ascontiguousarray(table.T)


def identify(docs: DataFrame, labelled: DataFrame, vocabulary: str) -> DataFrame:
    """Each row of `docs` (text, any others) as `row`, with lang_pred and score.

    `labelled` (text, lang) teaches the languages. lang_pred is `und`, with score 0, if the text is null or has
    no letter, or if no language could be learned; score is the language's share of the
    text's probability over all languages, each as likely beforehand. Of equally likely languages the first
    in order of name is taken. `vocabulary` is a sentencepiece model that every executor can open.
    """
    languages, table = learn(labelled, vocabulary)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kept: dict[str, int] = {}
        scores = np.zeros((0, len(languages)))
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 500):
                found = [_words(t) if languages else [] for t in texts.iloc[at:at + 500]]
                new = list(set().union(*found).difference(kept))
                if len(kept) + len(new) > MAX_KEPT_WORDS:
                    kept, scores = {}, scores[:0]
                    new = list(set().union(*found))
                kept.update(zip(new, range(len(scores), len(scores) + len(new)), strict=True))
                scores = _grown(scores, len(kept), _whole_words(new, pieces(vocabulary), table) if new else None)
                for words in found:
                    n = sum(scores[[kept[w] for w in words[k:k + _BATCH]]].sum(0) for k in range(0, len(words), _BATCH))
                    if not words:
                        rows.append((UNKNOWN, 0.0))
                        continue
                    best = int(np.argmax(n))
                    rows.append((languages[best], float(1 / np.exp(n - n[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return (docs.select(F.struct("*").alias("row"), predict("text").alias("found"))
            .select("row", "found.lang_pred", "found.score"))


def _grown(scores: np.ndarray, size: int, new: np.ndarray | None) -> np.ndarray:
    return scores if new is None else np.concatenate((scores[:size - len(new)], new))


def _whole_words(words: list[str], vocabulary: Pieces, table: np.ndarray) -> np.ndarray:
    """(word, language) scores, computed for words of like lengths together."""
    order, out = sorted(range(len(words)), key=lambda k: len(words[k])), np.zeros((len(words), table.shape[1]))
    for at in range(0, len(order), _BATCH):
        some = order[at:at + _BATCH]
        out[some] = word_scores([words[k] for k in some], vocabulary, table)
    return out
