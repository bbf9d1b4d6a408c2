"""Fast encoding of many texts with a vocabulary file of the tokenizers library.

Byte-level tokenizers never merge across the blank that starts a word, and words
recur, so the ids of "blank + word" are kept and texts are put together from them.
Other kinds of tokenizers encode each text whole.
The kept words live as long as the Python worker and are bounded in number; those that
recur between batches stay when room is made.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import numpy as np
import regex

ID_TYPE = np.dtype("<u4")
MAX_KEPT_WORDS = 300_000
#: The character that stands for each byte in byte-level vocabularies: its own if printable, else the next one from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: How byte-level tokenizers cut a text before they merge bytes, and texts whose characters every Unicode version sorts alike.
_CUT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_COMMON = regex.compile(r"[\x21-\u024F][\x09-\u024F]*")
_BYTES = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(256, 512), strict=False))
_BLANK = chr(_BYTES[ord(" ")])
_PACK = [struct.Struct(f"<{n}I").pack for n in range(64)]  # most words have few ids


class Encoder:
    """Turns texts into ids, each text's as the bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        self._by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                         and not spec.get("normalizer") and spec["model"]["type"] == "BPE"
                         and all(t["special"] for t in spec.get("added_tokens", [])))
        self._kept: dict[str, bytes | None] = {}  # ids of " " + word
        self._inner: dict[str, bytes] = {}  # ids of what follows a word's first part, such as its full stop
        self._again: set[str] = set()  # kept words that a later batch had too, since room was last made

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=ID_TYPE).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part(self, text: str) -> bytes:
        """The ids of a part of a text that the tokenizer would not cut further."""
        ids = [t.id for t in self._tokenizer.model.tokenize(text.encode().decode("latin-1").translate(_BYTES))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """The ids of " " + a word of letters. Of its characters in ASCII, only the blank has another sign in the vocabulary."""
        if not word.isascii():
            return self._part(" " + word)
        ids = [t.id for t in self._model.tokenize(_BLANK + word)]
        return _PACK[len(ids)](*ids) if len(ids) < len(_PACK) else struct.pack(f"<{len(ids)}I", *ids)

    def _keep(self, new: set[str]) -> None:
        """Keeps the ids of " " + word.

        A word of letters goes straight to the model. Others are cut as the tokenizer would cut them, and their
        parts looked up: most are a known word with a mark behind it. Words with rare characters pass through the whole tokenizer.
        """
        kept, inner, rest = self._kept, self._inner, []
        if len(inner) > MAX_KEPT_WORDS:
            inner.clear()
        for word in new:
            if word.isalpha():
                if word not in kept:
                    kept[word] = self._word(word)
                continue
            if word[-1:] in (".", ",") and word[:-1].isalpha():
                first, others = word[:-1], word[-1:]
            elif _COMMON.fullmatch(word):
                first, *others = _CUT.findall(" " + word)
                first = first[1:]
            else:
                rest.append(word)
                continue
            ids = kept.get(first)
            if ids is None:
                ids = kept[first] = self._part(" " + first)
            for part in others:
                if part not in inner:
                    inner[part] = self._part(part)
                ids += inner[part]
            kept[word] = ids
        kept.update(zip(rest, self._whole([" " + w for w in rest]), strict=True))
        kept.update((w, None) for w in rest if not w or w[0].isspace())  # a blank before white space starts no word

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return self._whole(texts)
        parts = [t.split(" ") for t in texts]
        words = set().union(*(p[1:] for p in parts))
        new = words.difference(self._kept)
        known = words.difference(new)
        self._again |= known
        if len(self._kept) + len(new) > MAX_KEPT_WORDS:
            stay = self._again if 2 * len(self._again) < MAX_KEPT_WORDS else known
            self._kept, self._again = {w: self._kept[w] for w in stay}, set()
        self._keep(new)
        get, out = self._kept.__getitem__, []
        for text, part, head in zip(texts, parts, self._whole([p[0] for p in parts]), strict=True):
            try:
                out.append(head + b"".join(map(get, part[1:])))
            except TypeError:
                out.append(self._whole([text])[0])
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, read once per Python worker."""
    return Encoder(path)


def encoded(texts: list[str | None], path: str, end_id: int, at_once: int = 500):
    """Yields each text's ids with the end id after them; a null text is empty."""
    end = np.array([end_id], dtype=ID_TYPE).tobytes()
    for k in range(0, len(texts), at_once):
        for ids in encoder(path)([t or "" for t in texts[k:k + at_once]]):
            yield ids + end
