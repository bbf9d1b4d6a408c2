"""Licence scan: licence wording found by templates with optional and replaceable regions.

A template is a line of words in which

    [some words]   may be left out,
    (one|another)  stands for either wording, and
    <3>            stands for up to 3 words of any kind, such as a holder's name.

Templates are compiled into automata over words. A place in a text is accepted only if
all of a template's mandatory words stand there in order; of several ways to read a place
the longest counts. Words are runs of ASCII digits and letters, in lower case, and of
characters beyond ASCII, so punctuation and line breaks never matter.

Short licences are compared as a whole. Other licences share their first sentences, so a place
that has only the opening of a licence is marked as such.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (label, template). The first three are the phrases that mark a licence by themselves.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
_NO_WARRANTY = (
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
    "merchantability fitness for a particular purpose and (noninfringement|non infringement) in no event shall <12> be liable for any "
    "claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the "
    "software or the use or other dealings in the software")
#: Whole licences, from the grant to the end of the disclaimer.
TEXTS = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files [the software] to deal in the software without restriction including without limitation the rights to "
            "use copy modify merge publish distribute (sublicense|sublicence|sub license) and or sell copies of the software and to permit persons "
            "to whom the software is furnished to do so subject to the following conditions the above copyright notice and this "
            "permission notice [including the next paragraph] shall be included in all copies or substantial portions of the software "
            + _NO_WARRANTY),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met [1] [a] redistributions of source code must retain the above copyright notice this list of "
            "conditions and the following disclaimer [2] [b] redistributions in binary form must reproduce the above copyright notice "
            "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
            "distribution [[3] [c] all advertising materials mentioning features or use of this software must display the following "
            "(acknowledgement|acknowledgment) this product includes software developed by <20>] [[3] [4] [c] [d] (neither the (name|names) [of] <20> nor the names "
            "of (its|their|any|other|the) contributors may|neither the name of <20> may|the name of <12> may not|the names of <12> may not) "
            "be used to endorse or promote products derived from this software without specific prior written permission] "
            "this software is provided by <20> as is and any express or implied warranties including but not limited to the implied "
            "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <20> be liable for any "
            "direct indirect incidental special exemplary or consequential damages including but not limited to procurement of "
            "substitute goods or services loss of use data or profits or business interruption however caused and on any theory of "
            "liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use "
            "of this software even if advised of the possibility of such damage"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies the software is provided as is "
            "and <12> (disclaims|disclaim) all warranties with regard to this software including all implied warranties of "
            "merchantability and fitness in no event shall <12> be liable for any special direct indirect or consequential damages or "
            "any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other "
            "tortious action arising out of or in connection with the use or performance of this software"),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
                  "compile sell or distribute this software either in source code form or as a compiled binary for any purpose "
                  "commercial or (non commercial|noncommercial) and by any means in jurisdictions that recognize copyright laws the "
                  "author or authors of this software dedicate any and all copyright interest in the software to the public domain we "
                  "make this dedication for the benefit of the public at large and to the detriment of our heirs and successors we "
                  "intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this "
                  "software under copyright law " + _NO_WARRANTY),
)
#: Notices that name a public licence.
NOTICES = (
    ("mit", "spdx license identifier mit"),
    ("apache-2", "licensed under the apache license [version] 2 [0] [the license]"),
    ("apache-2", "spdx license identifier apache 2 0"),
    ("bsd", "under the [terms of the] [new] [simplified] [modified] [2 clause] [3 clause] bsd [2 clause] [3 clause] license"),
    ("gpl", "licensed under the [terms of the] gnu general public license [version] [v] [2] [3] [or later]"),
    ("gpl", "it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "under the [terms of the] gnu lesser general public license [version] [v] [2 1] [3] [or later]"),
    ("agpl", "under the [terms of the] gnu affero general public license [version] [v] [3] [or later]"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "[licensed] under [a] [the] creative commons attribution noncommercial [<2> 4 0] [international] license"),
    ("cc-by-sa", "licensed under [a] [the] cc by sa [4 0] [3 0]"),
    ("cc-by", "licensed under [a] [the] creative commons attribution [4 0] [3 0] [international] license"),
    ("cc0", "cc0 [1 0] [universal] [public domain dedication]"),
    ("all-rights-reserved", "[copyright] [c] all rights reserved"),
)
#: Openings of the licences in TEXTS. Alone they don't tell the licence, since other conditions may follow.
OPENINGS = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files [the software] to deal in the software without restriction"),
    ("mit", "[the] mit license [mit] copyright [c] <8> permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_PART = re.compile(r"[\[\]()|]|<(\d+)>|[^\s\[\]()|<>]+")


class Automaton:
    """States are numbers; a step goes on by one word, a free move without any."""

    def __init__(self, template: str):
        self._steps: list[dict[bytes | None, int]] = [{}]  # None stands for any word
        self._free: list[list[int]] = [[]]
        here, open_at, choices = 0, [], []
        for part in _PART.finditer(template):
            if part[0] == "[":
                open_at.append(here)
            elif part[0] == "]":
                here = self._new(here)  # a state of its own, so that a skipped region joins behind it
                self._free[open_at.pop()].append(here)
            elif part[0] == "(":
                choices.append((here, []))
                here = self._new(here)
            elif part[0] == "|":
                choices[-1][1].append(here)
                here = self._new(choices[-1][0])
            elif part[0] == ")":
                ends = [*choices.pop()[1], here]
                here = self._new()
                for state in ends:
                    self._free[state].append(here)
            elif part[1]:
                skipped = []
                for _ in range(int(part[1])):
                    skipped.append(here)
                    self._steps[here][None] = here = self._new()
                here = self._new(here)
                for state in skipped:
                    self._free[state].append(here)
            else:
                here = self._new(here)  # regions never share a state with a word's step
                self._steps[here][part[0].encode()] = here = self._new()
        if open_at or choices:
            raise ValueError(f"a region has no end: {template}")
        self._end = here
        self._closed = [self._reach(s) for s in range(len(self._steps))]
        if self._end in self._closed[0]:
            raise ValueError(f"a template needs a mandatory word: {template}")

    def _new(self, after: int | None = None) -> int:
        self._steps.append({})
        self._free.append([])
        if after is not None:
            self._free[after].append(len(self._steps) - 1)
        return len(self._steps) - 1

    def _reach(self, state: int) -> frozenset[int]:
        seen, todo = {state}, [state]
        while todo:
            for other in self._free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(seen)

    @property
    def first_words(self) -> set[bytes | None]:
        return {word for s in self._closed[0] for word in self._steps[s]}

    def end(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest accepted place that starts here."""
        states, found = self._closed[0], None
        for at in range(start, len(words)):
            after = {s for now in states for word in (words[at], None) if (s := self._steps[now].get(word)) is not None}
            if not after:
                break
            states = frozenset().union(*(self._closed[s] for s in after))
            if self._end in states:
                found = at + 1
        return found


class Scanner:
    """Tries at each word the templates that can start with it."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self._by_word: dict[bytes, list[tuple[int, Automaton]]] = {}
        for number, (_, template) in enumerate(templates):
            automaton = Automaton(template)
            if None in automaton.first_words:
                raise ValueError(f"a template can't start with any word: {template}")
            for word in automaton.first_words:
                self._by_word.setdefault(word, []).append((number, automaton))

    def __call__(self, text: str | None) -> tuple[int, list[tuple[int, int, int]]]:
        """The number of words, and (template, start, end) of each accepted place in order of starts."""
        words = _WORD.findall((text or "").encode().lower())  # lower() on bytes is ASCII only
        by_word, found = self._by_word, []
        for at in [i for i, word in enumerate(words) if word in by_word]:
            found += [(number, at, end) for number, automaton in by_word[words[at]] if (end := automaton.end(words, at))]
        return len(words), found


def _only_openings(places: list[tuple[int, int, int]], labels: list[str], first: int) -> list[bool]:
    """Whether each place is one of an opening (templates from `first` on) that no other place of its label overlaps."""
    starts: dict[str, list[int]] = {}
    ends: dict[str, list[int]] = {}  # the last end of all whole places of the label so far
    for t, a, b in places:  # in order of starts
        if t < first:
            starts.setdefault(labels[t], []).append(a)
            so_far = ends.setdefault(labels[t], [])
            so_far.append(max(b, so_far[-1]) if so_far else b)

    def alone(label: str, a: int, b: int) -> bool:
        before = bisect_left(starts.get(label, []), b)
        return not before or ends[label][before - 1] <= a

    return [t >= first and alone(labels[t], a, b) for t, a, b in places]


def scan(docs: DataFrame, templates: tuple[tuple[str, str], ...] = PHRASES + TEXTS + NOTICES,
         openings: tuple[tuple[str, str], ...] = OPENINGS) -> DataFrame:
    """Each row of `docs` (text, any others) as `row`, with n_words and places (template, label, start, end, opening).

    `template` is the number of the template, openings last; start and end count words from 0. `opening` marks a place
    where a licence only begins, without the rest of its wording. A null or empty text has no words and no places.
    """
    labels = [label for label, _ in templates + openings]

    @F.pandas_udf("n_words long, places array<struct<template: int, label: string, start: long, end: long, opening: boolean>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates + openings)
        for texts in batches:
            rows = [scanner(t) for t in texts]
            yield pd.DataFrame({"n_words": [n for n, _ in rows], "places": [
                [{"template": t, "label": labels[t], "start": a, "end": b, "opening": only}
                 for (t, a, b), only in zip(places, _only_openings(places, labels, len(templates)), strict=True)] for _, places in rows]})

    return docs.select(F.struct("*").alias("row"), run("text").alias("found")).select("row", "found.n_words", "found.places")


def coverage(places: str = "places", n_words: str = "n_words"):
    """The share of a text's words that lie in licence wording, from 0 to 1."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    step = lambda a, p: F.struct((a["n"] + F.greatest(p["end"] - F.greatest(a["end"], p["start"]), F.lit(0))).alias("n"),
                                 F.greatest(a["end"], p["end"]).alias("end"))
    spans = F.array_sort(F.transform(places, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))))
    return F.coalesce(F.aggregate(spans, zero, step)["n"] / F.nullif(F.col(n_words), F.lit(0)), F.lit(0.0))
