"""License notices found by matching texts against templates with optional and free parts.

A template is plain wording with markup: ``[...]`` is optional, ``{n}`` stands for one
to n words of any kind, and ``(a|b)`` for one of several words. Each template becomes
an automaton over words. A text holds the notice where the automaton accepts: all
mandatory words match exactly, whatever the case, punctuation or line breaks between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_history.llm.text import separators, slices, utf8

#: Wording that names a license family wherever its words stand together.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Notices and whole licenses by label. Wording outside of the markup has to match word for word.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license [,] version 2 0",
                   "[you may] obtain a copy of the license at {2} www apache org licenses license 2 0"],
    "bsd": ["""
        redistribution and use in source and binary forms with or without modification are permitted provided that
        the following conditions are met
        [1] redistributions of source code must retain the above copyright notice this list of conditions and the
        following disclaimer
        [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the
        following disclaimer in the documentation and or other materials provided with the distribution
        [[3] neither the name of {8} nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission]
        this software is provided by the copyright holders and contributors as is and any express or implied warranties
        including but not limited to the implied warranties of merchantability and fitness for a particular purpose are
        disclaimed in no event shall the copyright (holder|holders|owner) or contributors be liable for any direct
        indirect incidental special exemplary or consequential damages including but not limited to procurement of
        substitute goods or services loss of use data or profits or business interruption however caused and on any
        theory of liability whether in contract strict liability or tort including negligence or otherwise arising in
        any way out of the use of this software even if advised of the possibility of such damage"""],
    "cc": ["[this (work|text|article|page) is] licensed under [a] (cc|creative) [commons] [attribution] {4} (3|4) 0"],
    "gpl-notice": ["[this (work|program|software) is] licensed under the [terms of the] gnu [(lesser|affero)] general "
                   "public license [,] [version] {1}",
                   "you can redistribute it and or modify it under the terms of the gnu [(lesser|affero)] general public license"],
    "isc": ["""
        permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as is and {6} disclaims all warranties with regard to this software including all
        implied warranties of merchantability and fitness in no event shall {6} be liable for any special direct
        indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether
        in an action of contract negligence or other tortious action arising out of or in connection with the use or
        performance of this software"""],
    "mit": ["(released|licensed|distributed|available) under the [terms of the] mit license", """
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions
        the above copyright notice and this permission notice [including the next paragraph] shall be included in all
        copies or substantial portions of the software
        the software is provided as is without warranty of any kind express or implied including but not limited to the
        warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the
        authors or copyright holders be liable for any claim damages or other liability whether in an action of
        contract tort or otherwise arising from out of or in connection with the software or the use or other dealings
        in the software"""],
}

#: ASCII letters in lower case, digits and everything beyond ASCII make up words.
_WORDS = separators(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
_MARKUP = re.compile(r"\[|\]|\{\d+\}|\([^)]*\)|[^\s\[\]{}()]+")


class Automaton:
    """A template compiled to states; each has the words it takes and the states it may skip to."""

    def __init__(self, template: str):
        self.takes: list[frozenset[bytes] | None] = []  # None takes any word
        self.skips: list[set[int]] = []
        opened: list[int] = []
        needed = []  # words without which no text can match
        for part in _MARKUP.findall(template):
            if part == "[":
                opened.append(len(self.takes))
            elif part == "]":
                if (start := opened.pop()) < len(self.takes):
                    self.skips[start].add(len(self.takes))
            elif part[0] == "{":
                for i in range(int(part[1:-1])):
                    self._state(None)
                    if i:  # only the first word of a free part has to be there
                        self.skips[-1].add(len(self.takes))
            elif words := part.strip("()").encode().translate(_WORDS).split() if part[0] != "(" else part[1:-1].encode().split(b"|"):
                self._state(frozenset(words))
                needed += words if not opened and len(words) == 1 else []
        #: The longest of them, which is likely to be the rarest. Without one, every text is tried.
        self.hint = b" " + max(needed, key=len) + b" " if needed else b" "
        self.first = self._closed({0})
        #: Words that a match can begin with; None if any word can.
        taken = [self.takes[s] for s in self.first if s < len(self.takes)]
        self.starts = None if None in taken else frozenset().union(*taken)

    def _state(self, words: frozenset[bytes] | None) -> None:
        self.takes.append(words)
        self.skips.append(set())

    def _closed(self, states: set[int]) -> set[int]:
        todo, out = list(states), set()
        while todo:
            s = todo.pop()
            if s not in out:
                out.add(s)
                todo += self.skips[s] if s < len(self.skips) else ()
        return out

    def accepts(self, words: list[bytes], at: int) -> int:
        """The length in words of the shortest notice that begins at ``at``, or 0."""
        states, end = self.first, len(self.takes)
        for i in range(at, len(words)):
            states = self._closed({s + 1 for s in states if s < end and (self.takes[s] is None or words[i] in self.takes[s])})
            if end in states:
                return i + 1 - at
            if not states:
                return 0
        return 0


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Find license wording in every whole text.

    Returns per row doc_id, n_words, the phrases' word positions (``places``: array of
    label and first word), the notices found (``notices``: array of label, first word
    and length in words) and score (0 without any wording, 0.5 for a bare phrase, 1 for
    a complete notice). A null text is empty.
    """
    schema = ("doc_id long, n_words long, places array<struct<label string, word long>>, "
              "notices array<struct<label string, word long, n_words long>>, score double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, Automaton(t)) for label, ts in templates.items() for t in ts]
        wanted = {label: b" " + p.encode() + b" " for label, p in phrases.items()}
        for batch in slices(batches):
            rows = []
            for text in utf8(batch):
                words = text.translate(_WORDS).split()
                line = b" " + b" ".join(words) + b" "
                places = []
                for label, phrase in wanted.items():
                    at, counted, word = line.find(phrase), 0, -1
                    while at >= 0:
                        word += line.count(b" ", counted, at + 1)  # counts on from the last place
                        counted = at + 1
                        places.append({"label": label, "word": word})
                        at = line.find(phrase, at + 1)
                notices = []
                likely = [(label, a) for label, a in automata if a.hint in line]
                if likely:
                    first = None if any(a.starts is None for _, a in likely) else frozenset().union(*(a.starts for _, a in likely))
                    for i, word in enumerate(words):
                        if first is None or word in first:
                            notices += [{"label": label, "word": i, "n_words": n} for label, a in likely
                                        if (a.starts is None or word in a.starts) and (n := a.accepts(words, i))]
                rows.append((len(words), places, notices, 1.0 if notices else 0.5 if places else 0.0))
            out = pa.schema([("n_words", pa.int64()),
                             ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                             ("notices", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int64())]))),
                             ("score", pa.float64())])
            columns = list(zip(*rows)) or [[]] * len(out)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(c), f.type) for c, f in zip(columns, out))],
                                             names=["doc_id", *out.names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
