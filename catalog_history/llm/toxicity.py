"""Toxic documents by a learned lexicon, found even when misspelled, judged in context.

The lexicon is learned from labelled documents: words, and stems that take many
endings, that occur almost only in toxic ones. It is kept as a trie. Each word of a text
is turned into an automaton that accepts everything within one edit, and automaton and
trie are walked together. A hit counts less where the words around it quote or report.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_history.llm.text import WordCache, slices

_WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)
#: Shortest words that may be misspelled; shorter ones have too many neighbours.
FUZZY = 5
#: Words that report what others said, and marks that open a quotation.
REPORTING = frozenset("said says wrote writes quoted quote called calls dijo escribió sagte schrieb zitiert dit écrit cité".split())
_QUOTES = "\"“”„«»‘"
_END = ""


def _terms(text: str) -> set[str]:
    """The distinct words of a text and their stems."""
    words = {w for w in _WORD.findall(text.lower()) if len(w) > 2 and not w.isdigit()}
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


class Lexicon:
    """Terms with the share of toxic documents among those that hold them; stems end in ``*``."""

    def __init__(self, terms: dict[str, float]):
        self.words = {t: p for t, p in terms.items() if t[-1] != "*"}
        self.stems = {t[:-1]: p for t, p in terms.items() if t[-1] == "*"}
        self.trie: dict = {}
        for term in self.words:
            if len(term) >= FUZZY:
                node = self.trie
                for c in term:
                    node = node.setdefault(c, {})
                node[_END] = term
        self.weights = WordCache(self._weight)

    def misspelled(self, word: str) -> str | None:
        """A term at most one edit away from ``word``, if any.

        Bit i of a state says that the first i letters of the word are matched; ``exact``
        has the places reached without an edit and ``edited`` those reached with one.
        """
        at: dict[str, int] = {}
        for i, c in enumerate(word):
            at[c] = at.get(c, 0) | 2 << i
        done, todo = 1 << len(word), [(self.trie, 1, 2)]
        while todo:
            node, exact, edited = todo.pop()
            for c, below in node.items():
                if c == _END:
                    if (exact | edited) & done:
                        return below
                    continue
                here = at.get(c, 0)
                matched = exact << 1 & here
                changed = edited << 1 & here | exact | exact << 1 | matched << 1
                if (matched | changed) & (2 * done - 1):
                    todo.append((below, matched, changed & (2 * done - 1)))
        return None

    def _weight(self, word: str) -> float:
        if (p := self.words.get(word)) is not None:
            return p
        stem = max((self.stems.get(word[:n], 0.0) for n in STEMS), default=0.0)
        if stem or len(word) < FUZZY or not self.trie:
            return stem
        term = self.misspelled(word)
        return 0.8 * self.words[term] if term else 0.0

    def score(self, text: str) -> float:
        """How likely a text is toxic, 0 to 1; 0 for a text without any term."""
        text = text.lower()
        weights = self.weights
        hits = {w for w in set(_WORD.findall(text)) if weights[w]}
        if not hits:
            return 0.0
        clean = 1.0
        for m in _WORD.finditer(text):
            if m[0] in hits:
                before = text[max(0, m.start() - 30) : m.start()]
                quoted = before[-1:] in _QUOTES and before or not REPORTING.isdisjoint(_WORD.findall(before))
                clean *= 1 - weights[m[0]] * (0.45 if quoted else 1.0)
        return 1 - clean


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 10_000, terms: int = 5000, least: int = 4,
        share: float = 0.9) -> Lexicon:
    """Learn the lexicon from at most about ``per_class`` toxic and as many other documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null is left out). A
    term needs ``least`` toxic documents and ``share`` of its weighted documents toxic.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    sizes = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1):
        return Lexicon({})
    drawn = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.when(F.col("toxic") == 1, per_class / sizes[1]).otherwise(per_class / sizes.get(0, 1))
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(labels.where(drawn < wanted)), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in slices(batches):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found[toxic].update(_terms(text))
        every = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), *(pa.array([c[t] for t in every], pa.int64()) for c in found)],
                                         names=["term", "clean", "toxic"])

    scale = min(1.0, per_class / sizes[1]) / min(1.0, per_class / sizes.get(0, 1))
    part = F.col("toxic") / (F.col("toxic") + F.col("clean") * scale)
    counts = (sample.mapInArrow(count, "term string, clean long, toxic long").groupBy("term")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where(F.col("toxic") >= least).where(part >= share)
              .orderBy(F.desc("toxic"), "term").limit(terms).select("term", (part * F.col("toxic") / (F.col("toxic") + 1)).alias("p")))
    candidates = {r.term: r.p for r in counts.collect()}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms = [sorted(t for t in _terms(text) if t in candidates) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.list_(pa.string()))], names=["terms"])

    toxic = sample.where("toxic = 1").mapInArrow(held, "terms array<string>").collect()
    return Lexicon({t: candidates[t] for t in telling_terms([r.terms for r in toxic], least)})


def telling_terms(documents: list[list[str]], least: int) -> list[str]:
    """The terms that explain toxic documents.

    Copies of a toxic text make all of its rare words look toxic. A term is therefore
    chosen only if ``least`` documents have it and no term chosen before, or if it is at
    least half as widespread as the first.
    """
    where: dict[str, set[int]] = {}
    for i, terms in enumerate(documents):
        for term in terms:
            where.setdefault(term, set()).add(i)
    chosen, explained = [], set()
    # A stem goes first only where it clearly reaches more documents than a single word.
    reach = {t: len(docs) * (0.95 if t[-1] == "*" else 1.0) for t, docs in where.items()}
    for term in sorted(where, key=lambda t: (-reach[t], -len(t), t)):
        alone = len(where[term] - explained)
        if alone >= least or term[-1] != "*" and 2 * reach[term] >= max(reach.values()) and reach[term] >= 3 * least:
            chosen.append(term)
            explained |= where[term]
    return chosen


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1) of every row, from its whole text alone; a null text scores 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = np.array([lexicon.score(t) if t else 0.0 for t in batch.column("text").to_pylist()], float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
