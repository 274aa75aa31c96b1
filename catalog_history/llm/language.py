"""Language identification by words first and character n-grams for unseen words.

The model holds, per language, how often words and n-grams occur in a sample of
labelled documents. A known word scores by its log frequency in each language. An
unseen word is scored by its n-grams, at every place the longest one that is known.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_history.llm.storage import stored
from catalog_history.llm.text import kept, let_go, slices

UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of n-grams, longest first. Words carry a space at both ends.
GRAMS = (5, 4, 3, 2, 1)


def _grams(word: str) -> list[str]:
    word = f" {word} "
    return [word[i : i + n] for n in GRAMS for i in range(len(word) - n + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams by language, and a growing table of scores.

    Texts are split at white space, which no word spans; the table has a row for every
    piece seen, emptied when the pieces exceed ``cached_chars``.
    """

    def __init__(self, counts: pa.Table, cached_chars: int = 1_500_000):
        self.counts = counts  # lang, term, is_word, n
        self.languages = sorted(set(counts["lang"].to_pylist()))
        self.key = uuid.uuid4().hex
        self.cached_chars = cached_chars
        self.ready = False

    def _prepare(self) -> None:
        """Build the tables from the counts, in the process that predicts: the counts are far smaller."""
        column = {language: i for i, language in enumerate(self.languages)}
        self.words: dict[str, int] = {}  # rows of the table of log frequencies
        self.grams: dict[str, int] = {}
        log = np.zeros((self.counts.num_rows, len(column)), np.float32)
        sizes = np.zeros(len(log), int)
        for batch in self.counts.to_batches(max_chunksize=10_000):
            for language, term, is_word, n in zip(*(c.to_pylist() for c in batch.columns)):
                table = self.words if is_word else self.grams
                row = table.setdefault(term, len(self.words) + len(self.grams))
                log[row, column[language]] = n
                sizes[row] = 0 if is_word else len(term)
        terms = len(self.words) + len(self.grams)
        log, sizes = log[:terms].copy(), sizes[:terms]
        for size in np.unique(sizes):
            # Terms of one length compete with each other; 0.5 stands for a term never seen.
            rows = sizes == size
            log[rows] = np.log((log[rows] + 0.5) / (log[rows].sum(0) + 0.5 * rows.sum()))
        self.log = np.concatenate([log, np.zeros((1, len(column)), np.float32)])
        self.chars = 0
        self.places: dict[str, int] = {}
        self.scores = np.zeros((1024, len(column) + 1), np.float32)  # the last column counts words
        self.ready = True

    def _rows(self, word: str) -> list[int]:
        """Where a word's log frequencies are: its own, or those of its longest known n-grams."""
        if (row := self.words.get(word)) is not None:
            return [row]
        word, grams, rows = f" {word} ", self.grams, []
        for i in range(len(word) - 1):
            for n in GRAMS:
                if (row := grams.get(word[i : i + n])) is not None:
                    rows.append(row)
                    break
        return rows

    def _add(self, pieces: list[str]) -> None:
        """Add new pieces to the table: the sum of their words' scores, each the mean of its rows."""
        rows, shares, starts, words = [], [], [], []
        at = len(self.places)
        for piece in pieces:
            found = [piece] if piece.isalpha() else _WORD.findall(piece)
            words.append(len(found))
            starts.append(len(rows))
            rows.append(-1)  # the row of zeros, for pieces without a known word
            shares.append(1.0)
            for word in found:
                own = self._rows(word)
                rows += own
                shares += [1 / len(own)] * len(own) if own else []
            self.places[piece] = len(self.places)
            self.chars += len(piece)
        while len(self.places) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        new = self.scores[at : len(self.places)]
        new[:, :-1] = np.add.reduceat(self.log[rows] * np.array(shares, np.float32)[:, None], starts)
        new[:, -1] = words

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of belief; UNKNOWN without any letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if not self.ready:
            self._prepare()
        if self.chars > self.cached_chars:
            self.places.clear()
            self.chars = 0
        pieces = text.lower().split()
        new = list(set(pieces).difference(self.places))
        for i in range(0, len(new), 10_000):
            self._add(new[i : i + 10_000])
        *score, words = self.scores.take(list(map(self.places.__getitem__, pieces)), 0).sum(0, dtype=float)
        score = np.array(score)
        # Words of a text are not independent: a long text counts as 20 words of evidence.
        belief = np.exp((score - score.max()) * min(1.0, 20 / words))
        best = int(score.argmax())
        return self.languages[best], float(belief[best] / belief.sum())


def fit(docs: DataFrame, per_language: int = 4000, terms: int = 30_000) -> LanguageModel:
    """Fit a model on at most about ``per_language`` documents of each language.

    ``docs`` needs doc_id, text and lang; rows without text or lang are left out. The
    sample is drawn by a hash of doc_id. The model keeps the ``terms`` most frequent
    words and n-grams of each language, so its size is bounded and a language with few
    documents keeps its own.
    """
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel(pa.schema([("lang", pa.string()), ("term", pa.string()), ("is_word", pa.bool_()), ("n", pa.int64())]).empty_table())
    fraction: Column = F.lit(0.0)
    for language, n in sizes.items():
        fraction = F.when(F.col("lang") == language, F.lit(per_language / n)).otherwise(fraction)
    sample = labelled.where(F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30)) < fraction * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        words: dict[str, Counter] = {}
        for batch in slices(batches):
            for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words.setdefault(language, Counter()).update(_WORD.findall(text.lower()))
        for language, by_word in words.items():
            grams: Counter = Counter()
            for word, n in by_word.items():
                for g in _grams(word):
                    grams[g] += n
            for table, is_word in ((by_word, True), (grams, False)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(table), pa.string()), pa.array(list(table), pa.string()),
                     pa.array([is_word] * len(table)), pa.array(list(table.values()), pa.int64())],
                    names=["lang", "term", "is_word", "n"])

    counts = stored(sample.mapInArrow(count, "lang string, term string, is_word boolean, n long")
                    .groupBy("lang", "term", "is_word").agg(F.sum("n").alias("n")).where("n > 1 or not is_word"), "language-terms")
    # How often a term has to occur comes from how many terms occur how often, so no sorting of all terms is needed.
    often = counts.groupBy("lang", "n").agg(F.count("*").alias("terms"))
    so_far = F.sum("terms").over(Window.partitionBy("lang").orderBy(F.desc("n")))
    least = often.withColumn("so_far", so_far).groupBy("lang").agg(
        F.coalesce(F.min(F.when(F.col("so_far") <= terms, F.col("n"))), F.max("n")).alias("least"))
    frequent = counts.join(least, "lang").where("n >= least").select("term", "is_word").distinct()
    return LanguageModel(counts.join(frequent, ["term", "is_word"], "left_semi").select("lang", "term", "is_word", "n").toArrow())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row, from its whole text alone.

    All columns are carried along; columns of these two names are replaced. Texts that are
    null or hold no letter get ``und`` and score 0.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = kept(model.key, lambda: model)  # with the words that earlier tasks have scored
        for batch in slices(batches):
            found = [here.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(run, schema)
