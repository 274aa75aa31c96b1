"""Token counts that follow edits without encoding a whole text again.

A document's white-space separated chunks are the leaves of a segment tree that sums
their token counts. An edit touches the chunks it overlaps or borders on. Only that
region is encoded again. Since no token spans white space, counts stay exact. The leaves
can be stored beside the texts, so that later edits start from them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_history.llm.text import slices
from catalog_history.llm.tokens import ChunkTokenizer, chunk_tokenizer

_CHUNK = re.compile(r"[^ \t\n\r]+")


def _edits() -> Column:
    return F.col("edits").cast("array<struct<start: long, end: long, new: string>>").alias("edits")


class TokenTree:
    """Token counts of one text, kept under edits.

    ``counts`` are the leaves of an earlier tree of the same text; with them nothing is encoded.
    """

    def __init__(self, text: str, tokenizer: ChunkTokenizer, counts: np.ndarray | None = None):
        self.text, self.tokenizer = text, tokenizer
        self.starts, self.ends = self._spans(text)
        self._build(self._count(text, self.starts, self.ends) if counts is None else counts)

    @staticmethod
    def _spans(text: str) -> np.ndarray:
        return np.array([m.span() for m in _CHUNK.finditer(text)] or [(0, 0)], np.int64).T

    def _count(self, text: str, starts: np.ndarray, ends: np.ndarray) -> list[int]:
        return [len(self.tokenizer.chunks[text[a:b]]) // 4 for a, b in zip(starts.tolist(), ends.tolist())]

    def _build(self, counts) -> None:
        self.size = 1 << (len(counts) - 1).bit_length()
        self.sums = np.zeros(2 * self.size, np.int64)
        self.sums[self.size : self.size + len(counts)] = counts
        level = self.size
        while level > 1:
            below = self.sums[level : 2 * level]
            level //= 2
            self.sums[level : 2 * level] = below[::2] + below[1::2]

    @property
    def total(self) -> int:
        return int(self.sums[1])

    @property
    def counts(self) -> np.ndarray:
        """Tokens of every chunk: what a later tree of the text needs."""
        return self.sums[self.size : self.size + len(self.starts)]

    def _set(self, leaf: int, count: int) -> None:
        at = leaf + self.size
        change = count - self.sums[at]
        while change and at:
            self.sums[at] += change
            at //= 2

    def edit(self, edits: list[tuple[int, int, str]]) -> int:
        """Replace text[start:end] for all edits at once; returns how many old chunks they touched.

        Positions are those of the present text. Edits must not overlap. Equal positions
        insert in the given order. While the number of chunks stays the same, only the
        sums above the touched ones change; otherwise the sums are added up anew.
        """
        last, regions = len(self.starts) - 1, []
        for start, end, new in sorted(edits, key=lambda e: e[:2]):
            low = min(int(np.searchsorted(self.ends, start)), last)  # a chunk that ends at the edit grows with it
            high = max(int(np.searchsorted(self.starts, end, "right")) - 1, low)
            if regions and (low <= regions[-1][1] or start <= regions[-1][2][-1][1]):
                regions[-1][1] = max(high, regions[-1][1])
                regions[-1][2].append((start, end, new))
            else:
                regions.append([low, high, [(start, end, new)]])
        if not regions:
            return 0
        text, spans, counts, fits = [], [], [], True
        done, leaf, shift = 0, 0, 0  # how far text and leaves are taken over, and how far the rest moves
        old = np.stack([self.starts, self.ends])
        for low, high, inside in regions:
            at = min(int(self.starts[low]), inside[0][0])
            stop = max(int(self.ends[high]), inside[-1][1])
            parts, rest = [], at
            for start, end, new in inside:
                parts += self.text[rest:start], new
                rest = end
            region = "".join([*parts, self.text[rest:stop]])
            inner = self._spans(region)
            inner = inner[:, inner[0] < inner[1]]
            tokens = self._count(region, *inner)
            text += self.text[done:at], region
            spans += old[:, leaf:low] + shift, inner + (at + shift)
            counts += self.counts[leaf:low], np.array(tokens, np.int64)
            fits = fits and len(tokens) == high - low + 1
            if fits:
                for k, n in enumerate(tokens):
                    self._set(low + k, n)
            done, leaf, shift = stop, high + 1, shift + len(region) - (stop - at)
        text.append(self.text[done:])
        spans.append(old[:, leaf:] + shift)
        counts.append(self.counts[leaf:])
        self.text, (self.starts, self.ends) = "".join(text), np.concatenate(spans, 1)
        if not len(self.starts):
            self.starts, self.ends = self._spans("")
            self._build([0])
        elif not fits:
            self._build(np.concatenate(counts))
        return sum(high - low + 1 for low, high, _ in regions)


def count_chunks(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Texts with the token count of every chunk, to be stored as a table and kept by ``edit_counted``.

    ``docs`` needs doc_id and text; null texts are empty. Returns doc_id, text, chunk_tokens
    (one count per white-space separated chunk; [0] without any) and n_tokens.
    """
    return edit_counted(docs.select("doc_id", "text", F.lit(None).alias("chunk_tokens"), F.lit(None).alias("edits")), tokenizer_path)


def edit_counted(counted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply edits to counted texts, encoding only the chunks that they touch.

    ``counted`` has the columns of ``count_chunks`` and edits, as in ``count_edited``. The
    result has the same columns as ``count_chunks`` for the edited texts, so that the next
    edits can start from it. Rows whose chunk_tokens is null are counted from scratch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chunk_tokenizer(tokenizer_path)
        for batch in slices(batches):
            texts, leaves, totals = [], [], []
            for text, counts, edits in zip(*(batch.column(c) for c in ("text", "chunk_tokens", "edits"))):
                counts = np.asarray(counts.values, np.int64) if counts.is_valid else None
                tree = TokenTree(text.as_py() or "", tokenizer, counts)
                tree.edit([tuple(e.values()) for e in edits.as_py() or ()])
                texts.append(tree.text)
                leaves.append(tree.counts.astype(np.int32))
                totals.append(tree.total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(leaves, pa.list_(pa.int32())), pa.array(totals, pa.int64())],
                names=["doc_id", "text", "chunk_tokens", "n_tokens"])

    return counted.select(F.col("doc_id").cast("long"), "text", F.col("chunk_tokens").cast("array<int>"), _edits()).mapInArrow(
        run, "doc_id long, text string, chunk_tokens array<int>, n_tokens long")


def count_edited(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``docs`` has doc_id, text and edits: an array of (start, end, replacement) in code
    points of the text, which must not overlap. Returns doc_id, n_tokens, n_edits,
    n_tokens_edited, n_chunks and n_encoded (chunks that the edits made encode again),
    all long. Null texts are empty, null edits none.
    """
    names = ["n_tokens", "n_edits", "n_tokens_edited", "n_chunks", "n_encoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chunk_tokenizer(tokenizer_path)
        for batch in slices(batches):
            rows = []
            for text, edits in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist()):
                tree = TokenTree(text or "", tokenizer)
                before, chunks = tree.total, len(tree.starts)
                encoded = tree.edit([tuple(e.values()) for e in edits or ()])
                rows.append((before, len(edits or ()), tree.total, chunks, encoded))
            columns = np.array(rows, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text", _edits()).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{n} long" for n in names))
