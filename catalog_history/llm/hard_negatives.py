"""Hard negatives by exact search in inverted multi-indexes.

The rows are dealt over blocks at random, and each block has an index of its own. It
splits vectors into two halves and has a small codebook for each half; a pair of codes is
a cell. The scores that a code's half-vectors can reach are bounded by the score of its
centre and its radius, so a cell is bounded by the sum of two half-scores. A heap gives
the cells in the order of these sums without sorting them all (the multi-sequence walk).
Each wanted window of scores is certified, and closed, as soon as no later cell can
improve it. The results are therefore exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_history.llm.storage import stored

#: Rows in a block with an index of its own, and anchors that search it in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 1024
#: Rows per cell, on average, and rows on which a codebook is fitted.
CELL_ROWS, FIT_ROWS = 256, 2048
#: Whole numbers up to here keep inner products exact in double precision.
LARGEST = 2.0**20


def codebook(x: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """k-means over half-vectors: centres, the code of every row and the radius of every code."""
    fit = x[np.linspace(0, len(x) - 1, min(len(x), FIT_ROWS)).astype(int)]
    centres = np.unique(fit, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)].astype(np.float64)

    def nearest(rows: np.ndarray) -> np.ndarray:
        return (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)

    for _ in range(8):
        code = nearest(fit)
        for c in np.unique(code):
            centres[c] = fit[code == c].mean(0)
    code, radius = nearest(x), np.zeros(len(centres))
    np.maximum.at(radius, code, np.linalg.norm(x - centres[code], axis=1))
    return centres, code, radius


class MultiIndex:
    """An inverted multi-index over whole-number vectors with ids and labels."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.half = vectors.shape[1] // 2
        codes = max(1, round((len(vectors) / CELL_ROWS) ** 0.5))
        self.books, both = [], []
        for part in (vectors[:, : self.half], vectors[:, self.half :]):
            centres, code, radius = codebook(part, codes)
            self.books.append((centres, radius))
            both.append(code)
        cell = both[0] * len(self.books[1][0]) + both[1]
        order = np.lexsort((ids, cell))
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.books[0][0]) * len(self.books[1][0]) + 1))

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """The cells with the most that a score in them can be, highest first."""
        sides = []
        for (centres, radius), part in zip(self.books, (query[: self.half], query[self.half :])):
            bound = centres @ part + radius * np.linalg.norm(part)
            order = np.argsort(-bound)
            sides.append((bound[order].tolist(), order.tolist()))
        (left, a), (right, b) = sides
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, a[i] * len(b) + b[j]
            if j + 1 < len(b):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))

    def search(self, query: np.ndarray, own: int, label: int, same: bool, windows: list[tuple[float, float]], k: int) -> list[tuple]:
        """The k best rows of the same or of other labels in each window of scores: (window, id, score).

        Windows include both ends. Higher scores come first, ties by smaller id.
        """
        best: list[list] = [[] for _ in windows]
        for bound, cell in self.cells(query):
            # A little is added because the bound, unlike the scores, is rounded.
            bound += 1e-6 * (1 + abs(bound))
            still = [w for w, (low, _) in enumerate(windows) if bound >= low and (len(best[w]) < k or bound >= -best[w][-1][0])]
            if not still:
                break
            rows = slice(self.starts[cell], self.starts[cell + 1])
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != own)
            scores, ids = (self.vectors[rows] @ query)[fits], self.ids[rows][fits]
            for w in still:
                low, high = windows[w]
                inside = np.flatnonzero((scores >= (max(low, -best[w][-1][0]) if len(best[w]) == k else low)) & (scores <= high))
                if len(inside):
                    first = inside[np.argsort(-scores[inside], kind="stable")[:k]]
                    best[w] = sorted(best[w] + list(zip((-scores[first]).tolist(), ids[first].tolist())))[:k]
        return [(w, i, -score) for w, found in enumerate(best) for score, i in found]


def _whole(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id, label and floor(scale * x) of all components, for rows that take part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, label, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_numpy(zero_copy_only=False)):
                v = np.floor(scale * np.asarray(v if v is not None else [], np.float64))
                if i is not None and label is not None and v.size and (np.abs(v) <= LARGEST).all():
                    rows.append((i, label, v.astype(np.int32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[n] for r in rows], t) for n, t in enumerate((pa.int64(), pa.int64(), pa.binary()))], names=["vec_id", "label", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        run, "vec_id long, label long, vector binary")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.int32).reshape(len(column), -1).astype(np.float64)


def _search(rows: DataFrame, asked: DataFrame, same: bool, k: int) -> DataFrame:
    """The k best rows in every window of every anchor: anchor_id, window, found_id, score, rank.

    ``asked`` has anchor_id, own_label, query and windows (arrays of the lowest and highest score).
    Each block of anchors meets each block of rows, and blocks have a fixed size at most,
    whatever labels or vectors are frequent.
    """
    blocks, groups = rows.count() // BLOCK_ROWS + 1, asked.count() // BLOCK_ANCHORS + 1
    dealt = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.select("*", dealt("vec_id", blocks).alias("block"), every(groups).alias("group"))
    right = asked.select("*", dealt("anchor_id", groups).alias("group"), every(blocks).alias("block"))

    def visit(own: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(anchors):
            index = MultiIndex(_matrix(own["vector"]), own["vec_id"].to_numpy(), own["label"].to_numpy())
            for anchor, label, query, windows in zip(anchors["anchor_id"], anchors["own_label"], _matrix(anchors["query"]), anchors["windows"]):
                out += [(anchor, *hit) for hit in index.search(query, anchor, label, same, [tuple(w) for w in windows], k)]
        return pd.DataFrame(out, columns=["anchor_id", "window", "found_id", "score"]).astype("int64")

    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInPandas(
        visit, "anchor_id long, window long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3,
                        lowest: int = 50, highest: int = 95, scale: float = 256.0) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``vectors`` has vec_id, embedding (array of numbers) and label; other columns are
    ignored. Components x become floor(scale * x), and a score is the inner product with
    the anchor. ``is_anchor`` is a condition on vec_id. An anchor's positives are its
    ``positives`` best other rows of its label. For each of them, the ``negatives`` best rows
    of other labels are returned whose score lies between ``lowest`` and ``highest`` percent
    of the positive's score: anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Ties go to the smaller vec_id. There may be fewer rows, or none.

    Rows take no part if vec_id, label, vector or a component is null, if a component is
    not finite or above 2**20 in size after scaling, or if the vector has another length
    than most. vec_id has to be unique: of rows that share one, each counts as a row, but
    an anchor never meets rows with its own id.
    """
    rows = stored(_whole(vectors, scale), "whole-vectors")
    usual = rows.groupBy(F.length("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.length("vector") == (usual.n if usual else 0))
    asked = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("vector").alias("query"))
    everything = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    best = stored(_search(rows, asked.withColumn("windows", everything), True, positives), "positives")
    low, high = F.col("score") * lowest, F.col("score") * highest
    window = F.array(((low + F.pmod(-low, F.lit(100))) / 100).cast("double"), ((high - F.pmod(high, F.lit(100))) / 100).cast("double"))
    by_rank = F.array_sort(F.collect_list(F.struct("rank", window.alias("window"))))
    windows = best.groupBy("anchor_id").agg(F.transform(by_rank, lambda x: x["window"]).alias("windows"))
    found = _search(rows, asked.join(windows, "anchor_id"), False, negatives)
    positive = best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("found_id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
