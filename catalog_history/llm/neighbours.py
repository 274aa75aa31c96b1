"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then placed in its leaf. A query
walks the tree best bin first: a priority queue always opens the nearest branch, so leaves
come in the order of their promise. How many leaves a query visits is calibrated: for some
queries the true neighbours are found by brute force over all vectors, and visits are
widened until the wanted recall is reached.

Equal vectors are searched once, as one class, so that a vector with very many copies
neither fills a leaf nor repeats its work. Leaves and their visitors are cut into blocks
of bounded size.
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

#: Most vectors, and most visiting queries, that one task compares at once.
BLOCK = 4096


def _matrix(column) -> np.ndarray:
    """Vectors kept as the bytes of 64-bit floats, as one matrix."""
    rows = list(column)
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1) if rows else np.empty((0, 1))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class ClusterTree:
    """Hierarchical k-means over unit vectors; children of a node are its cluster centres."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, branch: int = 8, seed: int = 3):
        self.centres: list[np.ndarray] = []  # by inner node
        self.children: list[list[int]] = []  # inner nodes as such, leaves as -1 - leaf
        self.leaves, self.random = 0, np.random.default_rng(seed)
        self.root = self._grow(_unit(sample), leaf_rows, branch)

    def _grow(self, x: np.ndarray, leaf_rows: int, branch: int) -> int:
        k = min(branch, -(-len(x) // max(1, leaf_rows)))
        if k > 1:
            centres = x[self.random.choice(len(x), k, replace=False)]
            for _ in range(10):
                nearest = (x @ centres.T).argmax(1)
                sums = np.stack([x[nearest == i].sum(0) for i in range(k)])
                norms = np.linalg.norm(sums, axis=1, keepdims=True)
                centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
            nearest = (x @ centres.T).argmax(1)
            if len(np.unique(nearest)) > 1:
                node = len(self.centres)
                self.centres.append(centres)
                self.children.append([])
                for i in range(k):
                    self.children[node].append(self._grow(x[nearest == i], leaf_rows, branch))
                return node
        self.leaves += 1
        return -self.leaves

    def place(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every unit vector, going down to the nearest centre."""
        out = np.empty(len(x), np.int64)
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                nearest = (x[rows] @ self.centres[node].T).argmax(1)
                todo += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return out

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a unit vector, most promising first."""
        queue, found = [(0.0, self.root)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
            else:
                for far, child in zip((-(self.centres[node] @ query)).tolist(), self.children[node]):
                    heapq.heappush(queue, (far, child))
        return found


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """For each query its k nearest of the given vectors, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    norms, out = np.linalg.norm(vectors, axis=1), []
    for at in range(0, len(queries), 256):
        q = queries[at : at + 256]
        score = q @ vectors.T / (np.linalg.norm(q, axis=1)[:, None] * norms)
        top = np.argsort(-score, axis=1, kind="stable")[:, :k]
        out.append(pd.DataFrame({"query": np.repeat(query_ids[at : at + 256], top.shape[1]), "found": ids[top].ravel(),
                                 "score": np.take_along_axis(score, top, 1).ravel()}))
    return pd.concat(out) if out else pd.DataFrame({"query": [], "found": [], "score": []})


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector bytes of rows with a finite, non-zero vector of the usual length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_numpy(zero_copy_only=False)):
                v = np.asarray(v if v is not None else [], np.float64) + 0.0  # turns -0.0 into 0.0
                if i is not None and v.size and np.isfinite(v).all() and v.any():
                    ids.append(i)
                    packed.append(v.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], names=["vec_id", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        run, "vec_id long, vector binary")


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, recall: float = 0.95, sample: int = 20_000,
                       leaf_rows: int = 256, calibration: int = 200) -> DataFrame:
    """The k nearest other rows, by cosine, of every row that ``is_query`` (a condition on vec_id) selects.

    ``vectors`` has vec_id and embedding (array of numbers). Returns query_id, rank (from
    1), vec_id and score (cosine in double precision), nearest first, ties to the smaller
    vec_id. Null, zero and non-finite vectors, and vectors of another length than most,
    take no part. ``sample`` bounds the vectors that the tree is fitted on and
    ``calibration`` the queries used to find how many leaves reach ``recall``.
    """
    rows = stored(_usable(vectors), "vectors")
    usual = rows.groupBy(F.length("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.length("vector") == (usual.n if usual else 0))
    # One class per distinct vector, with as many of its smallest ids as a result can need.
    first = Window.partitionBy("vector").orderBy("vec_id")
    classes = stored(rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                     .withColumn("class", F.col("ids")[0]), "vector-classes")
    asked = stored(rows.where(is_query).join(classes, "vector").select(F.col("vec_id").alias("query_id"), "class"), "queries")
    total = classes.count()
    drawn = F.pmod(F.xxhash64(F.lit("tree"), "class"), F.lit(1 << 30)) / float(1 << 30)
    fitted = classes.where(drawn < sample / max(total, 1)).orderBy("class").select("vector").limit(2 * sample).toPandas()
    if not len(fitted):
        fitted = classes.select("vector").limit(1).toPandas()
    if not len(fitted):
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    tree = ClusterTree(_matrix(fitted["vector"]), max(8, round(leaf_rows * min(1.0, len(fitted) / total))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            frame["leaf"] = tree.place(_unit(_matrix(frame["vector"]))) if len(frame) else []
            yield frame[["class", "vector", "leaf"]]

    placed = stored(classes.select("class", "vector").mapInPandas(place, "class long, vector binary, leaf long"), "leaves")
    queries = placed.join(asked.select("class").distinct(), "class", "left_semi")
    visits = _leaves_needed(placed, queries, tree, k, recall, calibration)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            leaves = [tree.visit(q, visits) for q in _unit(_matrix(frame["vector"]))] if len(frame) else []
            yield frame[["class", "vector"]].assign(leaf=leaves).explode("leaf").astype({"leaf": "int64"})

    visiting = stored(queries.select("class", "vector").mapInPandas(walk, "class long, vector binary, leaf long"), "visits")

    # Neighbouring leaves are compared together, so that a query returns one short list for all of them.
    branch = F.floor(F.col("leaf") / max(1, BLOCK // leaf_rows)).alias("branch")

    def blocks(df: DataFrame) -> DataFrame:
        """How many blocks each branch needs; a table with one row per branch."""
        return df.groupBy(branch).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))

    sizes = F.broadcast(blocks(placed).withColumnRenamed("n", "of").join(blocks(visiting).withColumnRenamed("n", "by"), "branch"))

    def dealt(df: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        """Put each row in one block of its own side, to meet all blocks of the other side."""
        return (df.select("class", "vector", "leaf", branch).join(sizes, "branch").withColumn(own, F.pmod(F.xxhash64("class"), F.col(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1))))

    left, right = dealt(visiting, "b", "by", "v", "of"), dealt(placed, "v", "of", "b", "by")

    def compare(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        rows = dict(tuple(v.groupby("leaf")))
        parts = [_best(_matrix(asking["vector"]), asking["class"].to_numpy(), _matrix(rows[leaf]["vector"]),
                       rows[leaf]["class"].to_numpy(), k + 1) for leaf, asking in q.groupby("leaf") if leaf in rows]
        near = pd.concat([_best(np.empty((0, 1)), np.empty(0), np.empty((0, 1)), np.empty(0), k), *parts])
        return near.sort_values(["query", "score", "found"], ascending=[True, False, True]).groupby("query").head(k + 1)

    key, columns = ["branch", "v", "b"], ["class", "vector", "leaf"]
    near = (left.select(*key, *columns).groupBy(*key).cogroup(right.select(*key, *columns).groupBy(*key))
            .applyInPandas(compare, "query long, found long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    # From classes back to rows: every query row against the members of the classes found.
    members = near.join(classes.select(F.col("class").alias("found"), "ids"), "found")
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(members, asked["class"] == members["query"]).select("query_id", F.explode("ids").alias("vec_id"), "score")
            .where("vec_id <> query_id").withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _leaves_needed(placed: DataFrame, queries: DataFrame, tree: ClusterTree, k: int, recall: float, calibration: int) -> int:
    """The number of leaves in which ``recall`` of the true neighbours of some queries lie."""
    some = queries.orderBy(F.xxhash64("class")).select("class", "vector").limit(calibration).toPandas()
    if not len(some):
        return 1
    asked, ids = _matrix(some["vector"]), some["class"].to_numpy()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if len(frame):
                leaf = dict(zip(frame["class"], frame["leaf"]))
                best = _best(asked, ids, _matrix(frame["vector"]), frame["class"].to_numpy(), k + 1)
                yield best.assign(leaf=best["found"].map(leaf))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    true = (placed.mapInPandas(search, "query long, found long, score double, leaf long")
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).where("found <> query").toPandas())
    order = {i: {leaf: n for n, leaf in enumerate(tree.visit(q, tree.leaves), 1)} for i, q in zip(ids, _unit(asked))}
    needed = np.sort([order[q][leaf] for q, leaf in zip(true["query"], true["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) if len(needed) else 1
