"""Near-duplicate documents by a multi-index join on MinHash signatures.

Every text becomes its set of word shingles, and the set a signature of 50 minima.
Two sets with Jaccard similarity s differ in about 50 * (1 - s) of them. The
signature is split into 10 chunks of 5. By the pigeonhole principle, signatures that
differ in at most 19 minima have a chunk with at most one difference; each document
is therefore indexed under every chunk with each one of its minima left out. All
pairs within that distance meet under some key. (Pairs at a similarity of 0.8 that
differ in more places still meet but for about one in a million.)

Pairs that meet are compared by signature and then confirmed on their full sets.
Texts with equal sets are one class and are never paired. In a group of classes under
one key, all are first compared with one pivot; only those that stay in different
components are compared further, so a large group of copies costs a few comparisons
per member instead of one per pair, and no link between components is lost.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_history.llm.components import connected_components
from catalog_history.llm.storage import stored
from catalog_history.llm.text import WordCache, let_go, mix, slices, utf8, word_hash

CHUNKS, CHUNK = 10, 5
MINIMA = CHUNKS * CHUNK
#: Bits of each minimum kept for the quick comparison of two signatures.
PLANES = 4
#: 64-bit words of a set's parity bitmap.
PARITY = 8
#: Most minima (by their kept bits) in which a pair may differ and still be confirmed:
#: at a similarity of 0.8, fewer than one pair in a hundred million differs in more.
DISTANCE = 28
#: Odd multipliers: each orders the hashed shingles in another way.
FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)

SKETCH = ("doc_id long, n_shingles long, set_hash long, set_hash2 long, shingles array<int>, "
          "keys array<long>, bits array<long>")


def shingle_set(text: bytes, size: int, words: WordCache) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, ASCII letters in lower case.

    A text with fewer words than ``size`` has one shingle of all its words.
    """
    split = text.lower().split()
    if not split:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, split), np.uint64, len(split))
    size = min(size, len(split))
    out = hashes[: len(split) - size + 1] + np.uint64(size)
    for k in range(1, size):
        out = mix(out) + hashes[k : len(split) - size + 1 + k]
    return np.unique(mix(out))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set under each of the MINIMA orders."""
    parts = [(shingles[i : i + 2048] * FACTORS[:, None]).min(1) for i in range(0, len(shingles), 2048)]
    return np.minimum.reduce(parts) >> np.uint64(16)


def index_keys(minima: np.ndarray) -> np.ndarray:
    """One key for each chunk and each minimum that may be wrong in it."""
    chunks = mix(minima + np.arange(MINIMA, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)).reshape(CHUNKS, CHUNK)
    left_out = np.arange(MINIMA, dtype=np.uint64).reshape(CHUNKS, CHUNK)
    return mix(chunks.sum(1, keepdims=True) - chunks + left_out).ravel()


def bitmaps(shingles: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """PLANES words with the lowest bits of all minima, then the parity bitmap of the set.

    Each shingle flips one bit of the bitmap, so two bitmaps never differ in more places
    than their sets do: pairs ruled out by it are certain.
    """
    low = np.zeros((PLANES, 64), np.uint8)
    low[:, :MINIMA] = minima >> np.arange(PLANES, dtype=np.uint64)[:, None] & np.uint64(1)
    odd = (np.bincount((shingles >> np.uint64(32)).astype(np.int64) % (64 * PARITY), minlength=64 * PARITY) & 1).astype(np.uint8)
    return np.packbits(np.concatenate([low.ravel(), odd])).view(np.int64)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Shingle sets, their signatures and index keys. Sets are kept as 32-bit hashes."""
    def run(batches):
        let_go()
        words = WordCache(word_hash)
        for batch in slices(batches):
            rows = []
            for text in utf8(batch):
                s = shingle_set(text, size, words)
                if len(s):
                    low = signature(s)
                    rows.append((len(s), int(s.sum().view(np.int64)), int(mix(s).sum().view(np.int64)),
                                 s.astype(np.uint32).view(np.int32), index_keys(low).view(np.int64), bitmaps(s, low)))
                else:
                    rows.append((0, 0, 0, [], [], []))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_shingles", "set_hash", "set_hash2", "shingles", "keys", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SKETCH)


def _side(known: DataFrame, side: str) -> DataFrame:
    """Signature, bitmap and size of every class, with the side of the pair in the names."""
    return known.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                        *(F.col("bits")[i].alias(f"bits{i}_{side}") for i in range(PLANES + PARITY)))


def _close(similarity: float):
    """Whether a pair (a, b) may be similar enough, by its signatures, sizes and bitmaps."""
    differ = [F.col(f"bits{i}_a").bitwiseXOR(F.col(f"bits{i}_b")) for i in range(PLANES + PARITY)]
    minima, size = reduce(Column.bitwiseOR, differ[:PLANES]), F.col("n_a") + F.col("n_b")
    return ((F.bit_count(minima) <= DISTANCE)
            & (reduce(add, map(F.bit_count, differ[PLANES:])) <= size * (1 - similarity) / (1 + similarity) + 1e-6)
            & (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-6))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per
    document: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (whether that is the document itself). Null, empty and blank texts
    have no shingles and are linked with nothing. Similarities below 0.8 need a longer
    signature than this module's. Rows without doc_id form no links.
    """
    if similarity < 0.8:
        raise ValueError("the signature is laid out for similarities of 0.8 or more")
    sketches = stored(sketch(docs, shingle_words), "sketches")
    members = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = members.groupBy("set_hash", "set_hash2", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    of_class = stored(members.select("doc_id", "set_hash", "set_hash2", "n_shingles")
                      .join(classes, ["set_hash", "set_hash2", "n_shingles"]).select("doc_id", "class_id"), "classes")
    leaders = of_class.where("doc_id = class_id").select("class_id").distinct()
    known = sketches.join(leaders, sketches.doc_id == leaders.class_id, "left_semi").dropDuplicates(["doc_id"])

    indexed = known.select(F.col("doc_id").alias("class_id"), F.explode("keys").alias("key"))
    # Groups under different keys often hold the same classes; one of them is enough.
    groups = (indexed.groupBy("key").agg(F.count("*").alias("n"), F.min("class_id").alias("pivot"),
                                         F.bit_xor(F.xxhash64("class_id")).alias("who"))
              .where("n > 1").groupBy("n", "pivot", "who").agg(F.min("key").alias("key")))
    groups = stored(indexed.join(groups.select("key", "pivot"), "key"), "groups")

    components = None
    pairs = groups.where("class_id <> pivot").select(F.col("pivot").alias("a"), F.col("class_id").alias("b"))
    rows = groups.where("class_id <> pivot").select("key", "class_id")
    last = False
    while True:
        pairs = stored(pairs.distinct(), "pairs")
        found = _confirmed(pairs, known, similarity)
        # What was linked before counts as one link per class, to its component.
        components = stored(connected_components(found if components is None else found.union(components)), "components")
        if last:
            break
        # Only groups with classes in several components can still hold a link that matters.
        rows = (rows.join(components, rows.class_id == components.node, "left")
                .select("key", "class_id", F.coalesce("component", "class_id").alias("component")))
        split = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.min_by(F.struct("class_id", "component"), F.xxhash64("class_id", "key")).alias("pivot"))
        rows = stored(rows.join(split.where("low < high").select("key", "pivot"), "key"), "open-groups")
        # Another pivot pays while pivots still join components; then the few pairs left are tried one by one.
        last = found.count() * 100 <= pairs.count()
        if last:
            pairs = _apart(rows, known, similarity)
        else:
            pairs = rows.where("component <> pivot.component").select(F.col("pivot.class_id").alias("a"), F.col("class_id").alias("b"))
            rows = rows.where("class_id <> pivot.class_id").select("key", "class_id")
    component = of_class.join(components, of_class.class_id == components.node, "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles").join(component.dropDuplicates(["doc_id"]), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _apart(rows: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """Pairs that share a key, lie in different components and may be similar enough."""
    rows = rows.select("key", "class_id", "component")
    a, b = (rows.withColumnsRenamed({"key": f"key_{side}", "class_id": side, "component": f"component_{side}"})
            .join(_side(known, side), side) for side in "ab")
    return a.join(b, (F.col("key_a") == F.col("key_b")) & (F.col("component_a") < F.col("component_b"))
                  & _close(similarity)).select("a", "b")


def _confirmed(pairs: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    near = pairs.join(_side(known, "a"), "a").join(_side(known, "b"), "b").where(_close(similarity))
    a, b = (known.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    both = (near.select("a", "b", "n_a", "n_b").join(b, "b").join(a, "a")
            .withColumn("shared", F.size(F.array_intersect("set_a", "set_b"))))
    enough = F.col("shared") >= similarity * (F.col("n_a") + F.col("n_b") - F.col("shared")) - 1e-6
    return stored(both.where(enough).select("a", "b"), "confirmed")
