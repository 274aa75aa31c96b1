"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many points on a ring, and every document one. A document belongs to
the next shard point clockwise; where that shard is full, it goes on to the next one
that has room. Since no shard takes more than its share, the shards are balanced, and
since points stay where they are when a shard is added, most documents stay too.

The ring is cut into CELLS cells. Only the number of documents per cell is needed to
decide which shard takes which part of a cell, so the walk around the ring works on a
table of fixed size, however many documents there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_history.llm.storage import stored
from catalog_history.llm.text import mix

#: Cells of the ring. Documents are numbered within one cell at a time.
CELLS = 1 << 16


def shard_points(shards: int, virtual_nodes: int) -> np.ndarray:
    """The shard that owns each cell: that of the next shard point clockwise.

    A shard's points do not depend on how many other shards there are.
    """
    node = np.arange(shards * virtual_nodes, dtype=np.uint64)
    at = (mix(mix(node + np.uint64(1)) + np.uint64(11)) % np.uint64(CELLS)).astype(np.int64)
    owner = np.full(CELLS, -1)
    np.maximum.at(owner, at, (node // np.uint64(virtual_nodes)).astype(np.int64))
    points = np.flatnonzero(owner >= 0)
    return owner[points[np.searchsorted(points, np.arange(CELLS)) % len(points)]]


def walk(counts: np.ndarray, owner: np.ndarray, room: np.ndarray) -> pd.DataFrame:
    """Which shard takes which documents of each cell: cell, home_shard, first, last, shard, slot.

    ``counts`` has the documents of every cell, ``owner`` its shard by the ring and
    ``room`` how many each shard may take. Documents ``first`` to ``last`` (excluded) of
    a cell go to ``shard``, where the first of them gets the number ``slot``.
    """
    # Neighbouring cells of one owner ask shards in the same order, so they share one place in it.
    stretches = np.flatnonzero(owner != np.roll(owner, 1)) if len(room) > 1 else np.zeros(1, np.int64)
    asks = np.searchsorted(stretches, np.arange(len(owner)), side="right") - 1
    placed, taken, parts = np.zeros(len(owner), np.int64), np.zeros(len(room), np.int64), []
    waiting = np.flatnonzero(counts).tolist()
    while waiting:
        for cell in waiting:
            shard, first = owner[stretches[asks[cell]]], placed[cell]
            n = min(room[shard] - taken[shard], counts[cell] - first)
            if n:
                parts.append((cell, owner[cell], first, first + n, shard, taken[shard]))
                placed[cell] += n
                taken[shard] += n
            asks[cell] = (asks[cell] + 1) % len(stretches)
        waiting = [cell for cell in waiting if placed[cell] < counts[cell]]
    return pd.DataFrame(parts, columns=["cell", "home_shard", "first", "last", "shard", "slot"]).astype("int64")


def assign_shards(docs: DataFrame, shards: int = 24, slack: float = 0.0, virtual_nodes: int = 256) -> DataFrame:
    """Put every document into one of ``shards`` shards.

    ``docs`` needs doc_id and text. Returns one row per document: doc_id, size (UTF-8
    bytes of the text plus 8), text_crc32, home_shard (where the ring alone would put it),
    shard and slot (its number there, gapless from 0). A shard takes ``1 + slack`` times
    an even share at most; without slack the shards' row counts differ by one at most.
    More slack means that fewer documents move when a shard is added.

    A document's place on the ring comes from its doc_id and text, so null and repeated
    ids are spread by their texts. Null texts have no bytes. Rows alike in both are
    interchangeable, and reruns give the same rows.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    point = F.xxhash64("doc_id", "text_crc32", "size")
    rows = stored(rows.withColumn("point", point).withColumn("cell", F.pmod("point", F.lit(CELLS))), "ring-points")
    found, counts = rows.groupBy("cell").count().toPandas(), np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy(np.int64)] = found["count"]
    room = (int(np.ceil(counts.sum() * (1 + slack))) + np.arange(shards)[::-1]) // shards
    plan = docs.sparkSession.createDataFrame(
        walk(counts, shard_points(shards, virtual_nodes), room),
        "cell long, home_shard int, first long, last long, shard int, start long")
    number = F.row_number().over(Window.partitionBy("cell").orderBy("point", "doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("number", number).join(F.broadcast(plan), "cell").where("number >= first and number < last")
            .select("doc_id", "size", "text_crc32", "home_shard", "shard", (F.expr("start + number - first")).alias("slot")))
