"""Packing documents into training sequences of a fixed token length.

Documents become token ids with an end token; only documents longer than a
sequence are cut. Pieces are packed best-fit decreasing: longest first, each into
the open sequence with the least room that still holds it. A segment tree over
the possible amounts of room finds that sequence in logarithmic time.

To spread the work, pieces are dealt into groups by a hash, and each group is
packed alone. A group holds about ``group_tokens`` tokens, so its memory does not
grow with the table, and at most its last few sequences end part-filled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_history.llm.storage import stored
from catalog_history.llm.text import slices
from catalog_history.llm.tokens import chunk_tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, carried: tuple[str, ...] = ()) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity`` ids.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and
    ids (little-endian unsigned 32-bit). A null or empty text gives one piece that
    holds the end id alone. Repeated rows each give their own pieces. Columns of ``docs``
    named in ``carried`` are added to each piece.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", *carried)

    def cut(batches):
        tokenizer = chunk_tokenizer(tokenizer_path)
        end = np.uint32(end_id).tobytes()
        width = 4 * capacity
        for batch in slices(batches):
            out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
            rows = []
            for row, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())):
                ids = tokenizer.ids(text or "") + end
                for at in range(0, len(ids), width):
                    part = ids[at : at + width]
                    out["doc_id"].append(doc_id)
                    out["piece"].append(at // width)
                    out["start"].append(at // 4)
                    out["length"].append(len(part) // 4)
                    out["ids"].append(part)
                    rows.append(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["doc_id"], pa.int64()), pa.array(out["piece"], pa.int32()),
                 pa.array(out["start"], pa.int64()), pa.array(out["length"], pa.int64()),
                 pa.array(out["ids"], pa.binary()), *(batch.column(c).take(pa.array(rows, pa.int64())) for c in carried)],
                names=[*out, *carried])

    return docs.mapInArrow(cut, ", ".join([PIECES, *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)]))


class RoomTree:
    """Open sequences by the room left in them: a segment tree of counts over 0..capacity."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        at = room + self.size
        while at:
            self.count[at] += 1
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``need``."""
        count, at = self.count, need + self.size
        if not count[at]:
            while at > 1 and (at & 1 or not count[at + 1]):  # up, until something lies to the right
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:  # down to the leftmost leaf that is not empty
                at = 2 * at if count[2 * at] else 2 * at + 1
        room = at - self.size
        while at:
            count[at] -= 1
            at >>= 1
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number (from 0) and offset of every length; no length may exceed ``capacity``."""
    tree, used = RoomTree(capacity), 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = tree.take(need)
        if found is None:
            found, used = (capacity, used), used + 1
        room, where = found
        sequence[i], offset[i] = where, capacity - room
        tree.add(room - need, where)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, group_tokens: int = 4 << 20,
         by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``capacity`` tokens.

    ``pieces`` needs a column length; all other columns are carried along. Groups are dealt
    by the columns ``by``, which tell pieces apart. The pieces of a sequence fill it from
    offset 0 without gaps. Sequence numbers are unique but not consecutive. An empty table
    stays empty.
    """
    pieces = stored(pieces, "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / group_tokens))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        # The same order of rows whatever the order in which the shuffle delivers them.
        frame = frame.sort_values(["length", *by], ignore_index=True)
        sequence, offset = best_fit_decreasing(frame["length"].to_numpy(), capacity)
        frame["sequence_id"] = sequence * groups + frame["pack_group"]
        frame["offset"] = offset
        return frame.drop(columns="pack_group")

    key = F.pmod(F.xxhash64(*by), F.lit(groups))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema] + ["sequence_id long", "offset long"])
    return pieces.withColumn("pack_group", key).groupBy("pack_group").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Documents as packed pieces with their token ids: the whole job in one call."""
    return pack(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)
