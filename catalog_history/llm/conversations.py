"""Repair of damaged conversations by the cheapest edits, found on compressed sequences.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Every turn becomes a symbol for its role and its fault, so a
conversation becomes a short string, and many conversations share parts of theirs.
Re-Pair finds these parts: the pairs of symbols that occur most often become new symbols,
again and again. Every symbol has one min-plus transfer matrix. It tells, for each state
before and after, the least cost and the edits. A rule's matrix is the product of its two
parts' matrices, so it is worked out once for all conversations that share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_history.llm.storage import stored
from catalog_history.llm.text import WordCache

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
FAULTS = ("blank", "duplicate", "truncated")

#: States: nothing so far, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
#: State after a turn of each role, by the state before it. Other turns are not sound there.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The one role, other than system, that is sound in each state.
EXPECTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}

#: Symbols: a role's initial (o for any other role), in upper case if the turn is truncated; x for a turn that has to go.
GONE = "x"
#: Rules of the grammar at most, and those added in one pass. Pairs without a rule are multiplied one by one.
MOST_RULES, PASS_RULES = 512, 64
FIRST_RULE = 0x4E00


class Rope:
    """A text made of parts that other ropes share; joined only where two of them are compared."""

    __slots__ = ("left", "right")

    def __init__(self, left, right):
        self.left, self.right = left, right

    def __str__(self) -> str:
        out, todo = [], [self]
        while todo:
            part = todo.pop()
            if isinstance(part, Rope):
                todo += (part.right, part.left)
            else:
                out.append(part)
        return "".join(out)


def cheaper(a: tuple | None, b: tuple) -> tuple:
    """The better of two (cost, edits): less cost, then the edits that come first as text."""
    if a is None or b[0] < a[0] or (b[0] == a[0] and str(b[1]) < str(a[1])):
        return b
    return a


def product(left: dict, right: dict) -> dict:
    """The min-plus product of two matrices, kept as {(before, after): (cost, edits)}.

    Of two ways with equal cost and turns, neither one's edits begin with the other's, so
    the least text stays the least whatever follows it.
    """
    out: dict = {}
    for (i, k), (cost, edits) in left.items():
        for (at, j), (more, others) in right.items():
            if at == k:
                joined = Rope(edits, others) if edits and others else edits or others
                out[i, j] = cheaper(out.get((i, j)), (cost + more, joined))
    return out


#: Up to two inserted turns. More than two in a row are never cheaper.
INSERTS = {(i, i): (0, "") for i in range(4)} | {(i, NEXT[EXPECTED[i][0]][i]): (INSERT_COST, INSERT) for i in range(4)} | {
    (i, ASSISTANT): (2 * INSERT_COST, 2 * INSERT) for i in (START, SYSTEM)}


def turn_matrix(symbol: str) -> dict:
    """The matrix of one turn, with turns inserted before it."""
    edits = {(i, i): (DELETE_COST, DELETE) for i in range(4)}
    if symbol != GONE:
        extra = TRUNCATED_COST if symbol.isupper() else 0
        for i in range(4):
            edits[i, NEXT[EXPECTED[i][0]][i]] = (REROLE_COST + extra, REROLE)
        for i, j in NEXT.get(symbol.lower(), {}).items():
            edits[i, j] = (extra, KEEP)
    return product(INSERTS, edits)


class Grammar:
    """Re-Pair rules in the order of their making, and the matrices of all symbols."""

    def __init__(self, pairs: list[str] = ()):
        self.pairs = list(pairs)

    @cached_property
    def matrices(self) -> dict:
        found = {s: turn_matrix(s) for s in "suaoSUAO" + GONE}
        for n, pair in enumerate(self.pairs):
            found[chr(FIRST_RULE + n)] = product(found[pair[0]], found[pair[1]])
        return found

    @cached_property
    def solved(self) -> WordCache:
        return WordCache(self._solve, limit=100_000)

    def _solve(self, turns: str) -> tuple[int, str]:
        for n, pair in enumerate(self.pairs):
            turns = turns.replace(pair, chr(FIRST_RULE + n))
        parts = [self.matrices[s] for s in turns]
        while len(parts) > 1:  # neighbours first, so that long conversations stay cheap
            parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        ends = product(parts[0], INSERTS) if parts else {(START, START): (0, "")}
        best = None
        for state in FINAL:
            if (START, state) in ends:
                best = cheaper(best, ends[START, state])
        return best[0], str(best[1])

    def edits(self, turns: str) -> tuple[int, str]:
        """The least cost of repairing a conversation's symbols, and the first of its cheapest edits by text."""
        return self.solved[turns]


def learn_grammar(sequences: DataFrame) -> Grammar:
    """Re-Pair over all rows of ``sequences`` (turns, n: how many conversations have them).

    Each pass counts all neighbouring symbols and gives the most frequent pairs a rule.
    """
    grammar = Grammar()
    at = F.sequence(F.lit(1), F.length("turns") - 1)
    while len(grammar.pairs) < MOST_RULES:
        pairs = (sequences.where(F.length("turns") > 1).select(F.explode(F.transform(at, lambda i: F.substr("turns", i, F.lit(2)))).alias("pair"), "n")
                 .groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair")
                 .limit(min(PASS_RULES, MOST_RULES - len(grammar.pairs))).collect())
        if not pairs:
            break
        turns = F.col("turns")
        for row in pairs:
            turns = F.replace(turns, F.lit(row.pair), F.lit(chr(FIRST_RULE + len(grammar.pairs))))
            grammar.pairs.append(row.pair)
        sequences = stored(sequences.select(turns.alias("turns"), "n"), "sequences")
    return grammar


def _place() -> list[Column]:
    """The order of turns: by number, null first; turns with the same number by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("head"), F.col("digest")]


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns used, nulls in role and text as empty, with a digest that stands for the text."""
    text = F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                                F.left(text, F.lit(32)).alias("head"), F.unhex(F.md5(text.cast("binary"))).alias("digest"))


def diagnose(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``conversations`` has one row per turn: conv_id, turn, role, text. Other columns are
    ignored. Returns one row per conv_id: conv_id, gaps (turn numbers missing between the
    first and the last), blank, duplicate and truncated (turns with that as their first
    fault), illegal (neighbouring turns whose roles do not follow each other), cost, and
    audit: the edits in order, as K (keep), R (give the role that fits), D (delete) and I
    (insert an empty turn). Of equally cheap edits, the first as text are taken.

    Turns are ordered by number, null first, and with equal numbers by role and text. A
    blank turn has no text but white space; a duplicate repeats role and text of any
    earlier turn; a truncated one does not end in a full stop, exclamation or question mark.
    A null role or text counts as empty.
    """
    stripped = F.rtrim("text", F.lit(SPACES))
    turns = _turns(conversations).select("conv_id", "turn", "role", "head", "digest", stripped.alias("stripped"))
    turns = turns.select("conv_id", "turn", "role", "head", "digest", (F.col("stripped") == "").alias("blank"),
                         (~F.right("stripped", F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("blank"), 0).when(seen, 1).when(F.col("truncated"), 2).otherwise(3).cast("int")
    ordered = (turns.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", *_place())
               .select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), "fault"))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    found = stored(ordered.mapInArrow(_sequences, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, turns string"),
                   "conversation-turns")
    grammar = learn_grammar(found.groupBy("turns").agg(F.count("*").alias("n")))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = [grammar.edits(t) for t in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c for c, _ in edits], pa.int64()), pa.array([e for _, e in edits], pa.string())],
                names=[*batch.schema.names[:-1], "cost", "audit"])

    return found.mapInArrow(solve, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its ordered turns: counts of faults, and the turns as symbols."""
    names = ["conv_id", "gaps", *FAULTS, "illegal", "turns"]
    now = kind = None
    done: list[tuple] = []

    def close():
        if now is not None:
            conv, first, last, distinct, faults, illegal, symbols, _ = now
            gaps = last - first + 1 - distinct if distinct else 0
            done.append((conv, gaps, *faults, illegal, symbols.decode()))

    def batch_of(rows):
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind if i == 0 else pa.string() if i == len(names) - 1 else pa.int64()) for i, c in enumerate(columns)], names=names)

    for batch in batches:
        kind = batch.column("conv_id").type
        for conv, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now[0] != conv:
                close()
                now = [conv, None, None, 0, [0, 0, 0], 0, bytearray(), None]
            if turn is not None and turn != now[2]:
                now[1] = turn if now[1] is None else now[1]
                now[2], now[3] = turn, now[3] + 1
            if fault < 3:
                now[4][fault] += 1
            if now[7] is not None and now[7] + role not in ("su", "ua", "au"):
                now[5] += 1
            now[7] = role
            symbol = role if role in ("s", "u", "a") else "o"
            now[6] += (GONE if fault < 2 else symbol.upper() if fault == 2 else symbol).encode()
        yield batch_of(done)
        done = []
    close()
    if done:
        yield batch_of(done)


def repair(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), role, text.

    ``found`` is the result of ``diagnose`` for the same rows. All turns of a conversation
    come from one partition and in order, one turn at a time, so a very long conversation
    needs no more memory than its edits. A conversation of which nothing is left has no row.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    edits = found.select("conv_id", "audit")
    both = turns.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_place()).select("conv_id", "role", "text", "audit")
    return ordered.mapInArrow(_replay, f"conv_id {kind}, place long, role string, text string")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come as its first row, to the turns after it."""
    conv, audit, at, state, place = None, "", 0, START, 0
    out: list[tuple] = []

    def add(role: str, text: str) -> None:
        nonlocal state, place
        out.append((conv, place, role, text))
        state, place = NEXT[role[0]][state], place + 1

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == INSERT:
            add(EXPECTED[state], "")
            at += 1

    def batch_of(rows, kind):
        columns = list(zip(*rows)) or [()] * 4
        kinds = (kind, pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "place", "role", "text"])

    for batch in batches:
        for row, role, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                conv, audit, at, state, place = row, edits, 0, START, 0
            else:
                edit = audit[at]
                at += 1
                if edit == KEEP:
                    add(role, text)
                elif edit == REROLE:
                    add(EXPECTED[state], text)
            insert()
        yield batch_of(out, batch.column("conv_id").type)
        out = []


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, for turns as ``repair`` gives them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        conv, digest, done, kind = None, None, [], None
        for batch in batches:
            kind = batch.column("conv_id").type
            for row, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = row, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], k) for i, k in enumerate((kind, pa.string()))],
                                             names=["conv_id", "repaired_sha256"])
            done = []
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "place", "role", "text").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")
