"""Personal data in texts: fixed formats, and looser candidates judged by boosted trees.

E-mail addresses, IP addresses, payment cards and international phone numbers have
formats that are checked exactly. Beyond them, generators with high recall propose
spans (national phone numbers, identity numbers, disguised addresses, credentials).
Boosted trees score each by its format and the words before it, and a threshold
calibrated per kind decides.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_history.llm.boosting import BoostedTrees
from catalog_history.llm.text import slices

#: Kinds with a fixed format, in the order in which spans at one place are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that only the trees select.
MORE_KINDS = ("local_phone", "id_number", "masked_email", "credential")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Stretches that can hold a number format; all of them lie inside of one.
_NUMERIC = re.compile(r"[+0-9][0-9\x20().-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}")
_MASKED = re.compile(r"\s?[(\[]\s?at\s?[)\]]\s?[A-Za-z0-9-]{2,63}\s?(?:\.|[(\[]\s?dot\s?[)\]])\s?[A-Za-z]{2,12}")
#: An unbroken value with its dotted parts, then padding. One that starts like an address (//) ends at its first dot.
_SECRET = re.compile(r"\s?[=:]\s?[\"']?(//[A-Za-z0-9_/+-]++|(?!//)[A-Za-z0-9_/+-]++(?:\.[A-Za-z0-9_/+-]++)*+)=*+")
_LETTERS = re.compile(r"[^\W\d_]+")

#: Words that often stand before personal data of a kind, or before harmless numbers.
CUES = {
    "phone": "phone tel telephone call fax mobile cell telefon teléfono téléphone móvil handy ring text".split(),
    "identity": "ssn passport iban account insurance security social id ausweis konto pasaporte compte dni tax".split(),
    "contact": "mail email e-mail contact write correo courriel kontakt".split(),
    "secret": "password passwd token secret key apikey api_key pwd credential auth".split(),
    "harmless": "version page isbn order price year date total chapter section number no row item build figure".split(),
}
_CUE = {word: i for i, words in enumerate(CUES.values(), 1) for word in words}


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """All spans with a fixed format as (start, end, kind), by start and then kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append((start, 0, last))
        at = text.find("@", at + 1)
    for run in _NUMERIC.finditer(text):
        low, high = run.span()
        if high - low < 7:
            continue
        if text.count(".", low, high) >= 3:
            found += [(m.start(), 1, m.end()) for m in _IP.finditer(text, low, high)
                      if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
        if high - low >= 12:
            for m in _CARD.finditer(text, low, high):
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if text[low] == "+" and (m := _PHONE.match(text, low, high)) and 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return [(start, end, BASE_KINDS[kind]) for start, kind, end in sorted(found)]


def candidates(text: str) -> list[tuple[int, int, str]]:
    """Spans that may be personal data of MORE_KINDS; they may overlap."""
    found = []
    for run in _NUMERIC.finditer(text):
        low, high = run.span()
        if high - low >= 7 and text[low] != "+":
            for m in _NUMBER.finditer(text, max(0, low - 1), high):
                found += [(m.start(), m.end(), "local_phone"), (m.start(), m.end(), "id_number")]
    for mark in ("(at)", "[at]", "( at )", "[ at ]"):
        at = text.find(mark)
        while at >= 0:
            start = at - (text[at - 1 : at] == " ")
            if m := _MASKED.match(text, start):
                while start and text[start - 1] in _LOCAL:
                    start -= 1
                found.append((start, m.end(), "masked_email"))
            at = text.find(mark, at + 1)
    for mark in "=:":
        at = text.find(mark)
        while at >= 0:
            m = _SECRET.match(text, at - (text[at - 1 : at] == " "))
            if m and len(m[1]) >= 12:
                found.append((m.start(1), m.end(), "credential"))
            at = text.find(mark, at + 1)
    return found


def features(text: str, start: int, end: int, kind: str) -> list[int]:
    """Format and context of a candidate as small numbers."""
    span = text[start:end]
    digits = [c for c in span if "0" <= c <= "9"]
    groups = re.findall(r"[0-9]+", span)
    before = text[max(0, start - 40) : start].lower()
    cues = [_CUE[w] for w in re.findall(r"[\w-]+", before)[-3:] if w in _CUE]
    year = len(groups) >= 3 and len(groups[0]) == 4 and groups[0][:2] in ("19", "20")
    return [MORE_KINDS.index(kind), len(digits), len(span), len(groups), max(map(len, groups), default=0),
            len(groups[-1]) if groups else 0, len(set(digits)), int("(" in span), span.count("-"), span.count("."),
            span.count(" "), int(year), sum(c.isalpha() for c in span), cues[-1] if cues else 0,
            int(any(c.isupper() for c in span) and any(c.islower() for c in span)), int(text[end : end + 1].isalnum()),
            int(text[start - 1 : start].isalnum() or text[start - 1 : start] in "$€£#.,/")]


def made_up_examples(n: int, seed: int) -> tuple[list[list[int]], list[int], list[str]]:
    """Features, labels and kinds of candidates in invented sentences with known answers."""
    pick = random.Random(seed)
    digits = lambda k: "".join(pick.choice("0123456789") for _ in range(k))
    letters = lambda k: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(k))
    strong = lambda k: "".join(pick.choice("abcdefABCDEFXYZxyz0123456789") for _ in range(k))
    x, y, kinds = [], [], []
    for i in range(n + n // 4):
        right, cue, span = pick.choice([
            ("local_phone", "phone", f"({digits(3)}) {digits(3)}-{digits(4)}"),
            ("local_phone", "phone", f"{digits(3)}{pick.choice('-. ')}{digits(3)}{pick.choice('-. ')}{digits(4)}"),
            ("local_phone", "phone", f"0{digits(pick.choice((2, 3)))} {digits(pick.choice((6, 7)))}"),
            ("id_number", "identity", f"{digits(3)}-{digits(2)}-{digits(4)}"),
            ("id_number", "identity", digits(pick.randint(8, 12))),
            ("masked_email", "contact", f"{letters(6)} (at) {letters(5)} (dot) com"),
            ("masked_email", "contact", f"{letters(5)}[at]{letters(7)}.org"),
            ("credential", "secret", f'= "{strong(pick.randint(20, 44))}"'),
            (None, "harmless", f"20{digits(2)}-0{pick.randint(1, 9)}-{pick.randint(10, 28)} {digits(2)}"),
            (None, "harmless", digits(pick.randint(7, 19))),
            (None, "harmless", f"{digits(1)}.{digits(2)}.{digits(4)} {digits(3)}"),
            (None, "harmless", " ".join(digits(pick.randint(1, 4)) for _ in range(5))),
            (None, "harmless", f": {letters(pick.randint(12, 18))}"),
            (None, "harmless", f"= {letters(7)}-{letters(7)}"),
        ] if i < n else [
            # Long and dotted credentials; dotted names and versions, which are harmless after any word.
            ("credential", "secret", f"= {'.'.join(strong(pick.randint(20, 90)) for _ in range(3))}"),
            ("credential", "secret", f": {strong(pick.randint(45, 400))}=="),
            (None, pick.choice(("", "secret")), f": {'.'.join(letters(pick.randint(3, 10)) for _ in range(pick.randint(2, 5)))}"),
            (None, pick.choice(("", "secret")), f"= {letters(3)}.{letters(7)}.{letters(7).title()}{letters(6).title()}"),
            (None, "", f": {digits(1)}.{digits(2)}.{digits(1)}-{letters(4)}.{digits(pick.randint(1, 8))}"),
        ])
        # Formats that say little by themselves only count after a fitting word.
        telling = right and (span[0] == "(" or right in ("masked_email", "credential") or span.count("-") == 2)
        cue = pick.choice(CUES[cue]) if cue and (not telling or pick.random() < 0.6) else letters(5)
        text = f"{letters(4)} {letters(6)} {cue}{pick.choice((' ', ': ')) if span[0] not in ':=' else ' '}{span} {letters(5)}"
        for start, end, kind in candidates(text):
            if i >= n and kind != "credential":
                continue
            x.append(features(text, start, end, kind))
            y.append(int(kind == right))
            kinds.append(kind)
    return x, y, kinds


@cache
def trained(n: int = 3000, seed: int = 5, precision: float = 0.99) -> tuple[BoostedTrees, dict[str, float]]:
    """The trees and, per kind, the lowest threshold with ``precision`` on examples held out."""
    x, y, _ = made_up_examples(n, seed)
    trees = BoostedTrees().fit(np.array(x), np.array(y))
    x, y, kinds = made_up_examples(n, seed + 1)
    score, y, kinds = trees.predict(np.array(x)), np.array(y), np.array(kinds)
    thresholds = {}
    for kind in MORE_KINDS:
        order = np.argsort(-score[kinds == kind], kind="stable")
        right = np.cumsum(y[kinds == kind][order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(score[kinds == kind][order][enough[-1]])) if len(enough) else 1.1
    return trees, thresholds


def find_spans(text: str, trees: BoostedTrees, thresholds: dict[str, float]) -> list[tuple[int, int, str]]:
    """Spans with a fixed format, and selected candidates that reach beyond those and each other."""
    taken = base_spans(text)
    if found := candidates(text):
        scores = trees.predict(np.array([features(text, *c) for c in found]))
        best = sorted((-s, c) for s, c in zip(scores.tolist(), found) if s >= thresholds[c[2]])
        # Sorted by start, a span lies inside an earlier one if it does not end after all of them.
        chosen, last = list(taken), -1
        for _, (start, end, kind) in sorted(best, key=lambda b: (b[1][0], b[0])):
            if end > last:
                chosen.append((start, end, kind))
                last = end
        fixed = np.array(sorted((s, e) for s, e, _ in taken), np.int64).reshape(-1, 2)
        reach = np.maximum.accumulate(fixed[:, 1]) if len(fixed) else fixed[:, 1]
        for start, end, kind in chosen[len(taken) :]:
            before = int(np.searchsorted(fixed[:, 0], start, "right"))
            if not before or reach[before - 1] < end:
                taken.append((start, end, kind))
    order = {kind: i for i, kind in enumerate(BASE_KINDS + MORE_KINDS)}
    return sorted(taken, key=lambda s: (s[0], order[s[2]]))


def masks(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Edits that replace the spans by their kind in angle brackets; overlapping spans become one."""
    out: list[tuple[int, int, str]] = []
    for start, end, kind in spans:
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]), out[-1][2])
        else:
            out.append((start, end, f"<{kind}>"))
    return out


def masked(text: str, edits: list[tuple[int, int, str]]) -> str:
    parts, at = [], 0
    for start, end, new in edits:
        parts += text[at:start], new
        at = end
    return "".join([*parts, text[at:]])


def _span_type(names: tuple[str, str, str], long: str = "long") -> str:
    return f"array<struct<{names[0]}: {long}, {names[1]}: {long}, {names[2]}: string>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Returns doc_id, text, spans (array of start, end, kind; code points, end exclusive, by
    start and then kind) and edits (array of start, end, new) that mask them. A null text
    stays null and has no spans.
    """
    trees, thresholds = trained()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    edit = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("new", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [find_spans(t, trees, thresholds) if t else [] for t in batch.column("text").to_pylist()]
            rows = [[dict(zip(("start", "end", "kind"), s)) for s in x] for x in spans]
            edits = [[dict(zip(("start", "end", "new"), s)) for s in masks(x)] for x in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(rows, span), pa.array(edits, edit)],
                                             names=["doc_id", "text", "spans", "edits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, text string, spans {_span_type(('start', 'end', 'kind'))}, edits {_span_type(('start', 'end', 'new'))}")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` masked."""
    trees, thresholds = trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t and masked(t, masks(find_spans(t, trees, thresholds))) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
