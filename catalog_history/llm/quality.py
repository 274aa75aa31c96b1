"""Quality rules as a ledger: measure once, keep one failure bit per rule, decide later.

A document's measurements and failure bits are stored together. A policy is a set of
rules, so new policies and ablations are bitwise operations on the ledger and never
read the texts again. Everything here is DataFrame expressions without any shuffle,
except for the ablation report's small sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW = 8

#: Rules by name, each a SQL condition on the measurements that marks a failure. A
#: rule's place is its bit in the ledger: only ever append.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
}

#: Named versions of what a corpus rejects.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "symbols"),
    "v2": ("too_few_words", "repeated_windows", "symbols", "repeated_lines", "word_length"),
}


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it many times inside ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW words that the array holds twice or more."""
    windows = F.size(words) - (WINDOW - 1)

    def count(hashes: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(0), windows - 1),
                           lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))
        return _let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(covered(k)))

    def covered(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def starts(o: Column) -> Column:
            same = F.filter(o, lambda x, i: (x.k == F.get(o, i - 1).k) | F.coalesce(x.k == F.get(o, i + 1).k, F.lit(False)))
            return F.sort_array(F.transform(same, lambda x: x.i))

        def total(s: Column) -> Column:
            return F.aggregate(F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
                               F.lit(0), lambda a, b: a + b)

        return _let(ordered, lambda o: _let(starts(o), total))

    return F.when(windows < 2, 0).otherwise(_let(F.transform(words, lambda w: F.xxhash64(w)), count))


def measure(docs: DataFrame) -> DataFrame:
    """Measure every text: doc_id, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    All are long. A null text counts as empty; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    docs = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                       lines.alias("lines"))
    return docs.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def ledger(measures: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``failed``: bit i is set where the rule in place i fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(rules.values())]
    return measures.withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def mask(policy: tuple[str, ...], rules: dict[str, str] = RULES) -> int:
    """The bits of a policy's rules; an unknown rule raises ValueError."""
    names = list(rules)
    return sum(1 << names.index(rule) for rule in set(policy))


def apply_policy(book: DataFrame, policy: tuple[str, ...], rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``kept``: true where none of the policy's rules fails."""
    return book.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask(policy, rules))) == 0)


def ablation(book: DataFrame, policy: tuple[str, ...], rules: dict[str, str] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that would return without it.

    Returns rule, n_failed and n_only (long), one row per rule.
    """
    failed = F.col("failed").bitwiseAND(F.lit(mask(policy, rules)))
    by_bits = book.groupBy(failed.alias("bits")).agg(F.count("*").alias("n"))
    names = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,), rules)).alias("bit")) for r in policy)))
    return (by_bits.select("bits", "n", names.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))
