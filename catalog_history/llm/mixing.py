"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target in words. It is met with whole passes over the source
(epochs) and, for the rest, a weighted sample by Efraimidis and Spirakis: every
document draws an exponential key divided by its quality weight, and documents are
taken in the order of their keys until their sizes add up to the rest.

The running sum is taken in two steps, over ranges of keys and then inside a range,
so that a source with a large share of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_history.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Quality weights of texts whose words have a usual, an unusual and an odd length on average.
WEIGHTS = (1.0, 0.6, 0.25)
#: Documents for one range of keys, on average.
RANGE_ROWS = 20_000


def quality_weight(size: Column, chars: Column) -> Column:
    """One of WEIGHTS, by the mean length of a text's words."""
    mean = chars / F.greatest(size, F.lit(1))
    return F.when(mean.between(4, 9), WEIGHTS[0]).when(mean.between(3, 14), WEIGHTS[1]).otherwise(WEIGHTS[2])


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's target from its size: source, source_size, target.

    ``sizes`` has one row per source (source, source_size). Sources in code-point order,
    null last, get ``weights`` in turn and share ``share`` times all words. No target
    exceeds ``most`` times its source; what is over goes to the others by weight until
    none exceeds it. Targets then are min(most * size, level * weight), and sorting by
    size per weight gives the level at which they add up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = (sizes.withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double"))
              .withColumn("cap", F.col("source_size") * float(most))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    all_rows = Window.partitionBy()
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    up_to = before.rowsBetween(Window.unboundedPreceding, -1)
    # The level if the sources before this one are at their caps and this and later ones are not.
    level = ((F.sum("source_size").over(all_rows) * float(share) - F.coalesce(F.sum("cap").over(up_to), F.lit(0.0)))
             / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0))))
    levels = ranked.withColumn("level", level)
    fits = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(all_rows)["level"]
    return levels.select("source", "source_size", F.least("cap", F.coalesce(fits * F.col("weight"), "cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, text and source. Returns one row per document: doc_id, source,
    size (words; a null text has none), source_size, target (the source's) and copies
    (whole times it is taken). The same documents and seed give the same mix. A source's
    words come within half a document of its target. Documents without words are taken
    as their source's epochs and sample come to them.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    chars = F.coalesce(F.length("text"), F.lit(0))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) * F.lit(2.0**-53)
    sized = (docs.select("doc_id", "source", size.alias("size"), chars.alias("chars"), drawn.alias("u"))
             .withColumn("key", -F.log1p(-F.col("u")) / quality_weight(F.col("size"), F.col("chars"))))
    sized = stored(sized.select("doc_id", "source", "size", "key"), "sizes")
    # The mean of the weights' distributions rises with the key, and whatever weights the documents
    # have, no range of it holds more than len(WEIGHTS) times an even share of them.
    ranges = sized.count() // RANGE_ROWS + 1
    place = sum((1 - F.exp(-F.col("key") * w) for w in WEIGHTS), F.lit(0.0)) / len(WEIGHTS)
    sized = sized.withColumn("range", F.floor(place * ranges))
    by_range = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    by_range = by_range.withColumn("before", F.coalesce(F.sum("range_size").over(in_order), F.lit(0)))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    plan = by_range.join(targets, by_range.source.eqNullSafe(targets.source)).select(
        by_range.source.alias("of"), F.col("range").alias("of_range"), "before", "source_size", "target")
    placed = sized.join(plan, sized.source.eqNullSafe(plan.of) & (sized.range == plan.of_range))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    middle = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (epochs + F.when(middle < rest, 1).otherwise(0)).cast("int").alias("copies"))
