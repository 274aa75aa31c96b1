"""Type-2 product dimension: current versions, change detection and the merge.

Versions of a product are half-open ranges ``[valid_from, valid_to)``; an
open version has a null ``valid_to`` and is the active one. A merge takes
one staged row per product, all stamped with the batch epoch, and returns the
whole new dimension: superseded versions closed at the epoch, new versions
appended with fresh surrogate keys. Nothing is updated in place, so the
result can be written once to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_history.functions.change import any_differs, differing_columns, differs
from catalog_history.operators.keys import DEFAULT_KEY_BUCKETS, assign_dense_keys, max_key
from catalog_history.operators.snapshot import stamp_columns
from catalog_history.schemas import DIMENSION_COLUMNS, DIMENSION_LOAD_COLUMNS, TRACKED


def current_versions(dim: DataFrame, active_only: bool = False) -> DataFrame:
    """Each product's current version: greatest (valid_from, product_sk).

    With ``active_only`` only rows flagged active are considered. A partial
    max over a struct, so the shuffle carries one row per product and map task.
    """
    rows = dim.where(F.col("is_active")) if active_only else dim
    packed = F.struct("valid_from", "product_sk", *[c for c in DIMENSION_COLUMNS if c not in ("valid_from", "product_sk", "product_id")])
    return rows.groupBy("product_id").agg(F.max(packed).alias("_v")).select(
        *[F.col(f"_v.{c}").alias(c) if c != "product_id" else F.col("product_id") for c in DIMENSION_COLUMNS]
    )


def active_keys(dim: DataFrame) -> DataFrame:
    """``(product_id, active_sk)``: the key of each product's active version."""
    return (
        dim.where(F.col("is_active"))
        .groupBy("product_id")
        .agg(F.max(F.struct("valid_from", "product_sk")).alias("_v"))
        .select("product_id", F.col("_v.product_sk").alias("active_sk"))
    )


@dataclass
class MergeParts:
    """The pieces of one merge, each a lazy DataFrame."""

    changed: DataFrame  # staged rows of changed products, with current_sk and changed_columns
    new: DataFrame  # staged rows of products with no stored version
    superseded: DataFrame  # (product_sk, product_id, close_epoch)
    inserted: DataFrame  # new versions with keys, dimension columns
    dimension: DataFrame  # the whole dimension after the merge


def _compare(staged: DataFrame, dim: DataFrame, null_safe: bool) -> DataFrame:
    """Staged rows with their product's current version (only what the rule needs).

    Only versions of staged products are aggregated: a semi-join with the
    snapshot's ids (broadcast by the planner when small) runs before the
    per-product aggregate, so a refresh of a few products does not shuffle
    the whole history.
    """
    staged_ids = staged.select("product_id")
    cur = (
        dim.join(staged_ids, "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.max(F.struct("valid_from", "product_sk", *TRACKED)).alias("cur"))
    )
    s = staged.select("product_id", F.struct(*[c for c in DIMENSION_LOAD_COLUMNS if c != "product_id"]).alias("stg"))
    j = s.join(cur, "product_id", "left")
    return j.withColumns(
        {
            "_known": F.col("cur").isNotNull(),
            "_changed": F.col("cur").isNotNull() & any_differs("stg", "cur", TRACKED, null_safe),
        }
    )


def merge_snapshot(
    dim: DataFrame,
    staged: DataFrame,
    null_safe: bool = False,
    key_buckets: int = DEFAULT_KEY_BUCKETS,
) -> MergeParts:
    """Merge one staged snapshot into a type-2 dimension.

    ``staged`` has one row per product with the thirteen load columns,
    stamped with the batch epoch. For each staged product:

    * no stored version: a new version is inserted;
    * current version (greatest valid_from, then key) differs in a tracked
      attribute: it is closed at the batch epoch and the staged row inserted;
    * otherwise nothing changes, not even the ingestion columns.

    Stored products missing from the snapshot are left alone. New keys start
    above the greatest stored key; changed products are numbered before new
    ones. A change not later than the current version's ``valid_from`` raises
    before anything is written, so a replayed batch (no changes) is harmless
    and an out-of-order one fails.

    The decisions (one row per changed or new product) are computed once -
    a single aggregation of the dimension and one join with the snapshot -
    and checkpointed to the cluster's checkpoint folder; closing, numbering
    and inserting all read that small result.
    """
    j = _compare(staged, dim, null_safe)
    epoch = F.col("stg.valid_from")
    decisions = j.where(F.col("_changed") | ~F.col("_known")).select(
        "product_id",
        "stg",
        F.col("_changed").alias("changed"),
        F.col("cur.product_sk").alias("current_sk"),
        F.when(
            F.col("_changed"), differing_columns("stg", "cur", TRACKED, null_safe)
        ).alias("changed_columns"),
        F.when(
            F.col("_changed"),
            F.when(epoch > F.col("cur.valid_from"), epoch).otherwise(
                F.raise_error(
                    F.concat(
                        F.lit("snapshot epoch is not later than the current version of product "),
                        F.col("product_id").cast("string"),
                    )
                )
            ),
        )
        .cast("long")
        .alias("close_epoch"),
    ).checkpoint()

    changed = decisions.where(F.col("changed")).select(
        "product_id", "current_sk", "changed_columns", "close_epoch", "stg"
    )
    new = decisions.where(~F.col("changed")).select("product_id", "stg")
    superseded = changed.select(F.col("current_sk").alias("product_sk"), "product_id", "close_epoch")
    to_insert = decisions.select(
        "product_id", "stg", F.when(F.col("changed"), F.lit(0)).otherwise(F.lit(1)).alias("_kind")
    )
    keyed = assign_dense_keys(
        to_insert, "product_id", max_key(dim), group_order="_kind", buckets=key_buckets
    )
    inserted = keyed.select(
        "product_sk",
        "product_id",
        *[F.col(f"stg.{c}").alias(c) for c in DIMENSION_LOAD_COLUMNS if c != "product_id"],
    )
    closed = close_versions(dim, superseded)
    return MergeParts(
        changed=changed,
        new=new,
        superseded=superseded,
        inserted=inserted,
        dimension=closed.unionByName(inserted.select(*DIMENSION_COLUMNS)),
    )


def merge_history(
    dim: DataFrame, observations: DataFrame, null_safe: bool = False, key_buckets: int = 64
) -> DataFrame:
    """Merge the snapshots of many runs into a type-2 dimension in one plan.

    ``observations`` has one row per run and product: run_epoch, product_id and
    the tracked attributes. The result is that of one :func:`merge_snapshot` per
    run in epoch order. Instead of rewriting the dimension for every run, each
    product's observations are folded in order: the fold holds the versions so
    far, and an observation that differs from the last of them adds one. A
    product's list is as long as the number of runs at most, whatever the data.

    Keys go up by run; within a run, changed products come before new ones.
    """
    row = F.struct("run_epoch", *TRACKED, F.lit(None).cast("long").alias("stored_sk"))
    seen = observations.groupBy("product_id").agg(F.array_sort(F.collect_list(row)).alias("observed"))
    current = (
        dim.join(seen.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.max(F.struct("valid_from", "product_sk", *TRACKED)).alias("cur"))
    )
    stored = F.array(F.struct(F.col("cur.valid_from").alias("run_epoch"), *[F.col(f"cur.{c}").alias(c) for c in TRACKED],
                              F.col("cur.product_sk").alias("stored_sk")))
    joined = seen.join(current, "product_id", "left").withColumn(
        "stored", F.when(F.col("cur").isNotNull(), stored).otherwise(F.array().cast(seen.schema["observed"].dataType))
    )

    def add(versions: Column, new: Column) -> Column:
        last = F.get(versions, F.size(versions) - 1)
        changed = F.lit(False)
        for c in TRACKED:
            changed = changed | differs(last[c], new[c], null_safe)
        stale = F.raise_error(F.concat(F.lit("a snapshot is not later than the current version it changes, of "), last["run_epoch"].cast("string")))
        late = F.when(last["run_epoch"] < new["run_epoch"], F.concat(versions, F.array(new))).otherwise(
            stale.cast(seen.schema["observed"].dataType))
        return F.when(F.size(versions) == 0, F.array(new)).when(changed, late).otherwise(versions)

    chains = joined.select("product_id", F.aggregate("observed", F.col("stored"), add).alias("chain"))
    ends = F.transform("chain", lambda v, i: F.struct(
        v.alias("v"), i.alias("place"), F.get(F.col("chain"), i + 1)["run_epoch"].alias("valid_to")))
    versions = chains.select("product_id", F.explode(ends).alias("e")).where(
        F.col("e.v.stored_sk").isNull() | F.col("e.valid_to").isNotNull()
    ).select("product_id", "e.*").checkpoint()

    superseded = versions.where(F.col("v.stored_sk").isNotNull()).select(
        F.col("v.stored_sk").alias("product_sk"), "product_id", F.col("valid_to").alias("close_epoch"))
    added = versions.where(F.col("v.stored_sk").isNull()).select(
        "product_id", *[F.col(f"v.{c}").alias(c) for c in TRACKED], *[c.alias(n) for n, c in stamp_columns("v.run_epoch").items() if n != "valid_to"],
        "valid_to", (F.col("v.run_epoch") * 2 + (F.col("place") == 0).cast("int")).alias("_turn"),
    ).withColumn("is_active", F.col("valid_to").isNull()).withColumn("_version", F.struct("product_id", "valid_from"))
    keyed = assign_dense_keys(added, "_version", max_key(dim), group_order="_turn", buckets=key_buckets)
    return close_versions(dim, superseded).unionByName(keyed.select(*DIMENSION_COLUMNS))


def compare_versions(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Differences between the versions a dimension should have and those it has.

    Versions are matched by product and valid_from. One row per finding:
    ``missing`` (expected, not stored), ``extra`` (stored, not expected) or
    ``different``, with the names of the columns that differ. Null against a
    value differs. Stored rows that share a product and valid_from are judged
    one by one.
    """
    columns = (*TRACKED, "valid_to", "is_active")
    keys = ["product_id", "valid_from"]
    e = expected.select(*keys, F.struct(*columns).alias("expected"))
    s = stored.select(*keys, F.col("product_sk").alias("stored_sk"), F.struct(*columns).alias("stored"))
    both = e.join(s, keys, "full").select(
        *keys, "stored_sk",
        F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("different").alias("finding"),
        F.when(F.col("stored").isNotNull() & F.col("expected").isNotNull(), differing_columns("expected", "stored", columns, null_safe=True))
        .otherwise(F.array().cast("array<string>")).alias("differing_columns"),
    )
    return both.where((F.col("finding") != "different") | (F.size("differing_columns") > 0))


def close_versions(dim: DataFrame, superseded: DataFrame) -> DataFrame:
    """Close the listed versions (``product_sk``, ``product_id``, ``close_epoch``).

    Joined on the product and the key, so a closing can only ever touch the
    changed product's own version. Other rows stay exactly as they are.
    """
    closes = superseded.select(
        F.col("product_id").alias("_close_pid"), F.col("product_sk").alias("_close_sk"), "close_epoch"
    )
    hit = F.col("_close_sk").isNotNull()
    on = (F.col("product_id") == F.col("_close_pid")) & (F.col("product_sk") == F.col("_close_sk"))
    return dim.join(closes, on, "left").select(
        *[
            F.when(hit, F.col("close_epoch")).otherwise(F.col("valid_to")).alias("valid_to")
            if c == "valid_to"
            else F.when(hit, F.lit(False)).otherwise(F.col("is_active")).alias("is_active")
            if c == "is_active"
            else F.col(c)
            for c in DIMENSION_COLUMNS
        ]
    )


def initial_dimension(staged: DataFrame, key_buckets: int = DEFAULT_KEY_BUCKETS) -> DataFrame:
    """A first dimension: one open version per staged product, keys 1..n."""
    return assign_dense_keys(staged, "product_id", 0, buckets=key_buckets).select(*DIMENSION_COLUMNS)


def distinct_staged(rows: DataFrame) -> DataFrame:
    """Exact duplicate staged rows removed; null equals null, text compares exactly."""
    return rows.select(*DIMENSION_LOAD_COLUMNS).distinct()


def _ordered(dim: DataFrame) -> Window:
    return Window.partitionBy("product_id").orderBy("valid_from", "product_sk")


def repair_dimension(dim: DataFrame) -> DataFrame:
    """Rebuild validity so each product has one gap-free chain with one active version.

    Each version ends where the next begins; the last one is open and active.
    Windows are per product, whose version count grows with runs, not data.
    """
    w = _ordered(dim)
    nxt = F.lead("valid_from").over(w)
    return dim.withColumn("valid_to", nxt).withColumn(
        "is_active", F.col("valid_to").isNull()
    ).select(*DIMENSION_COLUMNS)


def integrity_issues(dim: DataFrame) -> DataFrame:
    """Products whose versions break the type-2 rules, one row per product and issue."""
    w = _ordered(dim)
    per_row = dim.select(
        "product_id",
        "valid_to",
        "is_active",
        F.lead("valid_from").over(w).alias("_next_from"),
    )
    agg = per_row.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum(F.col("valid_to").isNull().cast("int")).alias("_open"),
        F.sum(F.col("is_active").cast("int")).alias("_active"),
        F.max((F.col("is_active") != F.col("valid_to").isNull()).cast("int")).alias("_mismatch"),
        F.max(
            (
                F.col("_next_from").isNotNull()
                & ~F.col("valid_to").eqNullSafe(F.col("_next_from"))
            ).cast("int")
        ).alias("_gap"),
        F.max((F.col("_next_from").isNull() & F.col("valid_to").isNotNull()).cast("int")).alias(
            "_last_closed"
        ),
    )
    issues = F.array(
        F.when(F.col("_open") > 1, F.lit("multiple_open")),
        F.when(F.col("_open") == 0, F.lit("no_open")),
        F.when(F.col("_mismatch") == 1, F.lit("flag_mismatch")),
        F.when(
            (F.col("_gap") == 1) | ((F.col("_last_closed") == 1) & (F.col("_open") > 0)),
            F.lit("broken_chain"),
        ),
        F.when(F.col("_active") > 1, F.lit("multiple_active")),
    )
    return agg.select(
        "product_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
        F.col("n_versions").cast("long").alias("n_versions"),
    )


def change_log(dim: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """For every version, the tracked attributes that changed from the previous version.

    Null against a value counts as a change; null against null does not.
    """
    w = _ordered(dim)
    prev = F.lag(F.struct(*tracked, "product_sk")).over(w)
    with_prev = dim.select(
        "product_sk", "product_id", "valid_from", F.struct(*tracked).alias("cur"), prev.alias("prev")
    )
    return with_prev.select(
        "product_sk",
        "product_id",
        "valid_from",
        F.col("prev.product_sk").alias("previous_sk"),
        F.when(F.col("prev").isNull(), F.array().cast("array<string>"))
        .otherwise(differing_columns("cur", "prev", tracked, null_safe=True))
        .alias("changed_columns"),
    )


def versions_at(dim: DataFrame, moments: DataFrame, moment_col: str = "as_of") -> DataFrame:
    """The version of each product valid at each moment of ``moments``.

    A version is valid at ``t`` when ``valid_from <= t`` and ``t < valid_to``
    (open versions have no end); among several, the greatest valid_from, then
    key. The moments (one per crawl run, a bounded list) are inlined as one
    sorted array and every version expands to the moments it covers, so no
    pair of rows is compared blindly and nothing is broadcast that grows with
    the data.
    """
    from catalog_history.operators.history import epoch_list

    arr = epoch_list(moments, moment_col)
    covered = dim.select(
        "*",
        F.explode(
            F.filter(
                arr,
                lambda t: (t >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (t < F.col("valid_to"))),
            )
        ).alias(moment_col),
    )
    packed = F.struct("valid_from", "product_sk", *[c for c in DIMENSION_COLUMNS if c not in ("valid_from", "product_sk", "product_id")])
    best = covered.groupBy(moment_col, "product_id").agg(F.max(packed).alias("_v"))
    return best.select(
        moment_col,
        "product_id",
        *[F.col(f"_v.{c}").alias(c) for c in DIMENSION_COLUMNS if c != "product_id"],
    )
