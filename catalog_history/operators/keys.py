"""Surrogate keys and primary-key checks.

Dense keys are numbered without a single-task window: rows are spread over a
fixed number of hash buckets of the natural key, numbered within their
bucket, and shifted by the sizes of the buckets before them. The bucket
sizes form a table with at most ``groups x buckets`` rows, small enough to
broadcast whatever the data size. Because buckets depend only on the natural
key, the same input gets the same keys however it is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KEY_BUCKETS = 1024


def assign_dense_keys(
    rows: DataFrame,
    key: str,
    start: Column | int,
    out_col: str = "product_sk",
    group_order: str | None = None,
    buckets: int = DEFAULT_KEY_BUCKETS,
) -> DataFrame:
    """Give every row a distinct key in ``start+1 .. start+n``.

    ``key`` must be unique among ``rows``. When ``group_order`` (an integer
    column) is given, all rows of a lower group get lower keys, so e.g.
    changed products are numbered before new ones. ``start`` may be a scalar
    subquery column, so the whole numbering stays one lazy plan.
    """
    grp = F.col(group_order) if group_order else F.lit(0)
    tagged = rows.withColumns(
        {"_grp": grp.cast("long"), "_bucket": F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))}
    )
    numbered = tagged.withColumn(
        "_in_bucket",
        F.row_number().over(Window.partitionBy("_grp", "_bucket").orderBy(F.col(key))),
    )
    sizes = tagged.groupBy("_grp", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_grp", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per non-empty bucket: bounded by groups x buckets, so broadcasting is safe.
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets.select("_grp", "_bucket", "_offset")), ["_grp", "_bucket"])
        .withColumn(out_col, (base + F.col("_offset") + F.col("_in_bucket")).cast("long"))
        .drop("_grp", "_bucket", "_in_bucket", "_offset")
    )


def max_key(table: DataFrame, column: str = "product_sk") -> Column:
    """The greatest stored key as a scalar subquery, 0 for an empty table."""
    return table.select(F.coalesce(F.max(column), F.lit(0)).cast("long")).scalar()


def key_violations(
    proposed: DataFrame, stored: DataFrame | None, key: str = "snapshot_key"
) -> DataFrame:
    """Keys of a proposed load that are null, repeated, or already stored.

    One row per offending key and kind with ``n_rows``, the proposed rows
    holding that key. Counting is a partial aggregate, so a hot key costs no
    more than a cold one.
    """
    counts = proposed.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    nulls = counts.where(F.col(key).isNull()).select(key, F.lit("null").alias("kind"), "n_rows")
    repeated = counts.where(F.col(key).isNotNull() & (F.col("n_rows") > 1)).select(
        key, F.lit("repeated").alias("kind"), "n_rows"
    )
    parts = [nulls, repeated]
    if stored is not None:
        present = stored.select(key).where(F.col(key).isNotNull())
        already = counts.where(F.col(key).isNotNull()).join(present, key, "left_semi")
        parts.append(already.select(key, F.lit("stored").alias("kind"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(key, "kind", F.col("n_rows").cast("long").alias("n_rows"))


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts; nulls group together."""
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(*keys, F.col("n_rows").cast("long").alias("n_rows"))
    )


class KeyViolation(ValueError):
    """A load would break a primary key."""


def require_unique_keys(rows: DataFrame, stored: DataFrame | None, key: str) -> None:
    """Raise :class:`KeyViolation` before any write if the load breaks the key.

    Only the (usually empty) list of violations reaches the driver, capped at
    a handful of examples for the message.
    """
    bad = key_violations(rows, stored, key).limit(5).collect()
    if bad:
        examples = ", ".join(f"{r[key]!r} ({r['kind']})" for r in bad)
        raise KeyViolation(f"load breaks the key {key}: {examples}")
