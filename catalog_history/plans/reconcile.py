"""Reconciling published results when pages of an applied run land late.

A run's facts and dimension versions are published once the next crawl
starts, from the pages landed by then. Pages that land later change what
the run should have produced. This job reports every correction against what was
published: facts added, removed or changed, and dimension versions added,
removed or changed (keyed by product and valid_from, so surrogate numbering
does not count as a change).

All rows are read, but only what a late row can change is built twice, without
the late rows and with them: facts that a late copy wins, the versions of
products that a refresh saw differently, and these products' facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_history.functions.scalar import composite_key
from catalog_history.operators.dimension import merge_history
from catalog_history.operators.history import epoch_list
from catalog_history.operators.snapshot import FACT_SOURCE_COLUMNS, keep_listed
from catalog_history.plans import loads
from catalog_history.schemas import DIMENSION_COLUMNS, FACT_COLUMNS, TRACKED

CORRECTION_COLUMNS = ("table_name", "record_key", "run_epoch", "correction")


def _on_time(runs: DataFrame) -> Column:
    all_runs = epoch_list(runs.select("run_epoch"))
    nxt = F.try_element_at(F.filter(all_runs, lambda r: r > F.col("run_epoch")), F.lit(1))
    return nxt.isNull() | (F.col("landed_at") <= F.timestamp_seconds(nxt))


def on_time_rows(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Listing rows that had landed when the next crawl run started (all rows of the last run)."""
    return listings.where(_on_time(runs))


def kept_copies(listings: DataFrame, runs: DataFrame, flow: str, columns: tuple[str, ...]) -> DataFrame:
    """Per run of ``flow`` and product, the copy kept of the rows landed on time (``published``) and of all (``corrected``)."""
    copy, on_time = F.struct("page_cursor", "page_position", *columns), F.coalesce(_on_time(runs), F.lit(False))
    return (
        listings.join(loads.runs_of_flow(runs, flow), "run_epoch", "left_semi")
        .groupBy("run_epoch", "id")
        .agg(F.max(F.when(on_time, copy)).alias("published"), F.max(F.when(~on_time, copy)).alias("late"))
        # Few products have late rows, so the second copy is mostly null until here.
        .select("run_epoch", "id", "published", F.greatest("published", "late").alias("corrected"))
    )


def _rows(kept: DataFrame, which: str) -> DataFrame:
    return kept.where(F.col(which).isNotNull()).select("run_epoch", "id", f"{which}.*")


def _diff(before: DataFrame, after: DataFrame, key: Column, run: Column, table: str, compared) -> DataFrame:
    b = before.select(key.alias("record_key"), run.alias("run_epoch"), F.struct(*compared).alias("_b"))
    a = after.select(key.alias("record_key"), run.alias("_run_after"), F.struct(*compared).alias("_a"))
    j = b.join(a, "record_key", "full")
    kind = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("changed"))
    )
    return j.select(
        F.lit(table).alias("table_name"),
        "record_key",
        F.coalesce("run_epoch", "_run_after").alias("run_epoch"),
        kind.alias("correction"),
    ).where(F.col("correction").isNotNull())


def late_page_corrections(
    stored_dim: DataFrame,
    stored_facts: DataFrame,
    listings: DataFrame,
    runs: DataFrame,
    allowlist: DataFrame,
    fixes: DataFrame,
) -> DataFrame:
    """The corrections between what on-time rows and what all rows give; nothing is published to be compared."""
    changed = ~F.col("corrected").eqNullSafe(F.col("published"))

    # Versions of a product depend on its own observations alone.
    refresh = kept_copies(listings, runs, "scd2_refresh", ("name", "original_price", "availability", "visible_impression_info")).checkpoint()
    observed = refresh.join(refresh.where(changed).select("id").distinct(), "id", "left_semi").checkpoint()
    dim = stored_dim.join(observed.select(F.col("id").alias("product_id")).distinct(), "product_id", "left_semi").checkpoint()

    def merged(which: str) -> DataFrame:
        staged = loads.stage_refresh(_rows(observed, which), None, allowlist, fixes)
        return merge_history(dim, staged.select("run_epoch", "product_id", *TRACKED)).checkpoint()

    published_dim, corrected_dim = merged("published"), merged("corrected")
    dims = _diff(
        published_dim, corrected_dim, F.concat_ws("_", F.col("product_id").cast("string"), F.col("valid_from").cast("string")),
        F.col("valid_from"), "dim_product", [c for c in DIMENSION_COLUMNS if c != "product_sk"],
    )

    # Facts that a late copy adds or changes, unless they were stored before.
    late = kept_copies(listings, runs, "daily", FACT_SOURCE_COLUMNS).where(changed).checkpoint()
    run_of_fact = F.substring_index("snapshot_key", "_", -1).cast("long")
    facts = _diff(
        loads.run_facts(_rows(late, "published"), None, allowlist), loads.run_facts(_rows(late, "corrected"), None, allowlist),
        F.col("snapshot_key"), run_of_fact, "fact_sales", [c for c in FACT_COLUMNS if c not in ("snapshot_key", "product_sk")],
    ).join(stored_facts.select(F.col("snapshot_key").alias("record_key")), "record_key", "left_anti").checkpoint()

    # Facts point at their product's active version, so they change with it. Versions are compared by their start, not by their key.
    def active(dim: DataFrame, name: str) -> DataFrame:
        return dim.where("is_active").groupBy("product_id").agg(F.max("valid_from").alias(name))

    moved = active(published_dim, "was").join(active(corrected_dim, "now"), "product_id", "full").where("not was <=> now").checkpoint()
    stored = stored_facts.select("snapshot_key", "product_id", "product_sk").join(moved, "product_id")
    crawled = listings.select("run_epoch", "id").distinct().join(loads.runs_of_flow(runs, "daily"), "run_epoch", "left_semi")
    new = keep_listed(crawled.join(moved, F.col("id") == F.col("product_id")), allowlist, loads.BASE_LIST).select(
        composite_key(F.col("id"), F.col("run_epoch")).alias("snapshot_key"), "product_id", F.lit(None).cast("long").alias("product_sk"), "was", "now")
    # A fact whose product has no active version keeps the version that it was stored with.
    versions = stored_dim.select(F.col("product_sk").alias("_sk"), F.col("valid_from").alias("start"))
    rekeyed = (
        stored.unionByName(new.join(stored, "snapshot_key", "left_anti"))
        .join(versions, F.col("product_sk") == F.col("_sk"), "left")
        .where("not coalesce(was, start) <=> coalesce(now, start)")
        .select(F.lit("fact_sales").alias("table_name"), F.col("snapshot_key").alias("record_key"), run_of_fact.alias("run_epoch"),
                F.lit("changed").alias("correction"))
        .join(facts.select("record_key"), "record_key", "left_anti")
    )
    return facts.unionByName(rekeyed).unionByName(dims).select(*CORRECTION_COLUMNS)
