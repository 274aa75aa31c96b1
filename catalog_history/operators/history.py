"""Reports over the crawl history: observations per run, changes and coverage.

Each report first reduces listing rows to one observation per product and
run with a partial aggregate, so a product served on every page of a run (a
sponsored slot) costs one row per map task before any shuffle. Lists of run
epochs are gathered into a sorted array: there is one entry per crawl run, a
list that grows with the calendar, not with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_history.functions.change import differing_columns
from catalog_history.functions.nested import amplitude_field
from catalog_history.operators.snapshot import (
    COMPARED_COLUMNS,
    PAGE_SLOT,
    latest_copy,
    summarize_copies,
)
from catalog_history.schemas import CATEGORY_FIELDS, TRACKED


def run_epochs(runs: DataFrame, flow: str | None = None, with_rows_in: DataFrame | None = None) -> DataFrame:
    """Run epochs of ``runs`` (optionally one flow, optionally only runs with listing rows)."""
    r = runs if flow is None else runs.where(F.col("flow") == F.lit(flow))
    r = r.select("run_epoch")
    if with_rows_in is not None:
        r = r.join(with_rows_in.select("run_epoch").distinct(), "run_epoch", "left_semi")
    return r.distinct()


# Run lists are gathered on the driver and inlined as literals; there is one
# entry per crawl run, so this bounds the list far above any real calendar.
MAX_RUNS_INLINED = 1_000_000


def epoch_list(epochs: DataFrame, column: str = "run_epoch") -> Column:
    """A literal, sorted array of the given run epochs (one entry per crawl run)."""
    values = sorted({r[0] for r in epochs.select(F.col(column).cast("long")).distinct().collect() if r[0] is not None})
    if len(values) > MAX_RUNS_INLINED:
        raise ValueError(f"{len(values)} runs exceed the {MAX_RUNS_INLINED} that can be inlined")
    return F.array(*[F.lit(v).cast("long") for v in values]) if values else F.array().cast("array<bigint>")


def tracked_observations(listings: DataFrame) -> DataFrame:
    """One observation per (run, product) with the tracked attributes."""
    rows = listings.select(
        *PAGE_SLOT,
        "id",
        "name",
        "original_price",
        "availability",
        *[amplitude_field(c, listings.schema).alias(c) for c in CATEGORY_FIELDS],
    )
    return latest_copy(rows, list(TRACKED)).withColumnRenamed("id", "product_id")


def latest_listing_per_product(listings: DataFrame) -> DataFrame:
    """Each product's latest observation, first run and number of runs it was seen in."""
    per_run = latest_copy(
        listings.select(*PAGE_SLOT, "id", "name", "original_price", "price", "availability"),
        ["name", "original_price", "price", "availability"],
    )
    agg = per_run.groupBy("id").agg(
        F.max(
            F.struct("run_epoch", "page_cursor", "page_position", "name", "original_price", "price", "availability")
        ).alias("_l"),
        F.min("run_epoch").alias("first_run_epoch"),
        F.count(F.lit(1)).alias("n_runs"),
    )
    return agg.select(
        F.col("id").alias("product_id"),
        F.col("_l.run_epoch").alias("last_run_epoch"),
        F.col("_l.name").alias("name"),
        F.col("_l.original_price").alias("original_price"),
        F.col("_l.price").alias("price"),
        F.col("_l.availability").alias("availability"),
        "first_run_epoch",
        F.col("n_runs").cast("long").alias("n_runs"),
    )


def vanished_products(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Products seen before the latest daily run but missing from it."""
    daily = run_epochs(runs, "daily", listings)
    daily_list = epoch_list(daily)
    latest = F.array_max(daily_list)
    seen = listings.groupBy("id", "run_epoch").agg(F.count(F.lit(1)).alias("_n"))
    per_product = seen.groupBy("id").agg(
        F.max(F.when(F.col("run_epoch") < latest, F.col("run_epoch"))).alias("last_seen_run"),
        F.max((F.col("run_epoch") == latest).cast("int")).alias("_in_latest"),
    )
    gone = per_product.where(F.col("last_seen_run").isNotNull() & (F.col("_in_latest") == 0))
    missing = F.size(
        F.filter(daily_list, lambda r: (r > F.col("last_seen_run")) & (r <= latest))
    ).cast("long")
    return gone.select(
        F.col("id").alias("product_id"), "last_seen_run", missing.alias("runs_missing")
    )


def snapshot_diff(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Products added, removed or changed between the two latest daily runs."""
    daily = run_epochs(runs, "daily", listings)
    # The two latest daily runs become literals, so the listing scan filters on them.
    two = sorted((r[0] for r in daily.orderBy(F.desc("run_epoch")).limit(2).collect()), reverse=True)
    if len(two) < 2:
        raise ValueError("a snapshot comparison needs two daily runs with listings")
    rows = listings.where(F.col("run_epoch").isin(two)).select(
        "run_epoch",
        F.struct(
            "page_cursor",
            "page_position",
            "name",
            "original_price",
            "availability",
            *[amplitude_field(c, listings.schema).alias(c) for c in CATEGORY_FIELDS],
        ).alias("_obs"),
        F.col("id").alias("product_id"),
    )
    # One partial aggregate per product: the latest copy in each of the two runs.
    j = rows.groupBy("product_id").agg(
        F.max(F.when(F.col("run_epoch") == F.lit(two[1]), F.col("_obs"))).alias("old"),
        F.max(F.when(F.col("run_epoch") == F.lit(two[0]), F.col("_obs"))).alias("new"),
    )
    changed = differing_columns("old", "new", TRACKED, null_safe=True)
    status = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    cols = F.when(F.col("old").isNull() | F.col("new").isNull(), F.array().cast("array<string>")).otherwise(changed)
    return j.select("product_id", status.alias("status"), cols.alias("changed_columns")).where(
        F.col("status").isNotNull()
    )


def _previous(obs: DataFrame, value: str) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("run_epoch")
    return obs.select(
        "product_id",
        "run_epoch",
        F.col(value),
        F.lag("run_epoch").over(w).alias("previous_run_epoch"),
        F.lag(value).over(w).alias(f"_prev_{value}"),
    )


def price_change_events(listings: DataFrame) -> DataFrame:
    """Each time a product's list price differs from its previous observed run."""
    obs = latest_copy(listings.select(*PAGE_SLOT, "id", "original_price"), ["original_price"])
    obs = obs.where(F.col("original_price").isNotNull()).withColumnRenamed("id", "product_id")
    p = _previous(obs, "original_price")
    return p.where(
        F.col("previous_run_epoch").isNotNull() & (F.col("original_price") != F.col("_prev_original_price"))
    ).select(
        "product_id",
        "run_epoch",
        "previous_run_epoch",
        F.col("_prev_original_price").alias("old_price"),
        F.col("original_price").alias("new_price"),
    )


def units_sold_per_run(listings: DataFrame) -> DataFrame:
    """Units sold since the previous observed run, from the cumulative quantity sold."""
    obs = latest_copy(
        listings.select(*PAGE_SLOT, "id", F.coalesce(F.col("quantity_sold.value"), F.lit(0)).alias("qty")),
        ["qty"],
    ).withColumnRenamed("id", "product_id")
    p = _previous(obs, "qty")
    return p.where(F.col("previous_run_epoch").isNotNull()).select(
        "product_id",
        "run_epoch",
        "previous_run_epoch",
        (F.col("qty").cast("long") - F.col("_prev_qty").cast("long")).alias("units"),
    )


def category_product_counts(listings: DataFrame) -> DataFrame:
    """Distinct and available products per run and (level 1, level 2) category pair."""
    rows = listings.select(
        *PAGE_SLOT,
        "id",
        "availability",
        amplitude_field("category_l1_name", listings.schema).alias("category_l1_name"),
        amplitude_field("category_l2_name", listings.schema).alias("category_l2_name"),
    )
    obs = latest_copy(rows, ["availability", "category_l1_name", "category_l2_name"])
    return obs.groupBy("run_epoch", "category_l1_name", "category_l2_name").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum((F.col("availability") == 1).cast("long")).alias("n_available"),
    ).withColumn("n_available", F.coalesce(F.col("n_available"), F.lit(0)).cast("long"))


# Which crawl flow feeds each allow-list.
LIST_FLOWS = {"base": "daily", "staging": "scd2_refresh"}


def allowlist_coverage(allowlist: DataFrame, listings: DataFrame, runs: DataFrame) -> DataFrame:
    """For every allow-listed product, the runs of its list's flow in which it was crawled."""
    flow_of = F.create_map(*[x for k, v in LIST_FLOWS.items() for x in (F.lit(k), F.lit(v))])
    entries = allowlist.select("list_name", "product_id").distinct().withColumn(
        "_flow", flow_of[F.col("list_name")]
    )
    seen = (
        listings.groupBy("id", "run_epoch")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(runs.select("run_epoch", F.col("flow").alias("_flow")), "run_epoch")
        .groupBy("id", "_flow")
        .agg(F.count(F.lit(1)).alias("n_runs_seen"))
    )
    j = entries.join(
        seen,
        (entries["product_id"] == seen["id"]) & (entries["_flow"] == seen["_flow"]),
        "left",
    )
    return j.select(
        "list_name", "product_id", F.coalesce(F.col("n_runs_seen"), F.lit(0)).cast("long").alias("n_runs_seen")
    )


def _page_landing(listings: DataFrame) -> DataFrame:
    return listings.groupBy("run_epoch", "page_cursor").agg(F.max("landed_at").alias("landed_at"))


def late_pages(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Pages that landed after the next crawl run had started."""
    all_runs = epoch_list(runs.select("run_epoch"))
    pages = _page_landing(listings)
    nxt = F.try_element_at(F.filter(all_runs, lambda r: r > F.col("run_epoch")), F.lit(1))
    overtaken = F.size(
        F.filter(
            all_runs,
            lambda r: (r > F.col("run_epoch")) & (F.timestamp_seconds(r) < F.col("landed_at")),
        )
    ).cast("long")
    return (
        pages.withColumn("next_run_epoch", nxt)
        .where(F.col("landed_at") > F.timestamp_seconds(F.col("next_run_epoch")))
        .select("run_epoch", "page_cursor", "landed_at", "next_run_epoch", overtaken.alias("runs_overtaken"))
    )


def run_completeness(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per crawl run: pages, rows, repeats, products, conflicting products and late pages.

    Only the page counts need rows without exact repeats, so only keys and
    landing times are reduced to the page slot. Copies are compared as whole
    values, straight from the listings: repeats never make them differ.
    """
    all_runs = epoch_list(runs.select("run_epoch"))
    slots = listings.groupBy(*PAGE_SLOT).agg(F.count(F.lit(1)).alias("_landed"), F.max("landed_at").alias("_landed_at"))
    nxt = F.try_element_at(F.filter(all_runs, lambda r: r > F.col("run_epoch")), F.lit(1))
    pages = slots.groupBy("run_epoch", "page_cursor").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("_landed").alias("_raw"),
        F.max("_landed_at").alias("_landed_at"),
    ).withColumn(
        "_late",
        F.coalesce(F.col("_landed_at") > F.timestamp_seconds(nxt), F.lit(False)),
    )
    per_run = pages.groupBy("run_epoch").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("_rows").alias("n_rows"),
        (F.sum("_raw") - F.sum("_rows")).alias("n_repeats"),
        F.sum(F.col("_late").cast("long")).alias("n_late_pages"),
    )
    copies = listings.select("run_epoch", "id", F.struct(*COMPARED_COLUMNS).alias("copy"))
    products = summarize_copies(copies, ["copy"], categories=False).groupBy("run_epoch").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum(F.col("_differs_copy").cast("long")).alias("n_conflicting"),
    )
    out = runs.select("run_epoch", "flow", "status").join(per_run, "run_epoch", "left").join(
        products, "run_epoch", "left"
    )
    counts = ["n_pages", "n_rows", "n_repeats", "n_products", "n_conflicting", "n_late_pages"]
    return out.select(
        "run_epoch",
        "flow",
        "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


__all__ = [
    "allowlist_coverage",
    "category_product_counts",
    "late_pages",
    "latest_listing_per_product",
    "price_change_events",
    "run_completeness",
    "snapshot_diff",
    "units_sold_per_run",
    "vanished_products",
]
