"""The catalogue warehouse's named jobs and reports, each a function of
``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``: the crawl
(``shop_runs``, ``listings``, ``listing_pages``), the allow-lists and
category corrections, and the stored warehouse (``dim_product_history``,
``fact_sales_history``). Jobs that write do so below a fresh folder inside
the cluster's shared ``spark.checkpoint.dir``; they never write over an input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_history.functions.nested import drop_nested_keys as strip_keys
from catalog_history.functions.nested import flatten_amplitude as lift_amplitude
from catalog_history.functions.scalar import composite_key
from catalog_history.operators import dimension as dimops
from catalog_history.operators import facts as factops
from catalog_history.operators import forecast, history, market, sketches
from catalog_history.operators import snapshot as snap
from catalog_history.operators.keys import key_violations as find_key_violations
from catalog_history.operators.keys import repeated_keys
from catalog_history.plans import history_build, loads, pages_load
from catalog_history.schemas import (
    CATEGORY_FIELDS,
    DIMENSION_COLUMNS,
    DIMENSION_LOAD_COLUMNS,
    FACT_COLUMNS,
    TRACKED,
)
from catalog_history.session import Tables, new_work_dir
from catalog_history.sources import pages as pageops
from catalog_history.sources import raw_zone
from catalog_history.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession, purpose: str, dim: DataFrame | None = None, facts: DataFrame | None = None) -> Warehouse:
    """A warehouse in a fresh shared folder, holding copies of the given stored tables."""
    wh = Warehouse(spark, new_work_dir(spark, purpose))
    if dim is not None:
        wh.write_dimension(dim)
    if facts is not None:
        wh.write_facts(facts)
    return wh


def _latest_run(runs: DataFrame, flow: str, listings: DataFrame | None = None) -> int:
    return loads.runs_of_flow(runs, flow, listings).agg(F.max("run_epoch")).first()[0]


def _refresh_staged(t: Tables, run_epoch: int) -> DataFrame:
    one = t.shop_runs.where(F.col("run_epoch") == F.lit(run_epoch)).select("run_epoch")
    return loads.stage_refresh(t.listings, one, t.product_allowlist, t.category_fixes)


def _refresh_merge(spark: SparkSession, tables_dir: str) -> dimops.MergeParts:
    """The merge of the latest refresh run into the stored dimension, unwritten."""
    t = Tables(spark, tables_dir)
    r = _latest_run(t.shop_runs, "scd2_refresh")
    staged = _refresh_staged(t, r).select(*DIMENSION_LOAD_COLUMNS)
    return dimops.merge_snapshot(t.dim_product_history, staged)


# ---------------------------------------------------------------- crawl reports
def vanished_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products crawled before but missing from the latest daily run."""
    t = Tables(spark, tables_dir)
    return history.vanished_products(t.listings, t.shop_runs)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products added, removed or changed between the last two daily runs."""
    t = Tables(spark, tables_dir)
    return history.snapshot_diff(t.listings, t.shop_runs)


def category_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and available products per run and category pair."""
    return history.category_product_counts(Tables(spark, tables_dir).listings)


def latest_listing_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled product's latest observation and how often it was seen."""
    return history.latest_listing_per_product(Tables(spark, tables_dir).listings)


def allowlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each allow-listed product, the runs of its list's flow that crawled it."""
    t = Tables(spark, tables_dir)
    return history.allowlist_coverage(t.product_allowlist, t.listings, t.shop_runs)


def conflicting_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products served more than once in a run with differing values."""
    return snap.conflicting_copies(Tables(spark, tables_dir).listings)


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List-price changes between a product's consecutive observed runs."""
    return history.price_change_events(Tables(spark, tables_dir).listings)


def units_sold_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold since the previous observed run, from cumulative quantity sold."""
    return history.units_sold_per_run(Tables(spark, tables_dir).listings)


def promotion_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a product was sold at a discount."""
    return market.promotion_periods(Tables(spark, tables_dir).listings)


def best_sellers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products of each top-level category that sold the most units."""
    return market.best_sellers(Tables(spark, tables_dir).listings, k=10)


def offer_seller_share_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's share of all offers in each run."""
    return market.offer_seller_share(Tables(spark, tables_dir).listings)


def category_revenue_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and revenue per day and top-level category."""
    t = Tables(spark, tables_dir)
    return market.category_revenue_per_day(t.fact_sales_history, t.dim_product_history)


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price level of each top-level category over products priced on both days."""
    t = Tables(spark, tables_dir)
    return market.category_price_index(t.listings, t.archived_snapshots)


def promotion_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales a day at a discount and at full price, per top-level category."""
    return market.promotion_effect(Tables(spark, tables_dir).listings)


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts for the last crawled week beside its sales; those for the coming week are stored."""
    root = new_work_dir(spark, "sales_forecast")
    forecast.sold_totals(Tables(spark, tables_dir).listings).write.parquet(f"{root}/totals")
    totals = spark.read.parquet(f"{root}/totals")
    end = F.lit(Tables(spark, tables_dir).listings.agg(F.max("run_epoch")).first()[0])
    forecast.forecast_week(totals, end).write.parquet(f"{root}/coming_week")
    return forecast.check_last_week(totals, end)


def run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run: pages, rows, repeats, products, conflicts and late pages."""
    t = Tables(spark, tables_dir)
    return history.run_completeness(t.shop_runs, t.listings)


def late_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that landed after the next crawl run started."""
    t = Tables(spark, tables_dir)
    return history.late_pages(t.listings, t.shop_runs)


def dedupe_run_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One kept copy per product and run, flagged when its copies conflict."""
    return snap.dedupe_run_copies(Tables(spark, tables_dir).listings)


def batch_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's listings numbered in arrival order before any filter."""
    return snap.batch_row_number(Tables(spark, tables_dir).listings)


def approx_distinct_products_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct products per run."""
    return sketches.approx_distinct_products_per_run(Tables(spark, tables_dir).listings)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile price per run and level-1 category."""
    return sketches.approx_price_quantiles(Tables(spark, tables_dir).listings)


def approx_top_offer_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers appearing most often in listing offers."""
    return sketches.approx_top_offer_sellers(Tables(spark, tables_dir).listings)


# ---------------------------------------------------------- listing transforms
def drop_nested_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings without impression_info and badges_new at any depth."""
    return strip_keys(Tables(spark, tables_dir).listings)


def hoist_quantity_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity sold replaced by its value member, no offset."""
    l = Tables(spark, tables_dir).listings
    return l.select(
        "run_epoch", "page_cursor", "page_position", "id",
        F.col("quantity_sold.value").cast("int").alias("quantity_sold_value"),
    )


def flatten_amplitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six amplitude fields lifted to top-level columns."""
    l = Tables(spark, tables_dir).listings
    flat = lift_amplitude(l.select("run_epoch", "page_cursor", "page_position", "id", "seller_type", "visible_impression_info"))
    return flat.select("run_epoch", "page_cursor", "page_position", "id", *CATEGORY_FIELDS, "seller_type", "is_imported")


def project_dimension_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings projected to the thirteen dimension load columns."""
    l = Tables(spark, tables_dir).listings
    return snap.dimension_projection(snap.drop_repeats(l))


def allowlist_filter(spark: SparkSession, tables_dir: str, list_name: str = "base") -> DataFrame:
    """Listings whose product is on the named allow-list."""
    t = Tables(spark, tables_dir)
    return snap.keep_listed(t.listings, t.product_allowlist, list_name).select(
        "run_epoch", "page_cursor", "page_position", "id"
    )


def apply_category_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary category per refresh run and product, with corrections in force applied."""
    t = Tables(spark, tables_dir)
    refresh = loads.runs_of_flow(t.shop_runs, "scd2_refresh")
    rows = t.listings.join(refresh, "run_epoch", "left_semi").select(
        "run_epoch", "page_cursor", "page_position", "id",
        F.col("visible_impression_info.amplitude.primary_category_name").alias("primary_category_name"),
    )
    obs = snap.latest_copy(rows, ["primary_category_name"]).withColumnRenamed("id", "product_id")
    fixed = snap.apply_corrections(obs, t.category_fixes)
    return fixed.select("run_epoch", "product_id", "primary_category_name", "corrected")


def stamp_batch_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch stamp, ingestion day and open validity for every crawl run."""
    runs = Tables(spark, tables_dir).shop_runs
    return runs.select("run_epoch").withColumns(snap.stamp_columns("run_epoch"))


def distinct_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh runs' dimension rows with exact duplicates removed."""
    t = Tables(spark, tables_dir)
    refresh = loads.runs_of_flow(t.shop_runs, "scd2_refresh")
    rows = snap.dimension_projection(snap.drop_repeats(t.listings.join(refresh, "run_epoch", "left_semi")))
    return dimops.distinct_staged(rows)


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the proposed daily fact load that are null, repeated or already stored."""
    t = Tables(spark, tables_dir)
    daily = loads.runs_of_flow(t.shop_runs, "daily")
    rows = snap.drop_repeats(
        snap.keep_listed(t.listings.join(daily, "run_epoch", "left_semi"), t.product_allowlist, "base")
        .select("run_epoch", "page_cursor", "page_position", "id")
    )
    proposed = rows.select(composite_key("id", "run_epoch").alias("snapshot_key"))
    return find_key_violations(proposed, t.fact_sales_history, "snapshot_key")


def lineitem_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (l_orderkey, l_linenumber) keys of lineitem, before loading it as a fact."""
    li = Tables(spark, tables_dir).lineitem
    return repeated_keys(li.select("l_orderkey", "l_linenumber"), ["l_orderkey", "l_linenumber"])


# ------------------------------------------------------------ stored warehouse
def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts whose product or key does not resolve in the dimension."""
    t = Tables(spark, tables_dir)
    return factops.orphan_facts(t.fact_sales_history, t.dim_product_history)


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's current version with its latest stored sales snapshot."""
    t = Tables(spark, tables_dir)
    return factops.current_catalog(t.dim_product_history, t.fact_sales_history)


def point_in_time_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored fact with the version valid when its snapshot was taken."""
    t = Tables(spark, tables_dir)
    return factops.point_in_time_versions(t.fact_sales_history, t.dim_product_history)


def version_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales figures per product version valid at each snapshot."""
    t = Tables(spark, tables_dir)
    return factops.version_sales_summary(t.fact_sales_history, t.dim_product_history)


def surrogate_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and current surrogate key of every stored fact."""
    t = Tables(spark, tables_dir)
    return factops.surrogate_lookup(t.fact_sales_history, t.dim_product_history)


def rekey_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored fact pointed at its product's active version."""
    t = Tables(spark, tables_dir)
    return factops.rekey_facts(t.fact_sales_history, t.dim_product_history).select(*FACT_COLUMNS)


def dimension_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension as it stood at each earlier crawl run."""
    t = Tables(spark, tables_dir)
    dim = t.dim_product_history
    last = dim.agg(F.max("valid_from")).scalar()
    moments = t.shop_runs.where(F.col("run_epoch") <= last).select("run_epoch")
    at = dimops.versions_at(dim, moments.withColumnRenamed("run_epoch", "as_of"))
    return at.select("as_of", "product_id", "product_sk", *TRACKED)


def product_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked attributes changed by every stored version."""
    return dimops.change_log(Tables(spark, tables_dir).dim_product_history)


def dimension_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose stored versions break the type-2 rules."""
    return dimops.integrity_issues(Tables(spark, tables_dir).dim_product_history)


def repair_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity rebuilt into one gap-free chain per product, written to a new location."""
    t = Tables(spark, tables_dir)
    out = new_work_dir(spark, "repaired_dimension")
    dimops.repair_dimension(t.dim_product_history).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*DIMENSION_COLUMNS)


def _refresh_observations(t: Tables) -> DataFrame:
    """What every refresh run with listings saw, with the corrections in force."""
    refresh = loads.runs_of_flow(t.shop_runs, "scd2_refresh", t.listings)
    return loads.stage_refresh(t.listings, refresh, t.product_allowlist, t.category_fixes).select("run_epoch", "product_id", *TRACKED)


def dimension_history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension that the archived snapshots and all refresh runs make of an empty one."""
    t = Tables(spark, tables_dir)
    return history_build.rebuild_history(history_build.archived_observations(t.archived_snapshots).unionByName(_refresh_observations(t)))


def stored_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versions that are missing, extra or different, judged by the archived snapshots."""
    t = Tables(spark, tables_dir)
    expected = history_build.rebuild_history(history_build.archived_observations(t.archived_snapshots))
    return dimops.compare_versions(expected, t.dim_product_history)


def fact_version_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the stored facts whose key names another version once all refreshes are applied."""
    t = Tables(spark, tables_dir)
    refreshed = dimops.merge_history(t.dim_product_history, _refresh_observations(t))
    return factops.version_drift(t.fact_sales_history, t.dim_product_history, refreshed)


# --------------------------------------------------------------- merge pieces
def changed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged products whose current version differs in a tracked attribute."""
    return _refresh_merge(spark, tables_dir).changed.select("product_id", "current_sk", "changed_columns")


def superseded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versions the latest refresh closes, with the closing epoch."""
    return _refresh_merge(spark, tables_dir).superseded


def new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged products with no stored version at all."""
    return _refresh_merge(spark, tables_dir).new.select(
        "product_id", *[F.col(f"stg.{c}").alias(c) for c in TRACKED]
    )


def _inserted(parts: dimops.MergeParts, kind_rows: DataFrame) -> DataFrame:
    return parts.inserted.join(kind_rows.select("product_id"), "product_id", "left_semi").select(*DIMENSION_COLUMNS)


def scd2_insert_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New open versions for the changed products of the latest refresh."""
    parts = _refresh_merge(spark, tables_dir)
    return _inserted(parts, parts.changed)


def scd2_insert_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First versions for staged products never seen before."""
    parts = _refresh_merge(spark, tables_dir)
    return _inserted(parts, parts.new)


def scd2_close_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored versions, with the superseded ones closed."""
    t = Tables(spark, tables_dir)
    parts = _refresh_merge(spark, tables_dir)
    return dimops.close_versions(t.dim_product_history, parts.superseded)


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the versions the latest refresh inserts, changed before new."""
    parts = _refresh_merge(spark, tables_dir)
    kinds = parts.changed.select("product_id", F.lit("changed").alias("kind")).unionByName(
        parts.new.select("product_id", F.lit("new").alias("kind"))
    )
    return parts.inserted.select("product_id", "product_sk").join(kinds, "product_id").select(
        "product_id", "kind", "product_sk"
    )


def _whole_snapshot_merge(spark: SparkSession, tables_dir: str, null_safe: bool) -> DataFrame:
    t = Tables(spark, tables_dir)
    last = t.listings.agg(F.max("run_epoch")).first()[0]
    one = t.listings.where(F.col("run_epoch") == F.lit(last))
    staged = snap.staged_rows(one).select(*DIMENSION_LOAD_COLUMNS)
    return dimops.merge_snapshot(t.dim_product_history, staged, null_safe).dimension


def scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimension after merging the latest crawled snapshot, default change rule."""
    return _whole_snapshot_merge(spark, tables_dir, False)


def scd2_merge_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same merge, counting a change to or from null as a change."""
    return _whole_snapshot_merge(spark, tables_dir, True)


# ------------------------------------------------------------------- jobs
def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First dimension (and facts) from the earliest daily run, in empty tables."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "initial_load")
    return loads.initial_load(wh, t.listings, t.shop_runs, t.product_allowlist)


def daily_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts plus every daily run's facts, all re-keyed."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "daily_fact_load", t.dim_product_history, t.fact_sales_history)
    return loads.daily_fact_load(wh, t.listings, t.shop_runs, t.product_allowlist)


def scd2_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimension after staging and merging the latest refresh run."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "scd2_refresh", t.dim_product_history, t.fact_sales_history)
    return loads.scd2_refresh(wh, t.listings, t.shop_runs, t.product_allowlist, t.category_fixes)


def scd2_refresh_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after applying every refresh run in epoch order."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "scd2_refresh_all_runs", t.dim_product_history, t.fact_sales_history)
    return loads.scd2_refresh_all_runs(
        wh, t.listings, t.shop_runs, t.product_allowlist, t.category_fixes, f"{wh.root}/_scratch"
    )


def withdraw_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after all refresh runs but the third-latest, which is taken back out."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "withdraw_refresh_run", facts=t.fact_sales_history)
    observations = _refresh_observations(t).checkpoint()
    wh.write_dimension(dimops.merge_history(t.dim_product_history, observations))
    runs = sorted(r[0] for r in loads.runs_of_flow(t.shop_runs, "scd2_refresh", t.listings).collect())
    return loads.withdraw_refresh(wh, t.dim_product_history, observations, runs[-3])


def backfill_fact_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All facts after the archived runs were loaded again from their saved snapshots."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "backfill_fact_runs", t.dim_product_history, t.fact_sales_history)
    loads.daily_fact_load(wh, t.listings, t.shop_runs, t.product_allowlist)
    return loads.reload_archived_runs(wh, t.archived_snapshots)


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact table after appending the latest daily run's facts by name."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "table_append", facts=t.fact_sales_history)
    r = _latest_run(t.shop_runs, "daily", t.listings)
    one = t.shop_runs.where(F.col("run_epoch") == F.lit(r)).select("run_epoch")
    new = loads.run_facts(t.listings, one, t.product_allowlist).drop("run_epoch")
    # Column order is irrelevant: the append matches columns by name.
    wh.append_facts(new.select(*reversed(new.columns)))
    return wh.facts()


def load_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension, loaded from the latest daily run only when no table exists yet."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "load_if_absent", t.dim_product_history)
    return loads.load_if_absent(wh, t.listings, t.shop_runs, t.product_allowlist)


def staging_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table after loading every refresh run in order, each replacing the last."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "staging_replace")
    refresh = loads.runs_of_flow(t.shop_runs, "scd2_refresh", t.listings)
    # Every run is staged in one job; each load then replaces staging with its own run.
    staged_path = f"{wh.root}/_staged"
    loads.stage_refresh(t.listings, refresh, t.product_allowlist, t.category_fixes).write.mode(
        "errorifexists"
    ).partitionBy("run_epoch").parquet(staged_path)
    staged_all = spark.read.parquet(staged_path)
    for (epoch,) in sorted(refresh.collect()):
        staged = staged_all.where(F.col("run_epoch") == F.lit(epoch)).select(*DIMENSION_LOAD_COLUMNS)
        wh.replace_staging(dimops.initial_dimension(staged))
    return wh.staging()


def curate_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's fact and dimension projections, stored per table and per run."""
    t = Tables(spark, tables_dir)
    root = new_work_dir(spark, "curated")
    rows = snap.drop_repeats(t.listings)
    dim_rows = snap.dimension_projection(rows).withColumn("run_epoch", F.col("ingestion_dt_unix"))
    fact_rows = snap.fact_projection(rows.withColumnRenamed("id", "product_id")).drop("product_sk")
    fact_rows = fact_rows.withColumn("run_epoch", F.substring_index("snapshot_key", "_", -1).cast("long"))
    raw_zone.write_curated(dim_rows, root, "dim_product")
    path = raw_zone.write_curated(fact_rows, root, "fact_sales")
    return spark.read.parquet(path).select(
        F.col("batch").cast("long").alias("run_epoch"),
        *[c for c in FACT_COLUMNS if c != "product_sk"],
    )


def raw_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's flattened snapshot written as CSV and read back with declared types."""
    t = Tables(spark, tables_dir)
    flat = raw_zone.flatten_listing_rows(snap.drop_repeats(t.listings))
    cols = [f.name for f in raw_zone.RAW_SNAPSHOT.fields]
    path = raw_zone.write_raw_csv(flat.select(*cols), new_work_dir(spark, "raw_csv"))
    return raw_zone.read_raw_csv(spark, path).select(*cols)


# ---------------------------------------------------------------- landed pages
def validate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict per landed page; invalid pages are written to a quarantine."""
    t = Tables(spark, tables_dir)
    _, quarantine = pageops.land_pages(t.listing_pages)
    quarantine.write.mode("errorifexists").parquet(new_work_dir(spark, "quarantine"))
    return pageops.validate_pages(t.listing_pages)


def explode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product element of every valid landed page."""
    return pageops.explode_payload(Tables(spark, tables_dir).listing_pages)


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level member names of served elements with presence and null counts."""
    return pageops.payload_field_inventory(Tables(spark, tables_dir).listing_pages)


def land_raw_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshot rows of valid pages; bad pages quarantined, raw CSV kept per run."""
    t = Tables(spark, tables_dir)
    root = new_work_dir(spark, "landing")
    rows, quarantine = pageops.land_pages(t.listing_pages)
    quarantine.write.mode("errorifexists").parquet(f"{root}/quarantine")
    raw = pageops.raw_elements(spark, t.listing_pages, f"{root}/elements")
    raw_zone.write_raw_csv(raw, f"{root}/raw")
    return rows


def pages_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts of a star schema loaded from landed pages alone, run by run."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "pages_to_warehouse")
    return pages_load.load_pages(wh, t.listing_pages, t.shop_runs, f"{wh.root}/landing")


def run_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest daily run loaded as three stages handing over stored names and paths."""
    from catalog_history.plans import stages

    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "run_by_stage", t.dim_product_history, t.fact_sales_history)
    r = _latest_run(t.shop_runs, "daily", t.listings)
    name = stages.extract(t.listings, t.product_allowlist, r, f"{wh.root}/raw")
    for table in ("dim_product", "fact_sales"):  # both from the same raw file
        loaded = stages.load(wh, stages.transform(spark, f"{wh.root}/raw", name, f"{wh.root}/curated", table), table)
    return loaded


# ------------------------------------------------------------------ streams
def streaming_fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily facts from listings read as a stream, once per product and run."""
    from catalog_history.streaming import ingest

    t = Tables(spark, tables_dir)
    return ingest.streaming_fact_append(
        spark, tables_dir, new_work_dir(spark, "streaming_fact_append"), t.shop_runs, t.product_allowlist,
        t.dim_product_history,
    )


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension kept current from listings read as a stream (facts kept alongside)."""
    from catalog_history.streaming import ingest

    t = Tables(spark, tables_dir)
    dim, _facts = ingest.incremental_ingest(
        spark, tables_dir, new_work_dir(spark, "incremental_ingest"), t.shop_runs, t.product_allowlist,
        t.category_fixes, t.dim_product_history, t.fact_sales_history,
    )
    return dim


def streaming_page_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows of landed pages validated as they arrive, each page key once."""
    from catalog_history.streaming import ingest

    rows, _quarantine = ingest.streaming_page_validation(
        spark, tables_dir, new_work_dir(spark, "streaming_page_validation")
    )
    return rows


def events_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of each user's daily last event type, from events read as a stream."""
    from catalog_history.streaming import events

    return events.stream_user_event_history(spark, tables_dir, new_work_dir(spark, "events_user_history"))


def record_low_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for prices below all earlier ones, from listings read as a stream."""
    from catalog_history.streaming import price_alerts

    return price_alerts.record_low_prices(spark, tables_dir, new_work_dir(spark, "record_low_prices"))


def late_page_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections to published facts and dimension versions once late pages have landed."""
    from catalog_history.plans import reconcile

    t = Tables(spark, tables_dir)
    return reconcile.late_page_corrections(
        t.dim_product_history, t.fact_sales_history, t.listings, t.shop_runs, t.product_allowlist, t.category_fixes
    )
