"""Warehouse jobs: initial load, daily fact load, type-2 refresh and their variants.

Each job takes the crawled listings (and the run, allow-list and correction
tables) as DataFrames plus a :class:`~catalog_history.sources.warehouse.Warehouse`,
and writes through it. The heavy lifting is one distributed plan per job;
the only driver-side loop is over refresh runs, which must be applied one
after another because each merge reads the previous result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_history.operators.dimension import initial_dimension, merge_history, merge_snapshot
from catalog_history.operators.facts import rekey_facts
from catalog_history.operators.keys import assign_dense_keys, max_key
from catalog_history.operators.snapshot import (
    FACT_SOURCE_COLUMNS,
    fact_projection,
    keep_listed,
    latest_copy,
    staged_rows,
)
from catalog_history.schemas import DIMENSION_COLUMNS, DIMENSION_LOAD_COLUMNS, FACT_COLUMNS
from catalog_history.sources.warehouse import Warehouse

BASE_LIST = "base"
STAGING_LIST = "staging"
QUANTITY_OFFSET = 4


class DimensionNotEmpty(RuntimeError):
    """An initial load was asked to run on tables that already hold rows."""


def runs_of_flow(runs: DataFrame, flow: str, listings: DataFrame | None = None) -> DataFrame:
    """``run_epoch`` of runs of one flow, optionally only those with listing rows."""
    r = runs.where(F.col("flow") == F.lit(flow)).select("run_epoch")
    if listings is not None:
        r = r.join(listings.select("run_epoch").distinct(), "run_epoch", "left_semi")
    return r.distinct()


def run_facts(
    listings: DataFrame,
    runs: DataFrame | None,
    allowlist: DataFrame | None,
    list_name: str = BASE_LIST,
    quantity_offset: int = QUANTITY_OFFSET,
) -> DataFrame:
    """New fact rows for the given runs: one per product per run, latest copy wins.

    Keeps ``run_epoch`` for partitioning the append by batch.
    """
    rows = listings
    if runs is not None:
        rows = rows.join(runs.select("run_epoch"), "run_epoch", "left_semi")
    # Copies are reduced before the allow-list join, so a hot product reaches it as one row per run.
    obs = latest_copy(
        rows.select("run_epoch", "page_cursor", "page_position", "id", *FACT_SOURCE_COLUMNS),
        list(FACT_SOURCE_COLUMNS),
    )
    if allowlist is not None:
        obs = keep_listed(obs, allowlist, list_name)
    facts = fact_projection(obs, quantity_offset)
    return facts.withColumn("run_epoch", F.substring_index("snapshot_key", "_", -1).cast("long"))


def load_dimension(wh: Warehouse, listings: DataFrame, run_epoch: int, allowlist: DataFrame) -> DataFrame:
    """Store the first dimension: one open version per allow-listed product of one run, keys 1..n."""
    one_run = listings.where(F.col("run_epoch") == F.lit(run_epoch))
    staged = staged_rows(one_run, None, allowlist, BASE_LIST)
    return wh.write_dimension(initial_dimension(staged.select(*DIMENSION_LOAD_COLUMNS)))


def initial_load(
    wh: Warehouse,
    listings: DataFrame,
    runs: DataFrame,
    allowlist: DataFrame,
    run_epoch: int | None = None,
    quantity_offset: int = QUANTITY_OFFSET,
) -> DataFrame:
    """First dimension and facts from one daily run into empty tables.

    Creates the tables with their declared schemas and writes one open version
    per allow-listed product and one fact per same product pointing at it. Rows
    of any other run in either table are refused. Rows of the same run are what
    a stopped load left behind, and are written again. Returns the dimension.
    """
    if run_epoch is None:
        run_epoch = runs_of_flow(runs, "daily", listings).agg(F.min("run_epoch")).first()[0]
    wh.create_tables()
    one_run = listings.where(F.col("run_epoch") == F.lit(run_epoch))
    new = run_facts(one_run, None, allowlist, BASE_LIST, quantity_offset).select(*FACT_COLUMNS).checkpoint()
    dim, facts = wh.dimension(), wh.facts()
    others = [dim.where(~F.col("valid_from").eqNullSafe(F.lit(run_epoch))), facts.join(new, "snapshot_key", "left_anti")]
    if not all(rows.isEmpty() for rows in others):
        raise DimensionNotEmpty("the tables already hold rows of other runs; an initial load would duplicate them")
    if not new.isEmpty() and dim.count() == facts.count() == new.count():
        raise DimensionNotEmpty("this run is loaded already")
    dim = load_dimension(wh, listings, run_epoch, allowlist)
    wh.write_facts(rekey_facts(new, dim))
    return dim


def load_if_absent(wh: Warehouse, listings: DataFrame, runs: DataFrame, allowlist: DataFrame) -> DataFrame:
    """The dimension; loaded from the latest daily run if no such table exists, with or without facts."""
    if not wh.table_exists("dim_product"):
        latest = runs_of_flow(runs, "daily", listings).agg(F.max("run_epoch")).first()[0]
        load_dimension(wh, listings, latest, allowlist)
    return wh.dimension()


def daily_fact_load(
    wh: Warehouse,
    listings: DataFrame,
    runs: DataFrame,
    allowlist: DataFrame,
    quantity_offset: int = QUANTITY_OFFSET,
) -> DataFrame:
    """Add the facts of every daily run with listings and re-key all facts.

    Keys already stored are not added again, so a repeated load adds just the
    products that landed late, and finishes a load that stopped midway. The
    dimension is left as it is. Returns all facts.
    """
    wh.create_tables()
    daily = runs_of_flow(runs, "daily", listings)
    wh.add_facts(run_facts(listings, daily, allowlist, BASE_LIST, quantity_offset))
    wh.rekey_facts()
    return wh.facts()


def load_run_facts(
    wh: Warehouse,
    listings: DataFrame,
    allowlist: DataFrame,
    run_epoch: int,
    quantity_offset: int = QUANTITY_OFFSET,
) -> DataFrame:
    """Add one daily run's facts, re-key all facts and return them."""
    wh.create_tables()
    one = listings.where(F.col("run_epoch") == F.lit(run_epoch))
    wh.add_facts(run_facts(one, None, allowlist, BASE_LIST, quantity_offset))
    wh.rekey_facts()
    return wh.facts()


def stage_refresh(
    listings: DataFrame,
    runs: DataFrame,
    allowlist: DataFrame,
    fixes: DataFrame | None,
    list_name: str = STAGING_LIST,
) -> DataFrame:
    """Staged rows of the given runs: staging list, latest copy, corrections in force."""
    return staged_rows(listings, runs, allowlist, list_name, fixes)


def refresh_run(
    wh: Warehouse, staged: DataFrame, null_safe: bool = False, write_staging: bool = True
) -> DataFrame:
    """Merge one run's staged rows into the stored dimension and re-key the facts. Returns the dimension.

    With ``write_staging`` the rows first replace the staging table and the
    merge reads them from there. Only parts of the tables with changed products
    are written. A refresh that stopped midway is finished by running it again.
    """
    rows = staged.select(*DIMENSION_LOAD_COLUMNS)
    if write_staging:
        rows = wh.replace_staging(staged.withColumn("product_sk", F.lit(None).cast("long"))).select(*DIMENSION_LOAD_COLUMNS)
    dim = wh.apply_merge(merge_snapshot(wh.dimension(), rows, null_safe))
    wh.rekey_facts()
    return dim


def scd2_refresh(
    wh: Warehouse,
    listings: DataFrame,
    runs: DataFrame,
    allowlist: DataFrame,
    fixes: DataFrame | None,
    run_epoch: int | None = None,
) -> DataFrame:
    """Stage the latest (or given) refresh run, merge it into the dimension, re-key facts."""
    if run_epoch is None:
        run_epoch = runs_of_flow(runs, "scd2_refresh").agg(F.max("run_epoch")).first()[0]
    one = runs.where(F.col("run_epoch") == F.lit(run_epoch)).select("run_epoch")
    return refresh_run(wh, stage_refresh(listings, one, allowlist, fixes))


def scd2_refresh_all_runs(
    wh: Warehouse,
    listings: DataFrame,
    runs: DataFrame,
    allowlist: DataFrame,
    fixes: DataFrame | None,
    scratch: str,
    null_safe: bool = False,
) -> DataFrame:
    """Apply every refresh run with listings, in epoch order, each merge reading the last.

    All runs are staged in one job and written partitioned by run; each merge
    then reads only its own run's folder (that written stage stands in for
    the staging table). Facts are re-keyed after every run. Returns the final
    dimension.
    """
    refresh = runs_of_flow(runs, "scd2_refresh", listings)
    staged_path = f"{scratch}/staged"
    stage_refresh(listings, refresh, allowlist, fixes).write.mode("errorifexists").partitionBy(
        "run_epoch"
    ).parquet(staged_path)
    staged_all = wh.spark.read.parquet(staged_path)
    for (epoch,) in sorted(refresh.collect()):
        refresh_run(wh, staged_all.where(F.col("run_epoch") == F.lit(epoch)), null_safe, write_staging=False)
    return wh.dimension()


def withdraw_refresh(
    wh: Warehouse, base: DataFrame, observations: DataFrame, run_epoch: int
) -> DataFrame:
    """Take one refresh run back out of the stored dimension and re-key the facts.

    ``base`` is the dimension before any refresh and ``observations`` what every
    refresh run saw. The dimension becomes what the other runs make of ``base``.
    A version that is stored already keeps its key; others get keys above all stored
    ones, so no key changes its meaning. Returns the corrected dimension.
    """
    stored = wh.dimension().select("product_id", "valid_from", F.col("product_sk").alias("stored_sk"))
    without = merge_history(base, observations.where(F.col("run_epoch") != run_epoch)).join(stored, ["product_id", "valid_from"], "left")
    added = without.where("stored_sk is null").drop("product_sk").withColumn("version", F.struct("product_id", "valid_from"))
    keyed = assign_dense_keys(added, "version", max_key(wh.dimension()))
    kept = without.where("stored_sk is not null").withColumn("product_sk", F.col("stored_sk"))
    dim = wh.correct_dimension(kept.select(*DIMENSION_COLUMNS).unionByName(keyed.select(*DIMENSION_COLUMNS)))
    wh.rekey_facts()
    return dim


def reload_archived_runs(wh: Warehouse, archive: DataFrame) -> DataFrame:
    """Replace the facts of all archived runs by those of their saved snapshots; returns all facts.

    Facts of other runs stay, but for their keys, which are set anew. Stopped at any
    point, the reload is finished by running it again.
    """
    columns = [c for c in FACT_SOURCE_COLUMNS if c != "quantity_sold"] + ["quantity_sold_value"]
    last = archive.groupBy("run_epoch", "product_id").agg(F.max(F.struct("row_number", *columns)).alias("_row"))
    facts = fact_projection(last.select("run_epoch", "product_id", "_row.*"), quantity_offset=0)
    wh.replace_runs(facts, [r[0] for r in archive.select("run_epoch").distinct().collect()])
    wh.rekey_facts()
    return wh.facts()
