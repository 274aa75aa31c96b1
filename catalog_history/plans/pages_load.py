"""From landed pages to a star schema: extract, snapshots per run, dimension and facts."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_history.operators.dimension import initial_dimension, merge_snapshot
from catalog_history.operators.snapshot import dimension_projection, fact_projection
from catalog_history.schemas import FACT_COLUMNS
from catalog_history.sources import extracts
from catalog_history.sources.pages import check_pages, distinct_pages
from catalog_history.sources.warehouse import Warehouse


def run_snapshots(rows: DataFrame) -> DataFrame:
    """One row per run and product: the one served last in the listing."""
    rest = [c for c in rows.columns if c not in ("run_epoch", "product_id", "page_cursor", "page_key", "page_position")]
    last = F.max(F.struct("page_cursor", "page_key", "page_position", *rest)).alias("_last")
    return rows.where("product_id is not null").groupBy("run_epoch", "product_id").agg(last).select("run_epoch", "product_id", "_last.*")


def load_pages(wh: Warehouse, pages: DataFrame, runs: DataFrame, landing: str) -> DataFrame:
    """Load all runs of landed pages into ``wh``, oldest first.

    Pages are checked once. Below ``landing``, invalid ones go to ``quarantine``
    with their reason and the elements of the others to ``extract``. The first run
    loads dimension and facts; a later refresh run is merged into the dimension;
    other runs add facts, and runs of this kind that follow each other are one load.
    Facts are re-keyed after each load and merge. Loading the same pages again
    changes nothing. Returns the facts with the start of their active versions.
    """
    spark = wh.spark
    check_pages(distinct_pages(pages)).write.mode("overwrite").parquet(f"{landing}/checked")
    checked = spark.read.parquet(f"{landing}/checked")
    checked.where(~F.col("is_valid")).drop("data_text", "n_products", "is_valid").write.mode("overwrite").parquet(f"{landing}/quarantine")
    extract = extracts.write_extract(checked, f"{landing}/extract")
    # Typed once; every load then reads only the folders of its runs.
    run_snapshots(extracts.typed_rows(extract)).write.mode("overwrite").partitionBy("run_epoch").parquet(f"{landing}/snapshots")
    snapshots = spark.read.parquet(f"{landing}/snapshots")

    refreshes = {r.run_epoch for r in runs.where("flow = 'scd2_refresh'").select("run_epoch").collect()}
    epochs = sorted(r.run_epoch for r in snapshots.select("run_epoch").distinct().collect())
    first = epochs[0] if epochs else None
    wh.create_tables()
    if epochs and wh.dimension().isEmpty():
        wh.write_dimension(initial_dimension(dimension_projection(snapshots.where(F.col("run_epoch") == first))))
    applied = wh.dimension().agg(F.max("valid_from")).first()[0]
    # Of the refreshes of an earlier load, only the last can be unfinished.
    epochs = [e for e in epochs if e not in refreshes or e >= applied]
    for is_refresh, group in groupby(epochs, lambda e: e in refreshes and e != first):
        if is_refresh:
            for epoch in group:
                staged = dimension_projection(snapshots.where(F.col("run_epoch") == epoch))
                wh.apply_merge(merge_snapshot(wh.dimension(), staged))
                wh.rekey_facts()
        else:
            wh.add_facts(fact_projection(snapshots.where(F.col("run_epoch").isin(list(group))), quantity_offset=0))
            wh.rekey_facts()
    active = wh.dimension().where("is_active").select("product_id", F.col("valid_from").alias("version_valid_from"))
    facts = wh.facts().join(active, "product_id", "left")
    return facts.select(*FACT_COLUMNS[:3], "version_valid_from", *FACT_COLUMNS[3:])
