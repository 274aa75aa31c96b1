"""A daily load run as three separate stages that hand over stored names and paths.

Stage 1 (extract) lands the run's allow-listed, flattened snapshot as raw
CSV named ``<epoch>.csv`` and returns the name. Stage 2 (transform), possibly
in another process, reads the file by name, recovers the batch epoch from
the name, and writes the curated projection of one table for that batch,
returning its path; one raw file serves both tables. Stage 3 (load) adds the
batch to the fact table and re-keys, or loads the dimension if it is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_history.functions.scalar import batch_id_from_name
from catalog_history.operators.dimension import initial_dimension
from catalog_history.operators.snapshot import dimension_projection, drop_repeats, fact_projection, keep_listed, latest_copy
from catalog_history.schemas import FACT_COLUMNS
from catalog_history.sources import raw_zone
from catalog_history.sources.warehouse import Warehouse


def extract(listings: DataFrame, allowlist: DataFrame, run_epoch: int, raw_dir: str, list_name: str = "base") -> str:
    """Land run ``run_epoch``'s allow-listed, flattened rows as ``<epoch>.csv``; returns the name."""
    rows = drop_repeats(listings.where(F.col("run_epoch") == F.lit(run_epoch)))
    rows = keep_listed(rows, allowlist, list_name)
    flat = raw_zone.flatten_listing_rows(rows)
    cols = [f.name for f in raw_zone.RAW_SNAPSHOT.fields]
    return raw_zone.write_snapshot_file(flat.select(*cols), raw_dir, f"{run_epoch}.csv")


def transform(
    spark: SparkSession, raw_dir: str, name: str, curated_dir: str, table: str = "fact_sales", quantity_offset: int = 4
) -> str:
    """Curate the fact or dimension projection of a landed raw file; returns the curated batch path.

    A rerun replaces the same batch.
    """
    batch = int(spark.range(1).select(batch_id_from_name(F.lit(name))).first()[0])
    raw = raw_zone.read_snapshot_file(spark, raw_dir, name, raw_zone.RAW_SNAPSHOT)
    rows = latest_copy(raw.withColumn("run_epoch", F.lit(batch).cast("long")), raw.columns)
    rows = fact_projection(rows, quantity_offset) if table == "fact_sales" else dimension_projection(rows)
    path = raw_zone.write_curated(rows.withColumn("run_epoch", F.lit(batch)), curated_dir, table)
    return f"{path}/batch={batch}"


def load(wh: Warehouse, curated_path: str, table: str = "fact_sales") -> DataFrame:
    """Load a curated batch; returns that batch's facts with their keys, or the dimension."""
    rows = wh.spark.read.parquet(curated_path)
    if table == "dim_product":
        if not wh.table_exists(table):
            wh.write_dimension(initial_dimension(rows))
        return wh.dimension()
    wh.add_facts(rows)
    wh.rekey_facts()
    return wh.facts([int(curated_path.rstrip("/").rsplit("batch=", 1)[1])]).join(rows.select("snapshot_key"), "snapshot_key", "left_semi").select(*FACT_COLUMNS)
