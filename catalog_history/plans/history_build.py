"""Building a type-2 dimension from a series of full catalogue snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_history.operators.dimension import initial_dimension, merge_history, merge_snapshot
from catalog_history.operators.snapshot import stamp_columns
from catalog_history.schemas import DIMENSION, DIMENSION_COLUMNS, DIMENSION_LOAD_COLUMNS, TRACKED


def snapshot_stage(snapshot: DataFrame, epoch_col: str = "ingestion_dt_unix") -> DataFrame:
    """Snapshot rows (product_id, tracked attributes, epoch) as staged load rows."""
    return snapshot.select("product_id", *TRACKED, F.col(epoch_col).alias("_epoch")).withColumns(
        stamp_columns("_epoch")
    ).select(*DIMENSION_LOAD_COLUMNS)


def build_dimension(
    snapshots: DataFrame,
    order_col: str = "snapshot_no",
    epoch_col: str = "ingestion_dt_unix",
    null_safe: bool = False,
) -> DataFrame:
    """Load the first snapshot as the dimension, then merge the others in order.

    Each merge reads the previous result; lineage is cut after every merge
    with a reliable checkpoint in the cluster's checkpoint folder, so a lost
    executor recomputes one merge, not the whole series.
    """
    order = sorted(r[0] for r in snapshots.select(order_col).distinct().collect())
    dim = None
    for d in order:
        staged = snapshot_stage(snapshots.where(F.col(order_col) == F.lit(d)), epoch_col)
        if dim is None:
            dim = initial_dimension(staged)
        else:
            dim = merge_snapshot(dim, staged, null_safe).dimension
        dim = dim.select(*DIMENSION_COLUMNS).checkpoint()
    return dim


def archived_observations(archive: DataFrame) -> DataFrame:
    """Saved raw snapshots as one observation per run and product: the row that arrived last."""
    last = archive.groupBy("run_epoch", "product_id").agg(F.max(F.struct("row_number", *TRACKED)).alias("_row"))
    return last.select("run_epoch", "product_id", *[F.col(f"_row.{c}").alias(c) for c in TRACKED])


def rebuild_history(observations: DataFrame) -> DataFrame:
    """The dimension that the given runs make of an empty one."""
    return merge_history(observations.sparkSession.createDataFrame([], DIMENSION), observations)


def link_sales_to_versions(sales: DataFrame, dim: DataFrame, product_col: str) -> DataFrame:
    """Every sale with the valid_from and list price of its product's active version."""
    active = (
        dim.where(F.col("is_active"))
        .groupBy("product_id")
        .agg(F.max(F.struct("valid_from", "product_sk", "original_price")).alias("_v"))
        .select(
            F.col("product_id").alias("_pid"),
            F.col("_v.valid_from").alias("version_valid_from"),
            F.col("_v.original_price").alias("version_original_price"),
        )
    )
    return sales.join(active, F.col(product_col) == F.col("_pid"), "left").drop("_pid")
