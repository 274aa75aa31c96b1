"""Cheap estimates over listings: distinct products, price quantiles, frequent sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_history.functions.nested import amplitude_field
from catalog_history.operators.snapshot import PAGE_SLOT, drop_repeats, latest_copy

# Relative standard deviation of the HyperLogLog++ estimate; 0.5% keeps a 2%
# error bound four standard deviations away.
DISTINCT_RSD = 0.005
# Accuracy of the quantile summary: rank error of at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_products_per_run(listings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows per run, exactly, and an estimate of the distinct products per run."""
    return listings.groupBy("run_epoch").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_products"),
    )


def approx_price_quantiles(listings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile sale price per run and level-1 category."""
    rows = listings.select(
        *PAGE_SLOT, "id", "price", amplitude_field("category_l1_name", listings.schema).alias("category_l1_name")
    )
    obs = latest_copy(rows, ["price", "category_l1_name"]).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return obs.groupBy("run_epoch", "category_l1_name").agg(
        F.count(F.lit(1)).alias("n_products"), q.alias("_q")
    ).select(
        "run_epoch",
        "category_l1_name",
        F.col("n_products").cast("long").alias("n_products"),
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def approx_top_offer_sellers(listings: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all offer elements, with their counts.

    Counting is a partial hash aggregate on the seller id, which is as cheap
    as a frequency sketch here and gives exact counts; a hot seller is reduced
    on the map side.
    """
    rows = drop_repeats(listings.select(*PAGE_SLOT, "offers"))
    offers = rows.select(F.explode("offers").alias("o")).select(F.col("o.seller_id").alias("seller_id"))
    counts = offers.groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= total * F.lit(share)).select(
        "seller_id", F.col("approx_count").cast("long").alias("approx_count")
    )
