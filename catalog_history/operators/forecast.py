"""Forecasts of unit sales from the running totals that listings show.

A product is expected to go on selling at the pace of its whole history. Because a short
history says little, half a day at the typical pace of all products is added to it; for a
product seen only once, that is all there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_history.functions.scalar import SECONDS_PER_DAY
from catalog_history.operators.snapshot import latest_copy

WEEK = 7 * SECONDS_PER_DAY
#: Days at the typical pace that are added to every product's history.
TYPICAL_DAYS = 0.5


def sold_totals(listings: DataFrame) -> DataFrame:
    """Units sold so far (``total``) per run and product, where known."""
    rows = listings.select("run_epoch", "page_cursor", "page_position", "id", F.col("quantity_sold.value").cast("long").alias("total"))
    return latest_copy(rows, ["total"]).where("total is not null").select("run_epoch", F.col("id").alias("product_id"), "total")


def forecast_week(totals: DataFrame, until: Column) -> DataFrame:
    """Units that each product is expected to sell in the week after ``until``, learned only from rows up to then."""
    seen = F.struct("run_epoch", "total")
    past = totals.where(F.col("run_epoch") <= until).groupBy("product_id").agg(F.min(seen).alias("first"), F.max(seen).alias("last")).select(
        "product_id", F.greatest(F.col("last.total") - F.col("first.total"), F.lit(0)).alias("units"),
        ((F.col("last.run_epoch") - F.col("first.run_epoch")) / SECONDS_PER_DAY).alias("days"))
    typical = past.where("days > 0").agg(F.coalesce(F.percentile_approx(F.col("units") / F.col("days"), 0.5), F.lit(0.0))).scalar()
    return past.select("product_id", (7 * (F.col("units") + TYPICAL_DAYS * typical) / (F.col("days") + TYPICAL_DAYS)).alias("forecast"))


def check_last_week(totals: DataFrame, end: Column) -> DataFrame:
    """Forecasts for the week up to ``end`` beside what was sold, for products seen in that week and before it.

    What was sold is the last total less the last one before that week, and never negative.
    """
    start = end - WEEK
    total_at = lambda when: F.max_by("total", F.when(when, F.col("run_epoch")))
    sold = totals.groupBy("product_id").agg(
        total_at(F.col("run_epoch") <= start).alias("before"), total_at(F.col("run_epoch") > start).alias("after"),
    ).where("before is not null and after is not null")
    return forecast_week(totals, start).join(sold, "product_id").select(
        "product_id", "forecast", F.greatest(F.col("after") - F.col("before"), F.lit(0)).alias("actual"))
