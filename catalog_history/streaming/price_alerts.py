"""Alerts for record low prices, kept right while listings arrive late or twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_history.operators.market import record_lows
from catalog_history.operators.snapshot import latest_copy
from catalog_history.streaming.ingest import Landing, run_until_caught_up, table_stream

DECISIONS = (
    "product_id long, decided_in long, "
    "alerts array<struct<run_epoch: long, price: int, previous_low: int, previous_low_epoch: long>>")


def record_low_prices(spark: SparkSession, tables_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every observation below all earlier prices of its product, from listings read as a stream.

    A micro-batch decides anew about the products in it, from all their observations so far, and
    what it decides replaces earlier decisions. So a late page can add, correct or withdraw
    alerts. A replayed micro-batch overwrites its own partitions.
    """
    stream = table_stream(spark, tables_dir, "listings", max_files_per_trigger)
    names = ("run_epoch", "id", "page_cursor", "page_position", "price")
    seen = Landing(spark, f"{root}/observations", T.StructType([stream.schema[c] for c in names]))
    decided = Landing(spark, f"{root}/alerts", T.StructType.fromDDL(DECISIONS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen.put(latest_copy(batch.select(*names), ["price"]), batch_id=batch_id)
        products = batch.select("id").distinct()
        prices = latest_copy(seen.rows().join(products, "id", "left_semi"), ["price"])
        lows = record_lows(prices.withColumnRenamed("id", "product_id")).groupBy("product_id").agg(
            F.collect_list(F.struct("run_epoch", "price", "previous_low", "previous_low_epoch")).alias("alerts"))
        # A product without alerts gets a row too: it withdraws those from before.
        decided.put(products.withColumnRenamed("id", "product_id").join(lows, "product_id", "left").withColumn("decided_in", F.lit(batch_id)), batch_id=batch_id)

    run_until_caught_up(stream, handle, f"{root}/checkpoint")
    latest = decided.rows().groupBy("product_id").agg(F.max_by("alerts", "decided_in").alias("alerts"))
    return latest.select("product_id", F.inline("alerts"))
