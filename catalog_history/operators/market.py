"""Reports on prices, promotions, sellers and sales over the crawl history.

Listing rows are first reduced to one observation per product and run. Windows
then see one product's observations, as many as there were runs at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_history.functions.nested import amplitude_field
from catalog_history.functions.scalar import SECONDS_PER_DAY, epoch_of_key, epoch_to_day
from catalog_history.operators.facts import point_in_time_versions
from catalog_history.operators.snapshot import drop_repeats, latest_copy


def _quantity() -> Column:
    return F.coalesce("quantity_sold.value", F.lit(0)).cast("long").alias("quantity")


def promotion_periods(listings: DataFrame) -> DataFrame:
    """Unbroken series of discounted observations of each product.

    A series ends with the next observation without a discount; runs that did not
    see the product don't break it. Units sold are the quantity at its end minus
    that at its start.
    """
    seen = latest_copy(
        listings.select("run_epoch", "page_cursor", "page_position", "id", "price", "discount", "discount_rate", "quantity_sold"),
        ["price", "discount", "discount_rate", "quantity_sold"],
    )
    in_order = Window.partitionBy("id").orderBy("run_epoch")
    discounted = F.coalesce(F.col("discount") > 0, F.lit(False))
    # The number of undiscounted observations so far is the same throughout a series, and only there.
    marked = seen.select(
        "id", "run_epoch", "price", "discount_rate", _quantity(), discounted.alias("discounted"),
        F.sum((~discounted).cast("int")).over(in_order).alias("series"),
        F.lead("run_epoch").over(in_order).isNull().alias("is_last"),
    )
    return marked.where("discounted").groupBy(F.col("id").alias("product_id"), "series").agg(
        F.min("run_epoch").alias("first_run"),
        F.max("run_epoch").alias("last_run"),
        F.count("*").alias("n_runs"),
        F.min("price").alias("lowest_price"),
        F.max("discount_rate").alias("highest_discount_rate"),
        (F.max_by("quantity", "run_epoch") - F.min_by("quantity", "run_epoch")).alias("units_sold"),
        F.max("is_last").alias("is_open"),
    ).drop("series")


def best_sellers(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products of each top-level category that sold the most units between their first and last observation.

    Name and category are those of the last observation. Equal units go by product.
    Spark keeps the best ``k`` of each category in every task before it moves any row,
    so a category with most of the products does not fill one task.
    """
    seen = latest_copy(
        listings.select("run_epoch", "page_cursor", "page_position", "id", "name", "quantity_sold",
                        amplitude_field("category_l1_name", listings.schema).alias("category_l1_name")),
        ["name", "quantity_sold", "category_l1_name"],
    )
    sold = seen.select("id", "run_epoch", "name", "category_l1_name", _quantity()).groupBy(F.col("id").alias("product_id")).agg(
        F.max(F.struct("run_epoch", "name", "category_l1_name", "quantity")).alias("last"), F.min(F.struct("run_epoch", "quantity")).alias("first"))
    units = sold.select("last.category_l1_name", "product_id", "last.name", (F.col("last.quantity") - F.col("first.quantity")).alias("units"))
    rank = F.row_number().over(Window.partitionBy("category_l1_name").orderBy(F.desc("units"), "product_id"))
    return units.withColumn("rank", rank).where(F.col("rank") <= k).select("category_l1_name", "rank", "product_id", "name", "units")


def offer_seller_share(listings: DataFrame) -> DataFrame:
    """Each seller's share of all offers in each run; offers without a seller count as one seller."""
    rows = drop_repeats(listings.select("run_epoch", "page_cursor", "page_position", "offers.seller_id"))
    sellers = rows.select("run_epoch", F.explode("seller_id").alias("seller_id")).groupBy("run_epoch", "seller_id").agg(F.count("*").alias("n_offers"))
    total = sellers.groupBy("run_epoch").agg(F.sum("n_offers").alias("_all"))
    return sellers.join(total, "run_epoch").select("run_epoch", "seller_id", "n_offers", (F.col("n_offers") / F.col("_all")).alias("share"))


def category_revenue_per_day(facts: DataFrame, dim: DataFrame, quantity_offset: int = 4) -> DataFrame:
    """Units sold and revenue per day and top-level category.

    A fact's units are what was sold since the product's fact before it, at the fact's own
    price, in the category that the product had then. A product's first fact has none.
    """
    quantity = F.coalesce(F.col("quantity_sold_value") - quantity_offset, F.lit(0)).cast("long")
    before = F.lag(quantity).over(Window.partitionBy("product_id").orderBy(epoch_of_key("snapshot_key"), "snapshot_key"))
    sold = facts.select("snapshot_key", "ingestion_date", "price", (quantity - before).alias("units")).where("units is not null")
    categories = dim.select(F.col("product_sk").alias("version_sk"), "category_l1_name")
    versions = point_in_time_versions(facts, dim).join(categories, "version_sk", "left").select("snapshot_key", "product_id", "category_l1_name")
    return sold.join(versions, "snapshot_key").groupBy("ingestion_date", "category_l1_name").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("price")).alias("revenue"),
    )


def category_price_index(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Daily price level of each top-level category, 100 on its first day.

    A day's index follows the geometric mean of the price ratios of those products that the
    category also had on its day before; without any it stays. Prices are those of a product's
    last observation of the day. Archived snapshots fill in runs that the listings don't hold.
    """
    served = listings.select("run_epoch", F.col("id").alias("product_id"), F.struct(
        F.lit(1).alias("source"), F.col("page_cursor").cast("long").alias("major"), F.col("page_position").cast("long").alias("minor"), "price",
        amplitude_field("category_l1_name", listings.schema).alias("category_l1_name")).alias("row"))
    archived = snapshots.select("run_epoch", "product_id", F.struct(
        F.lit(0).alias("source"), F.col("row_number").alias("major"), F.lit(0).cast("long").alias("minor"), "price", "category_l1_name").alias("row"))
    seen = served.unionByName(archived).groupBy("run_epoch", "product_id").agg(F.max("row").alias("row")).where("row.price > 0")
    day = F.floor(F.col("run_epoch") / SECONDS_PER_DAY)
    daily = seen.groupBy("product_id", day.alias("day")).agg(F.max_by("row", "run_epoch").alias("row"))
    of_product = Window.partitionBy("product_id", "category_l1_name").orderBy("day")
    priced = daily.select("product_id", "day", "row.category_l1_name", F.ln("row.price").alias("level")).select(
        "day", "category_l1_name", F.lag("day").over(of_product).alias("since"), (F.col("level") - F.lag("level").over(of_product)).alias("rise"))
    # From here on there are few rows: one per category, day and day before.
    steps = priced.groupBy("category_l1_name", "day", "since").agg(F.count("*").alias("n"), F.sum("rise").alias("rise"))
    in_category = Window.partitionBy("category_l1_name").orderBy("day")
    matched = F.col("since") == F.max("day").over(in_category.rangeBetween(Window.unboundedPreceding, -1))
    days = steps.withColumn("matched", matched).groupBy("category_l1_name", "day").agg(
        F.sum("n").alias("n_products"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("n"))), F.lit(0)).alias("n_matched"),
        F.sum(F.when(F.col("matched"), F.col("rise"))).alias("rise"),
    )
    level = F.sum(F.coalesce(F.col("rise") / F.col("n_matched"), F.lit(0.0))).over(in_category)
    return days.select(epoch_to_day(F.col("day") * SECONDS_PER_DAY).alias("ingestion_date"), "category_l1_name", "n_products", "n_matched",
                       (100 * F.exp(level)).alias("price_index"))


def promotion_effect(listings: DataFrame) -> DataFrame:
    """How fast products sell at a discount and at full price, per top-level category.

    The time between two observations of a product counts as discounted if the first one was.
    Only products with both kinds of time count, each with its own rates of units a day.
    """
    seen = latest_copy(
        listings.select("run_epoch", "page_cursor", "page_position", "id", "discount", "quantity_sold.value",
                        amplitude_field("category_l1_name", listings.schema).alias("category_l1_name")),
        ["discount", "value", "category_l1_name"],
    ).where("value is not null and discount is not null")
    in_order = Window.partitionBy("id").orderBy("run_epoch")
    spans = seen.select(
        "id", "run_epoch", "category_l1_name", (F.col("discount") > 0).alias("discounted"),
        (F.lead("value").over(in_order).cast("long") - F.col("value")).alias("units"),
        ((F.lead("run_epoch").over(in_order) - F.col("run_epoch")) / SECONDS_PER_DAY).alias("days"),
    )

    def rate(kind: Column) -> Column:
        return F.sum(F.when(kind, F.col("units"))) / F.sum(F.when(kind, F.col("days")))

    products = spans.groupBy("id").agg(
        F.max(F.struct("run_epoch", "category_l1_name")).alias("last"),
        rate(F.col("discounted")).alias("discounted"), rate(~F.col("discounted")).alias("full_price"),
    ).where("discounted is not null and full_price is not null")
    return products.groupBy("last.category_l1_name").agg(
        F.count("*").alias("n_products"), F.avg("discounted").alias("discounted_rate"), F.avg("full_price").alias("full_price_rate"),
    ).withColumn("effect", F.try_divide("discounted_rate", "full_price_rate"))


def record_lows(observations: DataFrame) -> DataFrame:
    """Observations whose price is below every earlier one of the product.

    ``observations`` has product_id, run_epoch and price, once per product and run.
    """
    before = Window.partitionBy("product_id").orderBy("run_epoch").rowsBetween(Window.unboundedPreceding, -1)
    lows = observations.where("price is not null").withColumn("low", F.min(F.struct("price", "run_epoch")).over(before))
    return lows.where("price < low.price").select(
        "product_id", "run_epoch", "price", F.col("low.price").alias("previous_low"), F.col("low.run_epoch").alias("previous_low_epoch"))
