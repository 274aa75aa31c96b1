"""Sales snapshot facts: linking facts to dimension versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_history.functions.scalar import epoch_of_key
from catalog_history.operators.dimension import active_keys
from catalog_history.schemas import FACT_COLUMNS


def rekey_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Point every fact at its product's active version.

    The active version is the active row with the greatest valid_from, then
    key. A fact whose product has no active version keeps its stored key.
    The lookup side has one row per product; the join is left, so the fact
    count never changes.
    """
    keys = active_keys(dim)
    return facts.join(keys, "product_id", "left").select(
        *[
            F.coalesce(F.col("active_sk"), F.col("product_sk")).alias("product_sk")
            if c == "product_sk"
            else F.col(c)
            for c in facts.columns
        ]
    )


def surrogate_lookup(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Each fact with its stored key and the key of its product's active version."""
    keys = active_keys(dim)
    return facts.join(keys, "product_id", "left").select(
        "snapshot_key",
        "product_id",
        F.col("product_sk").alias("stored_sk"),
        F.col("active_sk").alias("current_sk"),
    )


def point_in_time_versions(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Each fact with the version valid when its snapshot was taken.

    The snapshot epoch is read from the key. The join is an equi-join on the
    product with a range condition, so each fact only meets its own product's
    versions; ties go to the greatest valid_from, then key.
    """
    f = facts.select(
        "snapshot_key",
        "product_id",
        F.col("product_sk").alias("current_sk"),
        epoch_of_key("snapshot_key").alias("run_epoch"),
    )
    d = dim.select(
        F.col("product_id").alias("_d_pid"),
        F.col("product_sk").alias("_d_sk"),
        F.col("valid_from").alias("_d_from"),
        F.col("valid_to").alias("_d_to"),
    )
    cond = (
        (f["product_id"] == d["_d_pid"])
        & (d["_d_from"] <= f["run_epoch"])
        & (d["_d_to"].isNull() | (f["run_epoch"] < d["_d_to"]))
    )
    j = f.join(d, cond, "left")
    best = j.groupBy("snapshot_key").agg(
        F.first("product_id").alias("product_id"),
        F.first("run_epoch").alias("run_epoch"),
        F.first("current_sk", ignorenulls=True).alias("current_sk"),
        F.max(F.struct("_d_from", "_d_sk")).alias("_v"),
    )
    return best.select(
        "snapshot_key",
        "product_id",
        "run_epoch",
        F.col("_v._d_sk").alias("version_sk"),
        "current_sk",
    )


def orphan_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose product or key does not resolve in the dimension, with the first reason."""
    products = dim.select(F.col("product_id").alias("_known_pid")).distinct()
    # The least and greatest product holding each key: enough to tell whether
    # any row of the key names another product, without collecting a group.
    keys = dim.groupBy(F.col("product_sk").alias("_sk")).agg(
        F.min("product_id").alias("_sk_min_pid"), F.max("product_id").alias("_sk_max_pid")
    )
    j = facts.join(products, facts["product_id"] == products["_known_pid"], "left").join(
        keys, F.col("product_sk") == F.col("_sk"), "left"
    )
    reason = (
        F.when(F.col("_known_pid").isNull(), F.lit("unknown_product"))
        .when(F.col("product_sk").isNull(), F.lit("null_key"))
        .when(F.col("_sk").isNull(), F.lit("dangling_key"))
        .when(
            ~F.col("_sk_min_pid").eqNullSafe(F.col("product_id"))
            | ~F.col("_sk_max_pid").eqNullSafe(F.col("product_id")),
            F.lit("wrong_product"),
        )
    )
    return j.select("snapshot_key", "product_id", "product_sk", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def version_sales_summary(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Sales per product version valid when each snapshot was taken."""
    linked = point_in_time_versions(facts, dim).where(F.col("version_sk").isNotNull())
    f = facts.select("snapshot_key", "price", "quantity_sold_value")
    j = linked.join(f, "snapshot_key")
    return j.groupBy(F.col("version_sk").alias("product_sk"), "product_id").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.max("quantity_sold_value").alias("max_quantity_sold_value"),
    )


def latest_fact_per_product(facts: DataFrame) -> DataFrame:
    """Each product's latest fact: greatest ingestion_date, then snapshot_key."""
    others = [c for c in FACT_COLUMNS if c not in ("ingestion_date", "snapshot_key", "product_id")]
    return facts.groupBy("product_id").agg(
        F.max(F.struct("ingestion_date", "snapshot_key", *others)).alias("_f")
    ).select("product_id", "_f.*")


def current_catalog(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Each product's active version with its most recent sales snapshot."""
    cur = (
        dim.where(F.col("is_active"))
        .groupBy("product_id")
        .agg(F.max(F.struct("valid_from", "product_sk", "name", "original_price", "availability", "primary_category_name")).alias("_v"))
        .select(
            "product_id",
            "_v.product_sk",
            "_v.name",
            "_v.original_price",
            "_v.availability",
            "_v.primary_category_name",
        )
    )
    last = latest_fact_per_product(facts).select(
        "product_id",
        "price",
        "discount_rate",
        "rating_average",
        "quantity_sold_value",
        F.col("ingestion_date").alias("last_fact_date"),
    )
    return cur.join(last, "product_id", "left")


def version_drift(facts: DataFrame, stored_dim: DataFrame, dim: DataFrame) -> DataFrame:
    """Per run, how the stored facts' keys stand against their products' active versions.

    ``dim`` is ``stored_dim`` after later merges. A version added by these has a key that
    no fact can have been given, so a stored key that equals it by chance has drifted too.
    """
    last_key = stored_dim.select(F.coalesce(F.max("product_sk"), F.lit(0))).scalar()
    keys = active_keys(dim)
    j = facts.select("product_id", "product_sk", epoch_of_key("snapshot_key").alias("run_epoch")).join(keys, "product_id", "left")
    state = (
        F.when(F.col("active_sk").isNull(), "n_no_version")
        .when(F.col("product_sk").isNull(), "n_unkeyed")
        .when((F.col("product_sk") == F.col("active_sk")) & (F.col("active_sk") <= last_key), "n_current")
        .otherwise("n_drifted")
    )
    counts = ("n_current", "n_drifted", "n_unkeyed", "n_no_version")
    return j.select("run_epoch", state.alias("state")).groupBy("run_epoch").agg(
        F.count("*").alias("n_facts"), *[F.count_if(F.col("state") == c).alias(c) for c in counts])
