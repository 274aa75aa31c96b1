"""Landed listing pages: validation, quarantine and flattening of the JSON payload.

A page row carries the raw response body. Parsing is done by Spark's JSON
reader inside column expressions: the body is read once as a map of member
name to raw JSON text, so the checks (object? ``data`` present? an array?)
and the element split need no Python and no second parse of the whole body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_history.schemas import AMPLITUDE_FIELDS, FLAT_PAGE_ROW

# Member types used to read a product element. Integer members are read as
# DOUBLE so that a whole-number float such as 149000.0 still converts.
ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("original_price", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("discount_rate", T.DoubleType()),
        T.StructField("rating_average", T.DoubleType()),
        T.StructField("review_count", T.DoubleType()),
        T.StructField("availability", T.DoubleType()),
        T.StructField("seller_type", T.StringType()),
        T.StructField("quantity_sold", T.StructType([T.StructField("value", T.DoubleType())])),
        T.StructField(
            "visible_impression_info",
            T.StructType(
                [
                    T.StructField(
                        "amplitude",
                        T.StructType(
                            [
                                T.StructField(f, T.BooleanType() if f == "is_imported" else T.StringType())
                                for f in AMPLITUDE_FIELDS
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)


def _members(body: Column) -> Column:
    """The body as ``map<member, raw JSON text>``; null when it is not a JSON object."""
    return F.from_json(body, "map<string,string>")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page key with the number of times it landed.

    Rows sharing a page key are copies, so the first of each is kept.
    """
    return pages.groupBy("page_key").agg(
        F.first("run_epoch").alias("run_epoch"),
        F.first("page_cursor").alias("page_cursor"),
        F.first("http_status").alias("http_status"),
        F.first("fetched_at").alias("fetched_at"),
        F.min("landed_at").alias("landed_at"),
        F.first("body").alias("body"),
        F.count(F.lit(1)).cast("int").alias("times_landed"),
    )


def check_pages(pages: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``reason``, ``data_text`` and ``n_products`` to page rows.

    A page is valid when its status is 200 and its body is a JSON object whose
    ``data`` member is an array, possibly empty. ``reason`` names the first
    failing check: http_status, malformed, no_data, bad_data.
    """
    m = _members(F.col("body"))
    data = m["data"]
    # Read as an array, a string that merely looks like a list gives null.
    is_array = F.from_json("body", "data array<string>")["data"].isNotNull()
    # Wrapped as a list, a body with anything after its object is no single element.
    is_one = F.coalesce(F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1, F.lit(False))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(m.isNull() | ~is_one, F.lit("malformed"))
        .when(data.isNull(), F.lit("no_data"))
        .when(~is_array, F.lit("bad_data"))
    )
    checked = pages.withColumn("_m_data", data).withColumn("reason", reason)
    return checked.select(
        *pages.columns,
        F.col("reason").isNull().alias("is_valid"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("_m_data")).alias("data_text"),
        F.when(F.col("reason").isNull(), F.json_array_length(F.col("_m_data")))
        .cast("int")
        .alias("n_products"),
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """One verdict per distinct page key."""
    return check_pages(distinct_pages(pages)).select(
        "page_key", "run_epoch", "http_status", "is_valid", "reason", "n_products", "times_landed"
    )


def explode_elements(checked: DataFrame) -> DataFrame:
    """One row per element of ``data`` of each valid page, the element kept as JSON text."""
    valid = checked.where(F.col("is_valid"))
    return valid.select(
        "page_key",
        "run_epoch",
        "page_cursor",
        "fetched_at",
        "landed_at",
        F.posexplode(F.from_json(F.col("data_text"), "array<string>")).alias("page_position", "element"),
    ).withColumn("page_position", F.col("page_position").cast("int"))


def explode_payload(pages: DataFrame) -> DataFrame:
    """Each valid page's product elements, with the product id read from the element."""
    el = explode_elements(check_pages(distinct_pages(pages)))
    return el.select(
        "page_key",
        "run_epoch",
        "page_position",
        F.get_json_object("element", "$.id").cast("long").alias("product_id"),
        "element",
    )


def flatten_elements(elements: DataFrame, quantity_offset: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Typed, flat product rows from element JSON text.

    Integer members accept whole-number floats; quantity sold is hoisted and
    offset; amplitude fields are lifted, and amplitude's seller type replaces
    a top-level one even when null.
    """
    p = F.from_json(F.col("element"), ELEMENT_SCHEMA)
    e = elements.withColumn("_e", p)

    def whole(name: str) -> Column:
        v = F.col(f"_e.{name}")
        return F.when(v == F.floor(v), v.cast("long")).cast("int")

    qty = F.col("_e.quantity_sold.value")
    cols = {
        "page_key": F.col("page_key").cast("long"),
        "run_epoch": F.col("run_epoch").cast("long"),
        "page_cursor": F.col("page_cursor").cast("int"),
        "page_position": F.col("page_position").cast("int"),
        "product_id": F.col("_e.id"),
        "name": F.col("_e.name"),
        "original_price": whole("original_price"),
        "price": whole("price"),
        "discount": whole("discount"),
        "discount_rate": whole("discount_rate"),
        "rating_average": F.col("_e.rating_average"),
        "review_count": whole("review_count"),
        "availability": whole("availability"),
        "quantity_sold_value": (F.when(qty == F.floor(qty), qty.cast("long")) + F.lit(quantity_offset)).cast("int"),
    }
    for f in AMPLITUDE_FIELDS:
        cols[f] = F.col(f"_e.visible_impression_info.amplitude.{f}")
    return e.select(*(keep or []), *[cols[f.name].cast(f.dataType).alias(f.name) for f in FLAT_PAGE_ROW.fields])


def land_pages(pages: DataFrame, quantity_offset: int = 4) -> tuple[DataFrame, DataFrame]:
    """Split landed pages into flat product rows and quarantined pages with a reason."""
    checked = check_pages(distinct_pages(pages))
    rows = flatten_elements(explode_elements(checked), quantity_offset)
    quarantine = checked.where(~F.col("is_valid")).select(
        "page_key", "run_epoch", "page_cursor", "http_status", "fetched_at", "landed_at", "reason", "body"
    )
    return rows, quarantine


def payload_field_inventory(pages: DataFrame) -> DataFrame:
    """Top-level member names of served elements, how often present and how often null."""
    el = explode_elements(check_pages(distinct_pages(pages)))
    members = el.select(F.explode(F.from_json("element", "map<string,string>")).alias("field", "value"))
    return members.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.sum(F.col("value").isNull().cast("long")).alias("n_null"),
    )


def raw_elements(spark, pages: DataFrame, folder: str, quantity_offset: int = 4) -> DataFrame:
    """Every surviving member of every valid element, flattened for the raw zone.

    The element texts are landed once as JSON lines below ``folder`` (with
    the page key, run and position wrapped around them) and read back by
    Spark's JSON reader, which infers one schema over all elements, so
    unknown members pass through. impression_info and badges_new are then
    removed at every depth, quantity sold hoisted, amplitude lifted and
    remaining nested values turned to JSON text.
    """
    from catalog_history.sources.raw_zone import flatten_listing_rows

    el = explode_elements(check_pages(distinct_pages(pages)))
    lines = el.select(
        F.concat(
            F.lit('{"page_key":'), F.col("page_key").cast("string"),
            F.lit(',"run_epoch":'), F.col("run_epoch").cast("string"),
            F.lit(',"page_cursor":'), F.col("page_cursor").cast("string"),
            F.lit(',"page_position":'), F.col("page_position").cast("string"),
            F.lit(',"element":'), F.col("element"), F.lit("}"),
        ).alias("value")
    )
    lines.write.mode("errorifexists").text(folder)
    parsed = spark.read.json(folder)
    members = [f.name for f in parsed.schema["element"].dataType.fields]
    flat = parsed.select(
        "page_key", "run_epoch", "page_cursor", "page_position",
        *[F.col(f"element.`{m}`").alias(m if m != "id" else "product_id") for m in members],
    )
    return flatten_listing_rows(flat, quantity_offset)


def flatten_page_bodies(pages: DataFrame, quantity_offset: int = 0, keep: list[str] | None = None) -> DataFrame:
    """Typed product rows of page bodies, carrying the extra page columns ``keep``.

    ``pages`` needs ``page_key``, ``run_epoch``, ``page_cursor``,
    ``http_status`` and ``body``. Invalid pages give no rows.
    """
    keep = list(keep or [])
    valid = check_pages(pages).where(F.col("is_valid")).select(
        *keep,
        "page_key",
        "run_epoch",
        "page_cursor",
        F.posexplode(F.from_json(F.col("data_text"), "array<string>")).alias("page_position", "element"),
    )
    return flatten_elements(valid, quantity_offset, keep)
