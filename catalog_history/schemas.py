"""Declared schemas of the warehouse tables and the names of tracked attributes."""

from pyspark.sql import types as T

# Attributes whose change opens a new version of a product, in report order.
TRACKED = (
    "name",
    "original_price",
    "availability",
    "primary_category_name",
    "category_l1_name",
    "category_l2_name",
    "category_l3_name",
)

CATEGORY_FIELDS = (
    "primary_category_name",
    "category_l1_name",
    "category_l2_name",
    "category_l3_name",
)

# Fields lifted out of visible_impression_info.amplitude.
AMPLITUDE_FIELDS = CATEGORY_FIELDS + ("seller_type", "is_imported")

DIMENSION = T.StructType(
    [
        T.StructField("product_sk", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("original_price", T.IntegerType()),
        T.StructField("availability", T.IntegerType()),
        T.StructField("primary_category_name", T.StringType()),
        T.StructField("category_l1_name", T.StringType()),
        T.StructField("category_l2_name", T.StringType()),
        T.StructField("category_l3_name", T.StringType()),
        T.StructField("ingestion_dt_unix", T.LongType()),
        T.StructField("ingestion_date", T.TimestampNTZType()),
        T.StructField("valid_from", T.LongType()),
        T.StructField("valid_to", T.LongType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

DIMENSION_COLUMNS = tuple(f.name for f in DIMENSION.fields)
# The thirteen columns a snapshot loads into the dimension (no surrogate key).
DIMENSION_LOAD_COLUMNS = DIMENSION_COLUMNS[1:]

FACT = T.StructType(
    [
        T.StructField("snapshot_key", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_sk", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("discount", T.IntegerType()),
        T.StructField("discount_rate", T.IntegerType()),
        T.StructField("rating_average", T.DecimalType(38, 18)),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("quantity_sold_value", T.IntegerType()),
        T.StructField("ingestion_date", T.TimestampNTZType()),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACT.fields)

# The flat, typed snapshot made from one landed page element.
FLAT_PAGE_ROW = T.StructType(
    [
        T.StructField("page_key", T.LongType()),
        T.StructField("run_epoch", T.LongType()),
        T.StructField("page_cursor", T.IntegerType()),
        T.StructField("page_position", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("original_price", T.IntegerType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("discount", T.IntegerType()),
        T.StructField("discount_rate", T.IntegerType()),
        T.StructField("rating_average", T.DoubleType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("availability", T.IntegerType()),
        T.StructField("quantity_sold_value", T.IntegerType()),
        T.StructField("primary_category_name", T.StringType()),
        T.StructField("category_l1_name", T.StringType()),
        T.StructField("category_l2_name", T.StringType()),
        T.StructField("category_l3_name", T.StringType()),
        T.StructField("seller_type", T.StringType()),
        T.StructField("is_imported", T.BooleanType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema in DDL form, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
