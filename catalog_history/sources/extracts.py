"""The raw extract of landed pages: every product element as served, in Spark's VARIANT type.

A VARIANT keeps each member with its own type and exact name. So unknown members,
and names that differ only by case, come through without a schema for all elements
being inferred. The typed snapshot is read from the extract, and one extract feeds
both the dimension and the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_history.schemas import AMPLITUDE_FIELDS, FLAT_PAGE_ROW
from catalog_history.sources.pages import ELEMENT_SCHEMA, explode_elements

PLACE = ("page_key", "run_epoch", "page_cursor", "page_position")


def write_extract(checked: DataFrame, path: str) -> DataFrame:
    """Store the elements of valid pages, one folder per run; returns them read back.

    ``checked`` is the result of ``check_pages``. Of an element that names a member
    twice, only the known members are kept, each with its last value.
    """
    known = F.to_json(F.from_json("element", ELEMENT_SCHEMA))
    product = F.coalesce(F.try_parse_json("element"), F.try_parse_json(known))
    elements = explode_elements(checked).select(*PLACE, product.alias("product"))
    elements.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_epoch").parquet(path)
    return read_extract(checked.sparkSession, path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    schema = "page_key long, page_cursor int, page_position int, product variant, run_epoch long"
    return spark.read.schema(schema).parquet(path).select(*PLACE, "product")


def typed_rows(extract: DataFrame, quantity_offset: int = 4) -> DataFrame:
    """The flat, typed snapshot of an extract.

    Whole numbers may be written as floats. Quantity sold is raised by
    ``quantity_offset``. The seller type is that of the amplitude, even if null.
    """
    def member(path: str, kind: str) -> Column:
        return F.try_variant_get("product", f"$.{path}", kind)

    def whole(path: str) -> Column:
        value = member(path, "double")
        return F.when(value == F.floor(value), value.cast("long")).cast("int")

    columns = {c: F.col(c) for c in PLACE} | {
        "product_id": member("id", "bigint"),
        "name": member("name", "string"),
        "rating_average": member("rating_average", "double"),
        "quantity_sold_value": whole("quantity_sold.value") + F.lit(quantity_offset),
    }
    for f in AMPLITUDE_FIELDS:
        columns[f] = member(f"visible_impression_info.amplitude.{f}", "boolean" if f == "is_imported" else "string")
    return extract.select(*[columns.get(f.name, whole(f.name)).cast(f.dataType).alias(f.name) for f in FLAT_PAGE_ROW])
