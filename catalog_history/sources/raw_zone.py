"""Raw CSV zone and curated Parquet zone.

The raw zone keeps each run's flattened snapshot as CSV with a header, one
folder per run named by its epoch. The CSV dialect is chosen so that text
round-trips exactly: quotes are escaped by doubling, embedded newlines are
allowed (multi-line read), edge spaces are kept, and null is written as a
marker distinct from the empty string, so ``NA`` and ``""`` stay text. Text that
begins with a backslash gets another one in the file, so none looks like the marker.
Nested values are stored as JSON text. Reading always applies a declared
schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_history.functions.nested import drop_nested_keys, flatten_amplitude, hoist_quantity_sold

# Written for a null value; an empty string is written as "" and stays empty.
NULL_MARKER = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": ""}

RAW_SNAPSHOT = T.StructType(
    [
        T.StructField("run_epoch", T.LongType()),
        T.StructField("page_cursor", T.IntegerType()),
        T.StructField("page_position", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("original_price", T.IntegerType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("discount", T.IntegerType()),
        T.StructField("discount_rate", T.IntegerType()),
        T.StructField("rating_average", T.DoubleType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("availability", T.IntegerType()),
        T.StructField("seller_type", T.StringType()),
        T.StructField("quantity_sold_value", T.IntegerType()),
        T.StructField("primary_category_name", T.StringType()),
        T.StructField("category_l1_name", T.StringType()),
        T.StructField("category_l2_name", T.StringType()),
        T.StructField("category_l3_name", T.StringType()),
        T.StructField("is_imported", T.BooleanType()),
        T.StructField("offers", T.StringType()),
    ]
)


def flatten_listing_rows(listings: DataFrame, quantity_offset: int = 0) -> DataFrame:
    """Flatten decoded listings for the raw zone.

    impression_info and badges_new are removed at every depth, quantity sold
    is hoisted, amplitude fields are lifted, and nested values that remain
    (offers) become JSON text.
    """
    df = drop_nested_keys(listings)
    df = hoist_quantity_sold(df, quantity_offset)
    df = flatten_amplitude(df)
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    # Null members are written out, so the text mirrors the value's structure.
    return df.withColumns({c: F.to_json(F.col(c), {"ignoreNullFields": "false"}) for c in nested})


def _texts(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]


def _escaped(df: DataFrame) -> DataFrame:
    """Put a backslash before texts that begin with one."""
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), r"^\\", r"\\\\") for c in _texts(df)})


def _unescaped(df: DataFrame) -> DataFrame:
    """Undo :func:`_escaped`."""
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), r"^\\\\", r"\\") for c in _texts(df)})


def write_raw_csv(df: DataFrame, path: str, run_col: str = "run_epoch") -> str:
    """Write one CSV folder per run, ``<path>/run_epoch=<epoch>/``; returns ``path``."""
    _escaped(df).write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy(run_col).csv(path)
    return path


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_SNAPSHOT) -> DataFrame:
    """Read raw CSV back with a declared schema (the run column comes from the folder name)."""
    return _unescaped(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path))


def write_snapshot_file(df: DataFrame, folder: str, name: str) -> str:
    """Write one snapshot as ``<folder>/<name>`` (a CSV folder) and return the name."""
    _escaped(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{folder}/{name}")
    return name


def read_snapshot_file(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return _unescaped(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(f"{folder}/{name}"))


def write_curated(df: DataFrame, root: str, table: str, batch_col: str = "run_epoch") -> str:
    """Write one table's projection, one folder per batch: ``<root>/<table>/batch=<epoch>``.

    Dynamic partition overwrite replaces exactly the batches present in
    ``df``, so re-running a run replaces only that run's output. Returns the
    table folder.
    """
    path = f"{root}/{table}"
    (
        df.withColumnRenamed(batch_col, "batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )
    return path
