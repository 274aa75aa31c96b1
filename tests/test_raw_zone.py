"""The raw CSV zone round-trips text exactly; conforming text rows to declared types."""

import tempfile

import pytest
from pyspark.sql import types as T

from catalog_history.operators.conform import conform_schema
from catalog_history.sources.raw_zone import read_raw_csv, write_raw_csv

SCHEMA = T.StructType(
    [
        T.StructField("run_epoch", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

# Made-up product names covering every CSV hazard.
NAMES = [
    "plain",
    "comma, inside",
    'quote "inside"',
    "line\nbreak",
    "  edge spaces  ",
    "NA",
    "",
    None,
    "Sổ tay bìa cứng",
    "\\N literal",
    "\\N",
    "\\",
    "\\\\N",
]


def test_csv_round_trip_keeps_text(spark):
    rows = [(1717261200 + (i % 2), i, n, i * 1000 if i % 3 else None, 4.7) for i, n in enumerate(NAMES)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = write_raw_csv(df, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw")
    back = read_raw_csv(spark, path, SCHEMA)
    got = sorted((r.run_epoch, r.id, r.name, r.price, r.rating) for r in back.collect())
    assert got == sorted(rows, key=lambda r: (r[0], r[1]))


def test_conform_schema_types_text(spark):
    text = spark.createDataFrame(
        [("14.0", "NA", "4.5", "true"), ("", "", "", ""), ("7", "  x ", "1e3", "false")],
        "n string, s string, d string, b string",
    )
    target = T.StructType(
        [T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType()),
         T.StructField("d", T.DoubleType()), T.StructField("b", T.BooleanType())]
    )
    got = [tuple(r) for r in conform_schema(text, target).collect()]
    assert got == [(14, "NA", 4.5, True), (None, "", None, None), (7, "  x ", 1000.0, False)]


def test_conform_schema_rejects_fractions(spark):
    text = spark.createDataFrame([("14.5",)], "n string")
    with pytest.raises(Exception, match="fractional"):
        conform_schema(text, T.StructType([T.StructField("n", T.IntegerType())])).collect()


def test_curated_rerun_replaces_only_that_run(spark):
    from catalog_history.sources.raw_zone import write_curated

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "run_epoch bigint, v string")
    path = write_curated(first, root, "fact_sales")
    again = spark.createDataFrame([(2, "z")], "run_epoch bigint, v string")
    write_curated(again, root, "fact_sales")
    got = sorted((r.batch, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (1, "b"), (2, "z")]
