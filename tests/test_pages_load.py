"""Landed pages to a star schema, by way of one raw extract."""

import json
import tempfile

from pyspark.sql import functions as F

from catalog_history.operators.dimension import merge_history
from catalog_history.operators.facts import rekey_facts
from catalog_history.plans import catalog, pages_load
from catalog_history.schemas import DIMENSION, FACT_COLUMNS, TRACKED
from catalog_history.session import Tables
from catalog_history.sources import extracts
from catalog_history.sources.pages import check_pages, distinct_pages
from catalog_history.sources.warehouse import Warehouse


def _rows(df):
    return sorted(map(str, df.collect()))


def test_extract_keeps_unknown_members_and_their_case(spark):
    # Invented elements: names that differ by case, an unknown nested member, a member named twice.
    elements = ['{"id":1,"Name":"x","name":"y","extra":{"a":[1,null]}}', '{"id":2,"name":"a","name":"b","price":149000.0}']
    body = '{"data":[' + ",".join(elements) + "]}"
    pages = spark.createDataFrame([(1, 7, 0, 200, body)], "page_key long, run_epoch long, page_cursor int, http_status int, body string").withColumns(
        {c: F.current_timestamp() for c in ("fetched_at", "landed_at")})
    extract = extracts.write_extract(check_pages(pages), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/extract")
    kept = {r.page_position: json.loads(r.text) for r in extract.select("page_position", F.to_json("product").alias("text")).collect()}
    assert kept[0] == json.loads(elements[0])
    assert [(r.product_id, r.name, r.price) for r in extracts.typed_rows(extract).orderBy("product_id").collect()] == [(1, "y", None), (2, "b", 149000)]


def test_extract_gives_the_landed_rows(spark, odd, sf001):
    for folder in (odd, sf001):
        checked = check_pages(distinct_pages(Tables(spark, folder).listing_pages))
        extract = extracts.write_extract(checked, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/extract")
        assert _rows(extracts.typed_rows(extract)) == _rows(catalog.land_raw_pages(spark, folder))


def test_warehouse_from_pages_equals_one_plan(spark, sf0001):
    t = Tables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    found = _rows(pages_load.load_pages(wh, t.listing_pages, t.shop_runs, f"{wh.root}/landing"))
    snapshots = pages_load.run_snapshots(catalog.land_raw_pages(spark, sf0001)).cache()
    first = snapshots.agg(F.min("run_epoch")).first()[0]
    refresh = F.col("run_epoch").isin([r.run_epoch for r in t.shop_runs.where("flow = 'scd2_refresh'").collect()])
    dim = merge_history(spark.createDataFrame([], DIMENSION),
                        snapshots.where(refresh | (F.col("run_epoch") == first)).select("run_epoch", "product_id", *TRACKED))
    facts = rekey_facts(pages_load.fact_projection(snapshots.where(~refresh | (F.col("run_epoch") == first)), 0), dim)
    without_key = [c for c in FACT_COLUMNS if c != "product_sk"]
    assert _rows(wh.facts().select(*without_key)) == _rows(facts.select(*without_key))
    columns = [c for c in DIMENSION.names if c != "product_sk"]
    assert _rows(wh.dimension().select(*columns)) == _rows(dim.select(*columns))
    # The same pages again change nothing.
    assert _rows(pages_load.load_pages(wh, t.listing_pages, t.shop_runs, f"{wh.root}/again")) == found
    invalid = spark.read.parquet(f"{wh.root}/landing/quarantine")
    assert invalid.count() > 0 and invalid.where("reason is null").isEmpty()
