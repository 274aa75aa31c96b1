"""Streams end where the batch jobs do, also after a restart."""

from pyspark.sql import functions as F

from catalog_history.plans import catalog
from catalog_history.session import Tables, new_work_dir
from catalog_history.streaming import events, ingest


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_facts_equal_batch_facts(spark, sf0001):
    t = Tables(spark, sf0001)
    root = new_work_dir(spark, "test_stream_facts")
    first = ingest.streaming_fact_append(spark, sf0001, root, t.shop_runs, t.product_allowlist, t.dim_product_history)
    expected = catalog.daily_fact_load(spark, sf0001).join(
        t.fact_sales_history.select("snapshot_key"), "snapshot_key", "left_anti"
    )
    assert _sorted(first) == _sorted(expected.select(*first.columns))
    # A restart over the same checkpoint applies nothing twice.
    again = ingest.streaming_fact_append(spark, sf0001, root, t.shop_runs, t.product_allowlist, t.dim_product_history)
    assert _sorted(again) == _sorted(first)


def test_landed_runs_are_dealt_to_few_tasks(spark):
    path = new_work_dir(spark, "test_landing")
    rows = spark.range(800).selectExpr("id", "id % 4 run_epoch").repartition(8)
    landed = ingest.Landing(spark, path, rows.schema, "run_epoch")
    landed.put(rows, batch_id=0)
    # Without an exchange by run, each of the eight tasks sorts and writes rows of all four runs.
    assert len(landed.rows().inputFiles()) == 4
    assert sorted(r.id for r in landed.rows().collect()) == list(range(800))


def test_incremental_ingest_equals_batch_refreshes(spark, sf0001):
    t = Tables(spark, sf0001)
    root = new_work_dir(spark, "test_ingest")
    dim, facts = ingest.incremental_ingest(
        spark, sf0001, root, t.shop_runs, t.product_allowlist, t.category_fixes, t.dim_product_history,
        t.fact_sales_history,
    )
    batch = catalog.scd2_refresh_all_runs(spark, sf0001)
    cols = [c for c in dim.columns if c != "product_sk"]
    assert _sorted(dim.select(*cols)) == _sorted(batch.select(*cols))
    assert facts.select("snapshot_key").distinct().count() == facts.count()
    dim2, _ = ingest.incremental_ingest(
        spark, sf0001, root, t.shop_runs, t.product_allowlist, t.category_fixes, t.dim_product_history,
        t.fact_sales_history,
    )
    assert _sorted(dim2) == _sorted(dim)


def test_stream_page_validation_equals_batch(spark, sf0001):
    rows, quarantine = ingest.streaming_page_validation(spark, sf0001, new_work_dir(spark, "test_pages"))
    assert _sorted(rows) == _sorted(catalog.land_raw_pages(spark, sf0001))
    invalid = catalog.validate_pages(spark, sf0001).where(~F.col("is_valid"))
    assert sorted(r.page_key for r in quarantine.collect()) == sorted(r.page_key for r in invalid.collect())


def test_event_history_stream_equals_batch(spark, sf0001):
    root = new_work_dir(spark, "test_events")
    streamed = events.stream_user_event_history(spark, sf0001, root)
    batch = events.user_event_history(Tables(spark, sf0001).events)
    assert _sorted(streamed) == _sorted(batch)
    assert _sorted(events.stream_user_event_history(spark, sf0001, root)) == _sorted(batch)


def test_event_history_rules(spark):
    # Made-up events: user 1 changes type, skips a null day, repeats; user 2 starts with no type.
    rows = [
        (1, "2025-03-01 10:00:00", 1, "view"),
        (2, "2025-03-01 12:00:00", 1, "cart"),
        (3, "2025-03-02 09:00:00", 1, None),
        (4, "2025-03-03 09:00:00", 1, "cart"),
        (5, "2025-03-04 09:00:00", 1, "buy"),
        (6, "2025-03-01 09:00:00", 2, None),
        (7, "2025-03-02 09:00:00", 2, "view"),
    ]
    df = spark.createDataFrame(rows, "event_id bigint, ts string, user_id bigint, event_type string").withColumn(
        "ts", F.to_timestamp_ntz("ts")
    )
    got = sorted(tuple(r) for r in events.user_event_history(df).collect())
    d = {"01": 1740787200, "04": 1741046400}
    assert got == [
        (1, "buy", d["04"], None, True),
        (1, "cart", d["01"], d["04"], False),
        (2, None, d["01"], None, True),
    ]


def test_ingest_with_late_pages_and_a_restart_equals_batch(spark, sf0001):
    """Listings arrive file by file in landing order (late pages after later runs), with a stop halfway."""
    import os
    import tempfile

    t = Tables(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = f"{landing}/listings.parquet"
    day = F.floor(F.unix_seconds("landed_at") / 86400)
    days = sorted(r[0] for r in t.listings.select(day.alias("d")).distinct().collect())
    chunks = [days[i : i + 4] for i in range(0, len(days), 4)]
    root = new_work_dir(spark, "test_late_ingest")

    def land(part):
        for k, ds in part:
            rows = t.listings.where(day.isin(ds)).coalesce(1)
            rows.write.mode("overwrite").parquet(f"{landing}/tmp{k}")
            f = [x for x in os.listdir(f"{landing}/tmp{k}") if x.endswith(".parquet")][0]
            os.makedirs(folder, exist_ok=True)
            os.replace(f"{landing}/tmp{k}/{f}", f"{folder}/chunk-{k:03d}.parquet")

    def run():
        return ingest.incremental_ingest(
            spark, landing, root, t.shop_runs, t.product_allowlist, t.category_fixes, t.dim_product_history,
            t.fact_sales_history, max_files_per_trigger=1,
        )

    half = len(chunks) // 2
    land(list(enumerate(chunks))[:half])
    run()
    land(list(enumerate(chunks))[half:])
    dim, facts = run()
    batch_dim = catalog.scd2_refresh_all_runs(spark, sf0001)
    cols = [c for c in dim.columns if c != "product_sk"]
    assert _sorted(dim.select(*cols)) == _sorted(batch_dim.select(*cols))
    batch_facts = catalog.daily_fact_load(spark, sf0001)
    fcols = [c for c in facts.columns if c != "product_sk"]
    assert _sorted(facts.select(*fcols)) == _sorted(batch_facts.select(*fcols))
