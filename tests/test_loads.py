"""Warehouse jobs: refusal rules, key checks, restarts, and which files a job writes."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from catalog_history.operators.facts import rekey_facts, surrogate_lookup
from catalog_history.operators.keys import KeyViolation
from catalog_history.plans import catalog, loads, reconcile
from catalog_history.schemas import DIMENSION, FACT, FACT_COLUMNS
from catalog_history.session import Tables
from catalog_history.sources.warehouse import Warehouse


def _wh(spark, t=None):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    if t is not None:
        wh.write_dimension(t.dim_product_history)
        wh.write_facts(t.fact_sales_history)
    return wh


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(wh, table):
    """Every data file of a table with the time of its last change."""
    return {str(f): f.stat().st_mtime_ns for f in Path(wh.root, table).rglob("*.parquet")}


def test_second_initial_load_is_refused(spark, sf0001):
    t = Tables(spark, sf0001)
    wh = _wh(spark)
    dim = loads.initial_load(wh, t.listings, t.shop_runs, t.product_allowlist)
    n = dim.count()
    assert n > 0
    assert sorted(r.product_sk for r in dim.collect()) == list(range(1, n + 1))
    facts = wh.facts().collect()
    assert len(facts) == n and all(f.product_sk is not None for f in facts)
    with pytest.raises(loads.DimensionNotEmpty):
        loads.initial_load(wh, t.listings, t.shop_runs, t.product_allowlist)
    assert wh.dimension().count() == n


def test_initial_load_finishes_what_a_stopped_one_left(spark, sf0001):
    t = Tables(spark, sf0001)
    whole = _wh(spark)
    expected = _rows(loads.initial_load(whole, t.listings, t.shop_runs, t.product_allowlist)), _rows(whole.facts())
    run = int(whole.facts().first().snapshot_key.rsplit("_", 1)[1])
    for facts_left in (None, "product_id % 2 = 0"):
        wh = _wh(spark)
        loads.load_dimension(wh, t.listings, run, t.product_allowlist)
        if facts_left:
            wh.write_facts(whole.facts().where(facts_left))
        loads.initial_load(wh, t.listings, t.shop_runs, t.product_allowlist)
        assert (_rows(wh.dimension()), _rows(wh.facts())) == expected


def test_initial_load_refuses_facts_of_other_runs_and_writes_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    wh = _wh(spark)
    loads.daily_fact_load(wh, t.listings, t.shop_runs, t.product_allowlist)
    with pytest.raises(loads.DimensionNotEmpty):
        loads.initial_load(wh, t.listings, t.shop_runs, t.product_allowlist)
    assert wh.dimension().isEmpty()


def test_a_missing_dimension_is_loaded_with_and_without_facts(spark, sf0001):
    t = Tables(spark, sf0001)
    results = []
    for with_facts in (False, True):
        wh = _wh(spark)
        if with_facts:
            wh.write_facts(t.fact_sales_history)
        results.append(_rows(loads.load_if_absent(wh, t.listings, t.shop_runs, t.product_allowlist)))
        assert wh.facts().count() == (t.fact_sales_history.count() if with_facts else 0)
    assert results[0] == results[1] != []
    empty = _wh(spark)
    empty.create_tables()
    assert loads.load_if_absent(empty, t.listings, t.shop_runs, t.product_allowlist).isEmpty()


def test_daily_load_without_tables_creates_them(spark, sf0001):
    t = Tables(spark, sf0001)
    wh = _wh(spark)
    facts = loads.daily_fact_load(wh, t.listings, t.shop_runs, t.product_allowlist)
    assert facts.columns == list(FACT_COLUMNS)
    assert wh.table_exists("dim_product") and wh.dimension().count() == 0
    assert facts.where(F.col("product_sk").isNotNull()).count() == 0


def test_repeated_loads_add_what_is_missing_and_nothing_else(spark, sf0001):
    t = Tables(spark, sf0001)
    whole, parts = _wh(spark, t), _wh(spark, t)
    expected = _rows(loads.daily_fact_load(whole, t.listings, t.shop_runs, t.product_allowlist))
    early = loads.daily_fact_load(parts, t.listings.where(F.col("id") % 7 != 3), t.shop_runs, t.product_allowlist).count()
    assert early < len(expected)
    for _ in range(2):
        assert _rows(loads.daily_fact_load(parts, t.listings, t.shop_runs, t.product_allowlist)) == expected
    assert expected == _rows(rekey_facts(parts.facts(), t.dim_product_history))


def test_append_with_a_bad_key_writes_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    wh = _wh(spark, t)
    before = _files(wh, "fact_sales")
    new = t.fact_sales_history.limit(1).withColumn("snapshot_key", F.lit("1_77"))
    for rows in (t.fact_sales_history.limit(3), new.union(new), new.withColumn("snapshot_key", F.lit(None).cast("string"))):
        with pytest.raises(KeyViolation):
            wh.append_facts(rows)
    assert _files(wh, "fact_sales") == before
    wh.append_facts(new)
    assert wh.facts().count() == t.fact_sales_history.count() + 1


def test_a_merge_writes_only_parts_with_changed_products(spark, sf0001):
    t = Tables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh", buckets=8)
    wh.write_dimension(t.dim_product_history)
    wh.write_facts(t.fact_sales_history)
    wh.rekey_facts()
    stored = wh.facts().where("product_sk is not null").first().product_id
    current = wh.dimension().where((F.col("product_id") == stored) & F.col("is_active")).orderBy(F.desc("valid_from")).limit(1)
    new = current.withColumns({"name": F.lit("another name"), "valid_from": F.lit(2_000_000_000).cast("long")})
    before = {table: _files(wh, table) for table in ("dim_product", "fact_sales")}
    dim = loads.refresh_run(wh, new, write_staging=False)
    assert _rows(wh.facts()) == _rows(rekey_facts(t.fact_sales_history, dim))
    for table, files in before.items():
        after = _files(wh, table)
        kept = {f for f in files if after.get(f) == files[f]}
        parts = {Path(f).parent.name for f in files.keys() - kept}
        assert len(parts) == 1 and {f for f in files if Path(f).parent.name not in parts} <= kept


def test_stored_tables_join_without_moving_rows(spark, sf0001):
    t = Tables(spark, sf0001)
    wh = _wh(spark, t)
    found = surrogate_lookup(wh.facts(), wh.dimension().hint("merge"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert _rows(found) == _rows(surrogate_lookup(t.fact_sales_history, t.dim_product_history))


def test_tables_are_found_again_and_keep_their_schema(spark, sf0001):
    t = Tables(spark, sf0001)
    wh = _wh(spark, t)
    for table in ("dim_product", "fact_sales"):
        spark.sql(f"DROP TABLE {wh._name(table)}")  # as in a new session
    again = Warehouse(spark, wh.root)
    assert again.facts().count() == t.fact_sales_history.count() and again.dimension().count() == t.dim_product_history.count()
    for frame, schema in ((again.facts(), FACT), (again.dimension(), DIMENSION)):
        assert [(f.name, f.dataType) for f in frame.schema] == [(f.name, f.dataType) for f in schema]
    for table in ("dim_product", "fact_sales"):
        spark.sql(f"DROP TABLE {wh._name(table)}")
    with pytest.raises(ValueError):
        Warehouse(spark, wh.root, buckets=7)


def test_run_by_stage_matches_single_step_load(spark, sf0001):
    staged = sorted(tuple(r) for r in catalog.run_by_stage(spark, sf0001).collect())
    t = Tables(spark, sf0001)
    r = t.shop_runs.where(F.col("flow") == "daily").join(t.listings.select("run_epoch").distinct(), "run_epoch").agg(F.max("run_epoch")).first()[0]
    full = catalog.daily_fact_load(spark, sf0001).where(F.col("snapshot_key").endswith(f"_{r}"))
    assert staged == sorted(tuple(x) for x in full.collect())


def test_refresh_all_runs_laws(spark, sf0001):
    t = Tables(spark, sf0001)
    dim = catalog.scd2_refresh_all_runs(spark, sf0001)
    rows = dim.collect()
    stored = {r.product_sk: r for r in t.dim_product_history.collect()}
    refresh = {r.run_epoch for r in t.shop_runs.where(F.col("flow") == "scd2_refresh").collect()}
    by_product = {}
    for r in rows:
        by_product.setdefault(r.product_id, []).append(r)
    for versions in by_product.values():
        starts = [v.valid_from for v in versions]
        assert len(starts) == len(set(starts))
    keys = [r.product_sk for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        if r.product_sk in stored:
            s = stored[r.product_sk]
            assert (s.product_id, s.name, s.valid_from) == (r.product_id, r.name, r.valid_from)
        else:
            assert r.valid_from in refresh
    made = sorted((r.valid_from, r.product_sk) for r in rows if r.product_sk not in stored)
    for (e1, k1), (e2, k2) in zip(made, made[1:]):
        if e1 < e2:
            assert k1 < k2


def test_late_page_corrections(spark, sf0001):
    t = Tables(spark, sf0001)
    corrected = lambda listings: reconcile.late_page_corrections(
        t.dim_product_history, t.fact_sales_history, listings, t.shop_runs, t.product_allowlist, t.category_fixes)
    # With every page on time there is nothing to correct.
    timely = reconcile.on_time_rows(t.listings, t.shop_runs)
    assert corrected(timely).count() == 0
    # One product of a daily run arrives only after the next run has started.
    listed = t.product_allowlist.where("list_name = 'base'").select(F.col("product_id").alias("id"))
    daily = loads.runs_of_flow(t.shop_runs, "daily").agg(F.min("run_epoch")).first()[0]
    run = timely.join(listed, "id", "left_semi").where(F.col("run_epoch") >= daily).join(
        loads.runs_of_flow(t.shop_runs, "daily"), "run_epoch", "left_semi").agg(F.min("run_epoch")).first()[0]
    product = timely.where(F.col("run_epoch") == run).join(listed, "id", "left_semi").first().id
    late = (F.col("run_epoch") == run) & (F.col("id") == product)
    moved = timely.withColumn("landed_at", F.when(late, F.to_timestamp(F.lit("2030-01-01"))).otherwise(F.col("landed_at")))
    found = corrected(moved).collect()
    assert [(r.table_name, r.record_key, r.run_epoch, r.correction) for r in found] == [("fact_sales", f"{product}_{run}", run, "added")]


def test_late_pages_rebuild_only_what_they_change(spark, monkeypatch):
    runs = spark.createDataFrame([(100000, "daily"), (200000, "scd2_refresh"), (300000, "daily")], "run_epoch bigint, flow string")
    # Made-up listings: run, cursor, product, name, price, and the time at which they landed.
    rows = [(run, 0, p, f"n{p}", 10, run + 5) for run in (100000, 200000, 300000) for p in (1, 2, 3)]
    rows += [(200000, 40, 2, "renamed", 10, 400000), (100000, 40, 3, "n3", 20, 400000), (100000, 40, 4, "n4", 10, 400000)]
    listings = spark.createDataFrame(rows, "run_epoch bigint, page_cursor int, id bigint, name string, price int, landed bigint").selectExpr(
        "*", "int(id) page_position", "10 original_price", "1 availability", "0 discount", "0 discount_rate", "double(4) rating_average",
        "1 review_count", "named_struct('value', 7, 'text', '7') quantity_sold", "timestamp_seconds(landed) landed_at",
        "named_struct('amplitude', named_struct('primary_category_name', 'a', 'category_l1_name', 'a', 'category_l2_name', 'a', "
        "'category_l3_name', 'a')) visible_impression_info")
    allowed = spark.range(1, 5).selectExpr("id product_id", "explode(array('base', 'staging')) list_name")
    fixes = spark.createDataFrame([], "product_id bigint, primary_category_name string, effective_epoch bigint, entered_at timestamp")
    day = dt.datetime(1970, 1, 1)
    dim = spark.createDataFrame([(p, p, f"n{p}", 10, 1, "a", "a", "a", "a", 50000, day, 50000, None, True) for p in (1, 2, 3)], DIMENSION)
    facts = spark.createDataFrame([(f"{p}_50000", p, p, f"n{p}", 10, 0, 0, None, 1, 7, day) for p in (1, 2, 3)], FACT)

    merged, merge = set(), reconcile.merge_history

    def watched(stored, observations):
        merged.update(r[0] for frame in (stored, observations) for r in frame.select("product_id").collect())
        return merge(stored, observations)

    monkeypatch.setattr(reconcile, "merge_history", watched)
    found = reconcile.late_page_corrections(dim, facts, listings, runs, allowed, fixes)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("dim_product", "2_200000", 200000, "added"),
        ("dim_product", "2_50000", 50000, "changed"),
        ("fact_sales", "2_100000", 100000, "changed"),
        ("fact_sales", "2_300000", 300000, "changed"),
        ("fact_sales", "2_50000", 50000, "changed"),
        ("fact_sales", "3_100000", 100000, "changed"),
        ("fact_sales", "4_100000", 100000, "added"),
    ]
    assert merged == {2}
