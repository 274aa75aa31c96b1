"""Taking runs back and loading them again."""

from pyspark.sql import functions as F

from catalog_history.operators.dimension import merge_history
from catalog_history.operators.facts import rekey_facts
from catalog_history.plans import catalog, loads
from catalog_history.session import Tables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_a_withdrawn_run_leaves_no_trace(spark, sf0001):
    t = Tables(spark, sf0001)
    seen = catalog._refresh_observations(t).cache()
    runs = sorted(r[0] for r in seen.select("run_epoch").distinct().collect())
    found = catalog.withdraw_refresh_run(spark, sf0001).cache()
    expected = merge_history(t.dim_product_history, seen.where(F.col("run_epoch") != runs[-3]))
    assert _rows(found.drop("product_sk")) == _rows(expected.drop("product_sk"))
    before = {(r.product_id, r.valid_from): r.product_sk for r in merge_history(t.dim_product_history, seen).collect()}
    keys = {(r.product_id, r.valid_from): r.product_sk for r in found.collect()}
    assert all(before[v] == k for v, k in keys.items() if v in before)
    new = [k for v, k in keys.items() if v not in before]
    assert len(set(keys.values())) == len(keys) and all(k > max(before.values()) for k in new)


def test_a_product_that_only_the_withdrawn_run_saw_is_gone(spark, sf0001):
    t = Tables(spark, sf0001)
    one = catalog._refresh_observations(t).limit(1).withColumns({"product_id": F.lit(-5).cast("long"), "run_epoch": F.lit(2_000_000_000).cast("long")})
    wh = catalog._warehouse(spark, "test_withdraw")
    wh.write_dimension(merge_history(t.dim_product_history.limit(0), one))
    assert wh.dimension().count() == 1
    assert loads.withdraw_refresh(wh, t.dim_product_history.limit(0), one, 2_000_000_000).isEmpty()


def test_archived_runs_replace_exactly_their_facts(spark, sf0001):
    t = Tables(spark, sf0001)
    found = catalog.backfill_fact_runs(spark, sf0001).cache()
    archived = {r[0] for r in t.archived_snapshots.select("run_epoch").distinct().collect()}
    of_archive = F.substring_index("snapshot_key", "_", -1).isin([str(r) for r in archived])
    others = catalog.daily_fact_load(spark, sf0001).where(~of_archive)
    assert _rows(found.where(~of_archive)) == _rows(others)
    last = {}
    for r in t.archived_snapshots.orderBy("row_number").collect():
        last[f"{r.product_id}_{r.run_epoch}"] = (r.name, r.price, r.quantity_sold_value)
    assert {r.snapshot_key: (r.name, r.price, r.quantity_sold_value) for r in found.where(of_archive).collect()} == last
    assert _rows(found) == _rows(rekey_facts(found, t.dim_product_history))


def test_a_reloaded_run_without_rows_is_emptied(spark, sf0001):
    t = Tables(spark, sf0001)
    wh = catalog._warehouse(spark, "test_reload", facts=t.fact_sales_history)
    runs = [int(r[0]) for r in t.fact_sales_history.select(F.substring_index("snapshot_key", "_", -1)).distinct().collect()]
    wh.replace_runs(t.fact_sales_history.limit(0), runs[:1])
    left = t.fact_sales_history.where(~F.col("snapshot_key").endswith(f"_{runs[0]}"))
    assert _rows(wh.facts()) == _rows(left.select(*wh.facts().columns))
