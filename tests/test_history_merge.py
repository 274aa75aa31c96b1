"""Merging many runs in one plan, against one merge per run."""

import random

from pyspark.sql import functions as F

from catalog_history.operators.dimension import compare_versions, merge_history, merge_snapshot
from catalog_history.operators.snapshot import stamp_columns
from catalog_history.plans import catalog, history_build
from catalog_history.schemas import DIMENSION, DIMENSION_LOAD_COLUMNS

OBSERVED = ("run_epoch long, product_id long, name string, original_price int, availability int, primary_category_name string, "
            "category_l1_name string, category_l2_name string, category_l3_name string")


def random_series(spark, seed, runs=7, products=40):
    """Invented products that change, revert, lose values and skip runs."""
    pick, rows = random.Random(seed), []
    for run in range(runs):
        for product in range(products):
            if pick.random() < 0.75:
                value = lambda: pick.choice(("a", "a", "A", "b ", None))
                rows.append((1000 + 10 * run, product, value(), pick.choice((1, 1, 2, None)), 1, value(), "x", "x", None))
    return spark.createDataFrame(rows, OBSERVED).cache()


def one_by_one(dim, series, null_safe=False):
    for (run,) in sorted(series.select("run_epoch").distinct().collect()):
        staged = series.where(F.col("run_epoch") == run).withColumns(stamp_columns("run_epoch")).select(*DIMENSION_LOAD_COLUMNS)
        dim = merge_snapshot(dim, staged, null_safe).dimension.checkpoint()
    return dim


def without_keys(dim):
    return sorted(map(str, dim.select(*DIMENSION_LOAD_COLUMNS).collect()))


def test_one_plan_equals_one_merge_per_run(spark):
    empty = spark.createDataFrame([], DIMENSION)
    for seed, null_safe in ((1, False), (2, True)):
        series = random_series(spark, seed)
        found, expected = merge_history(empty, series, null_safe).cache(), one_by_one(empty, series, null_safe)
        assert without_keys(found) == without_keys(expected)
        keys = {r.product_sk: r.valid_from for r in found.collect()}
        assert sorted(keys) == list(range(1, len(keys) + 1)) and [keys[k] for k in sorted(keys)] == sorted(keys.values())


def test_later_runs_continue_a_stored_dimension(spark):
    series = random_series(spark, 3, runs=9)
    early, late = series.where("run_epoch < 1040"), series.where("run_epoch >= 1040")
    stored = one_by_one(spark.createDataFrame([], DIMENSION), early)
    found = merge_history(stored, late).cache()
    assert without_keys(found) == without_keys(one_by_one(stored, late))
    before = {r.product_sk: (r.product_id, r.valid_from) for r in stored.collect()}
    after = {r.product_sk: (r.product_id, r.valid_from) for r in found.collect()}
    assert before.items() <= after.items() and len(after) == found.count()
    # The same runs again change nothing.
    assert sorted(map(str, merge_history(found, late.where("run_epoch = 1080")).collect())) == sorted(map(str, found.collect()))


def test_rebuilt_history_has_one_open_version_per_product(spark, odd):
    rows = catalog.dimension_history_rebuild(spark, odd).collect()
    by_product = {}
    for r in sorted(rows, key=lambda r: r.valid_from):
        by_product.setdefault(r.product_id, []).append(r)
    for versions in by_product.values():
        assert [v.valid_to for v in versions] == [v.valid_from for v in versions[1:]] + [None]
        assert [v.is_active for v in versions] == [False] * (len(versions) - 1) + [True]
    assert sorted(r.product_sk for r in rows) == list(range(1, len(rows) + 1))


def test_audit_names_every_difference(spark):
    series = random_series(spark, 4).where("product_id < 5")
    dim = history_build.rebuild_history(series).cache()
    assert compare_versions(dim, dim).count() == 0
    first = dim.orderBy("product_sk").first()
    altered = dim.where(F.col("product_sk") != 2).withColumn("name", F.when(F.col("product_sk") == first.product_sk, "other").otherwise(F.col("name")))
    extra = dim.where("product_sk = 3").withColumn("valid_from", F.lit(5).cast("long")).withColumn("product_sk", F.lit(99).cast("long"))
    found = {(r.stored_sk, r.finding, tuple(r.differing_columns)) for r in compare_versions(dim, altered.unionByName(extra)).collect()}
    assert found == {(1, "different", ("name",)), (None, "missing", ()), (99, "extra", ())}


def test_drift_counts_add_up(spark, sf0001):
    rows = catalog.fact_version_drift(spark, sf0001).collect()
    assert rows and all(r.n_facts == r.n_current + r.n_drifted + r.n_unkeyed + r.n_no_version for r in rows)
    assert sum(r.n_facts for r in rows) == spark.read.parquet(f"{sf0001}/fact_sales_history.parquet").count()
