"""Type-2 merge rules on small hand-built dimensions."""

import pytest
from pyspark.sql import functions as F

from catalog_history.operators.dimension import (
    change_log,
    initial_dimension,
    integrity_issues,
    merge_snapshot,
    repair_dimension,
)
from catalog_history.operators.keys import assign_dense_keys
from catalog_history.operators.snapshot import stamp_columns
from catalog_history.schemas import DIMENSION, DIMENSION_LOAD_COLUMNS

T0 = 1717261200
T1 = 1717347600


def _dim(spark, rows):
    """rows: (sk, product_id, original_price, category_l3_name, valid_from, valid_to, is_active)."""
    full = [
        (sk, pid, "n", price, 1, "p", "l1", "l2", l3, vf, None, vf, vt, act)
        for sk, pid, price, l3, vf, vt, act in rows
    ]
    df = spark.createDataFrame(full, DIMENSION.simpleString())
    return df.withColumn("ingestion_date", F.lit(None).cast("timestamp_ntz"))


def _staged(spark, rows, epoch):
    df = spark.createDataFrame(
        [(pid, "n", price, 1, "p", "l1", "l2", l3) for pid, price, l3 in rows],
        "product_id bigint, name string, original_price int, availability int, primary_category_name string,"
        " category_l1_name string, category_l2_name string, category_l3_name string",
    )
    return df.withColumns(stamp_columns(F.lit(epoch))).select(*DIMENSION_LOAD_COLUMNS)


def _golden(spark):
    dim = _dim(
        spark,
        [
            (1, 10, 100, "x", T0, None, True),
            (2, 20, 200, "x", T0, None, True),
            (3, 30, 300, None, T0, None, True),
            (4, 40, 400, "x", T0, None, True),
        ],
    )
    staged = _staged(spark, [(20, 250, "x"), (10, 100, "x"), (30, 300, "y"), (50, 500, "x")], T1)
    return dim, staged


def _rows(df):
    return sorted(
        (r.product_sk, r.product_id, r.original_price, r.category_l3_name, r.valid_from, r.valid_to, r.is_active)
        for r in df.collect()
    )


def test_golden_merge_default_rule(spark):
    dim, staged = _golden(spark)
    out = merge_snapshot(dim, staged).dimension
    assert _rows(out) == [
        (1, 10, 100, "x", T0, None, True),
        (2, 20, 200, "x", T0, T1, False),
        (3, 30, 300, None, T0, None, True),
        (4, 40, 400, "x", T0, None, True),
        (5, 20, 250, "x", T1, None, True),
        (6, 50, 500, "x", T1, None, True),
    ]


def test_golden_merge_null_safe_rule(spark):
    dim, staged = _golden(spark)
    out = merge_snapshot(dim, staged, null_safe=True).dimension
    rows = _rows(out)
    assert (3, 30, 300, None, T0, T1, False) in rows
    new = dict((r[1], r[0]) for r in rows if r[4] == T1)
    # Changed products (20, 30) are numbered before the new one (50).
    assert sorted([new[20], new[30]]) == [5, 6] and new[50] == 7


def test_replaying_latest_batch_changes_nothing(spark):
    dim, staged = _golden(spark)
    once = merge_snapshot(dim, staged).dimension
    twice = merge_snapshot(once, staged).dimension
    assert _rows(once) == _rows(twice)


def test_change_not_later_than_current_version_fails(spark):
    dim, _ = _golden(spark)
    stale = _staged(spark, [(20, 999, "x")], T0)
    with pytest.raises(Exception, match="not later"):
        merge_snapshot(dim, stale).dimension.collect()


def test_value_becoming_null_with_another_change_keeps_the_null(spark):
    dim, _ = _golden(spark)
    staged = _staged(spark, [(20, 260, None)], T1)
    out = merge_snapshot(dim, staged).dimension
    new = [r for r in out.collect() if r.valid_from == T1]
    assert [(r.product_id, r.original_price, r.category_l3_name) for r in new] == [(20, 260, None)]


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("product_id"), (F.col("id") % 3 == 0).cast("int").alias("kind"))

    def keys(df):
        return sorted((r.product_id, r.product_sk) for r in assign_dense_keys(df, "product_id", 100, group_order="kind", buckets=64).collect())

    a = keys(rows.repartition(1))
    b = keys(rows.repartition(13, "product_id"))
    assert a == b
    assert sorted(k for _, k in a) == list(range(101, 5101))
    kinds = dict((r.product_id, r.kind) for r in rows.collect())
    max_first = max(k for p, k in a if kinds[p] == 0)
    min_second = min(k for p, k in a if kinds[p] == 1)
    assert max_first < min_second


def test_initial_dimension_keys_are_one_to_n(spark):
    staged = _staged(spark, [(i, i, "x") for i in range(1, 50)], T0)
    keys = sorted(r.product_sk for r in initial_dimension(staged).collect())
    assert keys == list(range(1, 50))


def test_repair_gives_one_gap_free_chain_and_is_idempotent(spark):
    broken = _dim(
        spark,
        [
            (1, 10, 100, "x", T0, None, True),
            (2, 10, 110, "x", T1, None, True),
            (3, 20, 200, "x", T0, T1, True),
            (4, 20, 210, "x", T1 + 10, None, False),
        ],
    )
    once = repair_dimension(broken)
    assert _rows(once) == [
        (1, 10, 100, "x", T0, T1, False),
        (2, 10, 110, "x", T1, None, True),
        (3, 20, 200, "x", T0, T1 + 10, False),
        (4, 20, 210, "x", T1 + 10, None, True),
    ]
    assert _rows(repair_dimension(once)) == _rows(once)


def test_integrity_issues(spark):
    broken = _dim(
        spark,
        [
            (1, 10, 100, "x", T0, None, True),
            (2, 10, 110, "x", T1, None, True),
            (3, 20, 200, "x", T0, T1, True),
            (4, 30, 300, "x", T0, None, False),
        ],
    )
    found = sorted((r.product_id, r.issue, r.n_versions) for r in integrity_issues(broken).collect())
    assert found == [
        (10, "broken_chain", 2),
        (10, "multiple_active", 2),
        (10, "multiple_open", 2),
        (20, "flag_mismatch", 1),
        (20, "no_open", 1),
        (30, "flag_mismatch", 1),
    ]


def test_change_log_counts_null_against_value(spark):
    dim = _dim(spark, [(1, 10, 100, None, T0, T1, False), (2, 10, 100, "x", T1, None, True)])
    log = sorted((r.product_sk, r.previous_sk, list(r.changed_columns)) for r in change_log(dim).collect())
    assert log == [(1, None, []), (2, 1, ["category_l3_name"])]
