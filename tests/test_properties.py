"""Type-2 laws over random snapshot sequences, and independence from partitioning and time zone."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalog_history.operators.dimension import merge_snapshot
from catalog_history.operators.facts import rekey_facts
from catalog_history.plans import catalog
from catalog_history.plans.history_build import build_dimension

BASE = 1717261200
DAY = 86400
SNAP = (
    "snapshot_no int, product_id bigint, name string, original_price int, availability int, "
    "primary_category_name string, category_l1_name string, category_l2_name string, "
    "category_l3_name string, ingestion_dt_unix bigint"
)

values = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a"]))
row = st.tuples(st.integers(0, 6), st.sampled_from([100, 200]), values)
snapshot = st.dictionaries(st.integers(1, 8), row, max_size=8)


def _frame(spark, snaps):
    rows = []
    for d, snap in enumerate(snaps):
        for pid, (name_i, price, l3) in snap.items():
            rows.append((d, pid, f"n{name_i}", price, 1, "p", "l1", "l2", l3, BASE + d * DAY))
    return spark.createDataFrame(rows, SNAP)


def _check_laws(dim_rows):
    keys = [r.product_sk for r in dim_rows]
    assert len(keys) == len(set(keys))
    by_product = {}
    for r in dim_rows:
        by_product.setdefault(r.product_id, []).append(r)
    for versions in by_product.values():
        versions.sort(key=lambda v: v.valid_from)
        assert sum(v.is_active for v in versions) == 1
        assert all(v.is_active == (v.valid_to is None) for v in versions)
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
        assert versions[-1].valid_to is None


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(snapshot, min_size=1, max_size=3), st.booleans())
def test_random_snapshot_sequences_keep_type2_laws(spark, snaps, null_safe):
    snaps = [s for s in snaps if s] or [{1: (0, 100, "a")}]
    frame = _frame(spark, snaps)
    dim = build_dimension(frame, null_safe=null_safe)
    rows = dim.collect()
    _check_laws(rows)
    # Replaying the last snapshot changes nothing.
    from catalog_history.plans.history_build import snapshot_stage

    last = frame.where(F.col("snapshot_no") == len(snaps) - 1)
    again = merge_snapshot(dim, snapshot_stage(last), null_safe).dimension.collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    # Re-keying facts keeps their count and points each at an active version.
    facts = frame.select(
        F.concat(F.col("product_id").cast("string"), F.lit("_"), F.col("snapshot_no").cast("string")).alias("snapshot_key"),
        "product_id",
        F.lit(None).cast("long").alias("product_sk"),
    )
    keyed = rekey_facts(facts, dim).collect()
    assert len(keyed) == frame.count()
    active = {r.product_id: r.product_sk for r in rows if r.is_active}
    assert all(f.product_sk == active[f.product_id] for f in keyed)


def test_results_do_not_depend_on_partitions_or_time_zone(spark, sf0001):
    def run():
        return sorted(map(tuple, catalog.scd2_merge(spark, sf0001).collect()))

    base = run()
    before_p = spark.conf.get("spark.sql.shuffle.partitions")
    before_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        other = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before_p)
        spark.conf.set("spark.sql.session.timeZone", before_tz)
    assert other == base
