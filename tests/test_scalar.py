"""Column helpers for stamps, keys and file names."""

import pytest

from catalog_history.functions.scalar import batch_id_from_name, cast_key, composite_key, epoch_to_day


def test_epoch_to_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1717261200,)], "e bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        local = df.select(epoch_to_day("e").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert local == "2024-06-01 00:00:00"


def test_batch_id_from_name(spark):
    names = ["1717261200.csv", "a_b_1717261200.csv", "1717261200.part.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(batch_id_from_name("n")).collect()] == ["1717261200"] * 3


def test_composite_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([(10, 1717261200), (None, 1717261200)], "i bigint, e bigint")
    assert [r[0] for r in df.select(composite_key("i", "e")).collect()] == ["10_1717261200", None]


def test_cast_key(spark):
    df = spark.createDataFrame([("007",)], "k string")
    assert df.select(cast_key("k")).first()[0] == 7
    bad = spark.createDataFrame([("abc",)], "k string")
    with pytest.raises(Exception):
        bad.select(cast_key("k")).collect()
