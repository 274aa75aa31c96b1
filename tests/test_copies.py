"""Copies of a product within one run: repeats, nulls and the columns in which copies differ."""

import pytest
from pyspark.sql import functions as F

from catalog_history.operators.history import run_completeness
from catalog_history.operators.snapshot import conflicting_copies

SCHEMA = """
    run_epoch bigint, page_cursor int, page_position int, id bigint, name string, original_price int, price int,
    discount int, discount_rate int, rating_average double, review_count int, availability int, seller_type string,
    quantity_sold struct<value: int, text: string>,
    visible_impression_info struct<amplitude: struct<primary_category_name: string, category_l1_name: string,
        category_l2_name: string, category_l3_name: string, seller_type: string, is_imported: boolean>>
"""


def _row(slot, product, **changed):
    """A made-up listing at ``slot`` (run, page, position)."""
    values = {
        "name": "pen", "original_price": 10, "price": 9, "discount": 1, "discount_rate": 10, "rating_average": 4.5,
        "review_count": 3, "availability": 1, "seller_type": "shop", "quantity_sold": (5, "5 sold"),
        "visible_impression_info": (("Pens", "Office", "Writing", None, "shop", False),),
    }
    return (*slot, product, *(values | changed).values())


@pytest.fixture(scope="module")
def copies(spark):
    rows = [
        _row((1, 1, 1), 1), _row((1, 1, 1), 1), _row((1, 2, 1), 1),  # a repeat and an equal copy
        _row((1, 1, 2), 2), _row((1, 2, 2), 2, name=None), _row((1, 2, 2), 2, name=None),
        _row((1, 1, 3), 3, price=None), _row((1, 2, 3), 3, price=None),
        _row((1, 1, 4), 4), _row((1, 2, 4), 4, visible_impression_info=(("Pens", "Office", "Art", None, "shop", False),)),
        _row((1, 1, 5), 5), _row((1, 2, 5), 5, visible_impression_info=(("Pens", "Office", "Writing", None, "shop", None),)),
        _row((1, 1, 6), 6, visible_impression_info=None), _row((1, 2, 6), 6, visible_impression_info=(None,)),
        _row((1, 1, 7), 7, rating_average=float("nan")), _row((1, 2, 7), 7, rating_average=float("nan")),
        _row((1, 1, 8), 8, rating_average=0.0), _row((1, 2, 8), 8, rating_average=-0.0),
        _row((1, 1, 9), None), _row((1, 2, 9), None, quantity_sold=None, price=8), _row((1, 3, 9), None),
        _row((2, 1, 1), 2), _row((2, 1, 2), 1, price=7),  # the same products, once each, in another run
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_conflicting_copies_name_the_differing_columns(copies):
    got = {r.product_id: tuple(r) for r in conflicting_copies(copies).collect()}
    assert got == {
        2: (1, 2, 2, ["name"], True),
        4: (1, 4, 2, ["visible_impression_info"], True),
        5: (1, 5, 2, ["visible_impression_info"], False),
        6: (1, 6, 2, ["visible_impression_info"], False),
        None: (1, None, 3, ["price", "quantity_sold"], False),
    }


def test_no_listings_have_no_conflicts(copies):
    assert conflicting_copies(copies.limit(0)).collect() == []


def test_completeness_counts_copies_and_repeats(spark, copies):
    runs = spark.createDataFrame([(1, "daily", "done"), (2, "daily", "done"), (3, "daily", "failed")], "run_epoch bigint, flow string, status string")
    # Page 3 of the first run lands after the second run has started.
    landed = copies.withColumn("landed_at", F.timestamp_seconds(F.when(F.col("page_cursor") == 3, 5).otherwise(1)))
    got = sorted(tuple(r) for r in run_completeness(runs, landed).collect())
    assert got == [
        (1, "daily", "done", 3, 19, 2, 9, 5, 1),
        (2, "daily", "done", 1, 2, 0, 2, 0, 0),
        (3, "daily", "failed", 0, 0, 0, 0, 0, 0),
    ]
