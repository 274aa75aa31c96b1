"""Validation and flattening of landed page bodies."""

import json

from catalog_history.sources.pages import explode_payload, land_pages, payload_field_inventory, validate_pages

PAGE = "page_key bigint, run_epoch bigint, page_cursor int, http_status int, fetched_at timestamp, landed_at timestamp, body string"


def _pages(spark):
    good = {
        "data": [
            {"id": 10, "name": "Sổ tay \"A5\", bìa cứng", "original_price": 149000.0, "price": 80, "discount": 20,
             "discount_rate": 20, "rating_average": 4.7, "review_count": 12, "availability": 1,
             "quantity_sold": {"value": 30}, "seller_type": "top", "mystery": None,
             "visible_impression_info": {"amplitude": {"primary_category_name": "Notebooks", "category_l1_name": "Office",
                                                        "category_l2_name": "Paper", "category_l3_name": "Bound",
                                                        "seller_type": "direct", "is_imported": False}}},
            {"id": 20, "name": "Pencil", "original_price": 200, "quantity_sold": None, "seller_type": "top",
             "visible_impression_info": None},
        ],
        "paging": {"cursor": 0},
    }
    # Made-up responses covering every failure the validator reports.
    bodies = [
        (1, 200, json.dumps(good, ensure_ascii=False)),
        (2, 429, '{"error": {"code": 429}}'),
        (3, 200, '{"data": [{"id": 1},'),
        (4, 200, '{"items": []}'),
        (5, 200, '{"data": null}'),
        (6, 200, '{"data": {"id": 1}}'),
        (7, 200, '{"data": []}'),
        (1, 200, json.dumps(good, ensure_ascii=False)),
    ]
    return spark.createDataFrame([(k, 1717261200, 0, s, None, None, b) for k, s, b in bodies], PAGE)


def test_validate_pages_reasons(spark):
    got = {r.page_key: (r.is_valid, r.reason, r.n_products, r.times_landed) for r in validate_pages(_pages(spark)).collect()}
    assert got == {
        1: (True, None, 2, 2),
        2: (False, "http_status", None, 1),
        3: (False, "malformed", None, 1),
        4: (False, "no_data", None, 1),
        5: (False, "no_data", None, 1),
        6: (False, "bad_data", None, 1),
        7: (True, None, 0, 1),
    }


def test_land_pages_types_and_quarantine(spark):
    rows, quarantine = land_pages(_pages(spark))
    got = {r.product_id: r for r in rows.collect()}
    assert set(got) == {10, 20}
    a = got[10]
    assert a.original_price == 149000 and a.quantity_sold_value == 34 and a.seller_type == "direct"
    assert a.name == 'Sổ tay "A5", bìa cứng' and a.is_imported is False and a.page_position == 0
    b = got[20]
    assert b.quantity_sold_value is None and b.seller_type is None and b.page_position == 1
    assert sorted(r.page_key for r in quarantine.collect()) == [2, 3, 4, 5, 6]


def test_explode_payload_keeps_elements_as_json(spark):
    el = sorted(explode_payload(_pages(spark)).collect(), key=lambda r: r.page_position)
    assert [r.product_id for r in el] == [10, 20]
    assert json.loads(el[0].element)["name"] == 'Sổ tay "A5", bìa cứng'
    assert json.loads(el[1].element)["visible_impression_info"] is None


def test_payload_field_inventory_counts_nulls(spark):
    got = {r.field: (r.n_elements, r.n_null) for r in payload_field_inventory(_pages(spark)).collect()}
    assert got["mystery"] == (1, 1)
    assert got["quantity_sold"] == (2, 1)
    assert got["id"] == (2, 0)


def test_text_that_looks_like_a_list_and_trailing_text_are_refused(spark):
    # Made-up bodies that a lenient parser would accept.
    bodies = ['{"data":"[1]"}', '{"data":[]} junk', '{"data":[]}']
    rows = [(i, 1, i, 200, None, None, b) for i, b in enumerate(bodies)]
    found = {r.page_key: r.is_valid for r in validate_pages(spark.createDataFrame(rows, PAGE)).collect()}
    assert found == {0: False, 1: False, 2: True}
