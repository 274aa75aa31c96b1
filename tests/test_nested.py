"""Reshaping nested records: key removal at every depth, hoisting and flattening."""

from catalog_history.functions.nested import drop_nested_keys, flatten_amplitude, hoist_quantity_sold

SCHEMA = (
    "id bigint, seller_type string, badges_new array<struct<code:string>>, "
    "quantity_sold struct<value:int, text:string>, "
    "offers array<struct<sku:string, badges_new array<struct<code:string>>, Badges_New string>>, "
    "extra map<string, struct<impression_info:int, keep:int>>, "
    "visible_impression_info struct<amplitude:struct<primary_category_name:string, category_l1_name:string, "
    "category_l2_name:string, category_l3_name:string, seller_type:string, is_imported:boolean>>, "
    "impression_info array<struct<slot:int>>"
)


def _rows(spark):
    # Made-up listing records: full nesting, all-null, and empty lists and maps.
    return spark.createDataFrame(
        [
            (1, "top", [("b",)], (30, "30 sold"), [("s1", [("c",)], "kept")], {"k": (1, 2)},
             (("Notebooks", "Office", "Paper", "Bound", "direct", False),), [(1,)]),
            (2, "top", None, None, None, None, None, None),
            (3, None, [], None, [], {}, (None,), []),
        ],
        SCHEMA,
    )


def test_drop_nested_keys_at_every_depth(spark):
    out = drop_nested_keys(_rows(spark))
    assert "badges_new" not in out.columns and "impression_info" not in out.columns
    offer_fields = out.schema["offers"].dataType.elementType.fieldNames()
    assert offer_fields == ["sku", "Badges_New"]
    assert out.schema["extra"].dataType.valueType.fieldNames() == ["keep"]
    rows = {r.id: r for r in out.collect()}
    assert rows[1].offers[0].sku == "s1" and rows[1].offers[0].Badges_New == "kept"
    assert rows[1].extra["k"].keep == 2
    assert rows[2].offers is None and rows[2].extra is None
    assert rows[3].offers == []


def test_hoist_quantity_sold(spark):
    out = hoist_quantity_sold(_rows(spark), offset=4)
    assert "quantity_sold" not in out.columns
    assert {r.id: r.quantity_sold_value for r in out.collect()} == {1: 34, 2: None, 3: None}


def test_flatten_amplitude_replaces_top_level_seller_type(spark):
    out = flatten_amplitude(_rows(spark))
    rows = {r.id: r for r in out.collect()}
    assert rows[1].seller_type == "direct" and rows[1].category_l3_name == "Bound"
    assert rows[2].seller_type is None and rows[2].primary_category_name is None
    assert rows[3].seller_type is None and rows[3].is_imported is None
    assert "visible_impression_info" not in out.columns


def test_union_snapshots_matches_by_name(spark):
    from catalog_history.operators.snapshot import union_snapshots

    a = spark.createDataFrame([(1, "x")], "id bigint, name string")
    b = spark.createDataFrame([("y", 2, 5)], "name string, id bigint, extra int")
    got = sorted(tuple(r) for r in union_snapshots(a, b, a).collect())
    assert got == [(1, "x", None), (1, "x", None), (2, "y", 5)]
