"""Jobs without a SQL statement, checked by their laws or by a brute-force computation."""

import json

from pyspark.sql import functions as F

from catalog_history.plans import catalog
from tests.frames import duck


def test_refresh_keys_follow_the_laws(spark, sf001):
    stored_max = spark.read.parquet(f"{sf001}/dim_product_history.parquet").agg(F.max("product_sk")).first()[0]
    keys = {r.product_id: (r.kind, r.product_sk) for r in catalog.assign_surrogate_keys(spark, sf001).collect()}
    n = len(keys)
    assert sorted(k for _, k in keys.values()) == list(range(stored_max + 1, stored_max + n + 1))
    changed = [k for kind, k in keys.values() if kind == "changed"]
    new = [k for kind, k in keys.values() if kind == "new"]
    assert changed and new and max(changed) < min(new)
    inserted_changed = {r.product_id: r.product_sk for r in catalog.scd2_insert_changed(spark, sf001).collect()}
    inserted_new = {r.product_id: r.product_sk for r in catalog.scd2_insert_new(spark, sf001).collect()}
    assert set(inserted_changed) == {p for p, (kind, _) in keys.items() if kind == "changed"}
    assert set(inserted_new) == {p for p, (kind, _) in keys.items() if kind == "new"}
    assert max(inserted_changed.values()) < min(inserted_new.values())


def test_explode_payload_elements_parse_to_served_json(spark, sf001):
    got = {(r.page_key, r.page_position): (r.product_id, json.loads(r.element)) for r in catalog.explode_payload(spark, sf001).collect()}
    served = duck(
        """
        WITH p AS (SELECT page_key, first(run_epoch) AS run_epoch, first(http_status) AS s, first(body) AS body
                   FROM listing_pages GROUP BY page_key),
        v AS (SELECT * FROM p WHERE s = 200 AND json_valid(body)
              AND json_type(json_extract(CAST(body AS JSON), '$.data')) = 'ARRAY')
        SELECT page_key, CAST(pos AS INTEGER) AS pos,
               CAST(json_extract(CAST(body AS JSON), '$.data[' || pos || ']') AS VARCHAR) AS e
        FROM (SELECT *, unnest(range(CAST(json_array_length(json_extract(CAST(body AS JSON), '$.data')) AS BIGINT))) AS pos FROM v)
        """,
        sf001,
    )
    expected = {(int(k), int(p)): json.loads(e) for k, p, e in zip(served.page_key, served.pos, served.e)}
    assert set(got) == set(expected)
    for key, element in expected.items():
        pid, parsed = got[key]
        assert parsed == element
        assert pid == element.get("id")


def test_load_if_absent_keeps_an_existing_dimension(spark, sf001):
    out = sorted(map(tuple, catalog.load_if_absent(spark, sf001).collect()))
    stored = sorted(map(tuple, spark.read.parquet(f"{sf001}/dim_product_history.parquet").collect()))
    assert out == stored
