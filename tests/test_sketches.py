"""Approximate reports stay within their stated error against exact answers."""

import math

from catalog_history.plans import catalog
from tests.frames import duck

OBS = """
WITH obs AS (
  SELECT * FROM (
    SELECT run_epoch, id, price, visible_impression_info.amplitude.category_l1_name AS c1,
           row_number() OVER (PARTITION BY run_epoch, id ORDER BY page_cursor DESC, page_position DESC) AS rn
    FROM listings
  ) WHERE rn = 1 AND price IS NOT NULL
)
SELECT run_epoch, c1, list_sort(list(price)) AS prices FROM obs GROUP BY ALL
"""


def test_distinct_products_within_two_percent(spark, sf001):
    got = {r.run_epoch: (r.n_rows, r.approx_products) for r in catalog.approx_distinct_products_per_run(spark, sf001).collect()}
    exact = duck("SELECT run_epoch, count(*) AS n, count(DISTINCT id) AS d FROM listings GROUP BY ALL", sf001)
    assert len(got) == len(exact)
    for r in exact.itertuples():
        n_rows, approx = got[r.run_epoch]
        assert n_rows == r.n
        assert abs(approx - r.d) <= 0.02 * r.d


def test_price_quantiles_within_rank_error(spark, sf001):
    got = {(r.run_epoch, r.category_l1_name): r for r in catalog.approx_price_quantiles(spark, sf001).collect()}
    exact = duck(OBS, sf001)
    assert len(got) == len(exact)
    for r in exact.itertuples():
        c1 = None if r.c1 is None or r.c1 != r.c1 else r.c1
        row = got[(r.run_epoch, c1)]
        prices = list(r.prices)
        n = len(prices)
        assert row.n_products == n
        tol = max(1, 0.01 * n)
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_top_offer_sellers_bounds(spark, sf001):
    got = {r.seller_id: r.approx_count for r in catalog.approx_top_offer_sellers(spark, sf001).collect()}
    exact = duck(
        """
        SELECT o.seller_id, count(*) AS n FROM (
          SELECT unnest(offers) AS o FROM (SELECT DISTINCT ON (run_epoch, page_cursor, page_position) * FROM listings)
        ) GROUP BY ALL
        """,
        sf001,
    )
    total = int(exact.n.sum())
    counts = {None if s != s else int(s): int(n) for s, n in zip(exact.seller_id, exact.n)}
    for seller, n in counts.items():
        if n >= 0.01 * total:
            assert seller in got
        if n < 0.005 * total:
            assert seller not in got
    for seller, approx in got.items():
        assert abs(approx - counts[seller]) <= 0.001 * total


def test_raw_csv_round_trip_equals_flattened_input(spark, sf001):
    from catalog_history.operators.snapshot import drop_repeats
    from catalog_history.session import Tables
    from catalog_history.sources.raw_zone import RAW_SNAPSHOT, flatten_listing_rows

    back = catalog.raw_csv_round_trip(spark, sf001)
    cols = [f.name for f in RAW_SNAPSHOT.fields]
    flat = flatten_listing_rows(drop_repeats(Tables(spark, sf001).listings)).select(*cols)
    assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0
