"""Market reports against plain Python on the given tables and on random rows."""

import random
from collections import defaultdict

import pytest

from catalog_history.operators import market
from catalog_history.plans import catalog
from catalog_history.session import Tables

LISTINGS = ("run_epoch long, page_cursor int, page_position int, id long, name string, price int, discount int, discount_rate int, "
            "quantity_sold struct<value int>, visible_impression_info struct<amplitude struct<category_l1_name string>>, "
            "offers array<struct<seller_id long>>")


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented listings: products that skip runs, copies within a run, repeated rows and nulls."""
    pick, rows = random.Random(6), []
    for run in range(12):
        for product in range(30):
            for copy in range(pick.choice((0, 1, 1, 1, 2))):
                sold = pick.choice((None, (None,), (run * product + copy,), (pick.randint(0, 50),)))
                place = pick.choice((None, (None,), (("a",),), (("a",),), (("b",),), ((None,),)))
                offers = pick.choice((None, [], [(1,), (2,)], [(1,), None, (None,)]))
                row = (1000 + run, 40 * copy, product, product, pick.choice((None, "x")), pick.choice((None, 5, 7, 9)),
                       pick.choice((None, 0, 1, 2)), pick.choice((None, 10, 20)), sold, place, offers)
                rows += [row] * pick.choice((1, 1, 2))
    return spark.createDataFrame(rows, LISTINGS).cache()


@pytest.fixture(params=("made_up", "odd"))
def listings(request, spark):
    if request.param == "made_up":
        return request.getfixturevalue("made_up")
    return Tables(spark, request.getfixturevalue("odd")).listings


def observations(listings):
    """Per product its observations in run order: the copy served last in each run."""
    kept = {}
    for r in listings.collect():
        slot = (r.page_cursor, r.page_position)
        if (r.id, r.run_epoch) not in kept or kept[r.id, r.run_epoch][0] < slot:
            kept[r.id, r.run_epoch] = slot, r
    out = defaultdict(list)
    for (product, _), (_, r) in sorted(kept.items(), key=lambda x: x[0]):
        out[product].append(r)
    return out


def quantity(r):
    return (r.quantity_sold and r.quantity_sold.value) or 0


def test_promotion_periods(listings):
    expected = set()
    for product, seen in observations(listings).items():
        series = []
        for i, r in enumerate(seen):
            if (r.discount or 0) > 0:
                series.append(r)
            if series and ((r.discount or 0) <= 0 or i == len(seen) - 1):
                least = lambda f, values: f([v for v in values if v is not None], default=None)
                expected.add((product, series[0].run_epoch, series[-1].run_epoch, len(series), least(min, [x.price for x in series]),
                              least(max, [x.discount_rate for x in series]), quantity(series[-1]) - quantity(series[0]), series[-1] is seen[-1]))
                series = []
    found = [tuple(r) for r in market.promotion_periods(listings).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_best_sellers(listings):
    by_category = defaultdict(list)
    for product, seen in observations(listings).items():
        place = seen[-1].visible_impression_info
        category = place and place.amplitude and place.amplitude.category_l1_name
        by_category[category].append((quantity(seen[0]) - quantity(seen[-1]), product, seen[-1].name))
    expected = {(c, n, product, name, -less) for c, rows in by_category.items() for n, (less, product, name) in enumerate(sorted(rows, key=lambda r: r[:2])[:4], 1)}
    found = market.best_sellers(listings, k=4)
    assert {tuple(r) for r in found.collect()} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Final" in plan.split("WindowGroupLimit")[1] and "Partial" in plan.split("WindowGroupLimit")[2]


def test_offer_seller_shares(listings):
    unique = {(r.run_epoch, r.page_cursor, r.page_position): r.offers for r in listings.collect()}
    counts, totals = defaultdict(int), defaultdict(int)
    for (run, *_), offers in unique.items():
        for offer in offers or []:
            counts[run, offer and offer.seller_id] += 1
            totals[run] += 1
    found = {(r.run_epoch, r.seller_id): (r.n_offers, r.share) for r in market.offer_seller_share(listings).collect()}
    assert found == {k: (n, pytest.approx(n / totals[k[0]])) for k, n in counts.items()}


def test_category_revenue(spark, odd):
    t = Tables(spark, odd)
    versions, facts = defaultdict(list), defaultdict(list)
    for v in t.dim_product_history.collect():
        versions[v.product_id].append(v)
    for f in t.fact_sales_history.collect():
        facts[f.product_id].append((int(f.snapshot_key.rsplit("_", 1)[1]), f.snapshot_key, f))
    expected = defaultdict(lambda: [set(), 0, None])
    for product, rows in facts.items():
        before = None
        for epoch, _, f in sorted(rows, key=lambda r: r[:2]):
            now = 0 if f.quantity_sold_value is None else f.quantity_sold_value - 4
            if before is not None:
                valid = [v for v in versions[product] if v.valid_from <= epoch and (v.valid_to is None or epoch < v.valid_to)]
                category = max(valid, key=lambda v: (v.valid_from, v.product_sk)).category_l1_name if valid else None
                group = expected[f.ingestion_date, category]
                group[0].add(product)
                group[1] += now - before
                if f.price is not None:
                    group[2] = (group[2] or 0) + (now - before) * f.price
            before = now
    found = {(r.ingestion_date, r.category_l1_name): (r.n_products, r.units, r.revenue) for r in catalog.category_revenue_per_day(spark, odd).collect()}
    assert found == {k: (len(p), units, revenue) for k, (p, units, revenue) in expected.items()}
