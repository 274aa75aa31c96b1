"""Price level, effect of promotions and record lows against plain Python."""

import math
import random
import tempfile
from collections import defaultdict
from statistics import mean

import pytest

from catalog_history.operators import market
from catalog_history.session import Tables
from catalog_history.streaming.price_alerts import record_low_prices

LISTINGS = ("run_epoch long, page_cursor int, page_position int, id long, price int, discount int, "
            "quantity_sold struct<value int>, visible_impression_info struct<amplitude struct<category_l1_name string>>")
SNAPSHOTS = "run_epoch long, row_number long, product_id long, price int, category_l1_name string"


def invented_listings():
    """Made-up listings: skipped runs, two runs on some days, copies, repeated rows, nulls, products that change category."""
    pick, rows = random.Random(9), []
    for run in range(14):
        for product in range(25):
            for copy in range(pick.choice((0, 1, 1, 1, 2))):
                place = pick.choice((None, (None,), (("a",),), (("a",),), (("a",),), (("b",),)))
                row = (run * 50_000, 40 * copy, product, product, pick.choice((None, 0, 5, 6, 7, 8, 9)), pick.choice((None, 0, 1)),
                       pick.choice((None, (None,), (run * product,), (run * 3,))), place)
                rows += [row] * pick.choice((1, 1, 2))
    return rows


@pytest.fixture(params=("invented", "odd"))
def tables(request, spark, odd):
    if request.param == "odd":
        t = Tables(spark, odd)
        return t.listings, t.archived_snapshots
    pick = random.Random(10)
    archived = [(50_000 * run, n, pick.randint(0, 30), pick.choice((None, 4, 5)), pick.choice("abc")) for run in range(-3, 6) for n in range(40)]
    return spark.createDataFrame(invented_listings(), LISTINGS), spark.createDataFrame(archived * 2, SNAPSHOTS)


def category(r):
    place = r.visible_impression_info
    return place and place.amplitude and place.amplitude.category_l1_name


def last_copies(listings):
    """The copy served last of every run and product."""
    kept = {}
    for r in listings.collect():
        old = kept.get((r.run_epoch, r.id))
        if old is None or (old.page_cursor, old.page_position) < (r.page_cursor, r.page_position):
            kept[r.run_epoch, r.id] = r
    return kept


def test_category_price_index(tables):
    listings, snapshots = tables
    seen = {}
    for r in sorted(snapshots.collect(), key=lambda r: r.row_number):
        seen[r.run_epoch, r.product_id] = r.price, r.category_l1_name
    seen |= {k: (r.price, category(r)) for k, r in last_copies(listings).items()}
    daily = {}
    for (run, product), (price, name) in sorted(seen.items()):
        if price is not None and price > 0:
            daily[product, run // 86400] = price, name
    by_day = defaultdict(lambda: defaultdict(dict))
    for (product, day), (price, name) in daily.items():
        by_day[name][day][product] = price
    expected = {}
    for name, days in by_day.items():
        before, index = {}, 100.0
        for day, prices in sorted(days.items()):
            both = prices.keys() & before.keys()
            if both:
                index *= math.exp(mean(math.log(prices[p] / before[p]) for p in both))
            expected[day, name] = len(prices), len(both), pytest.approx(index)
            before = prices
    rows = market.category_price_index(listings, snapshots).selectExpr("unix_date(date(ingestion_date))", "*").collect()
    assert len(rows) == len(expected) and {(r[0], r.category_l1_name): tuple(r)[3:] for r in rows} == expected


def test_promotion_effect(tables):
    products = defaultdict(list)
    for (run, product), r in sorted(last_copies(tables[0]).items()):
        if r.discount is not None and r.quantity_sold and r.quantity_sold.value is not None:
            products[product].append(r)
    rates = defaultdict(list)
    for seen in products.values():
        units, days = defaultdict(int), defaultdict(float)
        for a, b in zip(seen, seen[1:]):
            units[a.discount > 0] += b.quantity_sold.value - a.quantity_sold.value
            days[a.discount > 0] += (b.run_epoch - a.run_epoch) / 86400
        if len(days) == 2:
            rates[category(seen[-1])].append((units[True] / days[True], units[False] / days[False]))
    expected = {}
    for name, pairs in rates.items():
        low, full = map(mean, zip(*pairs))
        expected[name] = len(pairs), pytest.approx(low), pytest.approx(full), pytest.approx(low / full) if full else None
    assert {r[0]: tuple(r)[1:] for r in market.promotion_effect(tables[0]).collect()} == expected


def test_record_lows_follow_late_pages_and_restarts(spark):
    folder, rows = tempfile.mkdtemp(prefix="run-", dir="/tmp"), invented_listings()
    random.Random(11).shuffle(rows)  # any page may come days late
    third = len(rows) // 3
    # Rows of the first delivery come again with the last one.
    for part in (rows[:third], rows[third : 2 * third], rows[2 * third :] + rows[:50]):
        spark.createDataFrame(part, LISTINGS).coalesce(1).write.mode("append").parquet(f"{folder}/listings.parquet")
        found = [tuple(r) for r in record_low_prices(spark, folder, f"{folder}/out", max_files_per_trigger=1).collect()]
        lows, expected = {}, []
        landed = spark.read.parquet(f"{folder}/listings.parquet")
        for (run, product), r in sorted(last_copies(landed).items()):
            if r.price is not None:
                if product in lows and r.price < lows[product][0]:
                    expected.append((product, run, r.price, *lows[product]))
                if product not in lows or r.price < lows[product][0]:
                    lows[product] = r.price, run
        assert sorted(found) == sorted(expected) and expected
