"""Forecasts beat repeating the week before, and never look ahead."""

from math import log1p
from statistics import mean

import pytest
from pyspark.sql import functions as F

from catalog_history.operators.forecast import WEEK, check_last_week, forecast_week, sold_totals
from catalog_history.session import Tables


@pytest.mark.parametrize("folder", ["sf001", "sf0001", "odd"])
def test_forecasts_beat_the_week_before(spark, request, folder):
    totals = sold_totals(Tables(spark, request.getfixturevalue(folder)).listings).cache()
    end = totals.agg(F.max("run_epoch")).first()[0]
    seen = {}
    for r in sorted(totals.collect(), key=lambda r: r.run_epoch):
        seen.setdefault(r.product_id, []).append((r.run_epoch, r.total))
    found = {r.product_id: (r.forecast, r.actual) for r in check_last_week(totals, F.lit(end)).collect()}
    errors, repeated = [], []
    for product, rows in seen.items():
        until = lambda t: next((total for run, total in reversed(rows) if run <= t), None)
        if until(end - WEEK) is None or rows[-1][0] <= end - WEEK:
            assert product not in found
            continue
        forecast, actual = found.pop(product)
        assert forecast >= 0 and actual == max(rows[-1][1] - until(end - WEEK), 0)
        if until(end - 2 * WEEK) is not None:
            errors.append(abs(log1p(forecast) - log1p(actual)))
            repeated.append(abs(log1p(max(until(end - WEEK) - until(end - 2 * WEEK), 0)) - log1p(actual)))
    assert not found and mean(errors) <= 0.9 * mean(repeated)


def test_later_rows_and_short_histories(spark):
    # Invented totals: 2 a day, 4 a day, falling, and seen once; what comes after day 10 must not matter.
    day = WEEK // 7
    rows = [(0, 1, 5), (10 * day, 1, 25), (0, 2, 0), (10 * day, 2, 40), (0, 3, 9), (10 * day, 3, 1), (day, 4, 7)]
    table = lambda rows: spark.createDataFrame(rows, "run_epoch long, product_id long, total long")
    found = dict(map(tuple, forecast_week(table(rows), F.lit(10 * day)).collect()))
    assert found == {1: 7 * 21 / 10.5, 2: 7 * 41 / 10.5, 3: 7 * 1 / 10.5, 4: 7 * 2.0}
    late = table([*rows, (11 * day, 1, 9999), (11 * day, 5, 3)])
    assert dict(map(tuple, forecast_week(late, F.lit(10 * day)).collect())) == found
    assert forecast_week(table(rows).limit(0), F.lit(1)).count() == 0
