"""Plan checks: no Python in the hot path, no cartesian products, pushed-down scans."""

import pytest

from catalog_history.plans import catalog

CHECKED = [
    "snapshot_diff", "conflicting_copies", "dedupe_run_copies", "category_product_counts", "price_change_events",
    "point_in_time_facts", "current_catalog", "changed_products", "scd2_merge", "batch_row_number",
    "run_completeness", "late_pages", "dimension_as_of", "vanished_products", "rekey_facts",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_listing_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(catalog.category_product_counts(spark, sf001))
    assert "offers" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["conflicting_copies", "run_completeness"])
def test_exact_repeats_are_dropped_without_the_compared_columns(spark, sf001, name):
    assert "partial_first(name" not in _plan(getattr(catalog, name)(spark, sf001))
