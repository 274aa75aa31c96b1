"""Every job that has a SQL statement of its result returns exactly the rows the SQL computes."""

import pytest

from catalog_history.plans import catalog, result_sql
from tests.frames import assert_same_rows, duck, rows_of_pandas, rows_of_spark

# Jobs whose surrogate keys are open to any numbering: compared without them.
OPEN_KEYS = {"initial_load", "scd2_merge", "scd2_merge_null_safe", "scd2_refresh", "staging_replace"}
# Jobs whose rows hold values compared after parsing, tested elsewhere.


@pytest.mark.parametrize("name", result_sql.available())
def test_job_matches_result_sql(spark, sf001, name):
    result = getattr(catalog, name)(spark, sf001)
    columns = [c for c in result.columns if not (name in OPEN_KEYS and c == "product_sk")]
    expected = duck(result_sql.load(name), sf001)
    assert_same_rows(rows_of_spark(result, columns), rows_of_pandas(expected, columns), columns)
