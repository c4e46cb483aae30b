"""Check each job that has a reference SQL statement against DuckDB's result for that statement."""

from itertools import product

import pytest

from staymart.cli import find_jobs
from staymart.jobs import sql
from tests.helpers import assert_same_rows, run_sql

# These jobs build the date dimension, which rejects invalid months.
STRICT_JOBS = {
    "check_declared_types",
    "check_foreign_keys",
    "check_not_null",
    "check_primary_keys",
    "dim_date",
    "fact_monthly",
    "load_warehouse",
    "warehouse_adhoc_sql",
    "warehouse_incremental_load",
    "warehouse_report",
}
# These jobs switch to a skew-handling plan when they detect a hot key.
SKEW_AWARE_JOBS = [
    "climate_coverage",
    "constrained_fact_load",
    "implied_exchange_rates",
    "like_for_like_growth",
    "listing_history",
    "listing_month_gaps",
    "listing_trailing_year",
    "occupancy_by_rating_as_of",
]


@pytest.mark.parametrize(
    "name, data",
    [
        *product(sql.list_job_names(), ["sample", "awkward", "empty"]),
        *product(SKEW_AWARE_JOBS, ["hot"]),
    ],
)
def test_job_matches_reference_sql(spark, request, name, data):
    if data == "awkward" and name in STRICT_JOBS:
        data = "loadable"
    data_dir = request.getfixturevalue(f"{data}_dir")
    columns, expected = run_sql(data_dir, sql.load_statement(name))
    result_df = find_jobs()[name](spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)
    assert expected or data == "empty"
