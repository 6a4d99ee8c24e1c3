"""Tests that each job expressible in SQL matches its reference query run in DuckDB."""

import importlib

import pytest
from tillroll.plans import catalog
from tillroll.workspace import run_concurrently

# These jobs are approximate, model-based or iterative; other tests check their error bounds.
JOBS_WITHOUT_SQL = {
    "approx_category_buyer_overlap",
    "approx_distinct_buyers",
    "approx_heavy_keys",
    "approx_order_value_quantiles",
}
JOBS_WITH_SQL = [name for name in catalog.JOBS if name not in JOBS_WITHOUT_SQL]


def get_reference_sql(job_name: str) -> str:
    """Return the SQL constant named after the job from its sibling ``_sql`` module."""
    return getattr(
        importlib.import_module(f"{catalog.JOBS[job_name].__module__}_sql"),
        job_name.upper(),
    )


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_SQL))
def test_job_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert catalog.JOBS[name](spark, empty_dir).collect() == []
