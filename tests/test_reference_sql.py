"""Each job with a DuckDB statement returns exactly what the statement returns."""

from __future__ import annotations

import os

import pytest

from connwatch.plans import jobs
from connwatch.plans.reference_sql import reference_sql
from tests.conftest import bag, duckdb_views

FOLDERS = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, path)
    rel = duckdb_views(path).sql(reference_sql()[name])
    assert list(result.columns) == list(rel.columns)
    assert bag(result.collect()) == bag(rel.fetchall())


def test_odd_tables_match_reference_sql(spark, data_root):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row copy of the tables next to the scale folders")
    con = duckdb_views(odd)
    for name, sql in reference_sql().items():
        assert bag(getattr(jobs, name)(spark, odd).collect()) == bag(con.sql(sql).fetchall()), name
