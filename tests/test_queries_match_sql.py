"""Test that every query with a reference SQL statement matches it on generated, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from panelwash.queries import cleaning, gaps, outliers, preparation, profiling, timeline
from tests.compare import assert_same_table, run_sql

SQL_BY_QUERY_NAME = {
    name.removesuffix("_SQL").lower(): (module, sql)
    for module in (cleaning, preparation, profiling, outliers, gaps, timeline)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.fixture(scope="module")
def results(request, spark, cutting_spark, small_study, odd_study, empty_study):
    """Map each selected case to its study directory and result future. Small queries mostly wait, so run them concurrently."""
    studies = {
        "generated": (spark, small_study),
        "odd": (cutting_spark, odd_study),
        "empty": (spark, empty_study),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, study: str):
        return getattr(SQL_BY_QUERY_NAME[name][0], name)(*studies[study]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["study"]): (
            studies[case["study"]][1],
            pool.submit(run_query, **case),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("study", ["generated", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_BY_QUERY_NAME)
def test_query_matches_reference_sql(results, name, study):
    study_dir, future = results[name, study]
    assert_same_table(future.result(), run_sql(SQL_BY_QUERY_NAME[name][1], study_dir))
