"""Test every built-in query on three datasets: a realistic sample, edge cases with large-data settings, and empty."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reeltally.queries import all_queries, get_reference_sql
from tests import expectations
from tests.odd_site import odd_tables, write_site_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_sample_dir,
    clone_session,
)

QUERIES = all_queries()


@pytest.fixture(scope="module")
def sites(spark, large_spark, tmp_path_factory):
    return {
        "sample": (spark, get_sample_dir("sf0.01")),
        "odd": (
            large_spark,
            write_site_tables(tmp_path_factory.mktemp("odd"), **odd_tables()),
        ),
        "empty": (spark, write_site_tables(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def results(request, sites):
    """Run the selected test cases concurrently, since scheduling overhead dominates jobs this small."""

    def run_query(site, name):
        spark, data_dir = sites[site]
        return QUERIES[name](clone_session(spark), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["site"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("site", ["sample", "odd", "empty"])
def test_query_returns_expected_results(sites, results, site, name):
    db = connect_duckdb(sites[site][1])
    actual = db.from_arrow(results[site, name].result())
    if reference_sql := get_reference_sql(QUERIES[name]):
        expected = db.sql(reference_sql)
        assert (actual.columns, list(map(str, actual.types))) == (
            expected.columns,
            list(map(str, expected.types)),
        )
        assert_same_rows(actual.fetchall(), expected.fetchall())
    else:
        actual.to_table("result")
        getattr(expectations, name)(db)
