"""Physical plan tests for the core statistics: column pruning, pushdown, shuffles and the absence of Python UDFs."""

import re

import pytest

from reeltally.analytics import statistics
from reeltally.analytics.catalogue import deduplicate_movies, with_tags
from reeltally.analytics.genres import genre_members, genre_top_lists
from reeltally.analytics.tags import distinct_tags
from reeltally.analytics.views import register_views
from reeltally.sources.delimited import RATING_LINES, check_lines
from reeltally.sources.json_documents import check_rating_documents
from reeltally.sources.site import Site
from tests.support import get_query_plan, get_sample_dir


@pytest.fixture(scope="module")
def site(large_spark):
    return Site.at(large_spark, get_sample_dir("sf0.001"))


@pytest.mark.parametrize(
    ("statistic", "columns"),
    [
        (statistics.rating_counts, "mid:bigint"),
        (statistics.monthly_counts, "mid:bigint,ts:int"),
        (statistics.movie_totals, "mid:bigint,score:double"),
    ],
)
def test_statistic_prunes_columns_and_partially_aggregates_before_single_shuffle(
    site, statistic, columns
):
    plan = get_query_plan(statistic(site.ratings))
    assert f"ReadSchema: struct<{columns}>" in plan
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan


def test_genre_lists_apply_limit_before_shuffle_and_avoid_nested_loop_join(site):
    plan = get_query_plan(
        genre_top_lists(
            genre_members(site.movies, site.terms),
            statistics.average_scores(site.ratings),
        )
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert "ReadSchema: struct<mid:bigint,genres:string>" in plan
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast", plan)


def test_tags_are_deduplicated_before_grouping_by_movie(site):
    plan = get_query_plan(
        with_tags(deduplicate_movies(site.movies), distinct_tags(site.tags))
    )
    assert re.search(r"Exchange hashpartitioning\(mid#\w+, tag#", plan)
    assert plan.count("Exchange") == 3


def test_validation_parses_each_line_and_document_once_without_shuffle(site):
    lines_plan = get_query_plan(check_lines(site.lines("rating"), RATING_LINES))
    documents_plan = get_query_plan(check_rating_documents(site.rating_docs))
    assert (lines_plan.count("split("), documents_plan.count("from_json(")) == (1, 1)
    assert not re.search("Exchange|Python", lines_plan + documents_plan)


def test_single_time_zone_query_scans_ratings_once(site):
    register_views(site.ratings, ["UTC", "Europe/Oslo"])
    plan = get_query_plan(
        site.store.spark.sql(
            "SELECT yearmonth FROM ratings_by_month WHERE time_zone = 'Europe/Oslo'"
        )
    )
    assert plan.count("FileScan") == 1


def test_lookup_pushes_down_key_filter(site, store):
    store.publish("ratings", site.ratings, lookup_by=["uid"])
    assert "PushedFilters: [In(uid, [1,2,3])]" in get_query_plan(
        store.lookup("ratings", "uid", [3, 1, 2])
    )
