"""Queries for movie similarity and count-based recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics.genres import genre_members
from reeltally.analytics.users import build_viewing_history
from reeltally.queries import sql_parts as sql
from reeltally.recommend import neighbours, picks, rules
from reeltally.recommend.evaluation import compare_recommenders
from reeltally.sources.site import Site
from reeltally.sources.store import Store

GENRE_PICKS_FOR_USERS_SQL = f"""
WITH {sql.GENRE_MEMBERS}, {sql.TOTALS}, {sql.SEEN}, favourites AS (
    SELECT uid, genre FROM seen JOIN members USING (mid) GROUP BY uid, genre
    QUALIFY {sql.place("uid", "count(*) DESC, genre")} = 1)
SELECT uid, genre, {sql.place("uid", "avg DESC, mid")} AS pos, mid, avg
FROM favourites JOIN members USING (genre) JOIN totals USING (mid) ANTI JOIN seen USING (uid, mid)
WHERE avg IS NOT NULL QUALIFY pos <= 10
"""


def genre_picks_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten highest-rated unseen movies in each user's favourite genre, keyed by user id."""
    site = Site.at(spark, data_dir)
    recommendations = picks.genre_picks(
        genre_members(site.movies, site.terms), site.ratings
    )
    return Store.scratch(spark).publish(
        "genre_picks", recommendations, lookup_by=["uid"]
    )


SIMILAR_MOVIES_BY_AUDIENCE_SQL = f"WITH {sql.NEIGHBOURS} FROM neighbours"


def similar_movies_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by audience overlap."""
    return neighbours.audience_neighbours(
        build_viewing_history(Site.at(spark, data_dir).ratings)
    )


def similar_movies_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten nearest neighbours by tag similarity for each movie with enough tags."""
    return neighbours.tag_neighbours(Site.at(spark, data_dir).tags)


NEIGHBOUR_RECOMMENDATIONS_SQL = f"""
WITH {sql.NEIGHBOURS}, {sql.LIKES}, scored AS (
    SELECT uid, other_mid AS mid, sum(similarity) AS score
    FROM likes JOIN neighbours USING (mid) GROUP BY uid, other_mid)
SELECT uid, {sql.place("uid", "round(score, 9) DESC, mid")} AS pos, mid, score
FROM scored ANTI JOIN seen USING (uid, mid) QUALIFY pos <= 10
"""


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten unseen movies most similar to those each user liked, keyed by user id."""
    recommendations = neighbours.neighbour_recommendations(
        Site.at(spark, data_dir).ratings
    )
    return Store.scratch(spark).publish(
        "neighbour_recommendations", recommendations, lookup_by=["uid"]
    )


RECOMMENDER_BACKTEST_SQL = f"""
WITH {sql.SEEN}, later AS (SELECT DISTINCT uid, mid, true AS is_hit FROM rating_feed), lists AS (
    SELECT 'genre_picks' AS recommender, uid, pos, mid FROM ({GENRE_PICKS_FOR_USERS_SQL})
    UNION ALL SELECT 'neighbours', uid, pos, mid FROM ({NEIGHBOUR_RECOMMENDATIONS_SQL})
    UNION ALL SELECT 'popular', uid, {sql.place("uid", "raters DESC, mid")} AS pos, mid
    FROM (FROM (SELECT DISTINCT uid FROM seen), (SELECT mid, count(*) AS raters FROM seen GROUP BY mid))
    ANTI JOIN seen USING (uid, mid) QUALIFY pos <= 10
), entries AS (
    SELECT *, pos = min(pos) FILTER (WHERE is_hit) OVER (PARTITION BY recommender, uid) AS is_first_hit,
           (SELECT count(DISTINCT uid) FROM later) AS audience
    FROM lists SEMI JOIN rating_feed USING (uid) LEFT JOIN later USING (uid, mid))
SELECT recommender, count(DISTINCT mid) AS movies, count(DISTINCT uid) AS users,
       count(*) FILTER (WHERE is_first_hit) AS hits, coalesce(hits / audience, 0) AS hit_rate,
       coalesce(sum(1 / pos) FILTER (WHERE is_first_hit) / audience, 0) AS reciprocal_rank
FROM (SELECT unnest(['genre_picks', 'neighbours', 'popular']) AS recommender) LEFT JOIN entries USING (recommender)
GROUP BY recommender, audience
"""


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the genre, neighbour and popularity recommenders against the rating feed by hit rate and MRR."""
    site = Site.at(spark, data_dir)
    history = build_viewing_history(site.ratings)
    recommendations = {
        "genre_picks": picks.genre_picks(
            genre_members(site.movies, site.terms), site.ratings, history=history
        ),
        "neighbours": neighbours.neighbour_recommendations(
            site.ratings, history=history
        ),
        "popular": picks.popular_picks(site.ratings, history=history),
    }
    return compare_recommenders(recommendations, site.rating_feed)


LIKED_TOGETHER_RULES_SQL = f"""
WITH {sql.LIKES}, premises AS (
    SELECT *, count(*) OVER (PARTITION BY mid_a, mid_b) AS fans FROM (
        SELECT uid, mid AS mid_a, NULL AS mid_b FROM likes
        UNION ALL SELECT a.uid, a.mid, b.mid FROM likes a JOIN likes b ON a.uid = b.uid AND a.mid < b.mid)
    QUALIFY fans >= 20
), outcomes AS (
    SELECT uid, mid AS then_mid, count(*) OVER (PARTITION BY mid) / (SELECT count(DISTINCT uid) FROM likes) AS rate
    FROM likes)
SELECT mid_a, mid_b, then_mid, count(*) AS support, count(*) / fans AS confidence, count(*) / fans / rate AS lift
FROM premises JOIN outcomes USING (uid) WHERE then_mid <> mid_a AND then_mid IS DISTINCT FROM mid_b
GROUP BY mid_a, mid_b, then_mid, fans, rate HAVING support >= 20 AND confidence >= 0.5
"""


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of the form "users who liked these one or two movies also liked that one"."""
    return rules.liked_together_rules(Site.at(spark, data_dir).ratings)
