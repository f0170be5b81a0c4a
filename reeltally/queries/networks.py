"""Iterative graph queries over users, movies and actors, and queries that counter rating manipulation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import fair_scores, networks
from reeltally.analytics.users import build_viewing_history
from reeltally.queries import sql_parts as sql
from reeltally.recommend.neighbours import audience_neighbours
from reeltally.sources.site import Site


def _unroll_iterations(step_sql: str, n_iter: int) -> str:
    """Build CTEs ``state_1`` to ``state_<n_iter>`` from ``step_sql``, where ``{previous}`` names the preceding CTE."""
    return ", ".join(
        f"state_{i + 1} AS MATERIALIZED ({step_sql.format(previous=f'state_{i}')})"
        for i in range(n_iter)
    )


def debiased_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's average rating, corrected for user bias."""
    return fair_scores.debiased_scores(Site.at(spark, data_dir).ratings)


_REWEIGHT = """
    SELECT mid, sum(vote * weight) / sum(weight) AS score FROM votes JOIN (
        SELECT uid, 1 / (0.5 + avg((vote - score) ** 2)) AS weight FROM votes JOIN {previous} USING (mid) GROUP BY uid
    ) USING (uid) GROUP BY mid"""

REPUTATION_WEIGHTED_SCORES_SQL = f"""
WITH votes AS (SELECT uid, mid, avg(score) AS vote FROM ratings WHERE {sql.VALID_SCORE} GROUP BY ALL),
state_0 AS (SELECT mid, count(*) AS voters, avg(vote) AS score FROM votes GROUP BY mid), {_unroll_iterations(_REWEIGHT, 9)}
SELECT mid, voters, state_0.score AS plain, state_9.score AS weighted FROM state_0 JOIN state_9 USING (mid)
"""


def reputation_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores that down-weight users whose ratings deviate from the consensus."""
    return fair_scores.reputation_weighted_scores(Site.at(spark, data_dir).ratings)


def approx_copycat_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that rated nearly the same movies, a sign of rating manipulation."""
    return fair_scores.copycat_accounts(Site.at(spark, data_dir).ratings)


_PAGERANK_STEP = """
    SELECT mid, count(*) AS fans, 0.15 / (SELECT count(*) FROM state_0) + 0.85 * sum(share) AS weight FROM likes JOIN (
        SELECT uid, sum(weight / fans) / count(*) AS share FROM likes JOIN {previous} USING (mid) GROUP BY uid
    ) USING (uid) GROUP BY mid"""

MOVIE_WALK_RANK_SQL = f"""
WITH {sql.LIKES},
state_0 AS (SELECT mid, count(*) AS fans, 1 / count(*) OVER () AS weight FROM likes GROUP BY mid),
{_unroll_iterations(_PAGERANK_STEP, 10)}
FROM state_10
"""


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each liked movie's PageRank on the bipartite graph of users and the movies they liked."""
    return networks.walk_rank(Site.at(spark, data_dir).ratings)


def cast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movies linked by shared actors, showing which are unreachable by browsing cast."""
    return networks.cast_components(Site.at(spark, data_dir).movies)


_LABEL_PROPAGATION_STEP = f"""
    SELECT l.mid, label FROM links l JOIN {{previous}} s ON s.mid = l.other_mid GROUP BY l.mid, label
    QUALIFY {sql.place("l.mid", "count(*) DESC, label")} = 1"""

MOVIE_COMMUNITIES_SQL = f"""
WITH {sql.NEIGHBOURS}, state_0 AS (SELECT DISTINCT mid, mid AS label FROM ratings), links AS MATERIALIZED (
    SELECT mid, other_mid FROM neighbours UNION SELECT other_mid, mid FROM neighbours UNION FROM state_0
), {_unroll_iterations(_LABEL_PROPAGATION_STEP, 10)}
SELECT mid, label AS community, count(*) OVER (PARTITION BY label) AS community_size FROM state_10
"""


def movie_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies by shared audience using label propagation, as an alternative to the fixed genres."""
    history = build_viewing_history(Site.at(spark, data_dir).ratings)
    return networks.movie_communities(history, audience_neighbours(history))
