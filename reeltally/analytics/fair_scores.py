"""Movie scores adjusted for rater bias and reputation, and near-duplicate account detection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from reeltally.analytics.networks import rating_graph
from reeltally.analytics.users import seen_movies
from reeltally.functions.scores import is_on_scale
from reeltally.operators.graphs import iterate
from reeltally.operators.minhash import near_duplicate_sets
from reeltally.workspace import materialize, scratch_scope


def debiased_scores(
    ratings: DataFrame, reg_param: float = 10.0, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each movie's score ``adjusted`` for user rating bias.

    Each on-scale score is modelled as the global mean plus a user bias and a movie bias, fitted by least
    squares with L2 regularization of strength ``reg_param``. Given the movie biases, the optimal user biases
    are damped means. Substituting these leaves one linear equation per movie.
    """
    valid_ratings = ratings.where(is_on_scale())
    votes = valid_ratings.groupBy("uid", "mid").agg(
        count("*").alias("n"), F.sum("score").alias("total")
    )
    n = col("n")
    with scratch_scope() as scope, rating_graph(votes) as graph:
        global_mean = (
            graph.edges.agg(try_divide(F.sum("total"), F.sum(n))).first()[0] or 0.0
        )
        centered_total = col("total") - n * global_mean

        def compute_coupling(vector: DataFrame) -> DataFrame:
            damped_user_mean = (F.sum(n * col("value")) / (F.sum(n) + reg_param)).alias(
                "absorbed"
            )
            return graph.round_trip(
                vector, damped_user_mean, F.sum(-n * col("absorbed")).alias("coupling")
            )

        user_biases = graph.edges.groupBy("uid").agg(
            (F.sum(centered_total) / (F.sum(n) + reg_param)).alias("leniency")
        )
        equations = graph.per_movie(
            user_biases,
            F.sum(n).alias("votes"),
            (F.sum(n) + reg_param).alias("diagonal"),
            F.sum(centered_total - n * col("leniency")).alias("residual"),
        )
        movie_biases = _conjugate_gradients(equations, compute_coupling, tolerance)
        return scope.keep(
            movie_biases.select(
                "mid", "votes", (col("solution") + global_mean).alias("adjusted")
            )
        )


def reputation_weighted_scores(
    ratings: DataFrame, iterations: int = 10, smoothing: float = 0.5
) -> DataFrame:
    """Compute each movie's ``plain`` mean score and a ``weighted`` mean that downweights users far from the consensus.

    A user's repeated ratings of a movie are averaged into one vote. Scores and weights are updated alternately;
    a user's weight is ``1 / (smoothing + MSE)``, where MSE is their mean squared error against the current scores.
    """
    votes = (
        ratings.where(is_on_scale())
        .groupBy("uid", "mid")
        .agg(avg("score").alias("vote"))
    )
    vote = col("vote")
    with scratch_scope() as scope, rating_graph(votes) as graph:

        def update_scores(scores: DataFrame) -> DataFrame:
            user_mse = avg((vote - col("weighted")) * (vote - col("weighted")))
            weight = (1 / (smoothing + user_mse)).alias("weight")
            return graph.round_trip(
                scores,
                weight,
                (F.sum(vote * col("weight")) / F.sum("weight")).alias("weighted"),
            )

        unweighted = graph.edges.groupBy("mid").agg(
            count("*").alias("voters"), avg(vote).alias("plain")
        )
        weighted = iterate(
            unweighted.select("mid", col("plain").alias("weighted")),
            update_scores,
            iterations - 1,
        )
        return scope.keep(unweighted.join(weighted, "mid"))


def copycat_accounts(
    ratings: DataFrame, min_similarity: float = 0.7, min_movies: int = 20
) -> DataFrame:
    """Find account pairs that rated nearly the same movies, with their ``common`` count and Jaccard ``overlap``."""
    user_movies = materialize(seen_movies(ratings).toDF("id", "feature"))
    return near_duplicate_sets(user_movies, min_similarity, min_movies).toDF(
        "uid_a", "uid_b", "common", "overlap"
    )


def _conjugate_gradients(
    equations: DataFrame,
    coupling_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve the positive definite system ``diagonal * x + coupling_fn(x) = residual``, adding x as ``solution``.

    There is one equation per ``mid``. Conjugate gradient with a Jacobi (diagonal) preconditioner needs about a
    third as many passes over the ratings as alternating user and movie updates. It stops once the largest
    absolute preconditioned residual is below ``tolerance``.
    """
    residual, diagonal, direction, matvec = map(
        col, ("residual", "diagonal", "direction", "image")
    )
    state = materialize(equations).withColumns(
        {"solution": lit(0.0), "direction": residual / diagonal}
    )
    for _ in range(max_iterations):
        coupled = state.join(
            coupling_fn(state.select("mid", direction.alias("value"))), "mid"
        )
        state = materialize(
            coupled.withColumn("image", diagonal * direction + col("coupling")).drop(
                "coupling"
            )
        )
        # These sums also give the next residual's squared norm, which avoids a second pass.
        max_residual, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            state.agg(
                F.max(F.abs(residual / diagonal)),
                F.sum(residual * residual / diagonal),
                F.sum(direction * matvec),
                F.sum(residual * matvec / diagonal),
                F.sum(matvec * matvec / diagonal),
            ).first()
        )
        if not max_residual:
            return state
        alpha = residual_norm_sq / curvature
        state = state.withColumn("solution", col("solution") + alpha * direction)
        state = state.withColumn("residual", residual - alpha * matvec)
        if max_residual < tolerance:
            return state
        beta = 1 + alpha * (alpha * matvec_norm_sq - 2 * cross_term) / residual_norm_sq
        state = state.withColumn("direction", residual / diagonal + beta * direction)
    raise ArithmeticError(f"the offsets did not settle within {max_iterations} steps")
