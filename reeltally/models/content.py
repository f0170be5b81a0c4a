"""Content-based models that infer a movie's genre, expected score and topics from its text and metadata."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    floor,
    get,
    inline,
    lit,
    log1p,
    log2,
    lower,
    posexplode,
    struct,
    transform,
    zeroifnull,
)

from reeltally.analytics.catalogue import parse_catalogue
from reeltally.analytics.genres import genre_members
from reeltally.analytics.search import document_words
from reeltally.functions.scores import (
    HIGHEST,
    LOWEST,
    clip_to_scale,
    desc_rounded,
    is_on_scale,
)
from reeltally.models.factors import SEED
from reeltally.operators.frames import union_by_name
from reeltally.operators.joins import Lookup, lookup_join, shuffle_partitions
from reeltally.operators.ranking import number_rows, collect_ordered_list, top_k
from reeltally.sources.store import Store
from reeltally.workspace import materialize

TOPIC_MODEL = "topic_model"
TOPICS = "topics"
MOVIE_TOPICS = "movie_topics"

# Additive smoothing for naive Bayes: the pseudocount added to each (genre, word) pair.
SMOOTHING = 0.5

# Topic model feature dimension. Slots are assigned round-robin by descending frequency, so every collision is with
# a rare word.
NUM_WORD_FEATURES = 1 << 17


def word_weights(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Materialize the log-scaled frequency (``weight``) of each ``word`` in a catalogue movie's name, plot and tags."""
    counts = (
        document_words(movies, tags)
        .groupBy("mid", "word")
        .count()
        .join(movies, "mid", "left_semi")
    )
    return materialize(
        counts.select(
            "mid", "word", floor(log2("count") + 1).cast("int").alias("weight")
        )
    )


def shared_words(weights: DataFrame, max_share: float = 1.0) -> DataFrame:
    """Return all words found in at least two ``movies`` and at most ``max_share`` of those with words (no size cap)."""
    max_doc_freq = max(2, max_share * weights.select("mid").distinct().count())
    return (
        weights.groupBy("word")
        .agg(F.count("*").alias("movies"))
        .where(col("movies").between(2, max_doc_freq))
    )


def predict_genres(
    movies: DataFrame, tags: DataFrame, genres: Sequence[str], is_held_out: Column
) -> DataFrame:
    """Predict one of ``genres`` for each movie that has none of them, using naive Bayes on its words.

    Labelled movies form the training set, except those whose ``mid`` matches ``is_held_out``. These also get a
    prediction, flagged ``held_out``, which can be used to measure accuracy.

    The model is a table of counts by genre and word, so the vocabulary size is unbounded.
    """
    weights = word_weights(movies, tags)
    vocabulary = Lookup.of(shared_words(weights).select("word"))
    weights = vocabulary.join(weights, "word", stored=True)
    labels = materialize(genre_members(movies, genres))
    train_labels = Lookup.of(labels.where(~is_held_out))
    labelled_movies = labels.select("mid", lit(True).alias("held_out")).distinct()
    to_predict = movies.select("mid").distinct().join(labelled_movies, "mid", "left")
    to_predict = Lookup.of(
        to_predict.where(col("held_out").isNull() | is_held_out).fillna(
            {"held_out": False}
        )
    )

    counts = materialize(
        train_labels.join(weights, "mid")
        .groupBy("word", "genre")
        .agg(F.sum("weight").alias("count"))
    )
    genre_sizes = dict(train_labels.rows.groupBy("genre").count().collect()) or {
        min(genres, default=None): 1
    }
    genre_totals = dict(counts.groupBy("genre").sum("count").collect())
    vocabulary_size = max(vocabulary.rows.count(), 1)
    # Score every word as unseen first, then add a correction for the words observed in each genre.
    baselines = [
        struct(
            lit(genre).cast("string").alias("genre"),
            (
                math.log(size)
                - col("length")
                * math.log(genre_totals.get(genre, 0) / SMOOTHING + vocabulary_size)
            ).alias("odds"),
        )
        for genre, size in genre_sizes.items()
    ]
    features = materialize(to_predict.join(weights, "mid"))
    doc_lengths = (
        union_by_name([to_predict.rows, features])
        .groupBy("mid", "held_out")
        .agg(zeroifnull(F.sum("weight")).alias("length"))
    )
    correction = col("weight") * log1p(col("count") / SMOOTHING)
    word_corrections = lookup_join(features, counts, "word", stored=True).select(
        "mid", "held_out", "genre", correction.alias("odds")
    )
    contributions = doc_lengths.select(
        "mid", "held_out", inline(array(*baselines))
    ).union(word_corrections)
    genre_scores = contributions.groupBy(
        "mid", "held_out", col("genre").alias("predicted")
    ).agg(F.sum("odds").alias("odds"))
    return top_k(genre_scores, ["mid"], [desc_rounded("odds"), "predicted"], 1).select(
        "mid", "held_out", "predicted"
    )


def cold_start_scores(
    movies: DataFrame,
    ratings: DataFrame,
    is_held_out: Column,
    min_votes: int = 5,
    l2_penalty: float = 250.0,
) -> DataFrame:
    """Predict a movie's mean score from its credits, genres, languages, decade and runtime using ridge regression.

    Trains on movies with at least ``min_votes`` in-range scores whose ``mid`` does not match ``is_held_out``, and
    returns all other movies with their observed ``votes`` and ``avg`` alongside the prediction.
    """
    scores = (
        ratings.where(is_on_scale())
        .groupBy("mid")
        .agg(F.count("*").alias("votes"), avg("score").alias("avg"))
    )
    catalogue = materialize(
        _catalogue_features(movies).join(scores, "mid", "left").fillna({"votes": 0})
    )

    is_train = (col("votes") >= min_votes) & ~is_held_out
    train_df = catalogue.where(is_train)
    predict_df = catalogue.where(~is_train)
    count, mean, stddev = train_df.agg(
        F.count("*"), avg("avg"), F.stddev("avg")
    ).first()
    if stddev:
        # MLlib averages the loss and divides the penalty by the label standard deviation; compensate for both.
        ridge = LinearRegression(
            labelCol="avg",
            regParam=l2_penalty * stddev / count,
            standardization=False,
            maxIter=40,
            tol=1e-5,
        )
        predict_df = ridge.fit(train_df).transform(predict_df)
    else:
        predict_df = predict_df.withColumn(
            "prediction", lit(mean or (LOWEST + HIGHEST) / 2)
        )
    return predict_df.select(
        "mid", "votes", "avg", clip_to_scale(col("prediction")).alias("predicted")
    )


def publish_topics(
    store: Store, movies: DataFrame, tags: DataFrame, k: int = 16, iterations: int = 12
) -> None:
    """Fit ``k`` topics with latent Dirichlet allocation; publish their ``words`` and each movie's ``share`` per topic.

    Uses words that appear in at least two movies and at most a quarter of them. The upper limit removes stop words
    without a language-specific list. A movie with no in-vocabulary words gets the model's prior topic distribution.
    """
    with store.commit() as commit:
        weights = word_weights(movies, tags)
        ranked_words = number_rows(
            shared_words(weights, max_share=0.25), [], [desc("movies"), "word"]
        )
        vocabulary = Lookup.of(
            ranked_words.withColumn("slot", (col("pos") - 1) % NUM_WORD_FEATURES)
        )
        topics = store.spark.range(k).select(col("id").cast("int").alias("topic"))
        if num_features := min(vocabulary.rows.count(), NUM_WORD_FEATURES):
            vectors = _bags(vocabulary.join(weights, "word", stored=True), num_features)
            # Each iteration uses the full dataset, so early iterations need little downweighting.
            model = LDA(
                k=k,
                maxIter=iterations,
                subsamplingRate=1.0,
                learningOffset=0.1,
                seed=SEED,
            ).fit(vectors)
            commit.save_model(TOPIC_MODEL, model)
            top_terms = model.describeTopics(8).select(
                "topic", posexplode("termIndices").alias("pos", "slot")
            )
            slot_words = vocabulary.rows.where(col("pos") <= num_features).select(
                "slot", "word"
            )
            topics = (
                top_terms.join(slot_words, "slot")
                .groupBy("topic")
                .agg(collect_ordered_list("word")["word"].alias("words"))
            )
            inferred = model.transform(vectors).select(
                "mid", vector_to_array("topicDistribution").alias("mix")
            )
            prior = model.estimatedDocConcentration().toArray()
            distributions = (
                movies.select("mid").distinct().join(inferred, "mid", "left")
            )
            distributions = distributions.withColumn(
                "mix", coalesce("mix", lit((prior / prior.sum()).tolist()))
            )
        else:
            topics = topics.withColumn("words", array().cast("array<string>"))
            distributions = (
                movies.select("mid").distinct().withColumn("mix", lit([1 / k] * k))
            )
        commit.replace(TOPICS, topics)
        commit.replace(
            MOVIE_TOPICS,
            distributions.select("mid", posexplode("mix").alias("topic", "share")),
        )


def _bags(weights: DataFrame, num_features: int) -> DataFrame:
    """Convert each movie's word weights to a sparse ``features`` vector indexed by slot."""
    repeated_slots = array_repeat(col("slot").cast("string"), col("weight"))
    by_movie = weights.repartition(
        shuffle_partitions(weights.sparkSession), "mid"
    ).groupBy("mid")
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(num_features))), "slots", "features"
    )
    vectors = vectorizer.transform(
        by_movie.agg(flatten(collect_list(repeated_slots)).alias("slots"))
    )
    return materialize(vectors.drop("slots").sortWithinPartitions("mid"))


def _catalogue_features(movies: DataFrame) -> DataFrame:
    """Hash each movie's attributes into a feature vector. Repeating a token reduces its effective regularization."""
    feature_specs = {
        "lead director": (array(get("directors", 0)), 12),
        "lead genre": (array(get("genres", 0)), 12),
        "director": ("directors", 4),
        "genre": ("genres", 4),
        "language": ("languages", 4),
        "decade": (array(floor(col("shot_year") / 10)), 4),
        "length": (array(floor(col("minutes") / 15)), 4),
        "actor": ("actors", 1),
    }

    def build_tokens(prefix: str, values: Column | str, repeats: int) -> Column:
        prefixed = transform(
            values, lambda value: concat(lit(f"{prefix}:"), lower(value.cast("string")))
        )
        return flatten(array_repeat(array_compact(prefixed), repeats))

    all_tokens = concat(
        *[build_tokens(prefix, *spec) for prefix, spec in feature_specs.items()]
    )
    tokenized = parse_catalogue(movies).select("mid", all_tokens.alias("tokens"))
    return (
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=2**16)
        .transform(tokenized)
        .drop("tokens")
    )
