"""Test that the ML models recover known patterns from small synthetic datasets."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql.functions import col, lit, max_by

from reeltally import schemas
from reeltally.models import content, segments
from tests.support import collect_sorted_rows, table

LARGE_ID = 2**40


def taste_group(entity_id):
    return entity_id % 2


def catalogue(spark, records):
    return table(
        spark,
        schemas.MOVIE,
        [tuple(map(record.get, schemas.MOVIE.names)) for record in records],
    )


@pytest.mark.parametrize("mixes", [3, 8])
def test_few_distinct_genre_distributions_each_get_own_segment(spark, store, mixes):
    terms = list("abcdefgh")
    movies = catalogue(
        spark, [{"mid": mid, "genres": term} for mid, term in enumerate([*terms, None])]
    )
    pairs = [(uid, uid if uid < mixes else 0) for uid in range(300)] + [
        (1, 1),
        (999, 8),
    ]
    segments.publish_segments(
        store, table(spark, "uid long, mid long", pairs), movies, terms
    )
    sizes = store.read(segments.USER_SEGMENTS).groupBy("segment").count()
    assert sorted(row["count"] for row in sizes.collect()) == [1] * (mixes - 1) + [
        301 - mixes
    ]
    assert collect_sorted_rows(
        store.read(segments.SEGMENT_CENTRES).where("share > 0").select("genre", "share")
    ) == [(term, 1.0) for term in terms[:mixes]]


def test_single_user_forms_one_segment(spark, store):
    movies = catalogue(spark, [{"mid": 1, "genres": "Drama"}])
    segments.publish_segments(
        store, table(spark, "uid long, mid long", [(5, 1)]), movies, ["Drama", "War"]
    )
    assert collect_sorted_rows(store.read(segments.USER_SEGMENTS)) == [(5, 0)]


def test_genre_prediction_uses_full_description_without_label_leakage(spark):
    terms = ["Western", "Horror"]
    keywords = ["saloon", "ghost"]
    records = [
        {
            "mid": mid,
            "descr": "and so on " * 500 + keywords[taste_group(mid)],
            "genres": terms[taste_group(mid)],
        }
        for mid in range(40)
    ]
    # These held-out horror movies are mislabelled; if their labels leaked, the model would map "decoy" to Western.
    records += [
        {"mid": mid, "name": "decoy " * 9, "genres": "Western"}
        for mid in range(101, 140, 2)
    ] + [{"mid": 99}]
    tags = table(
        spark, schemas.TAG, [(1, mid, "Ghost!", 0) for mid in range(99, 140, 2)]
    )
    predictions = content.predict_genres(
        catalogue(spark, records), tags, terms, col("mid") >= 36
    )
    expected_ids = [*range(36, 40), *range(99, 140, 2)]
    assert sorted(predictions.collect()) == [
        (mid, mid != 99, terms[taste_group(mid)]) for mid in expected_ids
    ]


def test_genre_prediction_uses_rare_words_in_large_vocabulary(spark):
    filler = " ".join(f"w{i}" for i in range(25_000))
    plots = {"Western": "saloon", "Horror": "zombie"}
    records = [
        {"mid": mid, "descr": f"{filler} {plots[term]}", "genres": term}
        for mid, term in enumerate(plots)
    ]
    records += [{"mid": 5, "descr": f"{filler} saloon"}, {"mid": 6, "descr": "zombie"}]
    predictions = content.predict_genres(
        catalogue(spark, records),
        table(spark, schemas.TAG, []),
        list(plots),
        lit(False),
    )
    assert collect_sorted_rows(predictions) == [
        (5, False, "Western"),
        (6, False, "Horror"),
    ]


def test_topic_model_separates_vocabularies_and_is_saved(spark, store):
    plots = [" ".join(f"{letter}{i}" for i in range(8)) for letter in "abcde"]
    records = [{"mid": mid, "descr": f"the {plots[mid % 5]}"} for mid in range(100)]
    content.publish_topics(
        store,
        catalogue(spark, [*records, {"mid": -1}]),
        table(spark, schemas.TAG, []),
        k=12,
    )
    main_topic = dict(
        store.read(content.MOVIE_TOPICS)
        .groupBy("mid")
        .agg(max_by("topic", "share"))
        .collect()
    )
    words = dict(store.read(content.TOPICS).collect())
    assert sorted(main_topic) == list(range(-1, 100))
    assert len({main_topic[mid] for mid in range(5)}) >= 4
    assert all(
        main_topic[mid] == main_topic[mid % 5] and "the" not in words[main_topic[mid]]
        for mid in range(100)
    )
    assert LocalLDAModel.load(store.model_path(content.TOPIC_MODEL)).vocabSize() == 40


def test_cold_start_scores_use_director_and_ignore_held_out_ratings(spark):
    records = [
        {"mid": mid, "directors": ["Ace", "Hack"][taste_group(mid)]}
        for mid in range(44)
    ]
    movies = catalogue(spark, [*records, {"mid": 50}])
    ratings = [
        (uid, mid, [4.5, 1.5][taste_group(mid + (mid >= 40))], 0)
        for mid in range(42)
        for uid in range(5)
    ]
    predictions = content.cold_start_scores(
        movies, table(spark, schemas.RATING, ratings), col("mid") >= 40
    )
    assert dict(predictions.select("mid", "predicted").collect()) == pytest.approx(
        {40: 4.5, 41: 1.5, 42: 4.5, 43: 1.5, 50: 3.0}, abs=0.3
    )
