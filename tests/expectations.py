"""Checks for queries with no plain SQL equivalent: brute-force references, error bounds and holdout accuracy.

Each check is named after its query and takes a DuckDB connection with the source tables and the query's ``result``.
Accuracy is asserted only when there are enough rows to measure it.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import count, takewhile
from os.path import commonprefix

import numpy as np
import pytest

from reeltally.queries import sql_parts as sql
from reeltally.queries.loading import CONFORM_RATING_DOCUMENTS_SQL
from reeltally.schemas import MOVIE_FIELDS
from tests.support import assert_same_rows

_SHARED = f"WITH {sql.GENRE_MEMBERS}, {sql.SEEN}, {sql.NORMALIZED_TAGS}, counted AS (FROM ratings WHERE {sql.VALID_SCORE})"


def _rows(db, query):
    return db.execute(f"{_SHARED} FROM ({query})").fetchall()


def _row(db, query):
    (row,) = _rows(db, query)
    return row


def _assert_same(db, actual_sql, expected_sql, **options):
    assert_same_rows(_rows(db, actual_sql), _rows(db, expected_sql), **options)


def _assert_estimates(pairs):
    assert all(
        abs(estimate - exact) <= max(3, 0.2 * exact) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(1, 0.05 * exact) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def _assert_lists(db, group_col, item_col, score, lengths_sql):
    """Assert each group's list has the expected length, 1-based ranks, unique items and finite, descending scores."""
    _assert_same(
        db,
        f"""SELECT {group_col}, list(pos ORDER BY pos), count(DISTINCT {item_col}), count(*) FILTER (WHERE isfinite({score})),
                   list({score} ORDER BY pos) = list({score} ORDER BY {score} DESC) FROM result GROUP BY ALL""",
        f"SELECT owner, range(1, n + 1), n, n, true FROM ({lengths_sql}) t(owner, n) WHERE n > 0",
    )


def _assert_personal_lists(db, rated_sql):
    candidates_sql = "SELECT mid FROM movies INTERSECT SELECT mid FROM ratings"
    unrated_count_sql = f"(SELECT count(*) FROM ({candidates_sql})) - count(*) FILTER (WHERE mid IN ({candidates_sql}))"
    _assert_lists(
        db,
        "uid",
        "mid",
        "score",
        f"SELECT uid, least(10, {unrated_count_sql}) FROM ({rated_sql}) GROUP BY uid",
    )
    assert not _rows(db, f"FROM result WHERE mid NOT IN ({candidates_sql})")
    assert not _rows(db, f"FROM result JOIN ({rated_sql}) USING (uid, mid)")


def approx_distinct_raters(db):
    exact_sql = "SELECT mid, count(*) AS cnt, count(DISTINCT uid) AS exact FROM ratings GROUP BY mid"
    _assert_same(
        db, "SELECT mid, cnt FROM result", f"SELECT mid, cnt FROM ({exact_sql})"
    )
    _assert_estimates(
        _rows(db, f"SELECT raters, exact FROM result JOIN ({exact_sql}) USING (mid)")
    )


def approx_genre_reach(db):
    exact_sql = f"""SELECT genre, period, count(DISTINCT uid) AS exact FROM members
                JOIN (SELECT *, {sql.PERIODS} AS period FROM ratings WHERE ts IS NOT NULL) USING (mid) GROUP BY ALL"""
    _assert_same(
        db,
        "SELECT genre, period FROM result",
        f"SELECT genre, period FROM ({exact_sql})",
    )
    _assert_estimates(
        _rows(
            db,
            f"SELECT raters, exact FROM result JOIN ({exact_sql}) USING (genre, period)",
        )
    )


def approx_activity_quantiles(db):
    for activity, table in (("ratings", "ratings"), ("tags", "movie_tags")):
        for entity, key in (("movie", "mid"), ("user", "uid")):
            counts = np.sort(
                [
                    n
                    for (n,) in _rows(
                        db, f"SELECT count(*) FROM {table} GROUP BY {key}"
                    )
                ]
            )
            actual = sorted(
                _rows(
                    db,
                    f"SELECT pct, n, value FROM result WHERE measure = '{activity}_per_{entity}'",
                )
            )
            assert [pct for pct, _, _ in actual] == (
                [10, 25, 50, 75, 90, 99, 100] if len(counts) else []
            )
            for pct, n, value in actual:
                assert n == len(counts)
                assert (
                    np.abs(np.flatnonzero(counts == value) + 1 - n * pct / 100).min()
                    <= 0.001 * n + 1
                )
                assert pct < 100 or value == counts[-1]


def approx_frequent_tags(db):
    exact_sql = f"""SELECT year({sql.to_timestamp()}) AS tag_year, tag, count(*) AS n,
                       sum(count(*)) OVER (PARTITION BY tag_year) AS t
                FROM folded WHERE ts IS NOT NULL GROUP BY tag_year, tag"""
    joined_rows = _rows(
        db,
        f"SELECT uses, total, n, t FROM result FULL JOIN ({exact_sql}) USING (tag_year, tag)",
    )
    for uses, total, exact_uses, exact_total in joined_rows:
        if uses is None:
            assert exact_uses < 0.005 * exact_total
        else:
            assert total == exact_total
            assert exact_uses >= 0.004 * total
            assert abs(uses - exact_uses) <= 0.001 * total


def approx_copycat_accounts(db):
    eligible_sql = (
        "SELECT *, count(*) OVER (PARTITION BY uid) AS n FROM seen QUALIFY n >= 20"
    )
    exact_sql = f"""SELECT a.uid, b.uid, count(*), count(*) / (a.n + b.n - count(*)) AS overlap
                FROM ({eligible_sql}) a JOIN ({eligible_sql}) b ON a.mid = b.mid AND a.uid < b.uid
                GROUP BY a.uid, b.uid, a.n, b.n HAVING overlap >= 0.7"""
    actual = _rows(db, "FROM result")
    expected = set(_rows(db, exact_sql))
    false_negatives = expected - set(actual)
    assert len(actual) + len(false_negatives) == len(expected)
    assert len(false_negatives) <= math.ceil(0.1 * len(expected))
    assert all(jaccard < 1 for *_, jaccard in false_negatives)


def similar_movies_by_tags(db):
    db.execute(
        f"""
        CREATE TABLE qualifying AS {_SHARED}, weights AS (
            SELECT mid, tag, count(DISTINCT uid)
                   * ln((SELECT count(DISTINCT mid) FROM folded) / count(*) OVER (PARTITION BY tag)) AS w
            FROM folded GROUP BY mid, tag QUALIFY count(*) OVER (PARTITION BY mid) >= 5
        ), unit AS (SELECT mid, tag, w / sqrt(sum(w * w) OVER (PARTITION BY mid)) AS w FROM weights WHERE w > 0)
        SELECT a.mid, b.mid AS other_mid, sum(a.w * b.w) AS similarity
        FROM unit a JOIN unit b ON a.tag = b.tag AND a.mid <> b.mid GROUP BY ALL HAVING similarity >= 0.5"""
    )
    _assert_same(
        db, "FROM result", "FROM qualifying SEMI JOIN result USING (mid, other_mid)"
    )
    assert not _rows(db, "SELECT mid FROM result GROUP BY mid HAVING count(*) > 10")
    top_k_sql = f"FROM qualifying QUALIFY {sql.place('mid', 'similarity DESC')} <= 10"
    (actual,), (optimal,) = (
        _row(db, f"SELECT coalesce(sum(similarity), 0) FROM ({query})")
        for query in ("FROM result", top_k_sql)
    )
    assert actual >= 0.9 * optimal


def debiased_scores(db):
    ratings = _rows(db, "SELECT uid, mid, score FROM counted")
    expected = []
    if ratings:
        uids, mids, scores = map(np.array, zip(*ratings))
        (_, user_idx), (movie_ids, movie_idx) = (
            np.unique(ids, return_inverse=True) for ids in (uids, mids)
        )
        residuals = scores - scores.mean()
        movie_bias = np.zeros(len(movie_ids))
        for _ in range(3000):
            user_bias = np.bincount(user_idx, residuals - movie_bias[movie_idx]) / (
                np.bincount(user_idx) + 10
            )
            movie_bias = np.bincount(movie_idx, residuals - user_bias[user_idx]) / (
                np.bincount(movie_idx) + 10
            )
        expected = zip(
            movie_ids.tolist(),
            np.bincount(movie_idx).tolist(),
            (movie_bias + scores.mean()).tolist(),
        )
    assert_same_rows(_rows(db, "FROM result"), expected, tolerance=1e-7)


def cast_components(db):
    edges = _rows(db, f"SELECT mid, unnest({sql.entries('actors')}) FROM movies")
    labels = {mid: mid for (mid,) in _rows(db, "SELECT mid FROM movies")}
    previous_labels, actor_labels = None, {}
    while labels != previous_labels:
        previous_labels = dict(labels)
        for mid, actor in edges:
            actor_labels[actor] = min(actor_labels.get(actor, mid), labels[mid])
        for mid, actor in edges:
            labels[mid] = min(actor_labels[actor], labels[mid])
    sizes = Counter(labels.values())
    assert_same_rows(
        _rows(db, "FROM result"),
        [(mid, label, sizes[label]) for mid, label in labels.items()],
    )


def predict_ratings(db):
    eligible_sql = f"FROM rating_feed SEMI JOIN counted USING (uid) SEMI JOIN counted USING (mid) WHERE {sql.VALID_SCORE}"
    _assert_same(
        db,
        "SELECT seq, uid, mid, score FROM result WHERE predicted BETWEEN 0.5 AND 5",
        f"SELECT seq, uid, mid, score FROM ({eligible_sql})",
    )
    assert not _rows(
        db,
        "SELECT uid FROM result GROUP BY uid, mid HAVING count(DISTINCT predicted) <> 1",
    )
    row_count, rmse, baseline_rmse = _row(
        db,
        """SELECT count(*), sqrt(avg((predicted - score) ** 2)), sqrt(avg((mean - score) ** 2))
           FROM result JOIN (SELECT mid, avg(score) AS mean FROM counted GROUP BY mid) USING (mid)""",
    )
    assert row_count < 1000 or rmse <= 0.85 * baseline_rmse


def tune_rating_model(db):
    assert _row(
        db, "SELECT count(DISTINCT (rank, penalty)), count(DISTINCT tested) FROM result"
    ) == (4, 1)
    _assert_same(
        db, "SELECT rmse FROM result WHERE is_best", "SELECT min(rmse) FROM result"
    )
    holdout_count, rmse = _row(db, "SELECT tested, rmse FROM result WHERE is_best")
    assert (
        holdout_count < 1000
        or rmse
        < 0.8
        * _row(db, f"SELECT stddev(score) FROM rating_feed WHERE {sql.VALID_SCORE}")[0]
    )


def learned_recommendations(db):
    _assert_personal_lists(db, "FROM seen")
    _assert_same(
        db,
        "FROM result WHERE hit IS NOT FALSE",
        "FROM result SEMI JOIN rating_feed USING (uid, mid)",
    )
    user_count, row_count, hits = _row(
        db,
        "SELECT count(DISTINCT uid), count(*), count(*) FILTER (WHERE hit) FROM result",
    )
    if user_count >= 1000:
        baseline_sql = f"""FROM (FROM (SELECT DISTINCT uid FROM seen),
                                 (SELECT mid, count(*) AS n FROM seen SEMI JOIN movies USING (mid) GROUP BY mid))
                      ANTI JOIN seen USING (uid, mid) QUALIFY {sql.place("uid", "n DESC, mid")} <= 10"""
        assert hits >= 0.8 * len(
            _rows(db, f"FROM ({baseline_sql}) SEMI JOIN rating_feed USING (uid, mid)")
        )
        top_movie_counts = _rows(
            db, "SELECT count(*) AS n FROM result GROUP BY mid ORDER BY n DESC LIMIT 10"
        )
        assert sum(n for (n,) in top_movie_counts) <= 0.6 * row_count


def stream_model_refresh(db):
    _assert_personal_lists(db, "FROM seen UNION SELECT uid, mid FROM rating_feed")
    _assert_same(
        db,
        "FROM result WHERE refreshed",
        "FROM result SEMI JOIN rating_feed USING (uid)",
    )


def learned_similar_movies(db):
    eligible_sql = "SELECT mid FROM seen SEMI JOIN movies USING (mid) GROUP BY mid HAVING count(*) >= 20"
    same_genre_sql = f"""SELECT DISTINCT a.mid, b.mid AS other_mid FROM members a JOIN members b USING (genre)
                  WHERE a.mid <> b.mid AND a.mid IN ({eligible_sql}) AND b.mid IN ({eligible_sql})"""
    lengths_sql = f"SELECT mid, least(10, count(*) OVER () - 1) FROM ({eligible_sql})"
    _assert_lists(db, "mid", "other_mid", "similarity", lengths_sql)
    assert not _rows(
        db,
        f"FROM result WHERE other_mid = mid OR other_mid NOT IN ({eligible_sql}) OR abs(similarity) > 1",
    )
    flagged_sql = "FROM result WHERE same_genre IS NOT FALSE"
    _assert_same(
        db,
        flagged_sql,
        f"FROM result SEMI JOIN ({same_genre_sql}) USING (mid, other_mid)",
    )
    if (movie_count := len(_rows(db, eligible_sql))) >= 100:
        baseline_rate = _row(db, f"SELECT count(*) FROM ({same_genre_sql})")[0] / (
            movie_count * (movie_count - 1)
        )
        assert (
            _row(db, "SELECT avg(same_genre::INT) FROM result")[0]
            >= 1.5 * baseline_rate
        )


def taste_segments(db):
    _assert_same(
        db,
        "SELECT uid FROM result",
        "SELECT DISTINCT uid FROM seen JOIN members USING (mid)",
    )
    counts = db.execute(
        f"{_SHARED} FROM seen JOIN members USING (mid) JOIN result USING (uid)"
    ).df()
    if counts.empty:
        return
    counts = counts.pivot_table(
        index=["uid", "segment"],
        columns="genre",
        values="mid",
        aggfunc="count",
        fill_value=0,
    )
    features = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = counts.index.get_level_values("segment")
    segments, segment_idx = np.unique(labels, return_inverse=True)
    assert set(segments) <= set(range(8))
    assert len(segments) == min(8, len(np.unique(features, axis=0)))
    assert len(np.unique(np.column_stack([features, segment_idx]), axis=0)) == len(
        np.unique(features, axis=0)
    )
    distances = np.array(
        [
            ((features - features[labels == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in segments
        ]
    )
    assigned_distances = distances[segment_idx, np.arange(len(segment_idx))]
    assert (assigned_distances <= distances.min(axis=0) + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.65 * ((features - features.mean(axis=0)) ** 2).sum() + 1e-12
    )


def predict_genres(db):
    _assert_same(
        db,
        "SELECT mid, held_out, predicted IN (FROM genre_terms) FROM result",
        """SELECT DISTINCT mid, mid IN (SELECT mid FROM members) AS known, true FROM movies
           WHERE mid % 5 = 0 OR NOT known""",
    )
    majority_class_sql = "(SELECT genre FROM members WHERE mid % 5 <> 0 GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1)"
    holdout_count, correct, baseline_correct = _row(
        db,
        f"""SELECT count(DISTINCT mid), count(*) FILTER (WHERE genre = predicted),
                   count(*) FILTER (WHERE genre = {majority_class_sql}) FROM result JOIN members USING (mid)""",
    )
    assert holdout_count < 50 or correct >= baseline_correct + 0.2 * holdout_count


def cold_start_scores(db):
    movie_stats_sql = """SELECT mid, count(score) AS votes, avg(score) AS avg
                FROM (SELECT DISTINCT mid FROM movies) LEFT JOIN counted USING (mid) GROUP BY mid"""
    _assert_same(
        db,
        "SELECT mid, votes, avg, predicted BETWEEN 0.5 AND 5 FROM result",
        f"SELECT *, true FROM ({movie_stats_sql}) WHERE votes < 5 OR mid % 5 = 0",
    )
    movie_count, rmse, baseline_rmse = _row(
        db,
        f"""SELECT count(*), sqrt(avg((predicted - avg) ** 2)),
                   sqrt(avg(((SELECT avg(s.avg) FROM ({movie_stats_sql}) s ANTI JOIN result USING (mid)) - avg) ** 2))
            FROM result WHERE votes >= 5""",
    )
    assert movie_count < 50 or rmse <= 0.95 * baseline_rmse


def tag_topics(db):
    totals = _rows(
        db,
        "SELECT sum(share), mid IN (SELECT mid FROM movies) FROM result GROUP BY mid",
    )
    assert (
        totals
        == [(pytest.approx(1), True)]
        * _row(db, "SELECT count(DISTINCT mid) FROM movies")[0]
    )
    if len(totals) >= 400:
        # Genre is not a model input, but movies with the same dominant topic should be much more likely to share one.
        pairs_sql = """SELECT a.topic = b.topic AS same_theme, list_has_any(a.terms, b.terms)::INT AS same_genre
                   FROM main a JOIN main b ON a.mid < b.mid"""
        dominant_topic_sql = """SELECT mid, arg_max(topic, share) AS topic, list(DISTINCT genre) AS terms
                  FROM result JOIN members USING (mid)"""
        within_topic_rate, overall_rate = _row(
            db,
            f"""WITH main AS ({dominant_topic_sql} GROUP BY mid)
                SELECT avg(same_genre) FILTER (WHERE same_theme), avg(same_genre) FROM ({pairs_sql})""",
        )
        assert within_topic_rate >= 1.3 * overall_rate


def title_suggestions(db):
    expected_sql = rf"""
        WITH {sql.CATALOGUE}, titles AS (
            SELECT mid, name, count(uid) AS raters FROM catalogue LEFT JOIN seen USING (mid) GROUP BY ALL
        ), matching AS (
            SELECT DISTINCT left(word, unnest(range(1, length(word) + 1))) AS typed, mid, name, raters
            FROM (SELECT *, unnest(regexp_extract_all(lower(name), '[\p{{L}}\p{{N}}]+')) AS word FROM titles))
        SELECT typed, {sql.place("typed", "raters DESC, mid")} AS pos, mid, name, raters,
               count(*) OVER (PARTITION BY typed)
        FROM matching QUALIFY pos <= 10"""
    _assert_same(db, "FROM result", expected_sql)


def search_backtest(db):
    tokens_sql = r"regexp_extract_all(lower(text), '[\p{L}\p{N}]+')"
    expected_sql = f"""
        WITH {sql.CATALOGUE}, tagged AS (
            SELECT mid, tag AS text, year({sql.to_timestamp()}) >= 2023 AS is_later
            FROM movie_tags SEMI JOIN movies USING (mid) WHERE tag IS NOT NULL
        ), tokens AS (
            SELECT mid, unnest({tokens_sql}) AS word FROM (
                SELECT mid, unnest([name, descr]) AS text FROM catalogue
                UNION ALL SELECT DISTINCT mid, text FROM tagged WHERE NOT is_later)
        ), gains AS (
            SELECT mid, word, count(*)::DOUBLE AS f,
                   ln((n + 1) / (count(*) OVER (PARTITION BY word) + 0.5)) * 2.2 * f
                   / (f + 0.3 + 0.9 * sum(f) OVER (PARTITION BY mid) * n / all_tokens) AS gain
            FROM tokens, (SELECT count(*) AS n FROM catalogue), (SELECT count(*) AS all_tokens FROM tokens)
            GROUP BY mid, word, n, all_tokens
        ), ranked AS (
            SELECT text, mid, sum(gain) AS relevance, {sql.place("text", "round(sum(gain), 9) DESC, mid")} AS pos
            FROM (SELECT DISTINCT text, unnest({tokens_sql}) AS word FROM tagged WHERE is_later)
            JOIN gains USING (word) GROUP BY text, mid)
        SELECT text, mid, count(*), coalesce(relevance, 0), CASE WHEN pos <= 10 THEN pos END
        FROM tagged LEFT JOIN ranked USING (text, mid) WHERE is_later GROUP BY ALL"""
    _assert_same(db, "FROM result", expected_sql)


def merge_tag_spellings(db):
    def normalize_tag(tag):
        lowered = unicodedata.normalize("NFKC", tag).lower()
        return " ".join(
            "".join(
                " " if re.match("P|Z|Cc", unicodedata.category(c)) else c
                for c in lowered
            ).split()
        )

    def is_fuzzy_match(a, b):
        start = len(commonprefix([a, b]))
        return min(len(a), len(b)) >= 5 and any(
            a[start + i :] == b[start + j :] for i, j in ((1, 1), (0, 1), (1, 0))
        )

    @cache
    def canonicalize(form):
        candidates = takewhile(
            lambda other: len(users[other]) >= 5 * len(users[form]), forms_by_popularity
        )
        return next(
            (
                canonicalize(other)
                for other in candidates
                if is_fuzzy_match(form, other)
            ),
            form,
        )

    rows = _rows(
        db, "SELECT tag, list(uid) FROM movie_tags WHERE tag IS NOT NULL GROUP BY tag"
    )
    users = defaultdict(set)
    for tag, uids in rows:
        users[normalize_tag(tag)].update(uids)
    forms_by_popularity = sorted(users, key=lambda form: (-len(users[form]), form))
    expected = [
        (tag, form, len(users[form]), canonicalize(form))
        for tag, _ in rows
        if (form := normalize_tag(tag))
    ]
    assert_same_rows(_rows(db, "FROM result"), expected)


def catalogue_history(db):
    versions = defaultdict(list)
    records_sql = f"""WITH {sql.CATALOGUE} SELECT NULL AS batch_no, * FROM catalogue UNION ALL
                  SELECT * EXCLUDE seq FROM movie_updates WHERE mid IS NOT NULL
                  QUALIFY {sql.place("mid, batch_no", "seq DESC")} = 1 ORDER BY batch_no NULLS FIRST"""
    for batch_no, mid, *values in db.execute(records_sql).fetchall():
        if not versions[mid] or versions[mid][-1][1] != values:
            versions[mid].append((batch_no, values))
    expected = [
        (
            mid,
            version,
            valid_from,
            valid_to,
            *values,
            [name for name, a, b in zip(MOVIE_FIELDS, values, previous) if a != b],
        )
        for mid, history in versions.items()
        for version, (valid_from, values), (_, previous), (valid_to, _) in zip(
            count(1), history, history[:1] + history, history[1:] + [(None, [])]
        )
    ]
    assert_same_rows(_rows(db, "FROM result"), expected)


def erase_users(db):
    def exclude_closed_accounts(table, column="uid"):
        return f"(SELECT t.* FROM {table} t ANTI JOIN account_closures c ON t.{column} = c.uid)"

    queries = [
        f"SELECT 'ratings' AS table_name, count(*) AS cnt FROM {exclude_closed_accounts('ratings')}",
        f"SELECT 'movie_tags' AS table_name, count(*) AS cnt FROM {exclude_closed_accounts('movie_tags')}",
        f"SELECT 'people' AS table_name, count(*) AS cnt FROM {exclude_closed_accounts('people', 'id')}",
        f"SELECT 'totals' AS table_name, mid, count(*) AS cnt, {sql.MEAN} AS avg FROM remaining GROUP BY mid",
        f"SELECT 'monthly' AS table_name, mid, {sql.month()} AS yearmonth, count(*) AS cnt FROM remaining GROUP BY ALL",
        f"""SELECT 'documents' AS table_name, mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags
            FROM movies LEFT JOIN {exclude_closed_accounts("movie_tags")} USING (mid) GROUP BY mid""",
    ]
    union_sql = f"WITH remaining AS {exclude_closed_accounts('ratings')} {' UNION ALL BY NAME '.join(queries)}"
    _assert_same(
        db,
        "FROM result",
        f"SELECT table_name, mid, yearmonth, cnt, avg, tags FROM ({union_sql})",
    )


def expire_replaced_data(db):
    tables = "movies", "ratings", "movie_tags", "movie_updates", "rating_feed"
    movies, ratings, tags, updates, feed = (
        _row(db, f"SELECT count(mid) FROM {table}")[0] for table in tables
    )
    assert sorted(_rows(db, "FROM result")) == [
        ("movie_tags", 1, "current", tags, tags),
        ("movie_tags", 2, "unpublished", tags, tags),
        ("movies", 1, "retained", movies, movies),
        ("movies", 2, "current", movies + updates, movies + updates),
        ("ratings", 1, "expired", ratings, 0),
        ("ratings", 2, "current", ratings + feed, ratings + feed),
    ]


def external_store_job(db):
    expected_sql = f"""
        WITH {sql.TAG_LISTS} SELECT mid, coalesce(cnt, 0), avg, is_listed IS TRUE, tags
        FROM (SELECT mid, count(*) AS cnt, avg(score) AS avg FROM ({CONFORM_RATING_DOCUMENTS_SQL}) GROUP BY mid)
        FULL JOIN (SELECT DISTINCT mid, true AS is_listed, tags FROM movies LEFT JOIN tag_lists USING (mid))
        USING (mid)"""
    _assert_same(db, "FROM result", expected_sql)
