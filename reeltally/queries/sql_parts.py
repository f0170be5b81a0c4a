"""SQL expressions and CTEs shared by the queries' plain SQL statements (DuckDB dialect)."""

from reeltally.schemas import MOVIE_FIELDS


def trimmed(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def entries(text: str) -> str:
    """Return SQL that splits a pipe-delimited string into trimmed, non-empty entries, keeping duplicates."""
    split = f"list_transform(string_split(coalesce({text}, ''), '|'), lambda e: {trimmed('e')})"
    return f"list_filter({split}, lambda e: e <> '')"


def to_timestamp(ts: str = "ts") -> str:
    return f"make_timestamp({ts}::BIGINT * 1000000)"


def month(ts: str = "ts") -> str:
    return f"strftime({to_timestamp(ts)}, '%Y%m')::INT"


def place(partition_by: str, order_by: str) -> str:
    """Return SQL for the 1-based row number within a window partition."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT"


def genre_top(ratings_table: str) -> str:
    """Return SQL for each genre's top ten movies by mean score in ``ratings_table``. Requires ``GENRE_MEMBERS``."""
    return f"""
    SELECT genre, {place("genre", "avg DESC, mid")} AS pos, mid, avg
    FROM members JOIN (SELECT mid, {MEAN} AS avg FROM {ratings_table} GROUP BY mid) USING (mid)
    WHERE avg IS NOT NULL QUALIFY pos <= 10"""


def genre_lists(ratings_table: str) -> str:
    return f"""
    SELECT genre AS genres, list(struct_pack(rid := mid, score := avg) ORDER BY pos) AS recs
    FROM ({genre_top(ratings_table)}) GROUP BY genre"""


def _integer(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS BIGINT) END"


def _decimal(field: str) -> str:
    is_number = rf"regexp_full_match({field}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_number} AND isfinite(try_cast({field} AS DOUBLE)) THEN try_cast({field} AS DOUBLE) END"


def _checked(kind: str, delimiter: str, **parsers) -> str:
    columns = ", ".join(
        f"{parse(f'f[{i}]')} AS {name}"
        for i, (name, parse) in enumerate(parsers.items(), 1)
    )
    null_checks = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in parsers)
    return f"""{kind}_checked AS (
    SELECT '{kind}' AS table_name, source_file, raw_line, {columns},
           CASE WHEN len(f) < {len(parsers)} THEN 'short' {null_checks} END AS reason
    FROM (SELECT *, list_transform(string_split(raw_line, '{delimiter}'), lambda e: {trimmed("e")}) AS f
          FROM {kind}_lines))"""


FIELDS = ", ".join(MOVIE_FIELDS)
MEAN = "avg(score) FILTER (WHERE isfinite(score))"
VALID_SCORE = "score BETWEEN 0.5 AND 5"
PERIODS = f"unnest([{month()}, year({to_timestamp()})::INT, 0])"

CHECKED_MOVIES = _checked(
    "movie", "^", mid=_integer, **dict.fromkeys(MOVIE_FIELDS, str)
)
CHECKED_RATINGS = _checked(
    "rating", ",", uid=_integer, mid=_integer, score=_decimal, ts=_integer
)
CHECKED_TAGS = _checked("tag", ",", uid=_integer, mid=_integer, tag=str, ts=_integer)
CHECKED = f"""{CHECKED_MOVIES}, {CHECKED_RATINGS}, {CHECKED_TAGS}, checked AS (
    FROM movie_checked UNION ALL BY NAME FROM rating_checked UNION ALL BY NAME FROM tag_checked)"""

TOTALS = (
    f"totals AS (SELECT mid, count(*) AS cnt, {MEAN} AS avg FROM ratings GROUP BY mid)"
)
GENRE_MEMBERS = """members AS (
    SELECT DISTINCT genre, mid FROM movies JOIN genre_terms ON contains(lower(genres), lower(genre)))"""
CATALOGUE = f"""catalogue AS (
    FROM movies QUALIFY {place("mid", ", ".join(f"{name} DESC NULLS LAST" for name in MOVIE_FIELDS))} = 1)"""
TAG_LISTS = """tag_lists AS (
    SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags
    FROM movie_tags WHERE tag IS NOT NULL GROUP BY mid)"""
NORMALIZED_TAGS = f"""folded AS (
    FROM (SELECT uid, mid, lower({trimmed("tag")}) AS tag, ts FROM movie_tags) WHERE tag <> '')"""
ALL_RATINGS = """all_ratings AS (
    SELECT uid, mid, score, ts, false AS is_new FROM ratings
    UNION ALL SELECT uid, mid, score, ts, true FROM rating_feed)"""
UPDATED_CATALOGUE = f"""{CATALOGUE}, updated AS (
    SELECT mid, {FIELDS} FROM (FROM catalogue UNION ALL BY NAME FROM movie_updates WHERE mid IS NOT NULL)
    QUALIFY {place("mid", "batch_no DESC NULLS LAST, seq DESC")} = 1)"""
UPDATED_PEOPLE = f"""updated AS (
    FROM (FROM people UNION ALL BY NAME FROM people_updates WHERE id IS NOT NULL)
    QUALIFY {place("id", "batch_no DESC NULLS LAST, seq DESC")} = 1)"""
SEEN = "seen AS (SELECT DISTINCT uid, mid FROM ratings)"
LIKES = "likes AS (SELECT DISTINCT uid, mid FROM ratings WHERE score BETWEEN 4 AND 5)"
NEIGHBOURS = f"""{SEEN}, sized AS (SELECT *, count(*) OVER (PARTITION BY mid) AS audience FROM seen), shared AS (
    SELECT a.mid, b.mid AS other_mid, count(*) AS common, count(*) / sqrt(a.audience * b.audience) AS similarity
    FROM sized a JOIN sized b ON a.uid = b.uid AND a.mid <> b.mid
    GROUP BY a.mid, b.mid, a.audience, b.audience HAVING common >= 3
), neighbours AS (
    SELECT mid, {place("mid", "round(similarity, 9) DESC, other_mid")} AS pos, other_mid, common, similarity
    FROM shared QUALIFY pos <= 10)"""
