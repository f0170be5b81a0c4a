"""Queries that load a site's archived text files and JSON exports into a store."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reeltally.operators.frames import run_concurrently, union_by_name
from reeltally.plans import load
from reeltally.plans.documents import DOCUMENTS
from reeltally.plans.refresh import full_refresh
from reeltally.plans.statistics import AVERAGES, COUNTS
from reeltally.queries import sql_parts as sql
from reeltally.sources.delimited import LINE_FORMATS, read_lines, write_lines
from reeltally.sources.json_documents import field_report
from reeltally.sources.site import GENRE_TERMS, RATINGS, Site
from reeltally.sources.store import Store
from reeltally.workspace import scratch_folder


def _unpack(
    site: Site, record_types: Iterable[str] = tuple(LINE_FORMATS)
) -> dict[str, str]:
    """Write the archived raw lines to text files and return their folders, keyed by record type."""
    spark = site.store.spark
    folders = {
        name: scratch_folder(spark, f"{name}-files").path for name in record_types
    }
    run_concurrently(
        spark,
        [
            partial(write_lines, site.lines(name), folder)
            for name, folder in folders.items()
        ],
    )
    return folders


def _reload(site: Site, record_type: str) -> DataFrame:
    store = Store.scratch(site.store.spark)
    line_format = LINE_FORMATS[record_type]
    load.load_files(store, _unpack(site, [record_type]))
    return store.read(line_format.table).select(line_format.schema.names)


SCAN_TEXT_LINES_SQL = "SELECT source_file, raw_line FROM rating_lines"


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every raw line of the rating files, including blank lines, with its source file name."""
    return read_lines(spark, _unpack(Site.at(spark, data_dir), ["rating"])["rating"])


SCAN_COLLECTION_SQL = "SELECT uid, mid, score, ts FROM ratings"


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ratings to a JSON-backed store and read them back as the jobs do."""
    store = Store.scratch(spark, format="json")
    store.publish(RATINGS, Site.at(spark, data_dir).ratings)
    return Site(store).ratings


LOAD_MOVIES_SQL = f"WITH {sql.CHECKED_MOVIES} SELECT mid, {sql.FIELDS} FROM movie_checked WHERE reason IS NULL"


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the caret-delimited catalogue files and return the stored table."""
    return _reload(Site.at(spark, data_dir), "movie")


LOAD_RATINGS_SQL = f"WITH {sql.CHECKED_RATINGS} SELECT uid, mid, score, ts FROM rating_checked WHERE reason IS NULL"


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comma-delimited rating files and return the stored table."""
    return _reload(Site.at(spark, data_dir), "rating")


LOAD_TAGS_SQL = f"WITH {sql.CHECKED_TAGS} SELECT uid, mid, tag, ts FROM tag_checked WHERE reason IS NULL"


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comma-delimited tag files and return the stored table."""
    return _reload(Site.at(spark, data_dir), "tag")


LOAD_JOB_SQL = f"""
WITH {sql.CHECKED}
SELECT table_name, count(raw_line) - count(reason) AS loaded, count(reason) AS rejected,
       count(DISTINCT mid) FILTER (WHERE reason IS NULL) AS movies,
       CASE WHEN table_name <> 'movie' THEN count(DISTINCT uid) FILTER (WHERE reason IS NULL) END AS users
FROM (SELECT unnest(['movie', 'rating', 'tag']) AS table_name) LEFT JOIN checked USING (table_name)
GROUP BY table_name
"""


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, overwrite it with a reload and return a summary of the three stored tables."""
    store = Store.scratch(spark)
    paths = _unpack(Site.at(spark, data_dir))
    load.load_files(store, paths)
    load.load_files(store, paths)
    return load.load_summary(store)


LOAD_STRICT_FILES_SQL = f"""
WITH {sql.CHECKED}
SELECT table_name, source_file, count(*) AS n_lines, count(reason) AS bad_lines,
       CASE WHEN count(reason) = 0 THEN count(*) ELSE 0 END AS loaded
FROM checked GROUP BY table_name, source_file
"""


def load_strict_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only files with no invalid lines and return the total, invalid and loaded line counts for every file."""
    store = Store.scratch(spark)
    load.load_files(store, _unpack(Site.at(spark, data_dir)), load.OnBadLine.SKIP_FILE)
    file_stats = union_by_name(
        store.read(load.file_report_table_name(fmt.table))
        .join(
            store.read(fmt.table)
            .groupBy("source_file")
            .agg(count("*").alias("loaded")),
            "source_file",
            "left",
        )
        .withColumn("table_name", lit(record_type))
        for record_type, fmt in LINE_FORMATS.items()
    )
    return file_stats.select(
        "table_name", "source_file", "n_lines", "bad_lines", "loaded"
    ).fillna({"loaded": 0})


REJECTED_LINES_SQL = f"""
WITH {sql.CHECKED} SELECT table_name, source_file, raw_line, reason FROM checked WHERE reason IS NOT NULL
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a quarantine table of lines that fail validation, with their source file and rejection reason."""
    site = Site.at(spark, data_dir)
    rejected = load.refused_lines(
        {record_type: site.lines(record_type) for record_type in LINE_FORMATS}
    )
    return Store.scratch(spark).publish("rejected_lines", rejected)


APPEND_TAGS_JOB_SQL = f"""
WITH {sql.CHECKED_TAGS}
SELECT uid, mid, tag, ts, 2 * count(*) AS copies FROM tag_checked WHERE reason IS NULL GROUP BY ALL
"""


def append_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the tag files twice and count the copies of each tag document."""
    store = Store.scratch(spark)
    path = _unpack(Site.at(spark, data_dir), ["tag"])["tag"]
    load.append_tags(store, path)
    load.append_tags(store, path)
    return (
        store.read(load.TAG_DOCUMENTS)
        .groupBy("uid", "mid", "tag", "ts")
        .agg(count("*").alias("copies"))
    )


FULL_REFRESH_JOB_SQL = f"""
WITH {sql.CHECKED}
SELECT mid, coalesce(cnt, 0) AS cnt, avg, tags
FROM (SELECT DISTINCT mid FROM movie_checked WHERE reason IS NULL)
LEFT JOIN (SELECT mid, count(*) AS cnt, avg(score) AS avg FROM rating_checked WHERE reason IS NULL GROUP BY mid)
    USING (mid)
LEFT JOIN (SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags FROM tag_checked WHERE reason IS NULL
           GROUP BY mid) USING (mid)
"""


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full refresh after the load step, resume it and return each movie's rating count, average and tags."""
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    paths = _unpack(site)
    if GENRE_TERMS in site.store:
        store.publish(GENRE_TERMS, site.store.read(GENRE_TERMS))
    full_refresh(store, paths, run_id="first", until="load")
    full_refresh(store, paths, run_id="first")
    published = (
        store.read(DOCUMENTS)
        .join(store.read(COUNTS), "mid", "left")
        .join(store.read(AVERAGES), "mid", "left")
    )
    return published.select("mid", "cnt", "avg", "tags").fillna({"cnt": 0})


_JSON_FIELDS = """
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, CASE WHEN json_valid(doc) THEN doc::JSON END AS body FROM rating_docs
), objects AS (FROM numbered WHERE json_type(body) = 'OBJECT'
), fields AS (
    SELECT n, e.key AS field, e.value::VARCHAR AS text,
           CASE WHEN e.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(e.type)
                WHEN e.type = 'VARCHAR' THEN 'string'
                WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer' ELSE 'number' END AS kind
    FROM objects, json_each(body) e QUALIFY row_number() OVER (PARTITION BY n, e.key ORDER BY e.id DESC) = 1)
"""

CONFORM_RATING_DOCUMENTS_SQL = f"""
WITH {_JSON_FIELDS}
SELECT max(try_cast(text AS BIGINT)) FILTER (WHERE field = 'uid') AS uid,
       max(try_cast(text AS BIGINT)) FILTER (WHERE field = 'mid') AS mid,
       max(try_cast(text AS DOUBLE)) FILTER (WHERE field = 'score') AS score,
       max(try_cast(text AS BIGINT)) FILTER (WHERE field = 'timestamp') AS ts
FROM fields WHERE field IN ('uid', 'mid', 'score', 'timestamp') AND kind <> 'null' GROUP BY n
HAVING uid IS NOT NULL AND mid IS NOT NULL AND bool_and(
    CASE WHEN field = 'score' THEN kind IN ('integer', 'number') AND isfinite(try_cast(text AS DOUBLE)) IS TRUE
         ELSE kind = 'integer' AND try_cast(text AS BIGINT) IS NOT NULL END)
"""


def conform_rating_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported documents that conform to the rating schema and return them as a typed table."""
    store = Store.scratch(spark)
    load.load_rating_documents(store, Site.at(spark, data_dir).rating_docs)
    return store.read(load.EXPORTED_RATINGS)


COLLECTION_SCHEMA_REPORT_SQL = f"""
WITH {_JSON_FIELDS}
SELECT field, kind, count(*) AS docs, count(*) / (SELECT count(*) FROM rating_docs) AS share
FROM (SELECT field, kind FROM fields UNION ALL SELECT '', 'unreadable' FROM numbered ANTI JOIN objects USING (n))
GROUP BY field, kind
"""


def collection_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON value types found in the exported rating documents."""
    return field_report(Site.at(spark, data_dir).rating_docs)
