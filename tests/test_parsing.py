"""Test parsing and validation. All lines and documents are synthetic, and many are deliberately malformed."""

import json
import math
import re
from collections import Counter
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from reeltally import schemas
from reeltally.analytics.views import register_views
from reeltally.functions.periods import year_month
from reeltally.functions.text import TRIM_CHARS
from reeltally.sources.delimited import (
    MOVIE_LINES,
    RATING_LINES,
    TAG_LINES,
    check_lines,
    read_lines,
    write_lines,
)
from reeltally.sources.json_documents import check_rating_documents, field_report
from tests.odd_site import (
    VALID_DECIMALS,
    JSON_DOCS,
    INVALID_DECIMALS,
    INVALID_INTEGERS,
    VALID_INTEGERS,
)
from tests.support import assert_same_rows, collect_sorted_rows, clone_session, table

few_large_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def outcomes(spark, layout, lines):
    """Map each line to its parsed record, or to its rejection reason if it is invalid."""
    validated = check_lines(
        table(spark, schemas.TEXT_LINE, [(line, line) for line in lines]), layout
    )
    return {row.source_file: row.reason or row[1:-2] for row in validated.collect()}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_line_parsing_edge_cases(spark, ansi):
    spark = clone_session(spark, {"spark.sql.ansi.enabled": ansi})
    ratings = {
        "": "short",
        "1,2,3.0": "short",
        "1,2,3.0,": "ts",
        "uid,mid,score,ts": "uid",
        "1,2.0,NaN,5": "mid",
        "1,2,NaN,5": "score",
        "1,2,3.0,5,extra": (1, 2, 3.0, 5),
        "1, 2,99,2147483648\r": (1, 2, 99.0, 2**31),
    }
    tags = {
        "1,2,,5": (1, 2, "", 5),
        '1,2,\t"Q" ,5': (1, 2, '"Q"', 5),
        '1,2,"a, b",5': "ts",
        "1,2,top,10,5": (1, 2, "top", 10),
    }
    movies = {
        "7^n^^t^i^s^l ^g^a^": (7, "n", "", "t", "i", "s", "l", "g", "a", ""),
        "7^n^d": "short",
    }
    for layout, expected in (
        (RATING_LINES, ratings),
        (TAG_LINES, tags),
        (MOVIE_LINES, movies),
    ):
        assert outcomes(spark, layout, expected) == expected


@few_large_examples
@example(VALID_INTEGERS + INVALID_INTEGERS + VALID_DECIMALS + INVALID_DECIMALS)
@given(
    st.lists(
        st.text("0123456789+-.eEdfx_ \t\x00\x7f\x85 ٣", max_size=5),
        min_size=150,
        max_size=150,
    )
)
def test_numeric_parsing_matches_grammar(spark, fields):
    expected = {}
    for field in fields:
        text = field.strip(TRIM_CHARS)
        is_integer = (
            re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        )
        is_decimal = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        )
        expected[f"{field},2,3,4"] = (int(text), 2, 3.0, 4) if is_integer else "uid"
        expected[f"1,2,{field},4"] = (
            (1, 2, float(text), 4)
            if is_decimal and math.isfinite(float(text))
            else "score"
        )
    assert outcomes(spark, RATING_LINES, expected) == expected


@st.composite
def damaged_documents(draw):
    doc = draw(st.sampled_from(JSON_DOCS[:12]))
    start = draw(st.integers(0, len(doc)))
    return (
        doc[:start]
        + draw(st.text('"\\{}[],:.-e01 ', max_size=2))
        + doc[start + draw(st.integers(0, 1)) :]
    )


def json_object(doc):
    try:
        value = json.loads(doc, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@few_large_examples
@example(
    [
        *JSON_DOCS,
        '{"uid":1,"mid":2,"score":NaN}',
        '{"uid":1,"mid":2,"score":1e999}',
        '{"uid":1,"mid":2,}',
    ]
)
@given(st.lists(damaged_documents(), min_size=120, max_size=120))
def test_document_validation_matches_strict_json_parser(spark, docs):
    json_types = {
        int: "integer",
        float: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    type_counts, valid_rows = Counter(), []
    for fields in map(json_object, docs):
        if fields is None:
            type_counts["", "unreadable"] += 1
            continue
        type_counts.update(
            (name, json_types.get(type(value), "null"))
            for name, value in fields.items()
        )
        uid, mid, score, ts = map(fields.get, ("uid", "mid", "score", "timestamp"))
        are_integers = all(
            type(n) is int and -(2**63) <= n < 2**63
            for n in (uid, mid, 0 if ts is None else ts)
        )
        if are_integers and (
            score is None or (type(score) in (int, float) and math.isfinite(score))
        ):
            valid_rows.append((uid, mid, None if score is None else float(score), ts))

    df = table(spark, schemas.JSON_DOCUMENT, [(doc,) for doc in docs])
    assert_same_rows(
        field_report(df), [(*key, n, n / len(docs)) for key, n in type_counts.items()]
    )
    assert_same_rows(
        [row[:4] for row in check_rating_documents(df).collect() if not row.reason],
        valid_rows,
    )


def test_lines_preserve_source_file_name(spark, tmp_path):
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain" / "a+b 100%.csv").write_bytes(b"one\r\n\ntw\ro")
    expected = [("a+b 100%.csv", line) for line in ("one\r", "", "tw\ro")]
    lines = read_lines(spark, str(tmp_path / "plain"))
    assert_same_rows(lines, expected)
    write_lines(lines.repartition(2), str(tmp_path / "parts"))
    assert_same_rows(read_lines(spark, str(tmp_path / "parts")), expected)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/Los_Angeles"])
def test_year_month_matches_datetime_in_dataframe_api_and_sql(spark, zone):
    starts = [
        datetime(year, month, 1, tzinfo=ZoneInfo(zone))
        for year in (1969, 2010, 2038)
        for month in (1, 4, 11)
    ]
    timestamps = [
        int(start.timestamp()) + offset for start in starts for offset in (-1, 0)
    ]
    expected = [
        (ts, int(datetime.fromtimestamp(ts, ZoneInfo(zone)).strftime("%Y%m")))
        for ts in timestamps
    ]
    expected += [(None, None), (2**63 - 1, None), (-(2**63), None)]
    ratings = table(spark, "ts long", [(ts,) for ts, _ in expected])
    register_views(ratings, [zone])
    assert_same_rows(ratings.select("ts", year_month("ts", zone)), expected)
    assert_same_rows(spark.sql("SELECT ts, yearmonth FROM ratings_by_month"), expected)


def test_conform_to_schema_selects_and_widens_columns_and_rejects_mismatches(spark):
    df = table(
        spark, "_id string, ts int, score int, mid long, uid long", [("x", 4, 3, 2, 1)]
    )
    assert collect_sorted_rows(schemas.conform_to_schema(df, schemas.RATING)) == [
        (1, 2, 3.0, 4)
    ]
    with pytest.raises(schemas.SchemaError, match=r"missing columns \['score'\]"):
        schemas.conform_to_schema(df.drop("score"), schemas.RATING)
    with pytest.raises(schemas.SchemaError, match="mid is string"):
        schemas.conform_to_schema(df.withColumn("mid", df["_id"]), schemas.RATING)
