"""A small edge-case site dataset. All values are synthetic, and many are deliberately malformed.

The data is skewed: one movie, one user, one tag, one actor and one duplicated row each account for a large share of
their table. IDs include the int64 minimum and maximum, and timestamps fall on day, month and session boundaries.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reeltally.schemas import MOVIE_FIELDS
from reeltally.sources.site import DEFAULT_TERMS

NAN, INF = float("nan"), float("inf")
NEW_YEAR, DAY = 1_704_067_200, 86_400

MIDS = [7, 0, -5, 2**40, 2**63 - 1, -(2**63), *range(10, 44)]
UIDS = [3, 0, -1, 2**35, *range(100, 170)]
SCORES = [4.0, 4.5, 5.0] * 9 + [
    0.5,
    1.0,
    2.5,
    3.0,
    3.25,
    3.75,
    0.0,
    -0.0,
    -1.0,
    99.0,
    NAN,
    INF,
    -INF,
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1,
    2**31 - 1,
    -(2**31),
    NEW_YEAR,
    NEW_YEAR - 1,
    NEW_YEAR - 30 * DAY,
    NEW_YEAR - 60 * DAY,
]
TAGS = ["funny"] * 8 + [
    "Funny",
    " funny\t",
    "heist",
    "robot orbit",
    "a|b",
    "a",
    "b",
    "",
    " ",
    " x",
    '"q"',
    "é",
    "é",
    "映画",
    "\U0001f3ac",
    "～",
    "night " * 300,
    None,
]
FIELD_VALUES = {
    "name": [
        "The River (2010)",
        " the-river (2010)\t",
        "Robot (1999) (2001)",
        "(1999)",
        "?!",
        "Été 2",
        "",
        None,
    ],
    "descr": [
        "A haunted river at night.",
        "robot, robot; ORBIT!",
        "funny heist " * 200,
        "",
        None,
    ],
    "timelong": [
        "97 minutes",
        " 5 minutes ",
        "12345 minutes",
        "97 min",
        "٩٧ minutes",
        "97 minutes ",
        "",
        None,
    ],
    "issue": [
        "April 5, 2010",
        "February 29, 2000",
        "February 29, 1900",
        "april 5, 2010",
        "May 00, 2001",
        "May 07, 1800",
        "May 7, 1799",
        "Apr 5, 2010",
        "2010-04-05",
        None,
    ],
    "shoot": ["2010", "1999", "0005", " 2010", "2010\n", "201", "２０１０", None],
    "languages": [
        "English",
        "English|Français ",
        "english| English||English",
        "|",
        "",
        None,
    ],
    "genres": [
        "Drama",
        "Drama|Comedy",
        "MELODRAMA| war ",
        "Musical|Music",
        "Science Fiction|TV Movie",
        "Sci-Fi",
        "Award Show|Noir",
        "Noir||noir",
        "",
        None,
    ],
    "actors": [
        "Star|Ann|Star",
        "Star",
        "Ann |Bo",
        "Bo|Cy",
        "ann",
        "Di|Ed",
        "Ed|\tFay",
        "Gus",
        " | ",
        None,
    ],
    "directors": ["Hal", "Hal|Ivy", "Star", "", None],
}
VALID_INTEGERS = ["+7", "007", " 7\t", "-0", "9223372036854775807"]
INVALID_INTEGERS = [
    "",
    "7.0",
    "7.",
    "x",
    "1e3",
    "٧",
    "7\x7f",
    "9223372036854775808",
    "+",
    " 7",
]
VALID_DECIMALS = ["4", ".5", "3.", "4.5e0", "-1", " +2.5 ", "25E-1"]
INVALID_DECIMALS = [
    "",
    "NaN",
    "Infinity",
    "four",
    '"4"',
    "1e999",
    "4d",
    "0x1p2",
    ".",
    "4 ",
]
JSON_DOCS = [
    '{"uid":1,"mid":2,"score":3.5,"timestamp":4}',
    ' {"timestamp":null, "mid":-0, "uid":9223372036854775807} ',
    '{"uid":"x","uid":1,"mid":2,"score":4,"client":{"mid":0,"mid":"}"},"l":[1],"ok":true,"":1}',
    '{"\\u0075id":1,"mid":2,"score":45e-1,"note":"a \\"quoted\\" \\\\"}',
    '{"uid":1,"mid":2,"mid":null}',
    '{"uid":1,"MID":2}',
    '{"uid":1,"mid":2.0}',
    '{"uid":1,"mid":2e0}',
    '{"uid":9223372036854775808,"mid":2}',
    '{"uid":"1","mid":2}',
    '{"uid":1,"mid":2,"score":"3.5"}',
    '{"uid":1,"mid":2,"timestamp":{"millis":1}}',
    '{"uid":1,"mid":2} trailing',
    '{"uid":1,"mid":2}]',
    '{"uid":1,"mid":2},{"end":null}]',
    '{"uid":1,"mid":',
    "{'uid':1,'mid':2}",
    '[{"uid":1,"mid":2}]',
    "{}",
    "null",
    "",
]

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_CHANGE = {"seq": _LONG, "batch_no": _INT}
_MOVIE = {"mid": _LONG, **dict.fromkeys(MOVIE_FIELDS, _TEXT)}
_RATING = {"uid": _LONG, "mid": _LONG, "score": pa.float64(), "ts": _INT}
_PERSON = {"id": _LONG, "name": _TEXT, "address": _TEXT}
_LINE = {"source_file": _TEXT, "raw_line": _TEXT}
COLUMNS = {
    "movies": _MOVIE,
    "ratings": _RATING,
    "movie_tags": {"uid": _LONG, "mid": _LONG, "tag": _TEXT, "ts": _INT},
    "rating_docs": {"doc": _TEXT},
    "people": _PERSON,
    "genre_terms": {"genre": _TEXT},
    "rating_feed": _CHANGE | _RATING,
    "movie_updates": _CHANGE | _MOVIE,
    "people_updates": _CHANGE | _PERSON,
    "account_closures": _CHANGE | {"uid": _LONG},
    "movie_lines": _LINE,
    "rating_lines": _LINE,
    "tag_lines": _LINE,
}


def write_site_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all site tables as Parquet. Omitted tables are empty, except genre_terms, which uses DEFAULT_TERMS."""
    tables.setdefault("genre_terms", [(term,) for term in DEFAULT_TERMS])
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def odd_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def pick_skewed(values: list):
        return (
            values[0]
            if rng.random() < 1 / 3
            else values[int(len(values) * rng.random() ** 2)]
        )

    def pick_historical_ts():
        return pick(
            [
                pick(EDGE_CASE_TIMESTAMPS),
                NEW_YEAR - 40 * DAY + rng.randrange(DAY),
                NEW_YEAR - rng.randrange(450 * DAY),
            ]
        )

    def pick_feed_ts(batch: int):
        on_time_ts = (
            NEW_YEAR
            + batch * 8 * DAY
            + pick([0, -1, -1800, -3600, -3601, -5401, -7202, -21600])
        )
        return pick(
            [on_time_ts] * 4
            + [None, 0, -1, on_time_ts - 8 * DAY, on_time_ts - 16 * DAY, NEW_YEAR - 1]
        )

    def make_movie(mid):
        return (mid, *map(pick, FIELD_VALUES.values()))

    def make_person(uid):
        return (
            uid,
            pick(["Al", "", None]),
            pick_skewed(["Oslo", " OSLO\t", "Bern", "", " ", None]),
        )

    def make_change_feed(make_row, count: int):
        batches = [pick([1, 2, 4, 5, 7]) for _ in range(count)]
        return [
            (seq, batch, *make_row(batch))
            for seq, batch in zip(rng.sample(range(9999), count), batches)
        ]

    def make_raw_lines(dataset: str, delimiter: str, fields: list[tuple[list, list]]):
        result = [
            (f"{dataset} a+b%.csv", line)
            for line in ("", " ", "uid,mid,score,ts", "1;2;3;4", delimiter * 9)
        ]
        for _ in range(120):
            is_clean = rng.random() < 0.5
            values = [
                pick(
                    invalid
                    if invalid and not is_clean and rng.random() < 0.3
                    else valid
                )
                for valid, invalid in fields
            ]
            values = pick(
                [
                    values,
                    values,
                    [*values, "extra"],
                    values if is_clean else values[:-1],
                ]
            )
            result.append(
                (
                    "001" if is_clean else f"{dataset} a+b%.csv",
                    delimiter.join(values) + pick(["", "\r"]),
                )
            )
        return result + result[-9:]

    int_field = (VALID_INTEGERS + ["10", "11", "1700000000"], INVALID_INTEGERS)
    text_fields = [
        ([t for t in values if t is not None and "\n" not in t], [])
        for values in FIELD_VALUES.values()
    ]
    ratings = [
        (pick_skewed(UIDS), pick_skewed(MIDS[:-2]), pick(SCORES), pick_historical_ts())
        for _ in range(2200)
    ]
    ratings += [
        (uid, mid, 5.0, pick_historical_ts())
        for uid in range(900, 912)
        for mid in MIDS[uid % 3 : 22 + uid % 2]
    ]
    feed = make_change_feed(
        lambda batch: (
            pick_skewed(UIDS + [555]),
            pick_skewed(MIDS + [999]),
            pick(SCORES),
            pick_feed_ts(batch),
        ),
        500,
    )
    return {
        "movies": [make_movie(mid) for mid in MIDS[:8] + MIDS[10:] + MIDS[:3] * 2]
        + [make_movie(7)] * 20,
        "ratings": ratings + [(100, 10, 4.0, NEW_YEAR - 5)] * 1000,
        "movie_tags": [
            (
                pick_skewed(UIDS + [556]),
                pick_skewed(MIDS + [998]),
                pick(TAGS),
                pick_historical_ts(),
            )
            for _ in range(700)
        ],
        "rating_docs": [(doc,) for doc in JSON_DOCS + JSON_DOCS[:3]],
        "people": [make_person(uid) for uid in UIDS[:60] + [557]],
        "rating_feed": feed
        + [(seq + 10_000, 7, *rating) for seq, _, *rating in feed[:60]]
        + [(-1, 7, 558, 997, 5.0, 9)],
        "movie_updates": make_change_feed(
            lambda _: make_movie(pick_skewed([7, None, 998, 997, *MIDS[:14]])), 40
        ),
        "people_updates": make_change_feed(
            lambda _: make_person(pick_skewed([3, None, 555, *UIDS[:20]])), 80
        ),
        "account_closures": [
            (1, 2, 3),
            (2, 2, None),
            (3, 2, 3),
            (4, 1, 556),
            (5, 1, 557),
            (6, 1, 12_345),
            (7, 2, -1),
        ],
        "movie_lines": make_raw_lines("movies", "^", [int_field, *text_fields]),
        "rating_lines": make_raw_lines(
            "ratings",
            ",",
            [int_field, int_field, (VALID_DECIMALS, INVALID_DECIMALS), int_field],
        ),
        "tag_lines": make_raw_lines(
            "tags",
            ",",
            [int_field, int_field, (TAGS[:-1] + ["best,25"], ['"a, b"']), int_field],
        ),
    }
