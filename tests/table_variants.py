"""Helpers that write modified copies of the input tables. All edge-case values and corrupt lines are synthetic."""

import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.sources.tables import SCHEMAS

TABLES = tuple(SCHEMAS)

MAX_INT32 = 2**31 - 1
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -1.0,
    1e-300,
    27.0,
    30.0,
]
EDGE_CASE_CODES = [None, 0, -1, 2, 9]
EDGE_CASE_TIMESTAMPS = [
    datetime(2011, 3, 13, 2, 0),
    datetime(2011, 3, 13, 2, 30, 0, 999999),
    datetime(2011, 11, 6, 1, 0),
    datetime(2011, 4, 15, 8),
    datetime(2012, 4, 16, 23, 59, 59, 999999),
    datetime(2011, 11, 25, 12),
    datetime(2012, 11, 23, 0, 0, 0, 1),
    datetime(2012, 10, 30, 17),
    datetime(2012, 2, 29, 5),
    datetime(2012, 12, 26, 18),
    datetime(2015, 12, 31, 10),
    datetime(1969, 12, 24, 19),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "male ",
    "Male",
    '"',
    '""',
    "a\\",
    '\\"',
    "x,y",
    "#hash",
    "null",
    "NaN",
    "two\nlines",
    "\n",
    "tab\t",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{SHIP}",
]
EDGE_CASE_NAMES = [
    *EDGE_CASE_TEXTS,
    "Doe,. A",
    "Doe, Dr. A, Jr. B",
    "Doe, Dr. A, Jr",
    "Doe. A, Dr",
    "Doe,\x01 Rev\t. A",
    "Doe,\N{NO-BREAK SPACE}Miss. A",
    "Doe, Sir\n. A\nRoe, Capt. B\nPoe, Ms. C",
    "Doe, Lady. A\rRoe, Don. B",
    "Doe, Lady. A\r\nRoe, Don. B\r",
    "Doe,\N{LINE SEPARATOR} Mme. A, Mlle. B",
    'Doe, Major. "A", \\"B\\"',
    "a, " * 3000,
    "a, " * 3000 + "Master.",
]
EDGE_CASE_RENTAL_FILES = [
    ["station_id,datetime,count"],
    [None, "1,2011-01-01 00:00:00"],
    ["", "1,2011-01-01 00:00:00"],
    ['station_id,"datetime', "1,2011-01-01 00:00:00"],
    ["datetime,count", "2011-01-01 00:00:00,4", "2011-01-01 00:00:00,x"],
    ["Station_id, datetime", "1,2011-01-01 00:00:00"],
    ["station_id", '""', "7", "9223372036854775807"],
    [
        "big,bigger,when,mixed",
        "2147483648,9223372036854775808,2011-03-13 02:00:00,1",
        "1,1e999,,2011-03-13 02:00:00",
    ],
    [
        '"count",datetime,,station_id,count,temp',
        '5,2011-03-13 02:00:00,"a,""b",1,x,1e3',
        '-0,"2012-02-29 23:59:59",,-9223372036854775808,,-0.50E-2',
        "007,2011-01-01 00:00:00,,1,,12",
        ",2011-01-01 00:00:00,,1,,",
        "2147483647,2011-01-01 00:00:00,,1,,",
        *[
            f"{count},2011-01-01 00:00:00,,1,,1"
            for count in ("2147483648", "+1", " 1", "1 ", "1.0", "1e2", "-")
        ],
        "\N{ARABIC-INDIC DIGIT ONE},2011-01-01 00:00:00,,1,,1",
        *[
            f"1,2011-01-01 00:00:00,,1,,{temp}"
            for temp in ("1.", ".5", "NaN", "Infinity", "1e999", "1d", "0x1", "1e")
        ],
        *[
            f"1,{timestamp},,1,,1"
            for timestamp in (
                "2011-02-29 00:00:00",
                "2011-01-01 24:00:00",
                "2011-01-01 23:59:60",
            )
        ],
        *[
            f"1,{timestamp},,1,,1"
            for timestamp in (
                "2011-01-01",
                "2011-01-01T00:00:00",
                "2011-01-01 00:00:00.5",
                '""',
            )
        ],
        *[
            f"1,2011-01-01 00:00:00,{field},1,,1"
            for field in ('a"b', '"a"b', ' "a"', '"a', '"""')
        ],
        '1,2011-01-01 00:00:00,"' + '""' * 5000 + '",1,,1',
        "1,2011-01-01 00:00:00,,1,",
        "1,2011-01-01 00:00:00,,1,,1,",
        "x,,,,,",
        ",,,,,",
        "",
        None,
    ],
]
EDGE_CASE_MANIFEST_FILES = [
    [
        "Name,PassengerId,Cabin",
        '"Doe, Mr. ""Al""",1, ',
        'back\\slash\\,2,""',
        '"""",3,"\\"',
    ],
    ["Name,PassengerId,Cabin", " padded ,,C1", "\N{SHIP},4,"],
    ["passengerid,Name", "1,x"],
]


def write_modified_tables(source_dir, target_dir, transforms):
    """Copy the tables to a new directory, applying each table's transform, if any, to its rows as a list of dicts."""
    target_dir.mkdir()
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in transforms:
            table = pa.Table.from_pylist(
                transforms[name](table.to_pylist()), table.schema
            )
        pq.write_table(table, target_dir / f"{name}.parquet", row_group_size=200)
    return str(target_dir)


def write_edge_case_tables(source_dir, target_dir):
    """Copy the tables, injecting edge-case values and skewing each log so a third of its rows duplicate one row."""
    rng = random.Random(7)

    def inject_edge_cases(rows, edge_cases, probability=0.04):
        for row in rows:
            row.update(
                {
                    name: rng.choice(values)
                    for name, values in edge_cases.items()
                    if name in row and rng.random() < probability
                }
            )
        return rows

    def make_log_transform(key, edge_cases, revised_columns):
        def transform(rows):
            distinct_rows = list({row[key]: row for row in rows}.values())
            revisions = [
                {**row, key: row[key] + 10**6}
                for row in rng.sample(distinct_rows, len(distinct_rows) // 5)
            ]
            rows = inject_edge_cases(distinct_rows, edge_cases) + inject_edge_cases(
                revisions, {name: edge_cases[name] for name in revised_columns}, 0.3
            )
            rows += rng.sample(rows, len(rows) // 20) + [rows[0]] * (len(rows) // 2)
            return rng.sample(rows, len(rows))

        return transform

    def make_append_files_transform(files):
        def transform(rows):
            lines = [
                (-file_index, line_number, text)
                for file_index, texts in enumerate(files)
                for line_number, text in enumerate(texts, 1)
            ]
            headerless_lines = [
                (99, 2, "1,2011-01-01 00:00:00"),
                (99, 5, "station_id,datetime"),
            ]
            return rows + [
                dict(zip(rows[0], (i, *line)))
                for i, line in enumerate(lines + headerless_lines)
            ]

        return transform

    rental_edge_cases = {
        "city_id": [1, 999],
        "datetime": EDGE_CASE_TIMESTAMPS,
        **dict.fromkeys(
            ["season", "holiday", "workingday", "weather"], EDGE_CASE_CODES
        ),
        **dict.fromkeys(["temp", "atemp", "windspeed"], EDGE_CASE_DOUBLES),
        "humidity": [None, -3, 59, 60, 101],
        **dict.fromkeys(
            ["casual", "registered", "count"], [None, -1, -2, 0, MAX_INT32]
        ),
    }
    passenger_edge_cases = {
        "survived": EDGE_CASE_CODES,
        "pclass": [None, 0, -1],
        "name": EDGE_CASE_NAMES,
        **dict.fromkeys(["sex", "ticket", "cabin", "embarked"], EDGE_CASE_TEXTS),
        "age": [*EDGE_CASE_DOUBLES, 12.99, 13.0, 31.0, 61.0],
        "fare": EDGE_CASE_DOUBLES,
        **dict.fromkeys(["sibsp", "parch"], [None, -1, MAX_INT32]),
    }

    def inject_passenger_edge_cases(rows):
        for row, name in zip(rows, EDGE_CASE_NAMES):
            row["name"] = name
        return rows[: len(EDGE_CASE_NAMES)] + inject_edge_cases(
            rows[len(EDGE_CASE_NAMES) :], passenger_edge_cases
        )

    forecast_edge_cases = {
        "family": ["Forest", "linear"],
        "component": ["casual ", "total"],
        "log_prediction": [*EDGE_CASE_DOUBLES, 20.0, -20.0, 20.000001],
    }
    classifier_edge_cases = {
        "model_name": ["", "Forest", "forest "],
        "score": [*EDGE_CASE_DOUBLES, 1.0],
        "prediction": [*EDGE_CASE_DOUBLES, 0.5],
        "survived": EDGE_CASE_CODES,
    }
    transforms = {
        "rental_train": make_log_transform(
            "record_id",
            rental_edge_cases,
            revised_columns=["count", "season", "city_id"],
        ),
        "rental_score": lambda rows: inject_edge_cases(
            rows, {**rental_edge_cases, "season": [None, 0, 7]}
        ),
        "forecast_log": make_log_transform(
            "entry_id", forecast_edge_cases, revised_columns=["log_prediction"]
        ),
        "classifier_log": make_log_transform(
            "entry_id", classifier_edge_cases, revised_columns=["score", "survived"]
        ),
        "passenger_train": inject_passenger_edge_cases,
        "passenger_score": inject_passenger_edge_cases,
        "rental_lines": make_append_files_transform(EDGE_CASE_RENTAL_FILES),
        "manifest_lines": make_append_files_transform(EDGE_CASE_MANIFEST_FILES),
        "cities": lambda rows: rows[1:],
        "calendar_rules": lambda rows: inject_edge_cases(
            rows, {"city_id": [None], "rule_year": [None], "holiday": [None]}, 0.3
        ),
    }
    return write_modified_tables(source_dir, target_dir, transforms)
