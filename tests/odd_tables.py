"""Small synthetic input tables covering nulls, duplicates, ties and boundary values."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.frames import create_arrow_table
from venuepulse.operators.skew import MIN_HOT_ROWS_SETTING, TILE_ROWS_SETTING
from venuepulse.sources.schemas import TABLE_SCHEMAS, WEEKDAYS

# Treat even low-frequency keys as hot so that small tables exercise the skew-handling code paths.
LOW_SKEW_THRESHOLDS = {MIN_HOT_ROWS_SETTING: "2", TILE_ROWS_SETTING: "3"}

BUSINESSES = ["hot", "b1", "B1", "b2", "b3", "b4", "b5", "b6", "é", "😀", "￮"]
USERS = ["hub", "u1", "U1", "ü", *(f"user{i}" for i in range(12))]
NAMES = [
    "Quillo's Coffee",
    "Quillo's Coffee",
    " QUILLO'S \t coffee",
    "Café Zumbrél",
    "x' OR '1'='1",
    "",
    None,
]
CATEGORIES = [
    "Cafes",
    " Cafes ,Food, Cafes,",
    "Cafes,\tBars",
    "\tCafes",
    "cafes,,None",
    "Food\u00a0",
    "",
    None,
]
HOURS = [
    "9:0-18:30",
    "18:0-2:0",
    "0:0-0:0",
    "09:00-09:00",
    "24:0-3:0",
    "9:60-10:0",
    " 9:0-18:0",
    "ask",
    None,
]
COORDINATES = [
    *[(40.0, -100.0)] * 3,
    (40.005, -100.0),
    (40.0135, -100.001),
    (0.0, 179.999),
    (0.001, -179.998),
    (89.999, 10.0),
    (89.998, -170.0),
    (91.0, 0.0),
    (None, 5.0),
]
EDGE_CASE_TIMESTAMPS = [
    "2018-12-31 08:00:00",
    "2018-01-01 08:00:00",
    "2020-12-31 23:59:59",
    "2021-01-01T00:00:00",
    "2021-01-03 23:45:00",
    "2021-01-04 00:15:00",
    "2021-01-04 00:45:01",
    "2022-03-13 02:30:00",
    "2022-03-13 03:10:00",
    "2022-05-02 12:00:00",
    "2022-05-09 12:00:00",
    "2022-05-09 12:00:01",
    "2022-11-06 01:30:00",
    "2022-06-01",
    "\t2022-06-01 10:00:00 ",
    "2022-06-01 24:00:00",
    "2022-06-01 10:00",
    "2022-06-01 at noon",
    "2022-6-1",
    "2022",
    "2021-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "01/06/2022 10:00",
    "unknown",
    "",
]
# Deliberately malformed lines, and JSON objects with missing or invalid fields.
EDGE_CASE_LINES = [
    "",
    " \t",
    "}",
    "null",
    "12",
    '"text"',
    "[]",
    "[{}, {}]",
    "{} trailing",
    "{}{}",
    "{'business_id': 'b1'}",
    '{"business_id": "b1", "date": "2022-',
    "{}",
    ' {"business_id": "", "extra": {"deep": {"deeper": 1}, "tags": [1]}} ',
    '{"business_id": "b1", "date": "2022-06-01", "stars": 4, "useful": "many", "extra": {"deep": {"deeper": 1.0}}}',
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write edge-case rows for all input tables. Output is deterministic for a given seed."""
    write_tables(output_dir, _EdgeCaseRowGenerator(seed).tables())


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> None:
    """Write all input tables as Parquet, using an empty table where no rows are given."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )


class _EdgeCaseRowGenerator(random.Random):
    def tables(self) -> dict[str, list]:
        tables = {
            "businesses": [
                self.listing(business_id)
                for business_id in [*BUSINESSES, *["hot"] * 4, "b1", "idle"]
            ],
            "checkins": [self.checkins() for _ in range(50)],
            "reviews": [self.review() for _ in range(300)],
            "tips": [self.tip() for _ in range(120)],
            "user_profiles": [
                self.profile(user_id) for user_id in [*USERS, "hub", "u1", "lonely"]
            ],
            "business_updates": [self.update(update_id) for update_id in range(60)],
        }
        tables["businesses"][3]["name"] = "long " * 9000
        tables["checkins"].append(
            {"business_id": "silent", "date": None, "landed_at": self.landed_at()}
        )
        for rows in tables.values():
            rows += self.sample(rows, 3)
        return tables | {
            "raw_lines": self.raw_lines(tables),
            "dashboard_picks": self.picks(),
        }

    def business(self) -> str:
        return self.choice([*BUSINESSES, *["hot"] * 5, "unlisted"])

    def user(self) -> str:
        return self.choice([*USERS, *["hub"] * 7, "stranger"])

    def time_text(self) -> str:
        if self.random() < 0.5:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        return str(
            datetime(2020, 9, 1) + timedelta(seconds=self.randrange(850 * 86400))
        )

    def landed_at(self) -> datetime:
        dates = [
            "2021-06-01",
            "2022-01-01",
            "2022-05-16",
            "2022-07-01",
            "2022-10-01",
            "2023-02-01",
        ]
        return datetime.fromisoformat(self.choice(dates)) - timedelta(
            microseconds=self.randrange(2)
        )

    def or_null(self, value):
        return None if self.random() < 0.08 else value

    def listing(self, business_id: str) -> dict:
        latitude, longitude = self.choice(COORDINATES)
        return {
            "business_id": business_id,
            "name": self.choice(NAMES),
            "address": self.choice(["1 Main St", "1  MAIN st ", " "]),
            "state": self.choice(["AV", "av", "", None]),
            "postal_code": self.or_null("01000"),
            "latitude": latitude,
            "longitude": longitude,
            "is_open": self.choice([0, 1, 1, None]),
            "attributes": self.or_null({"wifi": self.or_null("'free'")}),
            "categories": self.choice(CATEGORIES),
            "hours": self.or_null({day: self.choice(HOURS) for day in WEEKDAYS}),
        }

    def checkins(self) -> dict:
        timestamps = [self.time_text() for _ in range(self.choice([0, 1, 5, 60]))]
        timestamps_csv = self.choice([", ", ",", " ,\t"]).join(timestamps)
        return {
            "business_id": self.business(),
            "date": self.or_null(timestamps_csv),
            "landed_at": self.landed_at(),
        }

    def note(self) -> dict:
        return {
            "user_id": self.or_null(self.user()),
            "business_id": self.or_null(self.business()),
            "text": self.choice(
                ["Fine soup", "fine soup ", 'not "good"\n\\ 麺', " ", "", None]
            ),
            "date": self.or_null(self.time_text()),
            "landed_at": self.landed_at(),
        }

    def review(self) -> dict:
        return self.note() | {
            "review_id": f"r{self.randrange(150)}",
            "stars": self.or_null(
                self.choice([0.0, 1.0, 2.0, 3.0, 4.0, 4.0, 5.0, 5.0, 10.0])
            ),
            "useful": self.choice([-1, 0, 3, None]),
        }

    def tip(self) -> dict:
        return self.note() | {"compliment_count": self.or_null(self.randrange(3))}

    def profile(self, user_id: str) -> dict:
        friends = " ,\t".join(
            self.user() for _ in range(self.randrange(6))
        ) + self.choice(["", ",", ", None"])
        return {
            "user_id": user_id,
            "member_since": self.time_text(),
            "elite": self.choice(["", "", "None", None, "20,20", "20199", "x, 2019\t"]),
            "friends": "None" if user_id == "lonely" else self.or_null(friends),
        }

    def update(self, update_id: int) -> dict:
        timestamps = [
            "2022-03-13 02:30:00",
            "2022-05-02 12:00:00",
            "2022-05-02 18:00:00",
            "2022-09-01 00:00:00",
        ]
        return {
            "update_id": update_id,
            "business_id": self.business(),
            "name": self.choice(["New name", None]),
            "categories": self.choice([None, None, "Cafes, Food"]),
            "changed_at": datetime.fromisoformat(self.choice(timestamps)),
            "landed_at": self.landed_at(),
        }

    def raw_lines(self, tables: dict[str, list[dict]]) -> list[tuple]:
        dataset_to_table = {
            "business": "businesses",
            "checkin": "checkins",
            "review": "reviews",
            "tip": "tips",
        }
        lines = [("photo/set 1", "{}"), ("", "stray")]
        for dataset, table_name in (
            dataset_to_table | {"user": "user_profiles"}
        ).items():
            records = [
                {key: value for key, value in row.items() if key != "landed_at"}
                for row in tables[table_name]
            ]
            json_lines = [
                json.dumps(record, ensure_ascii=self.random() < 0.5)
                for record in records
            ]
            lines += [(dataset, text) for text in json_lines + EDGE_CASE_LINES]
        return [(i, *line) for i, line in enumerate(lines)]

    def picks(self) -> list[tuple]:
        selections = [
            (category, name)
            for category in ("Cafes", "cafes", "Cafes ", "", None)
            for name in NAMES
        ]
        return [(i, *selection) for i, selection in enumerate(selections)]
