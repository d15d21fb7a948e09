"""Synthetic source data, small enough to verify results by hand."""

import gzip
import json

from venuepulse.settings import Settings

SOURCE_DATA = {
    "business": [
        {
            "business_id": "b1",
            "name": "Blue Cafe",
            "state": "PA",
            "categories": "Cafes, Food",
            "extra": {"open": True},
        },
        {
            "business_id": "b2",
            "name": "Blue Cafe",
            "state": "NJ",
            "categories": " Cafes ,Bakeries, Cafes ",
        },
        {"business_id": "b3", "name": "Joe's Bar", "state": "FL", "categories": None},
        {"business_id": "b4", "name": "Idle Spa", "state": "AZ", "categories": "Spas"},
    ],
    "checkin": [
        {
            "business_id": "b1",
            "date": "2020-06-08 09:00:00, 2020-06-14 23:59:59, 2020-06-15 00:00:00, 2020-07-06",
        },
        {
            "business_id": "b2",
            "date": "2020-06-16, 2020-12-31 10:00:00,2021-01-01 10:00:00 , 2021-01-04 10:00:00",
        },
        {
            "business_id": "b9",
            "date": "2018-01-01 08:00:00, 2018-12-31 08:00:00, 2018-12-31 08:00:00",
        },
    ],
    "review": [
        {"business_id": business_id, "date": f"{review_date} 12:00:00", "stars": stars}
        for business_id, review_date, stars in [
            ("b1", "2020-06-15", 5),
            ("b1", "2020-06-16", 4),
            ("b1", "2020-06-17", 4),
            ("b1", "2020-06-21", 4),
            ("b1", "2020-07-13", 2),
            ("b2", "2020-12-30", 5),
            ("b2", "2021-01-05", 1),
            ("b3", "2020-06-15", 3),
        ]
    ],
    "user": [
        {"user_id": "u1", "friends": "u2 , u3"},
        {"user_id": "u2", "friends": ""},
        {"user_id": "u3"},
    ],
}


def create_settings_with_source_data(base_dir) -> Settings:
    """Write gzipped source data (without tips) plus one non-dataset file, and return settings that point to it."""
    source_dir = base_dir / "delivery"
    source_dir.mkdir()
    (source_dir / "terms of use.txt").write_text("Not a dataset")
    for dataset, records in SOURCE_DATA.items():
        json_lines = "\n".join(map(json.dumps, records))
        (source_dir / f"export_2023_{dataset}.json.gz").write_bytes(
            gzip.compress(json_lines.encode())
        )
    return Settings(root=str(base_dir / "new root"), delivery=str(source_dir))
