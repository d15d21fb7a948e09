"""Tests for field discovery, review quarantine and data quality audits on synthetic and corrupted records."""

from datetime import datetime

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from venuepulse.jobs.validate import validate_reviews
from venuepulse.plans.listings import find_category_spelling_variants
from venuepulse.plans.quality import compute_delivery_lateness, validate_review_lines


def test_parses_valid_reviews_and_quarantines_invalid_raw_lines(spark, tmp_path):
    invalid_lines = {
        '{"business_id": "b", "stars"': "malformed",
        '{"business_id": "", "date": "junk"}': "no_business",
        '{"business_id": "b", "date": "2021-02-30", "stars": 9}': "bad_date",
        '{"business_id": "b", "date": "2021-02-03", "stars": "4"}': "bad_stars",
    }
    valid_line = (
        '{"business_id": "b", "useful": "many", "date": " 2021-02-03", "stars": 5}'
    )
    result = validate_reviews(
        create_dataframe(
            spark,
            "line string",
            [(line,) for line in [valid_line, " ", *invalid_lines]],
        ),
        str(tmp_path),
    )
    assert_rows(
        result.accepted.select("business_id", "stars", "useful"), [("b", 5.0, None)]
    )
    assert_rows(result.quarantined.select("line", "verdict"), invalid_lines.items())


def test_spelling_variants_match_across_case_accents_and_spacing(spark):
    spellings = ["Crêpe Bars", "Crêpe Bars", "Crêpe Bars", "crepe-bars", "Crepe Bar"]
    businesses_df = create_dataframe(
        spark,
        "business_id string, categories string",
        zip("abcde", spellings, strict=True),
    )
    expected = [(spellings[1], 2), (spellings[2], 1), (spellings[3], 1)]
    assert_rows(
        find_category_spelling_variants(businesses_df),
        [(*row, "Crêpe Bars") for row in expected],
    )


def test_distinct_symbols_are_not_spelling_variants(spark):
    listings = [("a", "☕, $, $$$, 🍕, --, ?, C++, C"), ("b", "$ $ $")]
    businesses_df = create_dataframe(
        spark, "business_id string, categories string", listings
    )
    assert_rows(
        find_category_spelling_variants(businesses_df),
        [("$$$", 1, "$ $ $"), ("$ $ $", 1, "$ $ $")],
    )


def test_accepts_review_with_duplicate_json_key_and_mistyped_optional_field(spark):
    line = '{"review_id":"r","business_id":"b","useful":"many","cool":1,"cool":2,"date":"2021-02-03","stars":5}'
    validated_df = validate_review_lines(
        create_dataframe(spark, "line string", [(line,)])
    )
    assert_rows(validated_df.select("review_id", "verdict"), [("r", "ok")])


def test_initial_backfill_is_reported_separately_from_late_data(spark):
    schema = "business_id string, date string, landed_at timestamp_ntz"
    backfill_row = ("b", "2021-01-04, 2022-01-03, junk", datetime(2022, 1, 5))
    incremental_row = ("b", "2022-01-09, 2022-01-17, 2022-01-17", datetime(2022, 1, 17))
    lateness_df = compute_delivery_lateness(
        *(
            create_dataframe(spark, schema, rows)
            for rows in ([backfill_row, incremental_row], [], [])
        )
    )
    assert_rows(
        lateness_df.drop("table_name"),
        [(True, 52, 1, 1.0), (False, 0, 3, 0.75), (False, 2, 1, 1.0)],
    )
