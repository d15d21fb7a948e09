"""Tests for detecting verbatim and reparameterised copies of synthetic benchmark questions."""

import re

import pytest

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    create_documents,
    generate_text,
)
from venuepulse.llm import queries
from venuepulse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from venuepulse.operators import skew

pytestmark = pytest.mark.usefixtures("checked_writes")

QUESTION_TEMPLATE = "{0} walks {2} {4} and {1} walks {3} {4} on the same road. How much farther than {2} {4} must {5} go to meet {1}?"
ITEM = QUESTION_TEMPLATE.format("Mira", "Jonas", 3, 12, "miles", "Mira")
NUMERIC_ITEM = "add 1 2 3 4 5 6 7 8 9 10 11 12 13 14"
SHORT_ITEM = "who painted the große ceiling?"
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, NUMERIC_ITEM),
    (3, SHORT_ITEM),
    (4, "yes"),
    (5, None),
]

# Each case is (text, id of the leaked item or None, whether the leak is reparameterised).
CASES = [
    (ITEM, 1, False),
    (ITEM.upper(), 1, False),
    (ITEM.lower().replace(" ", " ,\n"), 1, False),
    (ITEM.replace("same", "very same"), 1, False),
    (ITEM[:66], 1, False),
    (
        QUESTION_TEMPLATE.format("Élodie", "Ravi", "1,250.5", "seven", "km", "Élodie"),
        1,
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Mira", "Jonas", 1, 12, "miles", "Mira").replace(
            "1 miles", "1 mile"
        ),
        1,
        True,
    ),
    (QUESTION_TEMPLATE.format("Ada", "Ravi", 4, 9, "km", "Zoe"), None, None),
    (QUESTION_TEMPLATE.format("Ada", "Ada", 4, 9, "km", "Ada"), None, None),
    (
        QUESTION_TEMPLATE.format("Ada", "Ravi", 4, 9, "km", "Ada").replace(
            "than 4", "than 5"
        ),
        None,
        None,
    ),
    (ITEM.replace("than 3", "than 4"), 1, False),
    (ITEM[:46], None, None),
    (NUMERIC_ITEM, 2, False),
    (NUMERIC_ITEM.replace(" ", " 7"), None, None),
    (SHORT_ITEM.upper(), 3, False),
    ("who painted the ceiling? yes", None, None),
]


def create_benchmark(spark, items):
    return create_dataframe(spark, "item_id long, text string", items)


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_detects_copies_and_consistent_rewrites_but_not_near_misses(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [
        f"{generate_text(1)} {text} {generate_text(2)}" for text, _, _ in CASES
    ] + [SHORT_ITEM]
    leaks = find_leaks(create_documents(spark, texts), create_benchmark(spark, ITEMS))
    expected = [
        (doc_id, *case[1:])
        for doc_id, case in enumerate([*CASES, (SHORT_ITEM, 3, False)])
        if case[1]
    ]
    assert_rows(leaks.select("doc_id", "item_id", "reparameterised"), expected)


def test_substituted_numbers_match_when_preceded_by_item_wording(spark):
    # These questions are synthetic test data.
    median_prompt = "Find the median of"
    long_prompt = "Find the value that lies in the very middle of this sorted list of"
    numbers = "3, 7, 8, 12, 14, 19, 21, 25, 30"
    new_numbers = "2, 5, 9, 11, 16, 18, 23, 27, 33"
    items = [
        (1, f"{median_prompt} {numbers}, 41"),
        (2, f"Find the mode of {numbers}, 30"),
        (3, f"{long_prompt} {numbers}, 30"),
    ]
    texts = [
        f"{median_prompt} {new_numbers}, 47",
        f"{new_numbers}, 47",
        f"{median_prompt} 2, 5, 9, 11, 16 in this table: {new_numbers}, 47",
        f"Find the mode of {new_numbers}, 33",
        f"Find the mode of {new_numbers}, 47",
        f"{long_prompt} {new_numbers}, 47",
    ]
    leaks = find_leaks(create_documents(spark, texts), create_benchmark(spark, items))
    expected = [(0, 1, 14, True), (3, 2, 14, True), (5, 3, 19, True)]
    assert_rows(
        leaks.select("doc_id", "item_id", "matched_tokens", "reparameterised"), expected
    )


def test_reports_longest_match_and_breaks_ties_by_lowest_id(spark):
    docs = create_documents(spark, [f"{SHORT_ITEM} {ITEM} {ITEM}", None])
    flagged = flag_contaminated(docs, create_benchmark(spark, [(9, ITEM), *ITEMS]))
    assert_rows(
        flagged.select("doc_id", "contaminated", "n_items", "item_id"),
        [(0, True, 3, 1), (1, False, 0, None)],
    )


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    items = [
        (None, generate_text(2)),
        (1, generate_text(3)),
        (2, generate_text(4, 70_000)[-200:]),
    ]
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if not any(text in (row[1] or "") for _, text in items)
    ]
    assert len(expected) == len(EDGE_CASE_ROWS) - 3
    assert_rows(
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS), create_benchmark(spark, items)
        ),
        expected,
    )


def test_query_flags_only_documents_containing_a_benchmark_item(spark, medium_tables):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.upper()))

    items = [
        normalize(row["text"]) for row in read_sample_rows(medium_tables, "benchmark")
    ]
    texts = [
        (row["doc_id"], normalize(row["text"]))
        for row in read_sample_rows(medium_tables)
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_leaks(spark, medium_tables).select("doc_id", "contaminated"),
        expected,
    )
