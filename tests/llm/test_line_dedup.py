"""Tests for the suffix array and line deduplication, checked against brute-force implementations."""

import random
from os.path import commonprefix

import pytest

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from tests.llm.corpus import documents, read_sample_rows, create_documents
from venuepulse.llm import queries
from venuepulse.llm.line_dedup import drop_repeated_lines
from venuepulse.llm.suffix_array import suffix_array


def naive_deduplicate_lines(
    texts: list[str], min_lines: int, min_chars: int
) -> list[tuple[str, int]]:
    """Deduplicate by brute force, checking every span of consecutive non-blank lines against all earlier spans."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        removed_indexes = set()
        for start in range(len(non_blank_lines)):
            for end in range(start + 1, len(non_blank_lines) + 1):
                indexes, span = zip(*non_blank_lines[start:end], strict=True)
                if span in seen and (
                    len(span) >= min_lines or sum(map(len, span)) >= min_chars
                ):
                    removed_indexes.update(range(indexes[0], indexes[-1] + 1))
                seen.add(span)
        results.append(
            (
                "\n".join(
                    line
                    for index, line in enumerate(lines)
                    if index not in removed_indexes
                ),
                len(removed_indexes),
            )
        )
    return results


def assert_matches_naive_suffix_array(spark, sequences: list[list[int]]) -> None:
    suffixes = sorted(
        (seq[offset:], seq_id, offset)
        for seq_id, seq in enumerate(sequences)
        for offset in range(len(seq))
    )
    expected = [
        (
            seq_id,
            offset,
            position + 1,
            len(commonprefix([suffix, suffixes[position - 1][0] if position else []])),
        )
        for position, (suffix, seq_id, offset) in enumerate(suffixes)
    ]
    assert_rows(
        suffix_array(
            create_dataframe(
                spark, "sequence long, symbols array<long>", enumerate(sequences)
            )
        ),
        expected,
    )


def test_suffix_order_and_common_prefixes(spark, eager_splitting):
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randrange(1, 20)) for _ in range(30)]
    sequences += [
        [1] * 21,
        [1] * 13,
        [0, 1] * 9 + [2],
        sequences[0],
        sequences[0],
        [7],
        [7],
        [8, 7],
    ]
    sequences += [[first_symbol, *range(100, 300)] for first_symbol in (8, 9)]
    assert_matches_naive_suffix_array(spark, sequences)


def test_removes_entire_long_span_when_preceded_by_different_repeated_lines(spark):
    span = "\n".join(f"line {i}" for i in range(40))
    result = drop_repeated_lines(
        create_documents(spark, [f"x\n{span}", f"y\n{span}", "x", "y"])
    )
    assert_rows(
        result.select("doc_id", "text"), enumerate([f"x\n{span}", "y", "x", "y"])
    )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 200), (3, 12)])
def test_matches_brute_force_on_random_texts_with_few_distinct_lines(
    spark, min_lines, min_chars
):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b\r", "c", "d", "medium", "a rather long line", "", " "]
    texts = [
        "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randrange(12)))
        for n in range(80)
    ]
    result = drop_repeated_lines(
        create_documents(spark, texts), min_lines=min_lines, min_chars=min_chars
    )
    expected = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            naive_deduplicate_lines(texts, min_lines, min_chars)
        )
    ]
    assert_rows(result.select("doc_id", "text", "n_removed_lines"), expected)


def test_query_matches_brute_force(spark, small_tables):
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_sample_rows(small_tables)),
        strict=True,
    )
    expected = [
        (doc_id, *row)
        for doc_id, row in zip(
            doc_ids, naive_deduplicate_lines(texts, 1, 200), strict=True
        )
    ]
    assert any(num_removed for _, _, num_removed in expected)
    assert_rows(queries.texts_without_repeats(spark, small_tables), expected)


def test_query_keeps_only_first_occurrence_of_single_short_line(spark, tmp_path):
    # The boilerplate line is synthetic test data.
    texts = [f"top {doc_id}\nShare this page\nend {doc_id}" for doc_id in range(60)]
    create_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (0, texts[0], 0),
        *((doc_id, f"top {doc_id}\nend {doc_id}", 1) for doc_id in range(1, 60)),
    ]
    assert_rows(queries.texts_without_repeats(spark, str(tmp_path)), expected)


def test_edge_cases_match_hand_computed_results(spark):
    long_line = "long " * 100_000
    many_lines = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        (None, "a\nb\nlast", "last", 2),
        (1, "a\nb", "a\nb", 0),
        (1, "a\nb", "a\nb", 0),
        (2, "top\n\na\n\nb\n\nend\na", "top\n\n\nend\na", 3),
        (3, "a\nb", "", 2),
        (4, None, None, 0),
        (5, "", "", 0),
        (6, "z\nz\nz\nz", "z", 3),
        (7, f"{long_line}\n{many_lines}\n{long_line}", f"{long_line}\n{many_lines}", 1),
    ]
    result = drop_repeated_lines(documents(spark, [case[:2] for case in cases]))
    assert_rows(
        result.select("doc_id", "text", "n_removed_lines"),
        [(case[0], *case[2:]) for case in cases],
    )
