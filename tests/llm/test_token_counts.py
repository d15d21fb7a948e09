"""Test prefix token counts against tokenizing each prefix independently."""

import os
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows
from tests.llm.corpus import (
    FRAGMENTS,
    read_sample_rows,
    create_documents,
    generate_text,
    generate_edge_case_texts,
)
from venuepulse.llm import queries
from venuepulse.llm.prefix_bpe import PrefixCounter
from venuepulse.llm.token_counts import (
    count_prefix_tokens,
    tokens_in_prefix,
    truncate_to_budget,
)


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def counter(definition):
    return PrefixCounter(definition)


@pytest.fixture(scope="module")
def tokens(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join)
    | st.text(max_size=12)
)
def test_prefix_counts_match_tokenizer(counter, tokens, text):
    assert [0, *accumulate(counter.steps(text))] == [
        tokens(text[:end]) for end in range(len(text) + 1)
    ]


def test_prefix_counts_handle_shared_words_in_varying_case_and_context(spark, tokens):
    texts = generate_edge_case_texts()
    counts_df = count_prefix_tokens(
        create_documents(spark, texts), queries.TOKENIZER_FILE
    ).drop("n_tokens")
    assert_rows(
        counts_df,
        [
            (doc_id, [tokens(text[:end]) for end in range(len(text) + 1)])
            for doc_id, text in enumerate(texts)
        ],
    )


def test_prefix_counts_handle_very_long_word(counter, tokens):
    word = generate_text(1, 3000).replace(" ", "").replace(".", "") + "a" * 2000
    counts = [0, *accumulate(counter.steps(word))]
    assert counts[::997] == [tokens(word[:end]) for end in range(0, len(word) + 1, 997)]


def test_stored_counts_support_prefix_lookup_and_truncation(spark, tmp_path, tokens):
    texts = [
        generate_text(1, 30),
        "",
        None,
        " internationalization\t\tof  é's 😀\n",
        "x",
    ]
    counts_df = count_prefix_tokens(
        create_documents(spark, texts), queries.TOKENIZER_FILE, carry=["text"]
    )
    counts_df.write.parquet(str(tmp_path / "counts"))
    stored_df = spark.read.parquet(str(tmp_path / "counts"))

    def build_expected_row(text: str | None) -> tuple:
        counts = [tokens((text or "")[:end]) for end in range(len(text or "") + 1)]
        max_lengths = [
            max(end for end, count in enumerate(counts) if count <= budget)
            for budget in (0, 1, 6)
        ]
        return (
            counts,
            tokens((text or "")[:9]),
            *(text and text[:end] for end in max_lengths),
        )

    result_df = stored_df.select(
        "prefix_tokens",
        tokens_in_prefix(9),
        truncate_to_budget(0),
        truncate_to_budget(1),
        truncate_to_budget(6),
    )
    assert_rows(result_df, map(build_expected_row, texts))
    assert build_expected_row(texts[3])[0] != sorted(build_expected_row(texts[3])[0])


@pytest.mark.parametrize("tables", ["medium_tables", "odd_corpus"])
def test_query_matches_tokenizer(spark, request, tables, tokens):
    data_dir = request.getfixturevalue(tables)
    rows = [
        (row["doc_id"], row["text"] or "", tokens(row["text"]))
        for row in read_sample_rows(data_dir)
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in rows
    ]
    assert_rows(
        queries.token_counts(spark, data_dir).drop("chars_within_limit"), expected
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_prefix_tokens(create_documents(spark, []), "byte_bpe_50k.json")
