"""Small test corpora. All texts, names and addresses in this directory are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.frames import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of random synthetic words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))

    sentences = (
        " ".join(generate_word() for _ in range(min(10, num_words - offset)))
        for offset in range(0, num_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows, filling omitted trailing columns with null."""
    return create_dataframe(spark, DOCUMENTS_SCHEMA, rows)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


# Covers nulls in every column, blank and very long texts, duplicate ids and duplicate rows.
EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "a", 500),
    (1, generate_text(1), "en", "a", 500),
    (1, generate_text(2), "en", "a", 500),
    (2, generate_text(1), "de", "b", 500),
    (None, generate_text(3), None, None, None),
    (None, None, None, None, None),
    (3, None, "en", "a", 0),
    (4, "", "", "", 0),
    (5, " \t\r\n\v\f", "en", "b", 6),
    (-(2**63), "ÉCOLE \x00 naïve é 😀 日本語 <|endoftext|>", "fr", "b", 34),
    (2**63 - 1, generate_text(4, 70_000), "en", None, 500_000),
    (6, "x" * 20_000, "en", "a", 20_000),
]

# Contractions, special tokens, combining accents and Hangul jamo, letters that expand when lowercased, and rare spaces.
FRAGMENTS = [
    *"' 'r 're 'LL 've 's e l r the ing J 1 23 ! ... <| |> <|endoftext|> <|startoftext|> <|ENDOFTEXT|> </w>".split(),
    *map(
        chr,
        [
            0x301,
            0x30C,
            0x323,
            0x338,
            0x344,
            0x958,
            0xF73,
            0x1112,
            0x1161,
            0x11AB,
            0x212B,
        ],
    ),
    *"İΣßé日😀",
    *map(chr, [0, 0xA, 0x1C, 0x20, 0x85, 0xA0, 0x2000, 0x200D, 0x3000]),
]


def generate_edge_case_texts() -> list[str]:
    """Generate random strings from fragments that need special handling in a tokenizer."""
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(3000)]
