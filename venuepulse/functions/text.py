"""Column expressions for text and comma-separated lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    col,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    trim,
)
from pyspark.sql.types import ArrayType

from venuepulse.functions.columns import ColumnOrName, as_column

ASCII_WHITESPACE = " \t\n\v\f\r"
# List delimiter pattern: a comma and any surrounding whitespace.
LIST_SEPARATOR = r"\s*,\s*"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing ASCII whitespace. Spark's ``trim`` removes spaces only."""
    return btrim(text, lit(ASCII_WHITESPACE))


def has_text(text: ColumnOrName) -> Column:
    """Return true where the text contains a non-whitespace character, or null for null input."""
    return as_column(text).rlike(r"\S")


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase, trim and collapse whitespace so that manually entered values can be compared."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase alphabetic words, preserving order."""
    return regexp_extract_all(lower(text), lit(r"\p{IsAlphabetic}+"), 0)


def split_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string, keeping empty and duplicate items. Return null for null input."""
    return split(trim(text), LIST_SEPARATOR)


def join_list(items: ColumnOrName) -> Column:
    """Format an array as ``a|b|c`` for reports and other outputs that support only scalar values."""
    return array_join(items, "|")


def list_items(df: DataFrame, column: str) -> Column:
    """Split a string list column into an array of trimmed items, or return an array column unchanged."""
    return col(column) if _is_array(df, column) else split_list(column)


def untrimmed_list_items(df: DataFrame, column: str) -> Column:
    """Return list items without trimming. Much cheaper than ``list_items`` when whitespace does not matter."""
    return col(column) if _is_array(df, column) else split(column, ",")


def estimate_list_length(df: DataFrame, column: str, item_bytes: int) -> Column:
    """Return a list column's item count: exact for arrays, estimated from the typical item size for strings."""
    return (
        array_size(column)
        if _is_array(df, column)
        else octet_length(column) / item_bytes
    )


def list_chunks(df: DataFrame, column: str, chunk_size: int, item_bytes: int) -> Column:
    """Split a list column into same-typed chunks of about ``chunk_size`` items, without adding or dropping items."""
    if _is_array(df, column):
        return transform(
            sequence(lit(1), size(column), lit(chunk_size)),
            lambda start: F.slice(column, start, chunk_size),
        )
    return regexp_extract_all(
        concat(column, lit(",")),
        lit(rf"(?s)(.{{0,{chunk_size * item_bytes}}}[^,]*+),"),
        1,
    )


def _is_array(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)
