"""Column expressions for validating and inspecting JSON strings without a schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    json_array_length,
    lit,
    regexp_replace,
    try_parse_json,
    when,
)

# Session config that makes variant parsing keep a duplicate key's last value, as Spark's other parsers do.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Matches the contents of a JSON string, excluding the enclosing quotes.
_STRING_PATTERN = r'(?:[^"\\\x00-\x1F]++|\\.)*+'


def is_json_object(text: Column) -> Column:
    """Return true where the text is exactly one valid JSON object, regardless of length or duplicate keys."""

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    return (
        # Reject single-quoted strings and control characters in strings, which the parser below accepts.
        text.rlike(rf"""^\s*\{{(?:[^"']++|"{_STRING_PATTERN}")*+\z""")
        # Spark's parsers stop after the first value. Wrapping the text in an array exposes trailing content.
        & wrapped_array_length(",0]").eqNullSafe(2)
        # Reject text that closes the array early, which yields the same length for any suffix.
        & (~text.contains("]") | wrapped_array_length("]").eqNullSafe(1))
    )


def parse_object_structure(text: Column) -> Column:
    """Parse a JSON object into a variant, keeping keys and types but emptying strings. Return null for non-objects."""
    blanked_json = regexp_replace(
        text, rf'("{_STRING_PATTERN}"\s*:)|("){_STRING_PATTERN}(")', "$1$2$3"
    )
    return when(is_json_object(text), try_parse_json(blanked_json))


def fill_empty_objects(text: Column, key: str) -> Column:
    """Add a placeholder field named ``key`` to each empty object in valid JSON. The key must not need escaping."""
    empty_pattern = r"\{\s*\}"
    filled_json = regexp_replace(
        text,
        rf'\G((?:[^"{{]++|"{_STRING_PATTERN}"|(?!{empty_pattern})\{{)*+){empty_pattern}',
        f'$1{{"{key}":0}}',
    )
    return when(text.rlike(empty_pattern), filled_json).otherwise(text)
