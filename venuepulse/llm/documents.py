"""Column expressions for a document's text, size and key, shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from venuepulse.functions.columns import column_named

# Word delimiters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the end-of-document marker."""
    return octet_length(text_or_empty()).cast("long") + 1


def document_key() -> Column:
    """Build a null-safe join key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("text_hash")
    )


def pack_row(documents: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct, so that intermediate columns cannot collide with the caller's."""
    return struct(*map(column_named, documents.columns)).alias("row")


def unpack_rows(df: DataFrame, *added_columns: str) -> DataFrame:
    """Select the columns packed by ``pack_row``, followed by ``added_columns``, which replace any of the same name."""
    original_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_columns), *added_columns
    )
