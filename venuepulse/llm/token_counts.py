"""Exact token counts for every prefix of a text, so that token budgets can be applied without re-tokenizing."""

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    element_at,
    greatest,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from venuepulse.functions.columns import column_named
from venuepulse.llm.documents import pack_row, text_or_empty, unpack_rows
from venuepulse.llm.prefix_bpe import PrefixCounter, validate_tokenizer_config
from venuepulse.llm.tasks import ship_library, rebatch_by_text_size
from venuepulse.llm.tokenizer import WordCache, broadcast_tokenizer

PREFIX_TOKENS_COLUMN = "prefix_tokens"


def count_prefix_tokens(
    documents: DataFrame, tokenizer_file: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, ``n_tokens`` and the ``prefix_tokens`` array for each row, without a shuffle.

    Element k is the token count of the first k characters of the text, with no special tokens added. Counts can
    decrease as a word is completed, so they cannot be derived from the encoding of the full text. Query the array with
    ``tokens_in_prefix``, ``max_prefix_length`` and ``truncate_to_budget``, either directly or after storing it.

    Null text is treated as empty and yields [0]. Texts are not truncated, and duplicate rows are preserved. The two
    output columns overwrite ``carry`` columns of the same name. Empty input returns no rows.
    """
    spark = documents.sparkSession
    ship_library(spark)
    definition = broadcast_tokenizer(spark, tokenizer_file)
    validate_tokenizer_config(json.loads(definition.value))
    packed_row = pack_row(documents.select(*map(column_named, carry)))
    texts = documents.select(packed_row, text_or_empty().cast("binary").alias("text"))
    schema = texts.select(
        "row", lit(None).cast("array<int>").alias(PREFIX_TOKENS_COLUMN)
    ).schema
    prefix_counts = texts.mapInArrow(
        partial(_compute_prefix_counts, definition), schema
    )
    return unpack_rows(
        prefix_counts.withColumn(
            "n_tokens", element_at(PREFIX_TOKENS_COLUMN, -1).cast("long")
        ),
        "n_tokens",
        PREFIX_TOKENS_COLUMN,
    )


def tokens_in_prefix(prefix_length: Column | int) -> Column:
    """Return the token count of the first ``prefix_length`` characters of the text."""
    return col(PREFIX_TOKENS_COLUMN)[
        greatest(
            least(lit(prefix_length), size(PREFIX_TOKENS_COLUMN) - 1), lit(0)
        ).cast("int")
    ]


def max_prefix_length(budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens, or null for a negative budget."""
    max_length = array_max(
        transform(
            PREFIX_TOKENS_COLUMN,
            lambda token_count, length: when(token_count <= budget, length),
        )
    )
    return when(
        element_at(PREFIX_TOKENS_COLUMN, -1) <= budget, size(PREFIX_TOKENS_COLUMN) - 1
    ).otherwise(max_length)


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` within ``budget`` tokens. Requires ``text`` among the ``carry`` columns."""
    return left("text", max_prefix_length(budget))


@lru_cache(maxsize=1)
def _get_token_delta_cache(definition: str) -> WordCache:
    """Return a cache of each word's per-character token count deltas, reused across tasks."""
    return WordCache(
        json.loads(definition), partial(map, PrefixCounter(definition).steps)
    )


def _compute_prefix_counts(
    definition: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        deltas = _get_token_delta_cache(definition.value).lists(batch["text"])
        starts = deltas.offsets.to_numpy()[:-1]
        values = deltas.values.to_numpy().copy()
        # Each text's first delta cancels the previous text's total, so one cumulative sum covers the whole batch.
        values[starts[1:]] = -np.add.reduceat(values, starts)[:-1]
        prefix_counts = pa.ListArray.from_arrays(
            deltas.offsets, np.cumsum(values, dtype=np.int32)
        )
        yield pa.record_batch(
            {"row": batch["row"], PREFIX_TOKENS_COLUMN: prefix_counts}
        )
