"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, lpad

from venuepulse.llm.components import connected_components
from venuepulse.llm.documents import document_key, pack_row, text_or_empty, unpack_rows
from venuepulse.llm.hamming_trie import hamming_pairs
from venuepulse.llm.tasks import ship_library, rebatch_by_text_size
from venuepulse.operators.ordered import get_top_n_per_group
from venuepulse.operators.skew import lookup_join, salted_join
from venuepulse.runtime.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 16-digit hex ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Groups are the connected components of the graph linking fingerprints within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before the search, so many exact duplicates cost no more than one text.

    Null texts and texts with no words have fingerprint zero, so they share a group. Duplicate rows are preserved, and
    sharing an id does not link rows. ``component_id`` is null only if every id in the group is null. Other columns are
    ignored. Empty input returns no rows.
    """
    grouped = _with_group_representative(documents, shingle_words, max_distance)
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return grouped.select(
        "document.doc_id", fingerprint, col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row with the minimum id per near-duplicate group, even if that row is duplicated."""
    grouped = _with_group_representative(documents, shingle_words, max_distance)
    is_first = (col("document") == col("first")).alias("is_first")
    duplicate_keys = materialize(
        grouped.groupBy("document", is_first)
        .count()
        .filter("NOT is_first OR count > 1")
    )
    keyed_df = documents.select(pack_row(documents), document_key().alias("document"))
    unique_df = lookup_join(
        keyed_df, duplicate_keys.select("document"), ["document"], "left_anti"
    )
    # A tiebreak on the other columns is only needed when a group's representative has multiple rows.
    tied_df = lookup_join(
        keyed_df,
        duplicate_keys.filter("is_first").select("document"),
        ["document"],
        "left_semi",
    )
    tiebreaker = col("row").withField("text", lit("")).cast("string")
    return unpack_rows(unique_df).union(
        unpack_rows(get_top_n_per_group(tied_df, ["document"], [tiebreaker], 1))
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are space-joined word n-grams, lowercased in ASCII only. Text with fewer words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )


def _with_group_representative(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, with its group representative's key as ``first``."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    ship_library(documents.sparkSession)
    texts = documents.select(
        document_key().alias("document"), text_or_empty().cast("binary").alias("text")
    )
    schema = texts.select("document", lit(0).cast("long").alias("fingerprint")).schema
    fingerprints = materialize(
        texts.mapInArrow(partial(_compute_fingerprints, shingle_words), schema)
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )

    components = connected_components(
        hamming_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize(components.join(distinct_df, "fingerprint"))
    component_min_keys = materialize(
        members.groupBy("leader").agg(F.min("first").alias("first"))
    )
    remapped_df = lookup_join(
        members.drop("first"), component_min_keys, ["leader"]
    ).select("fingerprint", "first")
    representatives = materialize(
        distinct_df.join(components, "fingerprint", "left_anti").unionByName(
            remapped_df
        )
    )
    return salted_join(fingerprints, representatives, ["fingerprint"])


def _compute_fingerprints(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        fingerprints = pa.array(
            [simhash(text, shingle_words) for text in batch["text"].to_pylist()],
            pa.int64(),
        )
        yield pa.record_batch(
            {"document": batch["document"], "fingerprint": fingerprints}
        )
