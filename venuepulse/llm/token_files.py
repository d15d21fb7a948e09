"""Compressed token ID files with random access to individual documents.

A folder contains ``frames/*.zst`` and a Parquet ``manifest``. Each file uses the Zstandard seekable format, with one
frame per document holding its token IDs as little-endian unsigned integers. The file's metadata records the bytes per
token ID and the document IDs. The manifest lists the files in order and is written last. Files missing from it, such
as orphans left by a lost executor, are not part of the dataset.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from venuepulse.llm.documents import document_key, text_or_empty
from venuepulse.llm.seekable_zstd import FrameReader, FrameWriter
from venuepulse.llm.tasks import ship_library, rebatch_by_text_size
from venuepulse.llm.tokenizer import (
    WordCache,
    load_tokenizer,
    broadcast_tokenizer,
    supports_per_word_encoding,
)
from venuepulse.operators.ordered import with_cumulative_offset
from venuepulse.runtime import filesystem
from venuepulse.runtime.scratch import materialize
from venuepulse.runtime.session import shuffle_partitions

_FILE_STAT_COLUMNS = ("first_id", "last_id", "documents", "tokens")
_FILE_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(_FILE_STAT_COLUMNS, pa.int64())
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)
_READ_BATCH_BYTES = 4 * 2**20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    documents_per_file: int = 100_000,
    level: int = 3,
) -> None:
    """Tokenize each full text without special tokens, append ``end_id``, and write in ascending ``doc_id`` order.

    ``folder`` must not exist yet, and must be accessible to both Spark and PyArrow from every executor.

    Null or empty text is encoded as ``end_id`` alone. All rows are written, including duplicates. Different texts with
    the same ID are ordered by hash, and null IDs sort last. Other columns are ignored. Empty input produces an empty
    manifest.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 2**32 or documents_per_file < 1:
        raise ValueError(
            "The end id must fit 32 bits, and a file must take at least one document"
        )
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    ship_library(spark)
    encode = partial(_encode, broadcast_tokenizer(spark, tokenizer_file), end_id)
    write_partition = partial(
        _write_files,
        filesystem.to_arrow_uri(spark, folder),
        encode,
        documents_per_file,
        level,
    )
    # The partition ID is only in the sort key to spread large groups of duplicate rows across tasks.
    sort_keys = ["no_id", "doc_id", "text_hash", "partition"]
    sorted_documents = (
        documents.select(
            document_key().alias("key"), "text", spark_partition_id().alias("partition")
        )
        .select("key.*", "text", "partition")
        .orderBy(sort_keys)
        .select(
            col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
    )
    file_stats = materialize(
        sorted_documents.mapInArrow(write_partition, from_arrow_schema(_FILE_SCHEMA))
    )
    with_cumulative_offset(file_stats, ["file"], "tokens", "start").write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, and token ``ids`` as little-endian uint32.

    If ``doc_ids`` is given, files are pruned by ID range and only the matching frames are read. A checksum mismatch in
    a frame fails the job.
    """
    ship_library(spark)
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        shuffle_partitions(spark), "file"
    )
    read_partition = partial(
        _read_files, filesystem.to_arrow_uri(spark, folder), requested_ids
    )
    return manifest.mapInArrow(read_partition, from_arrow_schema(_DOCUMENT_SCHEMA))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> tuple[Callable[[pa.Array], pa.ListArray], int]:
    """Return a function that encodes texts as token IDs, and the maximum token ID. Cached across a worker's tasks."""
    tokenizer = load_tokenizer(definition)

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_full_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            encode([text.decode(errors="replace") for text in texts.to_pylist()]),
            pa.list_(pa.int32()),
        )

    config = json.loads(definition)
    max_token_id = max(tokenizer.get_vocab().values())
    return (
        WordCache(config, encode).lists
        if supports_per_word_encoding(config)
        else encode_full_texts
    ), max_token_id


def _encode(
    definition: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    encode, max_token_id = _get_encoder(definition.value)
    dtype = "<u2" if max(max_token_id, end_id) < 2**16 else "<u4"
    for batch in rebatch_by_text_size(batches):
        encoded = encode(batch["text"])
        ends = encoded.offsets.to_numpy()[1:]
        token_ids = np.insert(encoded.values.to_numpy().astype(dtype), ends, end_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(token_ids, ends + np.arange(1, len(ends) + 1)),
            strict=False,
        )


def _write_files(
    folder: str,
    encode: Callable,
    documents_per_file: int,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition and yield per-file stats. File names sort in document order and are unique per task attempt."""
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(f"{root}/frames")
    documents = encode(batches)
    for file_index, first_document in enumerate(documents):
        file_name = f"frames/{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.zst"
        doc_ids, token_count = [], 0
        with fs.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=2**20
        ) as stream:
            writer = FrameWriter(stream, level)
            for doc_id, token_ids in chain(
                [first_document], islice(documents, documents_per_file - 1)
            ):
                writer.write(token_ids.tobytes())
                doc_ids.append(doc_id)
                token_count += len(token_ids)
            writer.finish(
                json.dumps(
                    {"id_bytes": token_ids.itemsize, "doc_ids": doc_ids}
                ).encode()
            )
        last_id = max(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        yield pa.record_batch(
            [[file_name], [doc_ids[0]], [last_id], [len(doc_ids)], [token_count]],
            schema=_FILE_SCHEMA,
        )


def _read_files(
    folder: str, wanted: np.ndarray | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_file(folder, entry, wanted):
            rows.append(row)
            buffered_bytes += len(row["ids"])
            if buffered_bytes >= _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)


def _read_file(folder: str, entry: dict, wanted: np.ndarray | None) -> Iterator[dict]:
    if wanted is not None:
        if entry["last_id"] is None:
            return
        wanted = set(
            wanted[
                wanted.searchsorted(entry["first_id"]) : wanted.searchsorted(
                    entry["last_id"], "right"
                )
            ]
        )
        if not wanted:
            return
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_file(f"{root}/{entry['file']}") as stream:
        reader = FrameReader(stream)
        metadata = json.loads(reader.note())
        token_offsets = (
            entry["start"]
            + (np.cumsum(reader.sizes) - reader.sizes) // metadata["id_bytes"]
        )
        for frame_index, doc_id in enumerate(metadata["doc_ids"]):
            if wanted is None or doc_id in wanted:
                token_ids = np.frombuffer(
                    reader.read(frame_index), f"<u{metadata['id_bytes']}"
                )
                yield {
                    "doc_id": doc_id,
                    "start": token_offsets[frame_index],
                    "ids": token_ids.astype("<u4").tobytes(),
                }
