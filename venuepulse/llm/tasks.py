"""Helpers for running Python in Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from venuepulse.runtime import filesystem
from venuepulse.runtime.scratch import new_scratch_folder

_SLICE_BYTES = 2 * 2**20

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    if spark.sparkContext.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    zip_path = f"{new_scratch_folder(spark, 'library')}.zip"
    filesystem.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))
    _shipped_app_ids.add(spark.sparkContext.applicationId)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about 2 MB of ``text`` each. An individual text is never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def batches_to_matrices(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate batches of integer columns into matrices of about ``target_rows`` rows."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(
            np.column_stack(
                [column.to_numpy().astype(np.int64) for column in batch.columns]
            )
        )
        if sum(map(len, buffer)) >= target_rows:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
