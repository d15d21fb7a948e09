"""Ingest a delivery's files unchanged into the raw zone. Tasks stream the files through PyArrow filesystems."""

import hashlib
import shutil
import uuid
from collections.abc import Iterable, Iterator
from posixpath import dirname

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession

from venuepulse.runtime import filesystem
from venuepulse.runtime.session import shuffle_partitions
from venuepulse.sources.delivery import contents_of
from venuepulse.sources.lake import Lake, Zone


def land_tree(lake: Lake, delivery_path: str) -> bool:
    """Copy all files to the raw zone, preserving paths and bytes. Return True if copied, or False if the zone exists.

    Files are staged in a directory that is renamed on success. A failed copy is removed and does not block a retry.
    """
    spark = lake.spark
    raw_path = lake.zone_path(Zone.RAW)
    if filesystem.exists(spark, raw_path):
        return False
    staging_path = f"{raw_path}-landing-{uuid.uuid4().hex}"
    uris = [
        filesystem.to_arrow_uri(spark, directory)
        for directory in (delivery_path, staging_path)
    ]

    def copy_files(files: Iterable[Row]) -> None:
        (source_fs, source_root), (target_fs, target_root) = map(
            FileSystem.from_uri, uris
        )
        for (path,) in files:
            target_fs.create_dir(dirname(f"{target_root}/{path}"))
            with (
                source_fs.open_input_stream(
                    f"{source_root}/{path}", compression=None
                ) as input_stream,
                target_fs.open_output_stream(
                    f"{target_root}/{path}", compression=None
                ) as output_stream,
            ):
                shutil.copyfileobj(input_stream, output_stream)

    paths = zip(filesystem.list_files(spark, delivery_path, with_empty=True))
    try:
        _distribute_files(spark, paths, "path string").foreachPartition(copy_files)
    except BaseException:
        filesystem.remove(spark, staging_path)
        raise
    filesystem.touch(spark, f"{staging_path}/_SUCCESS")
    filesystem.rename(spark, staging_path, raw_path)
    return True


def build_file_manifest(lake: Lake) -> DataFrame:
    """List raw zone files with their size, SHA-256 and dataset (null if none), excluding markers and empty files."""
    spark = lake.spark
    raw_path = lake.zone_path(Zone.RAW)
    contents = contents_of(spark, raw_path)
    uri = filesystem.to_arrow_uri(spark, raw_path)
    dataset_paths = contents.datasets | {None: contents.documents + contents.unplaced}
    files = (
        (path.removeprefix(f"{raw_path}/"), dataset)
        for dataset, paths in dataset_paths.items()
        for path in paths
    )

    def compute_file_metadata(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            sizes, digests = [], []
            for path in batch["path"].to_pylist():
                with fs.open_input_file(f"{root}/{path}") as stream:
                    sizes.append(stream.size())
                    digests.append(hashlib.file_digest(stream, "sha256").hexdigest())
            columns = {
                "path": batch["path"],
                "byte_count": sizes,
                "sha256": digests,
                "dataset": batch["dataset"],
            }
            yield pa.record_batch(columns)

    files_df = _distribute_files(spark, files, "path string, dataset string")
    return files_df.mapInArrow(
        compute_file_metadata,
        "path string, byte_count long, sha256 string, dataset string",
    )


def _distribute_files(
    spark: SparkSession, files: Iterable[tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(list(files), schema).repartition(
        shuffle_partitions(spark), "path"
    )
