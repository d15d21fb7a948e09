"""Upserts on plain Parquet, for jobs that update a table incrementally."""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, pmod, xxhash64

from venuepulse.operators.ordered import get_max_row_per_key
from venuepulse.runtime import filesystem
from venuepulse.runtime.session import cached, shuffle_partitions
from venuepulse.sources.schemas import as_struct, create_empty_table

# For each bucket, the numbers of the parts that hold its current rows, oldest first.
Layout = list[list[int]]

# The hash function that Spark uses for shuffle partitioning.
SHUFFLE_HASH = "murmur3"
_DEFAULT_HASH = "xxhash64"
_HASH_FUNCTIONS = {SHUFFLE_HASH: F.hash, _DEFAULT_HASH: xxhash64}


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. A batch processes only the buckets it affects.

    Rows are bucketed by a hash of ``lookup``, the key columns used for lookups (all of them by default).
    An upsert writes its rows to ``rows/part=<n>/bucket=<b>``, and reads take each key from the latest part that
    contains it. A bucket with more than ``max_parts`` parts is compacted into one; other buckets are not rewritten.

    An upsert commits by writing a manifest to ``versions`` that lists each bucket's parts, so a failed one is never
    visible. Batch labels that are already committed are skipped, which makes retries idempotent. The first upsert
    fixes the number of ``buckets`` (by default the session's shuffle partitions) and the ``bucket_hash``.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    lookup: Sequence[str] = ()
    buckets: int | None = None
    max_parts: int = 16
    bucket_hash: str = _DEFAULT_HASH

    def has(self, batch_label: str) -> bool:
        """Return whether the batch has been committed."""
        return self._version_of(batch_label) is not None

    def read(
        self, *, matching: DataFrame | None = None, as_of: str | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one committed by the batch ``as_of``.

        If ``matching`` is given, semi-join with it on the lookup columns and scan only the relevant buckets.
        """
        version = self._latest_version() if as_of is None else self._version_of(as_of)
        if version is None:
            raise LookupError(f"No delivery {as_of!r} in {self.path}")
        layout = self._layout(version)
        if matching is None or not version:
            return self._newest(layout, range(len(layout)))
        lookup_df = matching.select(*(self.lookup or self.keys))
        matched_buckets = [
            bucket
            for (bucket,) in lookup_df.select(self._bucket(len(layout)))
            .distinct()
            .collect()
        ]
        return self._newest(layout, matched_buckets, lookup_df)

    def upsert(self, df: DataFrame, batch_label: str) -> None:
        """Insert or replace rows. The input must have one row per key."""
        if not self.has(batch_label):
            self._add_part(df, batch_label)

    def merge(
        self,
        batch_df: DataFrame,
        batch_label: str,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``merge_func(existing_df, batch_df)``, where ``existing_df`` holds the rows that match the batch."""
        if not self.has(batch_label):
            with cached(batch_df) if self._latest_version() else nullcontext():
                self._add_part(
                    merge_func(self.read(matching=batch_df), batch_df), batch_label
                )

    def _add_part(self, df: DataFrame, batch_label: str) -> None:
        version = self._latest_version() + 1
        layout = self._layout(version - 1)
        delta_part = 2 * version
        compacted_part = 2 * version + 1
        for bucket in self._write(
            df.to(as_struct(self.schema)), delta_part, len(layout)
        ):
            layout[bucket].append(delta_part)
        if buckets_to_compact := [
            bucket for bucket, parts in enumerate(layout) if len(parts) > self.max_parts
        ]:
            for bucket in self._write(
                self._newest(layout, buckets_to_compact), compacted_part, len(layout)
            ):
                layout[bucket] = [compacted_part]
        filesystem.touch(self.spark, f"{self.path}/labels/{batch_label}/{version}")
        manifest = {"label": batch_label, "parts": layout, "hash": self._hash_in_use()}
        filesystem.write_text_atomically(
            self.spark, self._version_file(version), json.dumps(manifest)
        )

    def _write(self, df: DataFrame, part: int, num_buckets: int) -> list[int]:
        """Write a part, overwriting any failed attempt, and return its non-empty buckets."""
        folder = f"{self.path}/rows/part={part}"
        bucketed_df = df.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        writer = bucketed_df.sortWithinPartitions("bucket", *self.keys).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(folder, "overwrite", "bucket")
        return [
            int(name.partition("=")[2])
            for name in filesystem.list_names(self.spark, f"{folder}/bucket=*")
        ]

    def _newest(
        self,
        layout: Layout,
        buckets: Collection[int],
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key. The large base parts are not shuffled if the deltas can be broadcast."""

        def scan_parts(part_slice: slice) -> DataFrame | None:
            partitions = [
                (part, bucket)
                for bucket in buckets
                for part in layout[bucket][part_slice]
            ]
            if not partitions:
                return None
            reader = self.spark.read.schema(self.schema).option(
                "basePath", f"{self.path}/rows"
            )
            df = reader.parquet(
                *{f"{self.path}/rows/part={part}" for part, _ in partitions}
            )
            df = df.filter(
                concat_ws("/", "part", "bucket").isin(
                    [f"{part}/{bucket}" for part, bucket in partitions]
                )
            )
            return (
                df
                if lookup_df is None
                else df.join(lookup_df, lookup_df.columns, "left_semi")
            )

        snapshot_df = scan_parts(slice(1))
        delta_df = scan_parts(slice(1, None))
        if snapshot_df is None:
            return create_empty_table(self.spark, self.schema)
        if delta_df is not None:
            changed_keys_df = delta_df.select(
                *(col(key).alias(f"_changed_{key}") for key in self.keys)
            )
            join_condition = [
                col(key).eqNullSafe(col(f"_changed_{key}")) for key in self.keys
            ]
            if any(len(layout[bucket]) > 2 for bucket in buckets):
                delta_df = get_max_row_per_key(delta_df, self.keys, ["part"])
            snapshot_df = snapshot_df.join(
                changed_keys_df, join_condition, "left_anti"
            ).unionByName(delta_df)
        return snapshot_df.select(as_struct(self.schema).names)

    def _bucket(self, num_buckets: int) -> Column:
        schema = as_struct(self.schema)
        columns = (
            col(key).cast(schema[key].dataType) for key in self.lookup or self.keys
        )
        return pmod(_HASH_FUNCTIONS[self._hash_in_use()](*columns), num_buckets)

    def _hash_in_use(self) -> str:
        if filesystem.exists(self.spark, self._version_file(1)):
            return self._description(1).get("hash", _DEFAULT_HASH)
        return self.bucket_hash

    def _latest_version(self) -> int:
        """Return the latest version, or 0 if none. Versions are contiguous from 1, which allows exponential search."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._version_file(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _version_of(self, batch_label: str) -> int | None:
        if not re.fullmatch(r"\w[\w.-]*", batch_label):
            raise ValueError(
                f"A delivery label may hold letters, digits, '_', and later '.' and '-', not {batch_label!r}"
            )
        attempts = map(
            int,
            filesystem.list_names(self.spark, f"{self.path}/labels/{batch_label}/*"),
        )
        committed = (
            version
            for version in attempts
            if filesystem.exists(self.spark, self._version_file(version))
        )
        return next(
            (
                version
                for version in committed
                if self._description(version)["label"] == batch_label
            ),
            None,
        )

    def _layout(self, version: int) -> Layout:
        if version:
            return self._description(version)["parts"]
        return [[] for _ in range(self.buckets or shuffle_partitions(self.spark))]

    def _description(self, version: int) -> dict:
        return json.loads(filesystem.read_text(self.spark, self._version_file(version)))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"
