"""Salted joins that distribute hot keys across tasks without dropping rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which is
not the case when one of them is an aggregate, a window or a cached table. These joins don't depend on it.

Salts are derived from a row's values and its input partition, never from randomness or row order, so a
retried task sends every row to the same partition.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from venuepulse.functions.columns import all_not_null, estimate_row_bytes, row_hash
from venuepulse.runtime.scratch import materialize
from venuepulse.runtime.session import cached, shuffle_partitions

JoinType = Literal["inner", "left", "left_semi", "left_anti", "right"]

# A key with at most this many rows is never salted, regardless of its share of the data.
MIN_HOT_ROWS_SETTING = "spark.venuepulse.skew.minHotRows"
# Target number of a key's rows from each side in one tile of a many-to-many join.
TILE_ROWS_SETTING = "spark.venuepulse.skew.tileRows"

_DEFAULT_MIN_HOT_ROWS = 10_000
_DEFAULT_TILE_ROWS = 1_000
_MAX_BROADCAST_BYTES = 64 * 2**20
# Default and maximum sizes of Spark's frequent-items sketch.
_MIN_SKETCH_ITEMS = 10_000
_MAX_SKETCH_ITEMS = 1_000_000
_SALT = "_salt"


@dataclass(frozen=True)
class SaltedTable:
    """A table with hot keys split into salt buckets, ready to be joined to one with few rows per key."""

    rows: DataFrame
    keys: list[str]
    slices: Column | None
    row_count: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Eagerly detect hot keys in one pass without a shuffle. ``rows`` should be cheap to read twice."""
        return cls(rows, list(keys), *_estimate_key_skew(rows, keys)).with_rows(rows)

    def with_rows(self, rows: DataFrame) -> Self:
        """Apply this table's salting to another DataFrame known to have the same hot keys."""
        salted = (
            rows
            if self.slices is None
            else rows.withColumn(_SALT, _assign_salt(rows, self.slices))
        )
        return replace(self, rows=salted)

    def join(self, other: DataFrame, how: JoinType = "inner") -> DataFrame:
        """Return the same rows as ``rows.join(other, keys, how)``, replicating only the hot keys of ``other``."""
        if self.slices is None:
            return self.rows.join(other, self.keys, how)
        replicated = other.withColumn(_SALT, _explode_salts(self.slices))
        if how != "right":
            return self.rows.join(replicated, self._join_keys, how).drop(_SALT)
        # A hot key always matches in some salt bucket, so drop its replicas for empty buckets.
        flagged = self.rows.withColumn("_matched", lit(True))
        repartitioned = replicated.repartition(
            shuffle_partitions(other.sparkSession), *self._join_keys
        )
        joined = flagged.join(repartitioned, self._join_keys, "right")
        keep_unmatched = ((self.slices == 1) | ~all_not_null(*self.keys)) & (
            col(_SALT) == 0
        )
        return joined.filter(col("_matched") | keep_unmatched).drop(_SALT, "_matched")

    @contextmanager
    def pinned(self) -> Iterator[Self]:
        """Cache the rows partitioned by join key, so that repeated joins shuffle only the other side."""
        num_tasks = _get_task_count(
            self.rows, self.row_count / _get_min_hot_rows(self.rows)
        )
        partitioned = self.rows.repartition(num_tasks, *self._join_keys)
        with cached(partitioned.sortWithinPartitions(*self._join_keys)) as cached_df:
            yield replace(self, rows=cached_df.hint("merge"))

    @property
    def _join_keys(self) -> list[str]:
        return self.keys if self.slices is None else [*self.keys, _SALT]


def salted_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Compute ``many.join(few, keys, how)`` with salting. Keys may be skewed in ``many`` but not in ``few``."""
    return SaltedTable.of(many, keys).join(few, how)


def lookup_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Use a broadcast join if ``few`` is small enough, otherwise ``salted_join``. ``few`` is read twice."""
    if fits_broadcast(few):
        return many.join(broadcast(few), list(keys), how)
    return salted_join(many, few, keys, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Eagerly estimate a DataFrame's size from its values and return whether it is small enough to broadcast."""
    return (
        rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0
    ) <= _MAX_BROADCAST_BYTES


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, dropping rows with null keys.

    Uses a join because a window would shuffle each entire group into one task.
    """
    materialized = materialize(rows)
    return salted_join(materialized, materialized.groupBy(*keys).agg(*aggregates), keys)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Both inputs should be cheap to re-read.

    A large key's rows are split into salt buckets on each side, and each pair of left and right buckets
    is joined as a separate tile. This bounds the work per tile regardless of the key's row count.
    """
    tile_rows = int(
        left.sparkSession.conf.get(TILE_ROWS_SETTING, str(_DEFAULT_TILE_ROWS))
    )
    split_counts = materialize(
        _count_splits_for_large_keys(left, right, keys, tile_rows)
    )
    num_tasks = _get_task_count(
        left, left.select().union(right.select()).count() / tile_rows
    )
    if split_counts.isEmpty():
        return left.repartition(num_tasks, *keys).join(
            right.repartition(num_tasks, *keys), list(keys)
        )
    tile_keys = [*keys, "_left", "_right"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            lookup_join(df, split_counts, keys, "left")
            .withColumn(
                salt_col, _assign_salt(df, greatest(f"{salt_col}_strips", lit(1)))
            )
            .withColumn(
                other_salt_col,
                _explode_salts(greatest(f"{other_salt_col}_strips", lit(1))),
            )
            .drop("_left_strips", "_right_strips")
            .repartition(num_tasks, *tile_keys)
        )

    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), tile_keys
    )
    return joined.drop("_left", "_right")


def _count_splits_for_large_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    is_left = col("is_left")
    return (
        left.select(*keys, lit(True).alias("is_left"))
        .unionByName(right.select(*keys, lit(False).alias("is_left")))
        .groupBy(*keys)
        .agg(
            ceil(count_if(is_left) / tile_rows).alias("_left_strips"),
            ceil(count_if(~is_left) / tile_rows).alias("_right_strips"),
        )
        .filter(greatest("_left_strips", "_right_strips") > 1)
    )


def _estimate_key_skew(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[Column | None, int]:
    """Return an expression for each key's number of salt buckets (None if no key is hot) and the total row count."""
    # Buckets are much smaller than a partition, since several may hash to the same one. At most total_buckets
    # keys can exceed the bucket size, so request that many from the sketch.
    total_buckets = min(
        8 * shuffle_partitions(rows.sparkSession), _MAX_SKETCH_ITEMS // 4
    )
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    sketch_items = lit(max(_MIN_SKETCH_ITEMS, 4 * total_buckets))
    top_k = call_function("approx_top_k", key_hash, lit(total_buckets), sketch_items)
    row_count, frequent_hashes = rows.agg(F.count("*"), top_k).first()

    # Rounding up to powers of two limits each row to a few set lookups, however many keys are hot.
    rows_per_bucket = max(_get_min_hot_rows(rows), row_count / total_buckets)
    hashes_by_num_salts = defaultdict(list)
    for hash_value, count in frequent_hashes:
        if count > rows_per_bucket:
            hashes_by_num_salts[
                2 ** math.ceil(math.log2(count / rows_per_bucket))
            ].append(hash_value)
    cases = [
        when(key_hash.isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_num_salts.items()
    ]
    return (
        coalesce(*cases, lit(1)).cast("long") if hashes_by_num_salts else None
    ), row_count


def _assign_salt(rows: DataFrame, num_salts: Column) -> Column:
    """Return a deterministic salt for each row. Hashing in the partition id spreads even exact duplicates."""
    return pmod(xxhash64(row_hash(rows), spark_partition_id()), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    """Replicate each row once per salt value."""
    return explode(sequence(lit(0), num_salts - 1))


def _get_task_count(rows: DataFrame, requested_tasks: float) -> int:
    """Round ``requested_tasks`` up and clamp it between 1 and the session's shuffle partition count.

    An explicit count stops Spark from coalescing small partitions that fan out widely in a join.
    """
    return max(
        1, min(math.ceil(requested_tasks), shuffle_partitions(rows.sparkSession))
    )


def _get_min_hot_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))
    )
