"""Shard rows along a Hilbert curve over several metadata columns. No Python runs on the executors.

A contiguous range of the curve has a compact bounding box, so readers filtering on any of the columns can skip most
files using min/max statistics. A lexicographic sort would only enable data skipping on its first column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    when,
)

from venuepulse.functions.columns import (
    ColumnOrName,
    as_column,
    count_at_most,
    estimate_row_bytes,
    row_hash,
)
from venuepulse.llm.documents import pack_row, unpack_rows
from venuepulse.llm.hilbert import hilbert_index
from venuepulse.operators.combine import sum_columns
from venuepulse.operators.ordered import (
    number_sorted_rows,
    sort_with_balanced_partitions,
    with_cumulative_offset,
)
from venuepulse.runtime.scratch import materialize
from venuepulse.runtime.session import map_concurrently

# Each task writes its own files, so smaller tasks would only produce more small files.
_MIN_TASK_BYTES = 2**20


def assign_shards(
    df: DataFrame, dimensions: Sequence[ColumnOrName], num_shards: int, *, bits: int = 8
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and ``slot`` within it. Shards and slots are contiguous from 0.

    Each dimension is split at exact quantiles into up to ``2**bits`` buckets of roughly equal row count. Rows are
    sorted along the Hilbert curve through this grid and split into shards whose row counts differ by at most one.

    Nulls sort first. Ties within a grid cell are broken by row hash, so a skewed cell is spread across tasks and
    shards, and the result is independent of input order. Duplicate rows each get their own slot. With fewer rows than
    shards, the trailing shards are empty. Empty input returns no rows. The three output columns overwrite columns of
    the same name; all other columns, including long texts, pass through unchanged.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    dim_cols = {
        f"dimension_{axis}": as_column(dimension)
        for axis, dimension in enumerate(dimensions)
    }
    aliased_dims = [column.alias(name) for name, column in dim_cols.items()]
    curve_index = hilbert_index([col(name) for name in dim_cols], bits)
    counts = materialize(
        df.groupBy(*aliased_dims).agg(
            count("*").alias("count"), F.sum(estimate_row_bytes(df)).alias("bytes")
        )
    )
    total_rows, total_bytes = counts.agg(*sum_columns("count", "bytes")).first()
    buckets = map_concurrently(
        df.sparkSession,
        lambda name: _quantize_dimension(counts, name, total_rows, bits),
        dim_cols,
    )

    # The partition id is only used to spread large groups of duplicate rows across tasks.
    tiebreakers = [
        row_hash(df).alias("content"),
        spark_partition_id().alias("partition"),
    ]
    indexed_df = (
        df.select(
            pack_row(df),
            *aliased_dims,
            *tiebreakers,
            estimate_row_bytes(df).alias("bytes"),
        )
        .withColumns(dict(zip(dim_cols, buckets, strict=True)))
        .select(
            "row", curve_index.alias("curve_index"), "content", "partition", "bytes"
        )
    )
    # Balance partitions by bytes: when length is a dimension, the longest texts cluster together on the curve.
    sorted_df = sort_with_balanced_partitions(
        indexed_df,
        ["curve_index", "content", "partition"],
        "bytes",
        total_bytes,
        _MIN_TASK_BYTES,
    )
    numbered_df = number_sorted_rows(sorted_df)
    return unpack_rows(
        numbered_df.withColumns(
            _assign_shard_and_slot(col("position") - 1, total_rows, num_shards)
        ),
        "shard",
        "slot",
        "curve_index",
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard`` in curve order."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _quantize_dimension(
    counts: DataFrame, name: str, total_rows: int, bits: int
) -> Column:
    """Map a dimension's values to ``2**bits`` quantile buckets, using the midpoint of each value's rank range.

    Only each bucket's lower bound is collected to the driver. Rows are assigned by binary search over these bounds.
    """
    value = col(name)
    ranked = with_cumulative_offset(
        counts.groupBy(name).agg(F.sum("count").alias("count")),
        [name],
        "count",
        "below",
    )
    bucket = floor((col("below") + col("count") / 2) / max(total_rows, 1) * 2**bits)
    buckets = sorted(
        ranked.filter(value.isNotNull()).groupBy(bucket).agg(F.min(value)).collect()
    )
    if not buckets:
        return lit(0)
    lower_bounds = lit([bound for _, bound in buckets]).cast(
        f"array<{counts.schema[name].dataType.simpleString()}>"
    )
    return lit([0, *(bucket_id for bucket_id, _ in buckets)])[
        count_at_most(lower_bounds, len(buckets), value)
    ]


def _assign_shard_and_slot(
    position: Column, total_rows: int, num_shards: int
) -> dict[str, Column]:
    """Map a zero-based row position to a shard and slot. Remainder rows go to the first shards, one each."""
    base_size, remainder = divmod(total_rows, num_shards)
    in_larger_shard = position < remainder * (base_size + 1)
    adjusted_position = when(in_larger_shard, position).otherwise(position - remainder)
    shard_size = when(in_larger_shard, base_size + 1).otherwise(max(base_size, 1))
    return {
        "shard": call_function("div", adjusted_position, shard_size).cast("int"),
        "slot": adjusted_position % shard_size,
    }
