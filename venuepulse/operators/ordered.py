"""Order-dependent operators that avoid shuffling a whole table or a whole hot key into one task."""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    rand,
    row_number,
    shiftright,
    struct,
)

from venuepulse.functions.columns import ColumnOrName, as_column, count_at_most
from venuepulse.runtime.scratch import materialize
from venuepulse.runtime.session import shuffle_partitions

Aggregate = Callable[[ColumnOrName], Column]

# This many samples per task typically keeps each task's load within 10% of the mean.
_PROBES_PER_TASK = 100


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    columns: Mapping[str, tuple[Aggregate, ColumnOrName]],
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[ColumnOrName],
    frame: Callable[[WindowSpec], WindowSpec] = so_far,
) -> DataFrame:
    """Add running aggregates per key, for groups that may be too large for one window partition.

    ``columns`` maps each output column name to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate.
    ``block`` splits a group into ranges and must be non-decreasing along ``order``, e.g. the week of a timestamp.
    Each block is its own window partition, seeded with one carry-in row that aggregates all preceding blocks.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: aggregate(name).over(window)
            for name, (aggregate, _) in columns.items()
        }

    values = {name: as_column(value) for name, (_, value) in columns.items()}
    with_blocks = materialize(df.withColumns({"_block": block, **values}))
    carry_in_rows = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*(aggregate(name).alias(name) for name, (aggregate, _) in columns.items()))
        .withColumns(
            aggregate_over(earlier(Window.partitionBy(*keys).orderBy("_block")))
        )
        .withColumn("_opener", lit(True))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        asc_nulls_last("_opener"), *order
    )
    return (
        with_blocks.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(aggregate_over(frame(block_window)))
        .filter(col("_opener").isNull())
        .drop("_block", "_opener")
    )


def with_increasing_id(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a unique id that increases along ``order``, with gaps. The result is materialized to keep ids stable."""
    return materialize(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )


def sort_with_balanced_partitions(
    df: DataFrame,
    order: Sequence[str],
    load: ColumnOrName,
    total_load: int,
    min_task_load: int = 1,
) -> DataFrame:
    """Sort by the non-null integer columns in ``order``, giving each task a roughly equal sum of ``load``.

    A plain sort balances row counts, which causes skew when large rows sort together. Here the range boundaries
    come from a sample weighted by ``load``. They affect only the partitioning, not the sort order.
    """
    num_tasks = max(
        1, min(shuffle_partitions(df.sparkSession), total_load // min_task_load)
    )
    sort_key = array(*order).cast("array<long>")
    sample_count = floor(
        as_column(load) * (_PROBES_PER_TASK * num_tasks / max(total_load, 1)) + rand(0)
    )
    sampled_rows = (
        df.select(sort_key, sample_count.alias("hits")).filter("hits > 0").collect()
    )
    samples = sorted(key for key, count in sampled_rows for _ in range(count))
    split_points = [
        samples[len(samples) * task // num_tasks]
        for task in range(1, num_tasks)
        if samples
    ]
    # Pass the boundaries as one JSON string, since a list literal costs one JVM call per number.
    bounds = from_json(lit(json.dumps(split_points)), "array<array<long>>")
    return df.repartitionById(
        num_tasks, count_at_most(bounds, len(split_points), sort_key)
    ).sortWithinPartitions(*order)


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number along ``order``, without gaps or ties."""
    return number_sorted_rows(df.orderBy(*order), output_col)


def number_sorted_rows(df: DataFrame, output_col: str = "position") -> DataFrame:
    """Materialize an already sorted DataFrame and add a 1-based row number.

    Each range partition numbers its own rows, then adds the total size of the preceding partitions as an
    offset. Only these sizes are collected to the driver: one number per shuffle partition.
    """
    numbered = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    # Documented id layout: the partition id in the upper bits, and the row index within it in the lower 33 bits.
    partition_id = shiftright(output_col, 33).cast("int")
    row_in_partition = col(output_col).bitwiseAND(2**33 - 1)
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return numbered.withColumn(
        output_col, lit(list(offsets))[partition_id] + row_in_partition
    )


def with_cumulative_offset(
    df: DataFrame, order: Sequence[ColumnOrName], size_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``size_col`` over preceding rows in ``order``, using offsets like ``with_global_row_number``."""
    numbered = with_increasing_id(df, order, output_col)
    partition_id = shiftright(output_col, 33).cast("int")
    totals = dict(numbered.groupBy(partition_id).agg(F.sum(size_col)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    local_offset = F.sum(size_col).over(
        so_far(Window.partitionBy(partition_id).orderBy(output_col))
    ) - col(size_col)
    return numbered.withColumn(
        output_col, lit(list(offsets))[partition_id] + local_offset
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark also applies this form of rank filter before the shuffle, which limits the rows shuffled for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's maximum row by ``order_cols`` (nulls lowest), plus any aggregates over all the key's rows.

    The remaining columns break ties, so the result never depends on input order.
    """
    tie_breakers = [
        column for column in df.columns if column not in (*keys, *order_cols)
    ]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *tie_breakers)).alias("_winner"), *aggregates
    )
    aggregate_names = max_rows.columns[len(keys) + 1 :]
    return max_rows.select("*", "_winner.*").select(*df.columns, *aggregate_names)
