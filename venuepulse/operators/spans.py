"""Merging of overlapping or nearby time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from venuepulse.functions.dates import to_interval
from venuepulse.operators.ordered import earlier, so_far


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals (``first_time`` to ``last_time``) that are at most ``max_gap`` apart.

    All intervals of a key are processed in one task. Merged intervals can be merged again, so for large groups
    call this first with a time period added to the keys, and then without it.
    """
    window = Window.partitionBy(*keys).orderBy("first_time")
    merge_cutoff = F.max("last_time").over(earlier(window)) + to_interval(max_gap)
    return (
        intervals.withColumn("_starts_anew", col("first_time") > merge_cutoff)
        .withColumn("_span", count_if("_starts_anew").over(so_far(window)))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *aggregates
        )
        .drop("_span")
    )
