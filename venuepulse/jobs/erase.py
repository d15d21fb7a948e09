"""Erase user data from the cleaned zone and all downstream outputs.

A dataset cannot be overwritten while it is being read, so retained rows are first staged under ``erasing/`` in the
storage root. If a run fails during the overwrite, the staged copy is the only one, and the next run recovers from it.
"""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from venuepulse.functions.columns import unique_column_name
from venuepulse.jobs.aggregate import aggregate
from venuepulse.operators.skew import lookup_join
from venuepulse.runtime import filesystem
from venuepulse.runtime.scratch import materialize, release
from venuepulse.runtime.session import map_concurrently
from venuepulse.sources.lake import Lake, Zone

logger = logging.getLogger(__name__)

_WHOLE, _SUPERSEDED = "_SUCCESS", "_SUPERSEDED"


def erase(lake: Lake, users: DataFrame) -> None:
    """Delete each ``user_id``'s profiles, reviews, tips and friend list entries, and rebuild the outputs.

    All other rows and columns are preserved, including corrupt records, which have no user. Directories are
    overwritten, so neither zone retains an older copy. The raw zone is unchanged: rerun this after re-cleaning it.

    After a failure, retry with the same users. Leftover staging directories are logged and must be deleted manually.
    """
    erased_ids = materialize(users.select(col("user_id").cast("string")).distinct())
    map_concurrently(
        lake.spark,
        lambda dataset: _rewrite_dataset(lake, dataset, erased_ids),
        ["user", "review", "tip"],
    )
    release(erased_ids)
    aggregate(lake)


def _rewrite_dataset(lake: Lake, dataset: str, erased_ids: DataFrame) -> None:
    spark = lake.spark
    staging_root = f"{lake.root.rstrip('/')}/erasing"

    def is_current(path: str) -> bool:
        is_complete, is_superseded = (
            filesystem.exists(spark, f"{path}/{marker}")
            for marker in (_WHOLE, _SUPERSEDED)
        )
        return is_complete and not is_superseded

    cleaned_path = lake.path(Zone.CLEANED, dataset)
    leftover_paths = [
        f"{staging_root}/{name}"
        for name in filesystem.list_names(spark, f"{staging_root}/{dataset}-*")
    ]
    source_path = next(
        filter(is_current, [cleaned_path, *reversed(leftover_paths)]), cleaned_path
    )
    staging_path = f"{staging_root}/{dataset}-{time.time_ns()}"
    retained_df = _drop_user_rows(spark.read.parquet(source_path), erased_ids)
    if dataset == "user" and "friends" in retained_df.columns:
        _write_without_erased_friends(retained_df, erased_ids, staging_path)
    else:
        retained_df.write.parquet(staging_path)

    lake.replace(
        Zone.CLEANED,
        dataset,
        spark.read.schema(retained_df.schema).parquet(staging_path),
    )
    for path in leftover_paths:
        filesystem.touch(spark, f"{path}/{_SUPERSEDED}")
        logger.warning(
            "%s stems from a stopped run and may hold erased rows; delete it", path
        )
    filesystem.remove(spark, staging_path)


def _drop_user_rows(df: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Drop the erased users' rows. Schemas are inferred from the delivery, so ``user_id`` may be numeric or absent."""
    if "user_id" not in df.columns:
        return df
    join_key = unique_column_name(df, "owner")
    keyed_df = df.withColumn(join_key, col("user_id").cast("string"))
    return lookup_join(
        keyed_df, erased_ids.toDF(join_key), [join_key], "left_anti"
    ).drop(join_key)


def _write_without_erased_friends(
    profiles: DataFrame, erased_ids: DataFrame, path: str
) -> None:
    """Write profiles without erased friends, shuffling only their positions and filtering each list in linear time."""
    row_id = unique_column_name(profiles, "row")
    erased_pos = unique_column_name(profiles, "gone")
    friends = col("friends")
    indexed_df = materialize(profiles.withColumn(row_id, monotonically_increasing_id()))
    friend_entries = indexed_df.select(
        row_id, posexplode(friends).alias("place", "user_id")
    )
    erased_entries = lookup_join(friend_entries, erased_ids, ["user_id"], "left_semi")
    positions_df = materialize(
        erased_entries.groupBy(row_id).agg(collect_list("place").alias(erased_pos))
    )
    retained_pos = array_except(sequence(lit(0), size(friends) - 1), erased_pos)
    filtered = when(col(erased_pos).isNull(), friends).otherwise(
        transform(retained_pos, lambda i: friends[i])
    )
    lookup_join(indexed_df, positions_df, [row_id], "left").withColumn(
        "friends", filtered
    ).drop(row_id, erased_pos).write.parquet(path)
    release(indexed_df, positions_df)
