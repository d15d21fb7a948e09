"""Tests comparing the generic operators with their naive, skew-prone equivalents."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    floor,
    lit,
    repeat,
    spark_partition_id,
    split,
    struct,
    when,
)

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from venuepulse.operators.combine import union_by_name, sum_columns
from venuepulse.operators.iteration import iterate
from venuepulse.operators.ordered import (
    earlier,
    get_max_row_per_key,
    so_far,
    sort_with_balanced_partitions,
    get_top_n_per_group,
    with_cumulative_offset,
    with_global_row_number,
    with_running_aggregates,
)
from venuepulse.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    TILE_ROWS_SETTING,
    SaltedTable,
    fits_broadcast,
    salted_join,
    tiled_join,
    with_group_totals,
)
from venuepulse.operators.spans import merge_intervals
from venuepulse.plans.events import explode_checkins
from venuepulse.runtime.scratch import materialize
from venuepulse.runtime.session import default_conf

pytestmark = pytest.mark.usefixtures("eager_splitting")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split evenly between exact duplicates, null keys and regular rows."""
    regular_rows = [(f"key{i % 40}", i) for i in range(100)]
    return create_dataframe(
        spark,
        "key string, value int",
        [("hot", 1)] * 100 + [(None, n) for n in range(100)] + regular_rows,
    )


@pytest.fixture
def lookup(spark):
    rows = [("hot", "a"), ("hot", "b"), ("key1", "c"), ("new", "d"), (None, "e")]
    return create_dataframe(spark, "key string, label string", rows)


@pytest.fixture
def unmerged_shuffles(spark):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_conf(spark, conf):
        yield


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
def test_salted_join_matches_native_join(skewed, lookup, how):
    assert SaltedTable.of(skewed, ["key"]).slices is not None
    assert_rows(
        salted_join(skewed, lookup, ["key"], how),
        skewed.join(lookup, "key", how).collect(),
    )


def test_pinned_table_matches_native_join_and_is_unpersisted(spark, skewed, lookup):
    with SaltedTable.of(skewed, ["key"]).pinned() as cached_table:
        assert_rows(cached_table.join(lookup), skewed.join(lookup, "key").collect())
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_table_without_hot_keys_is_not_salted(spark):
    assert SaltedTable.of(spark.range(1000), ["id"]).slices is None


@pytest.mark.usefixtures("unmerged_shuffles")
@pytest.mark.parametrize("join", [salted_join, tiled_join])
def test_single_hot_key_is_distributed_across_partitions(spark, lookup, join):
    hot_key_df = spark.range(3000).withColumn("key", when(col("id") >= 0, "hot"))
    assert largest_partition_share(hot_key_df.join(lookup, "key")) == 1
    assert largest_partition_share(join(hot_key_df, lookup, ["key"])) < 0.55


@pytest.mark.usefixtures("unmerged_shuffles")
@pytest.mark.parametrize("join", [salted_join, tiled_join])
def test_hot_key_is_distributed_regardless_of_compression_ratio(spark, lookup, join):
    spark.conf.set(MIN_HOT_ROWS_SETTING, "10000")
    spark.conf.set(TILE_ROWS_SETTING, "1000")
    hot_key_df = materialize(
        spark.range(0, 400_000, numPartitions=1).selectExpr(
            "'hot' AS key", "id DIV 1000 AS value"
        )
    )
    assert largest_partition_share(join(hot_key_df, lookup, ["key"])) < 0.55


def test_all_keys_exceeding_salt_bucket_size_are_salted(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    session.conf.set(MIN_HOT_ROWS_SETTING, "2")
    df = session.range(70_000).select((col("id") % 700).alias("key"))
    assert df.filter(SaltedTable.of(df, ["key"]).slices == 1).isEmpty()


def test_few_wide_rows_exceed_broadcast_limit(spark):
    assert fits_broadcast(spark.range(70))
    assert not fits_broadcast(
        spark.range(70).withColumn("name", repeat(lit("x"), 2**20))
    )


@pytest.mark.parametrize("packed", [True, False])
def test_oversized_checkin_row_is_parsed_by_multiple_tasks(spark, packed):
    packed_dates = concat(lit(","), repeat(lit("2021-01-04 09:00:00,x,"), 1_000_000))
    date_col = (packed_dates if packed else split(packed_dates, ",")).alias("date")
    checkins_df = materialize(
        spark.range(1).select(lit("hot").alias("business_id"), date_col)
    )
    events_df = explode_checkins(checkins_df)
    assert_rows(
        events_df.groupBy("date").count(),
        [("2021-01-04 09:00:00", 1_000_000), ("x", 1_000_000), ("", 2)],
    )
    assert largest_partition_share(events_df) < 0.7


@pytest.mark.usefixtures("unmerged_shuffles")
def test_cumulative_offsets_continue_across_partitions(spark):
    result_df = with_cumulative_offset(
        spark.range(200).withColumn("size", col("id") % 7), ["id"], "size", "start"
    )
    assert_rows(
        result_df, [(i, i % 7, sum(j % 7 for j in range(i))) for i in range(200)]
    )


def test_tiled_join_matches_native_join(skewed):
    right_df = skewed.filter(col("value") != 7).withColumnRenamed("value", "other")
    assert_rows(
        tiled_join(skewed, right_df, ["key"]), skewed.join(right_df, "key").collect()
    )


def test_group_totals_match_window_aggregation(skewed):
    expected_df = skewed.dropna().withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_rows(
        with_group_totals(skewed, ["key"], F.sum("value").alias("total")),
        expected_df.collect(),
    )


@pytest.mark.parametrize("window_frame", [so_far, earlier])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_aggregation(spark, keys, window_frame):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "a", "b", None]), step, rng.choice([None, -2, 5, 9]))
        for step in range(200)
    ]
    df = create_dataframe(
        spark, "key string, step int, value int", [("a", None, 4), *rows]
    )
    aggregates = {
        "total": (F.sum, "value"),
        "least": (F.min, "value"),
        "latest": (F.max, struct("step", "value")),
    }
    result_df = with_running_aggregates(
        df,
        aggregates,
        keys=keys,
        block=floor(col("step") / 9),
        order=["step"],
        frame=window_frame,
    )
    window = window_frame(Window.partitionBy(*keys).orderBy("step"))
    expected_df = df.withColumns(
        {
            name: agg_fn(column).over(window)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    assert_rows(result_df, expected_df.collect())


@pytest.mark.usefixtures("unmerged_shuffles")
def test_global_row_numbers_continue_across_partitions(skewed):
    order_by = ["key", desc("value")]
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(skewed.orderBy(*order_by).collect(), 1)
    ]
    assert_rows(with_global_row_number(skewed, order_by), expected)


def test_returns_top_n_per_group(skewed):
    top_df = get_top_n_per_group(
        skewed.filter("key IS NULL OR key = 'key1'"), ["key"], [desc("value")], 2
    )
    assert_rows(
        top_df, [(None, 99, 1), (None, 98, 2), ("key1", 81, 1), ("key1", 41, 2)]
    )


def test_max_row_per_key_takes_all_columns_from_same_row(spark):
    versions = [("z", 1, None), ("y", 1, 1), (None, 1, 2), ("a", 2, None)]
    df = create_dataframe(spark, "note string, key int, version int", versions)
    latest_df = get_max_row_per_key(df, ["key"], ["version"], count("*").alias("rows"))
    assert_rows(latest_df, [(None, 1, 2, 3), ("a", 2, None, 1)])


def test_merges_nested_intervals_and_intervals_within_max_gap(spark):
    def make_timestamp(minutes):
        return datetime(2022, 1, 1) + timedelta(minutes=minutes)

    intervals = [(0, 100), (10, 11), (130, 130), (161, 170)]
    schema = "key int, first_time timestamp_ntz, last_time timestamp_ntz, pieces int"
    intervals_df = create_dataframe(
        spark,
        schema,
        [
            (1, make_timestamp(start), make_timestamp(end), 1)
            for start, end in intervals
        ],
    )
    merged_df = merge_intervals(
        intervals_df, ["key"], timedelta(minutes=30), *sum_columns("pieces")
    )
    assert_rows(
        merged_df,
        [
            (1, make_timestamp(0), make_timestamp(130), 3),
            (1, make_timestamp(161), make_timestamp(170), 1),
        ],
    )


def test_union_matches_columns_by_name(spark):
    dfs = [
        create_dataframe(spark, "a int, b int", [(1, 2)]),
        create_dataframe(spark, "c int, a int", [(3, 4)]),
    ]
    assert_rows(union_by_name(dfs), [(1, 2, None), (4, None, 3)])


def test_iterate_runs_all_iterations_and_materializes_result(spark):
    doubled_df = iterate(
        spark.range(1, 3),
        lambda df: df.select((col("id") * 2).alias("id")),
        7,
        store_every=3,
    )
    assert_rows(doubled_df, [(128,), (256,)])
    assert doubled_df.inputFiles()


def test_balanced_sort_distributes_adjacent_large_rows(spark):
    loads = [1] * 3000 + [1000] * 90
    df = create_dataframe(
        spark,
        "kind int, key long, load int",
        [(0, key, load) for key, load in enumerate(loads)][::-1],
    )
    sorted_df = sort_with_balanced_partitions(
        df, ["kind", "key"], "load", sum(loads)
    ).withColumn("task", spark_partition_id())
    rows = sorted_df.collect()
    assert [row.key for row in rows] == list(range(len(loads)))
    assert all(
        0.25 < sum(row.load for row in rows if row.task == task) / sum(loads) < 0.42
        for task in range(3)
    )


def test_balanced_sort_keeps_rows_with_zero_or_null_load(spark):
    df = create_dataframe(spark, "key long, load int", [(2, 0), (3, 0), (1, None)])
    assert [
        row.key
        for row in sort_with_balanced_partitions(df, ["key"], "load", 0).collect()
    ] == [1, 2, 3]
