"""Tests for config defaults, caching and concurrent jobs in a shared SparkSession."""

from contextlib import ExitStack

import pytest

from venuepulse.runtime.session import cached, default_conf, map_concurrently

CONFIG_KEY = "spark.venuepulse.example"


def test_default_conf_preserves_explicit_settings_and_resets_on_exit(spark):
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with default_conf(spark, {CONFIG_KEY: "on", "spark.sql.shuffle.partitions": "99"}):
        assert spark.conf.get(CONFIG_KEY) == "on"
        assert spark.conf.get("spark.sql.shuffle.partitions") == configured_partitions
    assert spark.conf.get(CONFIG_KEY, None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == configured_partitions


def test_default_conf_applies_until_last_overlapping_context_exits(spark):
    with ExitStack() as outer_stack:
        outer_stack.enter_context(default_conf(spark, {CONFIG_KEY: "on"}))
        with default_conf(spark, {CONFIG_KEY: "on"}):
            outer_stack.close()
            assert spark.conf.get(CONFIG_KEY) == "on"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_map_concurrently_preserves_order_and_waits_for_jobs_before_raising(spark):
    completed_counts = []

    def run_count_job(divisor):
        completed_counts.append(spark.range(6 // divisor).count())
        return divisor

    assert map_concurrently(spark, run_count_job, [3, 1]) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, run_count_job, [0, 2])
    assert sorted(completed_counts) == [2, 3, 6]
