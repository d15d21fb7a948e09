"""Helpers that let queries run jobs in temporary storage, isolated from published data."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from venuepulse.functions.text import join_list
from venuepulse.jobs.aggregate import Inputs, publish
from venuepulse.jobs.land import write_lines
from venuepulse.plans.weekly import build_weekly_facts
from venuepulse.runtime.scratch import new_scratch_folder
from venuepulse.settings import get_configured_database
from venuepulse.sources.database import Database, embedded_database
from venuepulse.sources.lake import Lake
from venuepulse.sources.tables import Tables

# Cutoff dates for splitting the input tables into batches by ``landed_at``.
NEW_YEAR = "2022-01-01"
MID_YEAR = "2022-07-01"
LAST_QUARTER_START = "2022-10-01"


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create a lake rooted at a scratch path that doesn't exist yet."""
    return Lake(spark, new_scratch_folder(spark, "lake"))


@contextmanager
def scratch_database(spark: SparkSession, *tables: str) -> Iterator[Database]:
    """Yield the configured database with a unique table prefix, and drop ``tables`` from it on exit.

    Falls back to an embedded database if none is configured.
    """
    configured_db = get_configured_database(spark)
    if configured_db is None:
        yield embedded_database(spark)
        return
    scratch_db = replace(
        configured_db,
        table_prefix=f"{configured_db.table_prefix}trial_{uuid.uuid4().hex[:8]}_",
    )
    try:
        yield scratch_db
    finally:
        scratch_db.drop_tables(spark, *tables)


def write_raw_delivery(raw_lines: DataFrame) -> str:
    """Write raw lines to a scratch folder as text files grouped by dataset, and return its path."""
    folder = new_scratch_folder(raw_lines.sparkSession, "delivery")
    write_lines(raw_lines, folder)
    return folder


def build_facts_from_tables(tables: Tables) -> DataFrame:
    """Build the weekly facts from the input tables."""
    return build_weekly_facts(tables.checkins, tables.reviews, tables.businesses)


def create_published_lake(tables: Tables) -> Lake:
    """Create a scratch lake and publish the weekly facts and lookup tables to it."""
    lake = create_scratch_lake(tables.spark)
    publish(lake, Inputs(tables.checkins, tables.reviews, tables.businesses))
    return lake


def landed_before(day: str) -> Column:
    """Return a predicate matching rows that landed before the start of ``day``."""
    return col("landed_at") < lit(day).cast("timestamp_ntz")


def build_batch_filters(*cutoff_dates: str) -> list[Column]:
    """Build filters that split rows by ``landed_at`` into batches before, between and after the cutoff dates."""
    bounds = [lit(False), *map(landed_before, cutoff_dates), lit(True)]
    return [~before_start & before_end for before_start, before_end in pairwise(bounds)]


def stringify_array_columns(df: DataFrame) -> DataFrame:
    """Convert every array column to a delimited string."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: join_list(name) for name in array_columns})
