"""Pipeline that turns crawled documents into shards of training data.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. Every stage except
the last preserves its input columns. See each stage's operator for how it handles nulls, duplicates and ties.
"""

from pyspark.sql import DataFrame, SparkSession

from venuepulse.llm.decontamination import drop_contaminated
from venuepulse.llm.mixing import mix_sources
from venuepulse.llm.quality_classifier import drop_low_quality
from venuepulse.llm.queries import (
    MIN_QUALITY_SCORE,
    SHARD_DIMENSIONS,
    SHARDS,
    read_table,
    trusted_ids,
)
from venuepulse.llm.sharding import assign_shards
from venuepulse.llm.simhash import drop_near_duplicates
from venuepulse.runtime.scratch import materialize, release


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if there are no positive labels."""
    return drop_low_quality(
        docs, trusted_ids(read_table(spark, sf_dir, "labels")), MIN_QUALITY_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources and downsample large ones, treating null as a source. Copies keep the original id."""
    return mix_sources(docs, annotate=False)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard``, ``slot`` and ``curve_index`` to every row, including duplicates and rows with nulls."""
    return assign_shards(docs, SHARD_DIMENSIONS, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", balance_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs
