"""Review topics from spherical k-means on review words, and how topic shares change alongside ratings.

Every word of every review is used. Words that appear for most businesses say little about the topic, so they are
down-weighted rather than dropped.
"""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vector, Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    log,
    posexplode,
    size,
    spark_partition_id,
    split,
    xxhash64,
    year,
)

from venuepulse.functions.text import extract_words
from venuepulse.operators.combine import union_by_name
from venuepulse.operators.ordered import get_top_n_per_group
from venuepulse.operators.skew import SaltedTable
from venuepulse.plans.events import get_dated_events
from venuepulse.runtime.scratch import materialize

# Target number of words per task. Stored words compress so well that file size is a poor proxy for this.
WORDS_PER_TASK_SETTING = "spark.venuepulse.topics.wordsPerTask"

_DEFAULT_WORDS_PER_TASK = 4_000_000
# Feature hashing needs no vocabulary and fixes each centroid at half a megabyte regardless of corpus size.
_NUM_FEATURES = 2**16
# Weight of a word that appears for every business. Must be positive, as cosine distance needs non-zero vectors.
_MIN_WEIGHT = 0.01
_TERMS_PER_TOPIC = 6


def extract_review_topics(reviews: DataFrame, topics: int = 10) -> DataFrame:
    """Return one row per business, review year and topic, with the topic's share of reviews and the year's mean stars.

    Shares cover only reviews that have words, and are null for a year with none. The two shift columns give the change
    from the business's previous year with reviews, and are null for its first. A topic with no reviews has no terms.
    """
    documents = materialize(
        get_dated_events(reviews, "business_id").select(
            "business_id",
            year("day").alias("year"),
            "stars",
            array_distinct(extract_words(coalesce("text", lit("")))).alias("words"),
        )
    )
    has_words = size("words") > 0
    clustered = _with_topic(documents.filter(has_words), topics)
    return _compute_yearly_topic_shares(
        union_by_name([clustered, documents.filter(~has_words)]),
        _get_distinctive_terms(clustered, topics),
    )


def _with_topic(documents: DataFrame, topics: int) -> DataFrame:
    if documents.isEmpty():
        return documents.withColumn("topic", lit(0))
    num_tasks, needs_rebalance = _estimate_workload(documents)
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="words", outputCol="hashed"
    )
    idf_weights = _compute_idf_weights(documents, hashing_tf, num_tasks)
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="hashed", outputCol="features"
    )

    def apply_tfidf(df: DataFrame) -> DataFrame:
        return idf_scaler.transform(hashing_tf.transform(df))

    training = apply_tfidf(
        _rebalance_documents(documents, num_tasks) if needs_rebalance else documents
    )
    model = KMeans(
        k=topics, distanceMeasure="cosine", maxIter=15, seed=1, predictionCol="topic"
    ).fit(training)
    return materialize(
        model.transform(apply_tfidf(documents)).drop("hashed", "features")
    )


def _estimate_workload(documents: DataFrame) -> tuple[int, bool]:
    """Return the number of tasks needed and whether any partition exceeds the words-per-task target."""
    spark = documents.sparkSession
    words_per_task = int(
        spark.conf.get(WORDS_PER_TASK_SETTING, str(_DEFAULT_WORDS_PER_TASK))
    )
    partition_loads = documents.groupBy(spark_partition_id()).agg(
        F.sum(size("words")).alias("load")
    )
    total_load, max_load = partition_loads.agg(F.sum("load"), F.max("load")).first()
    return (
        max(
            math.ceil(total_load / words_per_task),
            spark.sparkContext.defaultParallelism,
        ),
        max_load > words_per_task,
    )


def _rebalance_documents(documents: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition and sort deterministically, as k-means zips two reads and samples initial centroids by position."""
    return _repartition_documents(documents, num_tasks).sortWithinPartitions(
        xxhash64("words"), "words"
    )


def _repartition_documents(
    documents: DataFrame, num_tasks: int, *keys: str
) -> DataFrame:
    """Repartition the keys and ``words``, shuffling the words as one string, which is much smaller than an array."""
    packed = documents.select(
        *keys, array_join("words", " ").alias("packed")
    ).repartition(num_tasks, *keys)
    return packed.select(*keys, split("packed", " ").alias("words"))


def _compute_idf_weights(
    documents: DataFrame, hashing_tf: HashingTF, num_tasks: int
) -> Vector:
    """Compute each feature's inverse document frequency, treating all reviews of a business as one document."""
    num_businesses = documents.select("business_id").distinct().count()
    hashed = hashing_tf.transform(
        _count_businesses_per_word(documents, num_tasks).withColumn(
            "words", array("word")
        )
    )
    doc_freq = (
        hashed.select(Summarizer.sum(col("hashed"), col("count"))).first()[0].toArray()
    )
    return Vectors.dense(
        np.log(num_businesses / doc_freq.clip(1, num_businesses)) + _MIN_WEIGHT
    )


def _count_businesses_per_word(documents: DataFrame, num_tasks: int) -> DataFrame:
    """Return each ``word`` with the ``count`` of businesses whose reviews contain it.

    Most businesses have too few reviews per partition to benefit from map-side deduplication, so their reviews are
    repartitioned by business before exploding. Reviews of hot businesses skip this and are deduplicated map-side.
    """
    num_salts = SaltedTable.of(documents, ["business_id"]).slices
    is_hot = lit(False) if num_salts is None else num_salts > 1
    dfs = [
        _repartition_documents(documents.filter(~is_hot), num_tasks, "business_id"),
        documents.filter(is_hot),
    ]
    business_words = union_by_name(
        df.select("business_id", explode("words").alias("word")).distinct()
        for df in dfs
    )
    return business_words.groupBy("word").count()


def _get_distinctive_terms(clustered: DataFrame, topics: int) -> list[str]:
    """Return, for each topic, the words that contribute most to its KL divergence from the whole corpus."""
    topic_sizes = dict(clustered.groupBy("topic").count().collect())
    topic_freq = (
        col("count")
        / lit([topic_sizes.get(topic, 0) for topic in range(topics)])[col("topic")]
    )
    corpus_freq = F.sum("count").over(Window.partitionBy("word")) / max(
        sum(topic_sizes.values()), 1
    )
    word_counts = (
        clustered.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    scored = word_counts.withColumn(
        "divergence", topic_freq * log(topic_freq / corpus_freq)
    )
    top_terms = get_top_n_per_group(
        scored, ["topic"], [desc("divergence"), "word"], _TERMS_PER_TOPIC
    )
    ranked_terms = sorted(top_terms.select("rank", "topic", "word").collect())
    return [
        " ".join(row.word for row in ranked_terms if row.topic == topic)
        for topic in range(topics)
    ]


def _compute_yearly_topic_shares(documents: DataFrame, terms: list[str]) -> DataFrame:
    def diff_from_previous(column: str) -> Column:
        return col(column) - lag(column).over(
            Window.partitionBy("business_id", "topic").orderBy("year")
        )

    yearly = documents.groupBy("business_id", "year").agg(
        count("*").alias("review_count"),
        avg("stars").alias("average_stars"),
        array(
            *(avg((col("topic") == topic).cast("int")) for topic in range(len(terms)))
        ).alias("shares"),
    )
    return yearly.select(
        "*", posexplode("shares").alias("topic", "topic_share")
    ).select(
        "business_id",
        "year",
        "topic",
        lit(terms)[col("topic")].alias("topic_terms"),
        "review_count",
        "topic_share",
        diff_from_previous("topic_share").alias("share_shift"),
        "average_stars",
        diff_from_previous("average_stars").alias("stars_shift"),
    )
