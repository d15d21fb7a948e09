"""Sentiment model trained on star-rated reviews and applied to newer reviews and to tips, which have no rating."""

from datetime import date

from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from venuepulse.functions.text import has_text, extract_words
from venuepulse.models.logistic import fit_scorer
from venuepulse.operators.combine import union_by_name
from venuepulse.plans.events import get_dated_events
from venuepulse.runtime.scratch import materialize

# Feature hashing needs no vocabulary and fixes the model size at 2 MB regardless of corpus size.
_NUM_FEATURES = 2**18


def predict_review_sentiment(
    reviews: DataFrame, tips: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the probability of positive sentiment for all tips and for labelled reviews on or after ``cutoff``.

    ``label`` is 1 for four or five stars and 0 for one or two. Training uses only review text from before ``cutoff``.
    """
    label = when(col("stars").isin(4, 5), 1).when(col("stars").isin(1, 2), 0)
    labelled = get_dated_events(reviews.withColumn("label", label), "label")
    # Materialize because fitting reads its input several times and feature hashing is by far the most expensive step.
    training = materialize(
        _with_features(labelled.filter(col("day") < cutoff)).select("label", "features")
    )
    score = fit_scorer(training, "positive_score", regularization=0.01, iterations=15)

    holdout = labelled.filter(col("day") >= cutoff).withColumn("source", lit("review"))
    scoring_df = _with_features(
        union_by_name([holdout, tips.withColumn("source", lit("tip"))])
    )
    return score(scoring_df).select(
        "source", "user_id", "business_id", "date", "label", "positive_score"
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Keep rows with text and add hashed unigram and bigram features. Bigrams distinguish 'not good' from 'good'."""
    tokenized = df.filter(has_text("text")).withColumn("words", extract_words("text"))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", concat("words", "pairs"))
    )
