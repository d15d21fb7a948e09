"""Suggest a category for each business from the words in its reviews.

Each word maps to the category with the largest gain: its share among businesses with that word, minus its
overall share. A business's words then cast votes weighted by squared gain. The model is a table of counts, so
it is not limited by memory or a fixed vocabulary, and holding out a fold only means excluding its counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    posexplode,
    struct,
)

from venuepulse.functions.text import has_text, extract_words
from venuepulse.models.folds import business_fold
from venuepulse.operators.skew import salted_join
from venuepulse.plans.listings import explode_business_categories
from venuepulse.runtime.scratch import materialize

_NUM_FOLDS = 5
# Sentinel word appended to every review. It measures category priors and is the fallback when no real word is known.
_ANY_WORD = ""


def suggest_categories(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return an out-of-fold category prediction for each business with review text."""
    word_counts = materialize(
        reviews.filter(col("business_id").isNotNull() & has_text("text"))
        .select(
            "business_id",
            explode(array_append(extract_words("text"), _ANY_WORD)).alias("word"),
        )
        .groupBy("business_id", "word")
        .agg(count("*").alias("uses"))
    ).withColumn("fold", business_fold(_NUM_FOLDS))
    labels = (
        explode_business_categories(businesses)
        .groupBy("business_id")
        .agg(collect_list("category").alias("categories"))
    )

    word_categories = _best_category_per_word(
        salted_join(word_counts, labels, ["business_id"])
    )
    predictions = (
        salted_join(word_counts, word_categories, ["word", "fold"])
        .groupBy("business_id", "category")
        .agg(F.sum(log1p("uses") * col("gain") ** 2).alias("votes"))
        .groupBy("business_id")
        .agg(F.max(struct("votes", "category"))["category"].alias("suggested_category"))
    )
    return (
        word_counts.filter(col("word") == _ANY_WORD)
        .join(labels, "business_id", "left")
        .join(predictions, "business_id", "left")
        .select(
            "business_id",
            col("categories").isNotNull().alias("labelled"),
            "suggested_category",
        )
    )


def _best_category_per_word(labelled_words: DataFrame) -> DataFrame:
    """Return the category with the largest ``gain`` over its prior for each word and held-out fold."""
    out_of_fold_counts = array(
        *(count_if(col("fold") != fold) for fold in range(_NUM_FOLDS))
    )
    # The appended null category counts all businesses with the word, so the maximum count is the word's total.
    businesses_with_word = F.max("businesses").over(Window.partitionBy("word", "fold"))
    shares = materialize(
        labelled_words.withColumn(
            "category", explode(array_append("categories", lit(None).cast("string")))
        )
        .groupBy("word", "category")
        .agg(out_of_fold_counts.alias("counts"))
        .select("word", "category", posexplode("counts").alias("fold", "businesses"))
        # Smooth with a pseudocount of two uncategorized businesses to avoid overconfidence in rare words.
        .withColumn("share", col("businesses") / (businesses_with_word + 2))
        .filter(col("category").isNotNull() & (col("businesses") > 0))
    )
    priors = shares.filter(col("word") == _ANY_WORD).select(
        "category", "fold", col("share").alias("overall")
    )
    gain = greatest(col("share") - col("overall"), lit(0.0)).alias("gain")
    return (
        salted_join(shares, priors, ["category", "fold"])
        .groupBy("word", "fold")
        .agg(F.max(struct(gain, "share", "category")).alias("best"))
        .select("word", "fold", "best.category", "best.gain")
        .filter((col("gain") > 0) | (col("word") == _ANY_WORD))
    )
