"""Business listing transformations. A business ID may have multiple listings with conflicting values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collate,
    collect_set,
    count,
    explode,
    min_by,
    regexp_replace,
    sort_array,
    struct,
)

from venuepulse.functions.text import list_items, normalize_text
from venuepulse.operators.skew import with_group_totals


def select_listing_attributes(businesses: DataFrame) -> DataFrame:
    """Select the listing columns used in the weekly facts."""
    categories = list_items(businesses, "categories").alias("categories")
    return businesses.select("business_id", "name", "state", categories)


def get_non_empty_categories(businesses: DataFrame) -> Column:
    """Return a listing's categories, excluding empty strings caused by extra commas."""
    return array_remove(list_items(businesses, "categories"), "")


def explode_business_categories(businesses: DataFrame) -> DataFrame:
    """Return one row per ``business_id`` and non-empty ``category`` across all of its listings."""
    category = explode(get_non_empty_categories(businesses)).alias("category")
    return businesses.select("business_id", category).distinct()


def get_business_attribute(businesses: DataFrame, column: str) -> DataFrame:
    """Return the minimum non-null value of ``column`` for each business."""
    return businesses.groupBy("business_id").agg(F.min(column).alias(column))


def find_duplicate_listings(businesses: DataFrame) -> DataFrame:
    """Find business IDs with the same name, address and postal code, ignoring case and spacing.

    Duplicates split a venue's activity across several IDs. ``canonical_id`` is the ID to merge them into.
    """
    match_keys = {
        "name_key": "name",
        "address_key": "address",
        "postal_key": "postal_code",
    }
    normalized = (
        businesses.select(
            *(normalize_text(column).alias(key) for key, column in match_keys.items()),
            "business_id"
        )
        .replace("", None, list(match_keys))
        .dropna()
        .distinct()
    )
    aggregates = [
        F.min("business_id").alias("canonical_id"),
        count("*").alias("listing_count"),
    ]
    return with_group_totals(normalized, list(match_keys), *aggregates).filter(
        col("listing_count") >= 2
    )


def find_category_spelling_variants(businesses: DataFrame) -> DataFrame:
    """Find categories that differ only in case, accents, spacing or punctuation, which clutter the dashboard menu.

    Each variant includes its ``business_count`` and the ``preferred`` spelling, which is the one most businesses use.
    Symbols such as ``$`` are treated as letters, and punctuation-only categories are excluded.
    """
    # The collation is case- and accent-insensitive, regardless of Unicode normalization form.
    stripped_category = regexp_replace("category", r"[^\p{L}\p{M}\p{N}\p{S}]", "")
    variant_window = Window.partitionBy(collate(stripped_category, "UNICODE_CI_AI"))
    preferred = min_by("category", struct(-col("business_count"), "category"))
    return (
        explode_business_categories(businesses)
        .groupBy("category")
        .agg(count("*").alias("business_count"))
        .filter(col("category").rlike(r"[\p{L}\p{N}\p{S}]"))
        .withColumns(
            {
                "preferred": preferred.over(variant_window),
                "spellings": count("*").over(variant_window),
            }
        )
        .filter(col("spellings") > 1)
        .drop("spellings")
    )


def compute_category_cooccurrence(businesses: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and association rule confidence and lift for each category pair.

    Businesses are pre-aggregated by category set, so a set shared across a chain is exploded only once.
    """
    category_sets = (
        businesses.select(
            "business_id",
            explode(get_non_empty_categories(businesses)).alias("category"),
        )
        .groupBy("business_id")
        .agg(sort_array(collect_set("category")).alias("categories"))
        .groupBy("categories")
        .agg(count("*").alias("businesses"))
    )
    exploded_sets = category_sets.withColumn("category", explode("categories"))
    category_counts = exploded_sets.groupBy("category").agg(
        F.sum("businesses").alias("size")
    )
    business_count = category_sets.agg(F.sum("businesses")).scalar()
    confidence = col("both_count") / col("size")
    return (
        exploded_sets.withColumn(
            "other_category", explode(array_remove("categories", col("category")))
        )
        .groupBy("category", "other_category")
        .agg(F.sum("businesses").alias("both_count"))
        .join(category_counts, "category")
        .join(category_counts.toDF("other_category", "other_size"), "other_category")
        .select(
            "category",
            "other_category",
            "both_count",
            confidence.alias("confidence"),
            (confidence / (col("other_size") / business_count)).alias("lift"),
        )
    )
