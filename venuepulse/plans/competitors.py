"""Businesses that share a category and are within walking distance of each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from venuepulse.functions import geo
from venuepulse.operators.ordered import get_top_n_per_group, with_global_row_number
from venuepulse.operators.skew import salted_join, tiled_join
from venuepulse.plans.listings import get_non_empty_categories
from venuepulse.runtime.scratch import materialize

# Businesses with the same location and categories form one site, and have the same off-site competitors.
_SITE_KEYS = ["place", "categories"]
_POINT_COLUMNS = ["x", "y", "z"]
_OTHER_POINT_COLUMNS = ["other_x", "other_y", "other_z"]
# Distance and site id are packed into one 63-bit sort key, with a resolution of two micrometres for a 1 km radius.
_DISTANCE_STEPS = 2**29
_SITE_ID_RANGE = 2**33


def find_nearby_competitors(
    businesses: DataFrame, radius_metres: float = 1000.0
) -> DataFrame:
    """For each geolocated business, count the others within the radius that share a category, and find the nearest.

    The search runs on deduplicated sites, so a default location shared by many listings is searched once.
    """
    geolocated = materialize(_get_geolocated_businesses(businesses))
    sites = _aggregate_sites(geolocated)
    other_sites = sites.select(
        col("site").alias("other_site"),
        col("first_id").alias("other_id"),
        col("place").alias("other_place"),
    )
    competitors = salted_join(
        materialize(_find_competing_sites(sites, radius_metres)),
        other_sites,
        ["other_site"],
    )

    has_on_site = (size("categories") > 0) & (col("size") > 1)
    on_site_id = when(
        col("business_id") == col("first_id"), col("second_id")
    ).otherwise(col("first_id"))
    nearest_on_site = struct(lit(0.0).alias("metres"), on_site_id.alias("other_id"))
    nearest_off_site = struct(
        geo.haversine_metres("place", "other_place").alias("metres"), "other_id"
    )
    nearest = least(
        when(has_on_site, nearest_on_site),
        when(col("other_id").isNotNull(), nearest_off_site),
    )
    on_site_count = when(has_on_site, col("size") - 1).otherwise(0)
    return salted_join(
        geolocated, sites.join(competitors, "site", "left"), _SITE_KEYS
    ).select(
        "business_id",
        (on_site_count + coalesce("competitors_elsewhere", lit(0))).alias(
            "competitor_count"
        ),
        nearest["other_id"].alias("nearest_id"),
        nearest["metres"].alias("nearest_metres"),
    )


def _get_geolocated_businesses(businesses: DataFrame) -> DataFrame:
    return (
        businesses.withColumn(
            "category", explode_outer(get_non_empty_categories(businesses))
        )
        .groupBy("business_id")
        .agg(
            F.min(geo.location("latitude", "longitude")).alias("place"),
            sort_array(collect_set("category")).alias("categories"),
        )
        .filter(col("place").isNotNull())
    )


def _aggregate_sites(geolocated: DataFrame) -> DataFrame:
    """Return each site's ``size`` and its two smallest business ids as tie-breakers. Sites are numbered in id order."""
    smallest_ids = (
        get_top_n_per_group(geolocated, _SITE_KEYS, ["business_id"], 2)
        .groupBy(*_SITE_KEYS)
        .agg(
            F.min("business_id").alias("first_id"),
            F.max("business_id").alias("second_id"),
        )
    )
    sites = smallest_ids.join(
        geolocated.groupBy(*_SITE_KEYS).agg(count("*").alias("size")), _SITE_KEYS
    )
    return with_global_row_number(
        sites.withColumns(
            dict(zip(_POINT_COLUMNS, geo.to_cartesian("place"), strict=True))
        ),
        ["first_id"],
        "site",
    )


def _find_competing_sites(sites: DataFrame, radius_metres: float) -> DataFrame:
    """Return each site's off-site competitor count and its nearest ``other_site``.

    Sites are joined on category and grid cell. The aggregates are numeric, so candidate pairs are
    aggregated map-side and never materialized, sorted or shuffled.
    """
    by_category = sites.withColumn("category", explode("categories"))
    query_sites = by_category.select(
        "category",
        geo.explode_neighbour_cells(_POINT_COLUMNS, radius_metres).alias("cell"),
        "site",
        "categories",
        *_POINT_COLUMNS,
    )
    candidate_sites = by_category.select(
        "category",
        geo.grid_cell(_POINT_COLUMNS, radius_metres).alias("cell"),
        *(
            col(column).alias(f"other_{column}")
            for column in ("site", "size", *_POINT_COLUMNS)
        ),
        F.filter("categories", lambda category: category < col("category")).alias(
            "lesser_categories"
        ),
    )
    normalized_distance = geo.chord_metres(
        _POINT_COLUMNS, _OTHER_POINT_COLUMNS
    ) / geo.arc_to_chord(radius_metres)
    sort_key = floor(normalized_distance * _DISTANCE_STEPS) * _SITE_ID_RANGE + col(
        "other_site"
    )
    return (
        tiled_join(query_sites, candidate_sites, ["category", "cell"])
        .filter((normalized_distance <= 1) & (col("site") != col("other_site")))
        # A site pair matches once per shared category, so deduplicate by keeping only the first.
        .filter(~arrays_overlap("categories", "lesser_categories"))
        .groupBy("site")
        .agg(
            F.sum("other_size").alias("competitors_elsewhere"),
            (F.min(sort_key) % _SITE_ID_RANGE).alias("other_site"),
        )
    )
