"""The two lookup tables that populate the dashboard menus, limited to businesses with weekly facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from venuepulse.functions.text import list_items
from venuepulse.operators.skew import salted_join
from venuepulse.plans.listings import select_listing_attributes


def get_active_business_ids(checkins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the ``business_id`` of each record that contributes to the weekly facts, without building them."""
    dated_checkins = checkins.filter(col("date").isNotNull())
    return dated_checkins.select("business_id").union(reviews.select("business_id"))


def filter_active_listings(
    businesses: DataFrame, active_businesses: DataFrame
) -> DataFrame:
    """Filter listings to the IDs in ``active_businesses`` (weekly facts or ``get_active_business_ids`` output)."""
    active_ids = active_businesses.select("business_id").distinct()
    return salted_join(
        select_listing_attributes(businesses), active_ids, ["business_id"], "left_semi"
    )


def build_business_category_bridge(listings: DataFrame) -> DataFrame:
    """Build a bridge table of distinct ``business_id``, ``name`` and ``category`` rows."""
    category = explode(list_items(listings, "categories")).alias("category")
    return listings.select("business_id", "name", category).distinct()


def build_category_dimension(bridge: DataFrame) -> DataFrame:
    """Return the distinct categories in the bridge table."""
    return bridge.select("category").distinct()
