"""Price ranges and amenities within each category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, btrim, col, count, inline, lit, struct, when

from venuepulse.functions.stars import mean_stars
from venuepulse.plans.events import build_activity_events, sum_measures_by
from venuepulse.plans.listings import explode_business_categories


def compute_attribute_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the business count and mean stars per category, attribute and value, alongside the category mean.

    A business takes the minimum value across its listings, or null if none provides one.
    """

    def build_entry(attribute: str) -> Column:
        text = btrim(col("attributes")[attribute], lit(" '"))
        return struct(
            lit(attribute).alias("attribute"),
            F.min(when(~text.isin("", "None"), text)).alias("value"),
        )

    entries = array(*map(build_entry, businesses.schema["attributes"].dataType.names))
    business_attributes = (
        businesses.groupBy("business_id")
        .agg(entries.alias("entries"))
        .join(
            sum_measures_by(build_activity_events(reviews=reviews), "business_id"),
            "business_id",
            "left",
        )
        .join(explode_business_categories(businesses), "business_id")
        .select("category", "rating_count", "star_total", inline("entries"))
    )
    window = Window.partitionBy("category", "attribute")
    return sum_measures_by(
        business_attributes, "category", "attribute", "value", business_count=count("*")
    ).select(
        "category",
        "attribute",
        "value",
        "business_count",
        (col("business_count") / F.sum("business_count").over(window)).alias("share"),
        "rating_count",
        mean_stars().alias("average_stars"),
        mean_stars(
            F.sum("star_total").over(window), F.sum("rating_count").over(window)
        ).alias("category_stars"),
    )
